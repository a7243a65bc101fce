"""Merge deliveries with resent or corrected pings into the curated table and an incremental heatmap.

Pings are keyed by ``ping_id``, and only the latest version is kept. Rows with a null ID cannot be matched and are all
kept. Duplicate deliveries are detected by ``load_id``, which defaults to a digest of all rows in the delivery.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.functions.geo import DEFAULT_PRECISION, to_grid_units, round_coordinate
from pinglake.plans.curate import curated_rows
from pinglake.session import fits_broadcast, settings
from pinglake.sources.curated import PARTITION_COLUMNS, ROW_LOCATION_EXPRS, CuratedTable
from pinglake.sources.files import Folder
from pinglake.sources.partition_index import PartitionIndex
from pinglake.sources.stored import KeyedTable
from pinglake.workspace import materialize, scratch_scope

# A ping's latest version is the one that sorts highest by these columns; nulls sort lowest.
VERSION_ORDER = ("received_at", "event_ts", "lat", "lon", "intersection_id", "region")
_VERSION_EXPR = f"struct({', '.join(VERSION_ORDER)})"
_SPLITS_PER_CORE = 3


def get_latest_versions(pings: DataFrame) -> DataFrame:
    """Return the latest row per ping, plus all rows with a null ID. Tasks drop their older rows before the shuffle."""
    order_by = ", ".join(
        f"{column} DESC" for column in dict.fromkeys([*VERSION_ORDER, *pings.columns])
    )
    ranked = pings.filter("ping_id IS NOT NULL").selectExpr(
        "*", f"row_number() OVER (PARTITION BY ping_id ORDER BY {order_by}) AS _age"
    )
    return ranked.filter("_age = 1").drop("_age").union(pings.filter("ping_id IS NULL"))


def _coarsened_version_expr(version_expr: str, precision: int) -> str:
    """Return a SQL expression for the version struct with its coordinates rounded to the stored precision."""
    fields = {column: f"{version_expr}.{column}" for column in VERSION_ORDER}
    fields |= {
        axis: round_coordinate(fields[axis], precision) for axis in ("lat", "lon")
    }
    return f"struct({', '.join(f'{value} AS {column}' for column, value in fields.items())})"


def compute_delivery_digest(pings: DataFrame) -> str:
    """Compute an order-independent digest of the delivery's rows."""
    row_hash = F.xxhash64(
        *pings.columns, *(F.isnull(name) for name in pings.columns)
    ).cast("decimal(20)")
    row_count, hash_sum = pings.select(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


@scratch_scope()
def upsert(
    table: CuratedTable,
    pings: DataFrame,
    precision: int = DEFAULT_PRECISION,
    load_id: str | None = None,
) -> None:
    """Upsert a delivery into the curated table by ``ping_id``. The operation is idempotent.

    The ID index identifies the partitions with earlier versions, and no others are listed or read. Only partitions with
    superseded rows are rewritten. Rows for other partitions are written once, so a late ping does not force a rewrite.
    Versions are compared only for IDs that are duplicated or already indexed, which are found from the ID column alone.
    The table's other indexes are updated from the inserted and deleted rows.
    """
    table.recover()
    load_id = load_id or compute_delivery_digest(pings)
    if table.has_load(load_id):
        return
    # A delivery is often a subset of a larger table, so its rows occupy only some of that table's input splits.
    min_partitions = _SPLITS_PER_CORE * table.spark.sparkContext.defaultParallelism
    with settings(
        table.spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    ):
        _merge_delivery(table, pings, precision, load_id)


def _merge_delivery(
    table: CuratedTable, pings: DataFrame, precision: int, load_id: str
) -> None:
    id_index = PartitionIndex(table, "ping_id")
    id_counts = materialize(
        pings.filter("ping_id IS NOT NULL").groupBy("ping_id").count()
    )
    duplicate_ids = id_counts.filter("count > 1").selectExpr(
        "ping_id", "string(NULL) AS partition"
    )
    conflicts = materialize(
        duplicate_ids.union(id_index.places_of(id_counts))
        if table.exists()
        else duplicate_ids
    )
    conflict_ids = conflicts.select("ping_id")
    resent_rows, new_rows = (
        pings.join(conflict_ids, "ping_id", how).select(*pings.columns)
        for how in ("left_semi", "left_anti")
    )
    latest = materialize(curated_rows(get_latest_versions(resent_rows), precision))
    new_rows = curated_rows(new_rows, precision)
    if not fits_broadcast(conflict_ids):
        # Materialize to avoid reshuffling the delivery on each use.
        new_rows = materialize(new_rows)

    indexes = [
        index
        for index in PartitionIndex.all_of(table)
        if index.column in latest.drop("ping_id").columns
    ]
    stored_versions = _find_stored_versions(
        table, conflicts, latest, [index.column for index in indexes]
    )
    unchanged_ids = stored_versions.filter("NOT beaten").select("ping_id")
    deletes, upserts = (
        df.join(unchanged_ids, "ping_id", "left_anti").select(*df.columns)
        for df in (stored_versions, latest)
    )
    added_rows = new_rows.union(upserts)
    with id_index.adding(added_rows), ExitStack() as index_updates:
        for index in indexes:
            index_updates.enter_context(index.following(added_rows, deletes))
        table.exchange(deletes, upserts, new_rows, load_id)


def _find_stored_versions(
    table: CuratedTable,
    conflicts: DataFrame,
    latest: DataFrame,
    indexed_columns: list[str],
) -> DataFrame:
    """Locate the stored rows for the IDs in ``conflicts``, setting ``beaten`` on those superseded by ``latest``."""
    columns = dict.fromkeys(["ping_id", *PARTITION_COLUMNS, *indexed_columns])
    partitions = sorted(
        row[0] for row in conflicts.select("partition").dropna().distinct().collect()
    )
    stored = table.read(partitions) if partitions else None
    if stored is None or not stored.inputFiles():
        return latest.limit(0).selectExpr(
            *columns, "'' AS _file", "0L AS _index", "true AS beaten"
        )
    stored_versions = stored.selectExpr(
        *columns, *ROW_LOCATION_EXPRS, f"{_VERSION_EXPR} AS _rival"
    )
    matched = stored_versions.join(
        conflicts.select("ping_id"), "ping_id", "left_semi"
    ).join(latest.selectExpr("ping_id", f"{_VERSION_EXPR} AS _own"), "ping_id")
    return materialize(
        matched.withColumn("beaten", F.expr("_own > _rival")).drop("_own", "_rival")
    )


class IncrementalHeatmap:
    """An all-time heatmap updated incrementally by adding new ping versions and retracting the ones they supersede.

    Two tables are stored under ``location``: the heatmap, with exact integer sums alongside each centroid so that
    retractions cause no rounding drift, and the currently counted version of each ping, with rounded coordinates.
    A merge reads only the affected ID ranges and commits with the heatmap write. If it fails before that, it can
    safely be retried.
    """

    def __init__(
        self, spark: SparkSession, location: str, precision: int = DEFAULT_PRECISION
    ):
        self._precision = precision
        self._counted = KeyedTable(
            spark, f"{location}/counted", ["ping_id"], clustered=True
        )
        self._loads = Folder(f"{location}/loads")
        self._heatmap = KeyedTable(spark, f"{location}/heatmap", ["intersection_id"])

    def read(self) -> DataFrame:
        """Return the ping count and centroid of each intersection that has pings."""
        heatmap = self._heatmap.read().filter("ping_count > 0")
        return heatmap.select(
            "intersection_id", "ping_count", "centroid_lat", "centroid_lon"
        )

    @scratch_scope()
    def merge(self, pings: DataFrame, load_id: str | None = None) -> None:
        """Merge a delivery into the heatmap. The operation is idempotent."""
        version = self._heatmap.next_version()
        load_id = load_id or compute_delivery_digest(pings)
        if self._has_applied(load_id, version):
            return
        self._loads.write(f"by_version/{version}", load_id.encode())
        self._loads.write(f"by_id/{load_id}", str(version).encode())
        changes = self._counted.merge(
            self._changes(pings.filter("ping_id IS NOT NULL"), version), version
        )
        weighted_pings = changes.selectExpr(
            "stack(2, ping, 1L, replaced, -1L) AS (ping, weight)"
        )
        null_id_pings = pings.filter("ping_id IS NULL").selectExpr(
            _coarsened_version_expr(_VERSION_EXPR, self._precision), "1L"
        )
        self._heatmap.merge(
            self._totals(weighted_pings.union(null_id_pings), version), version
        )

    def _has_applied(self, load_id: str, version: int) -> bool:
        """Return whether the load claimed an earlier version that was not reassigned to another load after a crash."""
        claimed_version = (
            int(self._loads.read(f"by_id/{load_id}"))
            if self._loads.exists(f"by_id/{load_id}")
            else version
        )
        return (
            claimed_version < version
            and self._loads.read(f"by_version/{claimed_version}").decode() == load_id
        )

    def _changes(self, pings: DataFrame, version: int) -> DataFrame:
        """Return each new or updated ``ping``, with the version it supersedes, if any, as ``replaced``."""
        candidates = pings.selectExpr(
            "ping_id", f"{_VERSION_EXPR} AS ping", "true AS is_new"
        )
        if version > 0:
            # Find resent pings by ID alone. Materialized IDs have a known size, so small sets can be broadcast.
            incoming_ids = materialize(pings.select("ping_id"))
            existing_ids = materialize(
                self._counted.history(among=incoming_ids, before=version).select(
                    "ping_id"
                )
            )
            stored_versions = self._counted.read(among=existing_ids, before=version)
            candidates = candidates.union(
                stored_versions.selectExpr("ping_id", "ping", "false AS is_new")
            )
        latest = candidates.groupBy("ping_id").agg(
            F.expr("max(IF(is_new, ping, NULL)) AS exact"),
            F.expr("max(IF(is_new, NULL, ping)) AS replaced"),
        )
        coarsened = latest.selectExpr(
            "ping_id",
            f"{_coarsened_version_expr('exact', self._precision)} AS ping",
            "replaced",
        )
        return coarsened.filter("replaced IS NULL OR ping > replaced")

    def _totals(self, weighted_pings: DataFrame, version: int) -> DataFrame:
        """Return updated rows for affected intersections, adding or retracting each ``ping`` by its ``weight``."""
        deltas = weighted_pings.filter("ping IS NOT NULL").selectExpr(
            "ping.intersection_id",
            "weight AS ping_count",
            *self._terms("lat"),
            *self._terms("lon"),
        )
        contributions = deltas.selectExpr("*", "true AS touched")
        if version > 0:
            contributions = contributions.union(
                self._heatmap.read().selectExpr(*deltas.columns, "false AS touched")
            )
        sums = [F.expr(f"sum({name}) AS {name}") for name in deltas.columns[1:]]
        totals = (
            contributions.groupBy("intersection_id")
            .agg(*sums, F.expr("bool_or(touched) AS touched"))
            .filter("touched")
        )
        return totals.selectExpr(
            *deltas.columns, self._centroid("lat"), self._centroid("lon")
        )

    def _terms(self, axis: str) -> list[str]:
        """Split a coordinate into retractable SQL sum terms. NaN counts as both infinities, since they sum to NaN."""
        value = f"ping.{axis}"
        grid_units = to_grid_units(f"ping.{axis}", self._precision)
        in_range = f"abs({grid_units}) < 1e15"
        return [
            f"nvl2({value}, weight, 0) AS {axis}_count",
            f"CAST(IF({in_range}, bigint({grid_units}), 0) AS DECIMAL(16)) * weight AS {axis}_steps",
            f"IF(NOT {in_range} AND abs({value}) < double('Infinity'), {value} * weight, 0) AS {axis}_huge",
            f"IF({value} >= double('Infinity'), weight, 0) AS {axis}_plus_infinite",
            f"IF(isnan({value}) OR {value} = double('-Infinity'), weight, 0) AS {axis}_minus_infinite",
        ]

    def _centroid(self, axis: str) -> str:
        sum_expr = f"""double({axis}_steps) / 1e{self._precision} + {axis}_huge
            + IF({axis}_plus_infinite > 0, double('Infinity'), 0)
            - IF({axis}_minus_infinite > 0, double('Infinity'), 0)"""
        return (
            f"IF({axis}_count > 0, ({sum_expr}) / ping_count, NULL) AS centroid_{axis}"
        )
