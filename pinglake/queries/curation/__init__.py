"""Queries that build the curated table from staged lines or typed pings, maintain it, and read from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.functions.text import literal
from pinglake.operators.feed_reports import profile_fields
from pinglake.operators.heatmaps import heatmap
from pinglake.operators.partitions import (
    measure_partition_lateness,
    with_partition_columns,
)
from pinglake.operators.privacy import coarsen_coordinates
from pinglake.plans import layout, maintenance, quality
from pinglake.plans.corrections import IncrementalHeatmap, upsert
from pinglake.plans.curate import curate, curated_rows, heatmap_location, write_heatmap
from pinglake.plans.erasure import erase_devices
from pinglake.plans.evolution import EvolvingTable, get_field_as
from pinglake.session import ensure_min_parallelism
from pinglake.sources.curated import PARTITION_COLUMNS, PARTITION_ID_EXPR, CuratedTable
from pinglake.sources.lines import read_lines, write_lines
from pinglake.sources.ping_json import parse_pings
from pinglake.sources.tables import read_table
from pinglake.streaming.backfill import split_by_day
from pinglake.workspace import create_scratch_folder

WATCHED_INTERSECTIONS = ("JX-00000002", "JX-00000017", "JX-00000029", "JX-99999999")
ERASED_DEVICES = (7000000001, 10100000002, 10100000005, 999)
VIEWPORTS = {
    "block": layout.BoundingBox(south=41.0, north=41.001, west=-110.0, east=-109.998),
    "town": layout.BoundingBox(south=40.95, north=41.05, west=-110.05, east=-109.95),
    "corridor": layout.BoundingBox(south=40.9, north=41.2, west=-104.5, east=-97.5),
}

_POSITION_COLUMNS = ("event_ts", "lat", "lon", "intersection_id")


def _prepare_staging_folder(spark: SparkSession, data_dir: str) -> str:
    location = create_scratch_folder(spark, "staging").uri
    write_lines(read_table(spark, data_dir, "staged_lines"), location)
    return location


def _create_empty_table(spark: SparkSession) -> CuratedTable:
    return CuratedTable(spark, create_scratch_folder(spark, "curated").path("pings"))


def _create_loaded_table(spark: SparkSession, data_dir: str) -> CuratedTable:
    table = _create_empty_table(spark)
    table.append(curated_rows(read_table(spark, data_dir, "pings")))
    return table


def _get_daily_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    pings = read_table(spark, data_dir, "pings")
    return list(split_by_day(pings, "received_at").values()) or [pings]


def _build_daily_filters(spark: SparkSession, data_dir: str) -> list[dict]:
    """Build ``read_lines`` filters for each staging date folder, in order, that list and read only that date."""
    date_expr = "split_part(file_key, '/', 3)"
    dates = (
        read_table(spark, data_dir, "staged_lines")
        .selectExpr(date_expr)
        .distinct()
        .collect()
    )

    def build_filters(date: str) -> dict:
        return {
            "file_filter": f"{date_expr} = {literal(date)}",
            "folder_filter": lambda key: key.split("/")[2:3] in ([], [date]),
        }

    return [build_filters(date) for (date,) in sorted(dates) or [("",)]]


def _join_on_intersection(
    left: DataFrame, right: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``intersection_id`` using null-safe equality."""
    renamed = right.withColumnRenamed("intersection_id", "other_id")
    joined = left.join(renamed, F.expr("intersection_id <=> other_id"), how)
    return joined.withColumn(
        "intersection_id", F.coalesce("intersection_id", "other_id")
    ).drop("other_id")


def curate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curation job on the staged JSON Lines files, and return the curated table."""
    table = _create_empty_table(spark)
    curate(spark, _prepare_staging_folder(spark, data_dir), table.uri)
    detail_columns = ("speed_kmh", "incident_type", "accuracy_m")
    return table.read().select(
        "ping_id", "device_id", *_POSITION_COLUMNS, *detail_columns, *PARTITION_COLUMNS
    )


def curate_successive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each date folder in order, and compare the accumulated table with the last run's heatmap."""
    source = _prepare_staging_folder(spark, data_dir)
    table = _create_empty_table(spark)
    for filters in _build_daily_filters(spark, data_dir):
        curate(spark, source, table.uri, **filters)
    curated_counts = (
        table.read().groupBy("intersection_id").agg(F.count("*").alias("curated_count"))
    )
    return _join_on_intersection(
        curated_counts, spark.read.parquet(heatmap_location(table.uri))
    )


def curated_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each day, adding new fields as typed columns, and read the agency-specific fields across all days."""
    source = _prepare_staging_folder(spark, data_dir)
    table = EvolvingTable(_create_empty_table(spark))
    for filters in _build_daily_filters(spark, data_dir):
        table.curate(read_lines(spark, source, **filters))
    pings = table.read()
    field_types = {
        "accuracy_m": "bigint",
        "unit.firmware": "string",
        "unit.on_duty": "boolean",
        "flags": "array<string>",
        "moving": "boolean",
        "note": "string",
    }
    agency_columns = (
        get_field_as(pings, path, dtype).alias(path.replace(".", "_"))
        for path, dtype in field_types.items()
    )
    return pings.select("ping_id", "event_ts", "region", *agency_columns)


def ping_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged lines into typed pings, with the source file and raw text of each malformed line."""
    pings = parse_pings(read_lines(spark, _prepare_staging_folder(spark, data_dir)))
    bad_line_expr = "IF(status = 'malformed', line_text, NULL) AS bad_line"
    return pings.selectExpr(
        "file_key", "status", "ping_id", *_POSITION_COLUMNS, "region", bad_line_expr
    )


def ping_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types each agency sends, and when each was first seen."""
    return profile_fields(
        ensure_min_parallelism(read_table(spark, data_dir, "staged_lines"))
    )


def gps_anonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each ping's coordinates to three decimal places."""
    return coarsen_coordinates(read_table(spark, data_dir, "pings")).select(
        "ping_id", "device_id", *_POSITION_COLUMNS
    )


def time_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the curated partition columns for each ping."""
    return with_partition_columns(read_table(spark, data_dir, "pings")).select(
        "ping_id", "event_ts", *PARTITION_COLUMNS
    )


def curated_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarsen all pings, write them partitioned by region, date and hour, and return the stored table."""
    return (
        _create_loaded_table(spark, data_dir)
        .read()
        .select("ping_id", "device_id", *_POSITION_COLUMNS, *PARTITION_COLUMNS)
    )


def curated_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the curated table, and look up the watched intersections' pings using partition pruning."""
    table = _create_loaded_table(spark, data_dir)
    matched_pings = layout.lookup_pings(table, WATCHED_INTERSECTIONS)
    return matched_pings.select(
        "intersection_id", "ping_id", "event_ts", "lat", "lon", *PARTITION_COLUMNS
    )


def curated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily delivery into the curated table, replay the last one, and return the table."""
    table = _create_empty_table(spark)
    deliveries = _get_daily_deliveries(spark, data_dir)
    for delivery in (*deliveries, deliveries[-1]):
        upsert(table, delivery)
    return table.read().select(
        "ping_id", "received_at", *_POSITION_COLUMNS, *PARTITION_COLUMNS
    )


def curated_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily delivery and refresh the intersection index, replay the last one, and return the index."""
    table = _create_empty_table(spark)
    deliveries = _get_daily_deliveries(spark, data_dir)
    index = layout.intersection_index(table)
    for delivery in (*deliveries, deliveries[-1]):
        upsert(table, delivery)
        index.refresh()
    return index.read()


def heatmap_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily delivery into an incremental heatmap, replay the last one, and return the heatmap."""
    incremental_heatmap = IncrementalHeatmap(
        spark, create_scratch_folder(spark, "heatmap").uri
    )
    deliveries = _get_daily_deliveries(spark, data_dir)
    for delivery in (*deliveries, deliveries[-1]):
        incremental_heatmap.merge(delivery)
    return incremental_heatmap.read()


def device_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase devices from the curated table and its heatmap, and count erased and remaining pings per intersection."""
    table = _create_loaded_table(spark, data_dir)
    write_heatmap(heatmap(read_table(spark, data_dir, "pings")), table.uri)
    erased_counts = erase_devices(table, ERASED_DEVICES)
    remaining_counts = (
        table.read().groupBy("intersection_id").agg(F.count("*").alias("curated_count"))
    )
    counts = _join_on_intersection(erased_counts, remaining_counts, "full").fillna(0)
    return _join_on_intersection(
        counts, spark.read.parquet(heatmap_location(table.uri))
    )


def curated_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each daily delivery, compact the table, and return partition stats with file counts before and after."""
    table = _create_empty_table(spark)
    for delivery in _get_daily_deliveries(spark, data_dir):
        table.append(curated_rows(delivery))
    partition = F.expr(f"{PARTITION_ID_EXPR} AS partition")
    stats_before = (
        maintenance.compact(table)
        .groupBy(partition)
        .agg(F.count("*").alias("files_before"))
    )
    stats_after = (
        table.read()
        .groupBy(*PARTITION_COLUMNS, partition)
        .agg(
            F.expr("count(*) AS ping_count"),
            F.expr("count(DISTINCT feed_key) AS feed_count"),
            F.expr("min(event_ts) AS first_ts"),
            F.expr("max(event_ts) AS last_ts"),
            F.expr("count(DISTINCT _metadata.file_name) AS files_after"),
        )
    )
    stat_columns = (
        "ping_count",
        "feed_count",
        "first_ts",
        "last_ts",
        "files_before",
        "files_after",
    )
    return stats_after.join(stats_before, "partition").select(
        *PARTITION_COLUMNS, *stat_columns
    )


def double_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feeds that were loaded more than once, and count each feed's rows before and after."""
    table = _create_loaded_table(spark, data_dir)
    feeds = maintenance.repair_duplicate_loads(table)
    counts_after = (
        table.read().groupBy("feed_key").agg(F.count("*").alias("rows_after"))
    )
    return feeds.join(counts_after, "feed_key").select(
        "feed_key", "rows_before", "rows_after", "repaired"
    )


def late_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long after its hour each curated partition keeps receiving late data."""
    return measure_partition_lateness(read_table(spark, data_dir, "pings"))


def ping_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid pings separately, and count each type of data quality fault per agency."""
    pings, intersections = (
        read_table(spark, data_dir, name) for name in ("pings", "intersections")
    )
    return quality.compute_fault_shares(
        quality.split_by_quality(
            pings, intersections, create_scratch_folder(spark, "quality").uri
        )
    )


def zorder_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pings in Z-order, and count the stored pings per cell."""
    clustered = layout.write_clustered(
        read_table(spark, data_dir, "pings"),
        create_scratch_folder(spark, "clustered").uri,
    )
    return clustered.groupBy("z_value", "y", "x").agg(F.count("*").alias("ping_count"))


def bounding_box_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pings in Z-order, and summarize those in each map viewport by intersection."""
    clustered = layout.write_clustered(
        read_table(spark, data_dir, "pings"),
        create_scratch_folder(spark, "clustered").uri,
    )
    return (
        layout.filter_by_bounding_boxes(clustered, VIEWPORTS)
        .groupBy("box_name", "intersection_id")
        .agg(
            F.expr("count(*) AS ping_count"),
            F.expr("min(event_ts) AS first_ts"),
            F.expr("max(event_ts) AS last_ts"),
        )
    )
