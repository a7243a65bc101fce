"""Ping density aggregations by intersection, grid cell and arbitrarily shaped hotspot."""

from collections.abc import Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.geo import (
    DEFAULT_PRECISION,
    grid_index,
    to_grid_units,
    is_valid_position,
)
from pinglake.functions.times import utc_date
from pinglake.operators.graphs import connected_components
from pinglake.operators.privacy import grid_cells_expr
from pinglake.operators.skew import SALT_BUCKETS
from pinglake.workspace import materialize


def _coordinate_sum(axis: str, precision: int) -> str:
    return f"sum({to_grid_units(axis, precision)}) / 1e{precision}"


def heatmap_aggregates(
    precision: int = DEFAULT_PRECISION, skip_null_coords: bool = False
) -> list[Column]:
    """Return aggregate expressions for the ping count and the centroid of the rounded positions.

    Coordinate sums are divided by the total row count so centroids can be merged using ``ping_count`` alone. Null
    coordinates therefore bias the centroid towards zero, unless ``skip_null_coords`` excludes them from the divisor.
    """
    centroids = (
        f"{_coordinate_sum(axis, precision)} / count({axis if skip_null_coords else '*'}) AS centroid_{axis}"
        for axis in ("lat", "lon")
    )
    return [F.expr("count(*) AS ping_count"), *map(F.expr, centroids)]


def heatmap(
    pings: DataFrame, precision: int = DEFAULT_PRECISION, skip_null_coords: bool = False
) -> DataFrame:
    """Aggregate pings by ``intersection_id``. Each task shuffles one partial aggregate per key, regardless of skew."""
    return pings.groupBy("intersection_id").agg(
        *heatmap_aggregates(precision, skip_null_coords)
    )


def heatmap_partials(
    pings: DataFrame,
    row_hash: str,
    buckets: int = SALT_BUCKETS,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Compute partial counts and sums per intersection and salt. ``row_hash`` is a deterministic per-row hash."""
    return (
        pings.selectExpr(
            "intersection_id",
            "lat",
            "lon",
            f"CAST(pmod({row_hash}, {buckets}) AS INT) AS salt",
        )
        .groupBy("intersection_id", "salt")
        .agg(
            F.expr("count(*) AS partial_pings"),
            *(
                F.expr(f"{_coordinate_sum(axis, precision)} AS partial_sum_{axis}")
                for axis in ("lat", "lon")
            ),
        )
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates from one or more runs into a heatmap."""
    return partials.groupBy("intersection_id").agg(
        F.expr("sum(partial_pings) AS ping_count"),
        *(
            F.expr(f"sum(partial_sum_{axis}) / sum(partial_pings) AS centroid_{axis}")
            for axis in ("lat", "lon")
        ),
    )


def grid_density(pings: DataFrame, precisions: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Count pings, incident reports and distinct devices per grid cell, at several zoom levels in one pass."""
    return (
        pings.filter(is_valid_position())
        .selectExpr(
            "device_id",
            "incident_type IS NOT NULL AS is_incident",
            grid_cells_expr(precisions),
        )
        .groupBy("decimals", "cell_y", "cell_x")
        .agg(
            F.expr("count(*) AS ping_count"),
            F.expr("count_if(is_incident) AS incident_count"),
            F.expr("count(DISTINCT device_id) AS device_count"),
        )
    )


def rank_busiest_intersections(pings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top intersections per region and day, ranked by distinct devices, then by ping count.

    Spark applies the ``top_n`` limit within each task before the window shuffle, so large regions are no bottleneck.
    """
    counts = (
        pings.filter("event_ts IS NOT NULL AND region != '' AND intersection_id != ''")
        .groupBy(
            "region", F.expr(f"{utc_date('event_ts')} AS event_date"), "intersection_id"
        )
        .agg(
            F.expr("count(DISTINCT device_id) AS device_count"),
            F.expr("count(*) AS ping_count"),
        )
    )
    window = "PARTITION BY region, event_date ORDER BY device_count DESC, ping_count DESC, intersection_id"
    return (
        counts.selectExpr("*", f"row_number() OVER ({window}) AS place")
        .filter(f"place <= {top_n}")
        .select(
            "region",
            "event_date",
            "place",
            "intersection_id",
            "device_count",
            "ping_count",
        )
    )


def _label_tile_components(cells: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Flood-fill each square tile, setting ``patch`` to the smallest ``cell_id`` in the cell's local component.

    Tiles overlap by ``radius``, so every pair of neighbouring cells shares a tile. A cell in an overlap is returned
    once per tile, and ``is_home`` is true for exactly one of those rows.
    """
    offsets = list(product(range(-radius, radius + 1), repeat=2))

    def flood_fill(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("cell_id")
        coords = list(zip(tile["y"].to_pylist(), tile["x"].to_pylist()))
        labels = dict.fromkeys(coords)
        for start, cell_id in zip(coords, tile["cell_id"].to_pylist()):
            stack = [start]
            while stack:
                y, x = stack.pop()
                if labels[y, x] is None:
                    labels[y, x] = cell_id
                    stack += [
                        neighbour
                        for dy, dx in offsets
                        if (neighbour := (y + dy, x + dx)) in labels
                    ]
        label_array = pa.array(list(labels.values()), pa.int64())
        return tile.drop_columns(["tile_y", "tile_x"]).append_column(
            "patch", label_array
        )

    for axis in ("y", "x"):
        tiles = f"sequence(floor(({axis} - {radius}) / {tile_size}), floor({axis} / {tile_size}))"
        cells = cells.selectExpr("*", f"explode({tiles}) AS tile_{axis}")
    return (
        cells.selectExpr(
            "*",
            f"tile_y = floor(y / {tile_size}) AND tile_x = floor(x / {tile_size}) AS is_home",
        )
        .groupBy("tile_y", "tile_x")
        .applyInArrow(
            flood_fill,
            "y INT, x INT, pings BIGINT, cell_id BIGINT, is_home BOOLEAN, patch BIGINT",
        )
    )


def find_hotspots(
    pings: DataFrame,
    min_pings: int = 5,
    radius: int = 2,
    precision: int = DEFAULT_PRECISION,
    tile_size: int = 256,
) -> DataFrame:
    """Cluster dense grid cells into hotspots by transitively linking those within ``radius`` cells of each other.

    Components are first labelled within tiles of bounded size. Only the few that cross tile boundaries go through
    distributed connected components. Each hotspot is identified by its smallest cell.
    """
    dense_cells = (
        pings.filter(is_valid_position())
        .groupBy(
            F.expr(f"{grid_index('lat', precision)} AS y"),
            F.expr(f"{grid_index('lon', precision)} AS x"),
        )
        .agg(F.expr("count(*) AS pings"))
        .filter(f"pings >= {min_pings}")
        .selectExpr("*", "shiftleft(bigint(y), 32) + x AS cell_id")
    )
    labelled = materialize(_label_tile_components(dense_cells, radius, tile_size))
    primary_cells = labelled.filter("is_home")
    halo_cells = labelled.filter("NOT is_home").selectExpr("cell_id", "patch AS src")
    components = connected_components(
        halo_cells.join(primary_cells.selectExpr("cell_id", "patch AS dst"), "cell_id")
    )
    return (
        primary_cells.join(
            components.withColumnRenamed("node", "patch"), "patch", "left"
        )
        .groupBy(F.expr("nvl(component, patch) AS hotspot"))
        .agg(
            F.expr("min_by(y, cell_id) AS anchor_y"),
            F.expr("min_by(x, cell_id) AS anchor_x"),
            F.expr("count(*) AS cell_count"),
            F.expr("sum(pings) AS ping_count"),
            F.expr(f"sum(y * pings) / sum(pings) / 1e{precision} AS centroid_lat"),
            F.expr(f"sum(x * pings) / sum(pings) / 1e{precision} AS centroid_lon"),
        )
        .drop("hotspot")
    )
