"""Intersection registry joins: ping enrichment, data quality checks, position offsets and nearest-neighbour search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.geo import (
    DEFAULT_PRECISION,
    EARTH_RADIUS_M,
    grid_index,
    distance_m,
    unit_vector,
    is_valid_position,
)
from pinglake.functions.times import DAY, shift_timestamp
from pinglake.operators.skew import lookup_join

QUALITY_RULES = {
    "no_time": "event_ts IS NULL",
    "bad_clock": f"event_ts > received_at OR event_ts < {shift_timestamp('received_at', -30 * DAY)}",
    "no_position": "lat IS NULL OR lon IS NULL",
    "out_of_range": f"lat IS NOT NULL AND lon IS NOT NULL AND NOT {is_valid_position()}",
    "zero_position": "lat = 0 AND lon = 0",
    "no_intersection": "nvl(intersection_id, '') = ''",
    "unknown_intersection": "intersection_id != '' AND NOT registered",
    "no_region": "nvl(region, '') = ''",
    "wrong_region": "region != '' AND region != register_region",
}
"""Data quality rules, as SQL failure conditions on a ping and its registry entry."""


def with_registry_columns(
    pings: DataFrame, intersections: DataFrame, *columns: str
) -> DataFrame:
    """Add ``registered`` and the given registry columns to every ping. Ids must match exactly."""
    registry = intersections.selectExpr(
        "intersection_id", "true AS registered", *columns
    )
    return lookup_join(pings, registry, ["intersection_id"]).fillna(
        {"registered": False}
    )


def with_quality_faults(pings: DataFrame, intersections: DataFrame) -> DataFrame:
    """Add ``faults``: the names of all ``QUALITY_RULES`` that a ping fails, or null if it passes them all."""
    fault_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in QUALITY_RULES.items()
    )
    enriched = with_registry_columns(pings, intersections, "region AS register_region")
    return enriched.selectExpr(
        *pings.columns,
        f"split(nullif(concat_ws(',', {fault_exprs}), ''), ',') AS faults",
    )


def compute_position_offsets(
    pings: DataFrame,
    intersections: DataFrame,
    tolerance_m: float = 200,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Compute the distance between each intersection's registered position and the median position of its pings.

    The medians are exact. They are computed from counts per grid index, which has bounded cardinality.
    """
    cell_counts = (
        pings.filter(f"intersection_id IS NOT NULL AND {is_valid_position()}")
        .groupBy(
            "intersection_id",
            F.expr(f"{grid_index('lat', precision)} AS y"),
            F.expr(f"{grid_index('lon', precision)} AS x"),
        )
        .count()
    )
    medians = cell_counts.groupBy("intersection_id").agg(
        F.expr("sum(count) AS ping_count"),
        F.expr(f"percentile(y, 0.5, count) / 1e{precision} AS median_lat"),
        F.expr(f"percentile(x, 0.5, count) / 1e{precision} AS median_lon"),
    )
    offset = f"IF({is_valid_position()}, {distance_m('median_lat', 'median_lon', 'lat', 'lon')}, NULL)"
    return (
        medians.join(intersections, "intersection_id")
        .selectExpr(*medians.columns, f"{offset} AS offset_m")
        .selectExpr("*", f"offset_m > {tolerance_m} AS misplaced")
    )


def with_nearest_intersection(
    pings: DataFrame, intersections: DataFrame, max_distance_m: float = 100
) -> DataFrame:
    """Add ``nearest_id`` and ``distance_m`` for the nearest intersection within ``max_distance_m`` of each ping.

    The spatial index is a 3D grid of cubes a few hundred metres wide. Each intersection is indexed in every cube its
    search radius overlaps (at most eight), so a ping is only compared with candidates in its own cube. The search is
    exact everywhere, including at the poles and the antimeridian.
    """
    radius = 1.001 * max_distance_m / EARTH_RADIUS_M
    cube_size = 4 * radius
    axes = dict(zip(("_cube_x", "_cube_y", "_cube_z"), unit_vector("lat", "lon")))

    sites = (
        intersections.filter(is_valid_position())
        .groupBy("lat", "lon")
        .agg(F.expr("min(intersection_id) AS id"))
    )
    for cube, axis in axes.items():
        cube_range = f"sequence(floor(({axis} - {radius}D) / {cube_size}D), floor(({axis} + {radius}D) / {cube_size}D))"
        sites = sites.selectExpr("*", f"explode({cube_range}) AS {cube}")
    spatial_index = sites.groupBy(*axes).agg(
        F.expr("collect_list(struct(id, lat, lon)) AS _sites")
    )

    indexed_pings = pings.selectExpr(
        "*",
        *(
            f"IF({is_valid_position()}, floor({axis} / {cube_size}D), NULL) AS {cube}"
            for cube, axis in axes.items()
        ),
    )
    distance_fn = f"site -> struct({distance_m('lat', 'lon', 'site.lat', 'site.lon')} AS metres, site.id AS id)"
    nearest_expr = f"array_min(filter(transform(_sites, {distance_fn}), site -> site.metres <= {max_distance_m}))"
    return (
        lookup_join(indexed_pings, spatial_index, list(axes))
        .selectExpr(*pings.columns, f"{nearest_expr} AS _closest")
        .selectExpr(
            *pings.columns, "_closest.id AS nearest_id", "_closest.metres AS distance_m"
        )
    )
