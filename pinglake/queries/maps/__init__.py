"""Geospatial queries: ping heatmaps, re-identification risk, and the accuracy of the intersection register."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.operators import heatmaps, hexagons, privacy, register
from pinglake.operators.skew import lookup_join
from pinglake.sources.tables import read_table
from pinglake.workspace import materialize


def top_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten intersections by device count for each region and day."""
    return heatmaps.rank_busiest_intersections(read_table(spark, data_dir, "pings"))


def grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ping, incident and device density on grids of one, two and three decimal places."""
    return heatmaps.grid_density(read_table(spark, data_dir, "pings"))


def hex_cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per H3 cell at resolution 9, for maps and for joins with external data."""
    return hexagons.hex_density(read_table(spark, data_dir, "pings"))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense cells into hotspots of arbitrary shape."""
    return heatmaps.find_hotspots(read_table(spark, data_dir, "pings"))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices that remain uniquely identifiable at one to four decimal places."""
    return privacy.compute_singling_out_risk(read_table(spark, data_dir, "pings"))


def publishable_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a k-anonymous daily heatmap for publication, coarsening cells until each has at least five devices."""
    return privacy.build_k_anonymous_heatmap(read_table(spark, data_dir, "pings"))


def register_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each intersection's registered position to the median position of its pings."""
    return register.compute_position_offsets(
        read_table(spark, data_dir, "pings"),
        read_table(spark, data_dir, "intersections"),
    )


def nearest_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pings with a missing or unknown intersection to the nearest registered one within 100 m."""
    intersections = read_table(spark, data_dir, "intersections")
    pings = read_table(spark, data_dir, "pings").select(
        "ping_id", "event_ts", "intersection_id", "lat", "lon"
    )
    unmatched_pings = lookup_join(
        pings, intersections.select("intersection_id"), ["intersection_id"], "left_anti"
    )
    enriched_pings = register.with_nearest_intersection(
        materialize(unmatched_pings), intersections
    )
    return enriched_pings.select(
        "ping_id", "event_ts", "intersection_id", "nearest_id", "distance_m"
    )
