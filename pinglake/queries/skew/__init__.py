"""Queries for detecting and handling data skew, where one intersection accounts for a large share of pings."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.times import utc_date
from pinglake.operators import heatmaps, sketches
from pinglake.operators.partitions import measure_partition_skew, with_partition_columns
from pinglake.operators.register import with_registry_columns
from pinglake.operators.skew import (
    SALT_BUCKETS,
    Measure,
    aggregate,
    with_skew_metrics,
    spread,
)
from pinglake.operators.traffic import VALID_SPEED_EXPR, compute_peak_volume
from pinglake.plans.curate import write_heatmap
from pinglake.session import task_count
from pinglake.sources.curated import PARTITION_COLUMNS
from pinglake.sources.parquet import save
from pinglake.sources.tables import ROW_HASH_EXPR, read_table
from pinglake.workspace import create_scratch_folder

_SPEED_MEASURES = {
    "ping_count": Measure("count"),
    "incident_count": Measure("count", "incident_type"),
    "speed_count": Measure("count", VALID_SPEED_EXPR),
    "speed_sum": Measure("sum", VALID_SPEED_EXPR),
    "avg_speed": Measure("avg", VALID_SPEED_EXPR),
}


def intersection_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a heatmap with the ping count and centroid of each intersection."""
    heatmap_df = heatmaps.heatmap(read_table(spark, data_dir, "pings"))
    return write_heatmap(
        heatmap_df, create_scratch_folder(spark, "curated").path("pings")
    )


def salted_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial counts and sums in 64 salt buckets per intersection. They merge exactly into the heatmap."""
    return heatmaps.heatmap_partials(
        read_table(spark, data_dir, "pings"), ROW_HASH_EXPR
    )


def heatmap_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the salted partial aggregates, overwrite the heatmap, and return the stored result."""
    heatmap_df = heatmaps.merge_partials(salted_partials(spark, data_dir))
    return write_heatmap(
        heatmap_df, create_scratch_folder(spark, "curated").path("pings")
    )


def skew_safe_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and correctly weighted speeds by intersection and day."""
    pings = read_table(spark, data_dir, "pings").selectExpr(
        "*", f"{utc_date('event_ts')} AS event_date"
    )
    return aggregate(pings, ["intersection_id", "event_date"], _SPEED_MEASURES)


def salted_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and speeds by agency and region, using two-stage salting for these few, very large groups."""
    return aggregate(
        read_table(spark, data_dir, "pings"),
        ["agency", "region"],
        _SPEED_MEASURES,
        SALT_BUCKETS,
    )


def salted_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition pings with a salt so that each curated partition is spread across up to 64 tasks."""
    pings = with_partition_columns(read_table(spark, data_dir, "pings"))
    return spread(
        pings.select("ping_id", "intersection_id", *PARTITION_COLUMNS),
        PARTITION_COLUMNS,
        task_count(spark),
    )


def skew_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ping with its intersection's attributes from the registry."""
    pings = read_table(spark, data_dir, "pings").select(
        "ping_id", "event_ts", "intersection_id"
    )
    registry = read_table(spark, data_dir, "intersections").withColumnRenamed(
        "region", "register_region"
    )
    registry_cols = ("register_region", "streets", "control_type", "lanes")
    return with_registry_columns(pings, registry, *registry_cols).select(
        *pings.columns, "registered", *registry_cols
    )


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intersections with more than five times the median ping count."""
    counts = aggregate(
        read_table(spark, data_dir, "pings"),
        ["intersection_id"],
        {"ping_count": Measure("count")},
    )
    return with_skew_metrics(counts, "ping_count").filter("skewed").drop("skewed")


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which curated partitions are skewed and which intersection causes the skew."""
    return measure_partition_skew(read_table(spark, data_dir, "pings"))


def peak_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each intersection's busiest rolling 24-hour window."""
    return compute_peak_volume(read_table(spark, data_dir, "pings"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intersections with at least 1% of a day's delivered pings, using a fixed-size sketch."""
    return sketches.find_frequent_intersections(read_table(spark, data_dir, "pings"))


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a device sketch per region and day, then estimate distinct counts and their rollups from the sketches."""
    stored = save(
        sketches.build_device_sketches(read_table(spark, data_dir, "pings")),
        create_scratch_folder(spark, "sketches").uri,
    )
    return sketches.estimate_distinct_devices(stored)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail ingestion latency for each agency."""
    return sketches.estimate_delay_quantiles(read_table(spark, data_dir, "pings"))


def balanced_ping_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 100 pings per intersection."""
    pings = read_table(spark, data_dir, "pings")
    hashed_pings = pings.selectExpr(
        "intersection_id", "ping_id", "event_ts", f"{ROW_HASH_EXPR} AS draw"
    )
    return sketches.stratified_sample(hashed_pings, "intersection_id", "draw")
