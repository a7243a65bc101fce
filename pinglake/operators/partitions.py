"""Region and hour partition columns for pings, and reports on partition skew and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import (
    HOUR,
    hour_start,
    shift_timestamp,
    utc_date,
    utc_hour,
)
from pinglake.operators.ordered import rank_values, value_at_rank
from pinglake.operators.skew import SKEW_FACTOR, with_skew_metrics
from pinglake.sources.curated import PARTITION_COLUMNS
from pinglake.workspace import materialize


def with_partition_columns(pings: DataFrame) -> DataFrame:
    """Add UTC ``event_date`` and ``event_hour``. Empty regions become null, as partition values cannot be empty."""
    partition_exprs = ("nullif(region, '')", utc_date("event_ts"), utc_hour("event_ts"))
    return pings.withColumns(dict(zip(PARTITION_COLUMNS, map(F.expr, partition_exprs))))


def measure_partition_skew(
    pings: DataFrame, skew_factor: float = SKEW_FACTOR
) -> DataFrame:
    """Report each partition's size relative to the median, and the intersection that contributes the most rows."""
    intersection_counts = (
        with_partition_columns(pings)
        .groupBy(*PARTITION_COLUMNS, "intersection_id")
        .count()
    )
    partition_sizes = intersection_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("sum(count) AS ping_count"),
        F.expr(
            "min(nvl2(intersection_id, struct(-count AS deficit, intersection_id), NULL)) AS top"
        ),
    )
    return with_skew_metrics(
        materialize(partition_sizes), "ping_count", skew_factor
    ).selectExpr(
        *PARTITION_COLUMNS,
        "ping_count",
        "top.intersection_id AS top_intersection_id",
        "nvl(-top.deficit, 0) AS top_count",
        "skew_ratio",
        "skewed",
    )


def measure_partition_lateness(
    pings: DataFrame, late_after_s: int = 4 * HOUR, percentile: int = 95
) -> DataFrame:
    """Report the late row count, the arrival time at ``percentile`` and the last arrival time per region and hour."""
    keys = ["region", "hour_start"]
    # Null and empty regions form one group. Use an empty string until after the join, as null join keys never match.
    arrivals = pings.filter("event_ts IS NOT NULL").selectExpr(
        "nvl(region, '') AS region",
        f"{hour_start('event_ts')} AS hour_start",
        "feed_key",
        "received_at",
    )
    arrivals = materialize(
        arrivals.groupBy(*arrivals.columns).agg(F.expr("count(*) AS pings"))
    )
    totals = arrivals.groupBy(*keys).agg(
        F.expr("sum(pings) AS ping_count"),
        F.expr("count(DISTINCT feed_key) AS feed_count"),
        F.expr(
            f"sum(IF(received_at > {shift_timestamp('hour_start', late_after_s)}, pings, 0)) AS late_count"
        ),
    )
    percentile_expr = value_at_rank(
        f"(group_size * {percentile} + 99) DIV 100", "received_at"
    )
    completion_times = (
        rank_values(arrivals, keys, "received_at", weight="pings")
        .groupBy(*keys)
        .agg(
            F.expr(f"{percentile_expr} AS mostly_complete_at"),
            F.expr("max(received_at) AS complete_at"),
        )
    )
    return totals.join(completion_times, keys).withColumn(
        "region", F.expr("nullif(region, '')")
    )
