"""Approximate aggregations and samples whose size is bounded regardless of input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import seconds_between, utc_date
from pinglake.operators.ordered import over
from pinglake.operators.partitions import with_partition_columns
from pinglake.operators.skew import SALT_BUCKETS

# Theta sketches of 2 ** 14 entries: at most 128 KiB each, with a standard error of 0.8%.
_SKETCH_LG_NOM_ENTRIES = 14


def build_device_sketches(pings: DataFrame) -> DataFrame:
    """Build a mergeable theta sketch of device IDs for each region and day.

    A theta sketch depends only on the set of IDs, unlike HyperLogLog estimators that are sensitive to input order.
    """
    valid_pings = with_partition_columns(
        pings.filter("device_id IS NOT NULL AND event_ts IS NOT NULL")
    )
    return valid_pings.groupBy("region", "event_date").agg(
        F.expr(f"theta_sketch_agg(device_id, {_SKETCH_LG_NOM_ENTRIES}) AS sketch")
    )


def estimate_distinct_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per region and day, per region, per day and overall from ``build_device_sketches``."""
    return (
        sketches.cube("region", "event_date")
        .agg(
            F.expr(
                "array('region_day', 'region', 'day', 'all')[int(grouping_id())] AS grain"
            ),
            F.expr(
                f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_LG_NOM_ENTRIES})) AS device_estimate"
            ),
        )
        .select("grain", "region", "event_date", "device_estimate")
    )


def find_frequent_intersections(pings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the heavy-hitter intersections for each received date.

    The result includes every intersection with at least ``min_share`` of the day's rows, and none with under half that.
    A frequent-items sketch with m counters has an error below 3.5 / m of the rows, here a tenth of ``min_share``.
    """
    top_k_expr = f"approx_top_k(intersection_id, {math.ceil(2 / min_share)}, {math.ceil(35 / min_share)})"
    return (
        pings.filter("intersection_id IS NOT NULL")
        .groupBy(F.expr(f"{utc_date('received_at')} AS received_date"))
        .agg(F.expr(f"{top_k_expr} AS frequent"), F.expr("count(*) AS day_rows"))
        .selectExpr(
            "received_date",
            "inline(frequent) AS (intersection_id, count_estimate)",
            "day_rows",
        )
        .filter(f"count_estimate >= {0.75 * min_share}D * day_rows")
    )


def estimate_delay_quantiles(
    pings: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate event-to-arrival delay quantiles per agency, with a relative rank error of at most 1 / ``accuracy``."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        pings.filter("event_ts <= received_at")
        .selectExpr("agency", f"{seconds_between('event_ts', 'received_at')} AS delay")
        .groupBy("agency")
        .agg(
            F.expr("count(*) AS ping_count"),
            F.expr(f"percentile_approx(delay, array({fractions}), {accuracy}) AS q"),
        )
        .selectExpr(
            "agency",
            "ping_count",
            *(f"q[{i}] AS p{percentile}_s" for i, percentile in enumerate(percentiles)),
        )
    )


def stratified_sample(
    df: DataFrame, key: str, random_column: str, size: int = 100
) -> DataFrame:
    """Sample up to ``size`` rows per ``key``, adding ``group_count`` and a sampling ``weight`` that sums to it.

    Selects the rows with the lowest ``random_column``, which must hold deterministic pseudo-random numbers. Each task
    emits only its local top rows, and these are reduced in salted groups before the final ranking per key.
    """

    def limit_per_group(candidates: DataFrame, group_keys: list[str]) -> DataFrame:
        ranked = candidates.selectExpr(
            "*", f"row_number() {over(group_keys, [random_column])} AS _place"
        )
        return ranked.filter(f"_place <= {size}").drop("_place")

    salted = df.selectExpr("*", f"pmod(spark_partition_id(), {SALT_BUCKETS}) AS _heat")
    sampled = limit_per_group(limit_per_group(salted, [key, "_heat"]), [key])
    group_counts = df.groupBy(F.col(key).alias("_key")).agg(
        F.expr("count(*) AS group_count")
    )
    return sampled.join(group_counts, F.expr(f"{key} <=> _key")).selectExpr(
        *df.drop(random_column).columns,
        "group_count",
        f"group_count / least(group_count, {size}) AS weight",
    )
