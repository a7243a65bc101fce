"""Next-day ping volume forecast per region and hour."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import utc_date, utc_hour
from pinglake.operators.skew import SKEW_FACTOR
from pinglake.workspace import materialize

_MIN_SPIKE_SHARE = 0.05


def _compute_spike_weights(training: DataFrame, days: int) -> DataFrame:
    """Return intersection-days with a volume spike, each with the ``weight`` that scales it back to normal."""
    daily = training.groupBy("region", "intersection_id", "day").agg(
        F.expr("sum(pings) AS pings")
    )
    window = "OVER (PARTITION BY region, intersection_id)"
    return (
        daily.selectExpr(
            "*", f"IF(count(*) {window} = {days}, min(pings) {window}, 0) AS quietest"
        )
        .filter(f"pings > {SKEW_FACTOR} * quietest")
        .join(
            daily.groupBy("region", "day").agg(F.expr("sum(pings) AS region_pings")),
            ["region", "day"],
        )
        .filter(f"pings > {_MIN_SPIKE_SHARE} * region_pings")
        .selectExpr("region", "intersection_id", "day", "quietest / pings AS weight")
    )


def _fit_hourly_profile(hourly: DataFrame) -> str:
    """Return a SQL expression for the share of daily pings in a row's hour, pooled across all regions."""
    totals = dict(hourly.groupBy("event_hour").sum("mean").collect())
    daily_total = math.fsum(totals.values()) or 1
    return f"array({', '.join(f'{totals.get(hour, 0) / daily_total!r}D' for hour in range(24))})[event_hour]"


def _estimate_shrinkage_weight(fitted: DataFrame, days: int) -> float:
    """Estimate the fraction of regional deviation from the pooled profile not explained by day-to-day noise."""
    noise = f"try_divide(sum(mean_square - mean * mean), {days - 1})"
    return fitted.selectExpr(
        f"least(greatest(1 - try_divide({noise}, sum(pow(mean - shared, 2))), 0), 1)"
    ).first()[0]


def forecast_volume(
    pings: DataFrame, target_day: date, training_days: int = 2
) -> DataFrame:
    """Forecast ``target_day`` from the preceding days, returning predicted, actual and baseline (mean) counts.

    One-off spikes are downweighted first because they have no predictive value. Each region's daily volume is then
    distributed using an hourly profile pooled across all regions. Regional deviations from that profile are scaled
    by a shrinkage weight that reflects how consistently such deviations recur in the training data.
    """
    counts = materialize(
        pings.selectExpr(
            "region",
            "nvl(intersection_id, '') AS intersection_id",
            f"datediff({utc_date('event_ts')}, DATE '{target_day}') AS day",
            f"{utc_hour('event_ts')} AS event_hour",
        )
        .filter(f"region != '' AND day BETWEEN {-training_days} AND 0")
        .groupBy("region", "intersection_id", "day", "event_hour")
        .agg(F.expr("count(*) AS pings"))
    )
    training = counts.filter("day < 0")
    all_hours = (
        training.select("region")
        .distinct()
        .selectExpr("region", "explode(sequence(0, 23)) AS event_hour")
    )
    hourly = (
        counts.join(
            _compute_spike_weights(training, training_days),
            ["region", "intersection_id", "day"],
            "left",
        )
        .groupBy("region", "event_hour", "day")
        .agg(
            F.expr("sum(pings) AS pings"),
            F.expr("sum(IF(day < 0, pings * nvl(weight, 1), 0)) AS ordinary"),
        )
        .groupBy("region", "event_hour")
        .agg(
            F.expr("sum(IF(day = 0, pings, 0)) AS actual_count"),
            F.expr(f"sum(IF(day < 0, pings, 0)) / {training_days} AS baseline_count"),
            F.expr(f"sum(ordinary) / {training_days} AS mean"),
            F.expr(f"sum(ordinary * ordinary) / {training_days} AS mean_square"),
        )
    )
    hourly = materialize(
        all_hours.join(hourly, ["region", "event_hour"], "left").fillna(0)
    )
    fitted = hourly.selectExpr(
        "*",
        f"sum(mean) OVER (PARTITION BY region) * {_fit_hourly_profile(hourly)} AS shared",
    )
    predicted = f"shared + {_estimate_shrinkage_weight(fitted, training_days)!r}D * (mean - shared) AS predicted_count"
    return fitted.selectExpr(
        "region", "event_hour", "actual_count", "baseline_count", predicted
    )
