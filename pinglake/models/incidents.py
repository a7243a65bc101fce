"""Incident detection from traffic features alone, used to find unreported incidents."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import hour_start, seconds_between, utc_date, utc_hour
from pinglake.operators.traffic import VALID_SPEED_EXPR
from pinglake.workspace import materialize

_SLOW_SPEEDS_KMH = (5, 10, 20)
_CONTROL_TYPES = ("signal", "stop", "roundabout")


def _build_hourly_features(pings: DataFrame, intersections: DataFrame) -> DataFrame:
    """Build ``features`` per registered intersection and hour. Incident reports are used only for the label."""
    hourly_stats = (
        pings.selectExpr("*", f"{VALID_SPEED_EXPR} AS speed")
        .groupBy("intersection_id", F.expr(f"{hour_start('event_ts')} AS hour_start"))
        .agg(
            F.expr("count(*) AS ping_count"),
            F.expr("count(incident_type) > 0 AS has_incident"),
            F.expr("count(DISTINCT device_id) AS devices"),
            F.expr(f"{seconds_between('min(event_ts)', 'max(event_ts)')} AS busy_s"),
            F.expr("avg(speed) AS mean_speed"),
            F.expr("min(speed) AS min_speed"),
            F.expr("max(speed) AS max_speed"),
            *(
                F.expr(f"count_if(speed < {limit}) AS under_{limit}")
                for limit in _SLOW_SPEEDS_KMH
            ),
        )
    )
    window = "OVER (PARTITION BY intersection_id)"
    features = [
        "ping_count",
        "devices",
        "try_divide(ping_count, devices)",
        "busy_s",
        "mean_speed",
        "min_speed",
        "max_speed",
        *(f"under_{limit}" for limit in _SLOW_SPEEDS_KMH),
        f"try_divide(mean_speed, avg(mean_speed) {window})",
        f"try_divide(min_speed, avg(mean_speed) {window})",
        f"ping_count / avg(ping_count) {window}",
        utc_hour("hour_start"),
        "lanes",
        *(f"control_type = '{control_type}'" for control_type in _CONTROL_TYPES),
    ]
    features_sql = ", ".join(f"nvl(double({feature}), -1)" for feature in features)
    return hourly_stats.join(intersections, "intersection_id").selectExpr(
        "intersection_id",
        "hour_start",
        "ping_count",
        "has_incident",
        f"array({features_sql}) AS features",
    )


def score_incidents(
    pings: DataFrame, intersections: DataFrame, target_day: date, training_days: int = 2
) -> DataFrame:
    """Predict the incident probability for each intersection and hour of ``target_day``.

    A random forest is trained on the preceding days. Its main signal is the drop in speed relative to the
    intersection's average. A high ``score`` without ``has_incident`` indicates a possible unreported incident.
    """

    def day_offset(timestamp: str) -> str:
        return f"datediff({utc_date(timestamp)}, DATE '{target_day}')"

    samples = materialize(
        _build_hourly_features(
            pings.filter(f"{day_offset('event_ts')} BETWEEN {-training_days} AND 0"),
            intersections,
        )
    )
    samples = samples.withColumn("features", array_to_vector("features"))
    training = samples.filter(f"{day_offset('hour_start')} < 0").selectExpr(
        "features", "double(has_incident) AS label"
    )
    target_samples = samples.filter(f"{day_offset('hour_start')} = 0")

    if training.isEmpty():
        scored = target_samples.withColumn("score", F.lit(0.0))
    else:
        # Regression on 0/1 labels yields the probability directly.
        forest = RandomForestRegressor(
            predictionCol="score",
            numTrees=20,
            maxDepth=7,
            minInstancesPerNode=10,
            seed=1,
        )
        scored = forest.fit(training).transform(target_samples)
    return scored.select(
        "intersection_id", "hour_start", "ping_count", "has_incident", "score"
    )
