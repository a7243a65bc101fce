"""Machine learning queries: zone clustering, volume forecasting, and incident and anomaly scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pinglake.models.anomalies import score_sessions
from pinglake.models.forecast import forecast_volume
from pinglake.models.incidents import score_incidents
from pinglake.models.zones import cluster_into_zones
from pinglake.sources.tables import read_table

HELD_OUT_DAY = date(2026, 3, 4)
"""The default prediction date. Models are trained on the two preceding days."""


def ping_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ping locations into twelve compact zones."""
    return cluster_into_zones(
        read_table(spark, data_dir, "pings"),
        read_table(spark, data_dir, "intersections"),
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual ping counts per region and hour of the held-out day."""
    return forecast_volume(read_table(spark, data_dir, "pings"), HELD_OUT_DAY)


def incident_detection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict incident probability per intersection and hour of the held-out day, using only traffic features."""
    pings, intersections = (
        read_table(spark, data_dir, name) for name in ("pings", "intersections")
    )
    return score_incidents(pings, intersections, HELD_OUT_DAY)


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank role sessions by deviation from their role's baseline hours, addresses and actions."""
    return score_sessions(read_table(spark, data_dir, "access_log"))
