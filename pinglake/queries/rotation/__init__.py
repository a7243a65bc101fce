"""Audits of weather API key rotation."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.operators import rotations
from pinglake.sources.tables import read_table


def rotation_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each new key passed its live test before being promoted to current."""
    return rotations.flag_untested_promotions(
        read_table(spark, data_dir, "rotation_log")
    )


def unrevoked_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that were replaced but not revoked."""
    return rotations.find_unrevoked_keys(read_table(spark, data_dir, "rotation_log"))


def secret_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each secret version was current, and which rotations never completed."""
    return rotations.build_version_history(read_table(spark, data_dir, "rotation_log"))


def key_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather API calls by the state of the key they used."""
    calls, rotation_log = (
        read_table(spark, data_dir, name) for name in ("weather_calls", "rotation_log")
    )
    return rotations.count_calls_by_key_state(calls, rotation_log)
