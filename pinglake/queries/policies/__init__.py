"""Audits of key policy snapshots."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.times import DAY, period_index
from pinglake.operators import policies
from pinglake.plans.policy_history import PolicyHistory
from pinglake.sources.tables import read_table
from pinglake.streaming.backfill import split_by_time
from pinglake.workspace import create_scratch_folder


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_snapshots")


def policy_statement_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the statements of every policy snapshot into normalized rows."""
    return policies.statements(_read_snapshots(spark, data_dir))


def policy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's drift from the canonical key policy, and flag disabled key rotation."""
    return policies.detect_policy_drift(
        _read_snapshots(spark, data_dir), read_table(spark, data_dir, "policy_rules")
    )


def policy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots into a history table in day-aligned batches, replay the last one, and return the history."""
    history = PolicyHistory(spark, create_scratch_folder(spark, "history").uri)
    rules = read_table(spark, data_dir, "policy_rules")
    batches = split_by_time(
        _read_snapshots(spark, data_dir),
        f"timestamp_seconds({period_index('snapshot_ts', DAY)} * {DAY})",
    )
    for batch in (*batches, batches[-1]):
        history.merge(batch, rules)
    return history.read()


def drift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each key policy change to the logged call that caused it, if any."""
    return policies.attribute_changes(
        _read_snapshots(spark, data_dir), read_table(spark, data_dir, "access_log")
    )


def access_under_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each key operation against both the approved policy and the snapshot in effect at the time."""
    access_log, rules = (
        read_table(spark, data_dir, name) for name in ("access_log", "policy_rules")
    )
    return policies.evaluate_access_under_drift(
        access_log, _read_snapshots(spark, data_dir), rules
    )
