"""Streaming jobs for the access and rotation logs: paging alerts, violations, failure bursts and secret states.

Each job filters before any stateful operation, so its state grows with the findings rather than with the log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.functions.times import hour_start, period_index
from pinglake.operators.access_audit import BREAK_GLASS_ROLE, build_paging_alerts
from pinglake.operators.access_rules import with_verdicts
from pinglake.operators.ordered import sessionize
from pinglake.operators.rotations import (
    VERSION_KEYS,
    secret_states,
    get_version_milestones,
)
from pinglake.sources.parquet import NO_CHECKSUM_FILES
from pinglake.sources.stored import KeyedTable
from pinglake.streaming.progress import StreamConfig


class AlertSink:
    """Appends each alert once to the Parquet table at ``location``, in the micro-batch where its call first appears."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        break_glass_role: str = BREAK_GLASS_ROLE,
    ):
        self._spark = spark
        self._location = location
        self._break_glass_role = break_glass_role

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._spark.read.parquet(self._location)

    def start(self, access_log: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start or resume the streaming query."""
        writer = build_paging_alerts(
            access_log, self._break_glass_role
        ).writeStream.format("parquet")
        return config.start(
            self._spark, writer.options(path=self._location, **NO_CHECKSUM_FILES)
        )


class ViolationCounts:
    """Counts successful but unauthorized calls by hour, principal, action and verdict."""

    def __init__(self, spark: SparkSession, location: str, rules: DataFrame):
        self._keys = ["hour_start", "principal_arn", "action", "verdict"]
        self.table = KeyedTable(spark, location, self._keys)
        self._rules = rules

    def start(self, access_log: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start or resume the streaming query with a snapshot of the current rules."""
        counts = (
            with_verdicts(access_log.filter("succeeded"), self._rules)
            .filter("violation")
            .dropDuplicates(["event_id"])
            .withColumn("hour_start", F.expr(hour_start("ts")))
            .groupBy(*self._keys)
            .agg(
                F.expr("count(*) AS violation_count"),
                F.expr("min(event_id) AS first_event_id"),
            )
        )
        return config.on_each_batch(counts, self.table.merge)


class FailureBursts:
    """Detects bursts of at least ``min_failures`` failed calls by one principal, with gaps of at most ``max_gap_s``.

    Failures in the same ``max_gap_s`` period always belong to the same burst, so the stream keeps one aggregate per
    principal and period. After each micro-batch, the periods of the affected principals are sessionized again. This
    lets a late-arriving call merge two bursts and avoids sorting individual calls.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_gap_s: int = 300,
        min_failures: int = 5,
    ):
        self.table = KeyedTable(spark, f"{location}/bursts", ["principal_arn"])
        self._periods = KeyedTable(
            spark, f"{location}/periods", ["principal_arn", "period"]
        )
        self._max_gap_s = max_gap_s
        self._min_failures = min_failures

    def start(self, access_log: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start or resume the streaming query."""
        periods = (
            access_log.filter("NOT succeeded AND principal_arn IS NOT NULL")
            .dropDuplicates(["event_id"])
            .groupBy(
                "principal_arn",
                F.expr(f"{period_index('ts', self._max_gap_s)} AS period"),
            )
            .agg(
                F.expr("min(ts) AS first_ts"),
                F.expr("max(ts) AS last_ts"),
                F.expr("count(*) AS failures"),
                F.expr("collect_set(action) AS actions"),
            )
        )
        return config.on_each_batch(periods, self._publish)

    def _publish(self, updated_periods: DataFrame, batch_id: int) -> None:
        affected_principals = (
            self._periods.merge(updated_periods, batch_id)
            .select("principal_arn")
            .distinct()
        )
        periods = self._periods.read(among=affected_principals)
        bursts = (
            sessionize(
                periods,
                ["principal_arn"],
                ["first_ts"],
                "last_ts",
                self._max_gap_s,
                "burst",
            )
            .groupBy("principal_arn", "burst")
            .agg(
                F.expr("min(first_ts) AS started_at"),
                F.expr("max(last_ts) AS ended_at"),
                F.expr("sum(failures) AS failure_count"),
                F.expr(
                    "sort_array(array_distinct(flatten(collect_set(actions)))) AS actions"
                ),
            )
        )
        self.table.merge(
            bursts.filter(f"failure_count >= {self._min_failures}").drop("burst"),
            batch_id,
        )


class SecretStates:
    """Maintains the current state of each secret, derived from its version milestones after each micro-batch."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(spark, f"{location}/secrets", ["secret_id"])
        self._versions = KeyedTable(spark, f"{location}/versions", VERSION_KEYS)

    def start(self, rotation_log: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start or resume the streaming query."""
        return config.on_each_batch(get_version_milestones(rotation_log), self._publish)

    def _publish(self, updated_versions: DataFrame, batch_id: int) -> None:
        affected_secrets = (
            self._versions.merge(updated_versions, batch_id)
            .select("secret_id")
            .distinct()
        )
        self.table.merge(
            secret_states(self._versions.read(among=affected_secrets)), batch_id
        )
