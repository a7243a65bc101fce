"""Versioned (SCD Type 2) history of each key's policy, updated incrementally from daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.operators.ordered import scan
from pinglake.operators.policies import SNAPSHOT_ORDER, get_policy_states
from pinglake.operators.skew import lookup_join
from pinglake.sources.stored import KeyedTable
from pinglake.workspace import materialize, scratch_scope

_SNAPSHOT_ORDER_EXPR = f"struct({', '.join(SNAPSHOT_ORDER)})"


class PolicyHistory:
    """Stores one row per key and period of unchanged policy. A key's latest version is open (``valid_to`` is null)."""

    def __init__(self, spark: SparkSession, location: str):
        self._versions = KeyedTable(spark, location, ["key_arn", "version_no"])

    def read(self) -> DataFrame:
        """Return all versions, each with its snapshot count and whether it drifted from the canonical policy."""
        return self._versions.read().drop("fingerprint", "last_seen")

    @scratch_scope()
    def merge(self, snapshots: DataFrame, rules: DataFrame) -> None:
        """Extend or close the open versions and insert new ones. Batches must be merged in chronological order.

        Snapshots at or before a key's last merged snapshot are ignored, so the merge is idempotent.
        """
        states = get_policy_states(snapshots, rules).selectExpr(
            "*", "snapshot_ts AS valid_from", "1L AS snapshot_count", "1 AS step"
        )
        if self._versions.next_version() > 0:
            states = self._continuing(states, snapshots.select("key_arn").distinct())

        # Increment the version number by the row's step whenever its policy differs from the previous row's.
        with_previous = scan(
            materialize(states),
            ["key_arn"],
            SNAPSHOT_ORDER,
            nearest={"previous": "fingerprint"},
        )
        with_steps = materialize(
            with_previous.withColumn(
                "step", F.expr("IF(fingerprint <=> previous, 0, step)")
            )
        )
        numbered = scan(
            with_steps, ["key_arn"], SNAPSHOT_ORDER, running={"before": "step"}
        )

        # Assign each row to its version. A row that starts a new version also closes the previous one.
        version_assignments = numbered.selectExpr(
            "*",
            "stack(2, nvl(before, 0) + step, true, IF(step > 0, before, NULL), false) AS (number, belongs)",
        )
        versions = (
            version_assignments.filter("number IS NOT NULL")
            .groupBy("key_arn", F.expr("int(number) AS version_no"))
            .agg(
                F.expr("min(IF(belongs, valid_from, NULL)) AS valid_from"),
                F.expr("min(IF(belongs, NULL, valid_from)) AS valid_to"),
                F.expr("sum(IF(belongs, snapshot_count, 0)) AS snapshot_count"),
                F.expr("bool_or(belongs AND drifted) AS drifted"),
                F.expr("max(IF(belongs, fingerprint, NULL)) AS fingerprint"),
                F.expr(f"max(IF(belongs, {_SNAPSHOT_ORDER_EXPR}, NULL)) AS last_seen"),
            )
        )
        self._versions.merge(versions)

    def _continuing(self, states: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the unmerged policy states, plus one seed row per key that represents its existing history."""
        open_versions = self._versions.read(among=keys).filter("valid_to IS NULL")
        with_last_seen = lookup_join(
            states, open_versions.select("key_arn", "last_seen"), ["key_arn"]
        )
        new_states = with_last_seen.filter(
            f"last_seen IS NULL OR {_SNAPSHOT_ORDER_EXPR} > last_seen"
        ).select(*states.columns)
        return new_states.union(
            open_versions.selectExpr("*", "last_seen.*", "version_no AS step").select(
                *new_states.columns
            )
        )
