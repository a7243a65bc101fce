"""Access log audits: verdicts under the approved rules, the audit trail, and misuse detection."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.operators import access_audit, access_rules
from pinglake.plans import trail
from pinglake.session import ensure_min_parallelism
from pinglake.sources.tables import read_table
from pinglake.streaming.backfill import split_by_day, split_unordered
from pinglake.workspace import create_scratch_folder


def _read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _read_log_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ensure_min_parallelism(_read_access_log(spark, data_dir)), read_table(
        spark, data_dir, "policy_rules"
    )


def _build_sealed_trail(spark: SparkSession, data_dir: str) -> trail.SealedTrail:
    scratch = create_scratch_folder(spark, "trail")
    sealed_trail = trail.SealedTrail(
        spark, scratch.path("calls"), scratch.path("seals")
    )
    sealed_trail.extend(_read_access_log(spark, data_dir))
    return sealed_trail


def access_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged call to every allow or deny rule that applies to it."""
    return access_rules.find_matching_rules(*_read_log_and_rules(spark, data_dir))


def access_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged call's verdict and whether it succeeded without permission."""
    verdicts = access_rules.with_verdicts(*_read_log_and_rules(spark, data_dir))
    call_columns = ("event_id", "ts", "principal_arn", "action", "succeeded")
    return verdicts.select(
        *call_columns, "verdict", "deciding_sids", "violation"
    ).distinct()


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's matches and the verdicts that would change without it."""
    return access_rules.measure_rule_impact(*_read_log_and_rules(spark, data_dir))


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access log in overlapping batches, each replaying the previous one, and return the audit trail."""
    location = create_scratch_folder(spark, "trail").uri
    batches = split_unordered(_read_access_log(spark, data_dir))
    trail.append_to_trail(batches[0], location)
    for previous_batch, batch in zip(batches, batches[1:]):
        trail.append_to_trail(previous_batch.union(batch), location)
    return trail.trail_table(spark, location).read()


def audit_trail_seal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a hash chain of the audit trail's hourly digests."""
    links = trail.write_seals(
        access_audit.select_audit_trail_calls(_read_access_log(spark, data_dir)),
        create_scratch_folder(spark, "seals").uri,
    )
    return links.drop("link_no", "delivery_no")


def audit_seal_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the sealed trail with each day's recent calls, replay the last day, and return all links."""
    sealed_trail = _build_sealed_trail(spark, data_dir)
    deliveries = list(
        split_by_day(read_table(spark, data_dir, "recent_calls"), "arrived_at").items()
    )
    for day, calls in deliveries + deliveries[-1:]:
        sealed_trail.extend(calls, day)
    digest_columns = ("hour_digest", "chain_digest")
    return sealed_trail.links.read().select(
        "link_no", "delivery_date", "hour_start", "call_count", *digest_columns
    )


def audit_trail_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seal the trail, append the recent calls unsealed, and verify the updated trail and its hash chain."""
    sealed_trail = _build_sealed_trail(spark, data_dir)
    sealed_trail.add(read_table(spark, data_dir, "recent_calls"))
    return sealed_trail.verify()


def security_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every call that must page the security team, with the reason."""
    return access_audit.build_paging_alerts(_read_access_log(spark, data_dir))


def break_glass_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each break-glass session: who assumed the role and what the session decrypted."""
    return access_audit.review_break_glass(_read_access_log(spark, data_dir))


def break_glass_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find principals that could reach the break-glass role through previously successful role assumptions."""
    return access_audit.find_paths_to_role(_read_access_log(spark, data_dir))


def tamper_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key operations made within an hour of the caller's attempt to disable audit logging."""
    return access_audit.find_tampering(_read_access_log(spark, data_dir))


def root_recovery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether root was used only during a recovery."""
    return access_audit.audit_root_use(_read_access_log(spark, data_dir))


def session_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each role session back to the user or service that started its role chain."""
    return access_audit.trace_sessions(_read_access_log(spark, data_dir))
