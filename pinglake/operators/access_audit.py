"""Detective controls on the access log. Redelivered calls are deduplicated, and calls are ordered by time, then ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.keys import normalize_principal_arn
from pinglake.functions.text import decimal_number, literal, is_in
from pinglake.functions.times import HOUR, shift_timestamp, utc_date
from pinglake.operators.graphs import find_roots, find_nearest_targets
from pinglake.operators.ordered import scan
from pinglake.operators.skew import lookup_join
from pinglake.workspace import materialize

BREAK_GLASS_ROLE = "EmergencyReader"
MAX_MFA_AGE_S = 900
CALL_ORDER = ("ts", "event_id")

# Actions monitored by each control.
TRAIL_ACTIONS = (
    "kms:Decrypt",
    "kms:GenerateDataKey",
    "kms:PutKeyPolicy",
    "sts:AssumeRole",
)
KEY_ACTIONS = (
    "kms:Decrypt",
    "kms:ReEncryptFrom",
    "kms:PutKeyPolicy",
    "kms:ScheduleKeyDeletion",
    "kms:DisableKey",
)
GUARDRAIL_ACTIONS = tuple(
    f"organizations:{verb}Policy"
    for verb in ("Create", "Update", "Delete", "Attach", "Detach")
)
MONITORING_EVASION_PATTERN = (
    r"\A(cloudtrail|config|guardduty):(Stop|Delete|Disassociate)"
)
MONITORING_EVASION_ACTIONS = ("cloudtrail:UpdateTrail", "cloudtrail:PutEventSelectors")

_CALL_DETAIL_COLUMNS = ("ts", "principal_arn", "action", "resource", "succeeded")


def _is_role(arn: str, role: str) -> str:
    return f"endswith({arn}, {literal(f':role/{role}')})"


def _get_role_assumptions(log: DataFrame) -> DataFrame:
    """Return distinct successful AssumeRole calls, materialized because the result is small and reused."""
    columns = ("principal_arn", "identity_type", "resource", "issued_session")
    return materialize(
        log.filter("action = 'sts:AssumeRole' AND succeeded")
        .select(*CALL_ORDER, *columns)
        .distinct()
    )


def select_audit_trail_calls(log: DataFrame) -> DataFrame:
    """Return distinct audit trail calls, including failed ones, with their UTC ``event_date``."""
    calls = (
        log.filter(is_in("action", TRAIL_ACTIONS))
        .select("event_id", *_CALL_DETAIL_COLUMNS)
        .distinct()
    )
    return calls.selectExpr("*", f"{utc_date('ts')} AS event_date")


def build_paging_alerts(
    log: DataFrame, break_glass_role: str = BREAK_GLASS_ROLE
) -> DataFrame:
    """Return one security paging alert per call and alert type. On a stream, each is emitted when first seen."""
    conditions = {
        "key_policy_edit": "action = 'kms:PutKeyPolicy'",
        "key_deletion": "action = 'kms:ScheduleKeyDeletion'",
        "key_disabled": "action = 'kms:DisableKey'",
        "break_glass": f"action = 'sts:AssumeRole' AND {_is_role('resource', break_glass_role)}",
        "root_call": "identity_type = 'Root'",
        "guardrail_edit": is_in("action", GUARDRAIL_ACTIONS),
    }
    alert_types = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return (
        log.filter(" OR ".join(conditions.values()))
        .selectExpr(
            "event_id",
            f"explode(array_compact(array({alert_types}))) AS alert_type",
            *_CALL_DETAIL_COLUMNS,
        )
        .distinct()
    )


def review_break_glass(log: DataFrame, role: str = BREAK_GLASS_ROLE) -> DataFrame:
    """Summarize each break-glass session: who assumed the role, and the session's call and decrypt activity.

    Session names can be reused, so a call is attributed to the latest preceding AssumeRole call that issued its name.
    """
    assumptions = _get_role_assumptions(log)
    break_glass_assumptions = assumptions.filter(_is_role("resource", role))
    mfa_age = decimal_number("context['mfa_age']")
    has_recent_mfa = (
        f"(context['mfa_present'] = 'true' AND {mfa_age} < {MAX_MFA_AGE_S}) <=> true"
    )

    session_starts = assumptions.selectExpr(
        "issued_session AS session", *CALL_ORDER, "true AS opens"
    )
    calls = log.selectExpr(
        "principal_arn AS session",
        *CALL_ORDER,
        "false AS opens",
        "action = 'kms:Decrypt' AND succeeded AS decrypts",
        f"{has_recent_mfa} AS verified",
    )
    sessions = break_glass_assumptions.selectExpr(
        "issued_session AS session"
    ).distinct()
    events = lookup_join(
        calls.unionByName(session_starts, allowMissingColumns=True),
        sessions,
        ["session"],
        "left_semi",
    )
    events = materialize(events.distinct())
    activity = (
        scan(
            events,
            ["session"],
            [*CALL_ORDER, "opens"],
            nearest={"opened_by": "IF(opens, event_id, NULL)"},
        )
        .filter("NOT opens")
        .groupBy(F.col("opened_by").alias("event_id"))
        .agg(
            F.expr("count(*) AS call_count"),
            F.expr("count_if(decrypts) AS decrypt_count"),
            F.expr("count_if(decrypts AND NOT verified) AS unverified_decrypts"),
            F.expr("max(ts) AS last_call_at"),
        )
    )
    session_details = break_glass_assumptions.selectExpr(
        "event_id", "ts AS assumed_at", "principal_arn AS assumed_by"
    )
    return session_details.join(activity, "event_id", "left").fillna(0)


def find_tampering(log: DataFrame, lookback_s: int = HOUR) -> DataFrame:
    """Find KMS key calls by principals who attempted monitoring evasion at most ``lookback_s`` seconds earlier.

    Each evasion call increments a running count per principal and decrements it on expiry, avoiding a range join.
    """
    is_evasion = f"(action RLIKE r'{MONITORING_EVASION_PATTERN}' OR {is_in('action', MONITORING_EVASION_ACTIONS)})"
    columns = ["principal_arn", *CALL_ORDER, "action", "succeeded"]
    evasion_calls = materialize(
        log.filter(f"principal_arn IS NOT NULL AND {is_evasion}")
        .select(*columns)
        .distinct()
    )
    key_calls = log.filter(is_in("action", KEY_ACTIONS)).select(*columns)
    suspect_calls = lookup_join(
        key_calls,
        evasion_calls.select("principal_arn").distinct(),
        ["principal_arn"],
        "left_semi",
    )

    deltas = evasion_calls.selectExpr(
        "principal_arn",
        "event_id",
        "succeeded",
        f"stack(2, ts, 1, {shift_timestamp('ts', lookback_s, 1)}, -1) AS (ts, step)",
    )
    running_counts = scan(
        suspect_calls.distinct().unionByName(deltas, allowMissingColumns=True),
        ["principal_arn"],
        CALL_ORDER,
        nearest={"blinding_event_id": "IF(step = 1, event_id, NULL)"},
        running={"blinding_calls": "step", "successes": "IF(succeeded, step, 0)"},
    )
    return running_counts.filter("step IS NULL AND blinding_calls > 0").selectExpr(
        "event_id",
        "principal_arn",
        "action",
        "succeeded",
        "blinding_event_id",
        "blinding_calls",
        "successes > 0 AS blinded",
    )


def audit_root_use(log: DataFrame) -> DataFrame:
    """Check whether each root call occurred between detaching and reattaching its account's guardrail policy.

    ``status`` is ``in_recovery``, ``never_restored`` or, if the guardrail was in place, ``unsanctioned``.
    """
    detach = "organizations:DetachPolicy"
    attach = "organizations:AttachPolicy"
    root_calls = log.filter("identity_type = 'Root'").selectExpr(
        "principal_arn", *CALL_ORDER, "action", "false AS switches"
    )
    policy_changes = log.filter(
        f"succeeded AND resource IS NOT NULL AND {is_in('action', (detach, attach))}"
    ).selectExpr("resource AS principal_arn", *CALL_ORDER, "action", "true AS switches")
    events = materialize(root_calls.unionByName(policy_changes).distinct())
    partition_keys = ["principal_arn"]

    # In both scans, the last sort key prevents a root call that is also a policy change from matching itself.
    with_last_change = scan(
        events,
        partition_keys,
        [*CALL_ORDER, "switches"],
        nearest={
            "last": f"IF(switches, struct(ts, action = '{detach}' AS lifts), NULL)"
        },
    )
    with_next_restore = scan(
        events,
        partition_keys,
        [*CALL_ORDER, "NOT switches"],
        nearest={"next_restore": f"IF(switches AND action = '{attach}', ts, NULL)"},
        backwards=True,
    )
    return (
        with_last_change.filter("NOT switches")
        .join(
            with_next_restore.filter("NOT switches").select("event_id", "next_restore"),
            "event_id",
        )
        .selectExpr(
            "event_id",
            "ts",
            "principal_arn",
            "action",
            "IF(last.lifts, nvl2(next_restore, 'in_recovery', 'never_restored'), 'unsanctioned') AS status",
            "IF(last.lifts, last.ts, NULL) AS lifted_at",
            "IF(last.lifts, next_restore, NULL) AS restored_at",
        )
    )


def trace_sessions(log: DataFrame) -> DataFrame:
    """Trace each role session back through its role chain to the originating AssumeRole call."""
    assumptions = _get_role_assumptions(log).filter("issued_session IS NOT NULL")
    # Each AssumeRole yields two events: a call by one session and the start of another.
    events = assumptions.selectExpr(
        *CALL_ORDER,
        "stack(2, principal_arn, false, issued_session, true) AS (session, opens)",
    )
    links = scan(
        events,
        ["session"],
        [*CALL_ORDER, "opens"],
        nearest={"parent": "IF(opens, event_id, NULL)"},
    )
    chains = find_roots(
        links.filter("NOT opens").selectExpr("event_id AS node", "parent")
    )
    origins = assumptions.selectExpr(
        "event_id AS origin_event_id",
        "principal_arn AS origin_principal",
        "identity_type AS origin_type",
    )
    return (
        lookup_join(
            chains.toDF("event_id", "origin_event_id", "depth"),
            origins,
            ["origin_event_id"],
        )
        .join(assumptions, "event_id")
        .select("event_id", "issued_session", *origins.columns, "depth")
    )


def find_paths_to_role(log: DataFrame, role: str = BREAK_GLASS_ROLE) -> DataFrame:
    """Find identities that could reach ``role``, in any account, through previously successful role assumptions."""
    assumptions = _get_role_assumptions(log).filter(
        "principal_arn IS NOT NULL AND resource IS NOT NULL"
    )
    edges = assumptions.selectExpr(
        f"{normalize_principal_arn('principal_arn')} AS src", "resource AS dst"
    )
    paths = find_nearest_targets(
        edges, edges.filter(_is_role("dst", role)).selectExpr("dst AS node")
    )
    return paths.selectExpr("node AS identity_arn", "hops", "target AS target_role")
