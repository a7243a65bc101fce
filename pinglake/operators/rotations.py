"""Audit API key rotation: keys are tested before use, revoked after replacement, and used only while current.

Events are ordered by timestamp, then event ID. Most metrics are min/max aggregates, so duplicates do not affect them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.operators.ordered import scan
from pinglake.operators.skew import lookup_join

VERSION_KEYS = ["secret_id", "version_id"]

_EVENT_ORDER_EXPR = "struct(ts, event_id)"
_PROMOTION_CONDITION = "step = 'finishSecret'"
_SUCCESS_CONDITION = "http_status < 300"
# A 404 means the key no longer exists at the provider, so it counts as a successful revocation.
_REVOCATION_CONDITION = "step = 'revoke' AND (http_status < 300 OR http_status = 404)"


def get_version_milestones(log: DataFrame) -> DataFrame:
    """Return each version's ``promotion`` event, first passing test (``first_pass``) and ``last_event_at``."""
    return log.groupBy(*VERSION_KEYS).agg(
        F.expr(
            f"min(IF({_PROMOTION_CONDITION}, {_EVENT_ORDER_EXPR}, NULL)) AS promotion"
        ),
        F.expr(
            f"min(IF(step = 'testSecret' AND {_SUCCESS_CONDITION}, {_EVENT_ORDER_EXPR}, NULL)) AS first_pass"
        ),
        F.expr("max(ts) AS last_event_at"),
    )


def secret_states(milestones: DataFrame) -> DataFrame:
    """Return each secret's current version, whether it passed a test before promotion, and pending version count."""
    return milestones.groupBy("secret_id").agg(
        F.expr("max_by(version_id, promotion) AS current_version"),
        F.expr("max(promotion.ts) AS current_since"),
        F.expr(
            "max_by((first_pass < promotion) <=> true, promotion) AS current_tested"
        ),
        F.expr("count_if(promotion IS NULL) AS pending_versions"),
        F.expr("max(last_event_at) AS last_event_at"),
    )


def flag_untested_promotions(log: DataFrame) -> DataFrame:
    """Count the tests run before each version's promotion, and set ``flagged`` if none passed."""
    promotions = (
        log.filter(_PROMOTION_CONDITION)
        .groupBy(*VERSION_KEYS)
        .agg(F.expr(f"min({_EVENT_ORDER_EXPR}) AS promotion"))
    )
    tests = log.filter("step = 'testSecret'").select(
        *VERSION_KEYS, "ts", "event_id", "http_status"
    )
    test_counts = (
        lookup_join(tests.distinct(), promotions, VERSION_KEYS, "inner", origin=tests)
        .filter(f"{_EVENT_ORDER_EXPR} < promotion")
        .groupBy(*VERSION_KEYS)
        .agg(
            F.expr("count(*) AS tests_before"),
            F.expr(f"count_if({_SUCCESS_CONDITION}) AS passed_before"),
        )
    )
    return (
        promotions.join(test_counts, VERSION_KEYS, "left")
        .fillna(0)
        .selectExpr(
            *VERSION_KEYS,
            "promotion.ts AS promoted_at",
            "tests_before",
            "passed_before",
            "passed_before = 0 AS flagged",
        )
    )


def find_unrevoked_keys(log: DataFrame) -> DataFrame:
    """Return keys that were replaced but never successfully revoked, with their failed attempt counts."""
    return (
        log.filter(
            f"old_key_id IS NOT NULL AND ({_PROMOTION_CONDITION} OR step = 'revoke')"
        )
        .select("secret_id", "old_key_id", "ts", "event_id", "step", "http_status")
        .distinct()
        .groupBy("secret_id", "old_key_id")
        .agg(
            F.expr(f"min(IF({_PROMOTION_CONDITION}, ts, NULL)) AS replaced_at"),
            F.expr("count_if(step = 'revoke') AS failed_attempts"),
            F.expr(
                f"max_by(http_status, IF(step = 'revoke', {_EVENT_ORDER_EXPR}, NULL)) AS last_status"
            ),
            F.expr(f"count_if({_REVOCATION_CONDITION}) AS revocations"),
        )
        .filter("replaced_at IS NOT NULL AND revocations = 0")
        .drop("revocations")
    )


def build_version_history(log: DataFrame) -> DataFrame:
    """Return each version's ``stage`` (current, retired or pending) and the interval in which it was current."""
    failed_test_condition = (
        "step = 'testSecret' AND (http_status IS NULL OR http_status >= 300)"
    )
    versions = log.groupBy(*VERSION_KEYS).agg(
        F.expr("min(ts) AS started_at"),
        F.expr(
            f"count(DISTINCT IF({failed_test_condition}, event_id, NULL)) AS failed_tests"
        ),
    )
    promotions = (
        log.filter(_PROMOTION_CONDITION)
        .groupBy(*VERSION_KEYS)
        .agg(F.expr(f"min({_EVENT_ORDER_EXPR}) AS promotion"))
    )
    validity_intervals = scan(
        promotions.select(*VERSION_KEYS, "promotion.*"),
        ["secret_id"],
        ["ts", "event_id"],
        nearest={"current_to": "ts"},
        backwards=True,
    )
    return versions.join(validity_intervals, VERSION_KEYS, "left").selectExpr(
        *versions.columns,
        "CASE WHEN ts IS NULL THEN 'pending' WHEN current_to IS NULL THEN 'current' ELSE 'retired' END AS stage",
        "ts AS current_from",
        "current_to",
    )


def count_calls_by_key_state(weather_calls: DataFrame, log: DataFrame) -> DataFrame:
    """Count production calls by their key's state at call time. Any state other than ``current`` is an audit finding.

    Key states only move forward, so the earliest timestamp of each state is enough to classify a call.
    """
    key_columns = ["secret_id", "key_id"]
    state_conditions = {
        "revoked": f"is_old AND {_REVOCATION_CONDITION}",
        "replaced": f"is_old AND {_PROMOTION_CONDITION}",
        "current": f"NOT is_old AND {_PROMOTION_CONDITION}",
        "pending": "NOT is_old",
    }
    key_lifecycles = (
        log.selectExpr(
            "secret_id",
            "ts",
            "step",
            "http_status",
            "stack(2, key_id, false, old_key_id, true) AS (key_id, is_old)",
        )
        .filter("key_id IS NOT NULL")
        .groupBy(*key_columns)
        .agg(
            *(
                F.expr(f"min(IF({condition}, ts, NULL)) AS {state}_at")
                for state, condition in state_conditions.items()
            )
        )
    )
    calls = weather_calls.select(
        "call_id", "called_at", *key_columns, "http_status"
    ).distinct()
    state_cases = " ".join(
        f"WHEN {state}_at <= called_at THEN '{state}'" for state in state_conditions
    )
    return (
        lookup_join(calls, key_lifecycles, key_columns, origin=weather_calls)
        .groupBy(
            *key_columns, F.expr(f"CASE {state_cases} ELSE 'unknown' END AS key_state")
        )
        .agg(
            F.expr("count(*) AS call_count"),
            F.expr(f"count_if({_SUCCESS_CONDITION}) AS accepted_count"),
            F.expr("min(called_at) AS first_call_at"),
            F.expr("max(called_at) AS last_call_at"),
        )
    )
