"""Detect sessions that deviate from their role's baseline, e.g. an administrator using a job's stolen credentials."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.keys import normalize_principal_arn
from pinglake.functions.times import utc_date, utc_hour
from pinglake.operators.ordered import scan
from pinglake.operators.skew import lookup_join
from pinglake.workspace import materialize

# Features of a role's baseline. IP addresses are grouped by network prefix by dropping the last segment.
_FEATURE_EXPRESSIONS = {
    "hour": f"string({utc_hour('ts')})",
    "address": r"nvl(regexp_replace(source_ip, r'[.:][^.:]*\z', ''), '')",
    "action": "action",
}
_SESSION_KEY = ["role_arn", "principal_arn", "session_date"]
_UNSEEN_PROBABILITY = 0.001


def _compute_session_distributions(events: DataFrame) -> DataFrame:
    """Compute the ``share`` of calls with each ``value``, per session and feature (``facet``)."""
    stack_args = ", ".join(
        f"'{feature}', {expr}" for feature, expr in _FEATURE_EXPRESSIONS.items()
    )
    return (
        events.select("event_id", "ts", "principal_arn", "action", "source_ip")
        .distinct()
        .selectExpr(
            "*",
            f"{normalize_principal_arn('principal_arn')} AS role_arn",
            f"{utc_date('ts')} AS session_date",
        )
        .filter("role_arn != principal_arn")
        .selectExpr(
            *_SESSION_KEY,
            f"stack({len(_FEATURE_EXPRESSIONS)}, {stack_args}) AS (facet, value)",
        )
        .groupBy(*_SESSION_KEY, "facet", "value")
        .agg(F.expr("count(*) AS calls"))
        .selectExpr(
            "*",
            f"calls / sum(calls) OVER (PARTITION BY {', '.join(_SESSION_KEY)}, facet) AS share",
            "substring_index(role_arn, ':role/', -1) AS role_name",
        )
    )


def _with_smoothed_probability(
    distributions: DataFrame, reference: DataFrame, role_col: str, prior: str
) -> DataFrame:
    """Set ``chance`` to the value's leave-one-out probability across the role's sessions, smoothed with ``prior``."""
    value_weights = reference.groupBy(role_col, "facet", "value").agg(
        F.expr("sum(share) AS votes")
    )
    session_counts = reference.groupBy(role_col, "facet").agg(
        F.expr("sum(share) AS sessions")
    )
    baseline = materialize(value_weights.join(session_counts, [role_col, "facet"]))
    joined = lookup_join(
        distributions, baseline, [role_col, "facet", "value"], origin=reference
    )
    probability = F.expr(f"(greatest(votes - share, 0) + {prior}) / sessions")
    return joined.withColumn("chance", probability).drop("votes", "sessions")


def score_sessions(events: DataFrame) -> DataFrame:
    """Rank each day of each role session by how anomalous its hours, IP addresses and actions are for its role.

    Sessions are weighted equally so that a high-volume one cannot skew the baseline, and each is scored leave-one-out.
    Roles with few sessions are smoothed towards roles of the same name in other accounts. A feature's score is the
    surprisal in bits of the session's least likely value, minus the role's average. Using the least likely value keeps
    a few anomalous calls from being diluted by many normal ones. ``score`` is the sum of the positive feature scores.
    """
    distributions = materialize(_compute_session_distributions(events))
    probabilities = _with_smoothed_probability(
        _with_smoothed_probability(
            distributions, distributions, "role_name", str(_UNSEEN_PROBABILITY)
        ),
        distributions,
        "role_arn",
        "chance",
    )
    surprisals = materialize(
        probabilities.groupBy(*_SESSION_KEY, "role_name", "facet").agg(
            F.expr("-log2(min(chance)) AS bits"), F.expr("sum(calls) AS calls")
        )
    )
    role_averages = surprisals.groupBy("role_name", "facet").agg(
        F.expr("avg(bits) AS typical_bits")
    )
    scores = (
        lookup_join(surprisals, role_averages, ["role_name", "facet"])
        .groupBy(*_SESSION_KEY)
        .agg(
            F.expr("max(calls) AS call_count"),
            *(
                F.expr(
                    f"round(max(IF(facet = '{f}', bits - typical_bits, NULL)), 6) AS {f}_score"
                )
                for f in _FEATURE_EXPRESSIONS
            ),
        )
        .selectExpr(
            "*",
            f"round({' + '.join(f'greatest({feature}_score, 0)' for feature in _FEATURE_EXPRESSIONS)}, 6) AS score",
        )
    )
    sort_keys = ["-score", *_SESSION_KEY]
    ranked = scan(
        materialize(scores),
        [],
        sort_keys,
        running={"above": "1"},
        slice_by="floor(-score * 1e3)",
    )
    return ranked.selectExpr("nvl(above, 0) + 1 AS place", *scores.columns)
