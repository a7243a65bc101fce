"""Judging logged calls by allow and deny rules that are data, not code.

A rule matches a call if one of the caller's names fits its principals, the resource and action fit, and all of its
conditions hold. A session goes by its own name and by that of its role. Any matching Deny wins; without a matching
Allow a call is ``not_granted``. These are reports on a log; nothing here enforces anything.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.keys import normalize_principal_arn
from pinglake.functions.text import decimal_number, fits
from pinglake.operators.skew import lookup_join
from pinglake.session import with_column_no_pushdown
from pinglake.sources.parquet import save
from pinglake.workspace import create_scratch_folder

# Services are hashed to this many rows of shelves, and the first letters of an action's name to as many columns.
_NUM_BUCKETS = 16
_ACTION_PREFIX_LENGTH = 3

# Each condition operator: how a value of the call is compared with a listed one, and whether the outcome is negated.
_OPERATORS = {
    "Bool": ("=", False),
    "StringEquals": ("=", False),
    "StringNotEquals": ("=", True),
    "ArnLike": ("fits", False),
    "ArnNotLike": ("fits", True),
    "NumericLessThan": ("<", False),
    "NumericGreaterThan": (">", False),
}
_IF_EXISTS = "IfExists"
_CALLER_COLUMNS = ("_caller_role", "_caller")


def _matches_any(listed: str, comparison: str, *actuals: str) -> str:
    """Whether any of the call's values compares as wanted with any one in the array ``listed``."""

    def test(actual: str) -> str:
        if comparison == "fits":
            return fits(actual, "item")
        return f" {comparison} ".join(
            (actual, "item")
            if comparison == "="
            else map(decimal_number, (actual, "item"))
        )

    tests = ["item = '*'"] * (comparison == "fits") + list(map(test, actuals))
    return f"exists({listed}, item -> {' OR '.join(tests)})"


def _clause_predicate(op: str) -> str:
    """The test for a clause with the operator ``op``, or with its form that lets a missing value pass."""
    comparison, negated = _OPERATORS[op]
    actuals = [
        f"IF(clause.key = 'principal', {name}, context[clause.key])"
        for name in _CALLER_COLUMNS
    ]
    found = f"({_matches_any('clause.vals', comparison, *actuals)} <=> true)"
    return f"IF({actuals[0]} IS NULL, {negated} OR clause.op != '{op}', {found} != {negated})"


def rule_matches(rule: str) -> str:
    """The test for a rule that is given as a struct. The call needs ``with_names``."""
    cases = " ".join(
        f"WHEN clause.op IN ('{op}', '{op}{_IF_EXISTS}') THEN {_clause_predicate(op)}"
        for op in _OPERATORS
    )
    return f"""(
        {_matches_any(f"{rule}.actions", "fits", "action")} != {rule}.negate_actions
        AND {_matches_any(f"{rule}.resources", "fits", "_resource")}
        AND {_matches_any(f"{rule}.principals", "fits", *_CALLER_COLUMNS)}
        AND forall({rule}.conditions, clause -> CASE {cases} ELSE false END)
    )"""


def with_match_fields(calls: DataFrame) -> DataFrame:
    """Add the texts that patterns are fitted to. A missing caller or resource counts as empty text."""
    caller = "nvl(principal_arn, '')"
    names = dict(
        zip(_CALLER_COLUMNS, (caller, normalize_principal_arn(caller))),
        _resource="nvl(resource, '')",
    )
    return calls.withColumns({name: F.expr(text) for name, text in names.items()})


def _service_bucket(action: str) -> str:
    return f"pmod(hash(substring_index({action}, ':', 1)), {_NUM_BUCKETS})"


def _action_prefix(action: str) -> str:
    return f"left({action}, instr({action}, ':') + {_ACTION_PREFIX_LENGTH})"


def _action_prefix_bucket(action: str) -> str:
    return f"pmod(hash({_action_prefix(action)}), {_NUM_BUCKETS})"


def _bucket_rules(rules: DataFrame) -> DataFrame:
    """The ``_rules`` on each ``_shelf``. A rule stands on every shelf that an action which it covers can lead to."""
    anywhere = f"sequence(0, {_NUM_BUCKETS - 1})"
    open_service = "contains(substring_index(pattern, ':', 1), '*')"
    rows = f"IF({open_service}, {anywhere}, array({_service_bucket('pattern')}))"
    open_name = f"{open_service} OR contains({_action_prefix('pattern')}, '*')"
    shelves = (
        rules.selectExpr(
            "struct(*) AS rule",
            "explode(IF(negate_actions, array('*'), actions)) AS pattern",
        )
        .selectExpr("*", f"explode({rows}) AS row")
        .selectExpr(
            "*",
            f"explode(IF({open_name}, {anywhere}, array({_action_prefix_bucket('pattern')}))) AS col",
        )
        .groupBy(F.expr(f"row * {_NUM_BUCKETS} + col AS _shelf"))
        .agg(F.expr("collect_set(rule) AS _rules"))
    )
    # Stored without compression, the table's size says truly whether it may be broadcast.
    plain = {"compression": "none", "parquet.enable.dictionary": "false"}
    return save(
        shelves, create_scratch_folder(rules.sparkSession, "rules").uri, **plain
    )


def with_matching_rules(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``matches``: the ``sid``, ``policy`` and ``effect`` of each rule that applies, in order of ``sid``.

    Each call looks up the one shelf of rules that its action leads to. This is the same for any number of rules, and
    for tables and streams alike.
    """
    shelf = F.expr(
        f"{_service_bucket('action')} * {_NUM_BUCKETS} + {_action_prefix_bucket('action')}"
    )
    offered = lookup_join(
        with_match_fields(calls).withColumn("_shelf", shelf),
        _bucket_rules(rules),
        ["_shelf"],
    )
    applying = f"filter(nvl(_rules, array()), rule -> {rule_matches('rule')})"
    matches = f"sort_array(transform({applying}, rule -> struct(rule.sid, rule.policy, rule.effect)))"
    return with_column_no_pushdown(offered, matches, "matches").select(
        *calls.columns, "matches"
    )


def find_matching_rules(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per distinct call and rule that applies to it."""
    matched = with_matching_rules(calls, rules).select("event_id", "matches").distinct()
    return matched.selectExpr("event_id", "inline(matches)")


def resolve_verdict(effects: str) -> str:
    """The verdict that an array of the matching rules' effects amounts to."""
    return f"""CASE
        WHEN array_contains({effects}, 'Deny') THEN 'denied'
        WHEN array_contains({effects}, 'Allow') THEN 'allowed'
        ELSE 'not_granted'
    END"""


def with_verdicts(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each call's ``verdict``, the ``deciding_sids``, and ``violation`` if it succeeded without being allowed."""
    judged = with_matching_rules(calls, rules).selectExpr(
        "*", f"{resolve_verdict('matches.effect')} AS verdict"
    )
    return judged.selectExpr(
        *calls.columns,
        "verdict",
        "filter(matches, rule -> rule.effect = IF(verdict = 'denied', 'Deny', 'Allow')).sid AS deciding_sids",
        "succeeded AND verdict != 'allowed' AS violation",
    )


def measure_rule_impact(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule: the calls that it matches, those whose verdict hangs on it alone, and those it alone blocks.

    A rule is decisive if it is the only Deny, or the only Allow with no Deny, so no call is judged more than once.
    """
    tallies = (
        with_matching_rules(calls, rules)
        .select("event_id", "ts", "matches")
        .distinct()
        .selectExpr(
            "ts",
            "matches",
            "size(filter(matches, rule -> rule.effect = 'Deny')) AS denies",
            "size(filter(matches, rule -> rule.effect = 'Allow')) AS allows",
        )
        .selectExpr("ts", "denies", "allows", "inline(matches)")
        .groupBy("sid")
        .agg(
            F.expr("count(*) AS matched_calls"),
            F.expr(
                "count_if(IF(effect = 'Deny', denies = 1, denies = 0 AND allows = 1)) AS decisive_calls"
            ),
            F.expr(
                "count_if(effect = 'Deny' AND denies = 1 AND allows > 0) AS opened_calls"
            ),
            F.expr("max(ts) AS last_matched_at"),
        )
    )
    return rules.select("sid", "effect").join(tallies, "sid", "left").fillna(0)
