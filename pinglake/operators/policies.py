"""Key policy snapshots: parsing, drift detection against the canonical policy, and change attribution.

Most snapshots share a handful of documents, so each distinct document is parsed once and the result is joined back
to the snapshots on the document hash.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.documents import (
    as_object,
    as_string_set,
    field,
    has_value,
    with_parsed_json,
)
from pinglake.operators.access_rules import (
    rule_matches,
    resolve_verdict,
    with_matching_rules,
    with_match_fields,
)
from pinglake.operators.ordered import scan
from pinglake.operators.skew import lookup_join
from pinglake.workspace import materialize

SNAPSHOT_ORDER = ("snapshot_ts", "snapshot_id")

_PATTERN_LIST_FIELDS = ("principals", "actions", "resources")
_DOCUMENT_ID_EXPR = "unhex(sha2(nvl(policy_json, ''), 256))"


def _normalize_statement(
    sid: str,
    effect: str,
    principals: str,
    actions: str,
    negate: str,
    resources: str,
    clauses: str,
) -> str:
    """Return SQL that normalizes a statement to the rule schema, so that equivalent statements compare equal."""
    matching_clauses = (
        "filter(clauses, other -> other.op = clause.op AND other.key = clause.key)"
    )
    merged = f"struct(clause.op, clause.key, sort_array(array_distinct(flatten({matching_clauses}.vals))) AS vals)"
    conditions = f"array_distinct(transform(filter(clauses, clause -> size(clause.vals) > 0), clause -> {merged}))"
    return f"""struct(
        {sid} AS sid, {effect} AS effect, {principals} AS principals, {actions} AS actions,
        {negate} AS negate_actions, {resources} AS resources,
        transform(array({clauses}), clauses -> sort_array({conditions}))[0] AS conditions
    )"""


def _parse_recorded_statement(statement: str) -> str:
    principal = field(statement, "Principal")
    negated = has_value(field(statement, "NotAction"))
    clause = f"struct(test.key AS op, entry.key AS key, {as_string_set('entry.value')} AS vals)"
    clauses = f"""nvl(flatten(array_compact(transform(
        map_entries({as_object(field(statement, "Condition"))}),
        test -> transform(map_entries({as_object("test.value")}), entry -> {clause})
    ))), array())"""
    return _normalize_statement(
        f"try_cast({field(statement, 'Sid')} AS STRING)",
        f"try_cast({field(statement, 'Effect')} AS STRING)",
        as_string_set(
            f"nvl2({as_object(principal)}, {field(principal, 'AWS')}, {principal})"
        ),
        as_string_set(
            f"IF({negated}, {field(statement, 'NotAction')}, {field(statement, 'Action')})"
        ),
        negated,
        as_string_set(field(statement, "Resource")),
        clauses,
    )


def _parse_policy_documents(snapshots: DataFrame) -> DataFrame:
    """Parse each distinct document into ``statements`` and a ``fingerprint`` of their set; both null if malformed."""
    raw_documents = snapshots.selectExpr(
        "nvl(policy_json, '') AS policy_json"
    ).distinct()
    stmt_field = field("document", "Statement")
    raw_statements = with_parsed_json(
        raw_documents, "policy_json", "document"
    ).selectExpr(
        f"{_DOCUMENT_ID_EXPR} AS document_id",
        f"nvl(try_cast({stmt_field} AS ARRAY<VARIANT>), array({stmt_field})) AS items",
    )
    is_valid = f"forall(items, item -> {as_object('item')} IS NOT NULL)"
    parsed = raw_statements.selectExpr(
        "document_id",
        f"IF({is_valid}, transform(items, item -> {_parse_recorded_statement('item')}), NULL) AS statements",
    )
    fingerprint = "sha2(to_json(sort_array(array_distinct(statements))), 256)"
    return materialize(parsed.selectExpr("*", f"{fingerprint} AS fingerprint"))


def _with_statement_diffs(documents: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``departures``: each ``sid`` that was added, removed or changed relative to the canonical key policy."""
    principals, actions, resources = map(
        "sort_array(array_distinct({}))".format, _PATTERN_LIST_FIELDS
    )
    statement = _normalize_statement(
        "sid", "effect", principals, actions, "negate_actions", resources, "conditions"
    )
    # The canonical policy is a single document, like those it is compared with, so it fits in one row.
    canonical = (
        rules.filter("policy = 'key'").selectExpr(f"collect_list({statement})").scalar()
    )
    with_sids = F.transform(
        "statements",
        lambda stmt: stmt.withField("sid", F.coalesce(stmt["sid"], F.lit(""))),
    )
    sid_exprs = {
        "added": "array_except(named.sid, canonical.sid)",
        "removed": "array_except(canonical.sid, named.sid)",
        "changed": "array_intersect(array_except(named, canonical).sid, canonical.sid)",
    }
    diffs = ", ".join(
        f"transform({e}, sid -> struct('{finding}' AS finding, sid))"
        for finding, e in sid_exprs.items()
    )
    with_canonical = documents.withColumns({"named": with_sids, "canonical": canonical})
    return with_canonical.selectExpr(
        *documents.columns, f"concat({diffs}) AS departures"
    )


def _join_policy_documents(snapshots: DataFrame, documents: DataFrame) -> DataFrame:
    """Deduplicate snapshots and join them to ``documents`` on the document hash, dropping ``policy_json``."""
    metadata = snapshots.selectExpr(
        *snapshots.drop("policy_json").columns, f"{_DOCUMENT_ID_EXPR} AS document_id"
    )
    return lookup_join(metadata.distinct(), documents, ["document_id"], origin=metadata)


def statements(snapshots: DataFrame) -> DataFrame:
    """Return one normalized row per snapshot and statement. A malformed document yields one with ``statement_no`` 0."""
    exploded = _join_policy_documents(
        snapshots, _parse_policy_documents(snapshots).drop("fingerprint")
    ).selectExpr(
        "snapshot_id", "posexplode(nvl(statements, array(NULL))) AS (place, statement)"
    )
    condition_strings = "transform(conditions, c -> transform(c.vals, value -> concat_ws('|', c.op, c.key, value)))"
    flattened = exploded.selectExpr(
        "snapshot_id", "nvl2(statement, place + 1, 0) AS statement_no", "statement.*"
    )
    return flattened.withColumn(
        "conditions",
        F.expr(f"sort_array(array_distinct(flatten({condition_strings})))"),
    )


def detect_policy_drift(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Return findings per snapshot: added, removed or changed statements, ``unreadable`` or ``rotation_off``."""
    documents = _with_statement_diffs(_parse_policy_documents(snapshots), rules).select(
        "document_id", "departures"
    )

    def build_finding(finding: str) -> str:
        return f"array(struct('{finding}' AS finding, string(NULL) AS sid))"

    rotation_finding = (
        f"IF(NOT rotation_enabled, {build_finding('rotation_off')}, array())"
    )
    return _join_policy_documents(snapshots, documents).selectExpr(
        "snapshot_id",
        f"inline(concat(nvl(departures, {build_finding('unreadable')}), {rotation_finding}))",
        "key_arn",
        "snapshot_ts",
    )


def get_policy_states(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the parseable snapshots with their policy ``fingerprint`` and a ``drifted`` flag."""
    documents = _with_statement_diffs(
        _parse_policy_documents(snapshots), rules
    ).selectExpr("document_id", "fingerprint", "size(departures) > 0 AS drifted")
    valid_snapshots = _join_policy_documents(snapshots, documents).filter(
        "fingerprint IS NOT NULL"
    )
    return valid_snapshots.select("key_arn", *SNAPSHOT_ORDER, "fingerprint", "drifted")


def attribute_changes(snapshots: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Attribute each policy change between a key's consecutive snapshots to the edits logged between them.

    An ``edit_count`` of 0 means the change has no matching edit in the audit log.
    """
    snapshot_events = (
        _join_policy_documents(
            snapshots, _parse_policy_documents(snapshots).drop("statements")
        )
        .filter("fingerprint IS NOT NULL")
        .selectExpr(
            "key_arn",
            "snapshot_ts AS ts",
            "true AS is_snapshot",
            "snapshot_id AS id",
            "fingerprint",
        )
    )
    edit_events = audit_log.filter(
        "action = 'kms:PutKeyPolicy' AND succeeded AND resource IS NOT NULL"
    ).selectExpr(
        "resource AS key_arn",
        "ts",
        "false AS is_snapshot",
        "event_id AS id",
        "principal_arn",
    )
    timeline = scan(
        snapshot_events.unionByName(edit_events.distinct(), allowMissingColumns=True),
        ["key_arn"],
        ["ts", "is_snapshot", "id"],
        nearest={"last_edit": "IF(is_snapshot, NULL, struct(id, principal_arn))"},
        running={"edits": "IF(is_snapshot, NULL, 1)"},
    )
    with_edit_counts = materialize(timeline.filter("is_snapshot").fillna({"edits": 0}))
    return (
        scan(
            with_edit_counts,
            ["key_arn"],
            ["ts", "id"],
            nearest={"previous": "struct(fingerprint, edits)"},
        )
        .filter("fingerprint != previous.fingerprint")
        .selectExpr(
            "id AS snapshot_id",
            "key_arn",
            "ts AS snapshot_ts",
            "edits - previous.edits AS edit_count",
            "IF(edits > previous.edits, last_edit.id, NULL) AS edit_event_id",
            "IF(edits > previous.edits, last_edit.principal_arn, NULL) AS edited_by",
        )
    )


def evaluate_access_under_drift(
    audit_log: DataFrame, snapshots: DataFrame, rules: DataFrame
) -> DataFrame:
    """Evaluate each call on a key against both the canonical rules and the key's latest snapshot as of the call."""
    # Documents that match the canonical policy need no second evaluation, so their statements are set to null.
    documents = materialize(
        _with_statement_diffs(
            _parse_policy_documents(snapshots).filter("statements IS NOT NULL"), rules
        ).selectExpr(
            "document_id", "IF(size(departures) > 0, statements, NULL) AS statements"
        )
    )
    valid_snapshots = _join_policy_documents(
        snapshots, documents.selectExpr("document_id", "true AS readable")
    ).filter("readable")
    snapshot_events = valid_snapshots.selectExpr(
        "key_arn AS resource",
        "snapshot_ts AS ts",
        "false AS is_call",
        "snapshot_id AS event_id",
        "document_id",
    )
    call_cols = ["event_id", "principal_arn", "action", "resource", "context"]
    calls = (
        audit_log.filter("resource IS NOT NULL")
        .dropDuplicates(["event_id"])
        .selectExpr(*call_cols, "ts", "true AS is_call")
    )
    timeline = scan(
        calls.unionByName(materialize(snapshot_events), allowMissingColumns=True),
        ["resource"],
        ["ts", "is_call", "event_id"],
        nearest={
            "snapshot": "IF(is_call, NULL, struct(event_id AS snapshot_id, document_id))"
        },
    )
    matched_calls = materialize(
        timeline.filter("is_call AND snapshot IS NOT NULL").select(
            *call_cols, "snapshot.*"
        )
    )
    recorded_effects = f"""concat(
        filter(matches, rule -> rule.policy != 'key').effect,
        filter(statements, rule -> {rule_matches("rule")}).effect
    )"""
    drifted_documents = documents.filter("statements IS NOT NULL")
    return (
        with_match_fields(
            with_matching_rules(
                lookup_join(matched_calls, drifted_documents, ["document_id"]), rules
            )
        )
        .selectExpr("*", f"nvl({recorded_effects}, matches.effect) AS effects")
        .selectExpr(
            "event_id",
            "snapshot_id",
            f"{resolve_verdict('matches.effect')} AS canonical_verdict",
            f"{resolve_verdict('effects')} AS recorded_verdict",
        )
        .selectExpr("*", "canonical_verdict != recorded_verdict AS differs")
    )
