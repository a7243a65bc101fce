"""Naive Python reference implementations of queries that SQL cannot express. Each maps a data directory to rows."""

import hashlib
import io
import json
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from pinglake.queries.catalog import load_duckdb_sql
from tests.comparing import collect_rows, run_sql


def _table(data_dir: str, name: str) -> list[SimpleNamespace]:
    """Read a table's rows, deduplicated on the first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(
        {
            row[table.column_names[0]]: SimpleNamespace(**row)
            for row in table.to_pylist()
        }.values()
    )


def _run_reference_query(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in run_sql(load_duckdb_sql(name), data_dir).to_pylist()
    ]


def _unzip(content: bytes) -> dict[str, list[str]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        texts = {
            entry.filename: archive.read(entry).decode()
            for entry in archive.infolist()
            if not entry.is_dir()
        }
    except (zipfile.BadZipFile, zlib.error, EOFError, ValueError):
        return None
    return {
        name: re.split(r"\r?\n", re.sub(r"\r?\n\Z", "", text)) if text else []
        for name, text in texts.items()
    }


def _non_blank_lines(members: dict[str, list[str]]) -> list[str]:
    return [line for lines in members.values() for line in lines if line.strip(" \t")]


def _accepted_archives(data_dir: str) -> list[tuple]:
    """Return the key, manifest and members of each archive that passes validation."""
    objects = {
        row.object_key: row.content for row in _table(data_dir, "landing_objects")
    }
    accepted = []
    for key, content in objects.items():
        manifest_bytes = objects.get(key.removesuffix(".zip") + ".manifest.json", b"")
        try:
            manifest = json.loads(manifest_bytes)
            checksum_matches = (
                manifest["md5"].lower() == hashlib.md5(content).hexdigest()
            )
        except (ValueError, TypeError, KeyError, AttributeError):
            continue
        if (
            key.endswith(".zip")
            and len(manifest_bytes) <= 1_048_576
            and checksum_matches
        ):
            accepted.append((key, manifest, _unzip(content)))
    return accepted


def _feeds(data_dir: str) -> list[SimpleNamespace]:
    objects = {
        row.object_key: row.content for row in _table(data_dir, "landing_objects")
    }
    feeds = _run_reference_query(data_dir, "feed_verdicts")
    for feed in feeds:
        feed.landed = feed.object_key in objects
        feed.members = (
            _unzip(objects[feed.object_key]) if feed.route == "extract" else None
        )
        feed.status = (
            "IngestionFailed" if feed.members is None else "IngestionSucceeded"
        )
        feed.reason = None
        if feed.route == "quarantine":
            feed.status, feed.reason = "ChecksumFailed", feed.failure_reason
    return feeds


def ingest_feeds(data_dir):
    for feed in _feeds(data_dir):
        load_summary = (None, None, 0)
        if feed.members is not None:
            prefix = f"staging/{feed.object_key.removesuffix('.zip')}/"
            load_summary = (
                prefix,
                len(feed.members),
                len(_non_blank_lines(feed.members)),
            )
        yield feed.object_key, feed.status, feed.reason, *load_summary


def ingest_restart(data_dir):
    for feed in _feeds(data_dir):
        counts = (
            1,
            len(_non_blank_lines(feed.members or {})),
            int(feed.members is None),
        )
        moved = feed.route == "quarantine"
        yield feed.object_key, feed.status, feed.reason, *counts, feed.landed and moved, feed.landed and not moved


def _first_failure(
    archive: bytes | None, manifest_bytes: bytes | None
) -> tuple[str, str] | None:
    """Return the step and cause of the first failure for an archive and its manifest, or None if both are valid."""
    if manifest_bytes is None or len(manifest_bytes) > 1_048_576:
        return "validate", (
            "manifest_absent" if manifest_bytes is None else "manifest_too_large"
        )
    try:
        manifest = json.loads(manifest_bytes.decode(), parse_constant=int)
    except ValueError:
        return "validate", "manifest_not_json"
    if not isinstance(manifest, dict):
        return "validate", "manifest_not_object"
    if not isinstance(md5 := manifest.get("md5"), str) or not md5:
        return "validate", "manifest_missing_md5_field"
    if not re.fullmatch("[0-9a-fA-F]{32}", md5):
        return "validate", "manifest_md5_not_hex"
    if archive is None or hashlib.md5(archive).hexdigest() != md5.lower():
        return "validate", "archive_absent" if archive is None else "checksum_mismatch"
    try:
        zipfile.ZipFile(io.BytesIO(archive))
    except zipfile.BadZipFile:
        return "extract", "not_a_zip"
    return ("extract", "damaged_member") if _unzip(archive) is None else None


def _status_and_reason(failure: tuple[str, str] | None) -> tuple[str, str | None]:
    if (
        failure is None
        or failure[0] != "validate"
        or failure[1] == "manifest_not_object"
    ):
        return "IngestionFailed" if failure else "IngestionSucceeded", None
    read_errors = dict.fromkeys(
        ("manifest_absent", "manifest_too_large", "manifest_not_json"),
        "manifest_read_error",
    )
    return "ChecksumFailed", {**read_errors, "archive_absent": "object_read_error"}.get(
        failure[1], failure[1]
    )


def isolated_faults(data_dir):
    objects = {
        row.object_key: row.content for row in _table(data_dir, "landing_objects")
    }

    def has_blocked_region(line: str) -> bool:
        try:
            return json.loads(line)["region"] == "KORVATH"
        except (ValueError, TypeError, KeyError):
            return False

    for feed in _feeds(data_dir):
        records = _non_blank_lines(feed.members or {})
        failure = _first_failure(
            objects.get(feed.object_key), objects.get(feed.manifest_key)
        )
        if any(map(has_blocked_region, records)):
            failure = "curate", "write_refused"
        outcome = (
            (*failure, True, 0, 1) if failure else (None, None, None, len(records), 0)
        )
        yield feed.object_key, _status_and_reason(failure)[0], *outcome


def ingest_resubmissions(data_dir):
    files = {row.object_key: row for row in _table(data_dir, "landing_objects")}
    attempts = defaultdict(list)
    for request in _table(data_dir, "ingest_requests"):
        default_manifest_key = (
            request.object_key.removesuffix(".zip") + ".manifest.json"
        )
        manifest_key = (
            default_manifest_key
            if request.manifest_key is None
            else request.manifest_key
        )
        feed_files = files.get(request.object_key), files.get(manifest_key)
        for ts in {
            request.requested_at,
            *(
                max(file.modified_at, request.requested_at)
                for file in feed_files
                if file
            ),
        }:
            contents = [
                file.content if file and file.modified_at <= ts else None
                for file in feed_files
            ]
            attempts[request.object_key].append((ts, request.request_id, contents))
    for key, feed_attempts in attempts.items():
        loaded = False
        for attempt_no, (ts, request_id, (archive, manifest)) in enumerate(
            sorted(feed_attempts), 1
        ):
            failure = _first_failure(archive, manifest)
            outcome = (
                *_status_and_reason(failure),
                0 if failure else len(_non_blank_lines(_unzip(archive))),
            )
            yield key, attempt_no, request_id, ts, *(
                ("AlreadyLoaded", None, 0) if loaded else outcome
            )
            loaded = loaded or not failure


def ingest_outcomes(data_dir):
    return [(feed.object_key, feed.route, feed.status) for feed in _feeds(data_dir)]


def failure_alerts(data_dir):
    for feed in _feeds(data_dir):
        if feed.status == "IngestionFailed":
            message = f"Ingest failed for s3://{feed.bucket}/{feed.object_key}."
            yield feed.object_key, "error", "fatal", "Incident ingest FAILED", message, "incident-ingest"


def ingest_alerts(data_dir):
    warnings = collect_rows(run_sql(load_duckdb_sql("quarantine_alerts"), data_dir))
    return [alert[:-1] for alert in (*warnings, *failure_alerts(data_dir))]


def zip_extract(data_dir):
    for key, _, members in _accepted_archives(data_dir):
        if members is None:
            yield key, None, None, None, True
        for name, lines in (members or {}).items():
            yield from (
                (key, name, line_no, line, False)
                for line_no, line in enumerate(lines, 1)
            )


def extract_summary(data_dir):
    for key, _, members in _accepted_archives(data_dir):
        if members is not None:
            yield key, f"staging/{key[:-4]}/", len(members)


def record_count_reconcile(data_dir):
    for key, manifest, members in _accepted_archives(data_dir):
        if members is None:
            continue
        actual = len(_non_blank_lines(members))
        declared = manifest.get("recordCount")
        if type(declared) is int and -(2**63) <= declared < 2**63:
            status = (
                "match"
                if actual == declared
                else "short" if actual < declared else "surplus"
            )
        else:
            declared, status = None, "undeclared"
        yield key, len(members), actual, declared, status, manifest.get(
            "sourceAgency"
        ) == key.split("/")[0]


def stream_ingest(data_dir):
    lines = [
        {"file_key": key, "line_no": line_no, "line_text": line}
        for key, _, members in _accepted_archives(data_dir)
        for line_no, line in enumerate(_non_blank_lines(members or {}))
    ]
    columns = "file_key, ping_id, event_ts, lat, lon, intersection_id, region, event_date, event_hour"
    sql = f"SELECT {columns} FROM ({load_duckdb_sql('curated_lines')})"
    return (
        run_sql(sql, data_dir, staged_lines=pa.Table.from_pylist(lines))
        if lines
        else []
    )


def intersection_flow_rank(data_dir):
    edges = [
        (move.from_id, move.to_id)
        for move in _run_reference_query(data_dir, "device_moves")
    ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = {node: 1 / len(out_degree | in_degree) for node in out_degree | in_degree}
    for _ in range(20):
        contribs = dict.fromkeys(
            scores,
            sum(s / len(scores) for node, s in scores.items() if not out_degree[node]),
        )
        for src, dst in edges:
            contribs[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(scores) + 0.85 * contrib
            for node, contrib in contribs.items()
        }
    return [
        (node, in_degree[node], out_degree[node], score)
        for node, score in scores.items()
    ]


def _to_sorted_tuple(value: object) -> tuple[str, ...]:
    return tuple(sorted({value} if isinstance(value, str) else set(value or ())))


def _parse_statements(policy_json: str | None) -> list[tuple] | None:
    """Parse each policy statement into (sid, effect, principals, actions, negate_actions, resources, conditions)."""
    try:
        raw_statements = json.loads(policy_json)["Statement"]
    except (ValueError, TypeError, KeyError):
        return None
    raw_statements = (
        raw_statements if isinstance(raw_statements, list) else [raw_statements]
    )
    if not all(isinstance(stmt, dict) for stmt in raw_statements):
        return None
    statements = []
    for stmt in raw_statements:
        principal = stmt.get("Principal")
        conditions = [
            (op, key, vals)
            for op, keys in stmt.get("Condition", {}).items()
            for key, vals in keys.items()
        ]
        statements.append(
            (
                stmt.get("Sid"),
                stmt.get("Effect"),
                _to_sorted_tuple(
                    principal.get("AWS") if isinstance(principal, dict) else principal
                ),
            )
            + (
                _to_sorted_tuple(stmt.get("NotAction", stmt.get("Action"))),
                "NotAction" in stmt,
                _to_sorted_tuple(stmt.get("Resource")),
            )
            + (
                frozenset(
                    (op, key, _to_sorted_tuple(vals)) for op, key, vals in conditions
                ),
            )
        )
    return statements


def _rules(data_dir: str, of_key: bool) -> list[tuple]:
    return [
        (
            rule.sid,
            rule.effect,
            _to_sorted_tuple(rule.principals),
            _to_sorted_tuple(rule.actions),
            rule.negate_actions,
        )
        + (
            _to_sorted_tuple(rule.resources),
            frozenset(
                (c["op"], c["key"], _to_sorted_tuple(c["vals"]))
                for c in rule.conditions
            ),
        )
        for rule in _table(data_dir, "policy_rules")
        if (rule.policy == "key") == of_key
    ]


def _load_snapshots(data_dir: str) -> list[SimpleNamespace]:
    snapshots = sorted(
        _table(data_dir, "policy_snapshots"),
        key=lambda s: (s.snapshot_ts, s.snapshot_id),
    )
    for snapshot in snapshots:
        snapshot.statements = _parse_statements(snapshot.policy_json)
    return snapshots


def _snapshots_by_resource(data_dir: str) -> dict[str, list[SimpleNamespace]]:
    timelines = defaultdict(list)
    for snapshot in _load_snapshots(data_dir):
        if snapshot.statements is not None:
            timelines[snapshot.key_arn].append(snapshot)
    return timelines


def _diff_statements(statements: list[tuple], canonical: list[tuple]) -> set[tuple]:
    approved = {rule[0]: rule[1:] for rule in canonical}
    recorded = [(statement[0] or "", statement[1:]) for statement in statements]
    diffs = {
        ("changed" if sid in approved else "added", sid)
        for sid, body in recorded
        if approved.get(sid) != body
    }
    return diffs | {("removed", sid) for sid in approved.keys() - dict(recorded).keys()}


def policy_statement_scan(data_dir):
    for snapshot in _load_snapshots(data_dir):
        if snapshot.statements is None:
            yield snapshot.snapshot_id, 0, *[None] * 7
        for stmt_no, (*fields, raw_conditions) in enumerate(
            snapshot.statements or [], 1
        ):
            conditions = sorted(
                f"{op}|{key}|{value}"
                for op, key, values in raw_conditions
                for value in values
            )
            yield snapshot.snapshot_id, stmt_no, *(
                list(f) if isinstance(f, tuple) else f for f in fields
            ), conditions


def policy_drift(data_dir):
    canonical = _rules(data_dir, of_key=True)
    for s in _load_snapshots(data_dir):
        findings = (
            {("unreadable", None)}
            if s.statements is None
            else _diff_statements(s.statements, canonical)
        )
        if s.rotation_enabled is False:
            findings.add(("rotation_off", None))
        yield from (
            (s.snapshot_id, *finding, s.key_arn, s.snapshot_ts) for finding in findings
        )


def policy_history(data_dir):
    canonical = _rules(data_dir, of_key=True)
    for key, timeline in _snapshots_by_resource(data_dir).items():
        runs = [
            list(run)
            for _, run in groupby(timeline, lambda snapshot: set(snapshot.statements))
        ]
        starts = [run[0].snapshot_ts for run in runs] + [None]
        for n, run in enumerate(runs):
            yield key, n + 1, starts[n], starts[n + 1], len(run), bool(
                _diff_statements(run[0].statements, canonical)
            )


def drift_attribution(data_dir):
    edits = [
        call
        for call in _table(data_dir, "access_log")
        if call.action == "kms:PutKeyPolicy" and call.succeeded
    ]
    for key, timeline in _snapshots_by_resource(data_dir).items():
        for old, new in pairwise(timeline):
            if set(old.statements) != set(new.statements):
                candidates = [
                    e
                    for e in edits
                    if e.resource == key and old.snapshot_ts < e.ts <= new.snapshot_ts
                ]
                latest = max(
                    ((e.ts, e.event_id, e.principal_arn) for e in candidates),
                    default=(None, None, None),
                )
                yield new.snapshot_id, key, new.snapshot_ts, len(candidates), *latest[
                    1:
                ]


def _matches_any_pattern(texts: list[str], patterns: tuple[str, ...]) -> bool:
    return any(
        re.fullmatch(".*".join(map(re.escape, p.split("*"))), t, re.DOTALL)
        for t in texts
        for p in patterns
    )


def _evaluate_condition(
    op: str, actuals: list[str | None], values: tuple[str, ...]
) -> bool:
    present = [text for text in actuals if text is not None]
    numbers = [
        (float(a), float(v))
        for a in present
        for v in values
        if re.fullmatch(r"[\d.]+ [\d.]+", f"{a} {v}")
    ]
    any_equal = any(text in values for text in present)
    outcomes = {
        "Bool": any_equal,
        "StringEquals": any_equal,
        "StringNotEquals": not any_equal,
        "ArnLike": _matches_any_pattern(present, values),
        "ArnNotLike": not _matches_any_pattern(present, values),
        "NumericLessThan": any(a < v for a, v in numbers),
        "NumericGreaterThan": any(a > v for a, v in numbers),
    }
    outcomes |= {
        f"{name}IfExists": outcome or not present for name, outcome in outcomes.items()
    }
    return outcomes.get(op, False)


def _evaluate_access(call: SimpleNamespace, rules: list[tuple]) -> str:
    arns = [call.principal_arn or ""]
    if assumed_role := re.fullmatch(
        r"arn:(.*):sts::(.*):assumed-role/([^/]+)/.*", arns[0]
    ):
        arns.append("arn:{}:iam::{}:role/{}".format(*assumed_role.groups()))
    context = dict(call.context or ())
    effects = {
        effect
        for _, effect, principals, actions, negate, resources, conditions in rules
        if _matches_any_pattern([call.action], actions) != negate
        if _matches_any_pattern(arns, principals)
        and _matches_any_pattern([call.resource or ""], resources)
        if all(
            _evaluate_condition(
                op, arns if key == "principal" else [context.get(key)], values
            )
            for op, key, values in conditions
        )
    }
    return (
        "denied"
        if "Deny" in effects
        else "allowed" if "Allow" in effects else "not_granted"
    )


def access_under_drift(data_dir):
    canonical = _rules(data_dir, of_key=True)
    other_rules = _rules(data_dir, of_key=False)
    timelines = _snapshots_by_resource(data_dir)
    for call in _table(data_dir, "access_log"):
        if prior_snapshots := [
            snapshot
            for snapshot in timelines[call.resource]
            if snapshot.snapshot_ts <= call.ts
        ]:
            approved = _evaluate_access(call, other_rules + canonical)
            recorded = _evaluate_access(
                call, other_rules + prior_snapshots[-1].statements
            )
            yield call.event_id, prior_snapshots[
                -1
            ].snapshot_id, approved, recorded, approved != recorded
