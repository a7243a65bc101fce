"""Generators for small edge-case test tables. All names, keys, policies and corrupted files are synthetic.

Values have low cardinality and timestamps use coarse intervals, so ties, duplicates and boundary values are common.
Each table is skewed, with one key accounting for about a third of its rows.
"""

import hashlib
import io
import json
import math
import warnings
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pinglake.sources.tables import SCHEMAS

START = datetime(2026, 3, 2, 23, tzinfo=timezone.utc)

SITES = {
    "JX-00000002": (41.0005, -109.9995),
    "JX-00000017": (41.0021, -109.9984),
    "JX-twin": (41.0021, -109.9984),
    "JX-east": (0.5005, 179.9997),
    "JX-pole": (89.9998, 10.0),
    "JX-é": (-0.0004, -0.0004),
}
EDGE_CASE_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 5.0),
    (5.0, math.inf),
    (-math.inf, 5.0),
    (90.0004, 0.0),
    (0.0, 0.0),
    (-0.5005, 1e30),
    (0.5005, -179.9998),
    (89.9997, -170.0),
    (41.05, -109.95),
    (-90.0, 180.0),
]
LINES = [
    '{"ping_id":1,"device_id":2,"event_ts":"2026-03-02T23:30:00-05:00","lat":0.5005,"lon":-0.5005,"region":"007"}',
    '{"ping_id":2,"event_ts":"2026-03-02 23:59:59.999999","lat":"41.0005","lon":"-7","intersection_id":"JX-1"}',
    ' { "lat" : 1, "lat" : 2.25, "region" : "", "unit" : {"a": 1, "a": [2]}, "accuracy_m" : 7 } ',
    '{"ping_id":"3","device_id":4.0,"intersection_id":17,"region":7,"speed_kmh":"9","incident_type":false}',
    '{"ping_id":99999999999999999999,"event_ts":1772492400,"lat":true,"lon":"NaN","speed_kmh":12}',
    '{"event_ts":"2026-02-30T01:00:00Z","lat":null,"lon":" 1.5","region":"a b/c=d%20","accuracy_m":1.5}',
    '{"event_ts":"2026-03-02","lat":[1],"lon":{"x":1},"LAT":3,"intersection_id":"JX-1","note":"é\\n"}',
    '{"event_ts":"1969-12-31T23:59:59.5Z","lat":1e1,"lon":-1.0E-4,"intersection_id":""}',
    "{}",
    '{"lat":41.123456} trailing',
    '{"lat":41.123456},{"lat":2}',
    '{"lat":41.123456,"lon":',
    "{'lat':1}",
    '[{"lat":1}]',
    "null",
    "",
    " \t",
]

ROLES = ["Admin", "Loader", "Hop_1", "Hop2", "EmergencyReader", "EmergencyReaderDrill"]
ROOTS = ["arn:demo:iam::a:root", "arn:demo:iam::b:root"]
KEYS = [
    f"arn:demo:kms:a:key/{name}"
    for name in ("lake-1", "lake-1", "lake-2", "lake_3", "other")
]
MFA_FRESH = ("NumericLessThan", "mfa_age", ["900"])
MFA_STALE = ("NumericGreaterThanIfExists", "mfa_age", ["900"])
UNLISTED_PRINCIPAL = ("ArnNotLike", "principal", ["*/Loader", "*r"])
UNLISTED_ZONE = ("StringNotEquals", "zone", ["a", "it's \\ ${x}"])
MFA_ABSENT = ("BoolIfExists", "mfa_present", ["false"])
# Rule fields: sid, policy, effect, principals, actions, negate_actions, resources, conditions.
RULES = [
    ("Root", "key", "Allow", ["*:root"], ["kms:*"], False, ["*:key/lake-*"], []),
    (
        "Mfa",
        "key",
        "Allow",
        ["*:role/Emergency*"],
        ["kms:Decrypt"],
        False,
        ["*"],
        [MFA_FRESH],
    ),
    (
        "Others",
        "key",
        "Deny",
        ["*"],
        ["kms:De*", "kms:*From"],
        False,
        ["*"],
        [UNLISTED_PRINCIPAL],
    ),
    ("Stale", "guardrail", "Deny", ["*"], ["*:Put*"], False, ["*"], [MFA_STALE]),
    (
        "Zone",
        "guardrail",
        "Deny",
        ["*"],
        ["kms:*", "sts:*"],
        True,
        ["*"],
        [UNLISTED_ZONE],
    ),
    (
        "Plain",
        "guardrail",
        "Deny",
        ["*Hop_*"],
        ["*"],
        False,
        ["*e_3", "%"],
        [MFA_ABSENT],
    ),
    (
        "Unknown",
        "guardrail",
        "Deny",
        ["*"],
        ["*"],
        False,
        ["*"],
        [("DateLessThanIfExists", "now", ["1"])],
    ),
    ("Nobody", "identity", "Allow", [""], ["*"], False, ["", "arn:*"], []),
    ("Empty", "identity", "Allow", [], [], False, [], []),
    (
        "Assume",
        "identity",
        "Allow",
        ["*"],
        ["sts:*", "kms:*"],
        False,
        ["*"],
        [("Bool", "mfa_present", ["true"])],
    ),
]


def make_zip(*members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def make_manifest(content: bytes, **fields: object) -> bytes:
    return json.dumps({"md5": hashlib.md5(content).hexdigest(), **fields}).encode()


def _random_timestamp(rng: Random, step_s: int, num_steps: int) -> datetime:
    return START + timedelta(seconds=step_s * rng.randrange(num_steps))


def _add_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _make_pings(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        intersection_id = rng.choice([*SITES, *["JX-00000002"] * 3])
        lat, lon = (
            round(coord + 0.0005 * rng.choice([0, 0, 0, 1, -1, 4, 9]), 4)
            for coord in SITES[intersection_id]
        )
        if rng.random() < 0.15:
            intersection_id = rng.choice(
                [None, "", "jx-00000002", "JX-unknown", "JX-lost"]
            )
            lat, lon = rng.choice([(lat, lon), rng.choice(EDGE_CASE_POSITIONS)])
        event_ts = _random_timestamp(rng, 300, 30) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        event_ts = rng.choice(
            [event_ts] * 12
            + [event_ts + timedelta(days=1), None, START.replace(year=1969)]
        )
        feed_index = rng.randrange(8)
        rows.append(
            (
                rng.choice([None, *[rng.randrange(500)] * 9]),
                rng.choice([None, 1, 1, 1, *[rng.randrange(2, 40)] * 5]),
                event_ts,
                lat,
                lon,
                intersection_id,
                rng.choice(["007"] * 12 + ["a b/c"] * 3 + ["", None]),
                rng.choice([None, -1.0, math.nan, math.inf, 0.0, 12.5, 48.1, 1e15]),
                rng.choice([None] * 6 + ["collision", "hazard"]),
                None,
                f"agency-{feed_index % 3}",
                f"feed-{feed_index}",
                START + timedelta(hours=[0, 2, 4, 4, 5, 26, 50, 24 * 31][feed_index]),
            )
        )
    # Correcting this ping leaves its original partition and intersection empty.
    original = (
        777,
        2,
        START.replace(year=2045),
        math.nan,
        2.0,
        "JX-gone",
        "x:y%",
        1.0,
        None,
        "n",
        "a",
        "feed-0",
        START,
    )
    corrected = (
        777,
        2,
        START,
        1.0,
        2.0,
        "JX-é",
        "007",
        1.0,
        None,
        "n",
        "a",
        "feed-6",
        START + timedelta(hours=50),
    )
    signed_zero_rows = [
        (778, 2, START, zero, 2.0, "JX-é", "007", 1.0, None, "n", "a", "feed-0", START)
        for zero in (0.0, -0.0)
    ]
    return [
        *_add_duplicates(rng, rows),
        *(row for row in rows if row[11] == "feed-3"),
        original,
        corrected,
        *signed_zero_rows,
    ]


def _make_intersections() -> list[tuple]:
    rows = [
        (name, "007", "Rue d'Été", lat, lon, "signal", 2)
        for name, (lat, lon) in SITES.items()
    ]
    return [
        *rows,
        ("JX-lost", None, None, None, 3.0, None, None),
        ("JX-idle", "007", "", math.nan, 0.0, "stop", 1),
    ]


def _make_weather_calls(rng: Random) -> list[tuple]:
    points = [
        (41.0, -110.0),
        (41.04, -109.95),
        (0.5, 180.0),
        (0.0, 0.0),
        (90.0, 0.0),
        (math.nan, 5.0),
    ]
    rows = [
        (
            call_id,
            _random_timestamp(rng, 900, 8),
            rng.choice(["s0", "s1", "s9"]),
            rng.choice([None, "k0", "k1", "k2", "k3", "k9"]),
            *rng.choice(points),
            rng.choice([200, 200, 299, 300, None]),
            rng.choice([None, 3.5]),
            0.2,
            rng.choice([None, "rain", "fog"]),
        )
        for call_id in range(70)
    ]
    return _add_duplicates(rng, rows)


def _make_staged_lines(rng: Random) -> list[tuple]:
    names = [
        "a/2026-03-02/_x/t.json",
        "a/2026-03-03/5% *é*/.t:1",
        "b/2026-03-03/y/t.gz",
        "c",
    ]
    keys = [f"staging/{name}" for name in names]
    return [
        (key, line_number, text)
        for key in keys
        for line_number, text in enumerate(rng.sample(LINES * 2, 25), 1)
    ]


def _make_objects_and_requests(rng: Random) -> tuple[list[tuple], list[tuple]]:
    body = "\n".join(LINES).encode()
    valid_zip = make_zip(
        ("d/", b""),
        ("d/a.json", body),
        ("_b.json", body.replace(b"\n", b"\r\n") + b"\r\n"),
        ("e", b""),
    )
    uncompressed_zip = make_zip(
        ("good.json", b"{}\n"), ("bad.json", b'{"lat":1}\n'), method=zipfile.ZIP_STORED
    )
    archives = {
        "sound": valid_zip,
        "_hidden 5% *é*+~#": valid_zip,
        "no-members": make_zip(),
        "twice-named": make_zip(("a", b"{}\n{}\n"), ("a", b"\n{}")),
        "escaping": make_zip(
            ("../../up.json", b"{}\n"),
            ("/abs.json", b"{}\n"),
            ("x", b"{}\n"),
            ("x/y", b"{}\n"),
        ),
        "zero-bytes": b"",
        "cut": valid_zip[:-9],
        "bad-crc": uncompressed_zip.replace(b'"lat":1', b'"lat":2'),
    }
    objects = {}
    for name, content in archives.items():
        objects[f"a/2026-03-02/{name}.zip"] = content
        count = rng.choice([0, 1, 30, 30.0, "30", 2**63])
        objects[f"a/2026-03-02/{name}.manifest.json"] = make_manifest(
            content, recordCount=count, sourceAgency="a"
        )

    md5 = hashlib.md5(valid_zip).hexdigest()
    manifests = [
        f'{{"md5": "{md5.upper()}", "sourceAgency": 5}}',
        f'{{"md5": "{"0" * 32}", "md5": "{md5}"}}',
        f'{{"md5": "{md5}", "md5": "{"0" * 32}"}}',
        f'{{"md5": "{md5}"}}'.ljust(1_048_576),
        f'{{"md5": "{md5}"}}'.ljust(1_048_577),
        f'{{"md5": "{md5}"}} x',
        f'{{"md5": "{md5}\\n"}}',
        f'{{"MD5": "{md5}"}}',
        '{"md5": 12345678901234567890123456789012}',
        '{"md5": ""}',
        "[1]",
        "null",
        "",
    ]
    for i, text in enumerate(manifests):
        objects[f"b/2026-03-03/deep/{i}.zip"] = valid_zip
        objects[f"b/2026-03-03/deep/{i}.manifest.json"] = text.encode()
    objects |= {"top.zip": b"", "c/x.ZIP": valid_zip}
    objects |= {
        "c/orphan.manifest.json": make_manifest(valid_zip),
        "c/b.manifest.json": b"\xff",
    }

    requested_keys = [key for key in objects if key.endswith(".zip")][1:] + [
        "c/orphan.zip",
        "c/x.ZIP",
        "c/../top.zip",
        "c",
    ]
    requests = [
        (
            i,
            _random_timestamp(rng, 600, 3),
            "landing",
            key,
            None if i < len(requested_keys) else "c/orphan.manifest.json",
        )
        for i, key in enumerate(requested_keys + rng.sample(requested_keys, 6))
    ]
    return [
        (key, _random_timestamp(rng, 600, 5), content)
        for key, content in objects.items()
    ], _add_duplicates(rng, requests)


def _make_access_log(rng: Random) -> list[tuple]:
    def make_session_arn(role: str) -> str:
        return f"arn:demo:sts::{rng.choice('ab')}:assumed-role/{role}/s"

    actions = (
        ["kms:Decrypt"] * 4
        + ["sts:AssumeRole"] * 3
        + ["kms:PutKeyPolicy", "kms:decrypt", "kms:DisableKey"]
    )
    actions += [
        "kms:ReEncryptFrom",
        "config:StopRecorder",
        "cloudtrail:UpdateTrail",
        "cloudtrail:UpdateTrails",
    ]
    actions += [
        "organizations:DetachPolicy",
        "organizations:AttachPolicy",
        "kms:GenerateDataKeyPair",
        "bare",
    ]
    context_values = {
        "mfa_present": ["true", "true", "false", "True", None],
        "mfa_age": ["0", "899.5", "900", "901", "n/a", "NaN", None],
        "zone": ["a", "b", "it's \\ ${x}"],
    }
    rows = []
    for event_id in rng.sample(range(5000), 700):
        action, role = rng.choice(actions), rng.choice(ROLES)
        principal_arn = rng.choice(
            [
                None,
                "arn:demo:iam::a:user/u",
                *ROOTS,
                *[make_session_arn("Loader")] * 4,
                *map(make_session_arn, ROLES),
            ]
        )
        resource = rng.choice(
            [None, *(ROOTS * 2 if "organizations" in action else KEYS)]
        )
        issued_arn = None
        if action == "sts:AssumeRole":
            user_arn = rng.choice([None, "arn:demo:iam::a:user/u"])
            principal_arn = (
                user_arn
                if role == "Admin"
                else make_session_arn(ROLES[ROLES.index(role) - 1])
            )
            resource = f"arn:demo:iam::{rng.choice('ab')}:role/{role}"
            issued_arn = rng.choice(
                [None, principal_arn, *[make_session_arn(role)] * 4]
            )
        context = {
            key: rng.choice(values)
            for key, values in context_values.items()
            if rng.random() < 0.8
        }
        principal_type = (
            "Root"
            if principal_arn in ROOTS
            else rng.choice(["User"] * 12 + [None, "Root"])
        )
        ts = _random_timestamp(rng, 300, 60) + timedelta(
            seconds=rng.choice([0, 0, 0, 1])
        )
        source_ip = rng.choice([None, "10.0.0.1", "fe80::1"])
        succeeded = rng.random() < 0.6
        rows.append(
            (
                event_id,
                ts,
                principal_arn,
                principal_type,
                action,
                resource,
                succeeded,
                issued_arn,
                source_ip,
                context or None,
            )
        )
    return _add_duplicates(rng, rows)


def _make_recent_calls(rng: Random, access_log: list[tuple]) -> list[tuple]:
    """Generate new calls, late-arriving calls for hours covered by ``access_log``, and duplicates of its calls."""
    rows = []
    for event_id, ts, *rest in {row[0]: row for row in access_log}.values():
        new_id, offset_days = rng.choice(
            [(event_id, 0), (event_id + 5000, 0), *[(event_id + 5000, 1)] * 4]
        )
        ts += timedelta(days=offset_days)
        rows.append(
            (new_id, ts, *rest, ts + timedelta(days=rng.choice([1 - offset_days, 1])))
        )
    return _add_duplicates(rng, rows)


def _make_snapshots(rng: Random) -> list[tuple]:
    def make_policy_value(values: list[str]) -> object:
        return (
            values[0]
            if len(values) == 1 and rng.random() < 0.5
            else rng.sample(values * 2, 2 * len(values))
        )

    def make_statement(
        sid, _, effect, principals, actions, negate_actions, resources, conditions
    ) -> dict:
        return {
            "Sid": sid,
            "Effect": effect,
            "Principal": rng.choice(
                [make_policy_value(principals), {"AWS": make_policy_value(principals)}]
            ),
            "NotAction" if negate_actions else "Action": make_policy_value(actions),
            "Resource": make_policy_value(resources),
            "Condition": {
                op: {key: make_policy_value(values)} for op, key, values in conditions
            },
        }

    def make_policy_document() -> str | None:
        canonical = rng.sample(
            [make_statement(*rule) for rule in RULES if rule[1] == "key"], 3
        )
        extra = make_statement(*rng.choice(RULES[3:]))
        without_sid = {key: value for key, value in extra.items() if key != "Sid"}
        variants = [
            canonical[1:],
            canonical * 2,
            [*canonical, without_sid],
            [*canonical, {**extra, "Sid": "Mfa"}],
        ]
        variants += [extra, [], [{}]]
        malformed = [
            None,
            "[]",
            *(
                f'{{"Statement": {suffix}'
                for suffix in ("[1]}", "[{}, null]}", '"x"}', "[")
            ),
        ]
        documents = [
            json.dumps({"Statement": variant})
            for variant in (canonical, canonical, rng.choice(variants))
        ]
        return rng.choice([*documents, *documents, rng.choice(malformed)])

    rows = [
        (
            snapshot_id,
            _random_timestamp(rng, 3600, 4)
            + timedelta(days=rng.choice([0, 0, 1, 2, 3])),
            rng.choice(KEYS[:-1]),
        )
        + (rng.choice([True, False, None]), make_policy_document())
        for snapshot_id in rng.sample(range(999), 90)
    ]
    return _add_duplicates(rng, rows)


def _make_rotation_log(rng: Random) -> list[tuple]:
    rows = [
        (
            event_id,
            _random_timestamp(rng, 900, 9),
            f"s{rng.choice([0, 0, 0, *range(7)])}",
            f"v{rng.randrange(5)}",
            rng.choice(
                [
                    "createSecret",
                    "testSecret",
                    "testSecret",
                    "finishSecret",
                    "revoke",
                    "FinishSecret",
                ]
            ),
            rng.choice([None, 200, 299, 300, 404, 500, 500]),
            rng.choice([None, "k0", "k1", "k2", "k3"]),
            rng.choice([None, "k0", "k1", "k2"]),
        )
        for event_id in rng.sample(range(999), 260)
    ]
    return _add_duplicates(rng, rows)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all input tables to ``output_dir`` as Parquet files."""
    rng = Random(seed)
    objects, requests = _make_objects_and_requests(rng)
    tables = {
        "pings": _make_pings(rng),
        "intersections": _make_intersections(),
        "staged_lines": _make_staged_lines(rng),
        "landing_objects": objects,
        "ingest_requests": requests,
        "access_log": _make_access_log(rng),
        "policy_rules": RULES,
        "policy_snapshots": _make_snapshots(rng),
        "rotation_log": _make_rotation_log(rng),
        "weather_calls": _make_weather_calls(rng),
    }
    tables["recent_calls"] = _make_recent_calls(rng, tables["access_log"])
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.table([list(column) for column in zip(*rows)], schema=schema),
            output_dir / f"{name}.parquet",
        )
