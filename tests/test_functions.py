"""Tests for scalar SQL expressions, using Python's standard library as the reference."""

import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random
from urllib.parse import quote

import pyarrow as pa
import pytest

from pinglake.functions import geo, keys, text, times
from pinglake.functions.documents import with_parsed_json
from tests.comparing import collect_rows


def evaluate(spark, expression: str, **columns: list) -> list:
    return [
        row[0]
        for row in collect_rows(
            spark.createDataFrame(pa.table(columns)).selectExpr(expression)
        )
    ]


@pytest.mark.parametrize("decimals", [0, 1, 3, 4, 7])
def test_rounding_matches_decimal_half_up_at_boundaries(spark, decimals):
    rng = Random(decimals)
    midpoints = [
        float(Decimal(10 * rng.randint(-(10**6), 10**6) + 5).scaleb(-decimals - 1))
        for _ in range(2000)
    ]
    rounded = [round(midpoint, decimals) for midpoint in midpoints]
    values = [
        math.nextafter(v, toward)
        for v in midpoints + rounded
        for toward in (v, math.inf, -math.inf)
    ]
    values.append(1e15 + 0.125)
    expected = [
        float(Decimal(repr(v)).quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_UP))
        for v in values
    ]
    assert evaluate(spark, geo.round_coordinate("v", decimals), v=values) == expected


def test_rounding_preserves_special_values_and_avoids_negative_zero(spark):
    result = evaluate(
        spark,
        geo.round_coordinate("v", 3),
        v=[None, math.inf, -math.inf, 1e308, math.nan, -0.0004, -0.5005],
    )
    assert list(map(str, result)) == [
        "None",
        "inf",
        "-inf",
        "1e+308",
        "nan",
        "0.0",
        "-0.501",
    ]


def test_distance_handles_antimeridian_and_propagates_null(spark):
    result = evaluate(
        spark, geo.distance_m("0", "179.5D", "0", "lon"), lon=[-179.5, -0.5, None]
    )
    assert result == [
        pytest.approx(math.radians(1) * 6_371_000),
        pytest.approx(math.pi * 6_371_000),
        None,
    ]


def test_utc_date_and_hour_handle_offsets_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime.fromisoformat(t)
        for t in ("1969-12-31T23:59:59.999999Z", "2026-05-12T23:30:00-05:00")
    ]
    result = evaluate(
        spark,
        f"concat({times.utc_date('t')}, ' ', {times.utc_hour('t')})",
        t=timestamps,
    )
    assert result == ["1969-12-31 23", "2026-05-13 4"]


def test_parse_iso_timestamp_accepts_only_iso_datetimes(spark):
    valid = [
        "2026-03-02T01:02:00Z",
        "2026-03-02 01:02:00",
        "2026-03-02T06:32:00+0530",
        "2026-03-01T20:02:00.0-05",
    ]
    valid += [
        "2026-03-02T01:02",
        "2026-03-02T02:02+01:00",
        "2026-03-02T01:02:00.000000999Z",
    ]
    invalid = [
        "2026-03-02",
        "2026-3-2 1:02:00",
        "2026-02-30T01:02:00",
        "2026-03-02T25:00:00",
        "2026-03-02T01:02:00Z\n",
    ]
    invalid += ["2026-03-02T01:02:00 UTC", "now", ""]
    expected = [datetime.fromisoformat(valid[0])] * len(valid) + [None] * len(invalid)
    assert evaluate(spark, text.parse_iso_timestamp("t"), t=valid + invalid) == expected


def test_literal_round_trips_quotes_escapes_and_variables(spark):
    special_chars = 'it\'s \\ \\n \\% ${env:HOME} \n "é" 😀 --'
    assert evaluate(spark, text.literal(special_chars), one=[1]) == [special_chars]


def test_asterisk_is_the_only_pattern_wildcard(spark):
    patterns = ["".join(p) for n in range(5) for p in product("a*", repeat=n)] + [
        "a*b*a",
        "_",
        "%*",
        "!*",
        ".",
        "\\*é",
    ]
    texts = ["".join(t) for n in range(4) for t in product("ab", repeat=n)] + [
        "_",
        "%",
        "!!",
        "a\na",
        "A",
        "\\é",
    ]
    expected = [
        [
            bool(re.fullmatch(".*".join(map(re.escape, p.split("*"))), t, re.S))
            for p in patterns
        ]
        for t in texts
    ]
    match_expr = f"transform(ps, p -> {text.fits('t', 'p')})"
    assert evaluate(spark, match_expr, t=texts, ps=[patterns] * len(texts)) == expected


def test_copy_source_is_url_encoded(spark):
    object_keys = ["".join(map(chr, range(32, 127))), "a/é 😀/%2F+%7E.zip"]
    assert evaluate(spark, keys.copy_source("'b'", "k"), k=object_keys) == [
        f"b/{quote(key)}" for key in object_keys
    ]


def test_only_assumed_role_sessions_normalize_to_role_arn(spark):
    non_session_arns = [
        "arn:p:iam::a:user/u",
        "arn:p:sts::a:assumed-role/R",
        "urn:p:sts::a:assumed-role/R/s",
        "",
        None,
    ]
    result = evaluate(
        spark,
        keys.normalize_principal_arn("p"),
        p=["arn:p:sts::a:assumed-role/R/s:1/x", *non_session_arns],
    )
    assert result == ["arn:p:iam::a:role/R", *non_session_arns]


def test_json_parsing_requires_exactly_one_strict_json_value(spark):
    valid = {
        ' {"a": 1, "a": {"b": 1, "b": 2}}\n': '{"a":{"b":2}}',
        "null": "null",
        "[]": "[]",
    }
    invalid = [
        "",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":01}',
        "{'a':1}",
        "\ufeff{}",
    ]
    df = spark.createDataFrame(pa.table({"t": [*valid, *invalid]}))
    assert dict(
        with_parsed_json(df, "t", "d").selectExpr("t", "to_json(d)").collect()
    ) == valid | dict.fromkeys(invalid)
