"""Parse JSON Lines into typed pings. A malformed line or invalid field does not affect other lines or fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.documents import (
    OBJECT_TYPE,
    as_integer,
    as_number,
    as_string,
    has_value,
    with_parsed_json,
)
from pinglake.functions.text import decimal_number, is_blank, parse_iso_timestamp, is_in


def _as_coordinate(value: str) -> str:
    return f"coalesce({as_number(value)}, {decimal_number(as_string(value))})"


# Maps each declared ping field to the parser for its JSON value.
_FIELD_PARSERS = {
    "ping_id": as_integer,
    "device_id": as_integer,
    "event_ts": as_string,
    "lat": _as_coordinate,
    "lon": _as_coordinate,
    "intersection_id": as_string,
    "region": as_string,
    "speed_kmh": as_number,
    "incident_type": as_string,
    "accuracy_m": as_integer,
}
_CHECKED_FIELDS = ("event_ts", "lat", "lon")

PING_COLUMNS = (*_FIELD_PARSERS, "extra_fields")
STANDARD_FIELDS = tuple(name for name in _FIELD_PARSERS if name != "accuracy_m")
"""The fields that every agency sends."""


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and add ``fields``, a map of VARIANT values that is null unless the line is one JSON object."""
    return with_parsed_json(
        lines_df.filter(f"NOT {is_blank('line_text')}"),
        "line_text",
        "fields",
        OBJECT_TYPE,
    )


def _parse(lines_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    extracted_df = with_fields(lines_df).selectExpr(
        "*", *(f"fields['{name}'] AS json_{name}" for name in field_names)
    )
    typed_df = extracted_df.selectExpr(
        "*",
        *(f"{_FIELD_PARSERS[name](f'json_{name}')} AS {name}" for name in field_names),
    )
    bad_value_expr = " OR ".join(
        f"({name} IS NULL AND {has_value(f'json_{name}')})" for name in _CHECKED_FIELDS
    )
    declared_count_expr = " + ".join(f"nvl2(json_{name}, 1, 0)" for name in field_names)
    undeclared_expr = (
        f"map_filter(fields, (name, value) -> NOT {is_in('name', field_names)})"
    )
    return typed_df.withColumn(
        "event_ts", F.expr(parse_iso_timestamp("event_ts"))
    ).selectExpr(
        *lines_df.columns,
        f"CASE WHEN fields IS NULL THEN 'malformed' WHEN {bad_value_expr} THEN 'bad_value' ELSE 'ok' END AS status",
        *field_names,
        f"IF(size(fields) > {declared_count_expr}, {undeclared_expr}, NULL) AS undeclared",
    )


def parse_pings(lines_df: DataFrame) -> DataFrame:
    """Add the ping columns and a ``status`` to every non-blank line.

    Missing fields and fields of the wrong type are null, although coordinates may be numeric strings. Undeclared fields
    are kept as a JSON object in ``extra_fields``, so agencies can add fields without changing the table schema.
    ``status`` is ``malformed`` if the line is not a single JSON object, ``bad_value`` if its timestamp or a coordinate
    cannot be parsed, and ``ok`` otherwise.
    """
    return (
        _parse(lines_df, list(_FIELD_PARSERS))
        .withColumn("extra_fields", F.to_json("undeclared"))
        .drop("undeclared")
    )


def parse_standard_fields(lines_df: DataFrame) -> DataFrame:
    """Like ``parse_pings``, but for ``STANDARD_FIELDS`` only. Others go in ``undeclared``, a map of VARIANT values."""
    return _parse(lines_df, STANDARD_FIELDS)
