"""Strict JSON parsing based on Spark's VARIANT type, which distinguishes ``123`` from ``"123"``."""

from pyspark.sql import DataFrame

from pinglake.session import with_column_no_pushdown

OBJECT_TYPE = "MAP<STRING, VARIANT>"


def with_parsed_json(
    df: DataFrame, json_expr: str, output_col: str, as_type: str = "VARIANT"
) -> DataFrame:
    """Parse ``json_expr`` into ``output_col``, which is null unless the input is exactly one JSON value.

    For duplicate keys, the last value is used. Spark reads ``allowDuplicateKeys`` from the session at execution time,
    so this function enables it for the whole session.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an array with
    its own hash appended as a sentinel: the input held exactly one value only if the hash is the second element.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed_df = df.selectExpr(
        "*",
        f"try_parse_json(concat('[', {json_expr}, ',', xxhash64({json_expr}), ']')) AS _pair",
    )
    is_single_value = (
        f"try_variant_get(_pair, '$[1]', 'BIGINT') = xxhash64({json_expr})"
    )
    value = f"try_variant_get(_pair, '$[0]', '{as_type}')"
    return with_column_no_pushdown(
        parsed_df, f"IF({is_single_value}, {value}, NULL)", output_col
    ).drop("_pair")


def field(document: str, name: str) -> str:
    """Extract a field as VARIANT; null if it is missing or the document is not an object."""
    return f"try_variant_get({document}, '$.{name}')"


def as_object(value: str) -> str:
    """Cast a JSON object to a map; null for any other value."""
    return f"try_cast({value} AS {OBJECT_TYPE})"


def as_string(value: str) -> str:
    """Cast a JSON string to STRING; null for any other value."""
    return (
        f"IF(schema_of_variant({value}) = 'STRING', try_cast({value} AS STRING), NULL)"
    )


def as_integer(value: str) -> str:
    """Cast a JSON integer that fits in 64 bits to BIGINT; null for any other value."""
    return (
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS BIGINT), NULL)"
    )


def as_number(value: str) -> str:
    """Cast a JSON number to DOUBLE; null for any other value."""
    return f"IF(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS DOUBLE))"


def as_string_set(value: str) -> str:
    """Convert an array or a single value to a sorted array of distinct strings; empty if the value is missing."""
    items = f"coalesce(try_cast({value} AS ARRAY<STRING>), array(try_cast({value} AS STRING)))"
    return f"sort_array(array_distinct(array_compact({items})))"


def has_value(value: str) -> str:
    """Check whether a field is present and not JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def json_type(value: str) -> str:
    """Return the value's JSON type name: string, number, boolean, object, array or null."""
    return f"""CASE substring_index(schema_of_variant({value}), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'VOID' THEN 'null' ELSE 'number'
    END"""
