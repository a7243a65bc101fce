"""String expressions: SQL literals, wildcard matching, and strict number and timestamp parsing."""

from collections.abc import Collection

_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_DATETIME_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def literal(value: str) -> str:
    """Quote a Python string as a SQL literal. Dollar signs are escaped so Spark does not expand ``${...}``."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in(text: str, values: Collection[str]) -> str:
    """Check whether ``text`` equals one of the given strings."""
    return f"({text} IN ({', '.join(map(literal, values))}))" if values else "false"


def fits(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a pattern whose only wildcard is ``*`` (zero or more characters).

    LIKE would compile a regular expression for every row, so common patterns use plain string functions instead.
    """
    prefix = f"substring_index({pattern}, '*', 1)"
    suffix = f"substring_index({pattern}, '*', -1)"
    infix = f"substring_index(substring_index({pattern}, '*', 2), '*', -1)"
    remainder = f"substring({text}, length({prefix}) + 1)"
    escaped = f"replace(replace(replace({pattern}, '!', '!!'), '%', '!%'), '_', '!_')"
    return f"""(startswith({text}, {prefix}) AND CASE {pattern}
        WHEN {prefix} THEN {text} = {pattern}
        WHEN concat({prefix}, '*') THEN true
        WHEN concat({prefix}, '*', {suffix}) THEN endswith({remainder}, {suffix})
        WHEN concat({prefix}, '*', {infix}, '*') THEN contains({remainder}, {infix})
        ELSE {text} LIKE replace({escaped}, '*', '%') ESCAPE '!'
    END)"""


def decimal_number(text: str) -> str:
    """Parse a decimal string as a double; null if invalid. Unlike a cast, this rejects ``NaN``, ``1d`` and padding."""
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp; null if invalid. Values without an offset are interpreted as UTC."""
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\\z' THEN {text}
        WHEN {text} RLIKE r'{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}\\z' THEN concat({text}, 'Z')
        WHEN {text} RLIKE r'{_DATETIME_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\\z' THEN overlay({text} PLACING ':00' FROM 17 FOR 0)
        WHEN {text} RLIKE r'{_DATETIME_MINUTE_PATTERN}\\z' THEN concat({text}, ':00Z')
    END AS TIMESTAMP_LTZ)"""


def is_blank(text: str) -> str:
    """Check whether ``text`` is empty or contains only spaces and tabs."""
    return rf"({text} RLIKE r'\A[ \t]*+\z')"
