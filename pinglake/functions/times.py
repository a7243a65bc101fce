"""UTC timestamp arithmetic on epoch microseconds, independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _period_start_micros(timestamp: str, seconds: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {seconds * MICROS_PER_SECOND}L))"


def period_index(timestamp: str, seconds: int) -> str:
    """Return the index of the fixed-length period containing ``timestamp``; negative before the Unix epoch."""
    return f"({_period_start_micros(timestamp, seconds)} DIV {seconds * MICROS_PER_SECOND}L)"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros({_period_start_micros(timestamp, HOUR)})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date."""
    return f"date_from_unix_date(CAST({period_index(timestamp, DAY)} AS INT))"


def utc_hour(timestamp: str) -> str:
    """Return the UTC hour of the day, from 0 to 23."""
    return f"CAST(pmod(unix_micros({timestamp}), {DAY * MICROS_PER_SECOND}L) DIV {HOUR * MICROS_PER_SECOND}L AS INT)"


def shift_timestamp(timestamp: str, seconds: int, micros: int = 0) -> str:
    """Shift a timestamp by an exact duration."""
    return f"timestamp_micros(unix_micros({timestamp}) + {seconds * MICROS_PER_SECOND + micros}L)"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"
