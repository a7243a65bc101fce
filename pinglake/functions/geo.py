"""Geospatial expressions: coordinate rounding, grid cells, distances and Z-order."""

EARTH_RADIUS_M = 6_371_000
DEFAULT_PRECISION = 3

# A decimal with this many digits, plus a trailing 5, round-trips through a double.
_EXACT_DIGITS = 14


def is_valid_position(lat: str = "lat", lon: str = "lon") -> str:
    """Check whether both coordinates are in range; false for NaN and null."""
    return f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} >= -90 AND {lat} <= 90 AND abs({lon}) <= 180)"


def to_grid_units(degrees: str, decimals: int) -> str:
    """Convert a coordinate to whole units of ``10 ** -decimals``, as a double; NaN and infinities pass through.

    Ties round away from zero based on the decimal representation, so 0.5005 gives 501 at three decimals. Comparing
    against the double nearest the midpoint is exact and avoids the per-value BigDecimal of Spark's ``round``. Sums of
    whole units are also exact, so they do not depend on row order.
    """
    lower_units = f"rint(abs({degrees}) * 1e{decimals} - 0.5D)"
    return f"(signum({degrees}) * ({lower_units} + IF(abs({degrees}) >= ({lower_units} + 0.5D) / 1e{decimals}, 1D, 0D)) + 0D)"


def round_coordinate(degrees: str, decimals: int) -> str:
    """Round a coordinate to ``decimals`` places. Matches Spark's ``round`` but is much faster for typical values."""
    fallback = f"round({degrees}, {decimals})"
    if not 0 <= decimals <= _EXACT_DIGITS:
        return fallback
    fast_path = f"{to_grid_units(degrees, decimals)} / 1e{decimals}"
    return f"IF(abs({degrees}) < 1e{_EXACT_DIGITS - decimals}, {fast_path}, {fallback})"


def grid_index(degrees: str, decimals: int) -> str:
    """Return the integer grid index of an in-range coordinate."""
    return f"try_cast({to_grid_units(degrees, decimals)} AS INT)"


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the great-circle distance in metres using the haversine formula; null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    metres = f"{2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D)))"
    return f"IF({lat_a} + {lon_a} + {lat_b} + {lon_b} IS NULL, NULL, {metres})"


def unit_vector(lat: str, lon: str) -> tuple[str, str, str]:
    """Convert a position to (x, y, z) on the unit sphere, avoiding edge cases at the poles and the antimeridian."""
    cos_lat = f"cos(radians({lat}))"
    return (
        f"({cos_lat} * cos(radians({lon})))",
        f"({cos_lat} * sin(radians({lon})))",
        f"sin(radians({lat}))",
    )


def z_value(x: str, y: str, bits: int) -> str:
    """Interleave the lowest ``bits`` bits of two non-negative integers, with ``x`` in the even bit positions."""

    def spread_bits(value: str) -> str:
        return " | ".join(
            f"shiftleft({value} & {1 << bit}L, {bit})" for bit in range(bits)
        )

    return f"(({spread_bits(x)}) | shiftleft({spread_bits(y)}, 1))"
