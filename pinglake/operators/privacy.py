"""Location privacy: coordinate coarsening, singling-out risk metrics and k-anonymous aggregation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.geo import (
    DEFAULT_PRECISION,
    grid_index,
    round_coordinate,
    is_valid_position,
)
from pinglake.functions.times import HOUR, period_index, utc_date
from pinglake.operators.skew import lookup_join
from pinglake.workspace import materialize

_TRACEABLE_CONDITION = (
    f"device_id IS NOT NULL AND event_ts IS NOT NULL AND {is_valid_position()}"
)


def coarsen_coordinates(
    pings: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Replace ``lat`` and ``lon`` with rounded values; three decimals are about 110 m.

    Device ids and exact timestamps are kept, so this reduces privacy risk but does not anonymize the data.
    """
    return pings.withColumns(
        {axis: F.expr(round_coordinate(axis, precision)) for axis in ("lat", "lon")}
    )


def grid_cells_expr(precisions: Sequence[int]) -> str:
    """Return SQL that expands the original position into a ``decimals``, ``cell_y``, ``cell_x`` row per precision."""
    rows = ", ".join(
        f"{decimals}, {grid_index('lat', decimals)}, {grid_index('lon', decimals)}"
        for decimals in precisions
    )
    return f"stack({len(precisions)}, {rows}) AS (decimals, cell_y, cell_x)"


def compute_singling_out_risk(
    pings: DataFrame, precisions: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """For each precision, count the single-device cell-hours and the distinct devices they expose.

    A cell-hour has one device if and only if its min and max ids are equal, which avoids collecting device sets.
    """
    traceable = pings.filter(_TRACEABLE_CONDITION)
    cell_hours = (
        traceable.selectExpr(
            "device_id",
            f"{period_index('event_ts', HOUR)} AS hour",
            grid_cells_expr(precisions),
        )
        .groupBy("decimals", "cell_y", "cell_x", "hour")
        .agg(
            F.expr(
                "IF(min(device_id) = max(device_id), min(device_id), NULL) AS lone_device"
            )
        )
    )
    counts_by_device = cell_hours.groupBy("decimals", "lone_device").agg(
        F.expr("count(*) AS n")
    )
    device_totals = traceable.selectExpr(
        "count(DISTINCT device_id) AS devices"
    ).selectExpr(
        "devices",
        f"explode(array({', '.join(map(str, precisions))})) AS decimals",
        "0L AS n",
    )
    return (
        counts_by_device.unionByName(device_totals, allowMissingColumns=True)
        .groupBy("decimals")
        .agg(
            F.expr("sum(n) AS place_hours"),
            F.expr("sum(nvl2(lone_device, n, 0)) AS lone_place_hours"),
            F.expr("max(devices) AS devices"),
            F.expr("count(lone_device) AS exposed_devices"),
        )
    )


def build_k_anonymous_heatmap(
    pings: DataFrame, min_devices: int = 5, precisions: Sequence[int] = (3, 2, 1)
) -> DataFrame:
    """Build a daily heatmap in which every cell contains at least ``min_devices`` distinct devices.

    Pings in cells below the threshold roll up to the next, coarser precision, and are suppressed after the last.
    """
    axes = {"y": "lat", "x": "lon"}
    cell_exprs = [
        f"{grid_index(coord_col, d)} AS {axis}{d}"
        for d in precisions
        for axis, coord_col in axes.items()
    ]
    visits = pings.filter(_TRACEABLE_CONDITION).selectExpr(
        f"{utc_date('event_ts')} AS event_date", "device_id", *cell_exprs
    )
    visits = materialize(
        visits.groupBy(*visits.columns).agg(F.expr("count(*) AS pings"))
    )

    remaining, levels = visits, []
    for decimals in precisions:
        cell_keys = ["event_date", f"y{decimals}", f"x{decimals}"]
        counts = remaining.groupBy(*cell_keys).agg(
            F.expr("sum(pings) AS ping_count"),
            F.expr("count(DISTINCT device_id) AS device_count"),
        )
        published = counts.filter(f"device_count >= {min_devices}")
        if decimals != precisions[-1]:
            published = materialize(published)
            remaining = lookup_join(
                remaining,
                published.select(*cell_keys),
                cell_keys,
                "left_anti",
                origin=visits,
            )
        output_exprs = [
            f"{decimals} AS decimals",
            f"y{decimals} AS cell_y",
            f"x{decimals} AS cell_x",
        ]
        levels.append(
            published.selectExpr(
                "event_date", *output_exprs, "ping_count", "device_count"
            )
        )
    return reduce(DataFrame.unionByName, levels)
