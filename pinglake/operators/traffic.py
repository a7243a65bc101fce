"""Time-series traffic metrics per intersection: peak ping volume, incidents and their impact on speed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    shift_timestamp,
)
from pinglake.operators.ordered import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    sessionize,
    over,
    time_slice,
)
from pinglake.session import task_count

VALID_SPEED_EXPR = (
    "IF(speed_kmh >= 0 AND speed_kmh < double('Infinity'), speed_kmh, NULL)"
)
"""A ping's speed, or null if it is negative (senders use -1 for unknown) or not finite."""

_SLICES_PER_TASK = 4


def compute_peak_volume(pings: DataFrame, window_s: int = DAY) -> DataFrame:
    """Return each intersection's peak ping count over a sliding ``window_s`` window, and when it was first reached.

    Each ping contributes +1 at its event time and -1 one window later. Every time slice computes its net change and
    local maximum; adding the net change of all earlier slices converts that maximum to an absolute count.
    """
    deltas = (
        pings.filter("intersection_id IS NOT NULL AND event_ts IS NOT NULL")
        .selectExpr(
            "intersection_id",
            f"stack(2, event_ts, 1, {shift_timestamp('event_ts', window_s)}, -1) AS (at, change)",
        )
        .groupBy("intersection_id", "at")
        .agg(F.expr("sum(change) AS change"), F.expr("count_if(change > 0) AS pings"))
        .selectExpr("*", f"{time_slice(pings, 'at')} AS slice")
    )
    slice_keys = ["intersection_id", "slice"]
    slice_stats = (
        deltas.selectExpr(
            "*", f"sum(change) {over(slice_keys, ['at'], CUMULATIVE_FRAME)} AS rise"
        )
        .groupBy(*slice_keys)
        .agg(
            F.expr("sum(change) AS change"),
            F.expr("sum(pings) AS pings"),
            F.expr("max(rise) AS rise"),
            F.expr("min(struct(-rise, at)).at AS at"),
        )
    )
    offset_expr = f"nvl(sum(change) {over(['intersection_id'], ['slice'], PRECEDING_ROWS_FRAME)}, 0)"
    return (
        slice_stats.selectExpr("*", f"{offset_expr} + rise AS level")
        .groupBy("intersection_id")
        .agg(
            F.expr("max(level) AS peak_count"),
            F.expr("min(struct(-level, at)).at AS peak_end"),
            F.expr("sum(pings) AS total_count"),
        )
    )


def sessionize_incidents(pings: DataFrame, max_gap_s: int = 15 * MINUTE) -> DataFrame:
    """Sessionize distinct reports by intersection and incident type, splitting on gaps longer than ``max_gap_s``.

    Reports in the same period of that length always share a session, so only periods are sorted, not reports.
    """
    incident_keys = ["intersection_id", "incident_type"]
    reports = (
        pings.dropna(subset=[*incident_keys, "event_ts"])
        .select(*incident_keys, "event_ts", "device_id", "agency")
        .distinct()
        .selectExpr("*", f"{period_index('event_ts', max_gap_s)} AS period")
    )
    periods = reports.groupBy(*incident_keys, "period").agg(
        F.expr("min(event_ts) AS first_ts"), F.expr("max(event_ts) AS last_ts")
    )
    sessionized = sessionize(
        periods, incident_keys, ["first_ts"], "last_ts", max_gap_s, "episode"
    )
    return (
        reports.join(sessionized, [*incident_keys, "period"])
        .groupBy(*incident_keys, "episode")
        .agg(
            F.expr("min(event_ts) AS started_at"),
            F.expr("max(event_ts) AS ended_at"),
            F.expr("count(*) AS report_count"),
            F.expr("count(DISTINCT device_id) AS device_count"),
            F.expr("sort_array(collect_set(agency)) AS agencies"),
        )
        .drop("episode")
    )


def _sums_at_probes(line: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each row's prefix sums within its period if ``wants_head`` is true, or its suffix sums otherwise.

    Windows are partitioned by slice. Totals for the rest of the period are added as a boundary row at each ``end``.
    """
    period_keys = ["intersection_id", "period"]
    slice_totals = line.groupBy(*period_keys, "slice").agg(
        F.expr("count(side) AS probes"), *(F.expr(f"sum({m}) AS {m}") for m in measures)
    )
    preceding_sums, following_sums = (
        ", ".join(
            f"sum({m}) {over(period_keys, [order], PRECEDING_ROWS_FRAME)} AS {m}"
            for m in measures
        )
        for order in ("slice", "slice DESC")
    )
    slice_offsets = slice_totals.selectExpr(
        "*",
        f"array(struct(-1 AS end, {preceding_sums}), struct(1 AS end, {following_sums})) AS ends",
    )
    boundary_rows = slice_offsets.filter("probes > 0").selectExpr(
        *period_keys, "slice", "inline(ends)"
    )
    prefix_window = over(
        [*period_keys, "slice"], ["end", "at", "tie"], CUMULATIVE_FRAME
    )
    suffix_window = over(
        [*period_keys, "slice"], ["end DESC", "at DESC", "tie DESC"], CUMULATIVE_FRAME
    )
    sum_exprs = (
        f"IF(wants_head, sum({m}) {prefix_window}, sum({m}) {suffix_window}) AS {m}"
        for m in measures
    )
    return line.unionByName(boundary_rows, allowMissingColumns=True).selectExpr(
        "intersection_id", "reported_at", "side", *sum_exprs
    )


def summarize_traffic_around_reports(
    pings: DataFrame, window_s: int = 30 * MINUTE
) -> DataFrame:
    """Return the count and mean speed of non-incident pings in the ``window_s`` before and after each incident report.

    Time is bucketed into periods of that length, so each window is a suffix of one period plus a prefix of the next.
    Each report emits a probe row at its four window boundaries, evaluated with running sums from both ends of a period.
    This avoids joining pings to reports or subtracting sums. Each period is split into several slices per task, so a
    high-volume period is distributed across all tasks.
    """
    valid_pings = pings.filter("intersection_id IS NOT NULL AND event_ts IS NOT NULL")
    traffic = (
        valid_pings.filter("incident_type IS NULL")
        .groupBy("intersection_id", F.col("event_ts").alias("at"))
        .agg(
            F.expr("count(*) AS pings"),
            F.expr(f"count({VALID_SPEED_EXPR}) AS speeds"),
            F.expr(f"sum({VALID_SPEED_EXPR}) AS speed_sum"),
        )
        .selectExpr("*", "0 AS tie")
    )
    # The tie column is a tiebreaker: it sorts a probe before or after traffic with the same timestamp.
    probes_expr = f"""stack(4,
        {shift_timestamp("reported_at", -window_s)}, -1, 'before', false,
        reported_at, -1, 'before', true,
        reported_at, -1, 'after', false,
        {shift_timestamp("reported_at", window_s)}, 1, 'after', true
    ) AS (at, tie, side, wants_head)"""
    reports = valid_pings.filter("incident_type IS NOT NULL").selectExpr(
        "intersection_id", "event_ts AS reported_at"
    )
    timeline = traffic.unionByName(
        reports.distinct().selectExpr("*", probes_expr), allowMissingColumns=True
    )

    slice_micros = max(
        1,
        window_s
        * MICROS_PER_SECOND
        // (_SLICES_PER_TASK * task_count(pings.sparkSession)),
    )
    sliced = timeline.selectExpr(
        "*",
        f"{period_index('at', window_s)} AS period",
        f"unix_micros(at) DIV {slice_micros} AS slice",
        "0 AS end",
    )
    running_sums = _sums_at_probes(sliced, ("pings", "speeds", "speed_sum"))

    def side_sum_expr(measure: str, side: str) -> str:
        return f"sum(IF(side = '{side}', {measure}, NULL))"

    sides = ("before", "after")
    return (
        running_sums.filter("side IS NOT NULL")
        .groupBy("intersection_id", "reported_at")
        .agg(
            *(
                F.expr(f"nvl({side_sum_expr('pings', s)}, 0) AS pings_{s}")
                for s in sides
            ),
            *(
                F.expr(
                    f"try_divide({side_sum_expr('speed_sum', s)}, {side_sum_expr('speeds', s)}) AS speed_{s}"
                )
                for s in sides
            ),
        )
    )
