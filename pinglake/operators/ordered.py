"""Skew-resistant window operations that avoid processing all rows of a key in one task.

A standard window sorts all rows of a key in one task. Here each key is split into ordered slices, usually by time.
Windows run within each slice, and a one-row summary per slice propagates state to later slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import DAY, MINUTE, period_index, shift_timestamp
from pinglake.operators.skew import SALT, salt_hot_keys
from pinglake.session import task_count

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def over(
    partition_cols: Sequence[str], order_cols: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause of a window function."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {', '.join(order_cols)}" if order_cols else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def time_slice(df: DataFrame, ts_col: str) -> str:
    """Return SQL for a timestamp's slice index. Slice length is one day over the task count, capped at ten minutes."""
    return period_index(
        ts_col, min(10 * MINUTE, max(1, DAY // task_count(df.sparkSession)))
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    nearest: Mapping[str, str] | None = None,
    running: Mapping[str, str] | None = None,
    overall: Mapping[str, str] | None = None,
    backwards: bool = False,
    slice_by: str | None = None,
) -> DataFrame:
    """Add window aggregates over the preceding rows with the same key, or the following rows if ``backwards``.

    Each of these arguments maps output column names to SQL expressions:

    * ``nearest``: the closest non-null value in the window frame.
    * ``running``: the sum over the window frame; null if it has no non-null values.
    * ``overall``: the sum over all rows of the key.

    ``order_cols`` must be non-null. The first must be a timestamp, unless ``slice_by`` gives an expression that is
    non-decreasing in the sort order. ``df`` is evaluated twice and must be deterministic.
    """
    nearest, running, overall = nearest or {}, running or {}, overall or {}
    direction, nearest_agg = ("DESC", "min") if backwards else ("ASC", "max")
    aggs = {
        **dict.fromkeys(nearest, nearest_agg),
        **dict.fromkeys([*running, *overall], "sum"),
    }
    sort_fields = ", ".join(
        f"{column} AS _order{n}" for n, column in enumerate(order_cols)
    )

    sliced = df.selectExpr(
        "*",
        f"{slice_by or time_slice(df, order_cols[0])} AS _slice",
        *(
            f"IF(({e}) IS NULL, NULL, struct({sort_fields}, {e} AS value)) AS _{name}"
            for name, e in nearest.items()
        ),
        *(f"{e} AS _{name}" for name, e in {**running, **overall}.items()),
    )
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(F.expr(f"{f}(_{name}) AS _{name}") for name, f in aggs.items())
    )
    prior_slices = over(keys, [f"_slice {direction}"], PRECEDING_ROWS_FRAME)
    carryover = summaries.selectExpr(
        *keys,
        "_slice",
        "true AS _carried",
        *(
            f"{agg}(_{name}) {over(keys) if name in overall else prior_slices} AS _{name}"
            for name, agg in aggs.items()
        ),
    ).filter(" OR ".join(f"_{name} IS NOT NULL" for name in aggs))

    # Each slice's carryover row sorts first, so a window within the slice includes the state of all prior slices.
    window = over(
        [*keys, "_slice"],
        ["_carried NULLS LAST", *(f"{c} {direction}" for c in order_cols)],
        PRECEDING_ROWS_FRAME,
    )
    return (
        sliced.drop(*(f"_{name}" for name in overall))
        .unionByName(carryover, allowMissingColumns=True)
        .selectExpr(
            *df.columns,
            "_carried",
            *(f"{agg}(_{name}) {window} AS {name}" for name, agg in aggs.items()),
        )
        .filter("_carried IS NULL")
        .selectExpr(
            *df.columns,
            *(f"{name}.value AS {name}" for name in nearest),
            *running,
            *overall,
        )
    )


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str = "1",
    slice_by: str | None = None,
) -> DataFrame:
    """Compute the rank range of each distinct value of ``value_col`` per key, for use in exact quantiles.

    A value's occurrences span the 1-based ranks ``first_rank`` to ``last_rank`` out of ``group_size`` rows.
    Each input row counts as ``weight`` occurrences.
    """
    counts = df.groupBy(*keys, value_col).agg(F.expr(f"sum({weight}) AS copies"))
    ranked = scan(
        counts,
        keys,
        [value_col],
        running={"smaller": "copies"},
        overall={"group_size": "copies"},
        slice_by=slice_by,
    )
    return ranked.selectExpr(
        *keys,
        value_col,
        "nvl(smaller, 0) + 1 AS first_rank",
        "nvl(smaller, 0) + copies AS last_rank",
        "group_size",
    )


def value_at_rank(rank: str, value_col: str) -> str:
    """Return a SQL aggregate over ``rank_values`` output for the value at ``rank``, which may use ``group_size``."""
    return f"min(IF({rank} BETWEEN first_rank AND last_rank, {value_col}, NULL))"


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    end_col: str,
    max_gap_s: int,
    session_col: str,
) -> DataFrame:
    """Add a session number that increments when a row starts over ``max_gap_s`` after the previous row's ``end_col``.

    Rows start at ``order_cols[0]`` and must not overlap. This uses a standard window, so to avoid skew, include a
    slice in ``keys`` or pass rows that are already aggregated into time intervals.
    """
    same_session = f"{order_cols[0]} <= {shift_timestamp(f'lag({end_col}) {over(keys, order_cols)}', max_gap_s)}"
    flagged = df.selectExpr("*", f"IF({same_session}, 0, 1) AS _opens")
    return flagged.selectExpr(
        *df.columns,
        f"sum(_opens) {over(keys, order_cols, CUMULATIVE_FRAME)} AS {session_col}",
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value_col: str,
    max_age_s: int,
) -> DataFrame:
    """Add to each left row the ``value_col`` of the latest right row with the same key, if at most ``max_age_s`` old.

    Both sides must have ``keys`` and ``ts_col``. Exact timestamp matches are included, and ties on the right resolve
    to the greatest value. Both sides are merged in one sort per period, so the work stays linear regardless of how
    many rows a key has on either side. Periods that are skewed on the left side are salted.
    """
    period = period_index(ts_col, max_age_s)
    deduped = (
        right.dropna(subset=[*keys, ts_col])
        .groupBy(*keys, ts_col)
        .agg(F.expr(f"max({value_col}) AS value"))
    )
    candidates = deduped.selectExpr(
        *keys,
        ts_col,
        f"struct({ts_col} AS at, value) AS _reading",
        f"explode(array({period}, {period} + 1)) AS _period",
    )
    join_keys = [*keys, "_period"]
    salted_left, salted_right = salt_hot_keys(
        left.selectExpr("*", f"{period} AS _period"), candidates, join_keys
    )
    window = over([*join_keys, SALT], [ts_col, "_reading IS NULL"], CUMULATIVE_FRAME)
    return (
        salted_left.unionByName(salted_right, allowMissingColumns=True)
        .selectExpr("*", f"last(_reading, true) {window} AS _latest")
        .filter("_reading IS NULL")
        .selectExpr(
            *left.columns,
            f"IF(_latest.at >= {shift_timestamp(ts_col, -max_age_s)}, _latest.value, NULL) AS {value_col}",
        )
    )
