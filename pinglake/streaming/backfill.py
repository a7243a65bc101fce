"""Replay a stored table through a streaming job, for example to backfill a new job with historical data."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pinglake.functions.times import DAY, period_index
from pinglake.sources.parquet import parquet_writer
from pinglake.sources.tables import ROW_HASH_EXPR
from pinglake.streaming.progress import StreamConfig
from pinglake.workspace import WorkFolder

NUM_DELIVERIES = 3


def compute_time_boundaries(
    df: DataFrame, time_col: str, num_splits: int = NUM_DELIVERIES
) -> list[int]:
    """Return quantiles of the non-null ``time_col``, in epoch microseconds, that split ``df`` roughly evenly."""
    quantiles = ", ".join(f"{index / num_splits}D" for index in range(1, num_splits))
    return (
        df.selectExpr(
            f"percentile_approx(unix_micros({time_col}), array({quantiles}), 100)"
        ).first()[0]
        or []
    )


def split_at_boundaries(
    df: DataFrame, time_col: str, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split ``df`` into consecutive time ranges with ``boundaries`` as inclusive upper bounds, plus the remainder."""
    lower_filters = [
        "true",
        *(f"{time_col} > timestamp_micros({boundary})" for boundary in boundaries),
    ]
    upper_filters = [
        *(f"{time_col} <= timestamp_micros({boundary})" for boundary in boundaries),
        "true",
    ]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def split_by_time(
    df: DataFrame, time_col: str, num_splits: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of the non-null ``time_col`` with roughly equal row counts."""
    return split_at_boundaries(
        df, time_col, compute_time_boundaries(df, time_col, num_splits)
    )


def split_by_day(df: DataFrame, time_col: str) -> dict[date, DataFrame]:
    """Split ``df`` by UTC day of the non-null ``time_col``, oldest first. Range filters allow Parquet pushdown."""
    days = sorted(
        row[0]
        for row in df.selectExpr(period_index(time_col, DAY)).distinct().collect()
    )
    day_filter = f"{time_col} >= timestamp_seconds({{}}) AND {time_col} < timestamp_seconds({{}})"
    return {
        date(1970, 1, 1)
        + timedelta(day): df.filter(day_filter.format(day * DAY, (day + 1) * DAY))
        for day in days
    }


def split_unordered(df: DataFrame, num_splits: int = NUM_DELIVERIES) -> list[DataFrame]:
    """Split a file-backed table by row hash, for logs that have no arrival timestamp."""
    return [
        df.filter(f"pmod({ROW_HASH_EXPR}, {num_splits}) = {index}").select(*df.columns)
        for index in range(num_splits)
    ]


def backfill(
    batches: Sequence[DataFrame],
    work_folder: WorkFolder,
    job: Callable[[DataFrame, StreamConfig], StreamingQuery],
) -> None:
    """Append each batch to a streaming source folder and run ``job``, restarting from its checkpoint each time."""
    input_path = work_folder.path("inbox")
    config = StreamConfig(work_folder.path("checkpoint"))
    for batch_df in batches:
        parquet_writer(batch_df, "append").save(input_path)
        job(
            batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(
                input_path
            ),
            config,
        ).awaitTermination()
