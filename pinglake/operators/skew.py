"""Aggregation, join and repartitioning helpers for data with skewed keys."""

import math
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.session import fits_broadcast, task_count

SALT_BUCKETS = 64
SKEW_FACTOR = 5
SALT = "_salt"

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_SPLITS_PER_TASK = 4


class Measure(NamedTuple):
    """An aggregate of a SQL expression. Nulls are ignored, as in SQL."""

    kind: Literal["count", "sum", "avg", "min", "max"]
    value: str = "1"


def row_salt_expr(df: DataFrame, num_buckets: int | str) -> str:
    """Return a SQL expression for a salt below ``num_buckets`` that, unlike a random one, is stable on task retry.

    The hash includes the input partition ID, so even large numbers of identical rows are spread across buckets.
    """
    hashable_columns = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return f"CAST(pmod(xxhash64({', '.join(hashable_columns)}, spark_partition_id()), {num_buckets}) AS INT)"


def spread(
    df: DataFrame,
    keys: Sequence[str],
    partitions: int = 400,
    num_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Repartition by ``keys`` and a salt, giving each key up to ``num_buckets`` partitions. Rows are unchanged."""
    salted = df.withColumn(SALT, F.expr(row_salt_expr(df, num_buckets)))
    return salted.repartition(partitions, *keys, SALT).drop(SALT)


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    num_buckets: int = 1,
) -> DataFrame:
    """Compute ``measures`` per key.

    Map-side partial aggregation already spreads a hot key across its input partitions. With ``num_buckets`` above 1,
    the partial aggregates are first merged in salted groups, at the cost of a second shuffle. Averages are computed
    from partial sums and counts, never as an average of averages.
    """
    if num_buckets <= 1:
        return df.groupBy(*keys).agg(
            *(F.expr(f"{m.kind}({m.value}) AS {name}") for name, m in measures.items())
        )

    partial_exprs, final_exprs = [], []
    for name, measure in measures.items():
        if measure.kind == "avg":
            partial_exprs += [
                f"sum(CAST({name} AS DOUBLE)) AS {name}",
                f"count({name}) AS _{name}_count",
            ]
            final_exprs.append(f"try_divide(sum({name}), sum(_{name}_count)) AS {name}")
        else:
            partial_exprs.append(f"{measure.kind}({name}) AS {name}")
            final_exprs.append(
                f"{'sum' if measure.kind == 'count' else measure.kind}({name}) AS {name}"
            )
    values = df.selectExpr(
        *keys, *(f"{measure.value} AS {name}" for name, measure in measures.items())
    )
    salted_groups = values.withColumn(
        SALT, F.expr(row_salt_expr(values, num_buckets))
    ).groupBy(*keys, SALT)
    return (
        salted_groups.agg(*map(F.expr, partial_exprs))
        .groupBy(*keys)
        .agg(*map(F.expr, final_exprs))
    )


def with_skew_metrics(
    groups: DataFrame, size_column: str, skew_factor: float = SKEW_FACTOR
) -> DataFrame:
    """Add the exact overall ``median_count`` of ``size_column`` and per-group ``skew_ratio``, ``share`` and ``skewed``.

    The median is computed from a size histogram, which stays small: n rows have fewer than sqrt(2n) distinct sizes.
    """
    histogram = groups.groupBy(size_column).agg(F.expr("count(*) AS groups"))
    global_stats = histogram.selectExpr(
        f"struct(percentile({size_column}, 0.5, groups) AS median, sum({size_column} * groups) AS total)"
    )
    return groups.withColumn("_overall", global_stats.scalar()).selectExpr(
        *groups.columns,
        "_overall.median AS median_count",
        f"{size_column} / _overall.median AS skew_ratio",
        f"{size_column} / _overall.total AS share",
        f"{size_column} > {skew_factor} * _overall.median AS skewed",
    )


def _salt_count_expr(facts: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL expression for the number of salt buckets for a row's key, estimated from a sample of the keys.

    Sampling affects only the plan, not the result. Keys missing from the sample are too rare to need salting.
    """
    if facts.isStreaming:
        return "1"
    # This is also an upper bound on the number of keys that can exceed the split size.
    total_splits = _SPLITS_PER_TASK * task_count(facts.sparkSession)
    key_hash = f"xxhash64({', '.join(keys)})"
    sample = facts.selectExpr(f"{key_hash} AS key_hash").sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sample.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(total_splits + 1)
    )
    split_size = max(counts.pop(None, 0) / total_splits, _MIN_SAMPLED_ROWS)
    hot_key_buckets = {
        f"bigint('{key}')": math.ceil(count / split_size)
        for key, count in counts.items()
        if count > split_size
    }
    if not hot_key_buckets:
        return "1"
    map_entries = ", ".join(
        f"{key}, {num_buckets}" for key, num_buckets in hot_key_buckets.items()
    )
    return f"IF({key_hash} IN ({', '.join(hot_key_buckets)}), map({map_entries})[{key_hash}], 1)"


def salt_hot_keys(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    origin: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both sides, so that joining on ``keys`` and the salt gives the same result without skew.

    A hot key's fact rows are distributed across several salts, and its rows in ``other`` are replicated for each. All
    other keys get salt 0, so ``other`` barely grows. If ``facts`` is expensive to compute, pass the source table it is
    a subset of as ``origin`` to sample that for hot keys instead.
    """
    num_buckets_expr = _salt_count_expr(facts if origin is None else origin, keys)
    other_with_cast_keys = other.withColumns(
        {key: F.col(key).cast(facts.schema[key].dataType) for key in keys}
    )
    return (
        facts.withColumn(SALT, F.expr(row_salt_expr(facts, num_buckets_expr))),
        other_with_cast_keys.withColumn(
            SALT, F.expr(f"explode(sequence(0, {num_buckets_expr} - 1))")
        ),
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``dimension`` of any size that has few rows per key.

    Uses a broadcast join if the dimension fits the session's threshold, or else a shuffle join after ``salt_hot_keys``.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    salted_facts, salted_dimension = salt_hot_keys(facts, dimension, keys, origin)
    return salted_facts.join(salted_dimension, [*keys, SALT], how).drop(SALT)
