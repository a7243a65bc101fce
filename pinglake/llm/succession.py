"""Compute ``lead`` over documents in id order, using a single shuffle and no global window."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinglake.llm.documents import ROW_KEY, draw, row_key, store, text
from pinglake.session import task_count

_RANGES_PER_TASK = 32

LeadFunction = Callable[[Column | str], Column]
"""A function that returns a column's value in the next document."""


def _find_range_index(boundaries: list[tuple[int, int]]) -> Column:
    """Binary search the sorted ``boundaries`` for the last one that is less than or equal to the row key.

    Returns a struct with that boundary's index (``number``) and whether it equals the row key (``opens``).
    """
    ids, hashes = (
        F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
        for values in zip(*boundaries)
    )

    def search_step(index: Column, step: Column) -> Column:
        bound_id = F.get(ids, index + step)
        bound_hash = F.get(hashes, index + step)
        advance = (bound_id < F.col("row_id")) | (
            (bound_id == F.col("row_id")) & (bound_hash <= F.col("row_hash"))
        )
        return F.when(advance, index + step).otherwise(index)

    def build_result(index: Column) -> Column:
        is_boundary = (ids[index] == F.col("row_id")) & (
            hashes[index] == F.col("row_hash")
        )
        return F.struct(index.alias("number"), is_boundary.alias("opens"))

    steps = F.lit([2**power for power in reversed(range(len(boundaries).bit_length()))])
    return F.aggregate(steps, F.lit(0), search_step, build_result)


def with_next_document(
    documents: DataFrame, transform: Callable[[DataFrame, LeadFunction], DataFrame]
) -> DataFrame:
    """Return ``doc_id``, non-null ``text`` and the columns that ``transform`` adds using the supplied lead function.

    The last document wraps around to the first. Rows with the same id are ordered by text hash, and null ids sort
    last. Rows are range-partitioned using a bounded random sample as boundaries, and each boundary row is replicated
    to the previous range so that the lead works across ranges.
    """
    keyed = documents.select("doc_id", text().alias("text"), *row_key())
    keys = store(keyed.select(*ROW_KEY))
    n_tasks = task_count(documents.sparkSession)
    sampled_keys = draw(
        keys, "row_hash", n_tasks * _RANGES_PER_TASK
    ).collect() + keys.orderBy(*ROW_KEY).take(1)
    boundaries = sorted(set(map(tuple, sampled_keys))) or [(0, 0)]

    indexed = keyed.withColumn("place", _find_range_index(boundaries))
    replicated = indexed.withColumn(
        "lent", F.expr("explode_outer(IF(place.opens, array(0, 1), array(0)))")
    )
    with_range = replicated.withColumn(
        "range", F.expr(f"pmod(place.number - lent, {len(boundaries)})")
    ).drop("place")
    window = Window.partitionBy("range").orderBy("lent", *ROW_KEY)
    ordered = with_range.repartition(n_tasks, "range").sortWithinPartitions(
        "range", "lent", *ROW_KEY
    )
    transformed = transform(ordered, lambda column: F.lead(column).over(window))
    return transformed.filter("lent = 0").drop("range", "lent", *ROW_KEY)
