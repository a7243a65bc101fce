"""Remove byte or word spans from documents. Spans are zero-based, half-open intervals ``[start, end)``."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    offsets_to_row_indices,
    unpack_lists,
)
from pinglake.llm.documents import ROW_KEY, join_on_row_key, materialize_and_clean_up
from pinglake.session import ensure_min_parallelism

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def with_removed_spans(
    documents: DataFrame, find_spans: Callable[[], DataFrame]
) -> DataFrame:
    """Add a ``removed_spans`` column built from the matches returned by ``find_spans``.

    Each match covers ``length`` bytes or words from ``start + offset``. The spans are unordered and may overlap.
    """
    spans_agg = F.expr(
        "collect_set(struct(start + offset AS start, start + offset + length AS end)) AS removed_spans"
    )
    spans = materialize_and_clean_up(
        documents.sparkSession, lambda: find_spans().groupBy(*ROW_KEY).agg(spans_agg)
    )
    return join_on_row_key(ensure_min_parallelism(documents), spans, "removed_spans")


class SpanRemoval(NamedTuple):
    """Merged ``spans`` and ``n_removed`` per row, plus the mask and row offsets of the ``kept`` bytes or words."""

    spans: pa.Array
    n_removed: np.ndarray
    kept: np.ndarray
    kept_offsets: np.ndarray


def merge_spans(spans: pa.Array, offsets: np.ndarray) -> SpanRemoval:
    """Merge overlapping and adjacent ``spans`` per row. ``offsets`` gives the row boundaries in bytes or words."""
    flat_spans, span_offsets = unpack_lists(spans)
    rows = offsets_to_row_indices(span_offsets)
    starts, ends = (
        offsets[rows] + flat_spans.field(name).to_numpy() for name in ("start", "end")
    )
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows, starts, ends = (
        rows[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )

    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    run_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=offsets[-1]
    )
    merged = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return SpanRemoval(
        spans=pack_lists(merged, span_offsets),
        n_removed=np.diff(cumulative_removed),
        kept=np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths),
        kept_offsets=offsets - cumulative_removed,
    )
