"""Exact deduplication of word sequences using k-mer counting.

Consecutive windows that share a minimiser are shuffled to its bucket as one packed string, a super-k-mer (see
``buckets``). Each bucket unpacks and sorts its windows to get the exact count and first occurrence of each. Based on
Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting" (2015), with words instead of DNA bases.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.llm.arrays import (
    join_words,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    split_words,
)
from pinglake.llm.buckets import MAX_BUCKET_ANCHORS, Windows, scan_buckets
from pinglake.llm.documents import NULL_ID, Columns, text, with_arrow_columns
from pinglake.llm.minimisers import WordSequences
from pinglake.llm.spans import SPANS_TYPE, merge_spans, with_removed_spans

WINDOW_WORDS = 20

_OCCURRENCE_TYPE = "STRUCT<row_id: BIGINT, start: INT>"


class _WindowCounts(NamedTuple):
    """Parallel arrays with one entry per window, ordered by piece and offset.

    ``count`` is the window's frequency in the corpus. ``is_first`` is true if this window, in the piece's earliest
    copy, is the first occurrence of its word sequence.
    """

    piece: np.ndarray
    offset: np.ndarray
    count: np.ndarray
    is_first: np.ndarray


def _count_windows(pieces: pa.RecordBatch, length: int) -> _WindowCounts:
    words, offsets = split_words(pieces["text"])
    n_windows = np.diff(offsets) - length + 1
    piece_idx = offsets_to_row_indices(lengths_to_offsets(n_windows))
    starts = concat_ranges(offsets[:-1], n_windows)
    offset = starts - offsets[piece_idx]
    # Dictionary-encode the words so that each window can be sorted as a single fixed-width string.
    word_ids = sliding_window_view(
        words.dictionary_encode().indices.to_numpy(), length
    )[starts]
    windows = (
        np.ascontiguousarray(word_ids).view(f"S{word_ids.itemsize * length}").ravel()
    )
    row_id = pieces["earliest"].field("row_id").to_numpy()[piece_idx]
    position = pieces["earliest"].field("start").to_numpy()[piece_idx] + offset

    position_order = np.lexsort((position, row_id))
    order = position_order[np.argsort(windows[position_order], kind="stable")]
    is_group_start = run_start_mask(windows[order])
    group_id = np.empty(len(order), np.int64)
    group_id[order] = np.cumsum(is_group_start) - 1
    counts = np.add.reduceat(
        pieces["copies"].to_numpy()[piece_idx[order]], np.flatnonzero(is_group_start)
    )
    first = order[is_group_start][group_id]
    return _WindowCounts(
        piece_idx,
        offset,
        counts[group_id],
        (row_id == row_id[first]) & (position == position[first]),
    )


def _find_duplicate_spans(pieces: pa.RecordBatch, length: int) -> Columns:
    """Return spans for runs of windows that first occur before their piece, and for pieces with multiple copies."""
    windows = _count_windows(pieces, length)
    run_starts = np.flatnonzero(run_start_mask(windows.piece, windows.is_first))
    run_lengths = np.diff(run_starts, append=len(windows.piece))
    is_duplicate = ~windows.is_first[run_starts]
    repeated_pieces = np.flatnonzero(pieces["copies"].to_numpy() > 1)
    earliest = pieces["earliest"]
    return {
        "piece": np.concatenate(
            (windows.piece[run_starts[is_duplicate]], repeated_pieces)
        ),
        "offset": np.concatenate(
            (windows.offset[run_starts[is_duplicate]], np.zeros_like(repeated_pieces))
        ),
        "length": np.concatenate(
            (run_lengths[is_duplicate], np.bincount(windows.piece)[repeated_pieces])
        )
        + length
        - 1,
        "except_at": pa.concat_arrays(
            [
                pa.nulls(is_duplicate.sum(), earliest.type),
                earliest.take(repeated_pieces),
            ]
        ),
    }


def _find_first_occurrences(pieces: pa.RecordBatch, length: int) -> Columns:
    """Return the first occurrence of each repeated window."""
    windows = _count_windows(pieces, length)
    piece_idx, offset, count, _ = (
        column[windows.is_first & (windows.count > 1)] for column in windows
    )
    words = WordSequences(pieces["text"])
    return {
        "piece": piece_idx,
        "offset": offset,
        "n_occurrences": count,
        "words": words.cut(
            words.offsets[piece_idx] + offset, np.full(len(piece_idx), length)
        ),
        "only_at": pieces["earliest"].take(piece_idx),
    }


def _word_windows(length: int) -> Windows:
    # For a 20-word window, a 6-word minimiser rarely repeats by chance and yields about 8 windows per piece.
    return Windows(WordSequences, length, max(1, length * 3 // 10))


def repeated_windows(
    documents: DataFrame,
    length: int = WINDOW_WORDS,
    max_bucket_anchors: int = MAX_BUCKET_ANCHORS,
) -> DataFrame:
    """Find every sequence of ``length`` words that occurs more than once.

    Returns each sequence's ``words``, exact ``n_occurrences``, and the ``doc_id`` and ``start`` where it first occurs.
    """
    matches = scan_buckets(
        documents,
        _word_windows(length),
        lambda pieces: _find_first_occurrences(pieces, length),
        f"offset INT, n_occurrences BIGINT, words BINARY, only_at {_OCCURRENCE_TYPE}",
        max_bucket_anchors,
    )
    first_occurrences = matches.filter("only_at = struct(row_id, start)").selectExpr(
        "string(words) AS words",
        "n_occurrences",
        f"nullif(row_id, {NULL_ID}) AS doc_id",
        "bigint(start + offset) AS start",
    )
    return first_occurrences.distinct()


def _remove_words(texts: pa.Array, spans: pa.Array) -> Columns:
    words, offsets = split_words(texts)
    removal = merge_spans(spans, offsets)
    return {
        "n_words": np.diff(offsets),
        "n_removed": removal.n_removed,
        "removed_spans": removal.spans,
        "kept_text": join_words(words.filter(removal.kept), removal.kept_offsets),
    }


def remove_seen_windows(
    documents: DataFrame,
    length: int = WINDOW_WORDS,
    max_bucket_anchors: int = MAX_BUCKET_ANCHORS,
) -> DataFrame:
    """Deduplicate sequences of ``length`` words by removing every word covered by an occurrence after the first.

    Occurrences are ordered by document id, then start position; rows that tie on both keep their words. Words are
    split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``, the merged ``removed_spans`` as
    word offsets, and ``kept_text`` joined with single spaces. See the ``documents`` module for nulls and other edge
    cases. ``max_bucket_anchors`` bounds per-task memory and does not affect the result.
    """

    def find_spans() -> DataFrame:
        scan_fn = partial(_find_duplicate_spans, length=length)
        schema = f"offset INT, length INT, except_at {_OCCURRENCE_TYPE}"
        matches = scan_buckets(
            documents, _word_windows(length), scan_fn, schema, max_bucket_anchors
        )
        return matches.filter("NOT except_at <=> struct(row_id, start)")

    ddl = f"n_words BIGINT, n_removed BIGINT, removed_spans {SPANS_TYPE}, kept_text STRING"
    return with_arrow_columns(
        with_removed_spans(documents, find_spans),
        _remove_words,
        ddl,
        text(),
        F.col("removed_spans"),
    )
