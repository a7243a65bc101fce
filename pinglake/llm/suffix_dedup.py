"""Exact deduplication of long byte strings using the LCP interval tree of an enhanced suffix array.

The corpus is indexed by a single sparse suffix array. Suffixes start at anchors (see ``minimisers``), which have the
same offsets in every copy of a repeat, and are partitioned by prefix (see ``buckets``). Each task sorts its suffixes,
computes the longest common prefix (LCP) of adjacent pairs, and traverses the LCP intervals with a stack, following
Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004). An LCP interval is
right-maximal. It is extended to the left while its suffixes match, and is a maximal repeat once they are left-diverse.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.llm.arrays import to_bytes_list, pack_bytes, unpack_bytes
from pinglake.llm.buckets import MAX_BUCKET_ANCHORS, Windows, scan_buckets
from pinglake.llm.documents import (
    NULL_ID,
    ROW_KEY,
    Columns,
    row_key,
    store,
    text,
    with_arrow_columns,
)
from pinglake.llm.minimisers import ByteSequences
from pinglake.llm.spans import SPANS_TYPE, merge_spans, with_removed_spans
from pinglake.operators.skew import lookup_join

MIN_REPEAT_BYTES = 400

_INITIAL_EXTENSION_BYTES = 256
_EXTENSION_GROWTH_FACTOR = 16


class _Suffix(NamedTuple):
    """The text around an anchor, limited to that anchor's windows. ``before`` is the left context, reversed."""

    bucket: int
    text: bytes
    before: bytes
    piece: int
    anchor: int


class _Repeat(NamedTuple):
    """A repeat whose suffixes, at ``ranks``, share ``left`` bytes before the anchor and ``right`` starting at it."""

    left: int
    right: int
    ranks: np.ndarray


def _build_suffix_array(pieces: pa.RecordBatch, min_bytes: int) -> list[_Suffix]:
    """Return the sorted suffixes. Those of a duplicated piece are added twice, enough to be detected as repeats."""
    suffixes = []
    columns = (
        pieces[name].to_pylist() for name in ("bucket", "text", "anchors", "copies")
    )
    for piece_idx, (bucket, data, anchors, copies) in enumerate(zip(*columns)):
        for prev_anchor, anchor in pairwise([-1, *anchors]):
            before = data[prev_anchor + 1 : anchor][::-1]
            suffixes += [
                _Suffix(
                    bucket, data[anchor : anchor + min_bytes], before, piece_idx, anchor
                )
            ] * min(copies, 2)
    return sorted(suffixes)


def _common_prefix_length(one: bytes, other: bytes) -> int:
    if other.startswith(one):
        return len(one)
    size = min(len(one), len(other))
    return (
        size
        - ((int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])).bit_length() + 7)
        // 8
    )


def _iter_lcp_intervals(
    sorted_strings: Sequence[bytes],
) -> Iterator[tuple[int, int, int]]:
    """Yield the nodes of the LCP interval tree in post-order as (prefix length, begin, end)."""
    stack = []
    for position, lcp in enumerate(
        [*map(_common_prefix_length, sorted_strings, sorted_strings[1:]), -1]
    ):
        begin = position
        while stack and stack[-1][0] > lcp:
            length, begin = stack.pop()
            yield length, begin, position + 1
        if not stack or stack[-1][0] < lcp:
            stack.append((lcp, begin))


def _iter_left_diverse_repeats(
    suffixes: list[_Suffix], interval: range, right: int, min_bytes: int
) -> Iterator[_Repeat]:
    """Yield the maximal repeats that end where the common prefix of ``interval`` ends.

    The LCP interval tree of the reversed left contexts has a node wherever the preceding bytes differ.
    A node whose suffixes also match further to the right belongs to a deeper interval and is reported there.
    """
    sorted_ranks = sorted(interval, key=lambda rank: suffixes[rank].before)
    ranks = np.array(sorted_ranks)
    for left, begin, end in _iter_lcp_intervals(
        [suffixes[rank].before for rank in sorted_ranks]
    ):
        if left + right >= min_bytes:
            group = sorted_ranks[begin:end]
            if (
                _common_prefix_length(
                    suffixes[min(group)].text, suffixes[max(group)].text
                )
                == right
            ):
                yield _Repeat(left, right, ranks[begin:end])


def _iter_maximal_repeats(suffixes: list[_Suffix], min_bytes: int) -> Iterator[_Repeat]:
    """Yield every maximal repeat of at least ``min_bytes`` among the suffixes, with all its occurrences."""
    offset = 0
    for _, group in groupby(suffixes, attrgetter("bucket")):
        bucket = list(group)
        max_left = max(len(suffix.before) for suffix in bucket)
        for right, begin, end in _iter_lcp_intervals(
            [suffix.text for suffix in bucket]
        ):
            if max_left + right >= min_bytes:
                yield from _iter_left_diverse_repeats(
                    suffixes, range(offset + begin, offset + end), right, min_bytes
                )
        offset += len(bucket)


def _find_repeat_spans(pieces: pa.RecordBatch, min_bytes: int) -> Columns:
    """Return the spans covered by repeats. All repeats of a suffix contain its anchor, so they merge into one span."""
    suffixes = _build_suffix_array(pieces, min_bytes)
    left, right = np.zeros((2, len(suffixes)), np.int64)
    for repeat in _iter_maximal_repeats(suffixes, min_bytes):
        np.maximum.at(left, repeat.ranks, repeat.left)
        np.maximum.at(right, repeat.ranks, repeat.right)
    piece_idx, anchor = np.array(
        [(suffix.piece, suffix.anchor) for suffix in suffixes]
    ).T
    spans = np.unique(
        np.column_stack((piece_idx, anchor - left, left + right))[right > 0], axis=0
    )
    return dict(zip(("piece", "offset", "length"), spans.T))


def _list_repeat_occurrences(pieces: pa.RecordBatch, min_bytes: int) -> Columns:
    """Return one row per occurrence of each repeat, with a digest of the repeated bytes as ``part``."""
    suffixes = _build_suffix_array(pieces, min_bytes)
    rows = set()
    for left, right, ranks in _iter_maximal_repeats(suffixes, min_bytes):
        matches = [suffixes[rank] for rank in ranks]
        digest = sha256(
            matches[0].before[:left][::-1] + matches[0].text[:right]
        ).digest()[:16]
        rows.update(
            (suffix.piece, suffix.anchor - left, left + right, digest)
            for suffix in matches
        )
    return {
        name: [row[i] for row in rows]
        for i, name in enumerate(("piece", "offset", "length", "part"))
    }


def _byte_windows(min_bytes: int) -> Windows:
    # A minimiser of one sixth of the window rarely repeats by chance and yields about one anchor per half window.
    return Windows(ByteSequences, min_bytes, max(1, min_bytes // 6))


def _merge_overlapping_parts(part_positions: DataFrame) -> DataFrame:
    """Merge overlapping repeat parts that share a ``pattern``, i.e. the same positions up to a constant offset.

    Each merged group is identified by its first ``part``. ``begin`` and ``end`` are relative to that part's start, and
    ``origin`` is the minimum start across its occurrences.
    """
    origins = store(part_positions.groupBy("part").agg(F.expr("min(start) AS origin")))
    patterns = (
        lookup_join(part_positions, origins, ["part"], "inner")
        .groupBy("part", "length", "origin")
        .agg(
            F.expr("count(*) AS n_occurrences"),
            F.expr(
                "sum(CAST(xxhash64(row_id, row_hash, start - origin) AS DECIMAL(20))) AS pattern"
            ),
        )
    )
    window_sql = "PARTITION BY pattern, n_occurrences ORDER BY origin, length, part ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        patterns.withColumn(
            "apart",
            F.expr(f"origin > max(origin + length) OVER ({window_sql} 1 PRECEDING)"),
        )
        .withColumn("run", F.expr(f"count_if(apart) OVER ({window_sql} CURRENT ROW)"))
        .groupBy("pattern", "n_occurrences", "run")
        .agg(
            F.expr("min(struct(origin, part)) AS first"),
            F.expr("max(origin + length) AS last"),
        )
        .selectExpr(
            "pattern",
            "n_occurrences",
            "first.*",
            "0 AS begin",
            "last - first.origin AS end",
        )
    )


def _compute_lcp_lengths(lowest: pa.Array, highest: pa.Array) -> Columns:
    return {
        "agreed": [
            digits // 2
            for digits in map(
                _common_prefix_length, to_bytes_list(lowest), to_bytes_list(highest)
            )
        ]
    }


def _extend_repeats(
    groups: DataFrame, part_positions: DataFrame, documents: DataFrame
) -> DataFrame:
    """Extend each group's ``begin`` and ``end`` outwards while all its occurrences match.

    The LCP of a set of strings equals that of its minimum and maximum, so a group of any size is partially aggregated
    before the shuffle.
    """
    texts = documents.select(*row_key(), text().cast("binary").alias("data"))
    finished = groups.limit(0)
    step = _INITIAL_EXTENSION_BYTES
    while not groups.isEmpty():
        context_sql = f"""stack(2,
            -1, reverse(hex(substring(data, greatest(start + begin - {step}, 0) + 1, least(start + begin, {step})))),
            1, hex(substring(data, start + end + 1, {step}))
        ) AS (side, outwards)"""
        occurrences = lookup_join(
            part_positions.drop("length"), groups, ["part"], "inner"
        ).join(texts, ROW_KEY)
        min_max = occurrences.selectExpr(*groups.columns, context_sql).groupBy(
            *groups.columns, "side"
        )
        min_max = min_max.agg(
            F.expr("min(outwards) AS lowest"), F.expr("max(outwards) AS highest")
        )
        extensions = with_arrow_columns(
            min_max,
            _compute_lcp_lengths,
            "agreed INT",
            F.col("lowest"),
            F.col("highest"),
        )
        extensions = store(
            extensions.groupBy(*groups.columns)
            .pivot("side", [-1, 1])
            .agg(F.max("agreed"))
        )
        extended = extensions.withColumns(
            {"begin": F.expr("begin - `-1`"), "end": F.expr("end + `1`")}
        )
        may_extend = F.greatest("-1", "1") == step
        finished = finished.union(extended.filter(~may_extend).select(*groups.columns))
        groups = extended.filter(may_extend).select(*groups.columns)
        step = step * _EXTENSION_GROWTH_FACTOR
    return finished


def maximal_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket_anchors: int = MAX_BUCKET_ANCHORS,
) -> DataFrame:
    """Find repeated byte strings of at least ``min_bytes`` that cannot be extended without losing an occurrence.

    Returns one row per occurrence, with ``group_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``. Every
    repeated string of ``min_bytes`` is contained in a group with exactly the same occurrences, so the groups cover
    what ``remove_repeats`` removes. A bucket only contains the part of a repeat around one anchor, so the parts are
    merged and then extended through substrings that have additional occurrences.
    """
    parts = scan_buckets(
        documents,
        _byte_windows(min_bytes),
        lambda pieces: _list_repeat_occurrences(pieces, min_bytes),
        "offset INT, length INT, part BINARY",
        max_bucket_anchors,
    )
    part_positions = store(
        parts.selectExpr("part", "length", *ROW_KEY, "start + offset AS start")
    )
    extended = _extend_repeats(
        store(_merge_overlapping_parts(part_positions)), part_positions, documents
    )
    groups = extended.groupBy("pattern", "n_occurrences", F.expr("origin + begin")).agg(
        F.expr("min(struct(part, begin, end)) AS whole")
    )
    occurrences = lookup_join(
        part_positions,
        store(groups.select("n_occurrences", "whole.*")),
        ["part"],
        "inner",
    )
    return occurrences.selectExpr(
        "lower(hex(part)) AS group_id",
        "bigint(end - begin) AS length",
        "n_occurrences",
        f"nullif(row_id, {NULL_ID}) AS doc_id",
        "bigint(start + begin) AS start",
    )


def _remove_bytes(texts: pa.Array, spans: pa.Array) -> Columns:
    data, offsets = unpack_bytes(texts)
    removal = merge_spans(spans, offsets)
    kept_bytes = pack_bytes(data[removal.kept], removal.kept_offsets)
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": removal.n_removed,
        "removed_spans": removal.spans,
        "kept_bytes": kept_bytes,
        "kept_text": [
            value.decode(errors="ignore") for value in to_bytes_list(kept_bytes)
        ],
    }


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket_anchors: int = MAX_BUCKET_ANCHORS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that repeats within or across documents.

    All occurrences are removed, so exact copies and duplicate rows become empty unless shorter than ``min_bytes``.
    Adds ``n_bytes``, ``n_removed``, the merged ``removed_spans``, ``kept_bytes``, and ``kept_text``, which is those
    bytes decoded with partial UTF-8 characters dropped. See the ``documents`` module for nulls and other edge cases.
    ``max_bucket_anchors`` bounds per-task memory and does not affect the result.
    """

    def find_spans() -> DataFrame:
        scan_fn = partial(_find_repeat_spans, min_bytes=min_bytes)
        return scan_buckets(
            documents,
            _byte_windows(min_bytes),
            scan_fn,
            "offset INT, length INT",
            max_bucket_anchors,
        )

    ddl = f"n_bytes BIGINT, n_removed BIGINT, removed_spans {SPANS_TYPE}, kept_bytes BINARY, kept_text STRING"
    return with_arrow_columns(
        with_removed_spans(documents, find_spans),
        _remove_bytes,
        ddl,
        text(),
        F.col("removed_spans"),
    )
