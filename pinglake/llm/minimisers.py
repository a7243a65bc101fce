"""Cutting texts into super-k-mers, inside a task.

A *window* is a fixed number of consecutive units, bytes or words. Its *minimiser* is the shorter *core* inside it with
the smallest hash, the leftmost of equals, and the place of that core is its *anchor*. Equal windows have equal
minimisers wherever they stand, and neighbouring windows mostly share one. A *piece*, or super-k-mer, is the text of a
run of windows with one minimiser.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from pinglake.llm.arrays import (
    to_bytes_list,
    join_words,
    lengths_to_offsets,
    pack_lists,
    concat_ranges,
    row_indices_at,
    run_start_mask,
    split_words,
    unpack_bytes,
)

# Windows are hashed in chunks that stay in the processor's cache.
_CHUNK_SIZE = 1 << 14
_HASH_BASE = 0x9E3779B97F4A7C15


class ByteSequences:
    """Texts as sequences of UTF-8 bytes."""

    def __init__(self, texts: pa.Array):
        self.symbols, self.offsets = unpack_bytes(texts)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The passages at these places of the flat sequence."""
        data = self.symbols.tobytes()
        return [
            data[start : start + length]
            for start, length in zip(starts.tolist(), lengths.tolist())
        ]


class WordSequences:
    """Texts as sequences of words between ASCII white space."""

    def __init__(self, texts: pa.Array):
        self._words, self.offsets = split_words(texts)
        coded = self._words.dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(coded.dictionary)), np.uint64
        )
        self.symbols = hashes[coded.indices.to_numpy()]

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The passages at these places of the flat sequence, with one space between words."""
        return to_bytes_list(
            join_words(
                self._words.take(concat_ranges(starts, lengths)),
                lengths_to_offsets(lengths),
            )
        )


class Pieces(NamedTuple):
    """One entry per piece. ``start`` counts from the start of its text, and ``anchors`` from the start of the piece."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    bucket: np.ndarray
    anchors: pa.Array

    def take(self, chosen: np.ndarray) -> "Pieces":
        """The pieces with these numbers."""
        return Pieces(*(column.take(chosen) for column in self))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_anchor_changes(symbols: np.ndarray, window: int, core: int) -> np.ndarray:
    """Three rows: each window whose anchor differs from the previous window's, that anchor, and its core's hash."""
    size = _CHUNK_SIZE + window
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    # Brings every core's sum to the same powers, wherever the core stands.
    rebase = (
        np.cumprod(np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)) * powers[1]
    )
    places = np.arange(size, dtype=np.uint64)
    place_mask = np.uint64(2 ** size.bit_length() - 1)

    found = [np.empty((3, 0), np.int64)]
    for begin in range(0, len(symbols) - window + 1, _CHUNK_SIZE):
        chunk = symbols[begin : begin + size - 1]
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=sums[1:])
        hashes = sums[core:] - sums[:-core]
        hashes *= rebase[: len(hashes)]
        smallest = _sliding_minimum(
            hashes & ~place_mask | places[: len(hashes)], window - core + 1
        )
        changes = np.flatnonzero(run_start_mask(smallest))
        anchors = (smallest[changes] & place_mask).astype(np.int64)
        found.append(
            np.stack((changes + begin, anchors + begin, hashes[anchors].view(np.int64)))
        )
    changes = np.concatenate(found, axis=1)
    return changes[:, run_start_mask(changes[1])]


def find_pieces(units: ByteSequences | WordSequences, window: int, core: int) -> Pieces:
    """Pieces that hold every window of every text exactly once. A text's pieces depend on that text alone.

    In periodic text a minimiser comes back before it is beaten, and its piece then has several anchors. Such a run is
    cut about every ``window`` windows, so no piece is longer than three windows.
    """
    changes, all_anchors, all_hashes = _find_anchor_changes(units.symbols, window, core)
    # A stretch is a run of windows of one text with one anchor.
    starts = np.sort(np.concatenate((changes, units.offsets)))
    starts = starts[run_start_mask(starts)]
    starts, ends = starts[:-1], starts[1:]
    rows = row_indices_at(units.offsets, starts)
    ends = np.minimum(ends, units.offsets[rows + 1] - window + 1)
    starts, ends, rows = (column[starts < ends] for column in (starts, ends, rows))
    change = row_indices_at(changes, starts)
    anchors = all_anchors[change]
    hashes = all_hashes[change]

    run_start = np.maximum.accumulate(np.where(run_start_mask(rows, hashes), starts, 0))
    heads = np.flatnonzero(run_start_mask(run_start, (starts - run_start) // window))
    bounds = np.append(heads, len(starts))
    return Pieces(
        row=rows[heads],
        start=starts[heads] - units.offsets[rows[heads]],
        length=ends[bounds[1:] - 1] - starts[heads] + window - 1,
        bucket=hashes[heads],
        anchors=pack_lists(anchors - np.repeat(starts[heads], np.diff(bounds)), bounds),
    )
