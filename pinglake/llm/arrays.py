"""Executor-side ragged arrays: flat NumPy arrays with ``offsets``, where row i is ``flat[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SIZE = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the elements at ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any of the ``columns`` changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_SIZE
) -> Iterator[slice]:
    """Iterate over row slices of about ``block_size`` bytes or list elements each, to bound temporary array sizes."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    block_starts = np.flatnonzero(run_start_mask(starts // block_size)).tolist()
    return (slice(start, end) for start, end in pairwise([*block_starts, len(values)]))


def unpack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``unpack_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list array, treating null lists as empty. Inverse of ``pack_lists``."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def binary_to_string(binary: pa.Array) -> pa.Array:
    """Reinterpret a binary array as strings. Like Spark, this does not validate UTF-8."""
    return binary.cast(pa.large_binary()).view(pa.large_string())


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert a string array to a list of Python bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null strings on ASCII whitespace, and return the non-empty words and their row offsets."""
    words, offsets = unpack_lists(pc.ascii_split_whitespace(binary_to_string(texts)))
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), lengths_to_offsets(is_non_empty)[offsets]


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Apply ``split_words`` after lowercasing ASCII letters and replacing non-alphanumeric ASCII with spaces."""
    translation_table = bytes(
        code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
    ).lower()
    data, offsets = unpack_bytes(texts)
    return split_words(
        pack_bytes(
            np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
            offsets,
        )
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each row's words with single spaces."""
    return pc.binary_join(pack_lists(words, offsets), pa.scalar(" ", words.type))
