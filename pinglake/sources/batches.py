"""Helpers for processing Arrow batches within a task without converting each row to a Python object."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc


def slice_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Split sorted batches wherever ``key_col`` changes, yielding (key value, slice) pairs."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key_col])
        for value, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield value, batch[start:end]


def concat_binary(values: pa.Array) -> bytes:
    """Concatenate a binary array into a single byte string. The array must not contain nulls."""
    list_array = pa.ListArray.from_arrays([0, len(values)], values)
    return pc.binary_join(list_array, pa.scalar(b"", values.type))[0].as_py()
