"""Helpers for writing plain Parquet. Existing data is only overwritten when the caller requests it."""

import secrets
import shutil
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from pinglake.sources.files import CHUNK_BYTES, Folder

# For file: URIs, Hadoop writes a .crc sidecar for every file by default, which doubles the cost of creating files.
# Parquet pages already have their own checksums. Other file systems ignore these options.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_COPY_BATCH_BYTES = 2 * CHUNK_BYTES
_COPY_BATCH_ROWS = 65_536


def parquet_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """Return a Parquet writer with the options shared by all stored tables.

    Hadoop commits everything under ``_temporary/<attempt>``, and Spark uses attempt 0 for every job. A random attempt
    ID prevents a write from also committing task output left behind by a killed job.
    """
    attempt_options = {
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)
    }
    return (
        df.write.format("parquet")
        .mode(mode)
        .options(**attempt_options, **NO_CHECKSUM_FILES)
    )


def save(
    df: DataFrame, path: str, mode: str = "errorifexists", **options: object
) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return a DataFrame that reads the table back."""
    parquet_writer(df, mode).save(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def copy_without_rows(
    source: BinaryIO, sink: BinaryIO, row_indices: Sequence[int]
) -> None:
    """Stream a Parquet file from ``source`` to ``sink``, dropping the rows at the zero-based ``row_indices``."""
    if not row_indices:
        shutil.copyfileobj(source, sink, CHUNK_BYTES)
        return
    reader = pq.ParquetFile(
        source, coerce_int96_timestamp_unit="us", page_checksum_verification=True
    )
    keep_mask = np.ones(reader.metadata.num_rows, bool)
    keep_mask[row_indices] = False
    total_bytes = sum(
        reader.metadata.row_group(index).total_byte_size
        for index in range(reader.num_row_groups)
    )
    batch_rows = min(
        _COPY_BATCH_ROWS, 1 + len(keep_mask) * _COPY_BATCH_BYTES // total_bytes
    )
    has_int96 = any(column.physical_type == "INT96" for column in reader.schema)
    options = {
        "use_deprecated_int96_timestamps": has_int96,
        "write_page_checksum": True,
    }
    with pq.ParquetWriter(sink, reader.schema_arrow, **options) as writer:
        for batch in reader.iter_batches(batch_rows, use_threads=False):
            writer.write_batch(batch.filter(keep_mask[: len(batch)]))
            keep_mask = keep_mask[len(batch) :]


def save_attempt(df: DataFrame, folder: Folder) -> DataFrame:
    """Like ``save``, but for retryable steps: each attempt writes to the next numbered subfolder."""
    next_attempt = max(map(int, folder.subfolders()), default=-1) + 1
    return save(df, folder.child(str(next_attempt)).uri)


def find_last_completed_attempt(folder: Folder) -> str | None:
    """Return the location of the latest successful ``save_attempt``, or ``None`` if there is none."""
    completed_attempts = [
        name for name in folder.subfolders() if folder.exists(f"{name}/_SUCCESS")
    ]
    return (
        folder.child(max(completed_attempts, key=int)).uri
        if completed_attempts
        else None
    )
