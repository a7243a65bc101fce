"""Read and write text files as one row per line. Reads are split into blocks to parallelize large files."""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pinglake.session import task_count
from pinglake.sources.batches import concat_binary, slice_batches_by_key
from pinglake.sources.files import (
    CHUNK_BYTES,
    Folder,
    repartition_files,
    list_objects,
    map_rows,
)


def _read_line_aligned_block(source: BinaryIO, start: int, end: int) -> bytes:
    """Read the complete lines whose start offset is in ``(start, end]``. The first block also includes line 1."""
    source.seek(start)
    data = source.read(end - start)
    if start > 0:
        _, line_break, data = data.partition(b"\n")
        if not line_break:
            return b""
    return data + source.readline()


def read_blocks(blocks_df: DataFrame, folder: Folder) -> DataFrame:
    """Expand rows of ``file_key``, ``block_start`` and ``block_end`` into one row per line, keeping other columns.

    ``line_text`` excludes the LF or CRLF terminator, and ``line_index`` is zero-based within the block. Python workers
    only fetch the blocks; Spark splits them into lines.
    """

    def read_block(row: dict) -> Iterator[tuple]:
        with folder.open(row["file_key"]) as source:
            data = _read_line_aligned_block(
                source, row["block_start"], row["block_end"]
            )
        if data:
            yield *row.values(), data.replace(b"\r\n", b"\n").removesuffix(
                b"\n"
            ).decode("utf-8", "replace")

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in blocks_df.dtypes)
    block_text_df = map_rows(
        repartition_files(blocks_df), read_block, f"{input_schema}, block_text STRING"
    )
    return block_text_df.selectExpr(
        *blocks_df.columns,
        r"posexplode(split(block_text, '\n')) AS (line_index, line_text)",
    )


def read_lines(
    spark: SparkSession,
    location: str,
    file_filter: str = "true",
    folder_filter: Callable[[str], bool] | None = None,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``file_key`` and ``line_text`` for every line of every file under ``location``.

    ``file_filter`` is a SQL predicate on ``file_key``; files that do not match are never opened. Folders whose key
    does not satisfy ``folder_filter`` are pruned from the listing.
    """
    folder = Folder(location)
    files_df = list_objects(spark, folder, folder_filter).withColumnRenamed(
        "object_key", "file_key"
    )
    blocks_df = (
        files_df.filter(f"size_bytes > 0 AND ({file_filter})")
        .selectExpr(
            "file_key",
            f"explode(sequence(0L, size_bytes - 1, {block_bytes}L)) AS block_start",
        )
        .selectExpr("*", f"block_start + {block_bytes} AS block_end")
    )
    return read_blocks(blocks_df, folder).select("file_key", "line_text")


def write_lines(lines_df: DataFrame, location: str) -> None:
    """Write one text file per ``file_key``, streaming its ``line_text`` values in ``line_no`` order."""
    folder = Folder(location)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, slices in groupby(
            slice_batches_by_key(batches, "file_key"), itemgetter(0)
        ):
            with folder.create(key) as sink:
                sink.writelines(
                    concat_binary(batch_slice["data"]) for _, batch_slice in slices
                )
        return iter(())

    # A line that itself ends with CR needs a CRLF terminator to round-trip unchanged.
    data_expr = r"CAST(concat(line_text, IF(endswith(line_text, '\r'), '\r\n', '\n')) AS BINARY) AS data"
    sorted_df = lines_df.repartition(
        task_count(lines_df.sparkSession), "file_key"
    ).sortWithinPartitions("file_key", "line_no")
    write_df = sorted_df.selectExpr("file_key", data_expr).mapInArrow(
        write_files, "done BOOLEAN"
    )
    write_df.write.format("noop").mode("overwrite").save()
