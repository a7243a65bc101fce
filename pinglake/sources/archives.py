"""Validate zip archives and extract them to staging.

Members are streamed in chunks, so memory use stays low regardless of archive size. A corrupt archive produces only a
single row with the failure reason.
"""

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.keys import STAGING_FOLDER, staging_prefix
from pinglake.sources.files import (
    CHUNK_BYTES,
    TEMP_FILE_SUFFIX,
    Folder,
    StorageError,
    repartition_files,
    map_rows,
    retry_with_backoff,
)
from pinglake.sources.lines import read_blocks
from pinglake.sources.objects import ObjectFolder
from pinglake.workspace import WorkFolder, materialize

STORAGE_ERROR_CAUSE = "storage_error"
"""Failure cause for storage errors. These do not indicate bad data, so the feed is retried."""

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BLANK_LINE = re.compile(rb"\n[ \t]*+\r?(?=\n)")
_BLOCK_SCHEMA = "member STRING, file_key STRING, block_start BIGINT, block_end BIGINT, first_line_no BIGINT"

_Result = TypeVar("_Result")


class _CorruptArchiveError(Exception):
    """Raised for an unreadable archive, with the failure cause and underlying error message as arguments."""


def _iter_member_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, chunk_bytes: int
) -> Iterator[bytes]:
    try:
        with archive.open(entry) as member:
            yield from iter(lambda: member.read(chunk_bytes), b"")
    except _CORRUPTION_ERRORS as error:
        raise _CorruptArchiveError(
            "damaged_member", f"{type(error).__name__}: {error}"
        ) from error


def _read_members(
    source: BinaryIO,
    process_member: Callable[[str, Iterator[bytes]], _Result],
    chunk_bytes: int = CHUNK_BYTES,
    entry_slice: slice = slice(None),
) -> list[_Result]:
    """Call ``process_member`` on each file in ``entry_slice`` of the entries, sorted by descending compressed size.

    Every selected entry is read in full to verify its CRC. If members share a name, only the last is processed.
    """
    try:
        archive = zipfile.ZipFile(source)
    except _CORRUPTION_ERRORS as error:
        raise _CorruptArchiveError(
            "not_a_zip", f"{type(error).__name__}: {error}"
        ) from error
    results = []
    with archive:
        for entry in sorted(archive.infolist(), key=lambda entry: -entry.compress_size)[
            entry_slice
        ]:
            chunks = _iter_member_chunks(archive, entry, chunk_bytes)
            if entry is archive.getinfo(entry.filename) and not entry.filename.endswith(
                "/"
            ):
                results.append(process_member(entry.filename, chunks))
            for _ in chunks:
                pass
    return results


def _count_records(_: str, chunks: Iterator[bytes]) -> int:
    """Count the lines that contain anything other than spaces and tabs."""
    count, partial_line = 0, b""
    for chunk in chunks:
        text = b"\n" + partial_line + chunk
        count += text.count(b"\n") - 1 - len(_BLANK_LINE.findall(text))
        # Two bytes after the leading whitespace are enough to tell whether a line is blank.
        partial_line = text.rpartition(b"\n")[2].lstrip(b" \t")[:2]
    return count + bool(partial_line)


def inspect_archive(content: Column, count_records: bool) -> Column:
    """Return a valid archive's ``file_count`` and, if requested, its non-blank line count as ``found_count``."""

    def inspect(data: bytes | None) -> dict:
        try:
            counts = _read_members(
                io.BytesIO(data), _count_records if count_records else lambda *_: 0
            )
        except _CorruptArchiveError:
            return {}
        return {
            "file_count": len(counts),
            "found_count": sum(counts) if count_records else None,
        }

    @F.arrow_udf("file_count BIGINT, found_count BIGINT")
    def inspect_all(archives: pa.Array) -> pa.Array:
        result_type = pa.struct(
            dict.fromkeys(("file_count", "found_count"), pa.int64())
        )
        return pa.array([inspect(data.as_py()) for data in archives], result_type)

    return inspect_all(content)


def _write_blocks(chunks: Iterator[bytes], sink: BinaryIO) -> list[tuple]:
    """Write the chunks and return (start, end, first line number) for each, or one empty block if there are none."""
    blocks, offset, newline_count = [], 0, 0
    for chunk in chunks:
        sink.write(chunk)
        blocks.append((offset, offset + len(chunk), newline_count + 2 if offset else 1))
        offset = offset + len(chunk)
        newline_count = newline_count + chunk.count(b"\n")
    return blocks or [(0, 0, 1)]


def _temp_file_key(file_key: str) -> str:
    return f"{file_key[-2:]}/{file_key.rpartition('/')[2]}{TEMP_FILE_SUFFIX}"


def extract_archives(
    source: ObjectFolder,
    archives: DataFrame,
    location: str,
    block_bytes: int = CHUNK_BYTES,
    share_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Extract ``archives`` (``object_key``, ``size_bytes``) to ``<location>/staging/<key without .zip>/``.

    Members are split across tasks, with one split per ``share_bytes`` of archive. Each member is decompressed once to
    a temporary file, which is published only if the entire archive is valid. Staged files are named by a hash of the
    archive key and member name, which prevents overlong names, path traversal and collisions between archives.

    The result has one status row per archive (null ``member``, with ``failed``, ``cause`` and ``detail``) and one row
    per block of each staged file. Every staged file has at least one block.
    """
    staging = Folder(location)
    work_dir = WorkFolder(staging.child(STAGING_FOLDER).uri, "_unpacking")
    temp_dir = Folder(work_dir.uri)

    def extract_split(row: dict, content: BinaryIO) -> list[tuple]:
        def stage_member(name: str, chunks: Iterator[bytes]) -> list[tuple]:
            file_key = (
                row["prefix"]
                + hashlib.sha256(f"{row['object_key']}\0{name}".encode()).hexdigest()
            )
            with temp_dir.create(_temp_file_key(file_key)) as sink:
                return [
                    (None, None, name, file_key, *block)
                    for block in _write_blocks(chunks, sink)
                ]

        try:
            staged = _read_members(
                content,
                stage_member,
                block_bytes,
                slice(row["share"], None, row["shares"]),
            )
        except _CorruptArchiveError as archive_error:
            return [(*archive_error.args, *[None] * 5)]
        except OSError as error:
            raise StorageError(f"{type(error).__name__}: {error}") from error
        return [(None,) * 7, *(block for blocks in staged for block in blocks)]

    def publish_file(row: dict) -> Iterator[tuple]:
        try:
            retry_with_backoff(
                lambda: staging.publish(
                    row["file_key"], temp_dir, _temp_file_key(row["file_key"])
                )
            )
        except (OSError, StorageError) as error:
            yield row["object_key"], str(error)

    split_counts = archives.selectExpr(
        "object_key", f"greatest(ceil(size_bytes / {share_bytes}), 1) AS shares"
    )
    splits = split_counts.selectExpr(
        "*",
        f"{staging_prefix('object_key')} AS prefix",
        "explode(sequence(0L, shares - 1)) AS share",
    )
    try:
        split_results = materialize(
            source.visit(
                splits, extract_split, f"cause STRING, detail STRING, {_BLOCK_SCHEMA}"
            )
        )
        extraction = materialize(_merge_extraction_results(split_counts, split_results))
        files = repartition_files(
            extraction.filter("block_start = 0").select("object_key", "file_key")
        )
        publish_errors = materialize(
            map_rows(files, publish_file, "object_key STRING, read_error STRING")
        )
    finally:
        work_dir.discard()
    if publish_errors.isEmpty():
        return extraction
    return _merge_extraction_results(
        split_counts,
        split_results.unionByName(publish_errors, allowMissingColumns=True),
    )


def _merge_extraction_results(
    archives: DataFrame, split_results: DataFrame
) -> DataFrame:
    """Merge per-split results into one status row per archive, plus the blocks of archives with no failures."""
    error_expr = f"""CASE
        WHEN read_error IS NOT NULL THEN array('{STORAGE_ERROR_CAUSE}', read_error)
        WHEN cause IS NOT NULL THEN array(cause, detail)
    END"""
    reports = split_results.filter("member IS NULL").groupBy("object_key")
    reports = reports.agg(
        F.expr(f"min({error_expr}) AS fault"), F.expr("count(*) AS reports")
    )
    missing_expr = "IF(reports <=> shares, NULL, array('archive_absent', 'The archive vanished before it was unpacked'))"
    statuses = (
        archives.join(reports, "object_key", "left")
        .withColumn("fault", F.expr(f"nvl(fault, {missing_expr})"))
        .selectExpr(
            "object_key",
            "fault IS NOT NULL AS failed",
            "fault[0] AS cause",
            "fault[1] AS detail",
        )
    )
    blocks = split_results.filter("member IS NOT NULL").drop(
        "cause", "detail", "read_error"
    )
    return (
        statuses.filter("NOT failed")
        .join(blocks, "object_key")
        .unionByName(statuses, allowMissingColumns=True)
    )


def summarize_extraction(extraction: DataFrame) -> DataFrame:
    """Return the ``extracted_prefix`` and ``file_count`` of each successfully extracted archive."""
    return (
        extraction.filter("NOT failed")
        .groupBy("object_key")
        .agg(F.expr("count_if(block_start = 0) AS file_count"))
        .selectExpr(
            "object_key",
            f"{staging_prefix('object_key')} AS extracted_prefix",
            "file_count",
        )
    )


def read_extracted_lines(extraction: DataFrame, location: str) -> DataFrame:
    """Read all staged lines, including blank ones, as ``object_key``, ``member``, ``line_no`` and ``line_text``."""
    blocks = extraction.filter("block_end > block_start").drop(
        "failed", "cause", "detail"
    )
    lines = read_blocks(blocks, Folder(location))
    return lines.selectExpr(
        "object_key",
        "member",
        "CAST(first_line_no + line_index AS INT) AS line_no",
        "line_text",
    )
