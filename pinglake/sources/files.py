"""Key-addressed file storage, with Spark helpers to list, read and write files.

Spark's built-in file sources silently skip empty files and names starting with ``_`` or ``.``, and cannot load files
larger than 2 GiB. Agencies send all of these, so Spark only distributes the keys and tasks open the files through
Arrow file systems, which support local and mounted disks, HDFS, S3, GCS and Azure.
"""

import errno
import io
import os
import re
import shutil
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property
from itertools import chain, islice
from typing import BinaryIO, NamedTuple, TypeVar

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pinglake.session import settings, task_count, ensure_min_parallelism

CHUNK_BYTES = 8 * 1024 * 1024
LISTING_SCHEMA = "object_key STRING, size_bytes BIGINT, modified_at TIMESTAMP"

TEMP_FILE_SUFFIX = ".pinglake-unfinished"
"""Suffix of uncommitted temporary files, which are excluded from listings."""

_BATCH_ROWS = 10_000
_RETRY_DELAYS_S = (0.1, 0.4, 1.6)
_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.EISDIR, errno.ENAMETOOLONG)
# Key segments with special meaning to a file system are prefixed with this private-use character. This preserves
# keys exactly and prevents path traversal through a key or archive member name.
_ESCAPE_CHAR = "\uf000"
_SPECIAL_SEGMENTS = ("", ".", "..")

_Result = TypeVar("_Result")


class StorageError(Exception):
    """Storage failed after all retries. Not an ``OSError``, so parsers cannot mistake it for a corrupt file."""


def retry_with_backoff(operation: Callable[[], _Result]) -> _Result:
    """Call ``operation``, retrying with exponential backoff. Raises ``FileNotFoundError`` or ``StorageError``."""
    for delay in (0, *_RETRY_DELAYS_S):
        time.sleep(delay)
        try:
            return operation()
        except OSError as error:
            if (
                isinstance(error, FileNotFoundError)
                or error.errno in _NOT_FOUND_ERRNOS
                or "is a directory" in str(error)
            ):
                raise FileNotFoundError(str(error)) from error
            last_error = error
    raise StorageError(f"{type(last_error).__name__}: {last_error}") from last_error


class _RetryingReader(io.RawIOBase):
    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._size = source.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max(0, offset + (0, self._position, self._size)[whence])
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = retry_with_backoff(
            lambda: self._source.read_at(len(buffer), min(self._position, self._size))
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._source.close()
        super().close()


class FileEntry(NamedTuple):
    """Metadata for one file in a listing."""

    key: str
    size: int
    modified_at: datetime


class ListingSplit(NamedTuple):
    """A unit of listing work for one task: the files under ``prefix``, including subfolders if ``recursive``."""

    prefix: str
    recursive: bool


def _escape_key(key: str) -> str:
    return "/".join(
        _ESCAPE_CHAR + part if part.lstrip(_ESCAPE_CHAR) in _SPECIAL_SEGMENTS else part
        for part in key.split("/")
    )


def _unescape_key(path: str) -> str:
    return "/".join(
        part[1:] if part.lstrip(_ESCAPE_CHAR) in _SPECIAL_SEGMENTS else part
        for part in path.split("/")
    )


def _qualify_location(location: str) -> str:
    """Resolve a location without a scheme against the cluster's default file system, as Spark does."""
    if re.match(r"[a-z][a-z0-9]*:/", location):
        return location
    default_fs = (
        SparkSession.active()
        .sparkContext._jsc.hadoopConfiguration()
        .get("fs.defaultFS")
    )
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise ValueError(f"Give {location!r} as an absolute path or a URI")
    return default_fs.rstrip("/") + location


class Folder:
    """A storage location whose files are addressed by key. Picklable, so it can be used in task closures."""

    def __init__(self, location: str):
        self.uri = _qualify_location(str(location)).rstrip("/")

    def __reduce__(self) -> tuple:
        return type(self), (self.uri,)

    @cached_property
    def _store(self) -> tuple[arrow_fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return arrow_fs.LocalFileSystem(), "/" + self.uri.removeprefix(
                "file:"
            ).lstrip("/")
        return arrow_fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", self.uri))

    @property
    def filesystem(self) -> arrow_fs.FileSystem:
        """The underlying Arrow file system."""
        return self._store[0]

    @property
    def root(self) -> str:
        """The folder's path within its file system."""
        return self._store[1]

    def child(self, name: str) -> "Folder":
        """Return the subfolder called ``name``."""
        return Folder(f"{self.uri}/{_escape_key(name)}")

    def path_of(self, key: str) -> str:
        """Return the file system path for ``key``, which is always inside the folder."""
        return f"{self.root}/{_escape_key(key)}"

    def exists(self, key: str | None = None) -> bool:
        """Return whether ``key`` exists, or whether the folder itself exists if no key is given."""
        path = self.root if key is None else self.path_of(key)
        return self.filesystem.get_file_info(path).type != arrow_fs.FileType.NotFound

    def open(self, key: str) -> BinaryIO:
        """Open a file for random-access reads. Small files are fetched in one request, large files on demand."""
        if "\0" in key:
            raise FileNotFoundError(f"No file can be named {key!r}")

        def open_reader() -> BinaryIO:
            source = self.filesystem.open_input_file(self.path_of(key))
            if source.size() > CHUNK_BYTES:
                return io.BufferedReader(_RetryingReader(source), CHUNK_BYTES // 8)
            with source:
                return io.BytesIO(source.read())

        return retry_with_backoff(open_reader)

    @contextmanager
    def create(self, key: str) -> Iterator[BinaryIO]:
        """Write a file atomically, so executor loss or concurrent task attempts never expose a partial file."""
        path = self.path_of(key)
        if self.filesystem.type_name == "s3":
            # An S3 upload only becomes visible on close, and a rename would be a copy limited to 5 GB.
            with self.filesystem.open_output_stream(path, compression=None) as sink:
                yield sink
            return
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/.{uuid.uuid4().hex}{TEMP_FILE_SUFFIX}"
        self.filesystem.create_dir(parent)
        with self.filesystem.open_output_stream(temp_path, compression=None) as sink:
            yield sink
        self.filesystem.move(temp_path, path)

    def publish(self, key: str, staging_folder: "Folder", staged_key: str) -> None:
        """Commit a fully written staged file on the same file system to ``key``. Idempotent."""
        if not staging_folder.exists(staged_key) and self.exists(key):
            return
        if self.filesystem.type_name == "s3":
            with staging_folder.open(staged_key) as source, self.create(key) as sink:
                shutil.copyfileobj(source, sink, CHUNK_BYTES)
        else:
            self.filesystem.create_dir(self.path_of(key).rpartition("/")[0])
            self.filesystem.move(staging_folder.path_of(staged_key), self.path_of(key))

    def read(self, key: str) -> bytes:
        """Read a small file fully into memory."""
        with self.open(key) as source:
            return source.read()

    def write(self, key: str, content: bytes) -> None:
        """Store ``content`` under ``key``."""
        with self.create(key) as sink:
            sink.write(content)

    def _list(
        self, prefix: str, recursive: bool
    ) -> Iterator[tuple[str, arrow_fs.FileInfo]]:
        base_dir = self.path_of(prefix[:-1]) if prefix else self.root
        selector = arrow_fs.FileSelector(
            base_dir, allow_not_found=True, recursive=recursive
        )
        for info in self.filesystem.get_file_info(selector):
            yield _unescape_key(info.path[len(self.root) + 1 :]), info

    def subfolders(self, prefix: str = "") -> list[str]:
        """Return the keys of the folders directly under ``prefix``, which must be empty or end with a slash."""
        return sorted(
            key
            for key, info in self._list(prefix, False)
            if info.type == arrow_fs.FileType.Directory
        )

    def files(self, split: ListingSplit) -> Iterator[FileEntry]:
        """Yield the committed files in one listing split."""
        for key, info in self._list(*split):
            if info.is_file and not key.endswith(TEMP_FILE_SUFFIX):
                yield FileEntry(key, info.size, info.mtime)

    def walk(self, prefix: str, enter: Callable[[str], bool]) -> Iterator[FileEntry]:
        """Recursively yield committed files under ``prefix``, pruning folders for which ``enter(key)`` is false."""
        for key, info in self._list(prefix, False):
            if info.type == arrow_fs.FileType.Directory and enter(key):
                yield from self.walk(f"{key}/", enter)
            elif info.is_file and not key.endswith(TEMP_FILE_SUFFIX):
                yield FileEntry(key, info.size, info.mtime)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, emitting the resulting tuples in bounded-size Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_size += sum(
                len(value) for value in result if isinstance(value, (str, bytes))
            )
            if buffer_size >= CHUNK_BYTES or len(buffer) >= _BATCH_ROWS:
                yield to_record_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over rows that each identify a file or part of a file."""
    return map_partitions(
        df, lambda rows: (result for row in rows for result in func(row)), schema
    )


def for_each_row(df: DataFrame, action: Callable[[dict], None]) -> None:
    """Eagerly run ``action`` on each row. It must be idempotent because tasks may be retried."""

    def apply_action(row: dict) -> list[tuple]:
        action(row)
        return []

    map_rows(df, apply_action, "done BOOLEAN").write.format("noop").mode(
        "overwrite"
    ).save()


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Distribute file references evenly across tasks. Spark cannot see their I/O cost and would use too few tasks."""
    return files_df.repartition(task_count(files_df.sparkSession))


def _listing_splits_to_df(spark: SparkSession, splits: list[ListingSplit]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([split._asdict() for split in splits])
    )


def list_objects(
    spark: SparkSession, folder: Folder, enter: Callable[[str], bool] | None = None
) -> DataFrame:
    """List each file's key, size and modification time, pruning subfolders for which ``enter(key)`` is false.

    The folder is expanded breadth-first until there is a listing split for every task. Both the intermediate levels
    and the final splits are listed in parallel.
    """

    def list_prefixes(prefix: str) -> list[tuple[str]]:
        return [
            (f"{key}/",)
            for key in folder.subfolders(prefix)
            if enter is None or enter(key)
        ]

    def list_files(row: dict) -> Iterator[FileEntry]:
        return (
            folder.walk(row["prefix"], enter)
            if enter and row["recursive"]
            else folder.files(ListingSplit(**row))
        )

    splits, level = [], [ListingSplit("", False)]
    while 0 < len(level) < task_count(spark):
        splits += level
        if len(level) == 1:
            prefixes = list_prefixes(level[0].prefix)
        else:
            prefixes = map_rows(
                _listing_splits_to_df(spark, level),
                lambda row: list_prefixes(row["prefix"]),
                "prefix STRING",
            ).collect()
        level = [ListingSplit(prefix, False) for (prefix,) in prefixes]
    splits += [ListingSplit(prefix, True) for prefix, _ in level]
    return map_rows(_listing_splits_to_df(spark, splits), list_files, LISTING_SCHEMA)


def write_objects(objects_df: DataFrame, location: str) -> None:
    """Write each row's ``content`` to the file named by its ``object_key`` under ``location``.

    Content is passed to Python in chunks, so worker memory does not depend on the size of the largest object.
    """
    folder = Folder(location)

    def write_files(chunks: Iterator[dict]) -> list[tuple]:
        for first_chunk in chunks:
            with folder.create(first_chunk["object_key"]) as sink:
                for chunk in chain(
                    [first_chunk], islice(chunks, first_chunk["chunk_count"] - 1)
                ):
                    sink.write(chunk["data"])
        return []

    # Every reference to a binary column copies the whole value; referencing a lambda variable avoids the copy.
    chunks_expr = f"transform(sequence(0, chunk_count - 1), n -> substring(whole, n * {CHUNK_BYTES} + 1, {CHUNK_BYTES}))"
    chunks_df = (
        ensure_min_parallelism(objects_df.select("object_key", "content"))
        .selectExpr(
            "*",
            f"int(greatest(ceil(octet_length(content) / {CHUNK_BYTES}), 1)) AS chunk_count",
        )
        .selectExpr(
            "object_key",
            "chunk_count",
            f"explode(transform(array(content), whole -> {chunks_expr})[0]) AS data",
        )
    )
    with settings(
        objects_df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)},
    ):
        map_partitions(chunks_df, write_files, "done BOOLEAN").write.format(
            "noop"
        ).mode("overwrite").save()
