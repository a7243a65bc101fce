"""File access to landed objects. Only keys are shuffled, and files of any size are read in bounded memory."""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pinglake.sources.files import (
    CHUNK_BYTES,
    Folder,
    StorageError,
    repartition_files,
    list_objects,
    map_rows,
)

Visitor = Callable[[dict, BinaryIO], Iterable[tuple]]

_DIGEST_SCHEMA = "size_bytes BIGINT, md5 STRING"


def _compute_size_and_md5(
    source: BinaryIO, sink: BinaryIO | None = None
) -> tuple[int, str]:
    md5 = hashlib.md5(usedforsecurity=False)
    while chunk := source.read(CHUNK_BYTES):
        md5.update(chunk)
        if sink is not None:
            sink.write(chunk)
    return source.tell(), md5.hexdigest()


def _open_first_existing(folders: list[Folder], key: str) -> BinaryIO | None:
    for folder in folders:
        with suppress(FileNotFoundError):
            return folder.open(key)
    return None


class ObjectFolder:
    """Distributed access to the objects at ``location``. Objects not found there are looked up in ``fallbacks``.

    ``keys_df`` must have an ``object_key`` column. Results have that key as their first column and ``read_error`` as
    their last. A missing object produces no row. An object that is still unreadable after retries produces a row with
    only the key and the error. Neither case affects the other objects.
    """

    def __init__(self, spark: SparkSession, location: str, *fallbacks: str):
        self._spark = spark
        self._folders = [Folder(path) for path in (location, *fallbacks)]

    def listing(self, without: str | None = None) -> DataFrame:
        """List each object's ``object_key``, ``size_bytes`` and ``modified_at``, excluding subfolder ``without``."""
        return list_objects(
            self._spark,
            self._folders[0],
            (lambda key: key != without) if without else None,
        )

    def visit(self, keys_df: DataFrame, visitor: Visitor, schema: str) -> DataFrame:
        """Call ``visitor`` on executors with each row of ``keys_df`` and its open file, returning the output rows."""
        folders = self._folders
        null_values = (None,) * len(StructType.fromDDL(schema))

        def visit_object(row: dict) -> Iterator[tuple]:
            key = row["object_key"]
            try:
                if source := _open_first_existing(folders, key):
                    with source:
                        yield from [
                            (key, *result, None) for result in visitor(row, source)
                        ]
            except StorageError as error:
                yield key, *null_values, str(error)

        return map_rows(
            repartition_files(keys_df),
            visit_object,
            f"object_key STRING, {schema}, read_error STRING",
        )

    def digests(self, keys_df: DataFrame) -> DataFrame:
        """Compute ``size_bytes`` and the lowercase hex ``md5`` of the given objects."""
        return self.visit(
            keys_df.select("object_key"),
            lambda _, source: [_compute_size_and_md5(source)],
            _DIGEST_SCHEMA,
        )

    def contents(self, keys_df: DataFrame, max_bytes: int) -> DataFrame:
        """Return ``size_bytes`` and ``content`` of the given objects. Content larger than ``max_bytes`` is null."""

        def read_content(_: dict, source: BinaryIO) -> list[tuple]:
            size = source.seek(0, io.SEEK_END)
            source.seek(0)
            return [(size, source.read() if size <= max_bytes else None)]

        return self.visit(
            keys_df.select("object_key"),
            read_content,
            "size_bytes BIGINT, content BINARY",
        )

    def copy_to(
        self, keys_df: DataFrame, location: str, replace: bool = True
    ) -> DataFrame:
        """Copy objects to the same keys at ``location`` and return their digests. Lazy until an action runs."""
        target = Folder(location)

        def copy_object(row: dict, source: BinaryIO) -> list[tuple]:
            if not replace and target.exists(row["object_key"]):
                return [_compute_size_and_md5(source)]
            with target.create(row["object_key"]) as sink:
                return [_compute_size_and_md5(source, sink)]

        return self.visit(keys_df.select("object_key"), copy_object, _DIGEST_SCHEMA)
