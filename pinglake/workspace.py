"""Scratch space in the cluster's shared folder, for intermediate tables and working copies.

This is the only module that deletes anything, and it deletes only inside folders that it created in this process.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pinglake.session import is_local
from pinglake.sources.files import Folder, for_each_row, list_objects
from pinglake.sources.parquet import save

Evictor = Callable[[DataFrame], None]
"""Removes the files in a DataFrame's ``object_key`` column from a folder, once they are persisted elsewhere."""

_cleanup_registrar: ContextVar[Callable] = ContextVar("at_end", default=atexit.register)


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. If unset, only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pinglake-"))
    return sc.getCheckpointDir()


class WorkFolder:
    """A new, uniquely named folder under ``parent`` that contains only files written by this process."""

    def __init__(self, parent: str, label: str):
        self._folder = Folder(parent).child(f"{label}-{uuid.uuid4().hex}")
        self.uri = self._folder.uri

    def path(self, name: str) -> str:
        """Return the URI of ``name`` inside this folder."""
        return self._folder.child(name).uri

    def evictor(self, name: str) -> Evictor:
        """Return an evictor for the working copy ``name``. Keys not found in that folder's listing are ignored."""
        working_copy = self._folder.child(name)

        def delete_if_exists(row: dict) -> None:
            # An earlier attempt of a retried task may already have deleted the file.
            if working_copy.exists(row["object_key"]):
                working_copy.filesystem.delete_file(
                    working_copy.path_of(row["object_key"])
                )

        def evict(keys: DataFrame) -> None:
            for_each_row(
                list_objects(keys.sparkSession, working_copy).join(
                    keys, "object_key", "left_semi"
                ),
                delete_if_exists,
            )

        return evict

    def discard(self, name: str | None = None) -> None:
        """Delete the subfolder ``name``, or the whole folder if no name is given."""
        folder = self._folder.child(name) if name else self._folder
        if folder.exists():
            folder.filesystem.delete_dir(folder.root)


def create_scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """Create a scratch folder under the shared folder.

    Lazy DataFrames may still read it, so cleanup is deferred until the enclosing ``scratch_scope`` exits, or until
    process exit if there is no such scope.
    """
    scratch_folder = WorkFolder(shared_folder(spark), f"pinglake-{label}")
    _cleanup_registrar.get()(scratch_folder.discard)
    return scratch_folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in a block or decorated job on exit, so long-lived processes don't leak them."""
    with ExitStack() as cleanup:
        cleanup.callback(
            _cleanup_registrar.reset, _cleanup_registrar.set(cleanup.callback)
        )
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing a table, which survives executor loss and gives the optimizer an accurate size."""
    return save(df, create_scratch_folder(df.sparkSession, "step").uri)
