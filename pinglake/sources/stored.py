"""Parquet tables that persist between job runs and support idempotent writes."""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pinglake.functions.text import is_in
from pinglake.sources.files import Folder, ListingSplit
from pinglake.sources.parquet import (
    find_last_completed_attempt,
    save_attempt,
    parquet_writer,
)

_KEY_RANGES_FILE = "_key_ranges.json"


class AppendOnlyTable:
    """An append-only table with at most one row per key. The ``keys`` columns must be non-null.

    If ``partition_by`` is set, it must be determined by the keys, and each load is deduplicated only against the
    partitions it writes to.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(location)
        self._schema = schema
        self._keys = list(keys)
        self._partition_by = partition_by

    def read(self) -> DataFrame:
        """Return all stored rows."""
        if not self._folder.exists():
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(self._folder.uri)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in the table."""
        if not self._folder.exists():
            return df
        existing_df = self.read()
        if self._partition_by:
            partition_expr = f"string({self._partition_by})"
            affected_partitions = [
                row[0] for row in df.selectExpr(partition_expr).distinct().collect()
            ]
            existing_df = existing_df.filter(is_in(partition_expr, affected_partitions))
        return df.join(existing_df, self._keys, "left_anti").select(*df.columns)

    def add(self, df: DataFrame) -> None:
        """Append the rows whose keys are not yet in the table. ``df`` must have unique keys."""
        self.append(self.missing(df))

    def append(self, new_df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        if self._partition_by:
            new_df = new_df.hint("rebalance", self._partition_by)
        parquet_writer(new_df, "append").save(
            self._folder.uri, partitionBy=self._partition_by
        )


def _find_matching_ranges(
    keys_df: DataFrame, min_keys: Sequence, max_keys: Sequence
) -> list[int]:
    """Return the indices of the inclusive ranges that contain at least one key from ``keys_df``."""

    def match_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_mask = np.zeros(len(min_keys), bool)
        for batch in batches:
            sorted_keys = batch[0].drop_null().sort().to_numpy(zero_copy_only=False)
            bounds = np.array([min_keys, max_keys], sorted_keys.dtype)
            match_mask |= np.searchsorted(
                sorted_keys, bounds[0], "left"
            ) < np.searchsorted(sorted_keys, bounds[1], "right")
        yield pa.record_batch({"number": np.flatnonzero(match_mask)})

    return [
        row.number
        for row in keys_df.mapInArrow(match_ranges, "number BIGINT")
        .distinct()
        .collect()
    ]


class KeyedTable:
    """A merge-on-read table in which each merge upserts by key, replacing all rows for the incoming keys.

    Each merge writes its rows to a version folder, which becomes visible only once committed, and readers resolve each
    key from the latest version that contains it. Compaction is tiered: every ``fold_every`` merges are compacted into
    one folder, every ``fold_every`` of those into another, and so on. Write amplification is therefore logarithmic,
    readers open only a few folders without listing the rest, and folders superseded by compaction can be expired.

    A ``clustered`` table is sorted by its first key, which must be an integer or a string. Key lookups then skip files
    whose min/max range contains none of the keys. Folders no larger than ``prune_above_bytes`` are read in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        fold_every: int = 16,
        clustered: bool = False,
        prune_above_bytes: int = 4 * 1024 * 1024,
    ):
        self._spark = spark
        self._folder = Folder(location)
        self._keys = list(keys)
        self._fold_every = fold_every
        self._clustered = clustered
        self._prune_above_bytes = prune_above_bytes
        self._schema: StructType | None = None

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        last_started = (
            int(self._folder.read("_begun")) if self._folder.exists("_begun") else 0
        )
        return last_started + bool(self._location_of(last_started))

    def merge(self, changes_df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``changes_df`` as the next version and return it as stored. The latest ``version`` may be retried."""
        version = self.next_version() if version is None else version
        versioned_df = changes_df.selectExpr("*", f"{version}L AS _version")
        self._schema = versioned_df.schema
        if locations_to_compact := self._locations(
            version, since=version + 1 - self._span(version)
        ):
            versioned_df = self._newest(
                versioned_df.unionByName(self._load(locations_to_compact))
            )
        if self._clustered:
            versioned_df = versioned_df.orderBy(*self._keys)
        self._folder.write("_begun", str(version).encode())
        stored_df = save_attempt(versioned_df, self._folder.child(f"{version:010d}"))
        folder = Folder(self._location_of(version))
        if (
            self._clustered
            and sum(file.size for file in folder.files(ListingSplit("", False)))
            > self._prune_above_bytes
        ):
            key_ranges = (
                stored_df.groupBy("_metadata.file_name")
                .agg(F.min(self._keys[0]), F.max(self._keys[0]))
                .collect()
            )
            folder.write(_KEY_RANGES_FILE, json.dumps(key_ranges).encode())
        return self.changes(version)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        return (
            self._load([self._location_of(version)])
            .filter(f"_version = {version}")
            .drop("_version")
        )

    def read(
        self, among: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding version ``before``.

        ``among`` holds a subset of the key columns and filters the result to those values before any sorting.
        """
        locations = self._readable(before)
        df = self._select(locations, among)
        return (self._newest(df) if len(locations) > 1 else df).drop("_version")

    def history(
        self, among: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Like ``read``, but skips the deduplication sort, so superseded rows are included until compacted away."""
        return self._select(self._readable(before), among).drop("_version")

    def _readable(self, before: int | None) -> list[str]:
        locations = self._locations(self.next_version() if before is None else before)
        if not locations:
            raise FileNotFoundError(f"Nothing has been merged into {self._folder.uri}")
        return locations

    def _select(self, locations: list[str], among: DataFrame | None) -> DataFrame:
        if among is None:
            return self._load(locations)
        paths = self._paths_for(among, locations)
        df = self._load(paths) if paths else self._load(locations[:1]).limit(0)
        return df.join(among, among.columns, "left_semi").select(*df.columns)

    def _paths_for(self, among: DataFrame, locations: list[str]) -> list[str]:
        """Return the files that may contain the keys, plus any folders that have no key range statistics."""
        if not self._clustered or self._keys[0] not in among.columns:
            return locations
        folders = [Folder(location) for location in locations]
        paths = [
            folder.uri for folder in folders if not folder.exists(_KEY_RANGES_FILE)
        ]
        key_ranges = [
            (f"{folder.uri}/{name}", min_key, max_key)
            for folder in folders
            if folder.uri not in paths
            for name, min_key, max_key in json.loads(folder.read(_KEY_RANGES_FILE))
            if min_key is not None
        ]
        if key_ranges:
            files, min_keys, max_keys = zip(*key_ranges)
            paths += [
                files[index]
                for index in _find_matching_ranges(
                    among.select(self._keys[0]), min_keys, max_keys
                )
            ]
        return paths

    def _newest(self, df: DataFrame) -> DataFrame:
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY _version DESC) AS _age"
        return df.selectExpr("*", rank_expr).filter("_age = 1").drop("_age")

    def _load(self, paths: list[str]) -> DataFrame:
        self._schema = self._schema or self._spark.read.parquet(paths[0]).schema
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _span(self, version: int) -> int:
        """Return how many consecutive versions, ending at ``version``, are compacted into its folder."""
        span = 1
        while (version + 1) % (span * self._fold_every) == 0:
            span *= self._fold_every
        return span

    def _location_of(self, version: int) -> str | None:
        return find_last_completed_attempt(self._folder.child(f"{version:010d}"))

    def _locations(self, before: int, since: int = 0) -> list[str]:
        """Return the folders that cover the versions in ``[since, before)``, newest first."""
        locations, version = [], before - 1
        while version >= since:
            if location := self._location_of(version):
                locations.append(location)
            version -= self._span(version) if location else 1
        return locations
