"""An incrementally maintained index from column values to the curated partitions that contain them."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.sources.curated import PARTITION_COLUMNS, PARTITION_ID_EXPR, CuratedTable
from pinglake.sources.files import Folder
from pinglake.sources.stored import KeyedTable

_INDEXES_DIR = "_indexes"


class PartitionIndex:
    """Maps each non-null value of ``column`` to the partitions of ``table`` that contain it, clustered by value.

    The table logs the affected partitions before each write, and the index checkpoints the last write it processed.
    Every lookup first rescans only the partitions changed since that checkpoint, so results are never stale, whichever
    job wrote to the table and wherever a job failed. A refresh is a write and must not run concurrently with another.
    """

    def __init__(self, table: CuratedTable, column: str, **storage_options: int):
        self._table = table
        self.column = column
        self._folder = Folder(table.uri).child(f"{_INDEXES_DIR}/{column}")
        keys = [column, "partition", "adjustment_no"]
        self._entries = KeyedTable(
            table.spark, self._folder.uri, keys, clustered=True, **storage_options
        )

    @classmethod
    def all_of(cls, table: CuratedTable) -> list["PartitionIndex"]:
        """Return all existing indexes on ``table``."""
        return [
            cls(table, column)
            for column in Folder(table.uri).child(_INDEXES_DIR).subfolders()
        ]

    def refresh(self) -> None:
        """Bring the index up to date with the table. The first refresh does a full table scan."""
        checkpoint = (
            int(self._folder.read("_seen")) if self._folder.exists("_seen") else 0
        )
        changed_partitions = sorted(self._table.changed_since(checkpoint))
        if self._table.exists() and not self._entries.next_version():
            self._store(self._count(self._table.read()))
        elif changed_partitions:
            # A null-valued marker records when a partition was last scanned and invalidates its older entries.
            markers_df = self._table.spark.createDataFrame(
                pa.table({"partition": changed_partitions})
            )
            self._store(
                self._count(self._table.read(changed_partitions)).unionByName(
                    markers_df, allowMissingColumns=True
                )
            )
        else:
            return
        self._mark_seen()

    def read(self) -> DataFrame:
        """Return the ``ping_count`` for each value and partition that currently contains it."""
        self.refresh()
        entries_df = self._entries.history()
        markers_df = (
            entries_df.filter(f"{self.column} IS NULL")
            .groupBy("partition")
            .agg(F.expr("max(as_of) AS last_read"))
        )
        joined_df = entries_df.filter("ping_count != 0").join(
            F.broadcast(markers_df), "partition", "left"
        )
        grouped = joined_df.filter("as_of >= nvl(last_read, 0)").groupBy(
            self.column, *PARTITION_COLUMNS
        )
        return grouped.agg(F.expr("sum(ping_count) AS ping_count")).filter(
            "ping_count > 0"
        )

    def places_of(self, values_df: DataFrame) -> DataFrame:
        """Pair the given values with each ``partition`` that contains or once contained them. May return duplicates."""
        self.refresh()
        return self._entries.history(among=values_df.select(self.column)).select(
            self.column, "partition"
        )

    def partitions_holding(self, values_df: DataFrame) -> list[str]:
        """Return all partitions that contain any of the given values, and possibly some that no longer do."""
        return sorted(
            row.partition
            for row in self.places_of(values_df)
            .select("partition")
            .distinct()
            .collect()
        )

    @contextmanager
    def adding(self, added_df: DataFrame) -> Iterator[None]:
        """Index ``added_df`` up front to avoid rescanning its partitions. The ``with`` block must add no other rows.

        Each row gets its own entry, and rows deleted in the block remain in the index. This is therefore only suitable
        for an ID index queried solely through ``places_of`` and ``partitions_holding``.
        """
        self.refresh()
        non_null_df = added_df.dropna(subset=[self.column]).select(
            self.column, *PARTITION_COLUMNS
        )
        # Range-partition first, so partition IDs are neither shuffled nor computed during range sampling.
        repartitioned_df = non_null_df.repartitionByRange(self.column)
        self._store(
            repartitioned_df.selectExpr(
                "*", "1L AS ping_count", f"{PARTITION_ID_EXPR} AS partition"
            )
        )
        yield
        self._mark_seen()

    @contextmanager
    def following(self, added_df: DataFrame, removed_df: DataFrame) -> Iterator[None]:
        """Apply count deltas without a table scan. The ``with`` block must add and remove exactly these rows.

        Both DataFrames are evaluated after the block. If the job fails partway, the partitions are rescanned as after
        any other write, which invalidates their deltas.
        """
        self.refresh()
        yield
        columns = dict.fromkeys([self.column, *PARTITION_COLUMNS])
        deltas_df = added_df.select(*columns, F.expr("1L AS _sign")).union(
            removed_df.select(*columns, F.expr("-1L"))
        )
        self._store(
            self._count(deltas_df, "_sign").filter("ping_count != 0"), adjusting=True
        )
        self._mark_seen()

    def _count(self, df: DataFrame, weight_expr: str = "1L") -> DataFrame:
        grouped = df.dropna(subset=[self.column]).groupBy(
            self.column, *PARTITION_COLUMNS
        )
        return grouped.agg(F.expr(f"sum({weight_expr}) AS ping_count")).withColumn(
            "partition", F.expr(PARTITION_ID_EXPR)
        )

    def _store(self, entries_df: DataFrame, adjusting: bool = False) -> None:
        """Upsert entries. Compaction keeps only the latest count; deltas are additive, so each gets its own key."""
        version = F.lit(self._entries.next_version())
        self._entries.merge(
            entries_df.withColumns(
                {"as_of": version, "adjustment_no": F.when(F.lit(adjusting), version)}
            )
        )

    def _mark_seen(self) -> None:
        self._folder.write("_seen", str(self._table.latest_change()).encode())
