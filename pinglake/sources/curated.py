"""The curated table: plain Parquet partitioned by region, date and hour. Assumes only one job writes at a time."""

import json
import math
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pinglake.functions.text import literal, is_in
from pinglake.session import settings, task_count
from pinglake.sources.batches import slice_batches_by_key
from pinglake.sources.files import Folder, repartition_files, for_each_row, list_objects
from pinglake.sources.parquet import copy_without_rows, save, parquet_writer
from pinglake.workspace import WorkFolder, materialize

PARTITION_COLUMNS = ("region", "event_date", "event_hour")
MAX_ROWS_PER_FILE = 500_000
FILE_NO = "_file_no"
"""Optional column on replacement rows. Within a partition, rows with the same number are written to the same file."""

WriteCheck = Callable[[pa.RecordBatch], None]
"""Callback that validates every batch before it is written. It rejects the write by raising an ``OSError``."""

# Files below this fraction of bytes_per_writer are compacted when a row is deleted from their partition.
_SMALL_FILE_RATIO = 1 / 256
_COMMIT_MARKER = "seal/change.json"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LATEST_CHANGE_FILE = "_changes/latest"
_PARTITION_SCHEMA = "region STRING, event_date DATE, event_hour INT"
# Spark's partition directory naming: the placeholder for null, and the characters it percent-encodes.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# A region that is unsafe as a directory name is partitioned under a hashed alias, with its original value stored in
# the rows. An 80-byte value still fits in a directory name even if every byte is percent-encoded.
_ALIAS_PREFIX = "~sha256-"
_EXACT_REGION_COLUMN = "exact_region"
_NEEDS_ALIAS_CONDITION = f"""(
    octet_length(region) > 80 OR contains(region, char(0))
    OR region = '{_NULL_PARTITION_VALUE}' OR startswith(region, '{_ALIAS_PREFIX}')
)"""
_PARTITION_REGION_EXPR = f"IF({_NEEDS_ALIAS_CONDITION}, concat('{_ALIAS_PREFIX}', sha2(region, 256)), region)"

PARTITION_ID_EXPR = f"concat_ws('/', nvl(string(event_date), ''), nvl(string(event_hour), ''), nvl({_PARTITION_REGION_EXPR}, ''))"
"""SQL expression for a short string that identifies a row's partition."""

ROW_LOCATION_EXPRS = ("_metadata.file_path AS _file", "_metadata.row_index AS _index")
"""SQL expressions for a scanned row's file path and row index. The values are valid until its partition is rewritten."""


def collect_partition_ids(df: DataFrame) -> list[str]:
    """Return the distinct partition IDs in ``df``. Collects one short string per partition, regardless of row count."""
    return sorted(
        {
            row[0]
            for row in df.select(*PARTITION_COLUMNS)
            .distinct()
            .selectExpr(PARTITION_ID_EXPR)
            .collect()
        }
    )


def make_embargo_check(*regions: str) -> WriteCheck:
    """Create a write check that rejects pings from the given regions."""

    def check_embargo(batch: pa.RecordBatch) -> None:
        if blocked_regions := set(regions) & set(
            pc.unique(batch["region"]).to_pylist()
        ):
            raise PermissionError(
                f"The store takes no pings of the region {min(blocked_regions)}"
            )

    return check_embargo


def _partition_path(partition_id: str) -> str:
    date, hour, region = partition_id.split("/", 2)
    values = (
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        for value in (region, date, hour)
    )
    return "/".join(
        f"{column}={value or _NULL_PARTITION_VALUE}"
        for column, value in zip(PARTITION_COLUMNS, values)
    )


class CuratedTable:
    """Reads, appends to and rewrites the table at ``location``.

    Rows are rebalanced by partition before each write. A small partition gets one file, while a skewed one is split
    across writer tasks that each receive about ``bytes_per_writer`` of shuffle data. The default corresponds to about
    one full file of pings. If ``check`` is provided, every write must pass it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
        bytes_per_writer: int = 16 * 1024 * 1024,
        check: WriteCheck | None = None,
    ):
        self.spark = spark
        self.max_rows_per_file = max_rows_per_file
        self._bytes_per_writer = bytes_per_writer
        self._check = check
        self._folder = Folder(location)
        self._rewrites = self._folder.child("_rewrites")
        self.uri = self._folder.uri

    def exists(self) -> bool:
        """Return whether the table has been written to, even if only by an empty load."""
        return self._folder.exists("_schema.json") or any(
            "=" in name for name in self._folder.subfolders()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any others.

        Raises ``RuntimeError`` during an incomplete rewrite to avoid returning inconsistent data.
        """
        if self._open_journals():
            raise RuntimeError(
                f"{self.uri} is being rewritten. If that job has died, call recover()."
            )
        return self._scan(partitions)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data files."""
        self.recover()
        self._record_columns(df.schema)
        self._announce(lambda: collect_partition_ids(df))
        self._write(self._checked(df), "append")

    def append_once(self, df: DataFrame, load_id: str) -> None:
        """Idempotently append rows tagged with ``load_id``. A retry writes only the rows that are still missing."""
        tagged_df = df.withColumn("load_id", F.lit(load_id))
        self.recover()
        self._record_columns(tagged_df.schema)
        if self.has_load(load_id):
            existing_df = self.read(collect_partition_ids(df)).filter(
                f"load_id = {literal(load_id)}"
            )
            tagged_df = tagged_df.exceptAll(existing_df.select(*tagged_df.columns))
        else:
            self._folder.write(f"_loads/{load_id}", b"")
        self.append(tagged_df)

    def has_load(self, load_id: str) -> bool:
        """Return whether an ``append_once`` has started, or a ``replace`` has completed, with this ID."""
        return self._folder.exists(f"_loads/{load_id}")

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        added: DataFrame | None = None,
        load_id: str | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, then append ``added`` to any partition, in a single transaction.

        Swapping directories is not atomic, so all data is first written to a journal. ``added`` is staged as final data
        files that only need renaming. If the job fails before the commit marker is written, the table is unchanged.
        If it fails later, ``recover`` completes the transaction.
        """
        self._commit(
            WorkFolder(self._rewrites.uri, "rewrite"), partitions, df, added, load_id
        )

    def exchange(
        self,
        removed: DataFrame,
        replacements: DataFrame,
        added: DataFrame,
        load_id: str | None = None,
    ) -> None:
        """Replace the ``removed`` rows with ``replacements`` and append ``added``, in a single transaction.

        ``removed`` must have the partition columns and the ``ROW_LOCATION_EXPRS`` columns. Only its partitions are
        rewritten. Their small files are compacted together with the replacements. Each larger file is copied by one
        task that skips the removed rows, so the remaining rows are written once and never shuffled. If a ``check`` is
        set, all files are compacted so that it can validate every row.
        """
        journal = WorkFolder(self._rewrites.uri, "rewrite")
        partitions = collect_partition_ids(removed)
        in_partitions = F.expr(is_in(PARTITION_ID_EXPR, partitions))
        merged_df = replacements.filter(in_partitions)
        if partitions:
            existing_df = self.read(partitions)
            should_compact = F.lit(True)
            if not self._check:
                should_compact = F.expr(
                    f"_metadata.file_size < {int(self._bytes_per_writer * _SMALL_FILE_RATIO)}"
                )
                self._copy_files(
                    existing_df.filter(~should_compact),
                    removed,
                    Folder(journal.path("added")),
                )
            retained_df = (
                existing_df.filter(should_compact)
                .selectExpr("*", *ROW_LOCATION_EXPRS)
                .join(removed, ["_file", "_index"], "left_anti")
            )
            merged_df = retained_df.drop("_file", "_index").unionByName(
                merged_df, allowMissingColumns=True
            )
        self._commit(
            journal,
            partitions,
            merged_df,
            added.unionByName(replacements.filter(~in_partitions)),
            load_id,
        )

    def recover(self) -> None:
        """Complete any committed rewrite that was interrupted. Every job that modifies the table calls this first."""
        for journal in self._open_journals():
            self._apply(journal)
            journal.write("recovered", b"")

    def refusals(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return each ``key_col`` value whose rows fail two consecutive writes, with the error message as ``detail``.

        Tasks run a separate trial write for each key, so a single job finds every key that caused a load to fail.
        """
        work_dir = WorkFolder(self.uri, "_trial")
        check = self._check
        trial_dir = Folder(work_dir.uri)

        def try_write(batch: pa.RecordBatch) -> str | None:
            try:
                if check:
                    check(batch)
                with trial_dir.create(uuid.uuid4().hex) as sink:
                    pq.write_table(pa.table(batch), sink)
            except (OSError, pa.ArrowException) as error:
                return f"{type(error).__name__}: {error}"
            return None

        def find_failed_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for value, batch in slice_batches_by_key(batches, key_col):
                if detail := try_write(batch) and try_write(batch):
                    yield pa.record_batch({key_col: [value], "detail": [detail]})

        try:
            failed_df = df.sortWithinPartitions(key_col).mapInArrow(
                find_failed_keys, f"{key_col} STRING, detail STRING"
            )
            return materialize(
                failed_df.groupBy(key_col).agg(F.expr("min(detail) AS detail"))
            )
        finally:
            work_dir.discard()

    def latest_change(self) -> int:
        """Return the latest change log version. After the first call, each write logs its partitions before starting."""
        if not self._folder.exists(_LATEST_CHANGE_FILE):
            self._folder.write(_LATEST_CHANGE_FILE, b"0")
        return int(self._folder.read(_LATEST_CHANGE_FILE))

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions modified since ``latest_change`` returned ``version``."""
        newer_versions = range(version + 1, self.latest_change() + 1)
        return {
            partition
            for v in newer_versions
            for partition in json.loads(self._folder.read(f"_changes/{v}"))
        }

    def _announce(self, partitions: Callable[[], list[str]]) -> None:
        if self._folder.exists(_LATEST_CHANGE_FILE):
            version = self.latest_change() + 1
            self._folder.write(f"_changes/{version}", json.dumps(partitions()).encode())
            self._folder.write(_LATEST_CHANGE_FILE, str(version).encode())

    def _open_journals(self) -> list[Folder]:
        journals = map(self._rewrites.child, self._rewrites.subfolders())
        return [
            journal
            for journal in journals
            if journal.exists(_COMMIT_MARKER) and not journal.exists("recovered")
        ]

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        if partitions is None:
            folders, paths = self._folder.subfolders(), [self.uri]
        else:
            folders = [
                folder
                for folder in map(_partition_path, partitions)
                if self._folder.exists(folder)
            ]
            # Spark treats paths as globs, and "}" is the only glob character it leaves unencoded in directory names.
            paths = [f"{self.uri}/{folder}".replace("}", r"\}") for folder in folders]
        schema = self._schema()
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        has_aliases = any(
            folder.startswith(f"region={_ALIAS_PREFIX}") for folder in folders
        )
        reader = self.spark.read.schema(
            schema.add(_EXACT_REGION_COLUMN, "string") if has_aliases else schema
        )
        # Cap listing parallelism, or Spark would launch one task per directory.
        with settings(
            self.spark, {_LISTING_PARALLELISM_CONF: str(task_count(self.spark))}
        ):
            df = reader.option("basePath", self.uri).parquet(*paths)
        if has_aliases:
            return df.withColumn(
                "region", F.coalesce(_EXACT_REGION_COLUMN, "region")
            ).drop(_EXACT_REGION_COLUMN)
        return df

    def _copy_files(
        self, existing_df: DataFrame, removed: DataFrame, target: Folder
    ) -> None:
        table_dir = self._folder

        def copy_file(file: dict) -> None:
            key = "/".join(
                unquote(file["_file"]).split("/")[-len(PARTITION_COLUMNS) - 1 :]
            )
            # Use a deterministic name so that a retried task writes to the same file.
            file_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{target.uri}/{key}")
            with table_dir.open(key) as source, target.create(
                f"{key.rpartition('/')[0]}/part-{file_id}.parquet"
            ) as sink:
                copy_without_rows(source, sink, file["lost"] or [])

        removed_indices = removed.groupBy("_file").agg(
            F.collect_list("_index").alias("lost")
        )
        files = (
            existing_df.selectExpr(*ROW_LOCATION_EXPRS)
            .filter("_index = 0")
            .select("_file")
        )
        for_each_row(
            repartition_files(files.join(removed_indices, "_file", "left")), copy_file
        )

    def _commit(
        self,
        journal: WorkFolder,
        partitions: Collection[str],
        df: DataFrame,
        added: DataFrame | None,
        load_id: str | None,
    ) -> None:
        self._record_columns(df.drop(FILE_NO).schema)
        self._announce(
            lambda: [
                *partitions,
                *([] if added is None else collect_partition_ids(added)),
            ]
        )
        if partitions:
            save(self._checked(df), journal.path("rows"))
        if added is not None:
            self._record_columns(added.drop(FILE_NO).schema)
            self._write(self._checked(added), "append", journal.path("added"))
        Folder(journal.uri).write(
            _COMMIT_MARKER,
            json.dumps({"partitions": list(partitions), "load_id": load_id}).encode(),
        )
        self._apply(Folder(journal.uri))
        journal.discard("seal")
        journal.discard()

    def _apply(self, journal: Folder) -> None:
        commit = json.loads(journal.read(_COMMIT_MARKER))
        table_dir = self._folder
        added_dir = journal.child("added")
        if commit["partitions"] and not journal.exists("swapped"):
            df = self.spark.read.parquet(journal.child("rows").uri)
            if nonempty_ids := collect_partition_ids(df):
                self._write(df, "overwrite")
            # Dynamic partition overwrite skips partitions with no remaining rows, so clear those explicitly.
            paths_to_clear = [
                f"{self.uri}/{_partition_path(name)}"
                for name in set(commit["partitions"]) - set(nonempty_ids)
            ]
            empty_df = df.drop(FILE_NO, *PARTITION_COLUMNS).limit(0)
            with ThreadPoolExecutor() as pool:
                list(
                    pool.map(
                        lambda path: parquet_writer(empty_df, "overwrite").save(path),
                        paths_to_clear,
                    )
                )
            journal.write("swapped", b"")
        if added_dir.subfolders():
            files = list_objects(self.spark, added_dir).filter(
                "startswith(object_key, 'region=')"
            )
            for_each_row(
                files,
                lambda file: table_dir.publish(
                    file["object_key"], added_dir, file["object_key"]
                ),
            )
        if commit["load_id"]:
            table_dir.write(f"_loads/{commit['load_id']}", b"")

    def _checked(self, df: DataFrame) -> DataFrame:
        check = self._check

        def validate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                check(batch)
                yield batch

        return df.mapInArrow(validate_batches, df.schema) if check else df

    def _write(self, df: DataFrame, mode: str, location: str | None = None) -> None:
        write_settings = {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
                self._bytes_per_writer
            ),
            # Small loads are dominated by file creation rather than data volume, so they should still use every core.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        }
        region_exprs = {
            _EXACT_REGION_COLUMN: f"IF({_NEEDS_ALIAS_CONDITION}, region, NULL)",
            "region": _PARTITION_REGION_EXPR,
        }
        df = df.withColumns({name: F.expr(expr) for name, expr in region_exprs.items()})
        with settings(df.sparkSession, write_settings):
            if FILE_NO in df.columns:
                # Each writer task sorts all its rows by partition, so aim for about one full file per task.
                num_writers = max(
                    task_count(self.spark),
                    math.ceil(df.count() / self.max_rows_per_file),
                )
                repartitioned_df = df.repartition(
                    num_writers, *PARTITION_COLUMNS, FILE_NO
                ).drop(FILE_NO)
            else:
                repartitioned_df = df.hint("rebalance", *PARTITION_COLUMNS)
            writer = (
                parquet_writer(repartitioned_df, mode)
                .partitionBy(*PARTITION_COLUMNS)
                .option("partitionOverwriteMode", "dynamic")
            )
            writer.save(location or self.uri, maxRecordsPerFile=self.max_rows_per_file)

    def _schema(self) -> StructType:
        """Return the stored schema or, for an externally written table, the file schema plus typed partition columns.

        Partition types are explicit because type inference would read the region ``007`` as the number 7.
        """
        if self._folder.exists("_schema.json"):
            return StructType.fromJson(json.loads(self._folder.read("_schema.json")))
        df = self.spark.read.option("recursiveFileLookup", "true").parquet(self.uri)
        return StructType(
            df.schema.fields + StructType.fromDDL(_PARTITION_SCHEMA).fields
        )

    def _record_columns(self, incoming_schema: StructType) -> None:
        """Merge ``incoming_schema`` into the stored schema, allowing new columns but rejecting type changes."""
        schema = self._schema() if self.exists() else StructType()
        for field in incoming_schema:
            if field.name not in schema.names:
                schema.add(field.name, field.dataType)
            elif (
                schema[field.name].dataType.simpleString()
                != field.dataType.simpleString()
            ):
                raise ValueError(
                    f"{self.uri} holds {schema[field.name].simpleString()}, not {field.simpleString()}"
                )
        self._folder.write("_schema.json", schema.json().encode())
