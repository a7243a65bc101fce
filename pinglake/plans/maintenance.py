"""Curated table maintenance: compact small files and deduplicate feeds that were loaded more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.operators.ordered import PRECEDING_ROWS_FRAME, over
from pinglake.operators.skew import lookup_join
from pinglake.sources.curated import (
    FILE_NO,
    PARTITION_COLUMNS,
    ROW_LOCATION_EXPRS,
    CuratedTable,
    collect_partition_ids,
)
from pinglake.workspace import materialize


def list_data_files(table: CuratedTable) -> DataFrame:
    """Return each data ``file`` with its partition and row count (``rows``), without reading any data columns."""
    files = table.read().groupBy(
        *PARTITION_COLUMNS, F.expr("_metadata.file_path AS file")
    )
    return files.agg(F.expr("count(*) AS rows"))


def compact(table: CuratedTable) -> DataFrame:
    """Compact partitions that have more files than needed. Returns the ``list_data_files`` result before compaction.

    A row's position in its partition is its file's offset plus its index in that file. This fills the new files to
    capacity, one task per file, without sorting a partition's rows. A partition's first new file replaces the old
    files, and the remaining files are written only once.
    """
    table.recover()
    files = materialize(list_data_files(table))
    max_rows = table.max_rows_per_file
    partition_stats = files.groupBy(*PARTITION_COLUMNS).agg(
        F.expr(f"count(*) > ceil(sum(rows) / {max_rows}) AS crowded")
    )
    if fragmented_partitions := collect_partition_ids(
        partition_stats.filter("crowded")
    ):
        offset_expr = f"nvl(sum(rows) {over(PARTITION_COLUMNS, ['file'], PRECEDING_ROWS_FRAME)}, 0)"
        df = table.read(fragmented_partitions)
        offsets = F.broadcast(
            files.selectExpr("file AS _file", f"{offset_expr} AS _offset")
        )
        with_offsets = df.selectExpr("*", *ROW_LOCATION_EXPRS).join(offsets, "_file")
        with_file_no = with_offsets.selectExpr(
            *df.columns, f"(_offset + _index) DIV {max_rows} AS {FILE_NO}"
        )
        table.replace(
            fragmented_partitions,
            with_file_no.filter(f"{FILE_NO} = 0"),
            added=with_file_no.filter(f"{FILE_NO} > 0"),
        )
    return files


def repair_duplicate_loads(
    table: CuratedTable, feed_column: str = "feed_key"
) -> DataFrame:
    """Deduplicate the feeds in which every row occurs at least twice.

    Duplicates in other feeds are preserved. Returns one row per feed with ``rows_before`` and ``repaired``. Candidate
    feeds are identified by row hash, so only their rows, not the whole table, are shuffled and compared in full.
    """
    table.recover()
    df = table.read()
    feed_stats = materialize(
        df.groupBy(feed_column, F.xxhash64(*df.columns))
        .count()
        .groupBy(feed_column)
        .agg(F.expr("sum(count) AS rows_before"), F.expr("min(count) > 1 AS suspect"))
    )
    candidate_rows = lookup_join(
        df,
        materialize(feed_stats.filter("suspect").select(feed_column)),
        [feed_column],
        "left_semi",
    )
    distinct_rows = materialize(
        candidate_rows.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    )
    duplicated_feeds = materialize(
        distinct_rows.groupBy(feed_column)
        .agg(F.expr("min(_copies) > 1 AS repaired"))
        .filter("repaired")
    )

    deduplicated_rows = lookup_join(
        distinct_rows.drop("_copies"), duplicated_feeds, [feed_column], "left_semi"
    )
    if partitions := collect_partition_ids(deduplicated_rows):
        unaffected_rows = lookup_join(
            table.read(partitions), duplicated_feeds, [feed_column], "left_anti"
        )
        table.replace(partitions, unaffected_rows.unionByName(deduplicated_rows))
    return (
        feed_stats.drop("suspect")
        .join(duplicated_feeds, feed_column, "left")
        .fillna({"repaired": False})
    )
