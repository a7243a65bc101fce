"""Tests for stored table layout, which partitions each job reads or rewrites, and crash recovery."""

import shutil
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.operators.access_audit import select_audit_trail_calls
from pinglake.plans import layout, trail
from pinglake.plans.corrections import IncrementalHeatmap, upsert
from pinglake.plans.curate import curate, curated_rows
from pinglake.plans.erasure import erase_devices
from pinglake.plans.evolution import EvolvingTable
from pinglake.plans.maintenance import compact, repair_duplicate_loads
from pinglake.plans.quality import split_by_quality
from pinglake.session import settings, task_count
from pinglake.sources.curated import PARTITION_COLUMNS, CuratedTable
from pinglake.sources.partition_index import PartitionIndex
from pinglake.sources.stored import KeyedTable
from pinglake.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def pings(
    spark,
    count: int,
    region: str = "'007'",
    hour: str = "0",
    received: int = 0,
    feed: str = "'f'",
) -> DataFrame:
    return spark.range(count).selectExpr(
        "id AS ping_id",
        f"timestamp_seconds(3600 * ({hour})) AS event_ts",
        "1.23456D AS lat",
        "2D AS lon",
        "'JX' AS intersection_id",
        f"{region} AS region",
        f"timestamp_seconds({received}) AS received_at",
        f"{feed} AS feed_key",
    )


def count_rows_per_file(directory: Path) -> dict[str, int]:
    """Return the row count of each non-hidden Parquet file, keyed by relative path."""
    names = (str(path.relative_to(directory)) for path in directory.rglob("*.parquet"))
    return {
        name: pq.read_metadata(directory / name).num_rows
        for name in names
        if name[0] not in "_."
    }


def count_files_per_hour(directory: Path) -> Counter:
    return Counter(
        int(Path(name).parent.name.partition("=")[2])
        for name, row_count in count_rows_per_file(directory).items()
        if row_count
    )


def test_append_uses_multiple_writers_only_for_large_partitions(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path), bytes_per_writer=50_000)
    table.append(curated_rows(pings(spark, 100_000, hour="IF(id < 10, 1, 0)")))
    writer_ids = {
        Path(name).name.split("-")[1]
        for name in count_rows_per_file(tmp_path)
        if "event_hour=0" in name
    }
    assert len(writer_ids) >= 4
    assert count_files_per_hour(tmp_path)[1] == 1


def test_append_allows_new_columns_and_rejects_type_changes(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path))
    df = curated_rows(pings(spark, 1))
    df.write.partitionBy("region", "event_date", "event_hour").parquet(
        str(tmp_path), mode="append"
    )
    table.append(df.selectExpr("*", "5 AS extra"))
    assert_same_rows(
        table.read().select("region", "extra"), [("007", None), ("007", 5)]
    )
    with pytest.raises(ValueError, match="extra:int"):
        table.append(df.selectExpr("*", "'five' AS extra"))


def test_curate_preserves_unknown_fields_without_leaking_exact_coordinates(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(
        '{"lat":41.123456,"lat":"41.123456","unit":{"id":7}}\n{"lat":41.123456,"lon'
    )
    curate(spark, str(tmp_path / "in"), f"{tmp_path}/curated/", precision=2)
    stored_df = CuratedTable(spark, str(tmp_path / "curated")).read()
    assert_same_rows(
        stored_df.select("lat", "extra_fields"),
        [(41.12, '{"unit":{"id":7}}'), (None, None)],
    )
    assert "123456" not in str(collect_rows(stored_df))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "curated_heatmap")), [(None, 2, 20.56, None)]
    )


def test_compaction_minimizes_file_count_and_skips_compacted_partitions(
    spark, tmp_path
):
    table = CuratedTable(spark, str(tmp_path), max_rows_per_file=10)
    for count in (13, 13, 14):
        table.append(
            curated_rows(pings(spark, 2 * count + 1, hour=f"IF(id < {count}, 0, 1)"))
        )
    table.append(curated_rows(pings(spark, 15, hour="2")))
    rows = collect_rows(table.read())
    files_before = count_rows_per_file(tmp_path)

    compact(table)
    files_after = count_rows_per_file(tmp_path)
    assert_same_rows(table.read(), rows)
    assert (
        count_files_per_hour(tmp_path) == {0: 4, 1: 5, 2: 2}
        and max(files_after.values()) == 10
    )
    assert files_before.keys() & files_after.keys() == {
        name for name in files_before if "event_hour=2" in name
    }
    compact(table)
    assert count_rows_per_file(tmp_path) == files_after


def test_compaction_scales_writers_with_file_count(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path), max_rows_per_file=10)
    file_count = 6 * task_count(spark)
    for count in (10 * file_count - 1, 1):
        table.append(curated_rows(pings(spark, count)))
    compact(table)
    files = count_rows_per_file(tmp_path)
    assert list(files.values()) == [10] * file_count
    assert len({Path(name).name.split("-")[1] for name in files}) > 2 * task_count(
        spark
    )


def test_crash_during_partition_swap_loses_no_data(spark, tmp_path, monkeypatch):
    table = CuratedTable(spark, str(tmp_path))
    for _ in range(2):
        table.append(curated_rows(pings(spark, 10, hour="id % 2")))
    rows = collect_rows(table.read())

    def crash_between_delete_and_rename(*_) -> None:
        shutil.rmtree(tmp_path / "region=007/event_date=1970-01-01/event_hour=0")
        raise SimulatedCrash

    monkeypatch.setattr(table, "_apply", crash_between_delete_and_rename)
    with pytest.raises(SimulatedCrash):
        compact(table)

    reopened_table = CuratedTable(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="recover"):
        reopened_table.read()
    compact(reopened_table)
    assert_same_rows(reopened_table.read(), rows)
    assert count_files_per_hour(tmp_path) == {0: 1, 1: 1}
    reopened_table.append(curated_rows(pings(spark, 1)))
    reopened_table.recover()
    assert reopened_table.read().count() == len(rows) + 1


def test_replayed_rewrite_preserves_published_files(spark, tmp_path, monkeypatch):
    table = CuratedTable(spark, str(tmp_path), max_rows_per_file=10)
    for _ in range(2):
        table.append(curated_rows(pings(spark, 13)))
    original_apply = table._apply

    def apply_then_crash(journal) -> None:
        original_apply(journal)
        raise SimulatedCrash

    monkeypatch.setattr(table, "_apply", apply_then_crash)
    with pytest.raises(SimulatedCrash):
        compact(table)
    CuratedTable(spark, str(tmp_path)).recover()
    assert sorted(count_rows_per_file(tmp_path).values()) == [6, 10, 10]


@pytest.mark.parametrize(
    "region", ["'007'", "string(NULL)", "'a b/c:d=e%f#{g}[h]*?é'", "repeat('long', 99)"]
)
def test_correction_empties_old_partition_and_preserves_other_files(
    spark, tmp_path, region
):
    table = CuratedTable(spark, str(tmp_path))
    upsert(table, pings(spark, 3, region, hour="id"))
    unaffected_files = {
        name for name in count_rows_per_file(tmp_path) if "event_hour=0" not in name
    }
    correction_df = pings(spark, 1, region, hour="1", received=1)
    upsert(table, correction_df)
    assert_same_rows(
        table.read().select("ping_id", "event_hour"), [(0, 1), (1, 1), (2, 2)]
    )

    files = count_rows_per_file(tmp_path)
    assert unaffected_files <= files.keys()
    upsert(table, correction_df.union(pings(spark, 1, region, hour="5", received=-1)))
    assert count_rows_per_file(tmp_path) == files


@pytest.mark.parametrize("last_write", ["overwrite", "append"])
def test_interrupted_upsert_is_applied_exactly_once_on_retry(
    spark, tmp_path, monkeypatch, last_write
):
    table = CuratedTable(spark, str(tmp_path))
    upsert(table, pings(spark, 2))
    batch_df = pings(spark, 3, hour="1", received=1).withColumn(
        "ping_id", F.expr("IF(ping_id = 0, 0L, NULL)")
    )
    original_write = table._write

    def write_then_crash(df: DataFrame, mode: str, *args: str) -> None:
        original_write(df, mode, *args)
        if mode == last_write:
            raise SimulatedCrash

    monkeypatch.setattr(table, "_write", write_then_crash)
    with pytest.raises(SimulatedCrash):
        upsert(table, batch_df)
    upsert(CuratedTable(spark, str(tmp_path)), batch_df)
    assert_same_rows(
        table.read().select("ping_id", "event_hour"),
        [(0, 1), (1, 0), (None, 1), (None, 1)],
    )


def test_append_once_completes_partial_commit_and_preserves_duplicate_rows(
    spark, tmp_path
):
    table = CuratedTable(spark, str(tmp_path), max_rows_per_file=2)
    df = curated_rows(pings(spark, 12, hour="id % 2")).drop("ping_id")
    table.append_once(df, "load")
    (tmp_path / min(count_rows_per_file(tmp_path))).unlink()
    for _ in range(2):
        table.append_once(df, "load")
        assert_same_rows(table.read().select(*df.columns), df)


def test_orphaned_task_output_is_not_committed(spark, tmp_path):
    df = curated_rows(pings(spark, 3))
    orphaned_task_dir = tmp_path / "_temporary/0/task_202603020000_0001_m_000000"
    df.write.partitionBy("region", "event_date", "event_hour").parquet(
        str(orphaned_task_dir)
    )
    table = CuratedTable(spark, str(tmp_path))
    table.append(df)
    assert table.read().count() == 3


def test_repair_rewrites_only_partitions_with_duplicate_loads(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path))
    df = curated_rows(
        pings(spark, 8, hour="id DIV 4", feed="IF(id < 2, 'doubled', 'sound')")
    )
    table.append(df.union(df.filter("ping_id IN (0, 1, 2, 7)")))
    unaffected_files = {
        name for name in count_rows_per_file(tmp_path) if "event_hour=1" in name
    }

    assert_same_rows(
        repair_duplicate_loads(table), [("doubled", 4, True), ("sound", 8, False)]
    )
    files = count_rows_per_file(tmp_path)
    assert unaffected_files <= files.keys()
    assert_same_rows(
        repair_duplicate_loads(table), [("doubled", 2, False), ("sound", 8, False)]
    )
    assert count_rows_per_file(tmp_path) == files


def corrupt_other_partitions(directory: Path, but: str) -> None:
    """Corrupt every partition except ``but`` so that any job that reads or lists one fails."""
    for name in count_rows_per_file(directory):
        if but not in name:
            (directory / name).write_bytes(b"opening this would fail the query")
            (directory / name).with_name("surplus=1").mkdir()
            (directory / name).with_name("surplus=1").joinpath("part").write_bytes(
                b"so would listing this"
            )


def test_lookup_reflects_appends_and_prunes_unrelated_partitions(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path))
    table.append(
        curated_rows(
            pings(spark, 4, hour="id").withColumn(
                "intersection_id", F.expr("string(ping_id)")
            )
        )
    )
    layout.intersection_index(table).refresh()
    corrupt_other_partitions(tmp_path, but="event_hour=2")
    assert [
        row.ping_id for row in layout.lookup_pings(table, ["2", "absent"]).collect()
    ] == [2]
    table.append(
        curated_rows(
            pings(spark, 1, hour="9").withColumn("intersection_id", F.lit("2"))
        )
    )
    assert_same_rows(
        layout.lookup_pings(table, ["2"]).select("ping_id", "event_hour"),
        [(2, 2), (0, 9)],
    )


def test_index_recovers_from_interrupted_refresh(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path))
    upsert(table, pings(spark, 2, hour="id"))
    layout.intersection_index(table).refresh()
    (tmp_path / "_indexes/intersection_id/_seen").unlink()
    upsert(table, pings(spark, 1, hour="1", received=1))
    assert_same_rows(
        layout.intersection_index(table).read().select("event_hour", "ping_count"),
        [(1, 2)],
    )


def test_index_tracks_upserts_across_index_compactions_without_rescanning_table(
    spark, tmp_path
):
    table = CuratedTable(spark, str(tmp_path))
    upsert(table, pings(spark, 3, hour="id"))
    index = PartitionIndex(table, "intersection_id", fold_every=3)
    index.refresh()
    upsert(table, pings(spark, 1, hour="1", received=1))
    late_df = curated_rows(pings(spark, 4, hour="1").filter("ping_id = 3"))
    with index.following(late_df, late_df.limit(0)):
        table.append(late_df)
    for name in count_rows_per_file(tmp_path):
        (tmp_path / name).write_bytes(b"opening this would fail the query")
    assert_same_rows(index.read().select("event_hour", "ping_count"), [(1, 3), (2, 1)])


@pytest.mark.parametrize("step", ["_store", "_mark_seen"])
def test_index_recovers_from_crash_between_table_write_and_index_update(
    spark, tmp_path, monkeypatch, step
):
    table = CuratedTable(spark, str(tmp_path))
    table.append(curated_rows(pings(spark, 2, hour="id")))
    layout.intersection_index(table).refresh()
    original_method = getattr(PartitionIndex, step)

    def crash_on_intersection_index(index: PartitionIndex, *args, **kwargs) -> None:
        if index.column == "intersection_id":
            raise SimulatedCrash
        original_method(index, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionIndex, step, crash_on_intersection_index)
        upsert(table, pings(spark, 1, hour="1", received=1))
    assert_same_rows(
        layout.intersection_index(table).read().select("event_hour", "ping_count"),
        [(1, 2)],
    )


def test_small_upsert_prunes_unrelated_partitions(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path))
    upsert(table, pings(spark, 8, hour="id DIV 2"))
    corrupt_other_partitions(tmp_path, but="event_hour=0")
    upsert(table, pings(spark, 1, hour="7", received=1))
    affected_df = table.read(["1970-01-01/0/007", "1970-01-01/7/007"])
    assert_same_rows(affected_df.select("ping_id", "event_hour"), [(0, 7), (1, 0)])


def test_initial_load_publishes_staged_files_without_rewriting(
    spark, tmp_path, monkeypatch
):
    table = CuratedTable(spark, str(tmp_path))
    staged_inodes = set()
    original_apply = table._apply

    def record_inodes_then_apply(journal) -> None:
        staged_inodes.update(
            path.stat().st_ino for path in (tmp_path / "_rewrites").rglob("*.parquet")
        )
        original_apply(journal)

    monkeypatch.setattr(table, "_apply", record_inodes_then_apply)
    upsert(table, pings(spark, 4, hour="id"))
    assert len(staged_inodes) == 4 and staged_inodes == {
        (tmp_path / name).stat().st_ino for name in count_rows_per_file(tmp_path)
    }


@pytest.mark.parametrize("region", ["'a b+/c:d=e%20f#{g}[h]*?é'", "repeat('long', 99)"])
def test_correction_does_not_shuffle_unchanged_rows_of_large_file(
    spark, tmp_path, monkeypatch, region
):
    table = CuratedTable(spark, str(tmp_path), max_rows_per_file=30_000)
    shuffled_row_counts = []
    initial_df = pings(spark, 60_000, region)
    correction_df = pings(spark, 2, region, hour="id", received=1)
    upsert(table, initial_df)
    original_write = table._write

    def count_then_write(df: DataFrame, *args: str) -> None:
        shuffled_row_counts.append(df.count())
        original_write(df, *args)

    monkeypatch.setattr(table, "_write", count_then_write)
    upsert(table, correction_df)
    assert sum(shuffled_row_counts) == 2
    expected_df = curated_rows(initial_df.filter("ping_id > 1").union(correction_df))
    stored_df = table.read().select(*expected_df.columns)
    assert stored_df.count() == 60_000 and expected_df.exceptAll(stored_df).isEmpty()


def test_upsert_of_externally_written_files_recovers_from_crash_before_publish(
    spark, tmp_path, monkeypatch
):
    initial_df = pings(spark, 3)
    correction_df = pings(spark, 1, hour="1", received=1)
    curated_rows(initial_df).coalesce(1).write.partitionBy(*PARTITION_COLUMNS).parquet(
        str(tmp_path), mode="append"
    )
    table = CuratedTable(spark, str(tmp_path), bytes_per_writer=1000)

    def crash(*_) -> None:
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("pinglake.sources.curated.list_objects", crash)
        upsert(table, correction_df)
    upsert(table, correction_df)
    expected_df = curated_rows(initial_df.filter("ping_id > 0").union(correction_df))
    assert_same_rows(table.read().select(*expected_df.columns), expected_df)


def test_upsert_matches_pings_appended_by_another_job(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path))
    upsert(table, pings(spark, 1))
    table.append(curated_rows(pings(spark, 2, hour="1")))
    upsert(table, pings(spark, 2, hour="2", received=1))
    assert_same_rows(table.read().select("ping_id", "event_hour"), [(0, 2), (1, 2)])


def test_keeps_distinct_null_id_pings_and_deduplicates_replayed_batch(spark, tmp_path):
    table = CuratedTable(spark, str(tmp_path / "pings"))
    heatmap = IncrementalHeatmap(spark, str(tmp_path / "map"))
    for device_id in (1, 2, 1):
        batch_df = pings(spark, 1).withColumns(
            {"ping_id": F.lit(None).cast("long"), "device_id": F.lit(device_id)}
        )
        upsert(table, batch_df)
        heatmap.merge(batch_df)
    assert_same_rows(table.read().select("device_id"), [(1,), (2,)])
    assert heatmap.read().first().ping_count == 2


def test_erasure_removes_all_copies_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = CuratedTable(spark, str(tmp_path / "pings"))
    table.append(
        curated_rows(
            pings(spark, 6, hour="id DIV 2").withColumn(
                "device_id", F.expr("nullif(ping_id, 3)")
            )
        )
    )
    unaffected_files = {
        name for name in count_rows_per_file(tmp_path) if "event_hour=2" in name
    }
    assert_same_rows(erase_devices(table, [0, 1, 2, 99]), [("JX", 3)])
    arrow_tables = (
        pq.ParquetFile(path).read() for path in tmp_path.glob("pings/**/*.parquet")
    )
    remaining_ids = [
        ping_id
        for arrow_table in arrow_tables
        for ping_id in arrow_table["ping_id"].to_pylist()
    ]
    files = count_rows_per_file(tmp_path)
    assert sorted(remaining_ids) == [3, 4, 5] and unaffected_files <= files.keys()
    assert (
        erase_devices(table, [0, 1, 2, 99]).isEmpty()
        and count_rows_per_file(tmp_path) == files
    )


def test_schema_evolution_infers_columns_and_widens_types(spark, tmp_path):
    table = EvolvingTable(CuratedTable(spark, str(tmp_path / "pings")))

    def ingest_lines(*lines: str) -> dict[str, int]:
        table.curate(
            spark.createDataFrame(
                [("file", line) for line in lines], "file_key STRING, line_text STRING"
            )
        )
        return count_rows_per_file(tmp_path / "pings")

    files_before = ingest_lines(
        '{"ping_id":1,"n":1,"unit":{"model":"m"},"flags":[],"on":true,"odd. name":null,"bare":{}}',
        "junk",
    )
    assert dict(table.read().dtypes).items() >= {
        ("n", "bigint"),
        ("unit", "struct<model:string>"),
        ("on", "boolean"),
    }
    evolved_line = '{"ping_id":2,"n":1.5,"unit":{"id":7},"flags":[1],"on":[0],"mix":1,"odd. name":"x","N":3,"bare":{"a":1}}'
    assert (
        files_before.items()
        < ingest_lines(
            evolved_line, '{"ping_id":3,"mix":"one","event_hour":"noon"}'
        ).items()
    )
    fields = (
        "n",
        "unit.*",
        "flags",
        "on",
        "mix",
        "`odd. name`",
        "N_1",
        "event_hour_1",
        "bare.a",
    )
    assert_same_rows(
        table.read().select("ping_id", *fields),
        [
            (1, 1.0, "m", None, [], "true", *[None] * 5),
            (2, 1.5, None, 7, [1], "[0]", "1", "x", 3, None, 1),
            (3, *[None] * 5, "one", None, None, "noon", None),
            (None,) * 11,
        ],
    )


def test_clustering_writes_sorted_z_ranges_and_splits_skewed_cell(spark, tmp_path):
    points_df = spark.range(9000).selectExpr(
        "id",
        "IF(id % 2 = 0, 1D, id % 97 / 10) AS lat",
        "IF(id % 2 = 0, 179.5D, id % 360 - 179.5D) AS lon",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clustered_df = layout.write_clustered(
            points_df, str(tmp_path / "table"), max_rows_per_file=1000
        )
    z_values_by_file = {
        name: pq.read_table(tmp_path / name)["z_value"].to_pylist()
        for name in count_rows_per_file(tmp_path)
    }
    assert all(
        values == sorted(values) and len(values) <= 1000
        for values in z_values_by_file.values()
    )
    assert all(
        a[1] <= b[0]
        for a, b in pairwise(
            sorted((values[0], values[-1]) for values in z_values_by_file.values())
        )
    )
    skewed_z_value = clustered_df.filter("id = 0").first().z_value
    assert (
        len(
            {
                name.split("-")[1]
                for name, values in z_values_by_file.items()
                if skewed_z_value in values
            }
        )
        >= 3
    )

    filtered_df = layout.filter_by_bounding_boxes(
        clustered_df,
        {"date line": layout.BoundingBox(south=0, north=5, west=179, east=-179)},
    )
    assert (
        filtered_df.count() == points_df.filter("lat <= 5 AND abs(lon) >= 179").count()
    )


def test_each_ping_is_either_clean_or_rejected(spark, awkward_tables, tmp_path):
    source_df, intersections_df = (
        read_table(spark, awkward_tables, name) for name in ("pings", "intersections")
    )
    split_by_quality(source_df, intersections_df, f"{tmp_path}/checked")
    clean_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/checked/quality={name}")
        for name in ("clean", "rejects")
    )
    assert (
        clean_df.filter("faults IS NOT NULL").isEmpty()
        and rejected_df.filter("faults IS NULL").isEmpty()
    )
    assert_same_rows(clean_df.union(rejected_df).drop("faults"), source_df)


def test_write_clustered_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        layout.write_clustered(pings(spark, 1), str(tmp_path))
    assert (tmp_path / "precious").exists()


def test_keyed_table_compacts_deltas_and_ignores_uncommitted_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], fold_every=2)
    for version in range(6):
        table.merge(
            spark.createDataFrame(
                [(None, version), (version, version)], "key INT, value INT"
            )
        )
    assert_same_rows(table.read(), [(None, 5), *zip(range(6), range(6))])
    assert {Path(file).parts[-3] for file in table.read().inputFiles()} == {
        "0000000003",
        "0000000005",
    }
    assert sum(count_rows_per_file(tmp_path / "0000000005").values()) == 3

    (tmp_path / "0000000005/0/_SUCCESS").unlink()
    reopened_table = KeyedTable(spark, str(tmp_path), ["key"], fold_every=2)
    assert reopened_table.next_version() == 5
    assert_same_rows(reopened_table.read(), [(None, 4), *zip(range(5), range(5))])


@pytest.mark.parametrize("key", ["id", "concat('é', lpad(id, 4, '0'))"])
def test_clustered_table_prunes_files_by_key(spark, tmp_path, key):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], clustered=True, prune_above_bytes=0
    )
    df = spark.range(4000).selectExpr(f"{key} AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.merge(df.filter("id < 3000"))
        table.merge(df.filter("id BETWEEN 2000 AND 3900"))
    ids_by_file = {
        name: pq.read_table(tmp_path / name)["id"].to_pylist()
        for name in count_rows_per_file(tmp_path)
    }
    unrelated_files = [
        name for name in ids_by_file if {5, 2500}.isdisjoint(ids_by_file[name])
    ]
    for name in unrelated_files:
        (tmp_path / name).write_bytes(b"opening this would fail the query")
    assert len(ids_by_file) - 3 == len(unrelated_files) > 0
    assert_same_rows(
        table.read(among=df.filter("id IN (5, 2500, 3999)").select("key")),
        df.filter("id IN (5, 2500)"),
    )


def test_partially_committed_heatmap_merge_can_be_retried(spark, tmp_path):
    heatmap = IncrementalHeatmap(spark, str(tmp_path))
    correction_df = pings(spark, 1, received=1).withColumn(
        "intersection_id", F.lit("other")
    )
    heatmap.merge(pings(spark, 2))
    heatmap.merge(correction_df)
    (tmp_path / "heatmap/0000000001/0/_SUCCESS").unlink()
    assert_same_rows(heatmap.read(), [("JX", 2, 1.235, 2.0)])
    IncrementalHeatmap(spark, str(tmp_path)).merge(correction_df)
    assert_same_rows(heatmap.read(), [("JX", 1, 1.235, 2.0), ("other", 1, 1.235, 2.0)])


def test_heatmap_merge_uses_broadcast_join_for_small_subset_of_large_table(
    spark, tmp_path, monkeypatch, capsys
):
    correction_df = pings(spark, 1, received=1).withColumn(
        "intersection_id", F.lit("other")
    )
    pings(spark, 50_000).union(correction_df).write.parquet(str(tmp_path / "source"))
    source_df = spark.read.parquet(str(tmp_path / "source"))
    heatmap = IncrementalHeatmap(spark, str(tmp_path / "map"))
    heatmap.merge(source_df.filter("intersection_id = 'JX'"))
    original_merge = heatmap._counted.merge

    def explain_then_merge(changes_df: DataFrame, version: int) -> DataFrame:
        changes_df.explain()
        return original_merge(changes_df, version)

    monkeypatch.setattr(heatmap._counted, "merge", explain_then_merge)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        heatmap.merge(source_df.filter("intersection_id = 'other'"))
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert_same_rows(
        heatmap.read(), [("JX", 49_999, 1.235, 2.0), ("other", 1, 1.235, 2.0)]
    )


def test_audit_trail_is_append_only(spark, awkward_tables, tmp_path):
    access_log_df = read_table(spark, awkward_tables, "access_log")
    trail.append_to_trail(access_log_df.filter("succeeded"), str(tmp_path))
    files_before = count_rows_per_file(tmp_path)
    trail.append_to_trail(access_log_df, str(tmp_path))
    files_after = count_rows_per_file(tmp_path)
    trail.append_to_trail(access_log_df, str(tmp_path))
    assert (
        files_before.items()
        < files_after.items()
        == count_rows_per_file(tmp_path).items()
    )


def test_verify_seals_detects_altered_missing_and_added_calls(
    spark, awkward_tables, tmp_path
):
    calls_df = select_audit_trail_calls(read_table(spark, awkward_tables, "access_log"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        stored_seals_df = trail.write_seals(calls_df, str(tmp_path / "seals"))
    hour = "unix_seconds(ts) DIV 3600 % 24"
    tampered_df = calls_df.withColumns(
        {
            "succeeded": F.expr(f"succeeded OR {hour} = 1"),
            "ts": F.expr(f"IF({hour} = 2, ts + INTERVAL 9 HOURS, ts)"),
        }
    )
    statuses = [
        row[-1]
        for row in sorted(
            collect_rows(trail.verify_seals(tampered_df, stored_seals_df))
        )
    ]
    assert statuses == ["intact", "intact", "altered", "missing", "intact", "unsealed"]
    assert stored_seals_df.join(trail.seals(tampered_df), "chain_digest").count() == 2


def test_deleting_hour_from_trail_and_seals_breaks_hash_chain(
    spark, awkward_tables, tmp_path
):
    sealed_trail = trail.SealedTrail(
        spark, str(tmp_path / "calls"), str(tmp_path / "seals")
    )
    sealed_trail.extend(read_table(spark, awkward_tables, "access_log"))
    files_before = count_rows_per_file(tmp_path)
    sealed_trail.add(read_table(spark, awkward_tables, "recent_calls"))
    sealed_trail.extend(read_table(spark, awkward_tables, "recent_calls"))
    assert files_before.items() < count_rows_per_file(tmp_path).items()
    assert {row.status for row in sealed_trail.verify().collect()} == {"intact"}

    calls_df = sealed_trail.calls.read().filter(
        "delivery_no > 0 OR unix_seconds(ts) DIV 3600 % 24 != 1"
    )
    violations_df = trail.verify_seals(
        calls_df, sealed_trail.links.read().filter("link_no != 3")
    ).filter("status != 'intact'")
    assert_same_rows(violations_df.select("link_no", "status"), [(4, "broken_chain")])
