"""Test folder I/O, line reading and archive extraction. The corrupt and malicious files are synthetic test data."""

import hashlib
import zipfile
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pinglake.sources.archives import (
    _count_records,
    extract_archives,
    read_extracted_lines,
)
from pinglake.sources.files import (
    CHUNK_BYTES,
    Folder,
    ListingSplit,
    StorageError,
    list_objects,
    retry_with_backoff,
    write_objects,
)
from pinglake.sources.lines import read_lines
from pinglake.sources.objects import ObjectFolder
from pinglake.workspace import (
    WorkFolder,
    materialize,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
)
from tests.awkward import make_zip
from tests.comparing import assert_same_rows


def staged_key(archive: str, member: str) -> str:
    return (
        f"staging/{archive}/"
        + hashlib.sha256(f"{archive}.zip\0{member}".encode()).hexdigest()
    )


def list_files(folder: Path) -> set[str]:
    return {
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    }


def test_object_keys_round_trip_without_path_traversal(spark, tmp_path):
    keys = [
        "top",
        "_a/.b/_c",
        "a/b/c/d/é #%20*:.zip",
        "../up",
        "/lead",
        "a//b",
        "a/./b",
        "trail/",
        "\uf000../x",
    ]
    folder = Folder(str(tmp_path / "inner"))
    for key in keys:
        folder.write(key, b"")
    assert_same_rows(
        ObjectFolder(spark, folder.uri).listing().drop("modified_at"),
        [(key, 0) for key in keys],
    )
    assert all(name.startswith("inner/") for name in list_files(tmp_path))


def test_large_objects_are_written_intact_using_bounded_arrow_batches(
    spark, tmp_path, monkeypatch
):
    sizes = (0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 5 * CHUNK_BYTES + 7)
    objects = spark.range(1).selectExpr(f"explode(array{sizes}) AS size")
    content_expr = "binary(left(repeat('abcdefg', size DIV 7 + 1), size)) AS content"
    map_in_arrow = type(objects).mapInArrow
    max_batch_bytes = 3 * CHUNK_BYTES

    def check_batch_size(batch):
        if batch.nbytes > max_batch_bytes:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(objects), "mapInArrow", map_with_size_check)
    write_objects(
        objects.selectExpr("string(size) AS object_key", content_expr), str(tmp_path)
    )
    assert list_files(tmp_path) == set(map(str, sizes))
    assert all(
        (tmp_path / str(size)).read_bytes() == (b"abcdefg" * (size // 7 + 1))[:size]
        for size in sizes
    )


def test_partial_file_from_failed_write_is_not_listed(spark, tmp_path):
    folder = Folder(str(tmp_path))
    with pytest.raises(ConnectionError), folder.create("a") as sink:
        sink.write(b"half")
        raise ConnectionError
    assert not list(folder.files(ListingSplit("", True)))


def test_transient_read_error_is_retried():
    outcomes = [b"data", TimeoutError()]

    def read() -> bytes:
        if isinstance(outcome := outcomes.pop(), Exception):
            raise outcome
        return outcome

    assert retry_with_backoff(read) == b"data"
    outcomes += [TimeoutError("no answer")] * 4
    with pytest.raises(StorageError, match="no answer"):
        retry_with_backoff(read)


def test_unreadable_file_returns_row_with_read_error(spark, tmp_path):
    (tmp_path / "loop.zip").symlink_to(tmp_path / "loop.zip")
    (tmp_path / "folder.zip").mkdir()
    keys = spark.createDataFrame(
        [("loop.zip",), ("folder.zip",), ("n" * 300,)], "object_key STRING"
    )
    [row] = ObjectFolder(spark, str(tmp_path)).digests(keys).collect()
    assert row[:3] == ("loop.zip", None, None) and "symbolic links" in row.read_error


def test_listing_is_distributed_and_skips_excluded_folders(spark, tmp_path):
    keys = [
        f"staging/{agency}/{day}/{feed}/member"
        for agency in "ab"
        for day in "123"
        for feed in "xyz"
    ]
    listed_on_driver = []

    class ListingSpyFolder(Folder):
        def _list(self, prefix: str, recursive: bool):
            assert "/3/" not in prefix and not recursive
            listed_on_driver.append(prefix)
            return super()._list(prefix, recursive)

    for key in keys:
        Folder(str(tmp_path)).write(key, b"")
    listing = list_objects(
        spark, ListingSpyFolder(str(tmp_path)), enter=lambda key: not key.endswith("/3")
    )
    partition_by_key = dict(
        listing.select("object_key", F.spark_partition_id()).collect()
    )
    assert (
        sorted(partition_by_key) == [key for key in keys if "/3/" not in key]
        and len(set(partition_by_key.values())) > 1
    )
    assert listed_on_driver == ["", "staging/"]


@pytest.mark.parametrize("chunk_bytes", [1, 3, 100])
def test_record_count_is_independent_of_chunk_size(chunk_bytes):
    rng = Random(0)
    for _ in range(2000):
        text = bytes(rng.choices(b"a \t\r\n\n", k=rng.randint(0, 12)))
        lines = text.replace(b"\r\n", b"\n").split(b"\n")
        chunks = (
            text[start : start + chunk_bytes]
            for start in range(0, len(text), chunk_bytes)
        )
        assert _count_records("member", chunks) == sum(
            bool(line.strip(b" \t")) for line in lines
        )


@pytest.mark.parametrize("block_bytes", [1, 2, 5, 1000])
def test_block_reads_return_each_line_once_with_correct_line_number(
    spark, tmp_path, block_bytes
):
    text = "\nab\r\n\r\né😀\n\na much longer line\rwith a stray return\nend".encode()
    lines = ["", "ab", "", "é😀", "", "a much longer line\rwith a stray return", "end"]
    (tmp_path / "feed.zip").write_bytes(
        make_zip(("open", text), ("closed", text + b"\n"), ("empty", b""))
    )
    landing = ObjectFolder(spark, str(tmp_path))
    staging = str(tmp_path / "out")

    extraction = extract_archives(
        landing, materialize(landing.listing()), staging, block_bytes
    )
    expected = [
        ("feed.zip", member, n, line)
        for member in ("open", "closed")
        for n, line in enumerate(lines, 1)
    ]
    assert_same_rows(read_extracted_lines(extraction, staging), expected)
    staged_df = read_lines(spark, staging, block_bytes=block_bytes)
    assert_same_rows(
        staged_df,
        [(staged_key("feed", member), line) for _, member, _, line in expected],
    )


def test_multi_chunk_archive_is_hashed_copied_and_extracted(spark, tmp_path):
    rng = Random(0)
    lines = [
        rng.randbytes(500).hex().encode() for _ in range(2 * CHUNK_BYTES // 1000 + 7)
    ]
    content = make_zip(("big", b"\n".join(lines)), method=zipfile.ZIP_STORED)
    (tmp_path / "big.zip").write_bytes(content)
    landing = ObjectFolder(spark, str(tmp_path))
    keys = spark.createDataFrame(
        [("big.zip",), ("absent.zip",), ("nul\0.zip",)], "object_key STRING"
    )

    expected_digests = [
        ("big.zip", len(content), hashlib.md5(content).hexdigest(), None)
    ]
    assert_same_rows(landing.digests(keys), expected_digests)
    assert_same_rows(
        landing.contents(keys, max_bytes=10), [("big.zip", len(content), None, None)]
    )
    assert_same_rows(landing.copy_to(keys, str(tmp_path / "copy")), expected_digests)
    assert (tmp_path / "copy/big.zip").read_bytes() == content

    extraction = extract_archives(
        landing, keys.withColumn("size_bytes", F.lit(len(content))), str(tmp_path)
    )
    assert extraction.filter("cause = 'archive_absent'").count() == 2
    assert extraction.filter("member IS NOT NULL").count() == 3
    staged_df = read_extracted_lines(extraction, str(tmp_path)).select(
        "line_no", "line_text"
    )
    assert_same_rows(staged_df, [(n, line.decode()) for n, line in enumerate(lines, 1)])


def test_members_are_staged_under_archive_prefix_and_corrupt_archives_are_skipped(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "hostile.zip").write_bytes(
        make_zip(("../../../x", b"1"), ("/y", b"1"), ("n" * 300, b"1"), ("d/e", b"1"))
    )
    valid_zip = make_zip(
        ("first", b"fine"), ("second", b"value"), method=zipfile.ZIP_STORED
    )
    (landing / "damaged.zip").write_bytes(valid_zip.replace(b"value", b"other"))
    source = ObjectFolder(spark, str(landing))

    extract_archives(source, source.listing(), str(tmp_path / "out"), share_bytes=50)
    written_files = list_files(tmp_path) - {
        "landing/hostile.zip",
        "landing/damaged.zip",
    }
    assert (
        len(written_files) == 4
        and f"out/{staged_key('hostile', 'd/e')}" in written_files
    )
    assert all(name.startswith("out/staging/hostile/") for name in written_files)


def test_staging_failure_does_not_affect_other_archives(spark, tmp_path):
    for key in ("landing/blocked.zip", "landing/free.zip", "staging/blocked"):
        Folder(str(tmp_path)).write(key, make_zip(("member", b"1")))
    landing = ObjectFolder(spark, str(tmp_path / "landing"))
    extraction = extract_archives(landing, landing.listing(), str(tmp_path)).select(
        "object_key", "member", "cause"
    )
    expected = [
        ("blocked.zip", None, "storage_error"),
        ("free.zip", None, None),
        ("free.zip", "member", None),
    ]
    assert_same_rows(extraction, expected)


def test_archive_is_split_across_tasks_and_each_member_is_decompressed_once(
    spark, tmp_path
):
    read_metrics = Folder(str(tmp_path / "reads"))

    class ByteCountingFolder(ObjectFolder):
        def visit(self, keys, visitor, schema):
            def visit_with_metrics(row, source):
                original_read, read_sizes = source.read, []

                def read_and_count(*args):
                    read_sizes.append(len(data := original_read(*args)))
                    return data

                source.read = read_and_count
                results = visitor(row, source)
                read_metrics.write(
                    f"{TaskContext.get().partitionId()}/{row['share']}",
                    str(sum(read_sizes)).encode(),
                )
                return results

            return super().visit(keys, visit_with_metrics, schema)

    content = make_zip(
        *((f"member-{n}", Random(n).randbytes(100_000)) for n in range(16))
    )
    Folder(str(tmp_path)).write("landing/many.zip", content)
    landing = ByteCountingFolder(spark, str(tmp_path / "landing"))
    extraction = extract_archives(
        landing, landing.listing(), str(tmp_path), share_bytes=500_000
    )
    assert (
        extraction.filter("member IS NOT NULL").count() == 16
        and len(read_metrics.subfolders()) > 1
    )
    assert sum(
        int(read_metrics.read(file.key))
        for file in read_metrics.files(ListingSplit("", True))
    ) < 1.05 * len(content)


def test_evictor_does_not_delete_files_outside_working_copy(spark, tmp_path):
    work_folder = WorkFolder(str(tmp_path), "work")
    for key in ("copy/a", "copy/b", "beside"):
        Folder(work_folder.uri).write(key, b"")
    work_folder.evictor("copy")(
        spark.createDataFrame(
            [("a",), ("../beside",), ("absent",)], "object_key STRING"
        )
    )
    assert list_files(Path(Folder(work_folder.uri).root)) == {"copy/b", "beside"}


def test_scratch_folder_is_under_shared_folder_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        folder = Folder(create_scratch_folder(spark, "test").uri)
        folder.write("a", b"")
        assert folder.root.startswith(Folder(shared_folder(spark)).root)
    assert not folder.exists()
