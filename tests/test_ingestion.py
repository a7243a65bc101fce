"""Ingestion tests on real directories, with a crash injected at each step. All feeds and faults are synthetic."""

import json
import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from pinglake import cli
from pinglake.operators.validation import build_requests_from_listing, validate
from pinglake.plans import ingest as ingest_plan
from pinglake.plans.ingest import IngestRun, Zones, ingest, replay_quarantine
from pinglake.plans.resubmissions import build_attempts, resubmit
from pinglake.sources.curated import CuratedTable, make_embargo_check
from pinglake.sources.files import Folder
from pinglake.sources.objects import ObjectFolder
from pinglake.sources.stored import AppendOnlyTable
from pinglake.workspace import WorkFolder, materialize
from tests.awkward import make_manifest, make_zip
from tests.comparing import assert_same_rows, collect_rows

VALID_ARCHIVE = make_zip(("pings.json", b'{"lat":1.23456}\n' * 2), ("inner.zip", b""))
FEEDS = {
    "a/good.zip": VALID_ARCHIVE,
    "a/good.manifest.json": make_manifest(VALID_ARCHIVE),
    "a/altered.zip": VALID_ARCHIVE + b"!",
    "a/altered.manifest.json": make_manifest(VALID_ARCHIVE),
    "a/no-zip.zip": b"text",
    "a/no-zip.manifest.json": make_manifest(b"text"),
    "a/early.zip": VALID_ARCHIVE,
}
EXPECTED_OUTCOMES = [
    ("a/good.zip", "IngestionSucceeded", None, 2),
    ("a/altered.zip", "ChecksumFailed", "checksum_mismatch", 0),
    ("a/no-zip.zip", "IngestionFailed", None, 0),
    ("a/early.zip", "ChecksumFailed", "manifest_read_error", 0),
]


def feed(name: str, *members: tuple[str, list[dict]]) -> dict[str, bytes]:
    archive = make_zip(
        *(
            (member, "\n".join(map(json.dumps, pings)).encode())
            for member, pings in members
        )
    )
    return {f"{name}.zip": archive, f"{name}.manifest.json": make_manifest(archive)}


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


class Lake:
    def __init__(self, spark, base_dir: Path, files: dict[str, bytes] = FEEDS):
        self.spark = spark
        self.work = WorkFolder(str(base_dir), "lake")
        self.root = Path(Folder(self.work.uri).root)
        self.zones = Zones(*map(self.work.path, ("landing", "quarantine", "curated")))
        self.land(files)
        self.requests = materialize(
            build_requests_from_listing(
                ObjectFolder(spark, self.zones.landing).listing(), "landing"
            )
        )

    def land(self, files: dict[str, bytes]) -> None:
        for key, content in files.items():
            Folder(self.zones.landing).write(key, content)

    def ingest(self) -> None:
        ingest(self.zones, self.requests, evict=self.work.evictor("landing"))

    def run(self, command: str, *options: str) -> None:
        zone_args = [
            f"--{name}={self.root / name}"
            for name in ("landing", "quarantine", "curated")
        ]
        cli.main([command, *zone_args, *options])

    def names(self, zone: str) -> set[str]:
        return {f"a/{path.name}" for path in (self.root / zone / "a").iterdir()}

    def outcomes(self) -> list[tuple]:
        ledger_df = self.zones.ledger(self.spark).read()
        return collect_rows(
            ledger_df.select("object_key", "status", "failure_reason", "ping_count")
        )

    def pings(self) -> list[tuple]:
        return collect_rows(
            CuratedTable(self.spark, self.zones.curated)
            .read()
            .select("source_key", "lat")
        )

    def heatmap(self) -> list[tuple]:
        return collect_rows(
            self.spark.read.parquet(f"{self.zones.curated}_heatmap").select(
                "intersection_id", "ping_count"
            )
        )

    def snapshot(self) -> dict[Path, int]:
        return {path: path.stat().st_mtime_ns for path in self.root.rglob("*")}


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path)


def test_validates_payloads_against_known_checksums(spark, tmp_path):
    large = b"GPS-PING-DATA-PAYLOAD\n" * 5000
    large_md5 = "9d14ce153853b235acb20b4107afa2f3"
    small = b"data\n" * 100
    small_md5 = "023c4f8dc09024dc947edb9e6f079d6c"
    feeds = [
        ("1", large, large_md5),
        ("2", large, "f" * 32),
        ("3", large, "x"),
        ("4 & #", small, small_md5),
    ]
    for name, content, md5 in feeds:
        (tmp_path / f"{name}.zip").write_bytes(content)
        (tmp_path / f"{name}.manifest.json").write_text(json.dumps({"md5": md5}))
    landing = ObjectFolder(spark, str(tmp_path))
    result = validate(build_requests_from_listing(landing.listing(), "b"), landing)
    checksum_cols = ("computed_md5", "expected_md5")
    assert_same_rows(
        result.select(
            "copy_source",
            "checksum_valid",
            "failure_reason",
            *checksum_cols,
            "size_bytes",
        ),
        [
            ("b/1.zip", True, "", large_md5, large_md5, 110_000),
            ("b/2.zip", False, "checksum_mismatch", large_md5, "f" * 32, 110_000),
            ("b/3.zip", False, "manifest_md5_not_hex", "", "", 0),
            ("b/4%20%26%20%23.zip", True, "", small_md5, small_md5, 500),
        ],
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (AppendOnlyTable, "add"),
        (ingest_plan, "quarantine"),
        (CuratedTable, "append_once"),
        (IngestRun, "load"),
    ],
)
def test_ingest_is_exactly_once_after_crash_at_any_step(lake, monkeypatch, owner, step):
    original_step = getattr(owner, step)

    def crash_after_step(*args) -> None:
        original_step(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, crash_after_step)
        lake.ingest()
    lake.ingest()

    assert_same_rows(lake.outcomes(), EXPECTED_OUTCOMES)
    assert lake.pings() == [("a/good.zip", 1.235)] * 2
    assert lake.zones.alerts(lake.spark).read().count() == 3
    assert (
        lake.zones.quarantine_labels(lake.spark)
        .read()
        .filter("stored_md5 IS NOT NULL")
        .count()
        == 2
    )
    assert (
        lake.names("quarantine")
        == {"a/altered.zip", "a/early.zip"}
        == FEEDS.keys() - lake.names("landing")
    )
    before = lake.snapshot()
    lake.ingest()
    assert lake.snapshot() == before


def test_released_feed_returns_to_landing_and_is_loaded(lake):
    lake.ingest()
    lake.land({"a/early.manifest.json": make_manifest(VALID_ARCHIVE)})
    manifest_delays_df = lake.requests.selectExpr(
        "object_key", "5D AS manifest_delay_s"
    )

    replay_quarantine(lake.zones, manifest_delays_df, lake.work.evictor("quarantine"))
    assert_same_rows(
        lake.outcomes(), [*EXPECTED_OUTCOMES[:3], ("a/early.zip", "released", "", 0)]
    )
    assert lake.names("quarantine") == {
        "a/altered.zip"
    } and "a/early.zip" in lake.names("landing")
    before = lake.snapshot()
    replay_quarantine(lake.zones, manifest_delays_df, lake.work.evictor("quarantine"))
    assert lake.snapshot() == before

    lake.ingest()
    assert_same_rows(lake.pings(), [("a/good.zip", 1.235), ("a/early.zip", 1.235)] * 2)


def test_released_feed_that_fails_again_is_requarantined_with_new_alert(lake):
    lake.ingest()
    lake.land({"a/early.manifest.json": make_manifest(VALID_ARCHIVE)})
    manifest_delays_df = lake.requests.selectExpr(
        "object_key", "5D AS manifest_delay_s"
    )
    replay_quarantine(lake.zones, manifest_delays_df, lake.work.evictor("quarantine"))
    lake.land({"a/early.manifest.json": make_manifest(b"other")})
    lake.ingest()
    assert "a/early.zip" in lake.names("quarantine") - lake.names("landing")
    assert (
        lake.zones.alerts(lake.spark)
        .read()
        .filter("object_key = 'a/early.zip'")
        .count()
        == 2
    )


@pytest.mark.parametrize("command", ["ingest", "watch"])
def test_cli_ingests_new_feeds_without_deleting_landing_files(lake, command):
    lake.run(command, "--precision=1")
    lake.land(
        {
            "a/_next.zip": VALID_ARCHIVE,
            "a/_next.manifest.json": make_manifest(VALID_ARCHIVE),
        }
    )
    lake.run(command, "--precision=1")
    assert_same_rows(
        lake.outcomes(),
        [*EXPECTED_OUTCOMES, ("a/_next.zip", "IngestionSucceeded", None, 2)],
    )
    assert_same_rows(lake.pings(), [("a/good.zip", 1.2), ("a/_next.zip", 1.2)] * 2)
    assert lake.names("landing") > FEEDS.keys()


def test_watch_restart_completes_interrupted_batch_and_ingests_new_feeds(
    lake, monkeypatch
):
    def crash(*_) -> None:
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IngestRun, "close", crash)
        lake.run("watch")
    lake.land(
        {
            "b/new.zip": VALID_ARCHIVE,
            "b/new.manifest.json": make_manifest(VALID_ARCHIVE),
        }
    )
    lake.run("watch")
    assert_same_rows(lake.pings(), [("a/good.zip", 1.235), ("b/new.zip", 1.235)] * 2)


@pytest.mark.parametrize("way", ["ingest", "restart", "watch"])
def test_unsafe_region_and_member_names_cause_no_data_loss(spark, tmp_path, way):
    regions = ["r" * 300, "nul\0", "__HIVE_DEFAULT_PARTITION__", "%" * 80, "sound"]
    files = feed(
        "a/regions",
        (
            "p.json",
            [{"ping_id": n, "region": region} for n, region in enumerate(regions)],
        ),
    )
    files |= feed("a/deep", ("folder/" * 750 + "p.json", [{"ping_id": 5}]))
    files |= feed("a/d/x", ("y/p.json", [{"ping_id": 6}])) | feed(
        "a/d/x/y", ("p.json", [{"ping_id": 7}] * 2)
    )
    lake = Lake(spark, tmp_path, files)
    if way == "restart":
        IngestRun.begin(lake.zones, lake.requests).load()
    lake.run("watch" if way == "watch" else "ingest")

    null_region_rows = [
        ("a/deep.zip", 5, None),
        ("a/d/x.zip", 6, None),
        *[("a/d/x/y.zip", 7, None)] * 2,
    ]
    curated_df = (
        lake.zones.table(spark).read().select("source_key", "ping_id", "region")
    )
    assert_same_rows(
        curated_df,
        [("a/regions.zip", *ping) for ping in enumerate(regions)] + null_region_rows,
    )
    assert lake.zones.alerts(spark).read().isEmpty()


def test_rejected_write_fails_only_affected_feed_across_restart(spark, tmp_path):
    rejected_pings = [
        {"region": "open", "intersection_id": "X"},
        {"region": "closed", "intersection_id": "X"},
    ]
    lake = Lake(
        spark,
        tmp_path,
        feed("a/barred", ("p", rejected_pings))
        | feed("a/fine", ("p", [{"intersection_id": "Y"}])),
    )
    lake.zones = replace(lake.zones, curated_check=make_embargo_check("closed"))
    IngestRun.begin(lake.zones, lake.requests).load()
    lake.ingest()

    [failed] = (
        lake.zones.ledger(spark).read().filter("status = 'IngestionFailed'").collect()
    )
    assert (failed.object_key, failed.failed_step, failed.cause) == (
        "a/barred.zip",
        "curate",
        "write_refused",
    )
    assert "no pings of the region closed" in failed.detail
    assert lake.pings() == [("a/fine.zip", None)] and lake.heatmap() == [("Y", 1)]
    assert_same_rows(
        lake.zones.alerts(spark).read().select("object_key", "severity"),
        [("a/barred.zip", "error")],
    )


def test_transient_write_failure_does_not_fail_any_feed(lake, monkeypatch):
    original_append = CuratedTable.append
    failures = [PySparkException("a passing outage")]

    def fail_once(table, df) -> None:
        if failures:
            raise failures.pop()
        original_append(table, df)

    monkeypatch.setattr(CuratedTable, "append", fail_once)
    lake.ingest()
    assert_same_rows(lake.outcomes(), EXPECTED_OUTCOMES)


def test_storage_error_is_recorded_and_retried_automatically_on_next_run(lake):
    archive = lake.root / "landing/a/good.zip"
    archive.unlink()
    archive.symlink_to(archive)
    lake.ingest()
    [failed] = (
        lake.zones.ledger(lake.spark)
        .read()
        .filter("object_key = 'a/good.zip'")
        .collect()
    )
    assert (failed.status, failed.cause) == (
        "IngestionFailed",
        "storage_error",
    ) and "symbolic links" in failed.detail

    lake.land({"a/good.zip": VALID_ARCHIVE})
    ingest(lake.zones, lake.requests.limit(0))
    assert_same_rows(lake.outcomes(), EXPECTED_OUTCOMES)


def test_archive_with_invalid_manifest_is_not_hashed(lake, monkeypatch):
    landing = lake.zones.objects(lake.spark)
    hashed_keys = []
    compute_digests = landing.digests
    monkeypatch.setattr(
        landing,
        "digests",
        lambda keys: hashed_keys.extend(collect_rows(keys)) or compute_digests(keys),
    )
    lake.land({"a/no-zip.manifest.json": b'{"md5": "no digest"}'})
    validate(lake.requests, landing)
    assert sorted(hashed_keys) == [("a/altered.zip",), ("a/good.zip",)]


def test_run_with_only_rejected_feeds_preserves_heatmap(lake):
    lake.run("ingest")
    lake.land({"a/bad.zip": b"no manifest"})
    lake.run("ingest")
    assert len(lake.outcomes()) == 5 and lake.heatmap() == [(None, 2)]


def test_resubmitted_feed_loads_once_and_retains_failure_history(lake):
    lake.ingest()
    lake.land(
        {
            "a/altered.zip": VALID_ARCHIVE,
            "a/early.manifest.json": make_manifest(VALID_ARCHIVE),
        }
    )
    os.utime(lake.root / "landing/a/good.zip")
    cutoff = lake.requests.selectExpr("max(requested_at) + INTERVAL 1 SECOND").scalar()
    arrivals_df = lake.zones.landed(lake.spark).filter(F.col("modified_at") > cutoff)
    attempts_df = materialize(build_attempts(lake.requests, arrivals_df))
    for _ in range(2):
        history_df = resubmit(
            lake.zones, attempts_df, release=lake.work.evictor("quarantine")
        )
    lake.ingest()

    assert_same_rows(
        history_df.select("object_key", "attempt_no", "status", "cause", "ping_count"),
        [
            ("a/altered.zip", 1, "ChecksumFailed", "checksum_mismatch", 0),
            ("a/altered.zip", 2, "IngestionSucceeded", None, 2),
            ("a/early.zip", 1, "ChecksumFailed", "manifest_absent", 0),
            ("a/early.zip", 2, "IngestionSucceeded", None, 2),
            ("a/good.zip", 1, "IngestionSucceeded", None, 2),
            ("a/good.zip", 2, "AlreadyLoaded", None, 0),
            ("a/no-zip.zip", 1, "IngestionFailed", "not_a_zip", 0),
        ],
    )
    assert len(lake.pings()) == 6 and lake.zones.alerts(lake.spark).read().count() == 3
    assert lake.names("quarantine") == set() and "a/early.zip" in lake.names("landing")


@pytest.mark.parametrize("commands", [["resubmit"], ["replay", "ingest"]], ids="-".join)
def test_cli_loads_feed_with_late_arriving_manifest(lake, commands):
    lake.run("ingest")
    lake.land({"a/early.manifest.json": make_manifest(VALID_ARCHIVE)})
    for command in commands:
        lake.run(command)
    assert_same_rows(lake.pings(), [("a/good.zip", 1.235), ("a/early.zip", 1.235)] * 2)
