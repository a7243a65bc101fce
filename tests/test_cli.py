"""Test the CLI commands that operate on tables. Ingestion commands are tested with the ingestion job."""

import shutil
from pathlib import Path

import pytest

from pinglake import cli
from pinglake.plans.corrections import IncrementalHeatmap
from pinglake.plans.policy_history import PolicyHistory
from pinglake.sources.curated import CuratedTable
from pinglake.sources.files import Folder
from pinglake.sources.stored import KeyedTable
from tests import brute_force
from tests.awkward import make_manifest, make_zip
from tests.comparing import assert_matches_sql, assert_same_rows


def run(*words: str, **options: str | Path) -> None:
    cli.main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_unpack_curate_twice_compact_and_repair(spark, tmp_path, capsys):
    landing = Folder(str(tmp_path / "landing"))
    archive = make_zip(("a.json", b'{"ping_id":1}\n{"ping_id":2}\n'))
    landing.write("feed.zip", archive)
    landing.write("feed.manifest.json", make_manifest(archive))
    run("unpack", landing=landing.uri, staging_root=tmp_path)
    for _ in range(2):
        run("curate", source=tmp_path / "staging", curated=tmp_path / "curated")
    run("compact", curated=tmp_path / "curated")
    run("repair", curated=tmp_path / "curated")
    assert (
        capsys.readouterr().out
        == "1 archives unpacked\n2 files before, 1 after\n1 feeds repaired\n"
    )


def test_bulk_upsert_matches_daily_upserts(spark, awkward_tables, tmp_path):
    run(
        "upsert",
        pings=f"{awkward_tables}/pings.parquet",
        curated=tmp_path / "curated",
        heatmap=tmp_path / "map",
    )
    heatmap = IncrementalHeatmap(spark, str(tmp_path / "map")).read()
    assert_matches_sql(heatmap, "heatmap_merge", awkward_tables)
    curated_counts = (
        CuratedTable(spark, str(tmp_path / "curated"))
        .read()
        .groupBy("intersection_id")
        .count()
    )
    assert_same_rows(curated_counts, heatmap.select("intersection_id", "ping_count"))


def test_audit_trail_and_policy_history(spark, awkward_tables, tmp_path):
    run("trail", log=f"{awkward_tables}/access_log.parquet", trail=tmp_path / "trail")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "trail")), "audit_trail", awkward_tables
    )
    inputs = {
        name: f"{awkward_tables}/policy_{name}.parquet"
        for name in ("snapshots", "rules")
    }
    run("policy-history", **inputs, history=tmp_path / "history")
    assert_same_rows(
        PolicyHistory(spark, str(tmp_path / "history")).read(),
        brute_force.policy_history(awkward_tables),
    )


def test_verify_detects_missing_file_in_sealed_audit_trail(
    spark, awkward_tables, tmp_path, capsys
):
    folders = {name: tmp_path / name for name in ("trail", "seals")}
    run(
        "seal", log=f"{awkward_tables}/access_log.parquet", date="2026-03-05", **folders
    )
    run("verify", **folders)
    assert capsys.readouterr().out == "The trail is intact\n"
    min(folders["trail"].rglob("*.parquet")).unlink()
    with pytest.raises(SystemExit, match="do not match"):
        run("verify", **folders)


def test_typed_curation_erasure_and_lookup(spark, tmp_path, capsys):
    lines = (
        f'{{"device_id":{device},"intersection_id":"JX","moving":true}}'
        for device in (1, 2)
    )
    Folder(str(tmp_path)).write("staging/a.json", "\n".join(lines).encode())
    run(
        "curate",
        "--typed-fields",
        source=tmp_path / "staging",
        curated=tmp_path / "curated",
    )
    run("erase", "1", curated=tmp_path / "curated")
    run("lookup", "JX", curated=tmp_path / "curated", output=tmp_path / "found")
    assert capsys.readouterr().out == "1 pings erased\n"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "found")).select("device_id", "moving"),
        [(2, True)],
    )


def test_stream_processes_available_data_and_stops(spark, awkward_tables, tmp_path):
    folders = {name: tmp_path / name for name in ("input", "output", "checkpoint")}
    folders["input"].mkdir()
    shutil.copy(f"{awkward_tables}/access_log.parquet", folders["input"])
    with pytest.raises(SystemExit, match="--rules"):
        run("stream", "violations", **folders)
    run(
        "stream",
        "violations",
        **folders,
        rules=f"{awkward_tables}/policy_rules.parquet",
    )
    counts = KeyedTable(
        spark,
        str(folders["output"]),
        ["hour_start", "principal_arn", "action", "verdict"],
    ).read()
    assert_matches_sql(counts, "stream_access_violations", awkward_tables)


def test_queries_can_be_listed_and_run(spark, small_tables, tmp_path, capsys):
    run("list")
    assert "hot_keys" in capsys.readouterr().out
    run(
        "query", "reidentification_risk", data_dir=small_tables, output=tmp_path / "out"
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
