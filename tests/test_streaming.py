"""Tests for streaming job output after each micro-batch and for idempotent batch replay."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from pinglake.sources.tables import read_table
from pinglake.streaming.landing import ManifestArrivalTracker
from pinglake.streaming.pings import DeduplicatingCurator, HotWindows, LiveHeatmap
from pinglake.streaming.progress import StreamConfig
from pinglake.streaming.security import FailureBursts, AlertSink
from tests.comparing import assert_same_rows, collect_rows


def stream_rows(df: DataFrame, directory: Path, start_query: Callable) -> None:
    df.write.parquet(str(directory / "inbox"), mode="append")
    stream_df = df.sparkSession.readStream.schema(df.schema).parquet(
        str(directory / "inbox")
    )
    start_query(
        stream_df, StreamConfig(str(directory / "checkpoint"))
    ).awaitTermination()


def calls(spark, action: str, *timestamps: int) -> DataFrame:
    """Build synthetic failed calls for one principal, using each timestamp (epoch seconds) as the event ID."""
    return spark.createDataFrame(
        [(ts,) for ts in timestamps], "event_id LONG"
    ).selectExpr(
        "*",
        "timestamp_seconds(event_id) AS ts",
        "'caller' AS principal_arn",
        "'User' AS identity_type",
        f"'{action}' AS action",
        "'key' AS resource",
        "false AS succeeded",
    )


@pytest.mark.parametrize("job_type", [DeduplicatingCurator, LiveHeatmap])
def test_replaying_uncommitted_batch_is_idempotent(
    spark, awkward_tables, tmp_path, job_type
):
    pings_df = read_table(spark, awkward_tables, "pings")
    job = job_type(spark, str(tmp_path / "out"))
    stream_rows(pings_df, tmp_path, job.start)
    stored_rows = collect_rows(job.table.read())
    (tmp_path / "checkpoint/commits/0").unlink()
    stream_rows(
        pings_df.limit(0), tmp_path, job_type(spark, str(tmp_path / "out")).start
    )
    assert (tmp_path / "checkpoint/commits/0").exists()
    assert_same_rows(job.table.read(), stored_rows)


def test_alerts_fire_immediately_and_exactly_once_even_for_late_events(spark, tmp_path):
    job = AlertSink(spark, str(tmp_path / "pages"))

    def stream_and_get_alert_ids(*timestamps: int) -> list[int]:
        stream_rows(calls(spark, "kms:DisableKey", *timestamps), tmp_path, job.start)
        return sorted(row.event_id for row in job.read().collect())

    assert stream_and_get_alert_ids(10**9, 10**9) == [10**9]
    assert stream_and_get_alert_ids(10**9, 1) == [1, 10**9]


def test_late_event_merges_two_failure_bursts(spark, tmp_path):
    job = FailureBursts(spark, str(tmp_path / "out"), min_failures=2)

    def read_bursts() -> DataFrame:
        return job.table.read().selectExpr(
            "unix_seconds(started_at)", "failure_count", "actions"
        )

    stream_rows(calls(spark, "b", 0, 300, 900, 901, 1202), tmp_path, job.start)
    assert_same_rows(read_bursts(), [(0, 2, ["b"]), (900, 2, ["b"])])
    stream_rows(
        calls(spark, "a", 600).union(calls(spark, "b", 1202)), tmp_path, job.start
    )
    assert_same_rows(read_bursts(), [(0, 5, ["a", "b"])])


def test_window_is_emitted_at_threshold_despite_future_timestamp(spark, tmp_path):
    job = HotWindows(spark, str(tmp_path / "out"), threshold=2)

    def stream_and_get_counts(*timestamps: int) -> list[int]:
        pings_df = calls(spark, "", *timestamps).selectExpr(
            "ts AS event_ts", "'JX' AS intersection_id", "action AS incident_type"
        )
        stream_rows(pings_df, tmp_path, job.start)
        return [row.ping_count for row in job.table.read().collect()]

    assert stream_and_get_counts(1, 4 * 10**9) == []
    assert stream_and_get_counts(2) == [2] * 4
    assert stream_and_get_counts(3) == [3] * 4


def test_pending_archives_persist_across_restarts_and_resolve_once_in_any_arrival_order(
    spark, tmp_path
):
    job = ManifestArrivalTracker(spark, str(tmp_path / "out"))

    def stream_and_get_decisions(*files: tuple[str, int]) -> dict[str, str]:
        files_df = spark.createDataFrame(list(files), "object_key STRING, second LONG")
        arrivals_df = files_df.selectExpr(
            "object_key", "timestamp_seconds(86400 + second) AS modified_at"
        )
        stream_rows(arrivals_df, tmp_path, job.start)
        decisions = job.decisions().select("object_key", "status").collect()
        assert len(dict(decisions)) == len(decisions)
        return dict(decisions)

    assert (
        stream_and_get_decisions(
            ("a.zip", 0), ("b.zip", 0), ("c.manifest.json", 0), ("d.zip", 600)
        )
        == {}
    )
    expected = {"a.zip": "ready", "b.zip": "timed_out", "c.zip": "ready"}
    assert (
        stream_and_get_decisions(("a.manifest.json", 600), ("c.zip", 700)) == expected
    )
    assert stream_and_get_decisions(("b.manifest.json", 701)) == expected
    assert stream_and_get_decisions(("e.zip", 1000), ("stray", 1610)) == expected | {
        "d.zip": "timed_out"
    }
    out_of_order_files = (
        ("e.manifest.json", 1600),
        ("f.zip", 5),
        ("f.manifest.json", 4),
        ("g.zip", 0),
        ("a.zip", 0),
    )
    expected |= {
        "d.zip": "timed_out",
        "e.zip": "ready",
        "f.zip": "ready",
        "g.zip": "timed_out",
    }
    assert stream_and_get_decisions(*out_of_order_files, ("h.zip", 1599)) == expected
    job.close()
    assert_same_rows(
        job.decisions().select("object_key", "status"),
        [*expected.items(), ("h.zip", "timed_out")],
    )
