"""Streaming queries. Each replays a full table in several batches, stopping and restarting between them."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.keys import is_archive
from pinglake.queries.feeds import WorkingLake
from pinglake.sources.curated import PARTITION_COLUMNS, CuratedTable
from pinglake.sources.files import write_objects
from pinglake.sources.tables import read_table
from pinglake.streaming import landing, pings, security
from pinglake.streaming.backfill import backfill, split_by_time, split_unordered
from pinglake.streaming.progress import StreamConfig
from pinglake.workspace import create_scratch_folder

_PING_LOCATION_COLUMNS = (
    "event_ts",
    "lat",
    "lon",
    "intersection_id",
    *PARTITION_COLUMNS,
)


def _get_ping_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_time(read_table(spark, data_dir, "pings"), "received_at")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives as they arrive alongside their manifests, and return the curated table."""
    objects = read_table(spark, data_dir, "landing_objects")
    lake, zones = WorkingLake.holding(objects.filter(f"NOT {is_archive('object_key')}"))
    stream_config = StreamConfig(lake.path("checkpoint"))
    for archives in split_by_time(
        objects.filter(is_archive("object_key")), "modified_at"
    ):
        write_objects(archives, zones.landing)
        landing.ingest_on_arrival(
            spark, zones, stream_config, evict=lake.evictor("landing")
        ).awaitTermination()
    return (
        CuratedTable(spark, zones.curated)
        .read()
        .selectExpr("source_key AS object_key", "ping_id", *_PING_LOCATION_COLUMNS)
    )


def stream_manifest_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each manifest arrived within ten minutes of its archive."""
    scratch_dir = create_scratch_folder(spark, "stream")
    job = landing.ManifestArrivalTracker(spark, scratch_dir.path("manifests"))
    arrivals = read_table(spark, data_dir, "landing_objects").select(
        "object_key", "modified_at"
    )
    backfill(split_by_time(arrivals, "modified_at"), scratch_dir, job.start)
    job.close()
    return job.decisions()


def stream_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pings into the live heatmap and return its final state."""
    scratch_dir = create_scratch_folder(spark, "stream")
    job = pings.LiveHeatmap(spark, scratch_dir.path("heatmap"))
    backfill(_get_ping_deliveries(spark, data_dir), scratch_dir, job.start)
    return job.table.read()


def stream_curate_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pings into the curated table with deduplication and return the result."""
    scratch_dir = create_scratch_folder(spark, "stream")
    job = pings.DeduplicatingCurator(spark, scratch_dir.path("curated"))
    backfill(_get_ping_deliveries(spark, data_dir), scratch_dir, job.start)
    return job.table.read().select("ping_id", "device_id", *_PING_LOCATION_COLUMNS)


def stream_hot_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour sliding windows in which an intersection had at least 20 pings."""
    scratch_dir = create_scratch_folder(spark, "stream")
    job = pings.HotWindows(spark, scratch_dir.path("windows"))
    backfill(_get_ping_deliveries(spark, data_dir), scratch_dir, job.start)
    return job.table.read()


def stream_security_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated alerts raised from the access log stream."""
    scratch_dir = create_scratch_folder(spark, "stream")
    job = security.AlertSink(spark, scratch_dir.path("alerts"))
    backfill(
        split_unordered(read_table(spark, data_dir, "access_log")),
        scratch_dir,
        job.start,
    )
    return job.read()


def stream_access_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful but unauthorized calls in the access log stream by hour, caller and action."""
    scratch_dir = create_scratch_folder(spark, "stream")
    job = security.ViolationCounts(
        spark,
        scratch_dir.path("violations"),
        read_table(spark, data_dir, "policy_rules"),
    )
    backfill(
        split_unordered(read_table(spark, data_dir, "access_log")),
        scratch_dir,
        job.start,
    )
    return job.table.read()


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed calls per caller in the access log stream."""
    scratch_dir = create_scratch_folder(spark, "stream")
    job = security.FailureBursts(spark, scratch_dir.path("failures"))
    backfill(
        split_unordered(read_table(spark, data_dir, "access_log")),
        scratch_dir,
        job.start,
    )
    return job.table.read()


def stream_rotation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each secret's current version, whether that version was tested, and any incomplete rotations."""
    scratch_dir = create_scratch_folder(spark, "stream")
    job = security.SecretStates(spark, scratch_dir.path("state"))
    backfill(
        split_unordered(read_table(spark, data_dir, "rotation_log")),
        scratch_dir,
        job.start,
    )
    return job.table.read()
