"""Ingestion of zipped feeds, as individual steps and end to end, and reports on the landing folder."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.functions import keys
from pinglake.operators import feed_reports, validation
from pinglake.plans.extract import extract_accepted_archives
from pinglake.plans.ingest import (
    IngestRun,
    Zones,
    ingest,
    quarantine,
    raise_alerts,
    replay_quarantine,
)
from pinglake.plans.resubmissions import build_attempts, resubmit
from pinglake.sources.archives import read_extracted_lines
from pinglake.sources.curated import CuratedTable, make_embargo_check
from pinglake.sources.files import write_objects
from pinglake.sources.objects import ObjectFolder
from pinglake.sources.tables import read_table
from pinglake.streaming.backfill import compute_time_boundaries, split_at_boundaries
from pinglake.workspace import WorkFolder, materialize, create_scratch_folder

EMBARGOED_REGION = "KORVATH"


class WorkingLake(NamedTuple):
    """A data lake in a scratch folder. Its files are copies owned by this process, so jobs may move them."""

    work: WorkFolder
    zones: Zones

    @classmethod
    def holding(cls, objects: DataFrame) -> "WorkingLake":
        """Create a lake with ``objects`` in its landing folder."""
        scratch = create_scratch_folder(objects.sparkSession, "lake")
        zones = Zones(
            *map(scratch.path, ("landing", "quarantine", "curated", "unpacked"))
        )
        write_objects(objects, zones.landing)
        return cls(scratch, zones)


def _read_landing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_objects")


def _read_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_requests")


def _with_exists_flag(feeds: DataFrame, location: str, flag_column: str) -> DataFrame:
    listing = (
        ObjectFolder(feeds.sparkSession, location)
        .listing()
        .selectExpr("object_key", f"true AS {flag_column}")
    )
    # Force a sort-merge join: Spark cannot estimate the listing's size, and it may be too large to broadcast.
    return feeds.join(listing.hint("merge"), "object_key", "left").fillna(
        {flag_column: False}
    )


def _validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = validation.deduplicate_requests(_read_ingest_requests(spark, data_dir))
    return validation.validate_inspected(
        requests, validation.inspect_objects(_read_landing_objects(spark, data_dir))
    )


def _run_ingestion(
    spark: SparkSession, data_dir: str, **zone_overrides: object
) -> Zones:
    scratch, zones = WorkingLake.holding(_read_landing_objects(spark, data_dir))
    zones = replace(zones, **zone_overrides)
    ingest(
        zones, _read_ingest_requests(spark, data_dir), evict=scratch.evictor("landing")
    )
    return zones


def _with_stored_row_counts(feeds: DataFrame, zones: Zones) -> DataFrame:
    """Add each feed's stored row counts as ``curated_rows`` and ``alert_rows``."""
    spark = feeds.sparkSession
    curated = (
        CuratedTable(spark, zones.curated).read().selectExpr("source_key AS object_key")
    )
    for count_column, table in (
        ("curated_rows", curated),
        ("alert_rows", zones.alerts(spark).read()),
    ):
        counts = table.groupBy("object_key").agg(F.count("*").alias(count_column))
        feeds = feeds.join(counts, "object_key", "left").fillna({count_column: 0})
    return feeds


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion end to end, and return the ledger: each requested feed's status, file count and ping count."""
    ledger = _run_ingestion(spark, data_dir).ledger(spark).read()
    return ledger.select(
        "object_key",
        "status",
        "failure_reason",
        "extracted_prefix",
        "file_count",
        "ping_count",
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt ingestion before its ledger write, rerun it twice, and count the rows stored for each feed."""
    scratch, zones = WorkingLake.holding(_read_landing_objects(spark, data_dir))
    requests = _read_ingest_requests(spark, data_dir)
    evict = scratch.evictor("landing")
    IngestRun.begin(zones, requests).load(evict=evict)
    ingest(zones, requests, evict=evict)
    ledger = ingest(zones, requests, evict=evict)
    ledger_counts = ledger.groupBy("object_key", "status", "failure_reason").agg(
        F.count("*").alias("ledger_rows")
    )
    counts = _with_stored_row_counts(ledger_counts, zones)
    return _with_exists_flag(
        _with_exists_flag(counts, zones.quarantine, "in_quarantine"),
        zones.landing,
        "in_landing",
    )


def ingest_fault_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a table that rejects one region, and return each feed's status with any failed step and cause."""
    zones = _run_ingestion(
        spark, data_dir, curated_check=make_embargo_check(EMBARGOED_REGION)
    )
    outcomes = (
        zones.ledger(spark)
        .read()
        .select("object_key", "status", "failed_step", "cause", "detail")
    )
    return _with_stored_row_counts(outcomes, zones)


def ingest_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate requests and files arriving over several runs, retry failed feeds, and return every attempt."""
    objects = _read_landing_objects(spark, data_dir)
    attempts = materialize(
        build_attempts(_read_ingest_requests(spark, data_dir), objects)
    )
    boundaries = compute_time_boundaries(attempts, "attempted_at")
    scratch, zones = WorkingLake.holding(objects.limit(0))
    for object_batch, attempt_batch in zip(
        split_at_boundaries(objects, "modified_at", boundaries),
        split_at_boundaries(attempts, "attempted_at", boundaries),
    ):
        write_objects(object_batch, zones.landing)
        resubmit(
            zones,
            attempt_batch,
            evict=scratch.evictor("landing"),
            release=scratch.evictor("quarantine"),
        )
    attempt_columns = ("object_key", "attempt_no", "request_id", "attempted_at")
    return (
        zones.attempts(spark)
        .read()
        .selectExpr(
            *attempt_columns, "status", "failure_reason", "ping_count AS loaded_rows"
        )
    )


def checksum_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's archive against its manifest, reading both as files, and determine its route."""
    zones = WorkingLake.holding(_read_landing_objects(spark, data_dir)).zones
    validated = validation.validate(
        _read_ingest_requests(spark, data_dir).distinct(),
        ObjectFolder(spark, zones.landing),
    )
    return validated.drop("requested_at", "bucket", "cause", "detail")


def quarantine_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rejected archives to quarantine, and return their stored labels."""
    scratch, zones = WorkingLake.holding(_read_landing_objects(spark, data_dir))
    requests = validation.deduplicate_requests(_read_ingest_requests(spark, data_dir))
    validated = materialize(
        validation.validate(requests, ObjectFolder(spark, zones.landing))
    )
    quarantine(zones, validated, scratch.evictor("landing"))
    return _with_exists_flag(
        zones.quarantine_labels(spark).read().drop("run_no"),
        zones.landing,
        "in_landing",
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feeds before their late-arriving manifests, then write the manifests and replay from quarantine."""
    objects = _read_landing_objects(spark, data_dir)
    late_feeds = materialize(
        feed_reports.find_late_manifests(
            objects, _read_ingest_requests(spark, data_dir)
        )
    )
    manifest_keys = late_feeds.selectExpr("manifest_key AS object_key")

    scratch, zones = WorkingLake.holding(
        objects.join(late_feeds, "object_key", "left_semi")
    )
    ingest(zones, late_feeds, evict=scratch.evictor("landing"))
    write_objects(objects.join(manifest_keys, "object_key", "left_semi"), zones.landing)
    ledger = replay_quarantine(zones, late_feeds, scratch.evictor("quarantine"))
    return ledger.select("object_key", "manifest_delay_s", "status", "failure_reason")


def ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert for each quarantined or failed feed, and return the alerts table."""
    scratch = create_scratch_folder(spark, "alerts")
    zones = Zones(*map(scratch.path, ("landing", "quarantine", "curated")))
    requests = validation.deduplicate_requests(
        _read_ingest_requests(spark, data_dir)
    ).withColumn("attempt_no", F.lit(1))
    raise_alerts(
        zones,
        validation.dry_run_ingestion(requests, _read_landing_objects(spark, data_dir)),
    )
    return zones.alerts(spark).read().drop("pipeline", "attempt_no")


def quarantine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build warnings for quarantined feeds, with the reason and checksums. No archive needs to be extracted."""
    rejected = _validate_feeds(spark, data_dir).filter("route = 'quarantine'")
    return validation.build_alerts(
        rejected.withColumn("status", F.lit(validation.QUARANTINED))
    )


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, and return the error alerts for feeds that failed in validation, extraction or curation."""
    return (
        _run_ingestion(spark, data_dir)
        .alerts(spark)
        .read()
        .filter("severity = 'error'")
        .drop("attempt_no")
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, and return each requested feed's route after validation and its status after the load."""
    return (
        _run_ingestion(spark, data_dir)
        .ledger(spark)
        .read()
        .select("object_key", "route", "status")
    )


def checksum_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested feed's route after validation, with any failure reason."""
    return _validate_feeds(spark, data_dir).select(
        "object_key", "route", "failure_reason"
    )


def copy_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the percent-encoded object store copy source for each request's archive."""
    requests = (
        _read_ingest_requests(spark, data_dir)
        .select("request_id", "bucket", "object_key")
        .distinct()
    )
    return requests.selectExpr(
        "request_id",
        "object_key",
        f"{keys.copy_source('bucket', 'object_key')} AS copy_source",
    )


def zip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the accepted archives into staging and return their lines, or one failed row per corrupt archive."""
    zones = WorkingLake.holding(_read_landing_objects(spark, data_dir)).zones
    extraction, _ = extract_accepted_archives(spark, zones.landing, zones.staging_root)
    lines = read_extracted_lines(extraction, zones.staging_root).selectExpr(
        "*", "false AS failed"
    )
    return lines.unionByName(
        extraction.filter("failed").select("object_key", "failed"),
        allowMissingColumns=True,
    )


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the accepted archives, and report the staging prefix and file count of each intact one."""
    zones = WorkingLake.holding(_read_landing_objects(spark, data_dir)).zones
    _, report = extract_accepted_archives(spark, zones.landing, zones.staging_root)
    return report


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive in the landing folder with its agency, size and MD5. Size and MD5 are null if unreadable."""
    landing = ObjectFolder(
        spark, WorkingLake.holding(_read_landing_objects(spark, data_dir)).zones.landing
    )
    digests = landing.digests(landing.listing().filter(keys.is_archive("object_key")))
    return digests.selectExpr(
        "object_key",
        f"{keys.extract_agency('object_key')} AS agency",
        "size_bytes",
        "md5",
    )


def object_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and MD5 of every object in the ``landing_objects`` table, hashing in the JVM."""
    return validation.with_size(_read_landing_objects(spark, data_dir)).selectExpr(
        "object_key", "size_bytes", "md5(content) AS md5"
    )


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest's parsed fields, or the reason it is invalid."""
    manifests = _read_landing_objects(spark, data_dir).filter(
        keys.is_manifest("object_key")
    )
    return validation.check_manifests(validation.with_size(manifests))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manifests by agency and validation status."""
    agency = F.expr(f"{keys.extract_agency('manifest_key')} AS agency")
    return (
        manifest_scan(spark, data_dir)
        .groupBy(agency, "status")
        .agg(F.count("*").alias("manifest_count"))
    )


def manifest_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives without a manifest, manifests without an archive, and archives without an ingest request."""
    return feed_reports.pair_manifests(
        _read_landing_objects(spark, data_dir), _read_ingest_requests(spark, data_dir)
    )


def record_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each accepted archive's record count and agency with its manifest."""
    return feed_reports.reconcile_counts(_read_landing_objects(spark, data_dir))


def duplicate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives re-uploaded under a different key, which would load the same pings twice."""
    return feed_reports.find_duplicate_archives(_read_landing_objects(spark, data_dir))


def agency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feeds that passed validation per agency and day, with the most common failure reason."""
    return feed_reports.score_agencies(_validate_feeds(spark, data_dir))
