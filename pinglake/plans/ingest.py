"""Ingestion job: validate archives, quarantine and report the invalid ones, and extract and curate the rest.

A run processes any number of feeds as one batch. Each feed's status is tracked in a column, so failures are isolated.

A run first persists its validation results and finishes by committing its feeds to the ledger. Every step in between
is idempotent. A run with validation results but no ledger entries is therefore retried before the next one starts, and
each feed is loaded, quarantined and reported exactly once. Runs on the same zones must not execute concurrently.
"""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.functions.geo import DEFAULT_PRECISION
from pinglake.functions.keys import STAGING_FOLDER
from pinglake.operators.heatmaps import heatmap
from pinglake.operators.validation import (
    ALREADY_LOADED,
    FAILED,
    QUARANTINE_TAGS,
    QUARANTINED,
    SUCCEEDED,
    build_alerts,
    deduplicate_requests,
    validate,
)
from pinglake.plans.curate import curated_lines, heatmap_location, write_heatmap
from pinglake.session import cached
from pinglake.sources.archives import (
    STORAGE_ERROR_CAUSE,
    extract_archives,
    read_extracted_lines,
    summarize_extraction,
)
from pinglake.sources.curated import CuratedTable, WriteCheck
from pinglake.sources.files import Folder
from pinglake.sources.objects import ObjectFolder
from pinglake.sources.parquet import find_last_completed_attempt, save_attempt
from pinglake.sources.stored import AppendOnlyTable, KeyedTable
from pinglake.workspace import Evictor, materialize, scratch_scope

RELEASED = "released"
"""Ledger status of a feed restored from quarantine. The feed is reprocessed on its next request."""

REQUEST_COLUMNS = ("object_key", "request_id", "requested_at", "bucket", "manifest_key")

_ALERT_SCHEMA = """
    object_key STRING, severity STRING, failure_mode STRING, subject STRING, message STRING, pipeline STRING,
    attempt_no INT"""
_LABEL_SCHEMA = """
    object_key STRING, quarantine_reason STRING, expected_md5 STRING, computed_md5 STRING, tags STRING,
    stored_bytes BIGINT, stored_md5 STRING, run_no INT"""
_WRITE_FAILURES = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class Zones:
    """Storage locations of the data lake zones.

    Archives are extracted to ``staging/`` under ``staging_root``, which defaults to the landing folder. The ledger,
    alerts and run state are stored under ``control``, which defaults to ``<curated>_control``. The curated table
    rejects writes that fail ``curated_check``.
    """

    landing: str
    quarantine: str
    curated: str
    staging_root: str | None = None
    control: str | None = None
    curated_check: WriteCheck | None = None

    def landed(self, spark: SparkSession) -> DataFrame:
        """List the landing folder, excluding the staging folder if it is nested there."""
        contains_staging = self.staging_root in (None, self.landing)
        return ObjectFolder(spark, self.landing).listing(
            without=STAGING_FOLDER if contains_staging else None
        )

    def objects(self, spark: SparkSession) -> ObjectFolder:
        """Return the landed files, including those since moved to quarantine."""
        return ObjectFolder(spark, self.landing, self.quarantine)

    def table(self, spark: SparkSession) -> CuratedTable:
        """Return the curated table."""
        return CuratedTable(spark, self.curated, check=self.curated_check)

    def control_path(self, name: str) -> str:
        """Return the path of ``name`` in the control folder, which stores the job's state."""
        return f"{self.control or self.curated.rstrip('/') + '_control'}/{name}"

    def ledger(self, spark: SparkSession) -> KeyedTable:
        """Return the ledger: each feed's request, outcome and, on failure, ``failed_step``, ``cause`` and ``detail``."""
        return KeyedTable(
            spark, self.control_path("ledger"), ["object_key"], clustered=True
        )

    def attempts(self, spark: SparkSession) -> KeyedTable:
        """Return the ledger's history, with one immutable row per feed and attempt."""
        return KeyedTable(
            spark,
            self.control_path("attempts"),
            ["object_key", "attempt_no"],
            clustered=True,
        )

    def alerts(self, spark: SparkSession) -> AppendOnlyTable:
        """Return the alerts table, with one row per quarantined or failed attempt."""
        return AppendOnlyTable(
            spark,
            self.control_path("alerts"),
            _ALERT_SCHEMA,
            ["object_key", "attempt_no"],
        )

    def quarantine_labels(self, spark: SparkSession) -> AppendOnlyTable:
        """Return the quarantine folder's metadata table: reason, checksums and tags per rejected archive and run."""
        return AppendOnlyTable(
            spark,
            f"{self.quarantine}/_meta/labels",
            _LABEL_SCHEMA,
            ["object_key", "run_no"],
        )


def quarantine(
    zones: Zones,
    validation_results: DataFrame,
    evict: Evictor | None = None,
    run_no: int = 0,
) -> None:
    """Copy rejected archives to quarantine, label them, and pass the successfully copied ones to ``evict``.

    ``validation_results`` must be materialized, since it cannot be recomputed after the archives are evicted.
    """
    spark = validation_results.sparkSession
    labels = zones.quarantine_labels(spark)
    rejected = validation_results.filter("route = 'quarantine'").selectExpr(
        "object_key",
        "failure_reason AS quarantine_reason",
        "expected_md5",
        "computed_md5",
        f"{run_no} AS run_no",
    )
    copies = zones.objects(spark).copy_to(labels.missing(rejected), zones.quarantine)
    labels.add(
        rejected.join(copies, "object_key", "left").selectExpr(
            *rejected.columns,
            f"'{QUARANTINE_TAGS}' AS tags",
            "size_bytes AS stored_bytes",
            "md5 AS stored_md5",
        )
    )
    if evict:
        evict(
            labels.read()
            .filter(f"run_no = {run_no} AND stored_md5 IS NOT NULL")
            .select("object_key")
        )


def raise_alerts(zones: Zones, outcomes: DataFrame) -> None:
    """Append an alert for each failed attempt, skipping alerts that already exist."""
    zones.alerts(outcomes.sparkSession).add(build_alerts(outcomes, "attempt_no"))


def _get_latest_attempts(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.groupBy("object_key")
        .agg(F.max_by(F.struct("*"), "attempt_no").alias("last"))
        .select("last.*")
    )


class IngestRun:
    """Ingests one batch of attempts after validation. The run number is the ledger version it will write.

    An attempt has the ``REQUEST_COLUMNS``, a per-feed ``attempt_no`` and an ``attempted_at`` timestamp. ``has_archive``
    and ``has_manifest`` flag which files existed at that time; ``loaded_before`` flags feeds loaded by an earlier run.
    """

    def __init__(
        self, zones: Zones, number: int, validation_results: DataFrame, precision: int
    ):
        self._spark = validation_results.sparkSession
        self._zones = zones
        self._number = number
        self._verdicts = validation_results
        self._precision = precision

    @staticmethod
    def _state(zones: Zones, number: int) -> Folder:
        return Folder(zones.control_path(f"runs/{number:010d}"))

    @classmethod
    def interrupted(cls, spark: SparkSession, zones: Zones) -> "IngestRun | None":
        """Return the run that persisted its validation results but did not commit to the ledger, if any."""
        number = zones.ledger(spark).next_version()
        state = cls._state(zones, number)
        results_path = find_last_completed_attempt(state.child("verdicts"))
        return (
            cls(
                zones,
                number,
                spark.read.parquet(results_path),
                int(state.read("precision")),
            )
            if results_path
            else None
        )

    @classmethod
    def begin(
        cls, zones: Zones, requests: DataFrame, precision: int = DEFAULT_PRECISION
    ) -> "IngestRun | None":
        """Start a run for requested feeds that are new or released, plus feeds that last hit a storage error."""
        ledger = zones.ledger(requests.sparkSession)
        pending = deduplicate_requests(requests).selectExpr("*", "1 AS attempt_no")
        if number := ledger.next_version():
            # Every run retries all storage errors, so any outstanding ones are in the previous run's changes.
            storage_errors = (
                ledger.changes(number - 1)
                .filter(f"cause = '{STORAGE_ERROR_CAUSE}'")
                .select(*REQUEST_COLUMNS)
            )
            all_requests = materialize(
                deduplicate_requests(
                    storage_errors.unionByName(requests.select(*REQUEST_COLUMNS))
                )
            )
            existing_entries = ledger.read(
                among=all_requests.select("object_key")
            ).select("object_key", "status", "cause", "attempt_no")
            pending = (
                all_requests.join(existing_entries, "object_key", "left")
                .filter(
                    f"status IS NULL OR status = '{RELEASED}' OR cause = '{STORAGE_ERROR_CAUSE}'"
                )
                .selectExpr(*REQUEST_COLUMNS, "nvl(attempt_no, 0) + 1 AS attempt_no")
            )
        default_flags = (
            "true AS has_archive",
            "true AS has_manifest",
            "false AS loaded_before",
        )
        return cls.judge(
            zones,
            pending.selectExpr("*", "requested_at AS attempted_at", *default_flags),
            precision,
        )

    @classmethod
    def judge(
        cls, zones: Zones, attempts: DataFrame, precision: int = DEFAULT_PRECISION
    ) -> "IngestRun | None":
        """Validate ``attempts`` and start a run. Returns None if there are no attempts and the ledger exists."""
        spark = attempts.sparkSession
        if cls.interrupted(spark, zones):
            raise RuntimeError(
                "An interrupted run must be finished before the next begins"
            )
        number = zones.ledger(spark).next_version()
        attempts = materialize(attempts)
        if number > 0 and attempts.isEmpty():
            return None
        state = cls._state(zones, number)
        state.write("precision", str(precision).encode())
        validation_results = validate(
            attempts,
            zones.objects(spark),
            "has_archive AND NOT loaded_before",
            "has_manifest",
        )
        return cls(
            zones,
            number,
            save_attempt(validation_results, state.child("verdicts")),
            precision,
        )

    def load(
        self, evict: Evictor | None = None, release: Evictor | None = None
    ) -> DataFrame:
        """Write staging, the curated table, the heatmap, the quarantine and alerts. Returns each attempt's outcome.

        ``evict`` is called with the rejected feeds once they are quarantined. Feeds that succeed on a retry are
        restored to landing and passed to ``release``.
        """
        zones = self._zones
        valid_feeds = self._verdicts.filter("route = 'extract'").groupBy("object_key")
        valid_feeds = valid_feeds.agg(
            F.expr("min(attempt_no) AS first_valid"),
            F.expr("max(size_bytes) AS size_bytes"),
        )
        outcomes = materialize(
            self._outcomes(
                valid_feeds.drop("size_bytes").join(
                    self._load_feeds(valid_feeds), "object_key"
                )
            )
        )

        latest_outcomes = _get_latest_attempts(
            outcomes.filter(f"status IN ('{QUARANTINED}', '{SUCCEEDED}')")
        )
        quarantine(zones, latest_outcomes, evict, self._number)
        recovered = outcomes.filter(f"status = '{SUCCEEDED}' AND attempt_no > 1")
        if self._number > 0 and not recovered.isEmpty():
            restored = materialize(
                zones.objects(self._spark).copy_to(
                    recovered, zones.landing, replace=False
                )
            )
            if release:
                release(restored.filter("md5 IS NOT NULL").select("object_key"))
        raise_alerts(zones, outcomes)
        return outcomes

    def close(self, outcomes: DataFrame) -> None:
        """Commit the outcomes to the ledger, completing the run."""
        ledger = self._zones.ledger(self._spark)
        entries = outcomes.drop("expected_md5", "computed_md5")
        self._zones.attempts(self._spark).merge(entries)
        _upsert_ledger_entries(
            ledger,
            _get_latest_attempts(entries.filter(f"status != '{ALREADY_LOADED}'")),
            self._number,
        )

    def _load_feeds(self, feeds: DataFrame) -> DataFrame:
        """Extract and curate the feeds. Returns each feed's prefix and counts, or its ``fault`` if it failed."""
        zones, precision = self._zones, self._precision
        staging_root = zones.staging_root or zones.landing
        extraction_dir = self._state(zones, self._number).child("extraction")
        if completed_path := find_last_completed_attempt(extraction_dir):
            extraction = self._spark.read.parquet(completed_path)
        else:
            extraction = save_attempt(
                extract_archives(zones.objects(self._spark), feeds, staging_root),
                extraction_dir,
            )

        failures = extraction.filter("failed").selectExpr(
            "object_key", "array('extract', cause, detail) AS fault"
        )
        loaded = summarize_extraction(extraction)
        with cached(
            curated_lines(
                read_extracted_lines(extraction, staging_root), "object_key", precision
            )
        ) as curated_df:
            if (rejected_feeds := self._append(curated_df)) is not None:
                curated_df = curated_df.join(rejected_feeds, "source_key", "left_anti")
                failures = failures.union(
                    rejected_feeds.selectExpr(
                        "source_key", "array('curate', 'write_refused', detail)"
                    )
                )
                loaded = loaded.join(failures, "object_key", "left_anti")
            ping_counts = curated_df.groupBy(
                F.col("source_key").alias("object_key")
            ).agg(F.expr("count(*) AS ping_count"))
            loaded = materialize(loaded.join(ping_counts, "object_key", "left"))
            if not (
                Folder(heatmap_location(zones.curated)).exists("_SUCCESS")
                and loaded.isEmpty()
            ):
                write_heatmap(heatmap(curated_df, precision), zones.curated)
        return loaded.unionByName(failures, allowMissingColumns=True)

    def _append(self, df: DataFrame) -> DataFrame | None:
        """Append all rows in one write. On failure, identify the feeds the table rejects and retry without them.

        Returns the rejected feeds if a write failed. A failure not caused by any feed aborts the run, to be resumed.
        """
        table = self._zones.table(self._spark)
        load_id = f"ingest-{self._number}"
        rejections_dir = self._state(self._zones, self._number).child("refusals")
        if not find_last_completed_attempt(rejections_dir):
            try:
                table.append_once(df, load_id)
                return None
            except _WRITE_FAILURES:
                save_attempt(table.refusals(df, "source_key"), rejections_dir)
        rejected_feeds = self._spark.read.parquet(
            find_last_completed_attempt(rejections_dir)
        )
        table.append_once(df.join(rejected_feeds, "source_key", "left_anti"), load_id)
        return rejected_feeds

    def _outcomes(self, load_results: DataFrame) -> DataFrame:
        status_expr = f"""CASE
            WHEN loaded_before OR (fault IS NULL AND attempt_no > first_valid) THEN '{ALREADY_LOADED}'
            WHEN route = 'quarantine' THEN '{QUARANTINED}'
            WHEN route = 'fatal' OR fault IS NOT NULL THEN '{FAILED}'
            ELSE '{SUCCEEDED}'
        END"""
        fault_expr = f"""CASE
            WHEN status = '{ALREADY_LOADED}' THEN NULL
            WHEN route = 'extract' THEN fault
            ELSE array('validate', cause, detail)
        END"""
        return (
            self._verdicts.join(load_results, "object_key", "left")
            .withColumn("status", F.expr(status_expr))
            .withColumn("fault", F.expr(fault_expr))
            .selectExpr(
                *REQUEST_COLUMNS,
                "attempt_no",
                "attempted_at",
                f"IF(status = '{ALREADY_LOADED}', NULL, route) AS route",
                "status",
                f"IF(status = '{QUARANTINED}', failure_reason, NULL) AS failure_reason",
                *(
                    f"fault[{index}] AS {name}"
                    for index, name in enumerate(("failed_step", "cause", "detail"))
                ),
                *(
                    f"IF(status = '{SUCCEEDED}', {name}, NULL) AS {name}"
                    for name in ("extracted_prefix", "file_count")
                ),
                f"IF(status = '{SUCCEEDED}', nvl(ping_count, 0), 0) AS ping_count",
                "double(NULL) AS manifest_delay_s",
                "expected_md5",
                "computed_md5",
            )
        )


def _upsert_ledger_entries(
    ledger: KeyedTable, entries: DataFrame, version: int
) -> None:
    """Upsert ``entries``, carrying forward other feeds awaiting a retry so the latest version contains them all."""
    if version > 0:
        storage_errors = ledger.changes(version - 1).filter(
            f"cause = '{STORAGE_ERROR_CAUSE}'"
        )
        entries = entries.unionByName(
            storage_errors.join(entries, "object_key", "left_anti")
        )
    ledger.merge(entries, version)


@scratch_scope()
def ingest(
    zones: Zones,
    requests: DataFrame,
    precision: int = DEFAULT_PRECISION,
    evict: Evictor | None = None,
) -> DataFrame:
    """Resume any interrupted run, ingest the requested feeds that are new, and return the ledger.

    The job never deletes from the landing folder. Pass ``evict`` to move rejected archives instead of copying them.
    A run that loads no feeds leaves the heatmap unchanged.
    """
    spark = requests.sparkSession
    if run := IngestRun.interrupted(spark, zones):
        run.close(run.load(evict))
    if run := IngestRun.begin(zones, requests, precision):
        run.close(run.load(evict))
    return zones.ledger(spark).read()


@scratch_scope()
def replay_quarantine(
    zones: Zones, late: DataFrame, evict: Evictor | None = None
) -> DataFrame:
    """Revalidate the feeds in ``late`` that were quarantined for an unreadable manifest, and return the ledger.

    ``late`` has ``object_key`` and ``manifest_delay_s``. Each feed becomes ``released``, ``still_quarantined`` or
    ``failed``. Released archives are restored to landing; their keys are passed to ``evict`` after the ledger commit.
    """
    spark = late.sparkSession
    if IngestRun.interrupted(spark, zones):
        raise RuntimeError(
            "Finish the interrupted ingestion before replaying its quarantine"
        )
    ledger = zones.ledger(spark)
    keys = late.select("object_key")
    quarantined = ledger.read(among=keys).filter(
        f"status = '{QUARANTINED}' AND failure_reason = 'manifest_read_error'"
    )
    columns = quarantined.columns
    delays = late.select("object_key", "manifest_delay_s")
    quarantined = quarantined.drop(
        "route", "failure_reason", "cause", "detail", "manifest_delay_s"
    )
    quarantined = materialize(quarantined.join(delays, "object_key"))

    if not quarantined.isEmpty():
        objects = zones.objects(spark)
        validation_results = materialize(validate(quarantined, objects))
        restored = objects.copy_to(
            validation_results.filter("route = 'extract'"), zones.landing, replace=False
        )
        updates = {
            "status": F.expr(
                f"IF(route = 'quarantine', 'still_quarantined', nvl2(md5, '{RELEASED}', 'failed'))"
            ),
            "failed_step": F.expr("nvl2(cause, 'validate', NULL)"),
        }
        entries = validation_results.join(
            restored.select("object_key", "md5"), "object_key", "left"
        ).withColumns(updates)
        _upsert_ledger_entries(
            ledger, materialize(entries.select(*columns)), ledger.next_version()
        )
    if evict:
        evict(
            ledger.read(among=keys)
            .filter(f"status = '{RELEASED}'")
            .select("object_key")
        )
    return ledger.read()
