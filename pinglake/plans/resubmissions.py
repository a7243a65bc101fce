"""Retry failed feeds: each subsequent request and each late-arriving file triggers another attempt.

This job shares its zones and ledger with ``ingest``, so a feed is loaded once regardless of which job processes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.geo import DEFAULT_PRECISION
from pinglake.operators.ordered import scan
from pinglake.operators.validation import MANIFEST_KEY_EXPR, SUCCEEDED
from pinglake.plans.ingest import REQUEST_COLUMNS, IngestRun, Zones
from pinglake.workspace import Evictor, materialize, scratch_scope

_ATTEMPT_KEYS = ["object_key", "request_id", "attempted_at"]


def build_attempts(requests: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Build one attempt per distinct request at request time, and one per later arrival of its archive or manifest.

    ``landed_files`` has one row per file, with ``object_key`` and ``modified_at``. An attempt sees only files that had
    arrived by ``attempted_at``. Unlisted files may have been quarantined, so they are still looked up.
    """
    archives = landed_files.selectExpr("object_key", "modified_at AS archive_at")
    manifests = landed_files.selectExpr(
        "object_key AS manifest_key", "modified_at AS manifest_at"
    )
    attempt_times = "array_distinct(filter(array(requested_at, archive_at, manifest_at), time -> time >= requested_at))"
    return (
        requests.withColumn("manifest_key", F.expr(MANIFEST_KEY_EXPR))
        .select(*REQUEST_COLUMNS)
        .distinct()
        .join(archives, "object_key", "left")
        .join(manifests, "manifest_key", "left")
        .selectExpr("*", f"explode({attempt_times}) AS attempted_at")
        .selectExpr(
            *REQUEST_COLUMNS,
            "attempted_at",
            "nvl(archive_at <= attempted_at, true) AS has_archive",
            "nvl(manifest_at <= attempted_at, true) AS has_manifest",
        )
    )


def _number_new_attempts(zones: Zones, attempts: DataFrame) -> DataFrame:
    """Return the attempts not yet recorded, numbered sequentially after each feed's last recorded attempt."""
    history = zones.attempts(attempts.sparkSession)
    new_attempts = attempts.selectExpr("*", "0 AS recorded", "false AS loaded")
    if history.next_version():
        previous_attempts = materialize(
            history.read(among=attempts.select("object_key"))
        )
        feed_stats = previous_attempts.groupBy("object_key").agg(
            F.expr("max(attempt_no) AS recorded"),
            F.expr(f"bool_or(status = '{SUCCEEDED}') AS loaded"),
        )
        new_attempts = materialize(
            attempts.join(previous_attempts, _ATTEMPT_KEYS, "left_anti").join(
                feed_stats, "object_key", "left"
            )
        )
    ordered = scan(
        new_attempts,
        ["object_key"],
        ["attempted_at", "request_id"],
        running={"ahead": "1"},
    )
    attempt_no_expr = "int(nvl(recorded, 0) + nvl(ahead, 0) + 1) AS attempt_no"
    return ordered.selectExpr(
        *attempts.columns, attempt_no_expr, "nvl(loaded, false) AS loaded_before"
    )


@scratch_scope()
def resubmit(
    zones: Zones,
    attempts: DataFrame,
    precision: int = DEFAULT_PRECISION,
    evict: Evictor | None = None,
    release: Evictor | None = None,
) -> DataFrame:
    """Process the unrecorded ``attempts`` (see ``build_attempts``) and return the full attempt history.

    A feed is loaded on its first valid attempt. Later attempts are marked ``AlreadyLoaded``, and earlier ones stay in
    the history with their failure cause. ``evict`` removes rejected feeds from landing, and ``release`` removes loaded
    feeds from quarantine.
    """
    spark = attempts.sparkSession
    if run := IngestRun.interrupted(spark, zones):
        run.close(run.load(evict, release))
    if run := IngestRun.judge(
        zones, _number_new_attempts(zones, materialize(attempts)), precision
    ):
        run.close(run.load(evict, release))
    return zones.attempts(spark).read()
