"""Streaming jobs for the landing folder: archive ingestion and manifest arrival tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.functions.geo import DEFAULT_PRECISION
from pinglake.functions.keys import is_archive, is_manifest, manifest_key_for
from pinglake.functions.times import shift_timestamp
from pinglake.operators.validation import build_requests_from_listing
from pinglake.plans.ingest import Zones, ingest
from pinglake.sources.stored import AppendOnlyTable, KeyedTable
from pinglake.streaming.progress import StreamConfig
from pinglake.workspace import Evictor

MANIFEST_GRACE_S = 600
MAX_DISORDER_S = 60

_DECISION_SCHEMA = (
    "object_key STRING, manifest_key STRING, status STRING, decided_at TIMESTAMP"
)


def ingest_request_stream(
    requests: DataFrame,
    zones: Zones,
    config: StreamConfig,
    precision: int = DEFAULT_PRECISION,
    evict: Evictor | None = None,
) -> StreamingQuery:
    """Run the ingestion job on each micro-batch of requests. The ingestion ledger makes requests idempotent."""
    return config.on_each_batch(
        requests, lambda batch_df, _: ingest(zones, batch_df, precision, evict)
    )


def ingest_on_arrival(
    spark: SparkSession,
    zones: Zones,
    config: StreamConfig,
    precision: int = DEFAULT_PRECISION,
    evict: Evictor | None = None,
    bucket: str = "landing",
) -> StreamingQuery:
    """Poll the landing folder and ingest each new archive. ``bucket`` is the folder's name in alerts.

    Spark's file source lists files in a single process, tracks every file name, and skips archives that are empty or
    whose names begin with an underscore. This job therefore uses a rate source purely as a trigger: on each
    micro-batch, tasks list the folder and the ledger identifies new archives. If storage events are available, use
    ``ingest_request_stream`` to avoid the listing altogether.
    """

    def poll_landing_folder(trigger_df: DataFrame, _: int) -> None:
        ingest(
            zones,
            build_requests_from_listing(zones.landed(trigger_df.sparkSession), bucket),
            precision,
            evict,
        )

    return config.on_each_batch(
        spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1),
        poll_landing_folder,
    )


class ManifestArrivalTracker:
    """Records once per archive whether its manifest arrived within the grace period: ``ready`` or ``timed_out``.

    The input has the ``object_key`` and ``modified_at`` of landed files. Rows may arrive out of order and are never
    dropped as late. An archive is decided when both files have been seen, or when another file lands more than
    ``max_disorder_s`` after its deadline. Per-feed state is persisted in a table, from which each micro-batch reads
    only its own feeds and those that are still pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        grace_s: int = MANIFEST_GRACE_S,
        max_disorder_s: int = MAX_DISORDER_S,
    ):
        self._spark = spark
        self._decisions = f"{location}/decisions"
        self._feeds = KeyedTable(
            spark, f"{location}/feeds", ["manifest_key"], clustered=True
        )
        self._grace_s = grace_s
        self._max_disorder_s = max_disorder_s

    def decisions(self) -> DataFrame:
        """Return all decisions recorded so far."""
        return (
            self._spark.read.schema(_DECISION_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self._decisions)
        )

    def start(self, landed_files: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start or resume the streaming query."""
        return config.on_each_batch(
            landed_files.select("object_key", "modified_at"), self._on_batch
        )

    def close(self) -> None:
        """Time out all pending archives. Call this after the stream has processed its last file."""
        next_version = self._feeds.next_version()
        empty_df = self._spark.createDataFrame([], _DECISION_SCHEMA).limit(0)
        self._store(
            self._decide(self._waiting(next_version - 1)) if next_version else empty_df,
            "closing",
        )

    def _waiting(self, batch_id: int) -> DataFrame:
        """Return pending archives. Every batch rewrites all of them, so only the last batch's changes are needed."""
        return self._feeds.changes(batch_id).filter(
            "archive_at IS NOT NULL AND decided_in IS NULL"
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_archive_expr = is_archive("object_key")
        arrivals = batch_df.filter(
            f"{is_archive_expr} OR {is_manifest('object_key')}"
        ).selectExpr(
            f"IF({is_archive_expr}, {manifest_key_for('object_key')}, object_key) AS manifest_key",
            f"IF({is_archive_expr}, object_key, NULL) AS object_key",
            f"IF({is_archive_expr}, modified_at, NULL) AS archive_at",
            f"IF({is_archive_expr}, NULL, modified_at) AS manifest_at",
            "int(NULL) AS decided_in",
        )
        if batch_id > 0:
            previous_state = self._feeds.read(
                among=arrivals.select("manifest_key"), before=batch_id
            )
            arrivals = arrivals.unionByName(previous_state).unionByName(
                self._waiting(batch_id - 1)
            )
        feeds = arrivals.groupBy("manifest_key").agg(
            *(F.min(name).alias(name) for name in arrivals.columns[1:])
        )

        latest_us = batch_df.selectExpr("unix_micros(max(modified_at))").first()[0]
        is_overdue = (
            F.expr(
                f"unix_micros({shift_timestamp('archive_at', self._grace_s + self._max_disorder_s)})"
            )
            < latest_us
        )
        is_resolved = (
            F.expr("archive_at IS NOT NULL AND manifest_at IS NOT NULL") | is_overdue
        )
        merged = self._feeds.merge(
            feeds.withColumn(
                "decided_in", F.coalesce("decided_in", F.when(is_resolved, batch_id))
            ),
            batch_id,
        )
        self._store(self._decide(merged.filter(f"decided_in = {batch_id}")), batch_id)

    def _store(self, decisions: DataFrame, batch_id: int | str) -> None:
        """Append decisions to a per-batch folder, so a retried batch is deduplicated against only its own output."""
        AppendOnlyTable(
            self._spark,
            f"{self._decisions}/{batch_id}",
            _DECISION_SCHEMA,
            ["object_key"],
        ).add(decisions)

    def _decide(self, feeds: DataFrame) -> DataFrame:
        deadline = shift_timestamp("archive_at", self._grace_s)
        return feeds.selectExpr(
            "object_key",
            "manifest_key",
            f"IF(manifest_at <= {deadline}, 'ready', 'timed_out') AS status",
            f"IF(manifest_at <= {deadline}, greatest(archive_at, manifest_at), {deadline}) AS decided_at",
        )
