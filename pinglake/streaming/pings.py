"""Streaming jobs for pings: a live heatmap, deduplicated curation, and volume spike detection."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinglake.functions.geo import DEFAULT_PRECISION
from pinglake.operators.heatmaps import heatmap_aggregates
from pinglake.plans.curate import curated_rows
from pinglake.sources.curated import CuratedTable
from pinglake.sources.stored import KeyedTable
from pinglake.streaming.progress import StreamConfig

# Rows that match on these columns are duplicates, regardless of their source feed.
DEDUP_COLUMNS = [
    "ping_id",
    "device_id",
    "event_ts",
    "lat",
    "lon",
    "intersection_id",
    "region",
]


class LiveHeatmap:
    """Maintains a running heatmap of all pings. Each micro-batch upserts only the intersections that changed."""

    def __init__(
        self, spark: SparkSession, location: str, precision: int = DEFAULT_PRECISION
    ):
        self.table = KeyedTable(spark, location, ["intersection_id"])
        self._precision = precision

    def start(self, pings: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start or resume the streaming query."""
        totals = pings.groupBy("intersection_id").agg(
            *heatmap_aggregates(self._precision),
            F.expr("max(received_at) AS last_received_at"),
        )
        return config.on_each_batch(totals, self.table.merge)


class HotWindows:
    """Emits an intersection's sliding window as soon as it contains at least ``threshold`` pings."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        threshold: int = 20,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        self.table = KeyedTable(spark, location, ["intersection_id", "window_start"])
        self._threshold = threshold
        self._window = F.window("event_ts", length, slide)

    def start(self, pings: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start or resume the streaming query."""
        hot_windows = (
            pings.filter("intersection_id IS NOT NULL AND event_ts IS NOT NULL")
            .groupBy("intersection_id", self._window)
            .agg(
                F.expr("count(*) AS ping_count"),
                F.expr("count(incident_type) AS incident_count"),
            )
            .filter(f"ping_count >= {self._threshold}")
            .selectExpr(
                "intersection_id",
                "window.start AS window_start",
                "ping_count",
                "incident_count",
            )
        )
        return config.on_each_batch(hot_windows, self.table.merge)


class DeduplicatingCurator:
    """Appends the first occurrence of each ping to a curated table and drops duplicates, however late they arrive.

    The table remains plain Parquet, compatible with the maintenance jobs. The checkpoint contains exact coordinates,
    so it needs the same protection as the landing folder.
    """

    def __init__(
        self, spark: SparkSession, location: str, precision: int = DEFAULT_PRECISION
    ):
        self.table = CuratedTable(spark, location)
        self._precision = precision

    def start(self, pings: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start or resume the streaming query."""
        stream_id = hashlib.sha256(config.checkpoint.encode()).hexdigest()[:12]
        # State store keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
        normalized = pings.withColumns(
            {axis: F.expr(f"{axis} + 0D") for axis in ("lat", "lon")}
        )
        curated = curated_rows(
            normalized.dropDuplicates(DEDUP_COLUMNS), self._precision
        )
        return config.on_each_batch(
            curated,
            lambda df, batch_id: self.table.append_once(df, f"{stream_id}-{batch_id}"),
        )
