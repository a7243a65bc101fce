"""Checkpoint, trigger and state store configuration for resumable streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pinglake.session import settings, task_count
from pinglake.sources.files import Folder
from pinglake.sources.parquet import NO_CHECKSUM_FILES

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STREAM_DEFAULTS = {
    # State is unbounded without a watermark, so keep it on disk rather than the heap and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# For file: URIs, the default checkpoint manager spawns several processes for each small file that it writes.
_CHECKPOINT_FILE_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)
_FILE_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": _CHECKPOINT_FILE_MANAGER,
    **NO_CHECKSUM_FILES,
}


@dataclass(frozen=True)
class StreamConfig:
    """A streaming query's checkpoint location and trigger interval, such as ``"5 seconds"``.

    Without an ``interval``, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query defined by ``writer``. State settings already set on the session override the defaults."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        is_file_uri = Folder(self.checkpoint).uri.startswith("file:")
        defaults = _STREAM_DEFAULTS | (_FILE_CHECKPOINT_DEFAULTS if is_file_uri else {})
        state_conf = {
            name: spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }
        with settings(
            spark,
            {**state_conf, "spark.sql.shuffle.partitions": str(task_count(spark))},
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def on_each_batch(
        self, df: DataFrame, batch_fn: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start a query that calls an idempotent ``batch_fn`` with each micro-batch's new or updated rows and ID."""
        return self.start(
            df.sparkSession, df.writeStream.outputMode("update").foreachBatch(batch_fn)
        )
