"""SparkSession creation, plus helpers for managing session settings and influencing the optimizer."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Static settings that can only be set at session startup.
_STARTUP_SETTINGS = {
    # Multi-step jobs repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A join partition is split when it exceeds both five times the median and 256 MiB.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pings compress so well that even a small shuffle has enough rows to keep every core busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Maps (session, setting) to the original value followed by each active override, oldest first.
_conf_overrides: dict[tuple[object, str], dict[object, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session, applying ``DEFAULT_SETTINGS`` for keys not set by the cluster or ``overrides``.

    Job results do not depend on these settings.
    """
    builder = SparkSession.builder.appName("pinglake").config(
        map={**_STARTUP_SETTINGS, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    key = (spark._jsparkSession, name)
    token = object()
    with _conf_overrides_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        values_by_token = _conf_overrides.setdefault(key, {None: previous_value})
        values_by_token[token] = value
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del values_by_token[token]
            *older_values, latest_value = values_by_token.values()
            if not older_values:
                del _conf_overrides[key]
            if latest_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, latest_value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block.

    Contexts in different threads may exit in any order. The most recent active override takes precedence, and the
    original values are restored when the last context exits.
    """
    with ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the task count for a shuffle: one per core or, on a cluster, the shuffle partition setting if larger."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1))
    )


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``, which is based on its source file sizes."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether ``frame`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(frame)
        <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def ensure_min_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give each core a split, ahead of expensive per-row work.

    Large inputs are returned unchanged to avoid an expensive shuffle.
    """
    spark = frame.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        frame.repartition(cores)
        if estimate_size_bytes(frame) < spark._jconf.filesMaxPartitionBytes()
        else frame
    )


def with_column_no_pushdown(frame: DataFrame, expression: str, name: str) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines the expression into a filter once for every reference to the column. Spark cannot push
    such a filter through a generator, so a single-row ``explode`` serves as an optimization barrier.
    """
    computed = frame.selectExpr("*", f"{expression} AS _costly")
    return computed.selectExpr("*", f"explode(array(_costly)) AS {name}").drop(
        "_costly"
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
