"""Device erasure requests. Coarsened pings still contain device IDs and exact times, so they are personal data."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.geo import DEFAULT_PRECISION
from pinglake.operators.heatmaps import heatmap
from pinglake.plans.curate import write_heatmap
from pinglake.sources.curated import (
    PARTITION_COLUMNS,
    CuratedTable,
    collect_partition_ids,
)
from pinglake.workspace import materialize


def erase_devices(
    table: CuratedTable, device_ids: Collection[int], precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Delete all pings for the given devices and rebuild the table's heatmap from all remaining pings.

    Only affected partitions are rewritten, and erased pings are never written to intermediate storage. This is a no-op
    if no pings match. Returns ``erased_count`` per ``intersection_id``. Landing, staging, quarantine, stream
    checkpoints and the journals of crashed jobs are not modified; they need their own retention policy.
    """
    table.recover()
    should_erase = F.coalesce(F.col("device_id").isin(list(device_ids)), F.lit(False))
    erased_counts = materialize(
        table.read()
        .filter(should_erase)
        .groupBy("intersection_id", *PARTITION_COLUMNS)
        .count()
    )
    if partitions := collect_partition_ids(erased_counts):
        # Write the heatmap first: if the job fails between the writes, a retry still finds the pings and repeats both.
        write_heatmap(heatmap(table.read().filter(~should_erase), precision), table.uri)
        table.replace(partitions, table.read(partitions).filter(~should_erase))
    return erased_counts.groupBy("intersection_id").agg(
        F.expr("sum(count) AS erased_count")
    )
