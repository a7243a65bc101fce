"""Split pings into clean and rejected tables based on data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.operators.register import with_quality_faults
from pinglake.sources.parquet import save


def split_by_quality(
    pings: DataFrame, intersections: DataFrame, location: str
) -> DataFrame:
    """Write valid pings to ``<location>/quality=clean`` and invalid pings, with their faults, to ``quality=rejects``.

    Both partitions are written in a single pass, so every row ends up in exactly one. Returns them as one table.
    """
    checked_pings = with_quality_faults(pings, intersections).selectExpr(
        "*", "nvl2(faults, 'rejects', 'clean') AS quality"
    )
    return save(checked_pings, location, partitionBy="quality")


def compute_fault_shares(checked_pings: DataFrame) -> DataFrame:
    """Return the ping count per agency and fault (including ``clean``), and its share of the agency's total."""
    fault_counts = checked_pings.groupBy("agency", "faults").count()
    return (
        fault_counts.selectExpr(
            "*", "sum(count) OVER (PARTITION BY agency) AS agency_rows"
        )
        .selectExpr("*", "explode(nvl(faults, array('clean'))) AS fault")
        .groupBy("agency", "fault")
        .agg(
            F.expr("sum(count) AS ping_count"),
            F.expr("sum(count) / max(agency_rows) AS share"),
        )
    )
