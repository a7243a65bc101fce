"""Curation job: coarsen pings, append them to the curated table and overwrite its heatmap."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.geo import DEFAULT_PRECISION
from pinglake.operators.heatmaps import heatmap
from pinglake.operators.partitions import with_partition_columns
from pinglake.operators.privacy import coarsen_coordinates
from pinglake.session import cached
from pinglake.sources.curated import CuratedTable
from pinglake.sources.lines import read_lines
from pinglake.sources.parquet import save
from pinglake.sources.ping_json import PING_COLUMNS, parse_pings


def curated_rows(pings: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Prepare typed pings for storage by coarsening their coordinates and adding partition columns."""
    return with_partition_columns(coarsen_coordinates(pings, precision))


def curated_lines(
    lines: DataFrame, source_key_column: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Return one curated row per non-blank line, with ``source_key`` taken from ``source_key_column``.

    The raw text is always dropped, even for malformed lines, because it may contain exact coordinates.
    """
    return curated_rows(
        parse_pings(lines).selectExpr(
            *PING_COLUMNS, f"{source_key_column} AS source_key"
        ),
        precision,
    )


def heatmap_location(target: str) -> str:
    """Return the heatmap path. It is a sibling of the curated table, so table scans do not include it."""
    return f"{target.rstrip('/')}_heatmap"


def write_heatmap(heatmap_df: DataFrame, target: str) -> DataFrame:
    """Overwrite the entire heatmap of the curated table ``target`` and return the saved result."""
    return save(heatmap_df, heatmap_location(target), mode="overwrite")


def curate(
    spark: SparkSession,
    source: str,
    target: str,
    precision: int = DEFAULT_PRECISION,
    file_filter: str = "true",
    folder_filter: Callable[[str], bool] | None = None,
) -> None:
    """Curate the JSON Lines files under ``source`` into the table ``target``, parsing each line once.

    Rows are appended to the table, while the heatmap covers only this run. The filters are passed to ``read_lines``.
    """
    lines = read_lines(spark, source, file_filter, folder_filter)
    with cached(curated_lines(lines, "file_key", precision)) as curated_df:
        CuratedTable(spark, target).append(curated_df)
        write_heatmap(heatmap(curated_df, precision), target)
