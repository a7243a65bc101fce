"""Data layouts that avoid full scans: a partition index by intersection and a copy clustered by position."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.geo import (
    DEFAULT_PRECISION,
    grid_index,
    is_valid_position,
    z_value,
)
from pinglake.functions.text import literal, is_in
from pinglake.operators.privacy import coarsen_coordinates
from pinglake.operators.skew import SALT, row_salt_expr
from pinglake.sources.curated import MAX_ROWS_PER_FILE, CuratedTable
from pinglake.sources.parquet import save
from pinglake.sources.partition_index import PartitionIndex


class BoundingBox(NamedTuple):
    """A map viewport in degrees, with inclusive bounds. It crosses the antimeridian if ``west > east``."""

    south: float
    north: float
    west: float
    east: float

    def condition(self) -> str:
        """Return a SQL predicate of simple comparisons that can be pushed down to Parquet file and page statistics."""
        lon_operator = "OR" if self.west > self.east else "AND"
        return (
            f"(lat >= {self.south}D AND lat <= {self.north}D"
            f" AND (lon >= {self.west}D {lon_operator} lon <= {self.east}D) AND abs(lon) <= 180)"
        )


def intersection_index(table: CuratedTable) -> PartitionIndex:
    """Return the index that maps each intersection to the partitions containing it."""
    return PartitionIndex(table, "intersection_id")


def lookup_pings(table: CuratedTable, intersection_ids: Sequence[str]) -> DataFrame:
    """Return the pings for the given intersections, using the index to list and read only matching partitions."""
    lookup_keys = table.spark.createDataFrame(
        pa.table({"intersection_id": pa.array(intersection_ids, pa.string())})
    )
    partitions = intersection_index(table).partitions_holding(lookup_keys)
    return table.read(partitions).filter(is_in("intersection_id", intersection_ids))


def write_clustered(
    pings: DataFrame,
    location: str,
    precision: int = DEFAULT_PRECISION,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Write coarsened pings Z-ordered by grid cell, adding ``y``, ``x`` and ``z_value``, and return the table.

    Pings without a valid position have nulls in those columns and sort first. A salt breaks ties in the range
    partitioning, so a skewed cell is spread over adjacent tasks while file ranges overlap only at their boundaries.
    """
    scale = 10**precision
    cells = pings.selectExpr(
        "*",
        f"IF({is_valid_position()}, {grid_index('lat', precision)} + {90 * scale}, NULL) AS y",
        f"IF({is_valid_position()}, {grid_index('lon', precision)} + {180 * scale}, NULL) AS x",
    )
    df = coarsen_coordinates(cells, precision).selectExpr(
        "*", f"{z_value('x', 'y', (360 * scale).bit_length())} AS z_value"
    )
    salted = df.withColumn(SALT, F.expr(row_salt_expr(df, 2**30)))
    ordered = (
        salted.repartitionByRange("z_value", SALT)
        .drop(SALT)
        .sortWithinPartitions("z_value")
    )
    return save(ordered, location, maxRecordsPerFile=max_rows_per_file)


def filter_by_bounding_boxes(
    clustered: DataFrame, boxes: Mapping[str, BoundingBox]
) -> DataFrame:
    """Return the pings in each box, labelled with ``box_name``, using a single scan with data skipping."""
    name_exprs = ", ".join(
        f"IF({box.condition()}, {literal(name)}, NULL)" for name, box in boxes.items()
    )
    filtered = clustered.filter(
        " OR ".join(box.condition() for box in boxes.values()) or "false"
    )
    return filtered.selectExpr(
        f"explode(CAST(array({name_exprs}) AS ARRAY<STRING>)) AS box_name", "*"
    ).dropna(subset=["box_name"])
