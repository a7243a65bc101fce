"""Tests for the hexagonal grid against published H3 indexes and grid invariants."""

import math

import pytest

from pinglake.functions.geo import distance_m, is_valid_position
from pinglake.operators.hexagons import with_hex_cell
from pinglake.queries.maps import hex_cell_heatmap
from pinglake.sources.tables import read_table

PENTAGONS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}


def generate_sphere_points(spark, num_points: int):
    """Generate evenly distributed points on the sphere using a Fibonacci lattice."""
    golden_angle = 180 * (3 - math.sqrt(5))
    return spark.range(num_points).selectExpr(
        f"degrees(asin((2 * id + 1) / {num_points} - 1)) AS lat",
        f"pmod(id * {golden_angle}D, 360) - 180 AS lon",
    )


@pytest.mark.parametrize(
    ("lat", "lon", "resolution", "cell_id"),
    [
        (37.7752702151959, -122.418307270836, 9, "8928308280fffff"),
        (37.769377, -122.388903, 9, "89283082e73ffff"),
        (0.0, 0.0, 9, "89754e64993ffff"),
        (37.3615593, -122.0553238, 7, "87283472bffffff"),
        (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
        (90.0, 0.0, 0, "8001fffffffffff"),
        (-90.0, 0.0, 0, "80f3fffffffffff"),
    ],
)
def test_cell_id_matches_published_h3_index(spark, lat, lon, resolution, cell_id):
    point_df = spark.range(1).selectExpr(f"{lat}D AS lat", f"{lon}D AS lon")
    assert with_hex_cell(point_df, resolution).first().cell_id == cell_id


@pytest.mark.parametrize("resolution", [2, 3])
def test_global_grid_contains_exactly_the_valid_cells(spark, resolution):
    cells = (
        with_hex_cell(generate_sphere_points(spark, 400_000), resolution)
        .groupBy("cell_id")
        .agg({"cell_lat": "stddev"})
        .collect()
    )
    assert len(cells) == 2 + 120 * 7**resolution
    for cell_id, cell_lat_stddev in cells:
        index = int(cell_id, 16)
        digits = f"{index % 8**15:015o}"[:resolution]
        assert index >> 45 & 127 not in PENTAGONS or not digits.lstrip("0").startswith(
            "1"
        )
        assert (cell_lat_stddev or 0) < 0.1


def test_every_point_is_near_its_cell_center(spark):
    cells_df = with_hex_cell(generate_sphere_points(spark, 100_000), 9)
    assert (
        150
        < cells_df.selectExpr(
            f"max({distance_m('lat', 'lon', 'cell_lat', 'cell_lon')})"
        ).first()[0]
        < 225
    )


def test_heatmap_counts_all_pings_with_valid_coordinates(spark, data_dir):
    valid_count = (
        read_table(spark, data_dir, "pings").filter(is_valid_position()).count()
    )
    assert (
        sum(row.ping_count for row in hex_cell_heatmap(spark, data_dir).collect())
        == valid_count
    )
