"""H3 hexagonal grid indexing, implemented with native Spark expressions only.

The grid is a hexagonal lattice on each face of an icosahedron. A position is projected onto its face and snapped to
the lattice. Its index consists of its base cell plus one child digit per resolution.
"""

import math
from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinglake.functions.geo import unit_vector, is_valid_position

# H3 grid definition. Per face, in radians: the latitude and longitude of its centre and the bearing of its i axis.
_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)
# Home face of each base cell, numbered from north to south. A cell's digits are relative to that face's axes.
_HOME_FACES = """
    1 2 1 2 0 1 1 2 0 2 1 1 3 3 11 4 0 6 0 2 7 2 0 6 10 6 3 11 4 3 0 4 5 0 7 11 7 10 12 6 7
    4 3 3 4 6 11 8 5 14 5 12 10 4 12 7 11 10 13 10 11 9 8 6 8 9 14 5 16 8 5 12 7 12 10 9 13 16 15 15 16 14
    13 5 8 14 9 14 17 12 16 17 15 16 9 15 13 8 13 17 19 14 19 17 13 17 16 9 15 15 18 18 19 17 19 18 18 19 19 18 19 18"""
# The digits of a cell's six neighbours, counterclockwise from the i axis, and of a pentagon's five from its home face.
_HEXAGON_DIGITS = (4, 6, 2, 3, 1, 5)
_PENTAGON_DIGITS = (3, 5, 4, 6, 2)

_BASE_SPACING = (3 - math.sqrt(5)) / 2
_ODD_RESOLUTION_ROTATION = math.asin(math.sqrt(3 / 28))
_MAX_RESOLUTION = 15
_LATTICE_COLUMNS = ("_face", "_i", "_j")
_BASE_LATTICE_POINTS = list(product(range(-2, 3), repeat=2))


def _face_transform(face: int, resolution: int) -> np.ndarray:
    """Return the matrix that maps lattice coordinates ``(i, j, 1)`` to a point on the face's tangent plane."""
    lat, lon, bearing = _FACES[face]
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    east = np.array([-math.sin(lon), math.cos(lon), 0])
    north = np.cross(centre, east)
    bearing -= _ODD_RESOLUTION_ROTATION * (resolution % 2)
    spacing = _BASE_SPACING / math.sqrt(7) ** resolution
    axes = [
        spacing * (north * math.cos(b) + east * math.sin(b))
        for b in (bearing, bearing - 2 * math.pi / 3)
    ]
    return np.column_stack([*axes, centre])


def _face_transforms(resolution: int) -> list[np.ndarray]:
    return [_face_transform(face, resolution) for face in range(len(_FACES))]


def _ccw_angle_in_turns(pivot: np.ndarray, start: np.ndarray, end: np.ndarray) -> float:
    """Return the counterclockwise angle from ``start`` to ``end``, viewed from above ``pivot``, in full turns."""
    start = np.cross(pivot, start)
    end = np.cross(pivot, end)
    return math.atan2(np.cross(start, end) @ pivot, start @ end) / math.tau


@cache
def _build_base_cell_table() -> list[list[int]]:
    """Build a lookup table from face and lattice point to the base cell and a rotation factor per leading digit.

    Digits are residues modulo 7, so a 60-degree rotation is a multiplication. A pentagon has only five sectors,
    so its rotation depends on the sector, which the leading digit identifies.
    """
    transforms = _face_transforms(0)
    points = {
        (f, i, j): matrix @ (i, j, 1)
        for f, matrix in enumerate(transforms)
        for i, j in _BASE_LATTICE_POINTS
    }
    points = {coords: point / np.linalg.norm(point) for coords, point in points.items()}
    on_face = (
        point
        for (_, i, j), point in points.items()
        if max(i + j, j - 2 * i, i - 2 * j) <= 2
    )
    centres = np.array(
        sorted({round(p[2], 6): p for p in on_face}.values(), key=lambda p: -p[2])
    )

    table = []
    for (face, _, _), point in points.items():
        base_cell = int(np.argmax(centres @ point))
        pivot, local, home = (
            centres[base_cell],
            transforms[face],
            transforms[int(_HOME_FACES.split()[base_cell])],
        )
        if sum(pivot @ matrix[:, 2] > 0.79 for matrix in transforms) == len(
            _PENTAGON_DIGITS
        ):
            inward_direction = round(
                6 * _ccw_angle_in_turns(pivot, local[:, 0], local[:, 2])
            )
            sector = round(5 * _ccw_angle_in_turns(pivot, home[:, 2], local[:, 2]))
            rotated = [
                _PENTAGON_DIGITS[(sector + (n - inward_direction + 3) % 6 - 3) % 5]
                for n in range(6)
            ]
        else:
            rotated = [
                _HEXAGON_DIGITS[
                    (n + round(6 * _ccw_angle_in_turns(pivot, home[:, 0], local[:, 0])))
                    % 6
                ]
                for n in range(6)
            ]
        factors = {
            old: new * pow(old, -1, 7) % 7 for old, new in zip(_HEXAGON_DIGITS, rotated)
        }
        table.append([base_cell, *(factors[digit] for digit in range(1, 7))])
    return table


def _table(rows: np.ndarray | list, element_type: str) -> str:
    """Return SQL for a constant nested array, encoded as JSON so that it is a single node in the query plan."""
    return f"from_json('{np.asarray(rows).tolist()}', 'ARRAY<ARRAY<{element_type}>>')"


def _apply_face_matrix(
    matrices: list[np.ndarray], vector: tuple[str, str, str]
) -> list[str]:
    """Return SQL for the three components of ``matrices[_face] @ vector``, using each row's ``_face``."""
    matrix = f"{_table([m.ravel() for m in matrices], 'DOUBLE')}[_face]"
    return [
        "(" + " + ".join(f"{matrix}[{3 * r + c}] * {vector[c]}" for c in range(3)) + ")"
        for r in range(3)
    ]


def _snap_to_lattice(points: DataFrame, resolution: int) -> DataFrame:
    """Add ``_LATTICE_COLUMNS``: the nearest face and the nearest lattice point on it."""
    if not 0 <= resolution <= _MAX_RESOLUTION:
        raise ValueError(f"The resolution must be from 0 to {_MAX_RESOLUTION}")
    transforms = _face_transforms(resolution)
    dot_products = ", ".join(
        f"{m[0, 2]}D * _x + {m[1, 2]}D * _y + {m[2, 2]}D * _z" for m in transforms
    )
    u, v, depth = _apply_face_matrix(
        [np.linalg.inv(matrix) for matrix in transforms], ("_x", "_y", "_z")
    )
    projected = (
        points.selectExpr(
            "*",
            *(
                f"{axis} AS _{name}"
                for axis, name in zip(unit_vector("lat", "lon"), "xyz")
            ),
        )
        .selectExpr("*", f"array({dot_products}) AS _nearness")
        .selectExpr(
            "*", "int(array_position(_nearness, array_max(_nearness))) - 1 AS _face"
        )
        .selectExpr("*", f"{u} / {depth} AS _u", f"{v} / {depth} AS _v")
    )
    # Three families of parallel lines divide the plane into triangles, six of which make up each hexagon.
    return projected.selectExpr(
        *points.columns,
        "_face",
        "floor((floor(_u + _v) + floor(2 * _u - _v) + 2) / 3) AS _i",
        "floor((floor(_u + _v) + floor(2 * _v - _u) + 2) / 3) AS _j",
    )


def _parent_cell_expr(a: int, b: int, c: int, d: int) -> str:
    """Return SQL for ``cell``'s parent, with axes (a, c) and (b, d) in the child lattice, prepending the digit."""
    i = f"bigint(rint(({d} * cell.i - ({b}) * cell.j) / 7))"
    j = f"bigint(rint(({a} * cell.j - ({c}) * cell.i) / 7))"
    digit = f"pmod(4 * cell.i + 2 * cell.j - ({4 * a + 2 * c}) * {i} - ({4 * b + 2 * d}) * {j}, 7)"
    return f"struct({i} AS i, {j} AS j, concat(array({digit}), cell.digits) AS digits)"


def _resolve_cell_ids(snapped: DataFrame, resolution: int) -> DataFrame:
    """Replace ``_LATTICE_COLUMNS`` with ``cell_id``, ``cell_lat`` and ``cell_lon``."""
    ancestor_expr = f"""aggregate(
        array_remove(sequence({resolution}, 0), 0),
        struct(_i AS i, _j AS j, CAST(array() AS ARRAY<BIGINT>) AS digits),
        (cell, level) -> IF(level % 2 = 1, {_parent_cell_expr(2, 1, -1, 3)}, {_parent_cell_expr(3, -1, 1, 2)})
    )"""
    # Index bit layout, from high to low: mode, resolution, base cell and 15 digits (unused digits are set to 7).
    fixed_bits = (
        1 << 59 | resolution << 52 | (1 << 3 * (_MAX_RESOLUTION - resolution)) - 1
    )
    cell_bits = "aggregate(_top.digits, _base[0], (bits, digit) -> 8 * bits + digit * _factor % 7)"
    x, y, z = _apply_face_matrix(_face_transforms(resolution), ("_i", "_j", "1"))
    return (
        snapped.selectExpr("*", f"{ancestor_expr} AS _top")
        .selectExpr(
            "*",
            f"{_table(_build_base_cell_table(), 'BIGINT')}[int(25 * _face + 5 * _top.i + _top.j + 12)] AS _base",
        )
        .selectExpr(
            "*", "_base[int(nvl(get(array_remove(_top.digits, 0), 0), 1))] AS _factor"
        )
        .selectExpr(
            f"translate(hex({fixed_bits}L | shiftleft({cell_bits}, {45 - 3 * resolution})), 'ABCDEF', 'abcdef') AS cell_id",
            f"degrees(atan2({z}, hypot({x}, {y}))) AS cell_lat",
            f"degrees(atan2({y}, {x})) AS cell_lon",
            *snapped.drop(*_LATTICE_COLUMNS).columns,
        )
    )


def with_hex_cell(points: DataFrame, resolution: int) -> DataFrame:
    """Add ``cell_id`` (the standard hexadecimal H3 index) and the cell centre to rows with a valid position."""
    return _resolve_cell_ids(_snap_to_lattice(points, resolution), resolution)


def hex_density(pings: DataFrame, resolution: int = 9) -> DataFrame:
    """Return each H3 cell's centre, ping count and incident count. Cells are about 350 m across at resolution 9.

    Pings are pre-aggregated by lattice point, so the index is computed once per cell, or twice on a face edge.
    """
    grouped = _snap_to_lattice(pings.filter(is_valid_position()), resolution).groupBy(
        *_LATTICE_COLUMNS
    )
    counts = grouped.agg(
        F.expr("count(*) AS pings"), F.expr("count(incident_type) AS incidents")
    )
    return (
        _resolve_cell_ids(counts, resolution)
        .groupBy("cell_id")
        .agg(
            F.expr("round(min(cell_lat), 6) AS cell_lat"),
            F.expr("round(min(cell_lon), 6) AS cell_lon"),
            F.expr("sum(pings) AS ping_count"),
            F.expr("sum(incidents) AS incident_count"),
        )
    )
