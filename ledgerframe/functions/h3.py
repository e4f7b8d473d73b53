"""H3 cell indexes: parsing, validity, resolution, parents and cell centres.

An H3 cell index is a 64-bit integer written as hexadecimal text. Its fields:
bit 63 reserved (0), bits 59-62 mode (1 for a cell), bits 56-58 reserved (0),
bits 52-55 resolution, bits 45-51 base cell (0-121), then fifteen 3-bit digits,
digit 1 in bits 42-44. Digits up to the resolution are 0-6, the rest are 7, and
below the 12 pentagon base cells the first non-zero digit may not be 1.

All of it is column expressions. A centre is found by walking the digits over the face of
the icosahedron that the base cell lies on, crossing to the next face where the walk leaves
it, and projecting the place onto the globe. ``with_centroids`` does so for the *distinct*
cells of a frame and joins the result back, so each cell is decoded once however many rows
name it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# --- Index arithmetic ------------------------------------------------------------

PENTAGON_BASE_CELLS = [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]

_HEX = r"^[0-9a-fA-F]{1,16}\z"


def parse_index(text: Column) -> Column:
    """Hexadecimal text (either case, nothing else) to a long; NULL for anything else.

    Values with the top bit set do not fit a signed long and give NULL; no valid
    cell has that bit set.
    """
    return F.when(text.rlike(_HEX), F.conv(text, 16, 10).try_cast(T.LongType()))


def _field(idx: Column, shift: int, mask: int) -> Column:
    return F.shiftright(idx, shift).bitwiseAND(F.lit(mask))


def resolution(idx: Column) -> Column:
    return _field(idx, 52, 0xF).cast(T.IntegerType())


def base_cell(idx: Column) -> Column:
    return _field(idx, 45, 0x7F).cast(T.IntegerType())


def _digit(idx: Column, r: int) -> Column:
    """Digit ``r`` (1-15) of an index."""
    return F.shiftright(idx, (15 - r) * 3).bitwiseAND(F.lit(7))


def _digits_ok(idx: Column) -> Column:
    res = resolution(idx)
    ok = F.lit(True)
    for r in range(1, 16):
        d = _digit(idx, r)
        ok = ok & F.when(res >= r, d < 7).otherwise(d == 7)
    return ok


def _first_nonzero_digit(idx: Column) -> Column:
    res = resolution(idx)
    return F.coalesce(*[F.when((res >= r) & (_digit(idx, r) != 0), _digit(idx, r)) for r in range(1, 16)], F.lit(0))


def is_valid_cell(idx: Column) -> Column:
    """True when a parsed index is a valid H3 cell; false for NULL."""
    ok = (
        idx.isNotNull()
        & (F.shiftright(idx, 63).bitwiseAND(F.lit(1)) == 0)
        & (_field(idx, 59, 0xF) == 1)
        & (_field(idx, 56, 0x7) == 0)
        & (base_cell(idx) < 122)
        & _digits_ok(idx)
        & ~(base_cell(idx).isin(PENTAGON_BASE_CELLS) & (_first_nonzero_digit(idx) == 1))
    )
    return F.coalesce(ok, F.lit(False))


def parent(idx: Column, res: Column) -> Column:
    """The ancestor at resolution ``res`` (not above the index's own resolution).

    Powers of two below 2**53 are exact in a double, so the masks are computed
    with ``pow`` and cast back to long.
    """
    low_bits = F.pow(F.lit(2.0), (F.lit(15) - res) * 3).cast(T.LongType()) - F.lit(1)
    cleared = idx.bitwiseAND(F.lit(~(0xF << 52)))
    with_res = cleared.bitwiseOR(res.cast(T.LongType()) * F.lit(1 << 52))
    return with_res.bitwiseOR(low_bits)


def to_hex(idx: Column) -> Column:
    """Index to lower-case hexadecimal text without leading zeros."""
    return F.lower(F.hex(idx))


# --- Cell centres ----------------------------------------------------------------

# Centres of the 20 icosahedron faces as (latitude, longitude) in radians.
FACE_CENTER_GEO = np.array(
    [
        [0.803582649718989942, 1.248397419617396099],
        [1.307747883455638156, 2.536945009877921159],
        [1.054751253523952054, -1.347517358900396623],
        [0.600191595538186799, -0.450603909469755746],
        [0.491715428198773866, 0.401988202911306943],
        [0.172745327415618701, 1.678146885280433686],
        [0.605929321571350690, 2.953923329812411617],
        [0.427370518328979641, -1.888876200336285401],
        [-0.079066118549212831, -0.733429513380867741],
        [-0.230961644455383637, 0.506495587332349035],
        [0.079066118549212831, 2.408163140208925497],
        [0.230961644455383637, -2.635097066257444203],
        [-0.172745327415618701, -1.463445768309359553],
        [-0.605929321571350690, -0.187669323777381622],
        [-0.427370518328979641, 1.252716453253507838],
        [-0.600191595538186799, 2.690988744120037492],
        [-0.491715428198773866, -2.739604450678486295],
        [-0.803582649718989942, -1.893195233972397139],
        [-1.307747883455638156, -0.604647643711872080],
        [-1.054751253523952054, 1.794075294689396615],
    ]
)

# Azimuth in radians from each face centre of the face's Class II i-axis.
FACE_AXIS_AZ_I = np.array(
    [
        5.619958268523939882,
        5.760339081714187279,
        0.780213654393430055,
        0.430469363979999913,
        6.130269123335111400,
        2.692877706530642877,
        2.982963003477243874,
        3.532912002790141181,
        3.494305004259568154,
        3.003214169499538391,
        5.930472956509811562,
        0.138378484090254847,
        0.448714947059150361,
        0.158629650112549365,
        5.891865957979238535,
        2.711123289609793325,
        3.294508837434268316,
        3.804819692245439833,
        3.664438879055192436,
        2.361378999196363184,
    ]
)

# Home face and IJK coordinates of each of the 122 base cells, in base cell order.
BASE_CELL_HOME = np.array(
    [
        [1, 1, 0, 0], [2, 1, 1, 0], [1, 0, 0, 0], [2, 1, 0, 0], [0, 2, 0, 0],
        [1, 1, 1, 0], [1, 0, 0, 1], [2, 0, 0, 0], [0, 1, 0, 0], [2, 0, 1, 0],
        [1, 0, 1, 0], [1, 0, 1, 1], [3, 1, 0, 0], [3, 1, 1, 0], [11, 2, 0, 0],
        [4, 1, 0, 0], [0, 0, 0, 0], [6, 0, 1, 0], [0, 0, 0, 1], [2, 0, 1, 1],
        [7, 0, 0, 1], [2, 0, 0, 1], [0, 1, 1, 0], [6, 0, 0, 1], [10, 2, 0, 0],
        [6, 0, 0, 0], [3, 0, 0, 0], [11, 1, 0, 0], [4, 1, 1, 0], [3, 0, 1, 0],
        [0, 0, 1, 1], [4, 0, 0, 0], [5, 0, 1, 0], [0, 0, 1, 0], [7, 0, 1, 0],
        [11, 1, 1, 0], [7, 0, 0, 0], [10, 1, 0, 0], [12, 2, 0, 0], [6, 1, 0, 1],
        [7, 1, 0, 1], [4, 0, 0, 1], [3, 0, 0, 1], [3, 0, 1, 1], [4, 0, 1, 0],
        [6, 1, 0, 0], [11, 0, 0, 0], [8, 0, 0, 1], [5, 0, 0, 1], [14, 2, 0, 0],
        [5, 0, 0, 0], [12, 1, 0, 0], [10, 1, 1, 0], [4, 0, 1, 1], [12, 1, 1, 0],
        [7, 1, 0, 0], [11, 0, 1, 0], [10, 0, 0, 0], [13, 2, 0, 0], [10, 0, 0, 1],
        [11, 0, 0, 1], [9, 0, 1, 0], [8, 0, 1, 0], [6, 2, 0, 0], [8, 0, 0, 0],
        [9, 0, 0, 1], [14, 1, 0, 0], [5, 1, 0, 1], [16, 0, 1, 1], [8, 1, 0, 1],
        [5, 1, 0, 0], [12, 0, 0, 0], [7, 2, 0, 0], [12, 0, 1, 0], [10, 0, 1, 0],
        [9, 0, 0, 0], [13, 1, 0, 0], [16, 0, 0, 1], [15, 0, 1, 1], [15, 0, 1, 0],
        [16, 0, 1, 0], [14, 1, 1, 0], [13, 1, 1, 0], [5, 2, 0, 0], [8, 1, 0, 0],
        [14, 0, 0, 0], [9, 1, 0, 1], [14, 0, 0, 1], [17, 0, 0, 1], [12, 0, 0, 1],
        [16, 0, 0, 0], [17, 0, 1, 1], [15, 0, 0, 1], [16, 1, 0, 1], [9, 1, 0, 0],
        [15, 0, 0, 0], [13, 0, 0, 0], [8, 2, 0, 0], [13, 0, 1, 0], [17, 1, 0, 1],
        [19, 0, 1, 0], [14, 0, 1, 0], [19, 0, 1, 1], [17, 0, 1, 0], [13, 0, 0, 1],
        [17, 0, 0, 0], [16, 1, 0, 0], [9, 2, 0, 0], [15, 1, 0, 1], [15, 1, 0, 0],
        [18, 0, 1, 1], [18, 0, 0, 1], [19, 0, 0, 1], [17, 1, 0, 0], [19, 0, 0, 0],
        [18, 0, 1, 0], [18, 1, 0, 1], [19, 2, 0, 0], [19, 1, 0, 0], [18, 0, 0, 0],
        [19, 1, 0, 1], [18, 1, 0, 0],
    ],
    dtype=np.int64,
)

# For each face, the neighbouring face across its ij, ki and jk edges, with the
# IJK translation (in res-0 units) and the number of 60-degree ccw rotations that
# carry coordinates onto it.
FACE_NEIGHBORS = {
    # face: ((ij face, translate, rot), (ki face, translate, rot), (jk face, translate, rot))
    0: ((4, (2, 0, 2), 1), (1, (2, 2, 0), 5), (5, (0, 2, 2), 3)),
    1: ((0, (2, 0, 2), 1), (2, (2, 2, 0), 5), (6, (0, 2, 2), 3)),
    2: ((1, (2, 0, 2), 1), (3, (2, 2, 0), 5), (7, (0, 2, 2), 3)),
    3: ((2, (2, 0, 2), 1), (4, (2, 2, 0), 5), (8, (0, 2, 2), 3)),
    4: ((3, (2, 0, 2), 1), (0, (2, 2, 0), 5), (9, (0, 2, 2), 3)),
    5: ((10, (2, 2, 0), 3), (14, (2, 0, 2), 3), (0, (0, 2, 2), 3)),
    6: ((11, (2, 2, 0), 3), (10, (2, 0, 2), 3), (1, (0, 2, 2), 3)),
    7: ((12, (2, 2, 0), 3), (11, (2, 0, 2), 3), (2, (0, 2, 2), 3)),
    8: ((13, (2, 2, 0), 3), (12, (2, 0, 2), 3), (3, (0, 2, 2), 3)),
    9: ((14, (2, 2, 0), 3), (13, (2, 0, 2), 3), (4, (0, 2, 2), 3)),
    10: ((5, (2, 2, 0), 3), (6, (2, 0, 2), 3), (15, (0, 2, 2), 3)),
    11: ((6, (2, 2, 0), 3), (7, (2, 0, 2), 3), (16, (0, 2, 2), 3)),
    12: ((7, (2, 2, 0), 3), (8, (2, 0, 2), 3), (17, (0, 2, 2), 3)),
    13: ((8, (2, 2, 0), 3), (9, (2, 0, 2), 3), (18, (0, 2, 2), 3)),
    14: ((9, (2, 2, 0), 3), (5, (2, 0, 2), 3), (19, (0, 2, 2), 3)),
    15: ((16, (2, 0, 2), 1), (19, (2, 2, 0), 5), (10, (0, 2, 2), 3)),
    16: ((17, (2, 0, 2), 1), (15, (2, 2, 0), 5), (11, (0, 2, 2), 3)),
    17: ((18, (2, 0, 2), 1), (16, (2, 2, 0), 5), (12, (0, 2, 2), 3)),
    18: ((19, (2, 0, 2), 1), (17, (2, 2, 0), 5), (13, (0, 2, 2), 3)),
    19: ((15, (2, 0, 2), 1), (18, (2, 2, 0), 5), (14, (0, 2, 2), 3)),
}

#: Length of a resolution-0 step on the plane that touches the globe at a face's centre.
RES0_U_GNOMONIC = 0.38196601125010500003
#: Turn of the grids of odd resolutions.
AP7_ROT_RADS = 0.333473172251832115336090755351601070065900389

# Places on a face are (a, b): steps along the i and j axes, where a step along k undoes one along each.
#: The step of each digit: centre, k, j, jk, i, ik, ij; 7 is none.
_STEP_A, _STEP_B = (0, -1, 0, -1, 1, 0, 1, 0), (0, -1, 1, 0, 0, -1, 1, 0)
#: Each digit turned by 60 degrees clockwise.
_TURNED = (0, 3, 6, 2, 5, 1, 4, 7)
_HOME = [[row[0], row[1] - row[3], row[2] - row[3]] for row in BASE_CELL_HOME.tolist()]


def _edges() -> list[list[int]]:
    """For each face and edge (ij, ki, jk): the face beyond, the turn onto it as a matrix, and the shift."""
    out = []
    for edges in FACE_NEIGHBORS.values():
        for face, (i, j, k), turns in edges:
            (p, q), (r, s) = (1, 0), (0, 1)
            for _ in range(turns):
                p, q, r, s = p - r, q - s, p, q
            out.append([face, p, q, r, s, i - k, j - k])
    return out


def _frames() -> list[list[float]]:
    """For each face: the direction of its centre, and those of a step east and north of the i axis."""
    out = []
    for (lat, lng), turn in zip(FACE_CENTER_GEO, FACE_AXIS_AZ_I, strict=True):
        centre = np.array([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])
        north = np.array([-np.sin(lat) * np.cos(lng), -np.sin(lat) * np.sin(lng), np.cos(lat)])
        east = np.array([-np.sin(lng), np.cos(lng), 0.0])
        out.append([float(x) for x in (*centre, *(np.cos(turn) * north + np.sin(turn) * east), *(np.sin(turn) * north - np.cos(turn) * east))])
    return out


@lru_cache
def _sql(values: tuple) -> str:
    return f"array({', '.join(f'{v!r}D' if isinstance(v, float) else str(v) for v in values)})"


def _listed(table: list[list], column: int, row: Column) -> Column:
    return F.expr(_sql(tuple(r[column] for r in table)))[row]


def _place(a: Column, b: Column, **more: Column) -> Column:
    return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"), *[c.alias(name) for name, c in more.items()])


def _finer(at: Column, odd: Column) -> Column:
    """The same place on the grid of the next resolution, which is odd or not."""
    a, b = at["a"], at["b"]
    return _place(F.when(odd, 2 * a + b).otherwise(3 * a - b), F.when(odd, 3 * b - a).otherwise(a + 2 * b), lead=at["lead"])


def _walked(idx: Column) -> Column:
    """Where the digits of an index lead from its base cell, on the base cell's face."""
    home, res = base_cell(idx), resolution(idx)

    def step(at: Column, r: Column) -> Column:
        digit = F.call_function("shiftright", idx, (15 - r) * 3).bitwiseAND(F.lit(7)).cast("int")
        digit = F.when(at["lead"] == 5, F.expr(_sql(_TURNED))[digit]).otherwise(digit)
        finer = _finer(at, r % 2 == 1)
        return _place(finer["a"] + F.expr(_sql(_STEP_A))[digit], finer["b"] + F.expr(_sql(_STEP_B))[digit], lead=at["lead"])

    levels = F.when(res > 0, F.sequence(F.lit(1), res)).otherwise(F.array().cast("array<int>"))
    # The first digit matters below pentagons only, which lack a sector.
    lead = F.when(home.isin(PENTAGON_BASE_CELLS), _first_nonzero_digit(idx)).otherwise(F.lit(0)).cast("int")
    return F.aggregate(levels, _place(_listed(_HOME, 1, home), _listed(_HOME, 2, home), lead=lead), step)


def _on_its_face(idx: Column, at: Column) -> Column:
    """Carry a place that lies beyond its face's edge over to the next face; on even grids.

    Cells around a pentagon may have to cross several edges.
    """
    res, home = resolution(idx), base_cell(idx)
    unit = F.pow(F.lit(7.0), F.floor((res + 1) / 2)).cast("long")
    pentagon, edges = home.isin(PENTAGON_BASE_CELLS), _edges()

    def cross(at: Column, turn: Column) -> Column:
        a, b = at["a"], at["b"]
        low = F.least(a, b, F.lit(0).cast("long"))
        beyond = (res > 0) & (a + b - 3 * low > 2 * unit) & ((turn == 1) | (pentagon & at["moved"]))
        edge = F.when(low == 0, 0).when(b > low, 2).otherwise(1)
        # Below a pentagon, digits that lead off with a 4 skip the sector that it lacks.
        skips = (turn == 1) & (edge == 1) & (at["lead"] == 4)
        a, b = F.when(skips, b + 2 * unit).otherwise(a), F.when(skips, b - a + 2 * unit).otherwise(b)
        p, q, r, s, i, j = (_listed(edges, k, at["face"] * 3 + edge) for k in range(1, 7))
        over = _place(p * a + q * b + i * unit, r * a + s * b + j * unit, lead=at["lead"], face=_listed(edges, 0, at["face"] * 3 + edge), moved=F.lit(True))
        return F.when(beyond, over).otherwise(_place(at["a"], at["b"], lead=at["lead"], face=at["face"], moved=F.lit(False)))

    return F.aggregate(F.lit([1, 2, 3, 4, 5]), _place(at["a"], at["b"], lead=at["lead"], face=_listed(_HOME, 0, home), moved=F.lit(False)), cross)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used there."""
    return F.transform(F.array(value), body)[0]


def _centre(idx: Column, at: Column) -> Column:
    """Latitude and longitude, in degrees, of a place on its face's even grid."""
    scale = RES0_U_GNOMONIC / F.pow(F.lit(7.0), F.floor((resolution(idx) + 1) / 2))
    east, north = (at["a"] - at["b"] / 2) * scale, at["b"] * (math.sqrt(3) / 2) * scale
    frames = _frames()
    axes = [(_listed(frames, k, at["face"]) + east * _listed(frames, k + 3, at["face"]) + north * _listed(frames, k + 6, at["face"])).alias(name) for k, name in enumerate("xyz")]
    return _let(F.struct(*axes), lambda p: F.struct(F.degrees(F.atan2(p["z"], F.hypot(p["x"], p["y"]))).alias("lat"), F.degrees(F.atan2(p["y"], p["x"])).alias("lng")))


def centre(idx: Column) -> Column:
    """The centre of a cell as a struct of ``lat`` and ``lng``, in degrees; NULL if the index isn't valid."""

    def even(at: Column) -> Column:
        return F.when(resolution(idx) % 2 == 1, _finer(at, F.lit(False))).otherwise(at)

    found = _let(_walked(idx), lambda at: _let(even(at), lambda at: _let(_on_its_face(idx, at), lambda at: _centre(idx, at))))
    return F.when(is_valid_cell(idx), found)


def centroid_table(cells: DataFrame, col: str = "cell") -> DataFrame:
    """For distinct cell texts: ``cell, valid, resolution, lat, lng``.

    Only distinct texts are decoded; invalid text gives ``valid = false`` and NULLs.
    """

    def decoded(idx: Column) -> Column:
        valid = is_valid_cell(idx)
        return F.struct(valid.alias("valid"), F.when(valid, resolution(idx)).alias("resolution"), centre(idx).alias("centre"))

    d = cells.select(F.col(col).alias("cell")).where(F.col("cell").isNotNull()).distinct()
    return d.withColumn("_c", _let(parse_index(F.col("cell")), decoded)).select("cell", "_c.valid", "_c.resolution", "_c.centre.lat", "_c.centre.lng")


def with_centroids(df: DataFrame, col: str) -> DataFrame:
    """Add ``lat`` and ``lng`` of the cell named by text column ``col`` (NULL if invalid)."""
    cent = centroid_table(df, col).select(F.col("cell").alias("_cent_cell"), "lat", "lng")
    return df.join(cent, df[col] == cent["_cent_cell"], "left").drop("_cent_cell")
