"""H3 decoding: validity rules, parents and cell centres against geometry and published cells."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.functions import h3
from ledgerframe.plans import hotspots
from tests.cells import centres, make, xyz


def test_published_reference_cells(spark):
    lat, lng = centres(spark, [int("8928308280fffff", 16), int("85283473fffffff", 16)])
    assert lat[0] == pytest.approx(37.77670234943567, abs=1e-9) and lng[0] == pytest.approx(-122.41845932318311, abs=1e-9)
    assert lat[1] == pytest.approx(37.34579337536848, abs=1e-9) and lng[1] == pytest.approx(-121.97637597255124, abs=1e-9)


def test_centres_stay_exact_beside_unreadable_cells(spark):
    cells = spark.createDataFrame([("8928308280fffff",), ("unknown",), ("",), (None,)], "cell string").coalesce(1)
    found = {r["cell"]: r["lat"] for r in h3.centroid_table(cells).coalesce(1).collect()}
    assert found == {"8928308280fffff": pytest.approx(37.77670234943567, abs=1e-9), "unknown": None, "": None}


def test_base_cells_tile_the_sphere_in_latitude_order(spark):
    lat, lng = centres(spark, [make(b, 0) for b in range(122)])
    assert np.all(np.diff(lat) <= 1e-9)
    p = xyz(lat, lng)
    d = np.degrees(np.arccos(np.clip(p @ p.T, -1, 1)))
    np.fill_diagonal(d, 999)
    assert 16.0 < d.min() and d.min(1).max() < 21.5
    for pent in h3.PENTAGON_BASE_CELLS:
        assert np.sum(d[pent] < 17.0) == 5


def test_children_surround_parent_across_faces(spark):
    rng = np.random.default_rng(3)
    families = []
    for _ in range(4000):
        bc, res = int(rng.integers(0, 122)), int(rng.integers(0, 14))
        digits = rng.integers(0, 7, size=15)
        if bc in h3.PENTAGON_BASE_CELLS and res:
            digits[:res] = np.where(digits[:res] == 1, 2, digits[:res])
        families.append([make(bc, res, digits), *(make(bc, res + 1, [*digits[:res], d]) for d in range(7))])
    places = xyz(*centres(spark, np.ravel(families))).reshape(len(families), 8, 3)
    for (parent, centre, *ring), family in zip(places, families, strict=True):
        assert np.linalg.norm(centre - parent) < 1e-12
        away = np.linalg.norm(np.array(ring) - parent, axis=1)
        # Below a pentagon one child is missing.
        assert np.isnan(away).sum() == (np.nanmax(away) > 0 and any(np.isnan(away)))
        assert np.nanmax(away) / np.nanmin(away) < 1.3, f"{family[0]:x}"


def test_fixture_cells_share_centres(spark):
    a = centres(spark, [int("8828308281fffff", 16), int("8c28308280001ff", 16)])
    assert a[0][0] == pytest.approx(a[0][1], abs=1e-9) and a[1][0] == pytest.approx(a[1][1], abs=1e-9)


def _digits(res, *lead):
    return list(lead) + [0] * (15 - len(lead))


@pytest.mark.parametrize(
    "text,valid",
    [
        ("8c28308280001ff", True),
        ("8C28308280001FF", True),
        (" 8c28308280001ff", False),
        ("", False),
        ("unknown", False),
        ("ffffffffffffffff", False),
        (format(make(20, 12, _digits(12, 0, 6, 0, 7)), "x"), False),  # digit 7 inside the resolution
        (format(make(121, 0), "x"), True),
        (format(make(122, 0), "x"), False),  # no base cell 122
        (format(make(4, 0), "x"), True),  # a pentagon base cell
        (format(make(4, 2, _digits(2, 0, 2)), "x"), True),
        (format(make(4, 2, _digits(2, 0, 1)), "x"), False),  # pentagon, first non-zero digit 1
        (format(make(5, 2, _digits(2, 0, 1)), "x"), True),  # the same digits below a hexagon
        (format(make(20, 3, _digits(3)) | (1 << 56), "x"), False),  # reserved bits set
    ],
)
def test_validity(spark, text, valid):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(h3.is_valid_cell(h3.parse_index(F.col("s"))).alias("v")).first()["v"]
    assert got is valid


def test_parent_text(spark):
    v = int("8c28308280001ff", 16)
    want = {r: format((v & ~(0xF << 52)) | (r << 52) | ((1 << ((15 - r) * 3)) - 1), "x") for r in (0, 5, 8)}
    df = spark.createDataFrame([("8c28308280001ff",)], "s string")
    idx = h3.parse_index(F.col("s"))
    row = df.select(*[h3.to_hex(h3.parent(idx, F.lit(r))).alias(str(r)) for r in want]).first()
    assert {r: row[str(r)] for r in want} == want
    lat, lng = centres(spark, [v, int(want[8], 16)])
    assert abs(lat[0] - lat[1]) < 0.01 and abs(lng[0] - lng[1]) < 0.01


def test_crowding_counts_gateways_across_seams_of_the_map(spark):
    rng = np.random.default_rng(5)
    made = [make(int(bc), 3, tuple(int(d) for d in rng.integers(2, 7, 3))) for bc in rng.integers(0, 122, 400)]
    texts = [f"{c:x}" for c in made[:398]] + [f"{made[0]:X}", f"{made[1]:x}"]
    rows = [(f"g{k}", t) for k, t in enumerate(texts)] + [("lost", None), ("wrong", "unknown"), ("bad", "8c28308280001f7")]
    inventory = spark.createDataFrame(rows, "address string, location string")
    points = xyz(*centres(spark, [int(t, 16) for t in texts]))
    metres = 2 * hotspots.EARTH_RADIUS * np.arcsin(np.minimum(1, np.linalg.norm(points[:, None] - points[None], axis=2) / 2))
    np.fill_diagonal(metres, np.inf)
    for radius in (0.0, 700_000.0, 3e7):
        near = metres <= radius + 1e-6
        found = {r["address"]: r for r in hotspots.gateway_crowding(inventory, radius).collect()}
        assert set(found) == {f"g{k}" for k in range(len(texts))}
        for k in range(len(texts)):
            row = found[f"g{k}"]
            assert row["neighbours"] == near[k].sum()
            assert row["nearest_m"] is None if not near[k].any() else abs(row["nearest_m"] - metres[k].min()) < 1e-3
