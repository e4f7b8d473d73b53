"""Map cells made for tests, and their centres as the library finds them."""

import numpy as np

from ledgerframe.functions import h3


def make(bc, res, digits=()):
    v = (1 << 59) | (res << 52) | (bc << 45)
    for r in range(1, 16):
        v |= int(digits[r - 1] if r <= res else 7) << ((15 - r) * 3)
    return v


def centres(spark, cells):
    """Latitude and longitude of each cell; NaN where it isn't valid."""
    table = spark.createDataFrame([(f"{int(c):x}",) for c in cells], "cell string")
    found = {int(r["cell"], 16): (r["lat"], r["lng"]) for r in h3.centroid_table(table).collect()}
    return np.array([found[int(c)] for c in cells], float).T


def xyz(lat, lng):
    la, ln = np.radians(lat), np.radians(lng)
    return np.stack([np.cos(la) * np.cos(ln), np.cos(la) * np.sin(ln), np.sin(la)], -1)
