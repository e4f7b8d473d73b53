"""Reports without SQL of their own, against plain calculations over the same tables."""

import os

import numpy as np
import pandas as pd
import pytest

from ledgerframe import jobs
from tests.cells import centres
from tests.compare import assert_same_rows, spark_rows

SEC = "1Wh4bh"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def days(seconds):
    return pd.to_datetime(seconds // 86_400, unit="D").dt.date


def week_totals(folder):
    """Inventory rows with a cell, and what each gateway earned in the week before the report's date."""
    blocks = table(folder, "blocks")
    stamp = blocks["timestamp"].dt.tz_localize(None) if blocks["timestamp"].dt.tz is not None else blocks["timestamp"]
    after, before = blocks[stamp >= "2024-01-03"], blocks[stamp <= "2024-01-10"]
    low = after.sort_values(["timestamp", "height"])["height"].iloc[0]
    high = before.sort_values(["timestamp", "height"])["height"].iloc[-1]
    rewards = table(folder, "rewards")
    total = rewards[rewards["block"].between(low, high)].groupby("gateway")["amount"].sum()
    placed = table(folder, "gateway_inventory").dropna(subset="location_hex")
    return placed.assign(total=placed["address"].map(total).fillna(0).astype("int64"))


def test_approximate_daily_figures(spark, folder):
    rewards = table(folder, "rewards")
    rewards["day"] = days(rewards["time"])
    real = rewards[rewards["gateway"].notna() & (rewards["gateway"] != SEC)]
    found = {r["day"]: r for r in jobs.approx_daily_active_counts(spark, folder).collect()}
    assert set(found) == set(rewards["day"])
    for day, rows in rewards.groupby("day"):
        assert found[day]["entries"] == len(rows)
        assert found[day]["accounts"] == pytest.approx(rows["account"].nunique(), rel=0.03)
        assert found[day]["gateways"] == pytest.approx(real[real["day"] == day]["gateway"].nunique(), rel=0.03)
    earned = real.groupby(["day", "gateway"])["amount"].sum() / 1e8
    for r in jobs.approx_gateway_daily_quantiles(spark, folder).collect():
        own = np.sort(earned[r["day"]].to_numpy())
        assert r["gateways"] == len(own)
        assert [r[c] for c in ("p10", "p50", "p90", "p99")] == pytest.approx([own[max(0, int(np.ceil(q * len(own))) - 1)] for q in (0.1, 0.5, 0.9, 0.99)])


def test_weekly_rewards_of_cells(spark, folder):
    cells = week_totals(folder).groupby("location_hex")["total"].agg(["size", "sum", lambda x: (x > 0).sum()])
    rows = [(cell, int(n), int(earning), total / 1e8) for cell, (n, total, earning) in zip(cells.index, cells.to_numpy(), strict=True)]
    found = spark_rows(jobs.hex_rewards_per_gateway(spark, folder))[1]
    assert_same_rows(found, [(*r, r[3] / r[1], r[3] / r[2] if r[2] else None) for r in rows])

    numbers = {r[0]: int(r[0], 16) for r in rows if r[0] and all(c in "0123456789abcdefABCDEF" for c in r[0])}
    places = dict(zip(numbers, centres(spark, list(numbers.values())).T.tolist(), strict=True))
    want = [(cell, total, n, total / 7, *(None if np.isnan(x) else x for x in places.get(cell, (np.nan, np.nan)))) for cell, n, _, total in rows]
    assert_same_rows(spark_rows(jobs.hex_rewards_with_centroids(spark, folder))[1], [(c, t, n, a, lat, lng) for c, t, n, a, lat, lng in want])


def test_weekly_rewards_of_larger_cells(spark, folder):
    placed = week_totals(folder)
    numbers = {t: int(t, 16) for t in set(placed["location_hex"]) if t and all(c in "0123456789abcdefABCDEF" for c in t)}
    lat, _ = centres(spark, list(numbers.values()))
    valid = {t: n for (t, n), x in zip(numbers.items(), lat, strict=True) if not np.isnan(x) and n >> 52 & 15 == 8}
    placed = placed[placed["location_hex"].isin(list(valid))]
    want = []
    for res in range(8):
        parent = placed["location_hex"].map(lambda t, res=res: f"{valid[t] & ~(15 << 52) | res << 52 | (1 << 3 * (15 - res)) - 1:x}")
        want += [(res, cell, int(x.sum()) / 1e8, len(x), int((x > 0).sum())) for cell, x in placed["total"].groupby(parent)]
    assert_same_rows(spark_rows(jobs.hex_parent_rollup(spark, folder))[1], want)


def test_streamed_rewards_of_cells(spark, folder):
    rewards = table(folder, "rewards")
    rewards = rewards[rewards["gateway"] != SEC].merge(table(folder, "gateway_inventory")[["address", "location_hex"]].dropna(), left_on="gateway", right_on="address")
    groups = rewards.groupby(["location_hex", days(rewards["time"])])["amount"]
    want = [(cell, day, len(x), int(x.sum()) / 1e8) for (cell, day), x in groups]
    assert_same_rows(spark_rows(jobs.stream_hex_daily_rewards(spark, folder))[1], want)


def test_circulating_supply(spark, folder):
    accounts, blocks = table(folder, "accounts"), table(folder, "blocks")
    blocks = blocks.sort_values(["timestamp", "height"])
    stamps = blocks["timestamp"].dt.tz_localize(None) if blocks["timestamp"].dt.tz is not None else blocks["timestamp"]
    for r in jobs.daily_circulating_supply(spark, folder).where("day(date) in (1, 10, 18, 29)").collect():
        known = blocks["height"][(stamps <= pd.Timestamp(r["date"])).to_numpy()]
        if known.empty:
            assert r["block"] is None and r["hnt"] is None
            continue
        last = accounts[accounts["block"] <= known.iloc[-1]].sort_values("block").groupby("address").last()
        held = last["balance"].clip(lower=0)
        assert (r["block"], r["holders"]) == (known.iloc[-1], (held > 0).sum())
        assert r["hnt"] == pytest.approx(held.sum() / 1e8) and int(r["dc"]) == last["dc_balance"].clip(lower=0).sum()
