"""Reports on the behaviour of gateways, against plain versions of what they compute."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from ledgerframe import jobs
from tests.cells import centres, xyz
from tests.compare import assert_same_rows, spark_rows

SEC = "1Wh4bh"
DAY = 86_400


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def real(rewards):
    return rewards[rewards["gateway"].notna() & (rewards["gateway"] != SEC)]


def valid_cells(spark, texts):
    """The number and centre of each text that is a valid cell, in either case."""
    numbers = {t: int(t, 16) for t in set(texts) if t and len(t) <= 16 and all(c in "0123456789abcdefABCDEF" for c in t)}
    places = xyz(*centres(spark, list(numbers.values())))
    return {t: (n, place) for (t, n), place in zip(numbers.items(), places, strict=True) if not np.isnan(place).any()}


def rewards_frame(spark, rows):
    """Rewards (account, gateway, time, amount) under the table's own columns."""
    return spark.createDataFrame([(t // 60, t, "tx", a, g, n) for a, g, t, n in rows], "block long, time long, transaction_hash string, account string, gateway string, amount long")


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_moves_and_earnings_around_them(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    places = table(folder, "gateway_locations").drop_duplicates(["address", "block"]).sort_values("block")
    stamps = dict(zip(*table(folder, "blocks")[["height", "timestamp"]].to_numpy().T, strict=True))
    owners = dict(zip(*table(folder, "gateway_inventory")[["address", "owner"]].to_numpy().T, strict=True))
    paid = {g: (x["time"].to_numpy(), x["amount"].to_numpy()) for g, x in real(table(folder, "rewards")).groupby("gateway")}
    valid = valid_cells(spark, places["location"])
    want = defaultdict(lambda: [set(), 0, 0.0, 0, 0])
    for gateway, rows in places.groupby("address", sort=False):
        cells = [(block, *valid[text]) for block, text in zip(rows["block"], rows["location"], strict=True) if text in valid]
        for (_, old, start), (block, new, end) in zip(cells, cells[1:], strict=False):
            if old == new or block not in stamps:
                continue
            at = pd.Timestamp(stamps[block]).timestamp()
            row = want[owners.get(gateway), dt.datetime.fromtimestamp(at, dt.timezone.utc).date().replace(day=1)]
            row[0].add(gateway)
            row[1] += 1
            row[2] += 6371.0088 * 2 * math.asin(min(1, np.linalg.norm(start - end) / 2))
            time, amount = paid.get(gateway, (np.zeros(0), np.zeros(0)))
            row[3] += int(amount[(time >= at - 7 * DAY) & (time < at)].sum())
            row[4] += int(amount[(time >= at) & (time < at + 7 * DAY)].sum())
    found = spark_rows(jobs.fleet_moves(spark, folder))[1]
    assert found
    assert_same_rows(found, [(*key, len(g), n, km, a / 1e8, b / 1e8) for key, (g, n, km, a, b) in want.items()], rel=1e-6)


def plain_clusters(pairs):
    accounts = {a: a for a, _ in pairs}
    gates = {}
    for _ in range(len(accounts)):
        for account, gateway in pairs:
            gates[gateway] = min(gates.get(gateway, accounts[account]), accounts[account])
        after = {a: min([accounts[a], *(gates[g] for x, g in pairs if x == a)]) for a in accounts}
        if after == accounts:
            break
        accounts = after
    return accounts, gates


def test_clusters_of_the_ledger(spark, odd):
    kept = real(table(odd, "rewards"))
    accounts, _ = plain_clusters(sorted(set(zip(kept["account"], kept["gateway"], strict=True))))
    assert {r["account"]: r["cluster"] for r in jobs.ownership_clusters(spark, odd).collect()} == accounts


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_heavy_regions_take_their_rewards_out_of_larger_ones(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    totals = real(table(folder, "rewards")).groupby("gateway")["amount"].sum()
    rest = defaultdict(int)
    inventory = table(folder, "gateway_inventory")
    valid = valid_cells(spark, inventory["location_hex"])
    for gateway, text in inventory[["address", "location_hex"]].to_numpy():
        if text in valid:
            rest[valid[text][0]] += int(totals.get(gateway, 0))
    total, want = sum(rest.values()), []
    for res in range(8, -1, -1):
        after = defaultdict(int)
        for cell, amount in rest.items():
            if amount > 0 and 100 * amount >= total:
                want.append((res, f"{cell:x}", amount / 1e8, amount / total))
            else:
                after[(cell & ~(15 << 52)) | (res - 1) << 52 | (1 << 3 * (16 - res)) - 1] += amount
        rest = after
    assert_same_rows(spark_rows(jobs.heavy_regions(spark, folder))[1], want)
