"""Streaming jobs: split input, arrival out of order, a restart half way, exact final results."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from ledgerframe import jobs
from ledgerframe.plans import accounts, rewards
from ledgerframe.sources.ledger import Ledger
from ledgerframe.streaming import jobs as sj
from ledgerframe.sources import partitions
from ledgerframe.sources.schemas import TABLES
from ledgerframe.streaming.jobs import table_stream
from ledgerframe.functions import units
from tests.compare import assert_same_rows, spark_rows

SEC = "1Wh4bh"


def _split(src: str, table: str, dest: str, parts: int, seed: int) -> list[str]:
    """Write ``table`` as ``parts`` files of rows in shuffled order (late rows included)."""
    df = pd.read_parquet(os.path.join(src, f"{table}.parquet"))
    idx = np.random.default_rng(seed).permutation(len(df))
    chunks = np.array_split(idx, parts)
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(dest, f"{table}.parquet", f"_part-{i:03d}.parquet")
        os.makedirs(os.path.dirname(p), exist_ok=True)
        df.iloc[c].to_parquet(p, index=False)
        paths.append(p)
    return paths


def _parts(spark, inbox, table):
    """The table as a stream of one part per micro-batch."""
    return table_stream(spark, inbox, table, max_files_per_trigger=1)


def _release(paths):
    for p in paths:
        os.rename(p, p.replace("/_part-", "/part-"))


def _run_in_two_halves(start, folder_src, table, parts=4):
    """Feed half of the files, stop, feed the rest and resume from the checkpoint."""
    inbox = tempfile.mkdtemp(prefix="lf-inbox-")
    out = tempfile.mkdtemp(prefix="lf-out-")
    paths = _split(folder_src, table, inbox, parts, seed=7)
    _release(paths[: parts // 2])
    start(inbox, out)
    _release(paths[parts // 2 :])
    start(inbox, out)
    return out


@pytest.fixture(scope="module")
def rewards_pd(odd):
    r = pd.read_parquet(os.path.join(odd, "rewards.parquet"))
    r["day"] = pd.to_datetime(r["time"] // 86400, unit="D").dt.date
    return r


def test_epoch_totals_stream(spark, odd, rewards_pd):
    out = _run_in_two_halves(
        lambda inbox, o: sj.start_epoch_reward_totals(_parts(spark, inbox, "rewards"), o), odd, "rewards"
    )
    got = spark_rows(sj.read_epoch_reward_totals(spark, out))[1]
    r = rewards_pd
    real = r["gateway"].notna() & (r["gateway"] != SEC)
    g = r.groupby("time")
    want = pd.DataFrame(
        {
            "entries": g.size(),
            "amount": g["amount"].apply(lambda s: int(sum(int(x) for x in s))),
            "gateways": r[real].groupby("time")["gateway"].nunique(),
        }
    ).fillna({"gateways": 0})
    want = [(int(t), int(x.entries), int(x.amount), int(x.amount) / 1e8, int(x.gateways)) for t, x in want.iterrows()]
    assert_same_rows(got, want)


def test_account_daily_stream(spark, odd, rewards_pd):
    out = _run_in_two_halves(
        lambda inbox, o: sj.start_account_daily_rewards(_parts(spark, inbox, "rewards"), o), odd, "rewards"
    )
    got = spark_rows(sj.read_account_daily_rewards(spark, out))[1]
    r = rewards_pd.assign(sec=np.where(rewards_pd["gateway"] == SEC, rewards_pd["amount"], 0))
    g = r.groupby(["account", "day"])
    want = [(a, d, int(n), int(s) / 1e8, int(c) / 1e8) for (a, d), n, s, c in zip(g.size().index, g.size(), g["amount"].sum(), g["sec"].sum())]
    assert_same_rows(got, want)


def test_gateway_activity_stream(spark, odd, rewards_pd):
    out = _run_in_two_halves(lambda inbox, o: sj.start_gateway_activity(_parts(spark, inbox, "rewards"), o), odd, "rewards")
    got = spark_rows(sj.read_gateway_activity(spark, out))[1]
    r = rewards_pd[rewards_pd["gateway"].notna()]
    g = r.groupby("gateway")
    want = [
        (k, int(len(x)), int(x["amount"].sum()) / 1e8, int(x["block"].min()), int(x["block"].max()), int(x["time"].max()))
        for k, x in g
    ]
    assert_same_rows(got, want)


def test_valued_rewards_stream_matches_batch(spark, odd):
    led = Ledger.from_parquet(spark, odd)
    out = _run_in_two_halves(
        lambda inbox, o: sj.start_valued_rewards(_parts(spark, inbox, "rewards"), led.oracle_prices, o), odd, "rewards"
    )
    got = spark_rows(sj.read_valued_rewards(spark, out).select("block", "transaction_hash", "account", "amount", "price_block"))[1]
    want = spark_rows(rewards.reward_price_asof(led).select("block", "transaction_hash", "account", "amount", "price_block"))[1]
    assert_same_rows(got, want)


def test_daily_epoch_stats_stream(spark, odd, rewards_pd):
    out = _run_in_two_halves(lambda inbox, o: sj.start_daily_epoch_stats(_parts(spark, inbox, "rewards"), o), odd, "rewards")
    got = spark_rows(sj.read_daily_epoch_stats(spark, out))[1]
    e = rewards_pd.groupby("time")["amount"].sum().reset_index()
    e["day"] = pd.to_datetime(e["time"] // 86400, unit="D").dt.date
    e["v"] = e["amount"] / 1e8
    want = []
    for d, x in e.groupby("day"):
        v = x["v"].to_numpy()
        sd = float(np.std(v, ddof=1)) if len(v) > 1 else 0.0
        want.append((d, len(v), v.min(), v.max(), int(x["amount"].sum()) / 1e8, float(np.median(v)), sd))
    assert_same_rows(got, want, rel=1e-7)


def test_daily_supply_stream_matches_batch(spark, odd):
    led = Ledger.from_parquet(spark, odd)
    dates = units.date_range("2023-11-01", "2024-03-01")
    cutoffs = accounts.cutoff_heights(led, dates).cache()
    out = _run_in_two_halves(
        lambda inbox, o: sj.start_daily_supply(_parts(spark, inbox, "accounts"), cutoffs, o), odd, "accounts"
    )
    got = spark_rows(sj.read_daily_supply(spark, out, cutoffs))[1]
    want = spark_rows(accounts.supply_daily_series(led, "2023-11-01", "2024-03-01"))[1]
    assert_same_rows(got, want)


def test_a_repeated_batch_leaves_supply_as_it_was(spark, odd, tmp_path):
    """A batch whose end was never noted down runs again after a restart."""
    folder, out = str(tmp_path), str(tmp_path / "out")
    for table in set(TABLES) - {"accounts"}:
        os.symlink(os.path.join(odd, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    for part in _split(odd, "accounts", folder, 2, seed=3):
        _release([part])
        before = spark_rows(jobs.stream_daily_supply(spark, folder, out))[1]
    commits = tmp_path / "out" / "_checkpoint" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.rename(commits / name, tmp_path / f"moved{name}")
    assert last > 0
    assert_same_rows(spark_rows(jobs.stream_daily_supply(spark, folder, out))[1], before)
    assert (commits / str(last)).exists()


def test_valued_rewards_go_on_from_an_earlier_table(spark, odd, tmp_path):
    """Rows stored in ``result`` by earlier versions stay, and a batch that runs again doubles none."""
    folder, out = str(tmp_path), tmp_path / "out"
    for table in set(TABLES) - {"rewards"}:
        os.symlink(os.path.join(odd, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    first, second = _split(odd, "rewards", folder, 2, seed=3)
    _release([first])
    jobs.stream_valued_rewards(spark, folder, str(out))
    os.rename(out / "valued" / "part=0", out / "result")
    _release([second])
    jobs.stream_valued_rewards(spark, folder, str(out))
    for name in ("1", ".1.crc"):
        os.rename(out / "_checkpoint" / "commits" / name, tmp_path / f"moved{name}")
    got = spark_rows(jobs.stream_valued_rewards(spark, folder, str(out)))[1]
    assert (out / "_checkpoint" / "commits" / "1").exists()
    assert_same_rows(got, spark_rows(jobs.stream_valued_rewards(spark, odd))[1])


STREAMS = [n for n in dir(jobs) if n.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_reads_tables_stored_as_folders(spark, odd, tmp_path, name):
    """A table in one file and the same rows in several part files give the same result."""
    for table in ("rewards", "accounts"):
        _release(_split(odd, table, str(tmp_path), 3, seed=1))
    for table in set(TABLES) - {"rewards", "accounts"}:
        os.symlink(os.path.join(odd, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    got = spark_rows(getattr(jobs, name)(spark, str(tmp_path)))[1]
    assert got
    assert_same_rows(got, spark_rows(getattr(jobs, name)(spark, odd))[1])


def test_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        table_stream(spark, str(tmp_path), "rewards")


def test_folding_keeps_the_latest_row_of_each_key(spark, tmp_path):
    upserts, table = str(tmp_path / "upserts"), str(tmp_path / "table")

    def put(batch, values):
        partitions.replace(spark.createDataFrame([(*v, batch) for v in values], "k string, v int, part int"), upserts, [batch])

    def rows():
        return sorted((r["k"] or "", r["v"], r["batch"]) for r in partitions.stored(spark, table).collect())

    put(0, [("a", 1), ("b", 1), (None, 1)])
    put(1, [("b", 2)])
    sj.fold_upserts(spark, upserts, table, ["k"])
    assert rows() == [("", 1, 0), ("a", 1, 0), ("b", 2, 1)]
    put(2, [(None, 3), ("c", 3)])
    for _ in range(2):
        sj.fold_upserts(spark, upserts, table, ["k"])
        assert rows() == [("", 3, 2), ("a", 1, 0), ("b", 2, 1), ("c", 3, 2)]


def test_replaced_partitions_may_end_up_empty(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([(k, k % 3) for k in range(9)], "k long, part int")
    partitions.replace(rows, table, [0, 1, 2])
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "t" / "part=2").iterdir()}
    partitions.replace(rows.where("k = 0"), table, [0, 1])
    assert sorted(r["k"] for r in partitions.stored(spark, table).collect()) == [0, 2, 5, 8]
    assert before == {p: p.stat().st_mtime_ns for p in (tmp_path / "t" / "part=2").iterdir()}


def plain_silences(rewards, missed):
    epochs = sorted(rewards["time"].unique())
    place = {t: k for k, t in enumerate(epochs)}
    out = []
    for gateway, own in rewards[rewards["gateway"].notna() & (rewards["gateway"] != SEC)].groupby("gateway")["time"]:
        paid = sorted({place[t] for t in own})
        for k, after in zip(paid, [*paid[1:], len(epochs) + missed], strict=True):
            if after - k > missed and k + missed < len(epochs):
                out.append((gateway, int(epochs[k]) * 10**6, int(epochs[k + missed]) * 10**6))
    return out


def test_silent_gateways_stream(spark, odd, rewards_pd):
    out = _run_in_two_halves(lambda inbox, o: sj.start_silent_gateways(_parts(spark, inbox, "rewards"), o), odd, "rewards")
    assert_same_rows(spark_rows(sj.read_silent_gateways(spark, out))[1], plain_silences(rewards_pd, 48))


def test_silence_is_reported_at_once_and_withdrawn_by_late_pay(spark, tmp_path):
    """Invented epochs every half hour: one gateway falls silent, and some of its pay arrives late."""
    out, inbox = str(tmp_path / "out"), tmp_path / "in" / "rewards.parquet"
    inbox.mkdir(parents=True)
    seen = []

    def arrive(*rows):
        seen.extend(rows)
        part = pd.DataFrame([(t // 60, t, "tx", "a", g, 1) for g, t in rows], columns=["block", "time", "transaction_hash", "account", "gateway", "amount"])
        part["gateway"] = part["gateway"].astype("string")
        part.to_parquet(inbox / f"part-{len(seen)}.parquet", index=False)
        sj.start_silent_gateways(_parts(spark, str(tmp_path / "in"), "rewards"), out, missed=60)
        found = spark_rows(sj.read_silent_gateways(spark, out))[1]
        assert_same_rows(found, plain_silences(pd.DataFrame(seen, columns=["gateway", "time"]), 60))
        return sorted((g, last // 1_800_000_000, at // 1_800_000_000) for g, last, at in found)

    half_hours = [1800 * k for k in range(400)]
    assert arrive(*[("x", t) for t in half_hours[:60]], ("y", 0)) == []
    assert arrive(("x", half_hours[60])) == [("y", 0, 60)]
    assert arrive(*[(None, t) for t in half_hours[61:200]]) == [("x", 60, 120), ("y", 0, 60)]
    assert arrive(("y", half_hours[50]), ("x", half_hours[115])) == [("x", 60 + 55, 175), ("y", 50, 110)]
    assert arrive(("y", half_hours[300])) == [("x", 115, 175), ("y", 50, 110)]
