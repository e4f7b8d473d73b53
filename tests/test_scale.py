"""Large reports shuffle and store far less than the rows that they read. All rows here are made up."""

from dataclasses import replace
from hashlib import sha256

import pandas as pd
import pytest
from pyarrow.parquet import ParquetFile

from ledgerframe.plans import hexes, quality, rewards
from ledgerframe.sources import refresh
from ledgerframe.sources.ledger import Ledger
from ledgerframe.sources.schemas import GATEWAY_LOCATIONS, TABLES
from ledgerframe.streaming import jobs as sj
from tests.shuffles import shuffled

GATEWAYS, EPOCHS = 50, 480


def paid(gateways, epochs):
    """Every gateway paid in every epoch, half an hour apart, in order of time."""
    rows = [(30 * e, 1800 * e, f"tx{e}", "account", f"{g:05d}-{'gateway' * 6}", g + e) for e in range(epochs) for g in range(gateways)]
    return pd.DataFrame(rows, columns=TABLES["rewards"].names)


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    frame = spark.createDataFrame(paid(GATEWAYS, EPOCHS), TABLES["rewards"]).coalesce(1)
    return replace(Ledger.from_parquet(spark, sf001), rewards=frame)


def test_outages_add_up_pay_before_the_shuffle(ledger):
    assert shuffled(rewards.gateway_outages(ledger))[0] < GATEWAYS * EPOCHS / 5


def test_repeated_rows_are_found_by_short_keys(ledger):
    rows, size = shuffled(quality.repeated_rows_report(ledger))
    assert size < 64 * rows


def test_a_null_counts_by_its_column(spark, ledger):
    """Two rows that differ only in which column is NULL are no repeats."""
    frame = spark.createDataFrame([("a", None, "x"), ("a", "x", None), ("b", None, "x"), ("b", None, "x")], "address string, online string, other string")
    found = quality.repeated_rows_report(replace(ledger, gateway_status=frame)).where("table_name = 'gateway_status'").first()
    assert tuple(found)[1:] == (4, 3, 1, 1)


def test_cell_rewards_add_up_before_the_shuffle(spark, ledger):
    moves = spark.createDataFrame([tuple({"address": f"{g:05d}-{'gateway' * 6}", "block": 0, "location_hex": f"cell{g % 7}"}.get(c) for c in GATEWAY_LOCATIONS.names) for g in range(GATEWAYS)], GATEWAY_LOCATIONS)
    report = hexes.hex_rewards_where_earned(ledger.rewards, moves)
    assert shuffled(report)[0] < GATEWAYS * EPOCHS / 5
    assert sum(r["entries"] for r in report.collect()) == GATEWAYS * EPOCHS


@pytest.mark.parametrize("start", [sj.start_epoch_reward_totals, sj.start_silent_gateways])
def test_streams_remember_pay_in_few_rows(spark, tmp_path, start):
    (tmp_path / "rewards.parquet").mkdir()
    paid(GATEWAYS, EPOCHS).to_parquet(tmp_path / "rewards.parquet" / "part-0.parquet", index=False)
    start(sj.table_stream(spark, str(tmp_path), "rewards"), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "_checkpoint" / "state").exists()
    assert spark.read.parquet(str(tmp_path / "out" / "paid")).count() < GATEWAYS * EPOCHS / 5


@pytest.mark.parametrize("way", ["load", "refresh"])
def test_stored_names_take_up_their_length_once(spark, ledger, tmp_path, way):
    """More names than a dictionary of usual size holds, each in three epochs."""
    many = spark.createDataFrame(paid(30_000, 3), TABLES["rewards"]).coalesce(1)
    if way == "load":
        quality.ledger_load_validate(replace(ledger, rewards=many), str(tmp_path))
        path = tmp_path / "typed" / "rewards"
    else:
        refresh.refresh_ledger(spark, str(tmp_path), {"rewards": many}, 0)
        path = tmp_path / "rewards"
    for file in path.rglob("*.parquet"):
        groups = ParquetFile(file).metadata
        if groups.num_rows > 1:
            column = next(c for c in map(groups.row_group(0).column, range(groups.num_columns)) if c.path_in_schema == "gateway")
            assert column.total_uncompressed_size < 1.5 * 30_000 * 55


def test_valued_rewards_keep_equal_names_together(spark, ledger, tmp_path):
    """Names then take up little room even where the rows are written next with usual settings."""
    many = paid(30_000, 3)
    many["gateway"] = many["gateway"].map(lambda name: sha256(name.encode()).hexdigest())
    (tmp_path / "rewards.parquet").mkdir()
    many.to_parquet(tmp_path / "rewards.parquet" / "part-0.parquet", index=False)
    sj.start_valued_rewards(sj.table_stream(spark, str(tmp_path), "rewards"), ledger.oracle_prices, str(tmp_path / "out"))
    sj.read_valued_rewards(spark, str(tmp_path / "out")).coalesce(1).write.parquet(str(tmp_path / "copy"))
    (file,) = (tmp_path / "copy").glob("*.parquet")
    groups = ParquetFile(file).metadata
    column = next(c for c in map(groups.row_group(0).column, range(groups.num_columns)) if c.path_in_schema == "gateway")
    assert groups.num_rows == len(many)
    assert column.total_compressed_size < 1.5 * 30_000 * 64
