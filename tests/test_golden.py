"""A small hand-made ledger whose report results were worked out by hand.

Blocks (2024): 1 at 01-01 00:00, 2 at 01-01 12:00, 3 at 01-02 00:00, 4 at 01-02 08:00,
5 at 01-02 20:00, 6 at 01-05 06:00. U is one token in base units.
"""

import dataclasses
import datetime as dt

import pytest

from ledgerframe.plans import accounts, blocks, hexes, hotspots, network, quality, rewards
from ledgerframe.sources.ledger import Ledger
from ledgerframe.streaming.jobs import folded_gateway_activity

U = 100_000_000
UTC = dt.timezone.utc
TS = {
    1: dt.datetime(2024, 1, 1, 0, tzinfo=UTC),
    2: dt.datetime(2024, 1, 1, 12, tzinfo=UTC),
    3: dt.datetime(2024, 1, 2, 0, tzinfo=UTC),
    4: dt.datetime(2024, 1, 2, 8, tzinfo=UTC),
    5: dt.datetime(2024, 1, 2, 20, tzinfo=UTC),
    6: dt.datetime(2024, 1, 5, 6, tzinfo=UTC),
}
T = {h: int(ts.timestamp()) for h, ts in TS.items()}
H1, H2 = "8828308281fffff", "8828308283fffff"
L1, L2, L3 = "8c28308280001ff", "8c28308280401ff", "8c28308282001ff"


@pytest.fixture(scope="module")
def ledger(spark):
    f = spark.createDataFrame
    return Ledger.from_frames(
        blocks=f([(h, ts) for h, ts in TS.items()], "height bigint, timestamp timestamp"),
        accounts=f(
            [
                ("A", 1, 5 * U, 10, 0, 0, 0, 0),
                ("A", 2, 9 * U, 5, 1 * U, 0, None, 0),
                ("A", 3, 2 * U, 7, 0, 3 * U, None, 0),
                ("B", 4, 4 * U, 0, 0, 0, 0, 0),
                ("C", 2, -1 * U, 0, 0, 0, 0, 0),
            ],
            "address string, block bigint, balance bigint, dc_balance bigint, security_balance bigint, "
            "mobile_balance bigint, iot_balance bigint, staked_balance bigint",
        ),
        rewards=f(
            [
                (1, T[1], "x1", "B", "g1", 1 * U),
                (2, T[2], "x2", "A", "g1", 2 * U),
                (2, T[2], "x3", "A", "1Wh4bh", 4 * U),
                (3, T[3], "x4", "A", None, 1 * U),
                (3, T[3], "x5", "B", "g2", 1 * U),
                (5, T[5], "x6", "A", "g2", 123456789),
            ],
            "block bigint, time bigint, transaction_hash string, account string, gateway string, amount bigint",
        ),
        oracle_prices=f([(2, 2 * U), (4, 3 * U)], "block bigint, price bigint"),
        gateway_inventory=f(
            [
                ("g1", "n1", "A", "full", 1, None, L1, H1, None, None),
                ("g2", "n2", "B", "light", 2, None, L2, H1, None, None),
                ("g3", "n3", "B", "dataonly", 2, None, L3, H2, None, None),
                ("g4", "n4", "A", "full", None, None, None, None, None, None),
            ],
            "address string, name string, owner string, mode string, first_block bigint, last_block bigint, "
            "location string, location_hex string, elevation int, gain int",
        ),
        gateway_status=f(
            [("g1", "online", None, None), ("g2", "online", None, None), ("g4", "offline", None, None)],
            "address string, online string, block bigint, updated_at timestamp",
        ),
        locations=f(
            [(L1, None, "st", None, "city", None, "state", None, "US"), (L2, None, None, None, "city", None, "state", None, "US")],
            "location string, long_street string, short_street string, long_city string, short_city string, "
            "long_state string, short_state string, long_country string, short_country string",
        ),
        vars_inventory=f(
            [("securities_percent", "0.25"), ("consensus_percent", "0.125"), ("poc_challengers_percent", "0.125"), ("label", "not a number")],
            "name string, value string",
        ),
    )


@pytest.mark.parametrize(
    "date,days,low,high",
    [("2024-01-01", 1, 1, 3), ("2024-01-02", 1, 3, 5), ("2024-01-03", -1, 3, 5), ("2024-01-03", 1, 6, 5), ("2024-01-06", 1, None, 6)],
)
def test_block_span(ledger, date, days, low, high):
    r = blocks.block_span_report(ledger, date, days).first()
    assert (r["blockspan"]["low"], r["blockspan"]["high"]) == (low, high)
    many = blocks.block_span_many(ledger, [(dt.date.fromisoformat(date), days)]).first()
    assert (many["low"], many["high"]) == (low, high)


def test_supply_keeps_order_and_repeats(ledger):
    rows = accounts.supply_report(ledger, ["2024-01-03", "2024-01-02", "2024-01-03"]).collect()
    assert [(r["ordinal"], r["block"], r["hnt"]) for r in rows] == [(1, 5, 13.0), (2, 3, 9.0), (3, 5, 13.0)]


def test_balance_peaks_without_carry_forward(ledger):
    rows = accounts.balance_report(ledger, "A", ["2024-01-02", "2024-01-03"]).collect()
    assert tuple(rows[0])[2:] == (1, 7, 9.0, 3.0, 0.0, 1.0, 0.0)
    assert tuple(rows[1])[2:] == (3, 0, 0.0, 0.0, 0.0, 0.0, 0.0)
    c = accounts.balance_report(ledger, "C", ["2024-01-02"]).first()
    assert tuple(c)[2:] == (1, 0, 0.0, 0.0, 0.0, 0.0, 0.0)


def test_account_rewards_valued(ledger):
    rows = rewards.account_rewards_report(ledger, "A", "2024-01-01", "2024-01-03").collect()
    got = [(r["transaction_hash"], r["reward_type"], r["validator"], r["hnt"], r["usd_oracle_price"]) for r in rows]
    assert got == [
        ("x2", "validator", "g1", 2.0, 2.0),
        ("x3", "securities", None, 4.0, 2.0),
        ("x4", "validator", None, 1.0, 2.0),
        ("x6", "validator", "g2", 1.23456789, 3.0),
    ]
    assert rows[-1]["usd_amount"] == pytest.approx(3.70370367, rel=1e-9)


def test_reward_before_first_price(ledger):
    rows = rewards.account_rewards_report(ledger, "B", "2024-01-01", "2024-01-02").collect()
    assert [(r["transaction_hash"], r["usd_oracle_price"], r["usd_amount"]) for r in rows] == [("x1", None, None), ("x5", 2.0, 2.0)]


def test_hex_rewards(ledger):
    rows = {r["hex"]: (r["amount"], r["count"], r["avg"]) for r in hexes.hex_rewards_report(ledger, "2024-01-03", -2).collect()}
    assert rows[H1][1:] == (2, pytest.approx(2.617283945))
    assert rows[H1][0] == pytest.approx(5.23456789)
    assert rows[H2] == (0.0, 1, 0.0)
    one_day = {r["hex"]: r["avg"] for r in hexes.hex_rewards_report(ledger, "2024-01-02", -1).collect()}
    assert one_day == {H1: None, H2: None}


def test_network_rewards(ledger):
    r = network.network_rewards_report(ledger, "2024-01-02", -1).first()
    w = r["rewards"]
    assert (w["min"], w["max"], w["total"], w["median"]) == (1.0, 6.0, 9.0, 2.0)
    assert w["stddev"] == pytest.approx(2.6457513111, rel=1e-9)
    assert (r["hotspots_online"], r["hotspot_avg_rewards"]) == (2, 2.25)
    z = network.network_rewards_report(ledger, "2024-01-02", 0).first()
    assert z["hotspot_avg_rewards"] is None and z["rewards"]["stddev"] == 0.0


def test_directory_order_and_nulls(ledger):
    rows = hotspots.hotspot_directory_report(ledger).collect()
    assert [r["address"] for r in rows] == ["g4", "g2", "g3", "g1"]
    g4 = rows[0]
    assert (g4["lat"], g4["lng"], g4["online"]) == (None, None, "offline")
    g3 = rows[2]
    assert g3["online"] is None and g3["short_city"] is None
    g1 = rows[3]
    assert g1["lat"] == pytest.approx(37.77, abs=0.05) and g1["lng"] == pytest.approx(-122.42, abs=0.05)


def with_stray(ledger):
    """The ledger with a large reward of a gateway that the inventory does not list."""
    stray = ledger.spark.createDataFrame([(3, T[3], "x9", "A", "g9", 50 * U)], ledger.rewards.schema)
    return dataclasses.replace(ledger, rewards=ledger.rewards.union(stray))


def test_hex_reports_leave_out_unlisted_gateways(ledger):
    stray = with_stray(ledger)
    rows = {r["hex"]: (r["amount"], r["count"]) for r in hexes.hex_rewards_report(stray, "2024-01-03", -2).collect()}
    assert rows == {H1: (pytest.approx(5.23456789), 2), H2: (0.0, 1)}
    top = hexes.hex_top_gateways(stray, "2024-01-03", -2, 1).collect()
    assert [(r["hex"], r["address"]) for r in top if r["hex"] == H1] == [(H1, "g1")] and "g9" not in {r["address"] for r in top}


def test_place_rewards(ledger):
    rows = {r["short_city"]: (r["gateways"], r["earning"], r["hnt"]) for r in hotspots.place_rewards(with_stray(ledger), "2024-01-03", -2).collect()}
    assert rows == {"city": (2, 2, pytest.approx(5.23456789)), None: (2, 0, 0.0)}


def test_price_gaps(ledger):
    assert [tuple(r) for r in rewards.price_gaps(ledger, 1).collect()] == [(2, 4, 2, 4, 8.0)]
    assert rewards.price_gaps(ledger, 2).count() == 0


def test_gateway_outages(ledger):
    # Epochs are blocks 1, 2, 3 and 5: g1 is paid in the first two, g2 in the last two.
    rows = [(r["gateway"], r["last_paid"].astimezone(UTC), r["resumed"], r["missed"]) for r in rewards.gateway_outages(ledger, 1).collect()]
    assert rows == [("g1", TS[2], None, 2)]
    late = ledger.spark.createDataFrame([(6, T[6], "y", "A", "g1", 0)], ledger.rewards.schema)
    again = rewards.gateway_outages(dataclasses.replace(ledger, rewards=ledger.rewards.union(late)), 1).collect()
    assert [(r["gateway"], r["resumed"].astimezone(UTC), r["missed"]) for r in again] == [("g1", TS[6], 2)]


def test_rewards_go_to_the_cell_held_then(ledger):
    moves = [("g1", 1, L1, H1), ("g1", 2, L3, H2), ("g1", 2, L3, H2), ("g2", 3, None, None), ("g2", 4, L2, H1), ("g9", 1, L1, H1)]
    history = ledger.spark.createDataFrame(moves, "address string, block bigint, location string, location_hex string")
    rows = sorted(tuple(r) for r in hexes.hex_rewards_where_earned(ledger.rewards, history).collect())
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert rows == [(first, H1, 1, 1, 1.0), (first, H2, 1, 1, 2.0), (second, H1, 1, 1, 1.23456789)]


def test_compacted_activity(ledger, tmp_path):
    rows = sorted(tuple(r) for r in folded_gateway_activity(ledger.rewards, str(tmp_path)).collect())
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert rows == [("1Wh4bh", first, 1, 4.0, 2), ("g1", first, 2, 3.0, 2), ("g2", second, 2, 2.23456789, 5)]


def test_fleet_counts_own_credits(ledger):
    rows = {r["owner"]: (r["gateways"], r["hnt"], r["credited_hnt"]) for r in hotspots.owner_fleet_summary(with_stray(ledger), "2024-01-03", -2).collect()}
    assert rows == {"A": (2, 3.0, 2.0), "B": (2, pytest.approx(2.23456789), 1.0)}


def test_validation_counts_and_keeps_broken_rows(ledger, tmp_path):
    """One made-up broken row per rule."""
    f = ledger.spark.createDataFrame
    inventory = [("b1", "n", "A", "FULL", 1, None, None, None, None, None), ("b2", None, None, "full", 1, None, L1 + "\n", None, None, None)]
    broken = dataclasses.replace(
        ledger,
        gateway_inventory=ledger.gateway_inventory.union(f(inventory, ledger.gateway_inventory.schema)),
        gateway_status=ledger.gateway_status.union(f([("b1", None, None, None)], ledger.gateway_status.schema)),
        vars_inventory=ledger.vars_inventory.where("name != 'consensus_percent'"),
    )
    rules = {r["rule"]: r["rows"] for r in quality.ledger_load_validate(broken, str(tmp_path)).collect()}
    assert rules == {"mode_domain": 1, "owner_null": 1, "name_null": 1, "bad_cell": 1, "online_domain": 1, "bad_share": 1}
    kept = ledger.spark.read.parquet(str(tmp_path / "quarantine"))
    assert {r["rule"] for r in kept.select("rule").distinct().collect()} == {"mode_domain", "owner_null", "name_null", "bad_cell", "online_domain"}
    assert ledger.spark.read.parquet(str(tmp_path / "typed" / "gateway_inventory")).count() == 6
    with pytest.raises(quality.ValidationError):
        quality.ledger_load_validate(broken, strict=True)


def test_directory_strict_mode_fails_on_a_missing_status(ledger):
    with pytest.raises(hotspots.DirectoryError):
        hotspots.hotspot_directory_report(ledger, strict=True)
