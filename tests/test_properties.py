"""Random small ledgers: the many-dates plans agree with brute force per date."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerframe.operators import spans
from ledgerframe.plans import accounts
from ledgerframe.sources.ledger import Ledger

DAY = 86_400
BASE = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())

# Block times in seconds from 2024-01-01: midnights, ties and backward steps all occur.
block_times = st.lists(
    st.one_of(st.integers(0, 6 * DAY), st.sampled_from([0, DAY, 2 * DAY, 3 * DAY])), min_size=1, max_size=25
)
snapshots = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 25), st.integers(-5, 50)), min_size=0, max_size=30
)
days = st.lists(st.integers(-2, 8), min_size=1, max_size=6)


def _ledger(spark, times, snaps):
    utc = dt.timezone.utc
    b = [(h + 1, dt.datetime.fromtimestamp(BASE + t, utc)) for h, t in enumerate(times)]
    a = [(addr, blk, bal, 0, 0, None, None, 0) for addr, blk, bal in snaps]
    a = a + a[:3]  # exact repeats
    f = spark.createDataFrame
    empty = lambda schema: f([], schema)
    return Ledger(
        blocks=f(b, "height bigint, timestamp timestamp"),
        accounts=f(
            a,
            "address string, block bigint, balance bigint, dc_balance bigint, security_balance bigint, "
            "mobile_balance bigint, iot_balance bigint, staked_balance bigint",
        ),
        rewards=empty("block bigint, time bigint, transaction_hash string, account string, gateway string, amount bigint"),
        oracle_prices=empty("block bigint, price bigint"),
        vars_inventory=empty("name string, value string"),
        gateway_inventory=empty("address string"),
        gateway_status=empty("address string"),
        locations=empty("location string"),
    ), b, a


def _low(b, t):
    c = [(ts, h) for h, ts in b if ts >= t]
    return min(c)[1] if c else None


def _high(b, t):
    c = [(ts, h) for h, ts in b if ts <= t]
    return max(c)[1] if c else None


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(block_times, days, st.integers(-3, 3))
def test_many_spans_match_single_lookups(spark, times, day_offsets, n):
    led, b, _ = _ledger(spark, times, [])
    reqs = [(dt.date(2024, 1, 1) + dt.timedelta(days=d), n) for d in day_offsets]
    got = {(r["start"], r["days"]): (r["low"], r["high"]) for r in spans.block_spans_for_days(
        led.blocks, spans.date_day_requests(spark, reqs), "low_day", "high_day").collect()}
    for d, k in reqs:
        ts = spans.TimeSpan.from_date(d, k)
        want = (_low(b, ts.low), _high(b, ts.high))
        assert got[(d, k)] == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(block_times, snapshots, days)
def test_supply_matches_per_date_brute_force(spark, times, snaps, day_offsets):
    led, b, a = _ledger(spark, times, snaps)
    dates = sorted({dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in day_offsets})
    got = {r["date"]: (r["block"], r["hnt"]) for r in accounts.supply_by_dates(led, dates).collect()}
    acc = pd.DataFrame(a, columns=["address", "block", "balance", "dc", "sec", "mob", "iot", "stk"])
    for d in dates:
        cut = _high(b, dt.datetime.combine(d, dt.time(), dt.timezone.utc))
        if cut is None:
            assert got[d] == (None, None)
            continue
        rows = acc[(acc.block <= cut) & (acc.balance > 0)]
        want = float(rows.groupby("address")["balance"].max().sum()) / 1e8 if len(rows) else 0.0
        assert got[d][0] == cut
        assert abs(got[d][1] - want) < 1e-12
