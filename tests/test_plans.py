"""Physical plans: span filters reach the scan and range joins are hash joins."""

import os

import pytest

from ledgerframe import jobs
from ledgerframe.operators import rangejoin
from ledgerframe.plans import accounts, common, hexes, network
from ledgerframe.sources.ledger import Ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_span_filter_pushed_into_rewards_scan(spark, sf001):
    plan = _plan(jobs.hex_rewards_report(spark, sf001))
    assert "GreaterThanOrEqual(block," in plan and "LessThanOrEqual(block," in plan


def test_asof_join_is_a_hash_join(spark, sf001):
    plan = _plan(jobs.reward_price_asof(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_range_join_without_broadcast_uses_buckets(spark, sf001):
    r = spark.read.parquet(os.path.join(sf001, "rewards.parquet"))
    ranges = spark.createDataFrame([(1, 2239188, 2240611), (2, 2240612, None)], "id int, lo bigint, hi bigint")
    small = rangejoin.range_join(r, "block", ranges, "lo", "hi", broadcast_limit=0)
    big = rangejoin.range_join(r, "block", ranges, "lo", "hi")
    assert small.count() == big.count() == r.where("block >= 2239188").count()
    assert "NestedLoopJoin" not in _plan(small)


@pytest.mark.parametrize("report", [hexes.daily_hex_rewards, network.daily_network_rewards, accounts.balance_all_accounts_by_date])
def test_one_date_of_a_daily_report_reads_its_own_blocks(spark, sf001, report):
    plan = _plan(report(Ledger.from_parquet(spark, sf001), "2024-01-10", "2024-01-10"))
    assert "GreaterThanOrEqual(block," in plan and "LessThanOrEqual(block," in plan


def test_daily_earnings_of_missing_days_are_read_by_time(spark, sf001, tmp_path, monkeypatch):
    read = []

    def report(ledger):
        read.append(_plan(ledger.rewards))
        return ledger.rewards.groupBy(common.reward_day().alias("day")).count()

    monkeypatch.setattr(jobs.rewards, "account_daily_rewards", report)
    jobs.account_daily_rewards(spark, sf001, str(tmp_path / "t"))
    assert len(read) == 1 and "GreaterThanOrEqual(time," in read[0] and "LessThanOrEqual(time," in read[0]
