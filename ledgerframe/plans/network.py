"""Network reward summary and chain settings.

The statistics describe **epoch totals** (sums per distinct reward ``time``), not
single rewards, over all gateways including the securities pseudo-gateway and
NULL. The online count and the reward shares are current values, whatever the
period. Shares are fractions despite their ``_percent`` names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions import units
from ledgerframe.plans import common, rewards
from ledgerframe.sources.ledger import Ledger

SHARE_NAMES = ["securities_percent", "consensus_percent", "poc_challengers_percent"]

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(value: str = "value"):
    """Text to double when it is a decimal number (surrounding white space allowed), else NULL."""
    v = F.btrim(F.col(value), F.lit(" \t\n\r\f\v"))
    return F.when(v.rlike(_NUMBER), v.try_cast(T.DoubleType()))


def network_settings(ledger: Ledger) -> DataFrame:
    """One row with the three reward-share settings as doubles (NULL if missing or not numeric)."""
    v = ledger.vars_inventory.where(F.col("name").isin(SHARE_NAMES)).select("name", parse_number().alias("x"))
    return v.groupBy().pivot("name", SHARE_NAMES).agg(F.first("x")).select(
        *[F.col(n).cast(T.DoubleType()).alias(n) for n in SHARE_NAMES]
    )


def _scalars(ledger: Ledger) -> tuple[dict, int]:
    shares = network_settings(ledger).first().asDict()
    online = ledger.gateway_status.agg(F.count_if(F.col("online") == F.lit("online")).alias("n")).first()["n"]
    return shares, int(online or 0)


def _avg_reward(total, days: int | None, shares: dict, online: int):
    s = [shares.get(n) for n in SHARE_NAMES]
    if days == 0 or online == 0 or any(x is None for x in s):
        return F.lit(None).cast(T.DoubleType())
    per_day = total if days is None else total / F.lit(float(abs(days)))
    return per_day * F.lit(1.0 - s[1] - s[0] - s[2]) / F.lit(float(online))


def network_rewards_report(ledger: Ledger, date: dt.date | str, days: int = -1) -> DataFrame:
    """One row: shares, online gateways, average daily reward per online gateway, epoch statistics.

    The job fails when a span bound is missing. The reward per online gateway is
    ``(total / |days|) * (1 - consensus - securities - challengers) / online`` and
    NULL when it is undefined (no days, nobody online, a share missing).
    """
    span = common.span_of_days(ledger, date, days).require()
    shares, online = _scalars(ledger)
    e = common.rewards_in(ledger, span).groupBy("time").agg(units.exact_sum("amount").alias("amount"))
    e = e.withColumn("hnt", units.scaled("amount"))
    stats = e.agg(*rewards.distribution("hnt", "amount"))
    return stats.select(
        F.lit(shares["securities_percent"]).cast(T.DoubleType()).alias("securities_percent"),
        F.lit(shares["consensus_percent"]).cast(T.DoubleType()).alias("consensus_percent"),
        F.lit(online).cast(T.LongType()).alias("hotspots_online"),
        _avg_reward(F.col("total"), days, shares, online).alias("hotspot_avg_rewards"),
        F.struct("min", "max", "total", "median", "stddev").alias("rewards"),
    )


def daily_network_rewards(
    ledger: Ledger, start: dt.date | str = "2023-11-02", end: dt.date | str = "2024-03-01"
) -> DataFrame:
    """The network report for every date with a one-day look-back, in one job.

    Rewards are tagged with the date whose span contains their block (a broadcast
    bucketed range join over one span per date), reduced to epoch totals per
    (date, time), then summarised per date; each day holds a bounded number of epochs.
    """
    spark = ledger.spark
    resolved = common.day_spans(ledger, units.date_range(start, end), -1)
    span_rows = common.span_frame(spark, resolved, complete_only=True)
    shares, online = _scalars(ledger)
    tagged = common.assign_dates(ledger.rewards.select("block", "time", "amount"), "block", span_rows)
    e = tagged.groupBy("date", "time").agg(units.exact_sum("amount").alias("amount"))
    e = e.withColumn("hnt", units.scaled("amount"))
    stats = e.groupBy("date").agg(*rewards.distribution("hnt", "amount"))
    out = span_rows.select("date").join(stats, "date", "left")
    z = F.lit(0.0)
    return out.select(
        "date",
        *[F.coalesce(F.col(c), z).alias(c) for c in ["min", "max", "total", "median", "stddev"]],
        F.lit(online).cast(T.LongType()).alias("hotspots_online"),
        _avg_reward(F.coalesce(F.col("total"), z), None, shares, online).alias("hotspot_avg_rewards"),
    )
