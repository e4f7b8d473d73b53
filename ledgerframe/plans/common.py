"""Building blocks shared by the reports: span resolution and price valuation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import units
from ledgerframe.operators import rangejoin, spans
from ledgerframe.sources.ledger import Ledger


def span_of_days(ledger: Ledger, date: dt.date | str, days: int) -> spans.BlockSpan:
    """Block span of ``date`` 00:00 UTC and ``days`` days from it, sorted."""
    return spans.block_span(ledger.blocks, spans.TimeSpan.from_date(date, days))


def span_of_dates(ledger: Ledger, start: dt.date | str, end: dt.date | str) -> spans.BlockSpan:
    """Block span of two dates' midnights, in either order."""
    return spans.block_span(ledger.blocks, spans.TimeSpan.for_date_range(start, end))


def rewards_in(ledger: Ledger, span: spans.BlockSpan, style: str = "closed") -> DataFrame:
    """Rewards rows inside a block span; a span missing a bound selects nothing."""
    return ledger.rewards.where(spans.span_filter("block", span, style))


def with_prices(rewards: DataFrame, prices: DataFrame, how: str = "left") -> DataFrame:
    """Each reward row once per price row at the greatest price block <= its block.

    Adds ``price_block`` and ``price``; rows older than the first price keep NULLs.
    """
    p = prices.select(F.col("block").alias("price_block"), "price")
    return rangejoin.asof_backward(rewards, "block", p, "price_block", how=how)


def reward_type(gateway: str | Column = "gateway") -> Column:
    g = units.col_(gateway)
    return F.when(g.eqNullSafe(F.lit(units.SECURITIES_GATEWAY)), F.lit("securities")).otherwise(F.lit("validator"))


def validator(gateway: str | Column = "gateway") -> Column:
    g = units.col_(gateway)
    return F.when(g.eqNullSafe(F.lit(units.SECURITIES_GATEWAY)), F.lit(None).cast("string")).otherwise(g)


def is_real_gateway(gateway: str | Column = "gateway") -> Column:
    """Gateways other than NULL and the securities pseudo-gateway."""
    g = units.col_(gateway)
    return g.isNotNull() & (g != F.lit(units.SECURITIES_GATEWAY))


def reward_day(time: str | Column = "time") -> Column:
    return units.utc_date_of_seconds(time)


def day_spans(ledger: Ledger, dates: list[dt.date], back_days: int = -1) -> list[tuple[dt.date, int | None, int | None]]:
    """Resolve ``(D, back_days)`` spans for many dates in one job; bounded by the calendar.

    Returns ``(date, low, high)`` for each date, in date order.
    """
    spark = ledger.spark
    req = spans.date_day_requests(spark, [(d, back_days) for d in dates])
    rows = spans.block_spans_for_days(ledger.blocks, req, "low_day", "high_day").select("start", "low", "high").collect()
    out = [(r["start"], r["low"], r["high"]) for r in rows]
    return sorted(out, key=lambda t: t[0])


def span_frame(spark, resolved: list[tuple[dt.date, int | None, int | None]], complete_only: bool = True) -> DataFrame:
    """Resolved per-date spans as a small frame ``(date, low, high)``."""
    rows = [r for r in resolved if not complete_only or (r[1] is not None and r[2] is not None)]
    return spark.createDataFrame(rows, "date date, low bigint, high bigint")


def assign_dates(rows: DataFrame, key: str, span_rows: DataFrame, open_low: bool = False) -> DataFrame:
    """Tag each row with every date whose span contains ``rows[key]``.

    Spans are ``[low, high]`` or, with ``open_low``, ``(low, high]``. Inverted spans
    match nothing. A row inside two spans (a midnight block) appears twice.
    """
    lo = (F.col("low") + 1) if open_low else F.col("low")
    r = span_rows.select(F.col("date"), lo.alias("_sp_lo"), F.col("high").alias("_sp_hi"))
    return rangejoin.range_join(rows, key, r, "_sp_lo", "_sp_hi", how="inner").drop("_sp_lo", "_sp_hi")
