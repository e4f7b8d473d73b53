"""Block reports: the block span command, many spans at once, and chain health.

``blocks`` does not grow with the network (one row per block), but it is still
processed as a distributed table: the consecutive-block comparisons are an
equi-join of height ``h`` with ``h - 1`` rather than an ordered window, which
would pull the whole chain into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions import units
from ledgerframe.operators import spans
from ledgerframe.sources.ledger import Ledger


def block_span_report(ledger: Ledger, date: dt.date | str, days: int = 1) -> DataFrame:
    """One row: ``blockspan{low, high}`` and ``timespan{low, high}`` for a date and day count."""
    ts = spans.TimeSpan.from_date(date, days)
    bs = spans.block_span(ledger.blocks, ts)
    row = [((bs.low, bs.high), (ts.low, ts.high))]
    schema = "blockspan struct<low:bigint,high:bigint>, timespan struct<low:timestamp,high:timestamp>"
    return ledger.spark.createDataFrame(row, schema)


def block_span_many(ledger: Ledger, requests: list[tuple[dt.date, int]]) -> DataFrame:
    """Resolve many (date, days) requests to inclusive block bounds in one job."""
    req = spans.date_day_requests(ledger.spark, requests)
    out = spans.block_spans_for_days(ledger.blocks, req, "low_day", "high_day")
    return out.select("start", "days", "low", "high")


def block_range_filter(ledger: Ledger, lo: int | None, hi: int | None, style: str = "closed") -> DataFrame:
    """Reward rows inside ``[lo, hi]`` under a bound style (``closed``, ``open_low``, ``upto``)."""
    return ledger.rewards.where(spans.span_filter("block", spans.BlockSpan(lo, hi), style))


def _with_predecessor(blocks: DataFrame) -> DataFrame:
    """Each block joined to the block one lower in height, when present."""
    cur = blocks.select("height", "timestamp", units.micros("timestamp").alias("us"))
    prev = blocks.select(
        (F.col("height") + 1).alias("height"),
        F.col("timestamp").alias("prev_timestamp"),
        units.micros("timestamp").alias("prev_us"),
    )
    return cur.join(prev, "height", "inner").withColumn(
        "gap", (F.col("us") - F.col("prev_us")).cast(T.DoubleType()) / F.lit(1e6)
    )


def block_daily_stats(ledger: Ledger) -> DataFrame:
    """Per UTC day: block count, height range and spacing between consecutive blocks."""
    b = ledger.blocks.select("height", "timestamp", units.day_of_micros(units.micros("timestamp")).alias("d"))
    counts = b.groupBy("d").agg(
        F.count(F.lit(1)).alias("blocks"), F.min("height").alias("first_height"), F.max("height").alias("last_height")
    )
    gaps = (
        _with_predecessor(ledger.blocks)
        .groupBy(units.day_of_micros("us").alias("d"))
        .agg(F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"), F.avg("gap").alias("mean_gap"))
    )
    return counts.join(gaps, "d", "left").select(
        units.date_of_day("d").alias("day"), "blocks", "first_height", "last_height", "min_gap", "max_gap", "mean_gap"
    )


def chain_halts(ledger: Ledger, threshold_seconds: float = 3600) -> DataFrame:
    """Consecutive blocks whose timestamps lie more than ``threshold_seconds`` apart."""
    p = _with_predecessor(ledger.blocks)
    return p.where(F.col("gap") > F.lit(float(threshold_seconds))).select(
        (F.col("height") - 1).alias("from_height"),
        F.col("height").alias("to_height"),
        F.col("prev_timestamp").alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        F.col("gap").alias("gap_seconds"),
    )


def nonmonotone_blocks(ledger: Ledger) -> DataFrame:
    """Blocks whose timestamp does not advance past their predecessor's."""
    p = _with_predecessor(ledger.blocks)
    return p.where(F.col("us") <= F.col("prev_us")).select(
        "height", "timestamp", "prev_timestamp", F.col("gap").alias("delta_seconds")
    )
