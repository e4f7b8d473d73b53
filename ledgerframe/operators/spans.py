"""Time spans, block spans and block range filters.

A *time span* is a pair of UTC instants ``low <= high``: a date and a signed day
count, or two dates, sorted so that negative counts look back and swapped dates
are accepted. A *block span* is the pair of block heights bounding a time span:

* ``low``  is the height of the block with the earliest timestamp at or after
  ``time.low`` (timestamp ties: the smallest height);
* ``high`` is the height of the block with the latest timestamp at or before
  ``time.high`` (ties: the largest height).

Blocks are chosen by timestamp, not height, and both bounds are inclusive, so a
block stamped exactly at midnight bounds both days. When no block lies inside the
period but blocks exist on both sides, ``low > high`` and the span selects nothing.
A side with no qualifying block gives NULL.

One span is resolved by a single aggregation over ``blocks`` whose two scalars go
to the driver, where they become literals in later filters (so Parquet row groups
and JDBC partitions are pruned). Many spans whose instants are midnights are
resolved together by reducing ``blocks`` to one row per UTC day and running
min/max lookups over that small calendar.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions import units


@dataclass(frozen=True)
class TimeSpan:
    """Two UTC instants, as epoch microseconds, with ``low <= high``."""

    low_us: int
    high_us: int

    @classmethod
    def from_date(cls, date: dt.date | str, days: int = 1) -> TimeSpan:
        """``date`` 00:00 UTC and ``days`` days later (or earlier), sorted."""
        start = units.midnight_micros(units.as_date(date))
        end = start + int(days) * units.DAY_MICROS
        return cls(min(start, end), max(start, end))

    @classmethod
    def for_date_range(cls, start: dt.date | str, end: dt.date | str) -> TimeSpan:
        """Midnights of two dates, in either order."""
        a = units.midnight_micros(units.as_date(start))
        b = units.midnight_micros(units.as_date(end))
        return cls(min(a, b), max(a, b))

    @property
    def low(self) -> dt.datetime:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=self.low_us)

    @property
    def high(self) -> dt.datetime:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=self.high_us)


@dataclass(frozen=True)
class BlockSpan:
    """Inclusive block heights; either may be None, and ``low > high`` selects nothing."""

    low: int | None
    high: int | None

    @property
    def complete(self) -> bool:
        return self.low is not None and self.high is not None

    def require(self) -> BlockSpan:
        """Raise when a bound is missing, for reports that cannot run without one."""
        if not self.complete:
            raise ValueError(f"block span has a missing bound: {self}")
        return self


def block_span(blocks: DataFrame, span: TimeSpan) -> BlockSpan:
    """Resolve one time span to block heights with one aggregation over ``blocks``."""
    ts = units.micros("timestamp")
    key = F.struct(ts.alias("ts"), F.col("height").alias("height"))
    row = blocks.agg(
        F.min(F.when(ts >= F.lit(span.low_us), key)).alias("lo"),
        F.max(F.when(ts <= F.lit(span.high_us), key)).alias("hi"),
    ).first()
    lo = row["lo"]["height"] if row["lo"] is not None else None
    hi = row["hi"]["height"] if row["hi"] is not None else None
    return BlockSpan(lo, hi)


def span_filter(block: str | Column, span: BlockSpan, style: str = "closed") -> Column:
    """Predicate selecting heights inside ``span`` under one of three bound styles.

    ``closed``   low <= block <= high (the reward reports),
    ``open_low`` low <  block <= high (the balance report),
    ``upto``     block <= high        (the supply report).

    A missing bound needed by the style selects nothing.
    """
    b = units.col_(block)
    if style == "upto":
        return b <= F.lit(span.high) if span.high is not None else F.lit(False)
    if not span.complete:
        return F.lit(False)
    if style == "closed":
        return b.between(F.lit(span.low), F.lit(span.high))
    if style == "open_low":
        return (b > F.lit(span.low)) & (b <= F.lit(span.high))
    raise ValueError(f"unknown bound style {style!r}")


def _day_lookup(blocks: DataFrame, request_days: DataFrame) -> DataFrame:
    """For each UTC day number in ``request_days.day``, the low and high bound heights.

    ``low_at``:  height of the earliest block at or after that day's midnight.
    ``high_at``: height of the latest block at or before that day's midnight.

    ``blocks`` is read once and reduced to one row per day, which come back as a local
    table; the running min and max then run over that calendar.
    """
    ts = units.micros("timestamp")
    key = F.struct(ts.alias("ts"), "height")
    daily = blocks.groupBy(units.day_of_micros(ts).alias("day")).agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.max(F.when(ts % units.DAY_MICROS == 0, key)).alias("midnight")
    )
    calendar = blocks.sparkSession.createDataFrame(daily.collect(), daily.schema)
    days = request_days.select("day").unionByName(calendar.select("day")).distinct()
    # One row per day of history: a global ordering is cheap.
    onwards = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.join(calendar, "day", "left").select(
        "day",
        F.min("first").over(onwards)["height"].alias("low_at"),
        F.greatest("midnight", F.max("last").over(earlier))["height"].alias("high_at"),
    )


def block_spans_for_days(blocks: DataFrame, requests: DataFrame, low_day: str, high_day: str) -> DataFrame:
    """Resolve many midnight-to-midnight spans at once.

    ``requests`` carries two UTC day-number columns, ``low_day <= high_day``; the
    result adds ``low`` and ``high`` heights. Requests keep their rows (and any other
    columns); the lookup table has one row per calendar day and is broadcast.
    """
    req_days = requests.select(F.col(low_day).alias("day")).unionByName(requests.select(F.col(high_day).alias("day")))
    look = _day_lookup(blocks, req_days)
    lo = F.broadcast(look.select(F.col("day").alias("_lo_day"), F.col("low_at").alias("low")))
    hi = F.broadcast(look.select(F.col("day").alias("_hi_day"), F.col("high_at").alias("high")))
    return (
        requests.join(lo, F.col(low_day) == F.col("_lo_day"), "left")
        .join(hi, F.col(high_day) == F.col("_hi_day"), "left")
        .drop("_lo_day", "_hi_day")
    )


def date_day_requests(spark, pairs: list[tuple[dt.date, int]]) -> DataFrame:
    """A request frame of (start date, signed days) with sorted day-number bounds."""
    rows = []
    for i, (d, n) in enumerate(pairs):
        a = units.day_number(units.as_date(d))
        b = a + int(n)
        rows.append((i + 1, units.as_date(d), int(n), min(a, b), max(a, b)))
    schema = "ordinal int, start date, days int, low_day int, high_day int"
    return spark.createDataFrame(rows, schema)
