"""Column helpers for base units, exact sums and UTC calendar days.

Amounts, balances and prices are integers worth 1e-8 of a token or dollar. Sums are
taken exactly as ``decimal(38,0)`` (a ``bigint`` sum could overflow and would raise
under ANSI mode) and converted to ``double`` only at the end, *before* scaling: a
decimal division would round to six places.

Times are handled as UTC epoch microseconds or UTC day numbers, never through the
session time zone, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIT = 100_000_000  # base units per token or per US dollar
DAY_SECONDS = 86_400
DAY_MICROS = DAY_SECONDS * 1_000_000

# Pseudo-gateway that marks security-token rewards.
SECURITIES_GATEWAY = "1Wh4bh"

EXACT = T.DecimalType(38, 0)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """A base-unit integer as an exact decimal, ready to be summed."""
    return col_(c).cast(EXACT)


def exact_sum(c: str | Column) -> Column:
    """Exact sum of a base-unit column as ``decimal(38,0)``."""
    return F.sum(exact(c)).cast(EXACT)


def scaled(c: str | Column) -> Column:
    """Base units (integer or exact decimal) to tokens or dollars as a double."""
    return col_(c).cast(T.DoubleType()) / F.lit(float(UNIT))


def usd_value(amount: str | Column, price: str | Column) -> Column:
    """USD value of an amount at a price: each operand scaled first, then multiplied."""
    return scaled(amount) * scaled(price)


def floor_zero(c: str | Column) -> Column:
    """Negative values and NULL become 0."""
    return F.coalesce(F.greatest(F.lit(0), col_(c)), F.lit(0))


def micros(ts: str | Column) -> Column:
    """A timestamp as UTC epoch microseconds."""
    return F.unix_micros(col_(ts))


def day_of_micros(us: str | Column) -> Column:
    """UTC day number (days since 1970-01-01) of an epoch-microsecond value."""
    return F.floor(col_(us) / F.lit(DAY_MICROS)).cast(T.IntegerType())


def day_of_seconds(secs: str | Column) -> Column:
    """UTC day number of an epoch-seconds value."""
    return F.floor(col_(secs) / F.lit(DAY_SECONDS)).cast(T.IntegerType())


def date_of_day(day: str | Column) -> Column:
    """UTC day number to a ``date``."""
    return F.date_from_unix_date(col_(day))


def utc_date_of_seconds(secs: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return date_of_day(day_of_seconds(secs))


def utc_date_of_timestamp(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return date_of_day(day_of_micros(micros(ts)))


def instant_of_seconds(secs: str | Column) -> Column:
    """Epoch seconds to a timestamp (an instant)."""
    return F.timestamp_seconds(col_(secs))


def day_number(d: dt.date) -> int:
    """Python date to UTC day number."""
    return (d - dt.date(1970, 1, 1)).days


def midnight_micros(d: dt.date) -> int:
    """Epoch microseconds of ``d`` 00:00 UTC."""
    return day_number(d) * DAY_MICROS


def as_date(d: dt.date | str) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def date_range(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    """Every date from ``start`` to ``end`` inclusive."""
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
