"""Range joins and the backward as-of join, as bucketed equi-joins.

Spark plans a join whose only condition is a range as a nested loop. Here the key
axis is cut into buckets of width ``w``; each range is exploded over the buckets it
touches and the join becomes an equi-join on the bucket with the range as a residual
filter. The range side is small (prices, per-date spans, cutoffs): its size is
counted before it is broadcast, and above the limit both sides are shuffled on the
bucket instead, which AQE can split if one bucket is hot.

``w`` defaults to the mean range length, so a key meets about two candidate ranges.
Ranges open on one side (NULL bound) reach the edge buckets, and keys beyond the
edges are clamped to them, so no key ever misses an open range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most rows a range table may have, after bucket explosion, to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


@dataclass(frozen=True)
class _Stats:
    first: int | None
    last: int | None
    count: int
    open_count: int
    closed_low: bool
    closed_high: bool
    width: int


def _range_stats(ranges: DataFrame, lo: str, hi: str) -> _Stats:
    lo_c, hi_c = F.col(lo), F.col(hi)
    row = ranges.agg(
        F.min(F.coalesce(lo_c, hi_c)).alias("first"),
        F.max(F.coalesce(hi_c, lo_c)).alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(lo_c.isNull() | hi_c.isNull()).alias("n_open"),
        (F.count_if(lo_c.isNull()) == 0).alias("closed_low"),
        (F.count_if(hi_c.isNull()) == 0).alias("closed_high"),
        F.avg(F.when(lo_c.isNotNull() & hi_c.isNotNull() & (hi_c >= lo_c), hi_c - lo_c + 1)).alias("mean_len"),
    ).first()
    n, n_open = int(row["n"] or 0), int(row["n_open"] or 0)
    if row["first"] is None:
        return _Stats(None, None, n, n_open, True, True, 1)
    width = int(row["mean_len"] or 1)
    return _Stats(int(row["first"]), int(row["last"]), n, n_open, row["closed_low"], row["closed_high"], max(1, width))


def range_join(
    left: DataFrame,
    key: str,
    ranges: DataFrame,
    lo: str,
    hi: str,
    how: str = "inner",
    width: int | None = None,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``left`` rows to every range with ``lo <= left[key] <= hi``.

    ``lo`` or ``hi`` NULL means unbounded on that side; ranges with ``lo > hi`` match
    nothing. ``how`` is ``inner`` or ``left`` (unmatched left rows kept with NULLs).
    A left row meets as many ranges as contain its key. Range-side columns must
    not clash with left-side names.
    """
    stats = _range_stats(ranges, lo, hi)
    if stats.first is None:
        if how == "inner":
            return left.join(ranges, F.lit(False), "inner")
        return left.join(ranges.limit(0), F.lit(False), "left")
    if how == "inner":
        # As literals, the outermost bounds reach the scan of the left table.
        left = left.where((F.col(key) >= stats.first) if stats.closed_low else F.lit(True)).where((F.col(key) <= stats.last) if stats.closed_high else F.lit(True))
    w = width or stats.width
    first_b, last_b = stats.first // w, stats.last // w

    lo_c, hi_c = F.col(lo), F.col(hi)
    start_b = F.coalesce(F.floor(lo_c / w), F.lit(first_b)).cast(T.LongType())
    end_b = F.coalesce(F.floor(hi_c / w), F.lit(last_b)).cast(T.LongType())
    valid = lo_c.isNull() | hi_c.isNull() | (lo_c <= hi_c)
    exploded = ranges.where(valid).withColumn("_rj_bucket", F.explode(F.sequence(start_b, end_b)))

    # Bound on the broadcast size, one row per range and bucket touched: a closed
    # range of length L touches at most L / w + 2 buckets and the mean L is w (when
    # w is derived); an open range may reach every bucket.
    span_buckets = last_b - first_b + 1
    per_closed = 3 if width is None else 2 + max(1, stats.width // w)
    bound = stats.count * per_closed + stats.open_count * span_buckets
    right = F.broadcast(exploded) if bound <= broadcast_limit else exploded

    k = F.col(key)
    bucket = F.greatest(F.lit(first_b), F.least(F.lit(last_b), F.floor(k / w))).cast(T.LongType())
    probe = left.withColumn("_rj_key_bucket", bucket)
    cond = (
        (F.col("_rj_key_bucket") == F.col("_rj_bucket"))
        & (lo_c.isNull() | (k >= lo_c))
        & (hi_c.isNull() | (k <= hi_c))
    )
    return probe.join(right, cond, how).drop("_rj_key_bucket", "_rj_bucket")


def validity_intervals(points: DataFrame, key: str, start: str = "_iv_start", end: str = "_iv_end") -> DataFrame:
    """Distinct key values as ``[key, next key - 1]`` intervals, the last one open.

    The ordering window sees only the distinct keys of a small table (prices,
    cutoffs), never the large side of a join.
    """
    keys = points.select(F.col(key).alias(start)).where(F.col(start).isNotNull()).distinct()
    nxt = F.lead(start).over(Window.orderBy(start))
    return keys.withColumn(end, nxt - 1)


def asof_backward(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    how: str = "left",
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Backward as-of join: each left row meets the right rows at the greatest right key <= its key.

    All right rows at that key are matched (two rows at one key double the left row),
    and no distance limit applies. With ``how='left'`` a left row with no such key is
    kept once with NULL right columns. The right key column keeps its name.
    """
    iv = validity_intervals(right, right_key)
    rows = right.join(iv, F.col(right_key) == F.col("_iv_start"), "inner").drop("_iv_start")
    rows = rows.withColumn("_iv_lo", F.col(right_key))
    out = range_join(left, left_key, rows, "_iv_lo", "_iv_end", how=how, broadcast_limit=broadcast_limit)
    return out.drop("_iv_lo", "_iv_end")


def first_at_or_above(left: DataFrame, key: str, cutoffs: DataFrame, cutoff: str, how: str = "inner") -> DataFrame:
    """Forward as-of join: each left row meets the smallest cutoff >= its key.

    Used to assign rows to the first requested cutoff that includes them.
    """
    c = cutoffs.select(F.col(cutoff).alias("_fc_hi")).where(F.col("_fc_hi").isNotNull()).distinct()
    prev = F.lag("_fc_hi").over(Window.orderBy("_fc_hi"))
    iv = c.withColumn("_fc_lo", prev + 1)
    out = range_join(left, key, iv, "_fc_lo", "_fc_hi", how=how)
    return out.withColumnRenamed("_fc_hi", cutoff).drop("_fc_lo")
