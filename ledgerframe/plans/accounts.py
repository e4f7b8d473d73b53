"""Account reports: token supply and account balances over many dates.

Both reports take a **maximum**, not a latest value:

* supply at a date is the sum over accounts of each account's highest positive
  balance at any block up to the date (an all-time peak: it never falls and counts
  moved tokens twice);
* balance at a date is, per column, the highest value during the preceding UTC day,
  over blocks ``(low, high]`` of that day's span. An idle or unknown account gives
  zeros; there is no carry-forward.

Many dates are served by one scan of ``accounts``. For supply, each positive row is
assigned to the first requested cutoff at or above its block, reduced to a peak per
(address, cutoff), turned into increments over the running peak, and summed per
cutoff with a running total. For balances, rows are tagged with the dates whose
span contains them through the bucketed range join, then reduced per
(address, date).

What accounts really held at a date is the circulating supply: the latest snapshot of
each account, however old. It is computed the same way, from the changes between the
last snapshots before successive cutoffs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions import units
from ledgerframe.operators import rangejoin, spans
from ledgerframe.operators.steps import written
from ledgerframe.plans import common
from ledgerframe.sources.ledger import Ledger

BALANCE_MEASURES = [
    ("dc", "dc_balance", False),
    ("hnt", "balance", True),
    ("mobile", "mobile_balance", True),
    ("iot", "iot_balance", True),
    ("hst", "security_balance", True),
    ("staked_hnt", "staked_balance", True),
]


def cutoff_heights(ledger: Ledger, dates: list[dt.date]) -> DataFrame:
    """Per distinct date: the height of the latest block at or before its midnight."""
    spark = ledger.spark
    distinct = sorted(set(units.as_date(d) for d in dates))
    req = spark.createDataFrame(
        [(d, units.day_number(d)) for d in distinct], "date date, day int"
    ).withColumn("low_day", F.col("day"))
    out = spans.block_spans_for_days(ledger.blocks, req, "low_day", "day")
    # One row per requested date: bring them back as a local table so later jobs
    # do not recompute the block lookup.
    rows = [(r["date"], r["block"]) for r in out.select("date", F.col("high").alias("block")).collect()]
    return spark.createDataFrame(rows, "date date, block bigint")


def supply_at_cutoffs(accounts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Supply (exact base units) at each distinct non-NULL cutoff height in ``cutoffs.block``."""
    pos = accounts.where(F.col("balance") > 0).select("address", "block", "balance")
    cut = cutoffs.select(F.col("block").alias("cutoff")).where(F.col("cutoff").isNotNull()).distinct()
    tagged = rangejoin.first_at_or_above(pos, "block", cut, "cutoff")
    rises = supply_rises(tagged.groupBy("address", "cutoff").agg(F.max("balance").alias("peak")))
    return running_totals(cut, rises, ["supply"])


def supply_rises(peaks: DataFrame, *groups: str) -> DataFrame:
    """Per cutoff, by how much accounts outgrew their earlier peaks: ``cutoff, supply``.

    ``peaks`` holds each account's ``peak`` since the cutoff before. ``groups`` are further
    columns to sum by, the same for all rows of an account.
    """
    by_addr = Window.partitionBy("address").orderBy("cutoff")
    running = F.max("peak").over(by_addr.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rise = F.col("run") - F.coalesce(F.lag("run").over(by_addr), F.lit(0))
    return peaks.withColumn("run", running).select("cutoff", *groups, rise.alias("rise")).groupBy("cutoff", *groups).agg(units.exact_sum("rise").alias("supply"))


def running_totals(cutoffs: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Exact running totals of ``changes`` at each cutoff; both frames have a row per cutoff at most."""
    so_far = Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.sum(F.coalesce(c, F.lit(0).cast(units.EXACT))).over(so_far).cast(units.EXACT).alias(c) for c in columns]
    return cutoffs.join(changes, "cutoff", "left").select("cutoff", *totals)


def supply_by_dates(ledger: Ledger, dates: list[dt.date]) -> DataFrame:
    """Per distinct date: ``date, block, hnt`` (NULL block and hnt before the first block)."""
    cuts = cutoff_heights(ledger, dates)
    sup = supply_at_cutoffs(ledger.accounts, cuts)
    return cuts.join(F.broadcast(sup), cuts["block"] == sup["cutoff"], "left").select(
        "date",
        "block",
        F.when(F.col("block").isNotNull(), units.scaled(F.coalesce("supply", F.lit(0).cast(units.EXACT)))).alias("hnt"),
    )


def supply_report(ledger: Ledger, dates: list[dt.date | str]) -> DataFrame:
    """Per requested date, in request order (repeats kept): ``ordinal, date, block, hnt``."""
    ds = [units.as_date(d) for d in dates]
    req = ledger.spark.createDataFrame([(i + 1, d) for i, d in enumerate(ds)], "ordinal int, date date")
    by_date = supply_by_dates(ledger, ds)
    return req.join(F.broadcast(by_date), "date", "left").select("ordinal", "date", "block", "hnt").orderBy("ordinal")


def supply_daily_series(ledger: Ledger, start: dt.date | str = "2023-11-01", end: dt.date | str = "2024-03-01") -> DataFrame:
    """The supply figure for every date from ``start`` to ``end`` in one job."""
    return supply_by_dates(ledger, units.date_range(start, end))


def daily_circulating_supply(ledger: Ledger, start: dt.date | str = "2023-11-01", end: dt.date | str = "2024-03-01") -> DataFrame:
    """What accounts held at each midnight from ``start`` to ``end``, by their latest snapshots.

    Negative and NULL balances count as 0. Dates before the first block have NULL figures.
    """
    held = {"hnt": "balance", "hst": "security_balance", "staked_hnt": "staked_balance", "mobile": "mobile_balance", "iot": "iot_balance", "dc": "dc_balance"}
    figures = ["holders", *held]
    cuts = cutoff_heights(ledger, units.date_range(start, end))
    cutoffs = cuts.select(F.col("block").alias("cutoff")).where(F.col("cutoff").isNotNull()).distinct()
    rows = ledger.accounts.select(
        "address", "block", (units.floor_zero("balance") > 0).cast("long").alias("holders"), *[units.floor_zero(c).alias(name) for name, c in held.items()]
    )
    tagged = rangejoin.first_at_or_above(rows, "block", cutoffs, "cutoff")
    latest = tagged.groupBy("address", "cutoff").agg(F.max(F.struct("block", *figures)).alias("last")).select("address", "cutoff", "last.*")
    by_addr = Window.partitionBy("address").orderBy("cutoff")
    changes = latest.select("cutoff", *[(F.col(c) - F.coalesce(F.lag(c).over(by_addr), F.lit(0))).alias(c) for c in figures])
    totals = running_totals(cutoffs, changes.groupBy("cutoff").agg(*[units.exact_sum(c).alias(c) for c in figures]), figures)
    return cuts.join(F.broadcast(totals), cuts["block"] == totals["cutoff"], "left").select(
        "date", "block", F.col("holders").cast("long").alias("holders"), *[units.scaled(c).alias(c) for c in held if c != "dc"], "dc"
    )


def _balance_measures() -> list:
    out = []
    for name, col, scale in BALANCE_MEASURES:
        m = units.floor_zero(F.max(col))
        if scale:
            m = units.scaled(m)
        out.append(m.alias(name))
    return out


def balance_report(ledger: Ledger, address: str, dates: list[dt.date | str]) -> DataFrame:
    """One account's per-column peak balances during the day before each requested date.

    Rows come in request order with a 1-based ``ordinal``. ``block`` is the span's low
    bound; when a bound is missing the measures are NULL.
    """
    ds = [units.as_date(d) for d in dates]
    resolved = common.day_spans(ledger, sorted(set(ds)), -1)
    spark = ledger.spark
    span_rows = common.span_frame(spark, resolved, complete_only=True)
    rows = ledger.accounts.where(F.col("address") == F.lit(address))
    tagged = common.assign_dates(rows, "block", span_rows, open_low=True)
    agg = tagged.groupBy("date").agg(*_balance_measures())
    req = spark.createDataFrame([(i + 1, d) for i, d in enumerate(ds)], "ordinal int, date date")
    all_spans = common.span_frame(spark, resolved, complete_only=False)
    out = req.join(F.broadcast(all_spans), "date", "left").join(F.broadcast(agg), "date", "left")
    return _finish_balance(out).select("ordinal", "date", "block", *[m for m, _, _ in BALANCE_MEASURES]).orderBy("ordinal")


def _finish_balance(df: DataFrame) -> DataFrame:
    complete = F.col("low").isNotNull() & F.col("high").isNotNull()
    cols = [F.col(c) for c in df.columns if c not in {m for m, _, _ in BALANCE_MEASURES} | {"low", "high"}]
    meas = []
    for name, _, scale in BALANCE_MEASURES:
        zero = F.lit(0.0) if scale else F.lit(0).cast(T.LongType())
        meas.append(F.when(complete, F.coalesce(F.col(name), zero)).alias(name))
    return df.select(*cols, F.col("low").alias("block"), *meas)


def balance_all_accounts_by_date(
    ledger: Ledger, start: dt.date | str = "2023-11-02", end: dt.date | str = "2024-03-01"
) -> DataFrame:
    """The balance report for every account and every date from ``start`` to ``end``.

    Rows inside a day's span are reduced per (address, date) in one shuffle; the
    zero rows of idle days come from exploding the date list over the distinct
    addresses, which is a generator, not a join.
    """
    ds = units.date_range(start, end)
    resolved = common.day_spans(ledger, ds, -1)
    spark = ledger.spark
    span_rows = common.span_frame(spark, resolved, complete_only=True)
    tagged = common.assign_dates(ledger.accounts, "block", span_rows, open_low=True)
    measures = [c for _, c, _ in BALANCE_MEASURES]
    hits = tagged.select("address", "date", *measures)
    all_dates = F.array(*[F.lit(d) for d, _, _ in resolved])
    blanks = (
        ledger.accounts.select("address")
        .distinct()
        .select("address", F.explode(all_dates).alias("date"), *[F.lit(None).cast(T.LongType()).alias(c) for c in measures])
    )
    agg = hits.unionByName(blanks).groupBy("address", "date").agg(*[F.max(c).alias(c) for c in measures])
    out = agg.join(F.broadcast(common.span_frame(spark, resolved, complete_only=False)), "date", "left")
    meas = []
    complete = F.col("low").isNotNull() & F.col("high").isNotNull()
    for name, col, scale in BALANCE_MEASURES:
        m = units.floor_zero(F.col(col))
        if scale:
            m = units.scaled(m)
        meas.append(F.when(complete, m).alias(name))
    return out.select("address", "date", F.col("low").alias("block"), *meas)


def top_peak_holders(ledger: Ledger, date: dt.date | str = "2024-02-01", k: int = 100) -> DataFrame:
    """The k accounts with the highest peak balance up to a date, with their share of supply."""
    cut = spans.block_span(ledger.blocks, spans.TimeSpan.for_date_range("1970-01-01", date)).high
    rows = ledger.accounts.where((F.col("balance") > 0) & spans.span_filter("block", spans.BlockSpan(None, cut), "upto"))
    peaks = rows.groupBy("address").agg(F.max(F.struct("balance", (-F.col("block")).alias("nb"))).alias("p"))
    peaks = peaks.select("address", F.col("p.balance").alias("peak"), (-F.col("p.nb")).alias("peak_block"))
    total = peaks.agg(units.exact_sum("peak").alias("t"))
    top = peaks.orderBy(F.desc("peak"), F.asc("address")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("peak"), F.asc("address"))).cast(T.IntegerType()))
    t = total.first()["t"]
    share = units.exact("peak").cast(T.DoubleType()) / F.lit(float(t)) if t else F.lit(None).cast(T.DoubleType())
    return ranked.select("rank", "address", units.scaled("peak").alias("hnt"), "peak_block", share.alias("share"))


# --- concentration ----------------------------------------------------------------------

#: Points of the Lorenz curve: the poorest so many percent of holders.
POOREST = (50, 90, 99)


def holder_concentration(ledger: Ledger, start: dt.date | str = "2023-11-01", end: dt.date | str = "2024-03-01") -> DataFrame:
    """How unequally accounts held the token at each midnight from ``start`` to ``end``.

    ``gini`` is 0 if all holders hold the same and nears 1 if one holds everything;
    ``poorest_N`` is the share of the poorest N percent of holders.

    Holders are reduced to counts per date and balance, which are sorted over all tasks.
    A task knows from the totals of the parts before its own how many holders come first.
    """
    cuts = cutoff_heights(ledger, units.date_range(start, end))
    cutoffs = cuts.select(F.col("block").alias("cutoff")).where(F.col("cutoff").isNotNull()).distinct()
    latest = rangejoin.first_at_or_above(ledger.accounts.select("address", "block", "balance"), "block", cutoffs, "cutoff")
    latest = latest.groupBy("address", "cutoff").agg(F.max(F.struct("block", "balance"))["balance"].alias("balance"))
    until = F.lead("cutoff").over(Window.partitionBy("address").orderBy("cutoff"))
    # A balance holds for all dates up to the account's next one.
    held = latest.withColumn("until", until).where("balance > 0").groupBy("balance", "cutoff", "until").agg(F.count("*").alias("n"))
    heights = F.lit([r["cutoff"] for r in cutoffs.orderBy("cutoff").collect()]).cast("array<bigint>")
    dates = F.filter(heights, lambda h: (h >= F.col("cutoff")) & (F.col("until").isNull() | (h < F.col("until"))))
    counts = held.select("balance", "n", F.explode(dates).alias("at")).groupBy("at", "balance").agg(F.sum("n").alias("n"))

    parts = written(counts.repartitionByRange("at", "balance").withColumn("part", F.spark_partition_id()), "balances")
    amount = units.exact("balance") * units.exact("n")
    earlier = Window.partitionBy("at").orderBy("part")
    sizes = parts.groupBy("at", "part").agg(F.sum("n").alias("own"), F.sum(amount).cast(units.EXACT).alias("amount"))
    sizes = sizes.select("at", "part", (F.sum("own").over(earlier) - F.col("own")).alias("first"), F.sum("own").over(Window.partitionBy("at")).alias("holders"))
    # One row per date and task.
    ranked = parts.join(F.broadcast(sizes), ["at", "part"])
    within = Window.partitionBy("at", "part").orderBy("balance").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("first", F.col("first") + F.coalesce(F.sum("n").over(within), F.lit(0)))

    # Twice the sum of ranks of n equal balances, and how many hundredths of holders count for a point of the curve.
    ranks = units.exact("n") * (2 * units.exact("first") + units.exact("n") + 1)
    weighed = F.sum((units.exact("balance") * ranks.cast(units.EXACT)).cast(units.EXACT)).cast("double").alias("weighed")
    poor = [F.greatest(F.lit(0), F.least(100 * F.col("n"), p * F.col("holders") - 100 * F.col("first"))) for p in POOREST]
    shares = [F.sum((units.exact("balance") * units.exact(c)).cast(units.EXACT)).cast("double").alias(f"poorest_{p}") for p, c in zip(POOREST, poor, strict=True)]
    totals = ranked.groupBy("at").agg(F.first("holders").alias("holders"), F.sum(amount).cast("double").alias("total"), weighed, *shares)
    n = F.col("holders")
    return cuts.join(F.broadcast(totals), F.col("block") == F.col("at"), "left").select(
        "date",
        "block",
        F.when(F.col("block").isNotNull(), F.coalesce(n, F.lit(0))).cast("long").alias("holders"),
        F.when(F.col("block").isNotNull(), F.coalesce(units.scaled("total"), F.lit(0.0))).alias("hnt"),
        (F.col("weighed") / (n * F.col("total")) - (n + 1) / n).alias("gini"),
        *[(F.col(f"poorest_{p}") / (100 * F.col("total"))).alias(f"poorest_{p}") for p in POOREST],
    )


# --- unexplained changes ----------------------------------------------------------------


def unexplained_balance_changes(ledger: Ledger) -> DataFrame:
    """Changes between an account's neighbouring snapshots that its rewards don't explain.

    ``unexplained_hnt`` is above 0 for tokens received and below 0 for tokens sent. Snapshots
    and rewards meet as events of one history per account, reduced to a row per block first, so
    an account's history is no longer than the chain.
    """
    seen = ledger.accounts.select("address", "block", units.exact("balance").alias("balance"), F.lit(0).cast(units.EXACT).alias("amount"))
    paid = ledger.rewards.select(F.col("account").alias("address"), "block", F.lit(None).cast(units.EXACT).alias("balance"), units.exact("amount").alias("amount"))
    events = seen.unionByName(paid).groupBy("address", "block").agg(F.max("balance").alias("balance"), F.sum("amount").cast(units.EXACT).alias("amount"))
    history = Window.partitionBy("address").orderBy("block")
    snapshots = events.withColumn("paid", F.sum("amount").over(history).cast(units.EXACT)).where("balance is not null")
    change, rewarded = (F.col(c) - F.lag(c).over(history) for c in ("balance", "paid"))
    pairs = snapshots.select("address", F.lag("block").over(history).alias("from_block"), F.col("block").alias("to_block"), change.alias("change"), rewarded.alias("rewarded"))
    return pairs.where("change != rewarded").select(
        "address", "from_block", "to_block", units.scaled("change").alias("change_hnt"), units.scaled("rewarded").alias("rewards_hnt"), units.scaled(F.col("change") - F.col("rewarded")).alias("unexplained_hnt")
    )
