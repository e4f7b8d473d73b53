"""Hex reports: rewards and gateways per resolution-8 map cell.

Rewards go to the gateway's *current* cell (``gateway_inventory.location_hex``).
Rewards are always reduced to one total per gateway before they meet the
inventory, so the join sees one row per gateway and ``count`` counts gateways,
not rewards. Rewards of gateways missing from the inventory, of the securities
pseudo-gateway and of NULL gateways drop out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions import h3, units
from ledgerframe.operators import rangejoin
from ledgerframe.operators.steps import written
from ledgerframe.plans import common
from ledgerframe.sources.ledger import Ledger


def gateway_totals(rows: DataFrame, keys: tuple = ()) -> DataFrame:
    """Exact total per non-NULL gateway (plus any extra grouping keys)."""
    return (
        rows.where(F.col("gateway").isNotNull())
        .groupBy(*keys, "gateway")
        .agg(units.exact_sum("amount").alias("total"))
    )


def located_inventory_totals(ledger: Ledger, span) -> DataFrame:
    """Inventory rows with a non-NULL hex, each with its gateway's exact total (0 if none)."""
    tot = gateway_totals(common.rewards_in(ledger, span))
    inv = ledger.gateway_inventory.where(F.col("location_hex").isNotNull()).select("address", "location_hex")
    return inv.join(tot, inv["address"] == tot["gateway"], "left").select(
        "address", "location_hex", F.coalesce("total", F.lit(0).cast(units.EXACT)).alias("total")
    )


def hex_rewards(ledger: Ledger, span, days: int) -> DataFrame:
    """``hex, amount, count, avg`` for a resolved block span."""
    t = located_inventory_totals(ledger, span)
    out = t.groupBy(F.col("location_hex").alias("hex")).agg(
        units.scaled(F.sum("total")).alias("amount"), F.count(F.lit(1)).alias("count")
    )
    n = abs(int(days))
    avg = F.col("amount") / F.lit(float(n)) if n > 1 else F.lit(None).cast(T.DoubleType())
    return out.select("hex", "amount", "count", avg.alias("avg"))


def hex_rewards_report(ledger: Ledger, date: dt.date | str, days: int = -1) -> DataFrame:
    """Rewards per resolution-8 cell in a period, with gateway count and daily average.

    Fails when a span bound is missing. ``avg`` is ``amount / |days|`` for periods
    longer than one day, else NULL.
    """
    span = common.span_of_days(ledger, date, days).require()
    return hex_rewards(ledger, span, days)


def hex_rewards_with_centroids(ledger: Ledger, date: dt.date | str, days: int = -7) -> DataFrame:
    """The hex report joined to the centre of each cell, for a rewards map."""
    span = common.span_of_days(ledger, date, days)
    hx = hex_rewards(ledger, span, days)
    return h3.with_centroids(hx, "hex").select("hex", "amount", "count", "avg", "lat", "lng")


def hex_rewards_per_gateway(ledger: Ledger, date: dt.date | str, days: int = -7) -> DataFrame:
    """Per cell: rewards per asserted gateway and per earning gateway."""
    span = common.span_of_days(ledger, date, days)
    t = located_inventory_totals(ledger, span)
    agg = t.groupBy(F.col("location_hex").alias("hex")).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("total") > 0).alias("earning"),
        units.scaled(F.sum("total")).alias("amount"),
    )
    return agg.select(
        "hex",
        "count",
        "earning",
        "amount",
        (F.col("amount") / F.col("count").cast(T.DoubleType())).alias("per_gateway"),
        F.when(F.col("earning") > 0, F.col("amount") / F.col("earning").cast(T.DoubleType())).alias("per_earning"),
    )


def hex_top_gateways(ledger: Ledger, date: dt.date | str, days: int = -7, k: int = 3) -> DataFrame:
    """Per cell, the ``k`` gateways that earned most in a span (ties: smaller address).

    The ranking window is partitioned by cell; a cell holds the gateways asserted
    in it, which is bounded by what fits in one place, and Spark computes the
    ``rank <= k`` filter with a per-group top-k (``WindowGroupLimit``).
    """
    span = common.span_of_days(ledger, date, days)
    t = located_inventory_totals(ledger, span)
    w = Window.partitionBy("location_hex").orderBy(F.desc("total"), F.asc("address"))
    return (
        t.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
        .where(F.col("rank") <= k)
        .select(F.col("location_hex").alias("hex"), "rank", "address", units.scaled("total").alias("hnt"))
    )


def hex_parent_rollup(ledger: Ledger, date: dt.date | str, days: int = -7) -> DataFrame:
    """Cell rewards and gateway counts rolled up to the coarser resolutions 0 to 7.

    Only inventory rows whose ``location_hex`` is a valid resolution-8 index take
    part. Parents are computed with integer bit operations on the index, one row
    per (gateway, resolution) from an ``explode`` over the eight resolutions.
    """
    span = common.span_of_days(ledger, date, days)
    t = located_inventory_totals(ledger, span)
    idx = h3.parse_index(F.col("location_hex"))
    t = t.withColumn("idx", idx).where(h3.is_valid_cell(F.col("idx")) & (h3.resolution(F.col("idx")) == 8))
    t = t.withColumn("resolution", F.explode(F.sequence(F.lit(0), F.lit(7))))
    t = t.withColumn("cell", h3.to_hex(h3.parent(F.col("idx"), F.col("resolution"))))
    return t.groupBy("resolution", "cell").agg(
        units.scaled(F.sum("total")).alias("amount"),
        F.count(F.lit(1)).alias("gateways"),
        F.count_if(F.col("total") > 0).alias("earning"),
    )


def hex_status_counts(ledger: Ledger) -> DataFrame:
    """Per cell: gateways online, offline and of unknown status, and the online share."""
    inv = ledger.gateway_inventory.where(F.col("location_hex").isNotNull()).select("address", "location_hex")
    st = ledger.gateway_status.select("address", "online")
    j = inv.join(st, "address", "left")
    on = F.col("online") == F.lit("online")
    off = F.col("online") == F.lit("offline")
    agg = j.groupBy(F.col("location_hex").alias("hex")).agg(
        F.count(F.lit(1)).alias("gateways"), F.count_if(on).alias("online"), F.count_if(off).alias("offline")
    )
    return agg.select(
        "hex",
        "gateways",
        "online",
        "offline",
        (F.col("gateways") - F.col("online") - F.col("offline")).alias("unknown"),
        (F.col("online").cast(T.DoubleType()) / F.col("gateways").cast(T.DoubleType())).alias("online_share"),
    )


def daily_hex_rewards(ledger: Ledger, start: dt.date | str = "2023-11-02", end: dt.date | str = "2024-03-01") -> DataFrame:
    """The hex report for every date with a one-day look-back, in one job.

    Rewards are tagged with their date through the broadcast span table, reduced to
    (date, gateway) totals, joined to the inventory and summed per (date, cell).
    The zero rows come from exploding the list of dates over the cell list.
    """
    spark = ledger.spark
    resolved = common.day_spans(ledger, units.date_range(start, end), -1)
    span_rows = common.span_frame(spark, resolved, complete_only=True)
    dates = [d for d, lo, hi in resolved if lo is not None and hi is not None]
    tagged = common.assign_dates(ledger.rewards.where(F.col("gateway").isNotNull()), "block", span_rows)
    tot = gateway_totals(tagged, ("date",))
    inv = ledger.gateway_inventory.where(F.col("location_hex").isNotNull()).select("address", "location_hex")
    amounts = (
        tot.join(inv, tot["gateway"] == inv["address"], "inner")
        .groupBy("date", F.col("location_hex").alias("hex"))
        .agg(F.sum("total").alias("total"))
    )
    counts = inv.groupBy(F.col("location_hex").alias("hex")).agg(F.count(F.lit(1)).alias("count"))
    grid = counts.select("hex", "count", F.explode(F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<date>")).alias("date"))
    return grid.join(amounts, ["date", "hex"], "left").select(
        "date", "hex", units.scaled(F.coalesce("total", F.lit(0).cast(units.EXACT))).alias("amount"), "count"
    )


def hex_rewards_where_earned(rewards: DataFrame, locations: DataFrame) -> DataFrame:
    """Rewards per UTC day and the cell each gateway held when it earned them.

    ``locations`` is the history of asserted cells. An assertion holds until the gateway's
    next one; a withdrawn cell (NULL) holds too, so rewards during it belong nowhere.
    """
    moves = locations.dropDuplicates(["address", "block"])
    until = F.lead("block").over(Window.partitionBy("address").orderBy("block"))
    held = moves.select(F.col("address").alias("gateway"), F.col("location_hex").alias("hex"), F.col("block").alias("_from"), until.alias("_until"))
    held = held.where(F.col("hex").isNotNull())
    if locations.count() <= rangejoin.BROADCAST_ROW_LIMIT:
        held = F.broadcast(held)
    paid = rewards.select("gateway", "block", "amount", common.reward_day().alias("day")).join(held, "gateway")
    paid = paid.where((F.col("block") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("block") < F.col("_until"))))
    # A gateway's rewards of a day are added up where they are read.
    earned = paid.groupBy("day", "hex", "gateway").agg(F.count(F.lit(1)).alias("n"), units.exact_sum("amount").alias("amount"))
    return earned.groupBy("day", "hex").agg(
        F.count("gateway").alias("gateways"), F.sum("n").alias("entries"), units.scaled(F.sum("amount").cast(units.EXACT)).alias("hnt")
    )


def heavy_regions(ledger: Ledger, part: int = 100) -> DataFrame:
    """Map cells of any size that hold at least one ``part``-th of all rewards by themselves.

    From resolution 8 up, a cell that reaches the threshold is heavy and keeps its rewards; any
    other hands them to its parent. No reward counts in two rows.
    """
    totals = gateway_totals(ledger.rewards)
    placed = ledger.gateway_inventory.select("address", h3.parse_index(F.col("location_hex")).alias("cell"))
    placed = placed.where(h3.is_valid_cell(F.col("cell")) & (h3.resolution(F.col("cell")) == 8))
    cells = totals.join(placed, F.col("gateway") == F.col("address")).groupBy("cell").agg(F.sum("total").cast(units.EXACT).alias("rest"))
    cells = written(cells, "cell_rewards")
    total = cells.agg(F.sum("rest")).first()[0]
    heavy = (F.col("rest") > 0) & ((F.col("rest") * part).cast(units.EXACT) >= F.lit(total).cast(units.EXACT))
    for level in range(7, -1, -1):
        # Heavy cells stay as they are on the way up: a parent's index differs from all of theirs.
        up = F.when(heavy, F.col("cell")).otherwise(h3.parent(F.col("cell"), F.lit(level)))
        cells = cells.groupBy(up.alias("cell")).agg(F.sum("rest").cast(units.EXACT).alias("rest"))
    share = F.col("rest").cast("double") / F.lit(total).cast("double")
    return cells.where(heavy).select(h3.resolution(F.col("cell")).alias("resolution"), h3.to_hex(F.col("cell")).alias("cell"), units.scaled("rest").alias("hnt"), share.alias("share"))
