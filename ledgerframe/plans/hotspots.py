"""Hotspot (gateway) reports: the directory, place and owner summaries.

The directory keeps every inventory row whatever its NULLs or bad values: a
gateway with no status row, a NULL owner or name, or an invalid cell id gets
NULLs rather than failing the report (``strict=True`` raises instead).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import h3, units
from ledgerframe.plans import common
from ledgerframe.sources.ledger import Ledger

MODES = ["dataonly", "full", "light"]
STATUSES = ["online", "offline"]
PLACE = ["short_country", "short_state", "short_city"]
DIRECTORY_COLUMNS = [
    "address",
    "mode",
    "owner",
    "location",
    "name",
    "online",
    "lat",
    "lng",
    "short_street",
    "short_city",
    "short_state",
    "short_country",
]


class DirectoryError(ValueError):
    """A gateway row breaks what the strict directory requires."""


def directory_order() -> list:
    """Newest first: ``first_block`` descending with NULL first, then address."""
    return [F.desc_nulls_first("first_block"), F.asc("address")]


def directory_rows(ledger: Ledger) -> DataFrame:
    """Directory columns plus ``first_block``, unordered.

    Gateways without a cell bypass the joins on it, where they would all meet in one task.
    """
    inv = ledger.gateway_inventory.select("address", "mode", "owner", "location", "name", "first_block")
    loc = ledger.locations.select(
        F.col("location").alias("_loc"), "short_street", "short_city", "short_state", "short_country"
    )
    st = ledger.gateway_status.select(F.col("address").alias("_st_addr"), "online")
    located = inv.where(F.col("location").isNotNull())
    located = h3.with_centroids(located.join(loc, F.col("location") == F.col("_loc"), "left").drop("_loc"), "location")
    rows = located.unionByName(inv.where(F.col("location").isNull()), allowMissingColumns=True)
    return rows.join(st, F.col("address") == F.col("_st_addr"), "left").drop("_st_addr")


def hotspot_directory_report(ledger: Ledger, strict: bool = False) -> DataFrame:
    """Every gateway with status, place names and cell centre, newest first.

    Order: ``first_block`` descending with NULL first, then address by code point.
    The centre comes from decoding each distinct ``location`` once.
    """
    j = directory_rows(ledger)
    if strict:
        bad = j.where(
            F.col("online").isNull()
            | ~F.col("online").isin(STATUSES)
            | ~F.col("mode").isin(MODES)
            | F.col("owner").isNull()
            | F.col("name").isNull()
            | (F.col("location").isNotNull() & F.col("lat").isNull())
        ).limit(1)
        if bad.count():
            raise DirectoryError(f"gateway breaks the directory rules: {bad.first()}")
    return j.orderBy(*directory_order()).select(*DIRECTORY_COLUMNS)


def cell_centroids(ledger: Ledger) -> DataFrame:
    """Centre of every distinct cell text in the inventory's ``location`` and ``location_hex``."""
    inv = ledger.gateway_inventory
    cells = inv.select(F.col("location").alias("cell")).unionByName(inv.select(F.col("location_hex").alias("cell")))
    return h3.centroid_table(cells, "cell")


def _by_place(ledger: Ledger, per_cell: DataFrame) -> DataFrame:
    """Sums of a table's figures by country, state and city; it has one row per ``location``."""
    loc = ledger.locations.select(F.col("location").alias("_loc"), *PLACE)
    figures = [c for c in per_cell.columns if c != "location"]
    j = per_cell.join(loc, F.col("location") == F.col("_loc"), "left")
    return j.groupBy(*PLACE).agg(*[F.sum(c).alias(c) for c in figures])


def hotspot_count_by_place(ledger: Ledger) -> DataFrame:
    """Gateways, online gateways and gateways per mode for each country, state and city."""
    inv = ledger.gateway_inventory.select("address", "location", "mode")
    st = ledger.gateway_status.select(F.col("address").alias("_st_addr"), "online")
    per_cell = inv.join(st, F.col("address") == F.col("_st_addr"), "left").groupBy("location").agg(
        F.count(F.lit(1)).alias("gateways"),
        F.count_if(F.col("online") == "online").alias("online"),
        *[F.count_if(F.col("mode") == m).alias(m) for m in ["full", "light", "dataonly"]],
    )
    return _by_place(ledger, per_cell)


def _span_totals(ledger: Ledger, date, days) -> DataFrame:
    span = common.span_of_days(ledger, date, days)
    rows = common.rewards_in(ledger, span).where(F.col("gateway").isNotNull())
    return rows.groupBy("gateway").agg(units.exact_sum("amount").alias("total"))


def place_rewards(ledger: Ledger, date: dt.date | str = "2024-01-10", days: int = -7) -> DataFrame:
    """Rewards earned in a span per country, state and city of each gateway's cell."""
    tot = _span_totals(ledger, date, days)
    total = F.coalesce("total", F.lit(0).cast(units.EXACT))
    per_cell = ledger.gateway_inventory.join(tot, F.col("address") == F.col("gateway"), "left").groupBy("location").agg(
        F.count(F.lit(1)).alias("gateways"), F.count_if(total > 0).alias("earning"), F.sum(total).alias("hnt")
    )
    return _by_place(ledger, per_cell).withColumn("hnt", units.scaled("hnt"))


def owner_fleet_summary(ledger: Ledger, date: dt.date | str = "2024-01-10", days: int = -7) -> DataFrame:
    """Per owner: fleet size, status mix, located gateways and rewards earned in a span.

    ``credited_hnt`` is the part credited to the owner itself; the rest went to other
    accounts (gateways that changed hands). Rewards are reduced to one row per
    (gateway, account) before meeting the inventory.
    """
    span = common.span_of_days(ledger, date, days)
    per = (
        common.rewards_in(ledger, span)
        .where(common.is_real_gateway())
        .groupBy("gateway", "account")
        .agg(units.exact_sum("amount").alias("amt"))
    )
    inv = ledger.gateway_inventory.select("address", "owner", "location")
    owned = per.join(inv, per["gateway"] == inv["address"], "inner")
    earn = owned.groupBy("address").agg(
        F.sum("amt").alias("total"),
        F.sum(F.when(F.col("account") == F.col("owner"), F.col("amt"))).alias("credited"),
    )
    st = ledger.gateway_status.select(F.col("address").alias("_st_addr"), "online")
    j = inv.join(earn, "address", "left").join(st, inv["address"] == st["_st_addr"], "left")
    on = F.col("online") == F.lit("online")
    off = F.col("online") == F.lit("offline")
    agg = j.groupBy("owner").agg(
        F.count(F.lit(1)).alias("gateways"),
        F.count_if(on).alias("online"),
        F.count_if(off).alias("offline"),
        F.count_if(F.col("location").isNotNull()).alias("located"),
        F.sum(F.coalesce("total", F.lit(0).cast(units.EXACT))).alias("hnt"),
        F.sum(F.coalesce("credited", F.lit(0).cast(units.EXACT))).alias("credited_hnt"),
    )
    return agg.select(
        "owner",
        "gateways",
        "online",
        "offline",
        (F.col("gateways") - F.col("online") - F.col("offline")).alias("unknown"),
        "located",
        units.scaled("hnt").alias("hnt"),
        units.scaled("credited_hnt").alias("credited_hnt"),
    )


def idle_gateways(ledger: Ledger, date: dt.date | str = "2024-01-10", days: int = -7) -> DataFrame:
    """Inventory gateways that earned nothing in a span, with status and cell."""
    span = common.span_of_days(ledger, date, days)
    earners = common.rewards_in(ledger, span).where(F.col("gateway").isNotNull()).select(
        F.col("gateway").alias("address")
    ).distinct()
    inv = ledger.gateway_inventory.select("address", "owner", "mode", "location_hex", "first_block")
    idle = inv.join(earners, "address", "left_anti")
    st = ledger.gateway_status.select(F.col("address").alias("_st_addr"), "online")
    return idle.join(st, idle["address"] == st["_st_addr"], "left").select(
        "address", "owner", "mode", "location_hex", "first_block", "online"
    )


def new_hotspots_by_day(ledger: Ledger) -> DataFrame:
    """Gateways added per UTC day (of their first block) and mode; NULL day when unknown."""
    inv = ledger.gateway_inventory.select("mode", "first_block")
    b = ledger.blocks.select(F.col("height").alias("_h"), units.utc_date_of_timestamp("timestamp").alias("day"))
    j = inv.join(b, inv["first_block"] == b["_h"], "left")
    return j.groupBy("day", "mode").agg(F.count(F.lit(1)).alias("gateways"))


def gateway_transfers(ledger: Ledger) -> DataFrame:
    """Gateways whose rewards were credited to accounts other than their current owner.

    Such credits mark gateways that changed hands (or an owner the inventory does
    not know). Rewards are first reduced per (gateway, account), so the join with
    the inventory sees one row per pair. Per gateway: the current ``owner``, how many
    other ``accounts`` were credited, their ``entries`` and ``hnt``, and the first
    and last block of such a credit.
    """
    per = (
        ledger.rewards.where(common.is_real_gateway())
        .groupBy("gateway", "account")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            units.exact_sum("amount").alias("amount"),
            F.min("block").alias("first_block"),
            F.max("block").alias("last_block"),
        )
    )
    inv = ledger.gateway_inventory.select(F.col("address").alias("gateway"), "owner")
    other = per.join(inv, "gateway", "inner").where(~F.col("account").eqNullSafe(F.col("owner")))
    return other.groupBy("gateway", "owner").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("entries").alias("entries"),
        units.scaled(F.sum("amount")).alias("hnt"),
        F.min("first_block").alias("first_block"),
        F.max("last_block").alias("last_block"),
    )


# --- crowding -------------------------------------------------------------------------

#: Mean radius of the Earth in metres.
EARTH_RADIUS = 6371008.8


def gateway_crowding(inventory: DataFrame, radius: float = 1000.0) -> DataFrame:
    """Per placed gateway, the others within ``radius`` metres and the distance to the nearest.

    Gateways stand at the centres of their cells; those without a valid cell are left out.
    Distances are taken between cells, not gateways, so a crowded cell costs no more than
    another. Cells meet over the boxes of a grid laid through the globe, which has no
    seams at the poles or the 180th meridian. The cells in a box are limited by its size.
    """
    placed = inventory.select("address", "location").where(F.col("location").isNotNull())
    counts = placed.groupBy(F.col("location").alias("cell")).agg(F.count(F.lit(1)).alias("gateways"))
    lat, lng = F.radians("lat"), F.radians("lng")
    points = h3.with_centroids(counts, "cell").where(F.col("lat").isNotNull()).select(
        "cell", "gateways", (F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z")
    )

    # A straight line as long as the box is wide spans a little more than the radius.
    width = 2.001 * math.sin(min(max(radius, 1.0) / EARTH_RADIUS, math.pi) / 2)
    boxes = [F.floor(F.col(c) / width) for c in "xyz"]
    near = [F.explode(F.sequence(b - 1, b + 1)) for b in boxes]
    others = points.select(*[F.col(c).alias(f"other_{c}") for c in points.columns], *[b.alias(f"b{k}") for k, b in enumerate(boxes)])
    reach = points
    for k, b in enumerate(near):
        reach = reach.withColumn(f"b{k}", b)
    line = F.sqrt(sum((F.col(c) - F.col(f"other_{c}")) * (F.col(c) - F.col(f"other_{c}")) for c in "xyz"))
    # To the micrometre, so that a cell's distance from itself is exactly 0.
    metres = F.round(2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), line / 2)), 6)
    pairs = reach.join(others, ["b0", "b1", "b2"]).withColumn("metres", metres).where(F.col("metres") <= radius)
    around = pairs.groupBy("cell").agg(
        (F.sum("other_gateways") - 1).alias("neighbours"),
        F.min(F.when((F.col("cell") != F.col("other_cell")) | (F.col("gateways") > 1), F.col("metres"))).alias("nearest_m"),
    )
    return placed.join(around, F.col("location") == F.col("cell")).select("address", "location", "neighbours", "nearest_m")
