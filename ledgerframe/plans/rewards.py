"""Reward reports: account statements, USD valuation, gateway and epoch totals.

Rewards is by far the largest table, so every report here reads it once, filters
it by a literal block range where a span applies (pushed into the Parquet scan),
and aggregates before any join. Partial aggregation absorbs the hot keys (the big
operator account and the securities pseudo-gateway). Prices join through the
bucketed as-of join, with the small price side broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions import units
from ledgerframe.operators import rangejoin
from ledgerframe.operators.epochs import numbered_epochs
from ledgerframe.plans import common
from ledgerframe.sources.ledger import Ledger

REPORT_COLUMNS = [
    "block",
    "timestamp",
    "reward_type",
    "transaction_hash",
    "validator",
    "hnt",
    "usd_oracle_price",
    "usd_amount",
]
REPORT_ORDER = ["block", "transaction_hash", "validator", "hnt", "usd_oracle_price"]


def reward_price_asof(ledger: Ledger) -> DataFrame:
    """Every reward row with the oracle price in force at its block.

    The price in force is the one with the greatest price block at or below the
    reward's block, however old. Two price rows at that block repeat the reward;
    with no earlier price the reward appears once with NULL ``price_block``/``price``.
    """
    return common.with_prices(ledger.rewards, ledger.oracle_prices).select(
        "block", "time", "transaction_hash", "account", "gateway", "amount", "price_block", "price"
    )


def _classified_valued(rewards: DataFrame, prices: DataFrame) -> DataFrame:
    v = common.with_prices(rewards, prices)
    usd_price = units.scaled("price")
    return v.select(
        "account",
        "block",
        units.instant_of_seconds("time").alias("timestamp"),
        common.reward_type().alias("reward_type"),
        "transaction_hash",
        common.validator().alias("validator"),
        units.scaled("amount").alias("hnt"),
        usd_price.alias("usd_oracle_price"),
        (units.scaled("amount") * usd_price).alias("usd_amount"),
    )


def account_rewards_report(
    ledger: Ledger, account: str, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """One account's reward entries between two dates, classified and valued in USD.

    Dates become midnights UTC (either order) and then an inclusive block span; the
    job fails if a bound is missing. Entries of the securities pseudo-gateway are
    ``securities`` with no validator; every other entry, a NULL gateway included,
    is ``validator``. Each entry is valued at the price in force at its block, and
    rows come in ascending block order.
    """
    span = common.span_of_dates(ledger, start, end).require()
    rows = common.rewards_in(ledger, span).where(F.col("account") == F.lit(account))
    out = _classified_valued(rows, ledger.oracle_prices).select(*REPORT_COLUMNS)
    return out.orderBy(*REPORT_ORDER)


def top_account(ledger: Ledger) -> str:
    """The account with the most reward rows (ties: the smallest)."""
    row = (
        ledger.rewards.groupBy("account")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("account"))
        .first()
    )
    if row is None:
        raise ValueError("rewards is empty")
    return row["account"]


def valued_rewards_export(ledger: Ledger, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The account rewards report for every account at once, for bulk statements."""
    span = common.span_of_dates(ledger, start, end).require()
    rows = common.rewards_in(ledger, span)
    return _classified_valued(rows, ledger.oracle_prices).select("account", *REPORT_COLUMNS)


def _valued_measures(valued: DataFrame) -> list:
    priced = F.col("price").isNotNull()
    return [
        F.count(F.lit(1)).alias("entries"),
        F.count_if(~priced).alias("unpriced"),
        units.scaled(units.exact_sum("amount")).alias("hnt"),
        F.coalesce(F.sum(F.when(priced, units.usd_value("amount", "price"))), F.lit(0.0)).alias("usd"),
    ]


def account_daily_rewards(ledger: Ledger) -> DataFrame:
    """Per account and UTC day: entries, tokens and USD at the price in force."""
    v = common.with_prices(ledger.rewards, ledger.oracle_prices)
    sec = F.col("gateway").eqNullSafe(F.lit(units.SECURITIES_GATEWAY))
    return (
        v.groupBy("account", common.reward_day().alias("day"))
        .agg(
            *_valued_measures(v),
            units.scaled(F.coalesce(units.exact_sum(F.when(sec, F.col("amount"))), F.lit(0).cast(units.EXACT))).alias(
                "securities_hnt"
            ),
        )
        .select("account", "day", "entries", "unpriced", "hnt", "usd", "securities_hnt")
    )


def daily_usd_rewards(ledger: Ledger) -> DataFrame:
    """Per UTC day: network rewards in tokens and in USD at the price in force."""
    v = common.with_prices(ledger.rewards, ledger.oracle_prices)
    unpriced_amt = units.exact_sum(F.when(F.col("price").isNull(), F.col("amount")))
    return v.groupBy(common.reward_day().alias("day")).agg(
        *_valued_measures(v),
        units.scaled(F.coalesce(unpriced_amt, F.lit(0).cast(units.EXACT))).alias("unpriced_hnt"),
    )


def account_reward_type_summary(ledger: Ledger, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per account and reward type, rewards in a date range in tokens and USD."""
    span = common.span_of_dates(ledger, start, end)
    v = common.with_prices(common.rewards_in(ledger, span), ledger.oracle_prices)
    return v.groupBy("account", common.reward_type().alias("reward_type")).agg(*_valued_measures(v))


def _totals(rows: DataFrame, keys: list) -> DataFrame:
    amount = units.exact_sum("amount")
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("entries"), amount.alias("amount"))
        .withColumn("hnt", units.scaled("amount"))
    )


def gateway_reward_totals(ledger: Ledger, date: dt.date | str, days: int = -7) -> DataFrame:
    """Total rewards per non-NULL gateway (the securities pseudo-gateway included) in a span."""
    span = common.span_of_days(ledger, date, days)
    rows = common.rewards_in(ledger, span).where(F.col("gateway").isNotNull())
    return _totals(rows, ["gateway"]).select("gateway", "entries", "amount", "hnt")


def account_gateway_rewards(ledger: Ledger, date: dt.date | str, days: int = 31) -> DataFrame:
    """Per account and gateway (NULL a gateway of its own), rewards earned in a span."""
    span = common.span_of_days(ledger, date, days)
    rows = common.rewards_in(ledger, span)
    return (
        rows.groupBy("account", "gateway")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            units.exact_sum("amount").alias("amount"),
            F.min("block").alias("first_block"),
            F.max("block").alias("last_block"),
        )
        .select("account", "gateway", "entries", "amount", units.scaled("amount").alias("hnt"), "first_block", "last_block")
    )


def epoch_totals(rows: DataFrame) -> DataFrame:
    """Per epoch (distinct ``time``): entries, exact amount, distinct real gateways."""
    return rows.groupBy("time").agg(
        F.count(F.lit(1)).alias("entries"),
        units.exact_sum("amount").alias("amount"),
        F.count_distinct(F.when(common.is_real_gateway(), F.col("gateway"))).alias("gateways"),
    )


def epoch_reward_totals(ledger: Ledger, date: dt.date | str, days: int = -1) -> DataFrame:
    """Per reward epoch in a span: total paid, entries and distinct gateways paid."""
    span = common.span_of_days(ledger, date, days)
    e = epoch_totals(common.rewards_in(ledger, span))
    return e.select(
        "time",
        units.instant_of_seconds("time").alias("timestamp"),
        "entries",
        "amount",
        "gateways",
        units.scaled("amount").alias("hnt"),
    )


def distribution(values: str, total_exact: str | None = None) -> list:
    """Min, max, total, interpolated median, mean and sample stddev, 0.0 when undefined.

    ``values`` holds scaled doubles; ``total_exact`` the same values as exact decimals,
    summed exactly when given.
    """
    v = F.col(values)
    total = units.scaled(F.sum(F.col(total_exact))) if total_exact else F.sum(v)
    zero = F.lit(0.0)
    return [
        F.count(v).alias("epochs"),
        F.coalesce(F.min(v), zero).alias("min"),
        F.coalesce(F.max(v), zero).alias("max"),
        F.coalesce(total, zero).alias("total"),
        F.coalesce(F.percentile(v, 0.5), zero).alias("median"),
        F.coalesce(F.avg(v), zero).alias("mean"),
        F.coalesce(F.stddev_samp(v), zero).alias("stddev"),
    ]


def epoch_reward_distribution(ledger: Ledger, date: dt.date | str, days: int = -7) -> DataFrame:
    """Statistics of epoch payout totals over a span, the mean included."""
    span = common.span_of_days(ledger, date, days)
    e = (
        common.rewards_in(ledger, span)
        .groupBy("time")
        .agg(units.exact_sum("amount").alias("amount"))
        .withColumn("hnt", units.scaled("amount"))
    )
    return e.agg(*distribution("hnt", "amount"))


def gateway_daily_rewards(ledger: Ledger) -> DataFrame:
    """Per gateway and UTC day: entries, exact amount and distinct accounts credited."""
    rows = ledger.rewards.where(F.col("gateway").isNotNull())
    return (
        rows.groupBy("gateway", common.reward_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            units.exact_sum("amount").alias("amount"),
            F.count_distinct("account").alias("accounts"),
        )
        .select("gateway", "day", "entries", "amount", units.scaled("amount").alias("hnt"), "accounts")
    )


def orphan_rewards(ledger: Ledger) -> DataFrame:
    """Rewards of gateways the inventory does not list (dropped by the hex report).

    Rewards are aggregated per gateway first, so the anti-join sees one row per
    gateway rather than one per reward.
    """
    per_gw = (
        ledger.rewards.where(common.is_real_gateway())
        .groupBy("gateway")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            units.exact_sum("amount").alias("amount"),
            F.min("block").alias("first_block"),
            F.max("block").alias("last_block"),
            F.count_distinct("account").alias("accounts"),
        )
    )
    inv = ledger.gateway_inventory.select(F.col("address").alias("gateway"))
    return per_gw.join(inv, "gateway", "left_anti").select(
        "gateway", "entries", "amount", units.scaled("amount").alias("hnt"), "first_block", "last_block", "accounts"
    )


def top_earning_gateways(ledger: Ledger, date: dt.date | str, days: int = -7, k: int = 100) -> DataFrame:
    """The k gateways that earned most in a span, with owner and map cell.

    Totals are per gateway; the top k come from a global ordering that Spark runs
    as a per-partition top-k followed by a merge (``TakeOrderedAndProject``).
    """
    span = common.span_of_days(ledger, date, days)
    tot = (
        common.rewards_in(ledger, span)
        .where(common.is_real_gateway())
        .groupBy("gateway")
        .agg(units.exact_sum("amount").alias("amount"))
    )
    top = tot.orderBy(F.desc("amount"), F.asc("gateway")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("amount"), F.asc("gateway"))).cast(T.IntegerType()))
    inv = ledger.gateway_inventory.select(F.col("address").alias("gateway"), "owner", "location_hex")
    return ranked.join(inv, "gateway", "left").select(
        "rank", "gateway", "owner", "location_hex", units.scaled("amount").alias("hnt")
    )


def daily_rewards_by_mode(ledger: Ledger) -> DataFrame:
    """Per UTC day and gateway mode: entries, gateways rewarded and tokens.

    Rewards are first reduced to (day, gateway) totals, which are then joined to the
    inventory; the join side is the inventory, which grows with the network.
    """
    per = (
        ledger.rewards.where(F.col("gateway").isNotNull())
        .groupBy(common.reward_day().alias("day"), "gateway")
        .agg(F.count(F.lit(1)).alias("entries"), units.exact_sum("amount").alias("amount"))
    )
    inv = ledger.gateway_inventory.select(F.col("address").alias("gateway"), "mode")
    return (
        per.join(inv, "gateway", "inner")
        .groupBy("day", "mode")
        .agg(
            F.sum("entries").alias("entries"),
            F.count(F.lit(1)).alias("gateways"),
            units.scaled(F.sum("amount")).alias("hnt"),
        )
    )


def approx_daily_active_counts(ledger: Ledger, rsd: float = 0.005) -> DataFrame:
    """Per UTC day: row count and HyperLogLog++ estimates of distinct gateways and accounts.

    ``rsd`` 0.005 keeps the typical error near half a percent; the sketches merge
    map-side, so one pass over the history suffices.
    """
    g = F.when(common.is_real_gateway(), F.col("gateway"))
    return ledger.rewards.groupBy(common.reward_day().alias("day")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct(g, rsd).cast(T.DoubleType()).alias("gateways"),
        F.approx_count_distinct("account", rsd).cast(T.DoubleType()).alias("accounts"),
    )


def approx_gateway_daily_quantiles(ledger: Ledger, accuracy: int = 1000) -> DataFrame:
    """Per UTC day: the number of rewarded gateways and approximate quantiles of their earnings.

    ``percentile_approx`` returns values that occur in the data, with a rank error of
    about ``1 / accuracy`` of the count.
    """
    per = (
        ledger.rewards.where(common.is_real_gateway())
        .groupBy(common.reward_day().alias("day"), "gateway")
        .agg(units.scaled(units.exact_sum("amount")).alias("v"))
    )
    q = F.percentile_approx("v", [0.10, 0.50, 0.90, 0.99], accuracy)
    return (
        per.groupBy("day")
        .agg(F.count(F.lit(1)).alias("gateways"), q.alias("q"))
        .select("day", "gateways", *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90", "p99"])])
    )


def approx_heavy_accounts(ledger: Ledger, threshold: float = 0.01) -> DataFrame:
    """Per UTC day, accounts receiving at least ``threshold`` of the day's rewards.

    Computed exactly: account-day sums (partially aggregated, so the big operator
    account costs one row per partition) meet the daily totals, a table with one
    row per day that is broadcast.
    """
    r = ledger.rewards.select(common.reward_day().alias("day"), "account", units.exact("amount").alias("a"))
    per = r.groupBy("day", "account").agg(F.sum("a").alias("a"))
    totals = per.groupBy("day").agg(F.sum("a").alias("t"))
    share = F.col("a").cast(T.DoubleType()) / F.col("t").cast(T.DoubleType())
    return (
        per.join(F.broadcast(totals), "day")
        .where(F.col("t") > 0)
        .select("day", "account", share.alias("share"))
        .where(F.col("share") >= F.lit(threshold))
    )


def price_gaps(ledger: Ledger, threshold: int = 120) -> DataFrame:
    """Stretches of more than ``threshold`` blocks between neighbouring price updates, with the
    rewards that were valued at the price before them."""
    nxt = F.lead("from_block").over(Window.orderBy("from_block"))
    # One row per price update: a table of fixed size.
    updates = ledger.oracle_prices.select(F.col("block").alias("from_block")).distinct().withColumn("to_block", nxt)
    gaps = updates.withColumn("blocks", F.col("to_block") - F.col("from_block")).where(F.col("blocks") > threshold)
    ranges = gaps.select("from_block", (F.col("to_block") - 1).alias("last_block"))
    paid = rangejoin.range_join(ledger.rewards.select("block", "amount"), "block", ranges, "from_block", "last_block")
    paid = paid.groupBy("from_block").agg(F.count(F.lit(1)).alias("entries"), units.exact_sum("amount").alias("amount"))
    amount = F.coalesce("amount", F.lit(0).cast(units.EXACT))
    return gaps.join(paid, "from_block", "left").select("from_block", "to_block", "blocks", F.coalesce("entries", F.lit(0).cast("bigint")).alias("entries"), units.scaled(amount).alias("hnt"))


def gateway_outages(ledger: Ledger, threshold: int = 48) -> DataFrame:
    """Per gateway, every run of more than ``threshold`` reward epochs without pay after one with
    pay; ``resumed`` is NULL while a run lasts to the end of the table."""
    epochs = numbered_epochs(ledger.rewards)
    paid = ledger.rewards.where(common.is_real_gateway()).select("gateway", "time").join(F.broadcast(epochs), "time")
    # Within a stretch of so many epochs no run is too long: its first and last pay are enough.
    ends = [f(c).alias(f"{name}_{c}") for name, f in (("first", F.min), ("last", F.max)) for c in ("epoch", "time")]
    stretches = paid.groupBy("gateway", F.floor(F.col("epoch") / (threshold + 1)).alias("stretch")).agg(*ends)
    after = Window.partitionBy("gateway").orderBy("stretch")
    runs = stretches.crossJoin(F.broadcast(epochs.agg(F.max("epoch").alias("end")))).select(
        "gateway",
        F.col("last_time").alias("paid"),
        F.lead("first_time").over(after).alias("next"),
        (F.coalesce(F.lead("first_epoch").over(after), F.col("end") + 1) - F.col("last_epoch") - 1).alias("missed"),
    )
    return runs.where(F.col("missed") > threshold).select(
        "gateway", units.instant_of_seconds("paid").alias("last_paid"), units.instant_of_seconds("next").alias("resumed"), "missed"
    )
