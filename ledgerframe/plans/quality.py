"""Data-quality jobs: load-and-validate, dangling references, repeated rows, price path.

Each check is an aggregation over whole tables; rule counts come back as one small
frame. Nothing is deduplicated or removed from the typed tables: offending rows
are copied to a quarantine table, tagged with table and rule.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import h3, units
from ledgerframe.plans.network import SHARE_NAMES, parse_number
from ledgerframe.sources import partitions, schemas
from ledgerframe.sources.ledger import Ledger


class ValidationError(ValueError):
    """Strict validation found rows that break a rule."""


def _gateway_rules() -> list[tuple[str, Column]]:
    idx = h3.parse_index(F.col("location"))
    return [
        ("mode_domain", ~F.col("mode").isin("dataonly", "full", "light") | F.col("mode").isNull()),
        ("owner_null", F.col("owner").isNull()),
        ("name_null", F.col("name").isNull()),
        ("bad_cell", F.col("location").isNotNull() & ~h3.is_valid_cell(idx)),
    ]


def _status_rules() -> list[tuple[str, Column]]:
    return [("online_domain", F.col("online").isNull() | ~F.col("online").isin("online", "offline"))]


RULES = {
    "gateway_inventory": _gateway_rules,
    "gateway_status": _status_rules,
}


def rule_counts(ledger: Ledger) -> DataFrame:
    """``table_name, rule, rows``: rows breaking each rule, zero counts included."""
    spark = ledger.spark
    parts = []
    for table, rules in RULES.items():
        rs = rules()
        df = ledger.table(table)
        agg = df.agg(*[F.count_if(c).alias(name) for name, c in rs])
        stack = ", ".join(f"'{name}', `{name}`" for name, _ in rs)
        parts.append(
            agg.select(F.lit(table).alias("table_name"), F.expr(f"stack({len(rs)}, {stack}) as (rule, rows)"))
        )
    # A share is bad when its name is missing or its value is not a number.
    shares = ledger.vars_inventory.where(F.col("name").isin(SHARE_NAMES)).select("name", parse_number().alias("x"))
    good = shares.agg(F.count_distinct(F.when(F.col("x").isNotNull(), F.col("name"))).alias("g")).select(
        F.lit("vars_inventory").alias("table_name"),
        F.lit("bad_share").alias("rule"),
        (F.lit(len(SHARE_NAMES)) - F.col("g")).cast("bigint").alias("rows"),
    )
    parts.append(good)
    return reduce(DataFrame.unionByName, parts).select("table_name", "rule", F.col("rows").cast("bigint"))


def quarantine(ledger: Ledger) -> DataFrame:
    """Rule-breaking rows as ``table_name, rule, row`` with the row as JSON text."""
    parts = []
    for table, rules in RULES.items():
        df = ledger.table(table)
        for name, c in rules():
            parts.append(
                df.where(c).select(
                    F.lit(table).alias("table_name"), F.lit(name).alias("rule"), F.to_json(F.struct(*df.columns)).alias("row")
                )
            )
    shares = ledger.vars_inventory.where(F.col("name").isin(SHARE_NAMES) & parse_number().isNull())
    parts.append(
        shares.select(
            F.lit("vars_inventory").alias("table_name"), F.lit("bad_share").alias("rule"), F.to_json(F.struct("name", "value")).alias("row")
        )
    )
    return reduce(DataFrame.unionByName, parts)


def ledger_load_validate(ledger: Ledger, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Check the rules; optionally write typed copies and the quarantine table.

    With ``out_dir``, each typed table goes to ``out_dir/typed/<table>`` (every row
    kept) and offending rows to ``out_dir/quarantine``. ``strict`` fails the job
    when any rule is broken.
    """
    counts = rule_counts(ledger)
    if out_dir:
        for name in schemas.TABLES:
            ledger.table(name).write.options(**partitions.COMPACT).mode("overwrite").parquet(os.path.join(out_dir, "typed", name))
        quarantine(ledger).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    if strict:
        broken = [r for r in counts.collect() if r["rows"]]
        if broken:
            raise ValidationError(f"broken rules: {[(r['table_name'], r['rule'], r['rows']) for r in broken]}")
    return counts


def _ref(name: str, rows: DataFrame, key: str, target: DataFrame, target_key: str) -> DataFrame:
    """Referencing rows (already filtered) whose ``key`` matches no ``target_key``."""
    refs = rows.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
    tgt = target.select(F.col(target_key).alias("_k")).distinct()
    miss = refs.join(tgt, "_k", "left_anti")
    return miss.agg(
        F.lit(name).alias("relation"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("unmatched"),
    )


def dangling_references(ledger: Ledger) -> DataFrame:
    """Per reference the reports rely on: rows and distinct values that find no match.

    Referencing rows are first reduced to one row per key value, so the anti-joins
    run over distinct keys and the big tables are read once each.
    """
    g = F.col("gateway")
    inv = ledger.gateway_inventory
    parts = [
        _ref("rewards_gateway", ledger.rewards.where(g.isNotNull() & (g != F.lit(units.SECURITIES_GATEWAY))), "gateway", inv, "address"),
        _ref("rewards_block", ledger.rewards, "block", ledger.blocks, "height"),
        _ref("accounts_block", ledger.accounts, "block", ledger.blocks, "height"),
        _ref("prices_block", ledger.oracle_prices, "block", ledger.blocks, "height"),
        _ref("inventory_location", inv.where(F.col("location").isNotNull()), "location", ledger.locations, "location"),
        _ref("inventory_status", inv, "address", ledger.gateway_status, "address"),
        _ref("status_inventory", ledger.gateway_status, "address", inv, "address"),
        _ref("inventory_owner", inv.where(F.col("owner").isNotNull()), "owner", ledger.accounts, "address"),
    ]
    return reduce(DataFrame.unionByName, parts)


REPEAT_KEYS = {
    "blocks": ["height"],
    "oracle_prices": ["block"],
    "vars_inventory": ["name"],
    "accounts": ["address", "block"],
    "rewards": [],
    "gateway_inventory": ["address"],
    "gateway_status": ["address"],
    "locations": ["location"],
}


def _fingerprint(columns: list[str], name: str) -> list[Column]:
    """Two independent 64-bit hashes of some columns. A hash passes over NULLs, so their places are hashed too."""
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*values).alias(f"{name}_1"), F.xxhash64(F.lit(name), *values).alias(f"{name}_2")]


def repeated_rows_report(ledger: Ledger) -> DataFrame:
    """Per table: rows, distinct rows, exact repeats and key values with clashing rows.

    One aggregation per table groups identical rows (NULL equal to NULL, as in
    ``GROUP BY``); a second counts distinct rows per key. Rows and keys stand for
    themselves as 128 bits of hash, which are much shorter than the text in them.
    """
    parts = []
    for table, keys in REPEAT_KEYS.items():
        df = ledger.table(table)
        row, key = _fingerprint(df.columns, "_row"), _fingerprint(keys, "_key") if keys else []
        grouped = df.select(*row, *key).groupBy("_row_1", "_row_2", *(["_key_1", "_key_2"] if keys else [])).agg(F.count(F.lit(1)).alias("_n"))
        if keys:
            per_key = grouped.groupBy("_key_1", "_key_2").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_d"))
        else:
            per_key = grouped.select("_n", F.lit(1).alias("_d"))
        summary = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count_if(F.col("_d") > 1).cast("bigint").alias("conflicting_keys"),
        )
        parts.append(
            summary.select(
                F.lit(table).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
                "conflicting_keys",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def daily_price_stats(ledger: Ledger) -> DataFrame:
    """Per UTC day of the price block: updates, distinct blocks, open, close, low, high."""
    b = ledger.blocks.select(F.col("height").alias("block"), units.utc_date_of_timestamp("timestamp").alias("day"))
    p = ledger.oracle_prices.join(b, "block", "inner")
    first = F.min(F.struct(F.col("block"), F.col("price")))
    last = F.max(F.struct(F.col("block"), F.col("price")))
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_distinct("block").alias("distinct_blocks"),
        units.scaled(first["price"]).alias("open"),
        units.scaled(last["price"]).alias("close"),
        units.scaled(F.min("price")).alias("low"),
        units.scaled(F.max("price")).alias("high"),
    )
