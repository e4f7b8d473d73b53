"""Ready-to-run jobs: each reads the ledger from a folder of Parquet tables and runs one
report with its default parameters.

Every function takes ``(spark, folder)`` where ``folder`` holds ``<table>.parquet``
for the eight ledger tables, and returns a lazy DataFrame (the streaming jobs run
their stream to completion first and return the result table). Daily reports and streams
keep their results and progress in ``out``: with the folder of an earlier run they go on
from there, without it they start in a new one under the session's checkpoint folder.
"""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions import units
from ledgerframe.operators import spans
from ledgerframe.plans import accounts, blocks, common, exports, gateways, hexes, hotspots, network, quality, rewards
from ledgerframe.session import fresh_work_dir
from ledgerframe.sources import schemas
from ledgerframe.sources.ledger import Ledger, conform
from ledgerframe.sources.writers import write_missing_dates
from ledgerframe.streaming import jobs as sj

# Default parameters of the reports.
REPORT_DATE = "2024-01-10"
ACCOUNT_REPORT_START, ACCOUNT_REPORT_END = "2024-01-01", "2024-01-08"
RANGE_START, RANGE_END = "2024-01-01", "2024-02-01"
SERIES_START, SERIES_END = "2023-11-01", "2024-03-01"
SUPPLY_DATES = ["2024-01-01", "2023-12-01", "2024-01-18", "2024-01-18", "2024-02-29", "2023-10-01"]
BALANCE_DATES = ["2023-11-01", "2023-12-01", "2024-01-01", "2024-02-01", "2024-03-01", "2024-01-19"]
SPAN_DAY_COUNTS = [-7, -1, 0, 1, 7]


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger.from_parquet(spark, folder)


def _daily(spark: SparkSession, name: str, out: str | None, start, end, build, column: str = "date") -> DataFrame:
    """Store a daily report by date, in ``out`` or a new folder, computing only missing dates."""
    return write_missing_dates(spark, out or fresh_work_dir(spark, name), units.as_date(start), units.as_date(end), build, column)


def _daily_rewards(spark: SparkSession, name: str, out: str | None, led: Ledger, report) -> DataFrame:
    """The same for a report on the rewards of each UTC day, over all days there are."""
    first, last = led.rewards.agg(F.min("time"), F.max("time")).first()
    if first is None:
        return report(led)

    def build(start: date, end: date) -> DataFrame:
        # As literals, the bounds reach the scan.
        bounds = units.day_number(start) * units.DAY_SECONDS, (units.day_number(end) + 1) * units.DAY_SECONDS - 1
        return report(replace(led, rewards=led.rewards.where(F.col("time").between(*bounds))))

    return _daily(spark, name, out, *(date(1970, 1, 1) + timedelta(t // units.DAY_SECONDS) for t in (first, last)), build, "day")


def block_span_report(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.block_span_report(_ledger(spark, folder), REPORT_DATE, 1)


def block_span_many(spark: SparkSession, folder: str) -> DataFrame:
    reqs = [(d, n) for d in units.date_range(SERIES_START, SERIES_END) for n in SPAN_DAY_COUNTS]
    return blocks.block_span_many(_ledger(spark, folder), reqs)


def block_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    lo = spans.block_span(led.blocks, spans.TimeSpan.for_date_range("2024-01-10", "2024-01-10")).low
    hi = spans.block_span(led.blocks, spans.TimeSpan.for_date_range("2024-01-17", "2024-01-17")).high
    return blocks.block_range_filter(led, lo, hi, "closed")


def block_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.block_daily_stats(_ledger(spark, folder))


def chain_halts(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.chain_halts(_ledger(spark, folder), 3600)


def nonmonotone_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.nonmonotone_blocks(_ledger(spark, folder))


def supply_report(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.supply_report(_ledger(spark, folder), SUPPLY_DATES)


def supply_daily_series(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    led = _ledger(spark, folder)
    return _daily(spark, "supply_daily_series", out, SERIES_START, SERIES_END, lambda a, b: accounts.supply_daily_series(led, a, b))


def daily_circulating_supply(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    led = _ledger(spark, folder)
    return _daily(spark, "daily_circulating_supply", out, SERIES_START, SERIES_END, lambda a, b: accounts.daily_circulating_supply(led, a, b))


def top_address(led: Ledger) -> str:
    row = led.accounts.groupBy("address").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "address").first()
    return row["address"]


def balance_report(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    return accounts.balance_report(led, top_address(led), BALANCE_DATES)


def balance_all_accounts_by_date(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    led = _ledger(spark, folder)
    return _daily(spark, "balance_all_accounts_by_date", out, "2023-11-02", SERIES_END, lambda a, b: accounts.balance_all_accounts_by_date(led, a, b))


def top_peak_holders(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.top_peak_holders(_ledger(spark, folder), "2024-02-01", 100)


def account_rewards_report(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    return rewards.account_rewards_report(led, rewards.top_account(led), ACCOUNT_REPORT_START, ACCOUNT_REPORT_END)


def valued_rewards_export(spark: SparkSession, folder: str) -> DataFrame:
    return exports.valued_rewards_export(_ledger(spark, folder), RANGE_START, RANGE_END, fresh_work_dir(spark, "valued_rewards_export"))


def reward_price_asof(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.reward_price_asof(_ledger(spark, folder))


def account_daily_rewards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _daily_rewards(spark, "account_daily_rewards", out, _ledger(spark, folder), rewards.account_daily_rewards)


def price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.price_gaps(_ledger(spark, folder))


def gateway_outages(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.gateway_outages(_ledger(spark, folder))


def _locations(spark: SparkSession, folder: str) -> DataFrame:
    return conform(spark.read.parquet(f"{folder}/gateway_locations.parquet"), schemas.GATEWAY_LOCATIONS, "gateway_locations")


def hex_rewards_where_earned(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    moves = _locations(spark, folder)
    return _daily_rewards(spark, "hex_rewards_where_earned", out, _ledger(spark, folder), lambda led: hexes.hex_rewards_where_earned(led.rewards, moves))


def daily_usd_rewards(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.daily_usd_rewards(_ledger(spark, folder))


def account_reward_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.account_reward_type_summary(_ledger(spark, folder), RANGE_START, RANGE_END)


def gateway_reward_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.gateway_reward_totals(_ledger(spark, folder), REPORT_DATE, -7)


def account_gateway_rewards(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.account_gateway_rewards(_ledger(spark, folder), "2024-01-01", 31)


def epoch_reward_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.epoch_reward_totals(_ledger(spark, folder), REPORT_DATE, -1)


def epoch_reward_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.epoch_reward_distribution(_ledger(spark, folder), REPORT_DATE, -7)


def gateway_daily_rewards(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.gateway_daily_rewards(_ledger(spark, folder))


def orphan_rewards(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.orphan_rewards(_ledger(spark, folder))


def top_earning_gateways(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.top_earning_gateways(_ledger(spark, folder), REPORT_DATE, -7, 100)


def daily_rewards_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.daily_rewards_by_mode(_ledger(spark, folder))


def approx_daily_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.approx_daily_active_counts(_ledger(spark, folder))


def approx_gateway_daily_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.approx_gateway_daily_quantiles(_ledger(spark, folder))


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return rewards.approx_heavy_accounts(_ledger(spark, folder))


def network_settings(spark: SparkSession, folder: str) -> DataFrame:
    return network.network_settings(_ledger(spark, folder))


def network_rewards_report(spark: SparkSession, folder: str) -> DataFrame:
    return network.network_rewards_report(_ledger(spark, folder), REPORT_DATE, -1)


def daily_network_rewards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    led = _ledger(spark, folder)
    return _daily(spark, "daily_network_rewards", out, "2023-11-02", SERIES_END, lambda a, b: network.daily_network_rewards(led, a, b))


def hex_rewards_report(spark: SparkSession, folder: str) -> DataFrame:
    return hexes.hex_rewards_report(_ledger(spark, folder), REPORT_DATE, -1)


def daily_hex_rewards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    led = _ledger(spark, folder)
    return _daily(spark, "daily_hex_rewards", out, "2023-11-02", SERIES_END, lambda a, b: hexes.daily_hex_rewards(led, a, b))


def hex_rewards_with_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return hexes.hex_rewards_with_centroids(_ledger(spark, folder), REPORT_DATE, -7)


def hex_rewards_per_gateway(spark: SparkSession, folder: str) -> DataFrame:
    return hexes.hex_rewards_per_gateway(_ledger(spark, folder), REPORT_DATE, -7)


def hex_top_gateways(spark: SparkSession, folder: str) -> DataFrame:
    return hexes.hex_top_gateways(_ledger(spark, folder), REPORT_DATE, -7, 3)


def hex_parent_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return hexes.hex_parent_rollup(_ledger(spark, folder), REPORT_DATE, -7)


def hex_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hexes.hex_status_counts(_ledger(spark, folder))


def cell_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.cell_centroids(_ledger(spark, folder))


def gateway_crowding(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.gateway_crowding(_ledger(spark, folder).gateway_inventory)


def hotspot_directory_report(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.hotspot_directory_report(_ledger(spark, folder))


def hotspot_count_by_place(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.hotspot_count_by_place(_ledger(spark, folder))


def place_rewards(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.place_rewards(_ledger(spark, folder), REPORT_DATE, -7)


def owner_fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.owner_fleet_summary(_ledger(spark, folder), REPORT_DATE, -7)


def idle_gateways(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.idle_gateways(_ledger(spark, folder), REPORT_DATE, -7)


def new_hotspots_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.new_hotspots_by_day(_ledger(spark, folder))


def ledger_load_validate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ledger_load_validate(_ledger(spark, folder), fresh_work_dir(spark, "ledger_load_validate"))


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dangling_references(_ledger(spark, folder))


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_rows_report(_ledger(spark, folder))


def daily_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.daily_price_stats(_ledger(spark, folder))


def _export_target(spark: SparkSession, name: str, file: str) -> str:
    folder = fresh_work_dir(spark, name)
    return os.path.join(folder, file)


def csv_report_export(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    target = _export_target(spark, "csv_report_export", "account_rewards.csv")
    return exports.csv_report_export(led, rewards.top_account(led), ACCOUNT_REPORT_START, ACCOUNT_REPORT_END, target)


def json_rows_export(spark: SparkSession, folder: str) -> DataFrame:
    target = _export_target(spark, "json_rows_export", "hotspots.json")
    return exports.json_rows_export(_ledger(spark, folder), target)


def json_document_export(spark: SparkSession, folder: str) -> DataFrame:
    target = _export_target(spark, "json_document_export", "network.json")
    return exports.json_document_export(_ledger(spark, folder), REPORT_DATE, -1, target)


def stream_epoch_reward_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or fresh_work_dir(spark, "stream_epoch_reward_totals")
    sj.start_epoch_reward_totals(sj.table_stream(spark, folder, "rewards"), out)
    return sj.read_epoch_reward_totals(spark, out)


def stream_account_daily_rewards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or fresh_work_dir(spark, "stream_account_daily_rewards")
    sj.start_account_daily_rewards(sj.table_stream(spark, folder, "rewards"), out)
    return sj.read_account_daily_rewards(spark, out)


def stream_hex_daily_rewards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or fresh_work_dir(spark, "stream_hex_daily_rewards")
    sj.start_hex_daily_rewards(sj.table_stream(spark, folder, "rewards"), _ledger(spark, folder).gateway_inventory, out)
    return sj.read_hex_daily_rewards(spark, out)


def stream_gateway_activity(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or fresh_work_dir(spark, "stream_gateway_activity")
    sj.start_gateway_activity(sj.table_stream(spark, folder, "rewards"), out)
    return sj.read_gateway_activity(spark, out)


def stream_valued_rewards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or fresh_work_dir(spark, "stream_valued_rewards")
    sj.start_valued_rewards(sj.table_stream(spark, folder, "rewards"), _ledger(spark, folder).oracle_prices, out)
    return sj.read_valued_rewards(spark, out)


def stream_daily_epoch_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or fresh_work_dir(spark, "stream_daily_epoch_stats")
    sj.start_daily_epoch_stats(sj.table_stream(spark, folder, "rewards"), out)
    return sj.read_daily_epoch_stats(spark, out)


def stream_daily_supply(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    led = _ledger(spark, folder)
    cutoffs = accounts.cutoff_heights(led, units.date_range(SERIES_START, SERIES_END)).cache()
    out = out or fresh_work_dir(spark, "stream_daily_supply")
    sj.start_daily_supply(sj.table_stream(spark, folder, "accounts"), cutoffs, out)
    return sj.read_daily_supply(spark, out, cutoffs)


def stream_silent_gateways(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or fresh_work_dir(spark, "stream_silent_gateways")
    sj.start_silent_gateways(sj.table_stream(spark, folder, "rewards"), out)
    return sj.read_silent_gateways(spark, out)


def gateway_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.gateway_transfers(_ledger(spark, folder))


def compact_stream_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return sj.folded_gateway_activity(_ledger(spark, folder).rewards, out or fresh_work_dir(spark, "compact_stream_tables"))


def fleet_moves(spark: SparkSession, folder: str) -> DataFrame:
    led = _ledger(spark, folder)
    return gateways.fleet_moves(_locations(spark, folder), led.gateway_inventory, led.blocks, led.rewards)


def holder_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.holder_concentration(_ledger(spark, folder), SERIES_START, SERIES_END)


def ownership_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return gateways.ownership_clusters(_ledger(spark, folder).rewards)


def unexplained_balance_changes(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.unexplained_balance_changes(_ledger(spark, folder))


def earning_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return gateways.earning_shifts(_ledger(spark, folder).rewards)


def paid_together(spark: SparkSession, folder: str) -> DataFrame:
    return gateways.paid_together(_ledger(spark, folder).rewards)


def active_in_any_range(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Active gateways in the 7 and the 30 days up to each day; the daily sketches are stored."""
    led = _ledger(spark, folder)
    sketches = _daily_rewards(spark, "gateway_sketches", out, led, lambda part: gateways.daily_gateway_sketches(part.rewards))
    first, last = sketches.agg(F.min("day"), F.max("day")).first()
    days = units.date_range(first, last) if first else []
    return gateways.active_in_ranges(sketches, [(day - timedelta(n - 1), day) for day in days for n in (7, 30)])


def heavy_regions(spark: SparkSession, folder: str) -> DataFrame:
    return hexes.heavy_regions(_ledger(spark, folder))
