"""Command line: run one report over a ledger folder and write CSV or JSON.

    python -m ledgerframe.cli --ledger DIR --out FILE <command> [arguments]

Commands: ``blocks-span DATE [--days N]``, ``supply DATE... [--format F]``,
``balance ACCOUNT DATE... [--format F]``, ``rewards-account ACCOUNT START END
[--format F]``, ``rewards-hex DATE [--days N]``, ``rewards-network DATE [--days N]``,
``hotspots-network``. Formats are ``json`` (default) or ``csv``, case-insensitive.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import functions as F

from ledgerframe.functions import units
from ledgerframe.operators import spans
from ledgerframe.plans import accounts, exports, hexes, hotspots, rewards
from ledgerframe.session import local_session
from ledgerframe.sources import writers
from ledgerframe.sources.ledger import Ledger


def _utc(ts: dt.datetime) -> str:
    return ts.astimezone(dt.timezone.utc).isoformat().replace("+00:00", "Z")


def _rows(df, out: str, fmt: str, order: list, omit: list[str] = ()) -> None:
    if writers.output_format(fmt) == "csv":
        writers.write_csv(df, out, order)
    else:
        writers.write_json_array(df, out, order, [c for c in df.columns], list(omit))


def block_span_document(ledger: Ledger, date: str, days: int) -> str:
    ts = spans.TimeSpan.from_date(date, days)
    bs = spans.block_span(ledger.blocks, ts)
    return writers.json_document(
        {"blockspan": {"low": bs.low, "high": bs.high}, "timespan": {"low": _utc(ts.low), "high": _utc(ts.high)}}
    )


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="ledgerframe")
    p.add_argument("--ledger", required=True, help="folder with <table>.parquet for the eight tables")
    p.add_argument("--out", required=True, help="output file")
    sub = p.add_subparsers(dest="cmd", required=True)
    s = sub.add_parser("blocks-span")
    s.add_argument("date")
    s.add_argument("--days", type=int, default=1)
    s = sub.add_parser("supply")
    s.add_argument("dates", nargs="+")
    s.add_argument("--format", default="json")
    s = sub.add_parser("balance")
    s.add_argument("account")
    s.add_argument("dates", nargs="+")
    s.add_argument("--format", default="json")
    s = sub.add_parser("rewards-account")
    s.add_argument("account")
    s.add_argument("start")
    s.add_argument("end")
    s.add_argument("--format", default="json")
    s = sub.add_parser("rewards-hex")
    s.add_argument("date")
    s.add_argument("--days", type=int, default=-1)
    s = sub.add_parser("rewards-network")
    s.add_argument("date")
    s.add_argument("--days", type=int, default=-1)
    sub.add_parser("hotspots-network")
    a = p.parse_args(argv)

    if hasattr(a, "format"):
        writers.output_format(a.format)
    spark = local_session()
    led = Ledger.from_parquet(spark, a.ledger)
    if a.cmd == "blocks-span":
        writers.write_json_document(spark, block_span_document(led, a.date, a.days), a.out)
    elif a.cmd == "supply":
        df = accounts.supply_report(led, [units.as_date(d) for d in a.dates])
        _rows(df.select("ordinal", "date", "block", "hnt"), a.out, a.format, [F.asc("ordinal")])
    elif a.cmd == "balance":
        df = accounts.balance_report(led, a.account, [units.as_date(d) for d in a.dates])
        _rows(df, a.out, a.format, [F.asc("ordinal")])
    elif a.cmd == "rewards-account":
        df = rewards.account_rewards_report(led, a.account, a.start, a.end)
        _rows(df, a.out, a.format, rewards.REPORT_ORDER)
    elif a.cmd == "rewards-hex":
        df = hexes.hex_rewards_report(led, a.date, a.days)
        writers.write_json_array(df, a.out, [F.asc("hex")], df.columns, ["avg"])
    elif a.cmd == "rewards-network":
        writers.write_json_document(spark, exports.network_document(led, a.date, a.days), a.out)
    elif a.cmd == "hotspots-network":
        rows = hotspots.directory_rows(led)
        writers.write_json_array(
            rows, a.out, hotspots.directory_order(), hotspots.DIRECTORY_COLUMNS, exports.DIRECTORY_OMIT_WHEN_NULL
        )


if __name__ == "__main__":
    main()
