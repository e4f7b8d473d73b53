"""Report sinks exercised end to end: CSV rows, JSON arrays and JSON documents.

Each function writes a report with the library's writers and reads the written
file back with Spark, so what it returns is what a consumer of the file sees.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.plans import hotspots, network, rewards
from ledgerframe.sources import writers
from ledgerframe.sources.ledger import Ledger

REWARD_ROW_SCHEMA = T.StructType(
    [
        T.StructField("block", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reward_type", T.StringType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("validator", T.StringType()),
        T.StructField("hnt", T.DoubleType()),
        T.StructField("usd_oracle_price", T.DoubleType()),
        T.StructField("usd_amount", T.DoubleType()),
    ]
)

DIRECTORY_OMIT_WHEN_NULL = ["short_street", "short_city", "short_state", "short_country"]


def csv_round_trip(report: DataFrame, target: str, schema: T.StructType, order: list) -> DataFrame:
    """Write a report in ``order`` as one CSV file and read it back under ``schema``."""
    writers.write_csv(report, target, order)
    return writers.read_csv(report.sparkSession, target, schema)


def csv_report_export(ledger: Ledger, account: str, start, end, target: str) -> DataFrame:
    """The account rewards report written as CSV and parsed back, in report order."""
    report = rewards.account_rewards_report(ledger, account, start, end)
    return csv_round_trip(report, target, REWARD_ROW_SCHEMA, rewards.REPORT_ORDER)


def valued_rewards_export(ledger: Ledger, start, end, folder: str, fmt: str = "csv") -> DataFrame:
    """Statements of all accounts for a period, a folder each, by ascending block; returns what was written."""
    writers.write_per_key(rewards.valued_rewards_export(ledger, start, end), folder, "account", "block", fmt)
    schema = T.StructType([T.StructField("account", T.StringType()), *REWARD_ROW_SCHEMA.fields])
    return writers.read_per_key(ledger.spark, folder, schema, fmt)


def json_rows_export(ledger: Ledger, target: str) -> DataFrame:
    """The hotspot directory written as one JSON array; returns ``address, json`` per written object.

    The four ``short_*`` place fields are omitted when NULL; other NULLs are written
    as ``null``. The returned rows come from reading the written file back.
    """
    rows = hotspots.directory_rows(ledger)
    writers.write_json_array(rows, target, hotspots.directory_order(), hotspots.DIRECTORY_COLUMNS, DIRECTORY_OMIT_WHEN_NULL)
    return read_json_array_objects(ledger.spark, target)


def read_json_array_objects(spark, path: str) -> DataFrame:
    """Objects of a JSON array file written one per line, as ``address, json``."""
    text = spark.read.text(path)
    obj = F.regexp_replace(F.regexp_replace(F.col("value"), r"^[\[,]", ""), r"\]$", "")
    objs = text.select(obj.alias("json")).where(F.col("json") != "")
    return objs.select(F.get_json_object("json", "$.address").alias("address"), "json")


def network_document(ledger: Ledger, date, days: int) -> str:
    """The network report's one row as a pretty-printed JSON document."""
    row = network.network_rewards_report(ledger, date, days).first().asDict(recursive=True)
    ordered = {k: row[k] for k in ["securities_percent", "consensus_percent", "hotspots_online", "hotspot_avg_rewards"]}
    ordered["rewards"] = {k: row["rewards"][k] for k in ["min", "max", "total", "median", "stddev"]}
    return writers.json_document(ordered)


def json_document_export(ledger: Ledger, date, days: int, target: str) -> DataFrame:
    """The network report written as one JSON document; returns the written text."""
    writers.write_json_document(ledger.spark, network_document(ledger, date, days), target)
    text = ledger.spark.read.text(target, wholetext=True)
    return text.select(F.col("value").alias("document"))


def target_in(folder: str, name: str) -> str:
    return os.path.join(folder, name)
