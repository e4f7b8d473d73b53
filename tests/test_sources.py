"""Readers and writers: fixed schemas, JDBC range predicates, file sinks."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerframe.functions import h3
from ledgerframe.plans.network import parse_number
from ledgerframe.session import checkpoint_root
from ledgerframe.sources import jdbc
from ledgerframe.sources.ledger import SchemaError, conform
from ledgerframe.sources.schemas import BLOCKS


@pytest.mark.parametrize("parts", [1, 3, 7, 64])
def test_height_predicates_cover_every_row_once(spark, odd, parts):
    r = spark.read.parquet(os.path.join(odd, "rewards.parquet"))
    # Add rows with NULL and out-of-range heights, made up for the test.
    extra = spark.createDataFrame(
        [(None, 1, "x", "a", None, 5), (-10, 1, "y", "a", None, 5), (10**9, 1, "z", "a", None, 5)],
        "block bigint, time bigint, transaction_hash string, account string, gateway string, amount bigint",
    )
    r = r.unionByName(extra)
    lo, hi = r.agg(F.min("block"), F.max("block")).first()
    preds = jdbc.height_predicates("block", lo - 5, hi - 100, parts)
    total = r.count()
    hits = [r.where(p.replace('"block"', "block")).count() for p in preds]
    assert sum(hits) == total


def test_height_predicates_empty_table():
    assert jdbc.height_predicates("block", None, None, 8) == ['"block" IS NULL', '"block" IS NOT NULL']


def test_conform_rejects_missing_column(spark):
    df = spark.createDataFrame([(1,)], "height bigint")
    with pytest.raises(SchemaError):
        conform(df, BLOCKS, "blocks")


def test_conform_reads_zoneless_timestamp_as_utc(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 0, 0))], "height bigint, timestamp timestamp_ntz")
    us = conform(df, BLOCKS, "blocks").select(F.unix_micros("timestamp")).first()[0]
    assert us == 1704067200 * 1_000_000


def test_settings_allow_any_white_space_around_numbers(spark):
    rows = spark.createDataFrame([("\t0.5\n",), ("0.5 x",)], "value string")
    assert [r[0] for r in rows.select(parse_number()).collect()] == [0.5, None]


def test_cells_that_end_in_a_line_break_are_invalid(spark):
    rows = spark.createDataFrame([("8828308281fffff",), ("8828308281fffff\n",)], "cell string")
    assert [r[0] is None for r in rows.select(h3.parse_index(rows["cell"])).collect()] == [False, True]


def test_zoneless_timestamps_are_utc_even_where_the_session_zone_skips_an_hour(spark):
    rows = spark.sql("select 1L height, timestamp_ntz'2024-03-10 02:30:00' timestamp")
    assert conform(rows, BLOCKS).select(F.unix_seconds("timestamp")).first()[0] == 1710037800


def test_cluster_without_shared_folder_is_an_error():
    class Cluster:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Cluster
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)
