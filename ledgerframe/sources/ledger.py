"""Reading the ledger tables under their fixed schemas.

``Ledger`` bundles the eight tables as lazily loaded DataFrames. Reports take a
``Ledger`` (or single DataFrames), never paths, so the same plan runs over Parquet
exports, JDBC reads or frames built in a test.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.sources import schemas


class SchemaError(ValueError):
    """A table lacks a column of its fixed schema."""


def _as_utc_instant(col: Column, source_type: T.DataType) -> Column:
    """Timestamps without a zone are taken as UTC wall time, whatever the session zone."""
    if isinstance(source_type, T.TimestampNTZType):
        return F.concat(col.cast("string"), F.lit("Z")).cast(T.TimestampType())
    return col.cast(T.TimestampType())


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``: select its columns in order and cast them.

    Extra columns are dropped; a missing column raises ``SchemaError``. Zone-less
    timestamps are read as UTC instants. Casts follow the session's ANSI setting,
    so a value that cannot be cast fails the job rather than turning into NULL.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in source]
    if missing:
        raise SchemaError(f"{table}: missing columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = _as_utc_instant(c, source[f.name])
        elif source[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one ledger table from a Parquet file or folder under its fixed schema."""
    return conform(spark.read.parquet(path), schemas.TABLES[table], table)


@dataclass
class Ledger:
    """The eight ledger tables as DataFrames, each under its fixed schema."""

    blocks: DataFrame
    oracle_prices: DataFrame
    vars_inventory: DataFrame
    accounts: DataFrame
    rewards: DataFrame
    gateway_inventory: DataFrame
    gateway_status: DataFrame
    locations: DataFrame
    extras: dict = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.blocks.sparkSession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Ledger:
        """Read ``<folder>/<table>.parquet`` for each table (a file or a folder of parts)."""
        frames = {}
        for name in schemas.TABLES:
            path = os.path.join(folder, f"{name}.parquet")
            frames[name] = read_parquet_table(spark, path, name)
        return cls(**frames)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Ledger:
        """Conform ready-made DataFrames (for example JDBC reads) to the fixed schemas."""
        return cls(**{name: conform(frames[name], schemas.TABLES[name], name) for name in schemas.TABLES})
