"""Stored copies of the ledger tables, brought up to date from exports that overlap them.

A stored table is plain Parquet in partitions of ``BLOCKS`` heights. A refresh writes the
partitions that the export reaches, with the older rows of the one it begins in, and leaves
earlier history unwritten. After a stop half way, the same refresh can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.sources import partitions, schemas
from ledgerframe.sources.ledger import conform

#: Tables with history, and the column that holds a row's block height.
HISTORY = {"blocks": "height", "oracle_prices": "block", "accounts": "block", "rewards": "block", "gateway_locations": "block"}
TABLES = schemas.TABLES | {"gateway_locations": schemas.GATEWAY_LOCATIONS}
#: Heights per partition: about two weeks of blocks.
BLOCKS = 20_000


def stored_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The current rows of a stored table; none if nothing was loaded yet."""
    path, schema = f"{store}/{table}", TABLES[table]
    if not partitions.exists(spark, path):
        return spark.createDataFrame([], schema)
    return partitions.stored(spark, path).select(*schema.names)


def refresh_table(store: str, table: str, export: DataFrame, first: int) -> tuple[str, int, int, int, int]:
    """Put ``export`` in the place of the stored rows from height ``first`` on, or of all
    rows where the table has no history.

    Returns the table's name and its rows kept, replaced, loaded, and there afterwards.
    """
    spark, path = export.sparkSession, f"{store}/{table}"
    rows = conform(export, TABLES[table], table)
    height = F.col(HISTORY[table]) if table in HISTORY else F.lit(first).cast("long")
    part = F.floor(height / BLOCKS).cast("int") if table in HISTORY else F.lit(0)
    rows = rows.where(height >= first).withColumn("part", part)
    kept = replaced = 0
    touched = set(partitions.parts_of(rows))
    if partitions.exists(spark, path):
        old = partitions.stored(spark, path)
        kept, replaced = old.agg(F.count_if(height < first), F.count_if(height >= first)).first()
        touched |= set(partitions.parts_of(old.where(height >= first)))
        rows = rows.unionByName(old.where((height < first) & F.col("part").isin(list(touched))))
    # Exports follow the chain, so a task's rows belong to few partitions.
    partitions.replace(rows, path, touched, gathered=True)
    total = stored_table(spark, store, table).count()
    return table, kept, replaced, total - kept, total


def refresh_ledger(spark: SparkSession, store: str, exports: dict[str, DataFrame], first: int) -> DataFrame:
    """Refresh the stored tables under ``store`` from ``exports``, which reach back to height ``first``.

    One row per table: ``table_name, kept, replaced, loaded, rows``. An empty store is filled.
    """
    done = [refresh_table(store, table, export, first) for table, export in exports.items()]
    return spark.createDataFrame(done, "table_name string, kept bigint, replaced bigint, loaded bigint, rows bigint")
