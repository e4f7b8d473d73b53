"""Tables kept as plain Parquet in partitions that updates replace whole.

A table's column ``part`` says which partition a row belongs to: a day, a range of blocks or a
hash of the row's key. Spark commits each partition by itself once all are written, so an
update that stopped half way can simply run again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partitions of a table whose rows have no time of their own.
KEY_PARTS = 64
#: How large tables are written. Each epoch names most gateways once, so names repeat only after many rows:
#: with pages and dictionaries that reach so far, a name takes up its length once per file.
COMPACT = {"compression": "zstd", "parquet.page.size": 8 << 20, "parquet.page.row.count.limit": 1 << 20, "parquet.dictionary.page.size": 64 << 20}


def key_part(*keys: str, parts: int = KEY_PARTS) -> Column:
    """A partition by hash of the key."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stored(spark: SparkSession, path: str, parts: Iterable | None = None) -> DataFrame:
    """The table's rows, or those of some partitions, ``part`` included."""
    rows = spark.read.parquet(path).where("there").drop("there")
    return rows if parts is None else rows.where(F.col("part").isin(list(parts)))


def parts_of(rows: DataFrame) -> list:
    """The partitions that rows belong to."""
    return [r["part"] for r in rows.select("part").distinct().collect()]


def replace(rows: DataFrame, path: str, parts: Iterable, gathered: bool = False) -> None:
    """Make ``rows`` the whole content of the partitions ``parts``; others stay unwritten.

    A partition may lose all its rows: an empty mark then stands in their place. Rows whose
    partitions lie ``gathered`` already are written from where they are, without a shuffle.
    """
    kind = rows.schema["part"].dataType
    marks = rows.sparkSession.createDataFrame([(p,) for p in parts], f"part {kind.simpleString()}").withColumn("there", F.lit(False))
    whole = rows.withColumn("there", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    # Tasks take a partition each, several where it is large.
    whole = whole if gathered else whole.hint("rebalance", F.col("part"))
    whole.write.options(**COMPACT).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def merge(rows: DataFrame, path: str, keys: list[str]) -> list:
    """Put ``rows`` in the place of stored rows with the same keys, and return the touched partitions.

    ``part`` must follow from the keys. NULL keys are equal to each other.
    """
    spark, parts = rows.sparkSession, parts_of(rows)
    if parts and exists(spark, path):
        old, new = stored(spark, path, parts), rows.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        rows = rows.unionByName(old.join(new, same, "left_anti"))
    if parts:
        replace(rows, path, parts)
    return parts
