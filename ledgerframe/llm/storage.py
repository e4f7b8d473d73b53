"""Steps of a long job, written to the shared work folder and read back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import fresh_work_dir

#: Lets Spark delete a step's shuffle files as soon as the step's table is written.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs the tasks that read the table, not the
    steps before it, and values drawn at random stay as they were drawn.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def block_count(df: DataFrame, text: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` the texts of ``df`` fill."""
    total = df.agg(F.sum(F.octet_length(F.col(text).cast("binary")).cast("long"))).first()[0]
    return max(1, -(-(total or 0) // block_bytes))


def combined(parts: DataFrame, kind: np.dtype, add: np.ufunc = np.add, tasks: int = 16) -> np.ndarray:
    """One array out of many of the same shape, joined by ``add`` on the way to the caller.

    ``parts`` has one binary column. ``tasks`` tasks join them, one array in hand each, and
    the driver joins what those return, however many parts there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                value = np.frombuffer(value.as_py(), kind)
                total = value.copy() if total is None else add(total, value, out=total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    joined = parts.toDF("part").repartition(tasks).mapInArrow(run, "part binary")
    arrays = [np.frombuffer(r["part"], kind) for r in joined.collect()]
    return add.reduce(arrays) if arrays else np.zeros(0, kind)
