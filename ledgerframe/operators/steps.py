"""Steps of a long job that are written down, so that nothing before them runs twice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerframe.session import fresh_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as Parquet under the cluster's checkpoint folder and read back.

    A lost executor then costs the tasks that read the table, not the steps before it.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
