"""Reading ledger tables from the relational store over JDBC, in parallel height ranges.

A table is split on its block-height column into ranges read by separate tasks.
The predicates are disjoint and together cover every value: one for NULL heights,
one open range below the first boundary, equal-width ranges in between and one
open range above, so a row is read exactly once whatever its height and however
the table changed since the bounds were taken. Rows are then cast to the table's
fixed schema, zoned timestamps becoming UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.sources import schemas
from ledgerframe.sources.ledger import conform


def height_predicates(column: str, low: int | None, high: int | None, parts: int) -> list[str]:
    """Disjoint WHERE clauses on ``column`` that cover all values and NULL."""
    q = f'"{column}"'
    preds = [f"{q} IS NULL"]
    if low is None or high is None:
        preds.append(f"{q} IS NOT NULL")
        return preds
    parts = max(1, int(parts))
    width = max(1, (int(high) - int(low) + parts) // parts)
    edges = [int(low) + i * width for i in range(1, parts)]
    edges = [e for e in edges if e <= int(high)]
    bounds = [int(low)] + edges
    preds.append(f"{q} < {bounds[0]}")
    for a, b in zip(bounds, bounds[1:]):
        preds.append(f"{q} >= {a} AND {q} < {b}")
    preds.append(f"{q} >= {bounds[-1]}")
    return preds


def height_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int | None, int | None]:
    """Smallest and largest height, read with one small query on the store."""
    q = f'(SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}) bounds'
    row = spark.read.jdbc(url, q, properties=properties).first()
    return (row["lo"] if row else None), (row["hi"] if row else None)


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    parts: int = 64,
    source_table: str | None = None,
) -> DataFrame:
    """Read ledger table ``table`` (stored as ``source_table``) in height ranges.

    Tables without a height column (``vars_inventory``, ``locations``) are read in
    one task; they are small.
    """
    src = source_table or table
    column = schemas.HEIGHT_COLUMN.get(table)
    if column is None:
        df = spark.read.jdbc(url, src, properties=properties)
    else:
        lo, hi = height_bounds(spark, url, src, column, properties)
        df = spark.read.jdbc(url, src, predicates=height_predicates(column, lo, hi, parts), properties=properties)
    return conform(df, schemas.TABLES[table], table)
