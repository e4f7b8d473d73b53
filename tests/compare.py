"""Helpers that bring Spark and DuckDB results to comparable Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.sources.schemas import TABLES

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _flat_spark_cols(schema: T.StructType, prefix: str = "") -> list:
    cols = []
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        ref = F.col(name) if not prefix else F.col(prefix[:-1])[f.name]
        if isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                c = ref[sub.name]
                if isinstance(sub.dataType, T.TimestampType):
                    c = F.unix_micros(c)
                cols.append(c.alias(f"{f.name}.{sub.name}"))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(ref).alias(name))
        else:
            cols.append(ref.alias(name))
    return cols


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    flat = df.select(*_flat_spark_cols(df.schema))
    return flat.columns, [tuple(_norm(v) for v in r) for r in flat.collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    return v


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    out_names, out_rows = [], []
    for n, v in zip(names, rows[0] if rows else [None] * len(names)):
        if isinstance(v, dict):
            out_names += [f"{n}.{k}" for k in v]
        else:
            out_names.append(n)
    for r in rows:
        flat = []
        for v in r:
            if isinstance(v, dict):
                flat += [_norm(x) for x in v.values()]
            else:
                flat.append(_norm(v))
        out_rows.append(tuple(flat))
    return out_names, out_rows


def _key(row):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(float(a)) and math.isnan(float(b)):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: widths differ {g} {w}"
        for a, b in zip(g, w):
            assert close(a, b, rel), f"row {i} differs:\n  spark {g}\n  sql   {w}"
