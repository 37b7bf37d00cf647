"""Run reference SQL in DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from marketlake.sources.tables import TABLES, table_path


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def compare(df, folder: str, sql: str) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB) after normalising types."""
    cols, drows = duck_rows(folder, sql)
    assert cols == df.columns, (cols, df.columns)
    spark_rows = Counter(rows_of(df))
    duck = Counter(tuple(norm(x) for x in r) for r in drows)
    return spark_rows - duck, duck - spark_rows
