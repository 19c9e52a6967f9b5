"""Compare a Spark result with DuckDB SQL over the same stored tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ["crm_daily", "usage_daily", "usage_responses", "fact_events"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("n", int(v))
    if isinstance(v, float):
        return ("f", round(v, 9))
    return ("s", v) if v is not None else ("null",)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    con.close()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same(df: DataFrame, sql: str, folder: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    only_spark = s_rows - d_rows
    only_duck = d_rows - s_rows
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in SQL, e.g. {list(only_duck)[:3]}")
    return sum(s_rows.values())
