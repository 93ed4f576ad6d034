"""Compare a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

COURT_TABLES = ("court_cases", "court_charges", "previous_cases", "not_found", "stored_fact_keys", "diversion_log")


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in COURT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def rows_of_sql(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in res.fetchall())


def diff(spark_df, con, sql, limit: int = 5):
    """Return (missing_in_spark, extra_in_spark) samples; both empty when equal."""
    columns = spark_df.columns
    got = rows_of_spark(spark_df, columns)
    want = rows_of_sql(con, sql, columns)
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    return missing, extra, sum(want.values()), sum(got.values())
