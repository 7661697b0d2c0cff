"""Helpers that compare a Spark report with its DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

RAW_TABLES = ("raw_customers", "raw_subscriptions", "raw_transactions")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw exports of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    if not only_spark and not only_duck:
        return ""
    return (
        f"spark rows={sum(a.values())} duckdb rows={sum(b.values())}\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
