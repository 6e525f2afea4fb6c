"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("profiles", "profile_series", "posts", "post_counts", "count_loads", "profile_insights", "post_insights", "follow_flows",
          "members", "sellers", "seller_stats", "category_labels", "campaigns")


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    got = rel.columns
    assert list(got) == list(columns), f"columns differ: {got} vs {columns}"
    return [tuple(r) for r in rel.fetchall()]


def diff(a, b, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    return f"only spark: {sorted(sa - sb, key=_key)[:limit]}\nonly sql: {sorted(sb - sa, key=_key)[:limit]}"


def assert_same(spark_df, con, sql: str, digits: int = 6):
    a = normalized(spark_rows(spark_df), digits)
    b = normalized(duck_rows(con, sql, spark_df.columns), digits)
    assert len(a) == len(b) and a == b, f"{len(a)} spark rows vs {len(b)} sql rows\n{diff(a, b)}"
