"""Comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("landing_line", "file_control", "client", "country", "currency", "transaction_type",
          "field_layout", "account_range", "fee_rule", "fx_rate", "stored_record")


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the landing area's tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) if abs(v) < 10 ** 15 else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, con, sql: str, limit: int = 5) -> tuple[bool, str]:
    """True when the Spark rows equal the SQL rows as multisets, on the
    SQL's columns; otherwise a short description of the difference."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    missing_cols = [c for c in cols if c not in spark_df.columns]
    if missing_cols:
        return False, f"columns missing from the Spark result: {missing_cols}"
    got_rows = spark_df.select(*[f"`{c}`" for c in cols]).collect()
    got = Counter(tuple(_norm(v) for v in r) for r in got_rows)
    if got == want:
        return True, f"{sum(want.values())} rows"
    only_spark = sorted((got - want).elements(), key=_key)[:limit]
    only_sql = sorted((want - got).elements(), key=_key)[:limit]
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows\n"
                   f"columns {cols}\nonly spark: {only_spark}\nonly sql: {only_sql}")
