"""Order-insensitive comparison of query results from two engines."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def normalize(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        v = float(value)
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return value


def normalized_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str, tables=None):
    con = duckdb.connect()
    names = tables or ["user_logs", "user_logs_csv", "user_logs_legacy", "performance_snapshot",
                       "performance_versions", "departments"]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_rows, spark_cols, duck_rows, duck_cols, digits: int = 6) -> str:
    """Empty when both results hold the same multiset of rows; else a summary."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        index = [duck_cols.index(c) for c in spark_cols if c in duck_cols]
        if len(index) != len(spark_cols):
            return f"columns differ: {spark_cols} vs {duck_cols}"
        duck_rows = [tuple(r[i] for i in index) for r in duck_rows]
    a, b = normalized_rows(spark_rows, digits), normalized_rows(duck_rows, digits)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"{sum(only_a.values())} rows only in spark, {sum(only_b.values())} only in reference; "
            f"e.g. {list(only_a)[:2]} vs {list(only_b)[:2]}")
