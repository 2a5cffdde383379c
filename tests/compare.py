"""Row-for-row comparison of a Spark result with DuckDB over the same tables.

Where the SQL ends by sorting its rows, their order is compared too.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import duckdb

TABLES = ["dim_store", "dim_product", "dim_promotion", "dim_customer", "fact_sales", "fact_order_line", "events"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) - v.utcoffset()
    return v


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a = Counter(tuple(_norm(v) for v in r) for r in got)
    b = Counter(tuple(_norm(v) for v in r) for r in expected)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(f"rows differ: spark-only {only_spark} duckdb-only {only_duck}")
    if re.search(r"ORDER BY [^()]*$", sql):
        assert [tuple(map(_norm, r)) for r in got] == [tuple(map(_norm, r)) for r in expected], "row order differs"
