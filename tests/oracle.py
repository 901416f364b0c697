"""Compare a Spark result with DuckDB running SQL that states the expected result over the same tables."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = (
    "page_files", "feed_files", "directory", "city_names", "category_names", "city_aliases",
    "reject_log", "fix_log", "load_ledger", "search_requests",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(r) for r in rel.fetchall()]


def norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert norm_rows(actual) == norm_rows(expected)
