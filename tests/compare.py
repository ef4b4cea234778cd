"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["pricediscadmtrans", "reportexport", "dimstore", "dimexchangeratedwh", "dimlfltotaldiv", "dimproduct", "factsales",
          "factpurchase", "factpurchaseorder", "factinventory", "fact_inventory_with_provision_aging",
          "fact_inventory_historical", "factscrdwh", "inventtablemodule",
          "dailyfeeds", "fact_inventory_daily"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [c.lower() for c in rel.columns], rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 2):.2f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(a - b) <= 1e-4 + 1e-9 * max(abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, root: str, sql: str) -> None:
    """The Spark frame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in spark_df.columns] == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for got, want in zip(actual, expected):
        assert all(_close(g, w) for g, w in zip(got, want)), (got, want)
