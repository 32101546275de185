"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["catalog_scrape", "order_lines", "stock_snapshots", "shoppers", "stores",
          "brand_families", "returns", "purchase_prices"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (x is None, "num", round(x, 6)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row sets (empty when they agree)."""
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in duck_rows]
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs duckdb {len(b)}"]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            out.append(f"spark {x} != duckdb {y}")
            if len(out) >= limit:
                break
    return out


def compare(spark_df, con, sql: str, ordered: bool = False) -> list[str]:
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    if names != [c.lower() for c in spark_df.columns]:
        return [f"columns differ: spark {spark_df.columns} vs duckdb {rel.columns}"]
    return diff(spark_df.collect(), rel.fetchall(), ordered)
