"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["demand_daily", "calendar_days", "shelf_prices", "series_attrs", "daily_units_wide", "pos_feed",
          "backtest_forecasts"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, duck_rows, columns) -> list[str]:
    """Multiset comparison with float tolerance; returns a list of differences (empty when equal)."""
    s = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    d = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    problems = []
    if len(s) != len(d):
        problems.append(f"row count {len(s)} (spark) != {len(d)} (duckdb)")
    for i, (a, b) in enumerate(zip(s, d)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} != duckdb {b} ({columns})")
            if len(problems) > 5:
                break
    return problems


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(list(v) if isinstance(v, list) else v for v in r))
    return out


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]
