"""Comparing a Spark result with rows from another engine, order-free and with float tolerance."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(sf_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-7, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, other_rows, columns, rel=1e-7, abs_tol=1e-6) -> list[str]:
    """Differences between two row sets (empty when they agree)."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in other_rows), key=_key)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    out = []
    for ra, rb in zip(a, b):
        if not _close(ra, rb, rel, abs_tol):
            out.append(f"{dict(zip(columns, ra))} != {dict(zip(columns, rb))}")
            if len(out) > 5:
                break
    return out
