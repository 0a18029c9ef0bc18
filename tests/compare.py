"""Row-set comparison of a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import decimal

import pandas as pd

from churnscope.sources.schemas import TABLES

# Run stamps are the run instant; reference statements leave them out.
STAMPS = {"updated_at", "feature_generated_at", "aggregated_at", "generated_at", "scored_at"}


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else
                  (str(x) if not isinstance(x, (int, bool)) else x)) for x in row)


def rows(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, con, tol: float = 1e-6) -> None:
    rel = con.sql(sql)
    want_cols = list(rel.columns)
    got_cols = spark_df.columns
    extra = set(got_cols) - set(want_cols)
    assert extra <= STAMPS, f"columns not in reference: {extra - STAMPS}"
    missing = set(want_cols) - set(got_cols)
    assert not missing, f"columns missing: {missing}"
    g = rows([tuple(r) for r in spark_df.select(*want_cols).collect()])
    w = rows(rel.fetchall())
    assert len(g) == len(w), f"row count {len(g)} != reference {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        for c, a, b in zip(want_cols, rg, rw):
            assert close(a, b, tol), f"row {i} column {c}: {a!r} != {b!r}\n{rg}\n{rw}"
