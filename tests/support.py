"""Test helpers: DuckDB views over the raw tables and row-multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = [
    "merchants", "settlements", "patients", "observations", "reactors", "runs", "campaigns",
    "impressions", "trips", "swaps", "loans", "rides", "events", "part", "lineitem",
    "triage_cases", "vaccine_batches", "music_tracks", "irrigation_records",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return round(f, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _close(u, w) -> bool:
    if u == w:
        return True
    return isinstance(u, float) and isinstance(w, float) and math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-6)


def same_rows(a, b, ordered: bool = False, digits: int = 6) -> tuple[bool, str]:
    """Compare two row lists as multisets (or in order), floats to ``digits`` places."""
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    na = [tuple(norm(v, digits) for v in r) for r in a]
    nb = [tuple(norm(v, digits) for v in r) for r in b]
    if not ordered:
        na.sort(key=lambda r: [str(x) for x in r])
        nb.sort(key=lambda r: [str(x) for x in r])
    for i, (x, y) in enumerate(zip(na, nb)):
        if len(x) != len(y) or not all(_close(u, w) for u, w in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, f"{len(na)} rows"


def compare_with_sql(df, sql: str, con, ordered: bool = False) -> tuple[bool, str]:
    """Compare a DataFrame with a DuckDB query: same column names, same rows."""
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    if list(df.columns) != cols:
        return False, f"columns {df.columns} != {cols}"
    return same_rows([tuple(r) for r in df.collect()], rel.fetchall(), ordered=ordered)
