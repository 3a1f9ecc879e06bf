"""Helpers to compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = ["meter_readings", "phase2_readings", "households", "weather_hourly", "weather_daily", "acorn_details"]


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _sort(rows):
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((v is None, round(v, 6) if isinstance(v, float) else (str(v) if v is not None else "")) for v in r))


def same_value(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(spark_rows: list[tuple], ref_rows: list[tuple], ordered: bool = False) -> str | None:
    """None when both row lists match (as bags unless ``ordered``), else a short description."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = _sort(a), _sort(b)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(same_value(p, q) for p, q in zip(x, y)):
            return f"row {i}: {x} != {y}"
    return None
