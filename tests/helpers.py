"""Shared helpers for the test-suite: DuckDB runs and result comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections.abc import Iterable

import duckdb

TABLES = (
    "area_lookup",
    "area_alias",
    "boundary_features",
    "centroid_points",
    "search_lines",
    "housing_annual",
    "offense_lines",
    "property_sales",
    "school_reports",
    "school_location_rows",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows: Iterable, ref_rows: Iterable, columns: list[str]) -> None:
    """Compare two bags of rows ignoring order, with a small float tolerance."""
    left = sorted((_norm(tuple(r)) for r in spark_rows), key=_key)
    right = sorted((_norm(tuple(r)) for r in ref_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b), f"rows differ for columns {columns}:\n  spark {a}\n  ref   {b}"


def compare_with_sql(df, folder: str, sql: str) -> int:
    """Run ``sql`` in DuckDB over ``folder`` and compare with ``df``; returns the row count."""
    ref_cols, ref = duckdb_rows(folder, sql)
    got = df.select(*ref_cols).collect() if set(ref_cols) <= set(df.columns) else None
    assert got is not None, f"columns differ: {df.columns} vs {ref_cols}"
    assert sorted(df.columns) == sorted(ref_cols), f"columns differ: {df.columns} vs {ref_cols}"
    assert_same_rows(got, ref, ref_cols)
    return len(ref)
