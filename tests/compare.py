"""Helpers to compare a DataFrame with rows from DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from carelens.schemas import RAW_TABLES

RELEASE_TABLES = ("hospital_general_releases", "effective_care_releases", "readmissions_releases")


def duck_rows(root: str, sql: str, tables=RAW_TABLES + RELEASE_TABLES):
    """Run ``sql`` in DuckDB over the release's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, dict):
        return tuple(map(_norm, v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(map(_norm, v))
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 3)) if isinstance(v, float) else
                 (1, float(v)) if isinstance(v, (int, Decimal)) else
                 (1, str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual, expected, tol=1e-9, ordered=False):
    """Compare two row lists as multisets (or in order), floats within ``tol``."""
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y, tol), f"row {i} column {j}: {a} != {e}"


def assert_matches_sql(df, root, sql, tol=1e-9, ordered=False):
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(spark_rows(df), expected, tol=tol, ordered=ordered)
