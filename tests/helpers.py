"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("temperature_readings", "precipitation_readings", "stations", "region_stations",
          "forecast_targets", "reading_lines")


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_finite"):
        return round(float(v), places) + 0.0
    return v


def rows_of(df, places=6):
    return [tuple(norm(x, places) for x in r) for r in df.collect()]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, (int, float)) else (2, str(v)) for v in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(got_rows, want_rows, tol: float = 2e-6):
    """Multiset equality; floats equal within ``tol`` (sums depend on order)."""
    got = Counter(got_rows)
    want = Counter(want_rows)
    missing, extra = want - got, got - want
    if not missing and not extra:
        return
    m = sorted(missing.elements(), key=_sort_key)
    e = sorted(extra.elements(), key=_sort_key)
    assert len(m) == len(e), f"{len(m)} missing e.g. {m[:3]}, {len(e)} extra e.g. {e[:3]}"
    for a, b in zip(m, e):
        assert len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b)), (a, b)


def assert_same_as_sql(df, root: str, sql: str, places: int = 6):
    cols, expected = duck(root, sql)
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows(rows_of(df, places), [tuple(norm(x, places) for x in r) for r in expected])
