"""Compare a DataFrame with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

from pricewell.sources.tables import SCHEMAS


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df_rows, cols, places):
    out = []
    for r in df_rows:
        out.append(tuple(_norm(r[c], places) for c in cols))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_matches_sql(df, sql: str, data_dir: str, places: int = 6):
    """The DataFrame and the DuckDB query give the same rows (as multisets),
    doubles compared after rounding."""
    cols = df.columns
    got = rows_of([r.asDict() for r in df.collect()], cols, places)
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = [dict(zip(names, r)) for r in res.fetchall()]
    assert set(names) >= set(cols), (names, cols)
    want = rows_of(want_raw, cols, places)
    assert len(got) == len(want), (len(got), len(want))
    mism = [(g, w) for g, w in zip(got, want) if not _same_row(g, w)]
    assert not mism, mism[:5]


def _same_row(g, w):
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6):
                return False
        elif a != b:
            return False
    return True
