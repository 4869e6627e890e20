"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("stations", "listings", "archives", "raw_lines", "silver_obs")


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v, places: int = 6):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", round(f, places))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x, places) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("y", bytes(v))
    return ("v", v)


def bag(rows, places: int = 4) -> list:
    """Rows as normalised tuples sorted on values rounded to ``places``, paired with the raw row."""
    return sorted(((tuple(norm(x, places) for x in r), r) for r in rows), key=lambda p: repr(p[0]))


def close(a, b) -> bool:
    """Equal values, doubles within a relative 1e-9 (NaN equal to NaN)."""
    a, b = norm(a, 12), norm(b, 12)
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(
            x == y or (x[0] == y[0] == "n" and math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9))
            for x, y in zip(a[1], b[1])
        )
    return a == b


def assert_same_rows(got_rows, want_rows) -> None:
    got, want = bag(got_rows), bag(want_rows)
    assert len(got) == len(want), (len(got), len(want))
    for (gk, g), (wk, w) in zip(got, want):
        assert len(g) == len(w) and all(close(x, y) for x, y in zip(g, w)), (g, w)


def assert_same(df, data_dir: str, sql: str) -> None:
    """The Spark DataFrame equals the DuckDB result as a bag of rows (doubles to 1e-9 relative)."""
    cols, rows = duck(data_dir, sql)
    assert cols == df.columns, (cols, df.columns)
    assert_same_rows([tuple(r) for r in df.collect()], rows)
