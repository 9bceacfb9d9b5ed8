"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame has the statement's columns and, as a multiset, its rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert g == e, _diff(g, e)
    else:
        g, e = normalise(got), normalise(expected)
        assert g == e, _diff(g, e)


def _diff(got, exp) -> str:
    gs, es = set(got), set(exp)
    only_g = [r for r in got if r not in es][:5]
    only_e = [r for r in exp if r not in gs][:5]
    return f"{len(got)} vs {len(exp)} rows; only spark: {only_g}; only duckdb: {only_e}"
