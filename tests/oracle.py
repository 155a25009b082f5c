"""Compare Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("fact_sales", "dim_customers", "dim_products", "dim_orders", "dim_date")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in row) for row in rows]
    return sorted(out, key=_key)


def compare(spark_df, con, sql: str, places: int = 6, ordered: bool = False):
    got_rows = [tuple(r) for r in spark_df.collect()]
    want_rows = con.sql(sql).fetchall()
    want_cols = [d[0] for d in con.sql(sql).description]
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    if ordered:
        got = [tuple(_norm(v, places) for v in r) for r in got_rows]
        want = [tuple(_norm(v, places) for v in r) for r in want_rows]
    else:
        got, want = normalize(got_rows, places), normalize(want_rows, places)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)


def _close(g, w) -> bool:
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(a, (decimal.Decimal, int)) and isinstance(b, (decimal.Decimal, int)) and not isinstance(a, bool):
            if decimal.Decimal(a) != decimal.Decimal(b):
                return False
        elif a != b:
            return False
    return True
