"""Shared assertions: compare a Spark result with a DuckDB statement over the same exports."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["members", "suppliers", "products", "groupbuys", "member_orders", "payments", "fulfillments", "requests", "status_changes"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_as_sql(df, sql: str, source_dir: str) -> None:
    cur = duck(source_dir).execute(sql)
    names = [d[0] for d in cur.description]
    want = sorted(
        (tuple(_norm(v) for v in r) for r in cur.fetchall()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    cols, got = spark_rows(df)
    assert cols == names, (cols, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 1e-6 * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
