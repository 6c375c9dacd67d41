"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["topics", "bench_runs", "published", "deliveries", "offset_commits", "events", "documents"]


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each log table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT or x is pd.NA or (isinstance(x, float) and math.isnan(x))) else _norm(x)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns))


def assert_matches_sql(df, sql: str, source_dir: str) -> None:
    cols, got = spark_rows(df)
    con = duck_connection(source_dir)
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    assert ref_cols == cols, (ref_cols, cols)
    want = rows_of(pd.DataFrame(cur.fetchall(), columns=ref_cols))
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
