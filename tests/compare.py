"""Helpers that compare a Spark DataFrame with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "bus_messages", "landed_lines", "timed_events", "binary_frames", "grades", "salaries",
    "asset_moves", "area_provinces", "cell_requests",
]


def data_dir(scale: str) -> str:
    """The folder of one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df, columns=None, ignore=()):
    columns = [c for c in (columns or df.columns) if c not in ignore]
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns), columns


def sql_rows(con, sql: str, columns):
    pdf = con.execute(sql).fetchdf()
    recs = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    return rows_of(recs, columns)


def reason_to_flag(rows, columns):
    """Reject reasons are free text; compare only whether one is present."""
    i = next((i for i, c in enumerate(columns) if c in ("reject_reason", "reason")), None)
    if i is None:
        return rows
    fixed = [tuple((x is not None) if j == i else x for j, x in enumerate(r)) for r in rows]
    return sorted(fixed, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(spark_df, con, sql: str, ignore=()):
    got, cols = spark_rows(spark_df, ignore=ignore)
    want = sql_rows(con, sql, cols)
    got, want = reason_to_flag(got, cols), reason_to_flag(want, cols)
    if got != want:
        gs, ws = set(got), set(want)
        only_spark = list(gs - ws)[:5]
        only_sql = list(ws - gs)[:5]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(want)} sql rows; columns {cols}\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}"
        )
