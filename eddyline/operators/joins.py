"""Joins: window joins of keyed feeds and dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.functions.timecols import tumbling_start

def window_join(
    left: DataFrame, right: DataFrame, key: str, left_ms: str | Column, right_ms: str | Column, size_ms: int,
) -> DataFrame:
    """Inner join of two feeds on ``key`` within the same tumbling window.

    Both sides get ``window_start``; the equi-join on ``(key, window_start)``
    gives every m x n pair of a key's rows in a window.  The window is part of
    the join key, so a heavy key is spread over its windows.
    """
    l = left.withColumn("window_start", tumbling_start(left_ms, size_ms))
    r = right.withColumn("window_start", tumbling_start(right_ms, size_ms))
    return l.join(r, [key, "window_start"], "inner")


def lookup(
    facts: DataFrame, dim: DataFrame, on: str, value: str, out: str, default: str | None = "",
    dim_on: str | None = None,
) -> DataFrame:
    """Left-join ``dim.value`` onto ``facts`` by exact key, with ``default`` when missing."""
    dim_on = dim_on or on
    d = dim.select(F.col(dim_on).alias("_dim_key"), F.col(value).alias("_dim_value"))
    j = facts.join(d, facts[on] == d["_dim_key"], "left")
    filled = F.coalesce(F.col("_dim_value"), F.lit(default)) if default is not None else F.col("_dim_value")
    return j.withColumn(out, filled).drop("_dim_key", "_dim_value")


def bulk_lookup(requests: DataFrame, table: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Answer each request row with ``table.value`` for equal ``keys`` (null when absent)."""
    t = table.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col(value).alias(out))
    cond = None
    for k in keys:
        c = requests[k] == t[f"_t_{k}"]
        cond = c if cond is None else cond & c
    return requests.join(t, cond, "left").drop(*[f"_t_{k}" for k in keys])
