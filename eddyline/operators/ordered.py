"""Ordered scans that stay parallel when one key holds a large share of rows.

A running total, a row number or a "previous row" per key needs the rows of the
key in order.  ``Window.partitionBy(key)`` would send a whole key to one task, so
a key holding a third of the data would become one giant task.  Here every scan
is split in two levels instead:

1. rows are cut into *chunks* by a column that never decreases along the order
   (for example the minute of the record time), and the scan runs inside each
   ``(key, chunk)`` with a window function;
2. a small table with one row per ``(key, chunk)`` carries each chunk's total,
   a prefix over that table gives what earlier chunks contribute, and a join on
   ``(key, chunk)`` adds it back.

The carry table has at most one row per key and chunk, far fewer than the rows,
and Spark chooses how to join it (AQE broadcasts it when it is small at run time).
With no keys the same code gives a global scan, e.g. a running maximum over the
whole input in arrival order, without a single-partition sort.

Keys and the columns that chunks are cut by must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

_AGG = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count, "first": F.first}
_CARRY = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum, "first": F.first}


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys``, keeping the left key columns.

    Plain equality lets the join use the partitioning that a window over the same keys left.
    """
    if not keys:
        raise ValueError("join keys required")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k] == r[f"_r_{k}"]
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def time_chunk(ms: str | Column, chunk_ms: int) -> Column:
    """Chunk id of an epoch-millisecond column: ``floor(ms / chunk_ms)``."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.floor(ms / F.lit(chunk_ms)).cast("bigint")


def range_chunk(df: DataFrame, col: str, rows_per_chunk: int = 500_000) -> Column:
    """Chunk id for an ordered numeric column, sized so chunks hold about ``rows_per_chunk`` rows.

    Runs one aggregate (min, max, count) and brings those three numbers to the driver.
    """
    stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["lo"] is None:
        return F.lit(0).cast("bigint")
    n_chunks = max(1, int(stats["n"]) // max(1, rows_per_chunk))
    width = max(1, -(-(int(stats["hi"]) - int(stats["lo"]) + 1) // n_chunks))
    return F.floor((F.col(col) - F.lit(int(stats["lo"]))) / F.lit(width)).cast("bigint")


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column,
    aggs: dict[str, tuple[str, str | Column, bool]],
) -> DataFrame:
    """Add running aggregates per key along ``order``.

    ``aggs`` maps an output column to ``(how, value, inclusive)``: ``how`` is one of
    sum, max, min, count, first; ``inclusive`` says whether the current row counts.  An
    exclusive sum or count of no rows is 0 and the others are null.  ``first`` is the
    value of the key's first row, null if that is null.
    ``chunk`` must never decrease along ``order`` within a key.
    """
    keys = list(keys)
    d = df.withColumn(CHUNK, chunk)
    vals = {f"_v_{name}": (F.col(v) if isinstance(v, str) else v) for name, (_, v, _) in aggs.items()}
    # A struct around a first value tells a null value from no row.
    vals |= {f"_v_{name}": F.struct(vals[f"_v_{name}"].alias("v")) for name, (how, _, _) in aggs.items() if how == "first"}
    d = d.withColumns(vals)
    base = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    incl = base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = base.rowsBetween(Window.unboundedPreceding, -1)
    within = {
        f"_w_{name}": _AGG[how](f"_v_{name}").over(incl if inclusive else excl)
        for name, (how, _, inclusive) in aggs.items()
    }
    d = d.withColumns(within)

    total = lambda name, how: F.min_by(f"_v_{name}", F.struct(*order)) if how == "first" else _AGG[how](f"_v_{name}")
    totals = d.groupBy(*keys, CHUNK).agg(*[total(name, how).alias(f"_t_{name}") for name, (how, _, _) in aggs.items()])
    cw = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, CHUNK, *[_CARRY[how](f"_t_{name}").over(cw).alias(f"_c_{name}") for name, (how, _, _) in aggs.items()]
    )
    j = _join_on(d, carry, [*keys, CHUNK])

    outs = {}
    for name, (how, _, _) in aggs.items():
        c, w = F.col(f"_c_{name}"), F.col(f"_w_{name}")
        if how in ("sum", "count"):
            outs[name] = F.coalesce(c, F.lit(0)) + F.coalesce(w, F.lit(0))
        elif how == "first":
            outs[name] = F.coalesce(c, w).getField("v")
        elif how == "max":
            outs[name] = F.greatest(c, w)
        else:
            outs[name] = F.least(c, w)
    drop = [CHUNK, *vals.keys(), *within.keys(), *[f"_c_{n}" for n in aggs]]
    return j.withColumns(outs).drop(*drop)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: Column, out: str = "n") -> DataFrame:
    """1-based row number per key along ``order`` (a running count)."""
    return prefix_scan(df, keys, order, chunk, {out: ("count", F.lit(1), True)})


def gap_segments(
    df: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    tiebreak: Sequence[str | Column],
    gap_ms: int,
    chunk_ms: int,
    starts_at_gap: bool = False,
    out: str = "segment_start",
) -> DataFrame:
    """Cut each key's rows, sorted by time, into segments separated by gaps.

    A row starts a new segment when it is more than ``gap_ms`` after the key's
    previous row (``starts_at_gap=True``: at least ``gap_ms`` after).  ``out`` is
    the time of the segment's first row, so ``(keys, out)`` names a segment.
    """
    keys = list(keys)
    order = [F.col(time_ms), *tiebreak]
    chunk = time_chunk(time_ms, chunk_ms)
    d = df.withColumn(CHUNK, chunk)

    # Last time of each earlier chunk of the key: the "previous row" of a chunk's first row.
    totals = d.groupBy(*keys, CHUNK).agg(F.max(time_ms).alias("_tmax"))
    cw = Window.partitionBy(*keys).orderBy(CHUNK)
    prev_chunk = totals.select(*keys, CHUNK, F.lag("_tmax").over(cw).alias("_prev_chunk_max"))
    d = _join_on(d, prev_chunk, [*keys, CHUNK])

    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    prev = F.coalesce(F.lag(time_ms).over(w), F.col("_prev_chunk_max"))
    delta = F.col(time_ms) - F.col("_prev")
    is_start = F.col("_prev").isNull() | ((delta >= gap_ms) if starts_at_gap else (delta > gap_ms))
    d = d.withColumn("_prev", prev).withColumn("_start_ms", F.when(is_start, F.col(time_ms)))
    d = d.drop(CHUNK, "_prev_chunk_max", "_prev")
    d = prefix_scan(d, keys, order, chunk, {out: ("max", "_start_ms", True)})
    return d.drop("_start_ms")


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    n: str,
    size: int,
    slide: int | None = None,
) -> DataFrame:
    """Assign rows numbered ``n`` (1-based) to count windows per key.

    A window closes at every ``end_n`` divisible by ``slide`` (default ``size``)
    and holds rows ``max(1, end_n - size + 1) .. end_n``.  Each row is exploded
    into the windows holding it; group by ``(keys, end_n)`` and keep windows whose
    ``max(n) == end_n`` to drop the partial tail.  Every window is its own group,
    so a hot key spreads over many groups.
    """
    slide = slide or size
    nn = F.col(n)
    first_end = F.ceil(nn / F.lit(slide)) * slide
    last_end = F.floor((nn + F.lit(size - 1)) / F.lit(slide)) * slide
    ends = F.when(
        first_end <= last_end,
        F.sequence(first_end.cast("bigint"), last_end.cast("bigint"), F.lit(slide).cast("bigint")),
    ).otherwise(F.array().cast("array<bigint>"))
    return df.withColumn("end_n", F.explode(ends))
