"""Watermark traces and late-data audits over an arrival log.

A bounded-out-of-orderness watermark is ``max(0, largest event time seen) -
delay``, updated after every row; an ascending watermark is ``largest time - 1``;
a punctuated watermark moves only on marker rows.  Replaying a policy over the
arrival log tells which rows it would keep, hold in an open window, or drop, so a
user can pick a delay before running the stream.

The watermark covers all keys, so it is a running maximum over the whole input
in arrival order.  That scan is chunked by ranges of the order column
(:func:`eddyline.operators.ordered.prefix_scan` with no keys): no single-partition
sort of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.functions.timecols import tumbling_start
from eddyline.operators import ordered

ON_TIME, LATE_KEPT, DROPPED = "on_time", "late_kept", "dropped"


def prior_max(
    df: DataFrame, order: str, value: str | Column, out: str, rows_per_chunk: int = 500_000,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows strictly earlier in ``order`` (null for none)."""
    chunk = ordered.range_chunk(df, order, rows_per_chunk)
    return ordered.prefix_scan(df, [], [order, *tiebreak], chunk, {out: ("max", value, False)})


def bounded_watermark(prior: str | Column, delay_ms: int) -> Column:
    """Watermark before a row from the prior maximum event time: ``max(0, prior) - delay``."""
    p = F.col(prior) if isinstance(prior, str) else prior
    return F.when(p.isNotNull(), F.greatest(p, F.lit(0)) - F.lit(delay_ms))


def classify(event_ms: str | Column, watermark: Column, window_ms: int) -> Column:
    """``on_time`` when ahead of the watermark, ``dropped`` when the row's window has
    already fired (``end - 1 <= watermark``), else ``late_kept``."""
    t = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    end = tumbling_start(t, window_ms) + F.lit(window_ms)
    return (
        F.when(watermark.isNull() | (t > watermark), F.lit(ON_TIME))
        .when(end - 1 <= watermark, F.lit(DROPPED))
        .otherwise(F.lit(LATE_KEPT))
    )


def delay_choice(df: DataFrame, prior: str, event_ms: str, delays_ms: Sequence[int], window_ms: int) -> DataFrame:
    """Counts of on_time, late_kept and dropped rows for each candidate delay, in one pass."""
    aggs = []
    for d in delays_ms:
        cls = classify(event_ms, bounded_watermark(prior, d), window_ms)
        for name in (ON_TIME, LATE_KEPT, DROPPED):
            aggs.append(F.count(F.when(cls == name, 1)).alias(f"{name}_{d}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(d).cast("bigint").alias("delay_ms"),
            F.col(f"{ON_TIME}_{d}").alias(ON_TIME),
            F.col(f"{LATE_KEPT}_{d}").alias(LATE_KEPT),
            F.col(f"{DROPPED}_{d}").alias(DROPPED),
        )
        for d in delays_ms
    ]
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    total = F.col(ON_TIME) + F.col(LATE_KEPT) + F.col(DROPPED)
    return long.withColumn("dropped_share", F.when(total > 0, F.col(DROPPED) / total).otherwise(F.lit(0.0)))
