"""Time windows on epoch-millisecond columns: tumbling, sliding, offset and gap sessions.

Windows are half-open ``[start, end)`` and aligned to the epoch plus an offset,
as Spark's ``window`` function aligns them.  Batch jobs compute bounds with
integer arithmetic on milliseconds (exact, codegen-friendly); a sliding window
explodes each row into the ``ceil(size / slide)`` windows that hold it, and the
following ``groupBy`` combines partial aggregates map-side before the shuffle.
Streaming jobs use Spark's ``window`` on timestamps so watermarks can close them
(see ``eddyline.streaming``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.functions.timecols import sliding_starts, tumbling_start


def assign_tumbling(
    df: DataFrame, ms: str | Column, size_ms: int, offset_ms: int = 0,
    start: str = "window_start", end: str = "window_end",
) -> DataFrame:
    """Add the bounds of the tumbling window holding ``ms``."""
    s = tumbling_start(ms, size_ms, offset_ms)
    return df.withColumn(start, s).withColumn(end, F.col(start) + F.lit(size_ms))


def assign_sliding(
    df: DataFrame, ms: str | Column, size_ms: int, slide_ms: int, offset_ms: int = 0,
    start: str = "window_start", end: str = "window_end",
) -> DataFrame:
    """One row per (row, sliding window holding ``ms``), with the window bounds."""
    return (
        df.withColumn(start, F.explode(sliding_starts(ms, size_ms, slide_ms, offset_ms % slide_ms)))
        .withColumn(end, F.col(start) + F.lit(size_ms))
    )
