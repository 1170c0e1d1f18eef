"""Epoch-millisecond helpers and window bounds.

Jobs carry times as epoch milliseconds in ``bigint`` columns for output, and as
``timestamp`` columns where Spark's ``window``/``session_window``/watermarks need
them.  Window starts are aligned to the epoch: ``start = t - pmod(t - offset, size)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def to_ts(ms: str | Column) -> Column:
    """Timestamp of an epoch-millisecond column."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def tumbling_start(ms: str | Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms``."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return ms - F.pmod(ms - F.lit(offset_ms), F.lit(size_ms))


def sliding_starts(ms: str | Column, size_ms: int, slide_ms: int, offset_ms: int = 0) -> Column:
    """Array of the starts of all windows ``[s, s + size)`` holding ``ms``, s = k*slide + offset."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    last = ms - F.pmod(ms - F.lit(offset_ms), F.lit(slide_ms))
    n = -(-size_ms // slide_ms)
    first = last - F.lit((n - 1) * slide_ms)
    return F.filter(F.sequence(first, last, F.lit(slide_ms).cast("bigint")), lambda s: s + F.lit(size_ms) > ms)


def render_ms(ms: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text of epoch milliseconds (session zone, UTC here)."""
    return F.date_format(to_ts(ms), "yyyy-MM-dd HH:mm:ss.SSS")
