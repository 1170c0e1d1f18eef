"""Window aggregates that carry whole rows: keep-first, keep-last, ordered concat, max-by-row.

All are partial/final aggregates (``min_by``, ``max_by``, ``sum``), so the map
side combines them before the shuffle and no group is buffered, except
:func:`ordered_concat`, whose result is itself the whole group's text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_keep_first(
    df: DataFrame, keys: Sequence[str | Column], value: str, order: str, carry: dict[str, str], total: str = "total",
) -> DataFrame:
    """Per group: ``sum(value)`` and the ``carry`` columns of the row with the smallest ``order``.

    ``carry`` maps output names to input columns.
    """
    first = F.min_by(F.struct(*[F.col(c).alias(o) for o, c in carry.items()]), F.col(order))
    return df.groupBy(*keys).agg(F.sum(value).alias(total), first.alias("_first")).select(
        *[k for k in df.select(*keys).columns], total, *[F.col(f"_first.{o}").alias(o) for o in carry]
    )


def sum_keep_last(
    df: DataFrame, keys: Sequence[str | Column], value: str, order: str, carry: dict[str, str], total: str = "total",
) -> DataFrame:
    """Per group: ``sum(value)`` and the ``carry`` columns of the row with the largest ``order``."""
    last = F.max_by(F.struct(*[F.col(c).alias(o) for o, c in carry.items()]), F.col(order))
    return df.groupBy(*keys).agg(F.sum(value).alias(total), last.alias("_last")).select(
        *[k for k in df.select(*keys).columns], total, *[F.col(f"_last.{o}").alias(o) for o in carry]
    )


def max_by_row(df: DataFrame, keys: Sequence[str], value: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Per group: the ``cols`` of the row with the largest ``value``; the smallest ``order`` wins ties."""
    rank = F.struct(F.col(value), (-F.col(order)).alias("_neg_order"))
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), rank)
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def ordered_concat(text: str, order: str, sep: str = "") -> Column:
    """Aggregate expression: ``text`` of a group's rows joined in ``order``."""
    rows = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(text).alias("t"))))
    return F.array_join(F.transform(rows, lambda r: r["t"]), sep)


def window_label(start: Column, end: Column, count: Column) -> Column:
    """``Window: [start, end)count: n`` text of a counted window."""
    return F.concat(
        F.lit("Window: ["), start.cast("string"), F.lit(", "), end.cast("string"), F.lit(")count: "), count.cast("string")
    )
