"""Wide-column cells: writes of ``(row_key, family, qualifier, value, seq)`` and the
visible table, where the latest write (largest ``seq``) of each cell wins.

Merging is a ``max_by`` aggregate over the union of the current cells and new
writes, so re-applying the same writes changes nothing (idempotent) and writes
may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]


def cells_from_columns(df: DataFrame, row_key: str, family: str, qualifiers: list[str], seq: str) -> DataFrame:
    """One cell write per listed column of each row (``map`` of qualifier to value, exploded)."""
    cells = F.create_map(*[x for q in qualifiers for x in (F.lit(q), F.col(q))])
    return df.select(
        F.col(row_key).alias("row_key"), F.lit(family).alias("family"), F.col(seq).alias("seq"),
        F.explode(cells).alias("qualifier", "value"),
    ).select(*CELL_KEY, "value", "seq")


def merge_cells(writes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The visible cells after applying ``writes`` on top of ``current``."""
    allw = writes if current is None else current.select(*CELL_KEY, "value", "seq").unionByName(writes)
    return allw.groupBy(*CELL_KEY).agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))


def current_values(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One row per row key with one column per qualifier (null when never written)."""
    f = cells.where(F.col("family") == family)
    return f.groupBy("row_key").agg(*[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers])
