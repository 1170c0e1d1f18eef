"""Outputs: Parquet tables, rendered text lines, quarantine folders and bus records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_text(df: DataFrame, line: str | Column, path: str, mode: str = "overwrite") -> str:
    """Write one text line per row (the ``line`` column or expression) into the folder ``path``."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).text(path)
    return path


def write_quarantine(rejected: DataFrame, path: str, mode: str = "append") -> str:
    """Keep rejected input rows, with their ``reject_reason``, for inspection and replay."""
    return write_table(rejected, path, mode=mode)


def tuple_text(*cols: str | Column) -> Column:
    """``(a,b,c)`` rendering of columns; nulls render as ``null``."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def word_count_text(word: str | Column, count: str | Column) -> Column:
    """``word : count`` rendering."""
    w = F.col(word) if isinstance(word, str) else word
    c = F.col(count) if isinstance(count, str) else count
    return F.concat(F.coalesce(w, F.lit("null")), F.lit(" : "), c.cast("string"))
