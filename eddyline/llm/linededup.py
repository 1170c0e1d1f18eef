"""Removal of boilerplate lines by their frequency within a site.

For each host, a line's ratio is the number of the host's pages that contain it over
the number of all its pages.  Lines above a ratio are boilerplate and leave every page
of that host.  Exact copies of a page count as one page, so a text that was merely
copied often is not taken for boilerplate.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.frames import fresh, table

MAX_RATIO = 0.05
MIN_PAGES = 2


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    """Lines that differ only in spaces around them count as the same line."""
    return F.xxhash64(F.trim(line))


def boilerplate(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host``, ``line`` (hash), ``pages`` and ``ratio`` of each line above ``max_ratio``.

    A line must also stand on at least ``min_pages`` different pages: on a small host a
    single page is a large ratio, but only a line that recurs is boilerplate.  Blank
    lines never are.  Rows without a host form a site of their own.
    """
    page = docs.select(F.col(f"`{host}`").alias("host"), F.col(f"`{text}`").alias("text")).where("text is not null").select("host", "text", F.xxhash64("text").alias("page"))
    total = page.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("all_pages"))
    filled = F.filter(_lines(F.col("text")), lambda x: F.trim(x) != "")
    keys = F.array_distinct(F.transform(filled, _key))
    seen = page.select("host", "page", F.explode(keys).alias("line")).distinct().groupBy("host", "line").agg(F.count("*").alias("pages"))
    ratio = F.col("pages") / F.col("all_pages")
    # Hosts are few beside lines, but not bounded: Spark picks the join by their size.
    met = seen.where(F.col("pages") >= min_pages).alias("s").join(total.alias("t"), F.col("s.host").eqNullSafe(F.col("t.host")))
    return met.where(ratio > max_ratio).select("s.host", "line", "pages", ratio.alias("ratio"))


def drop_boilerplate(docs: DataFrame, id: str = "doc_id", host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text``, and a last column with their number.

    A null text stays null with 0 lines dropped; a page of boilerplate alone becomes
    empty.  Repeated rows are treated alike, each kept.
    """
    bad = boilerplate(docs, host, text, max_ratio, min_pages).select("host", "line")
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{host}`").alias("host"), F.transform(_lines(F.col(f"`{text}`")), _key).alias("lines"))
    rows = rows.select("id", "host", F.explode(F.array_distinct("lines")).alias("line"))
    hit = rows.alias("r").join(bad.alias("b"), (F.col("r.line") == F.col("b.line")) & F.col("r.host").eqNullSafe(F.col("b.host")))
    per_page = hit.select("r.id", "r.host", "r.line").groupBy("id", "host").agg(F.collect_set("line").alias("lines"))
    key, site, lines, dropped = fresh(docs, "page_id", "page_host", "page_lines", "n_dropped")
    per_page = per_page.toDF(key, site, lines)
    met = docs.join(per_page, docs[id].eqNullSafe(per_page[key]) & docs[host].eqNullSafe(per_page[site]), "left")
    old, new = _lines(docs[text]), F.filter(_lines(docs[text]), lambda x: ~F.array_contains(F.col(lines), _key(x)))
    changed = F.col(lines).isNotNull()
    columns = [F.when(changed, F.array_join(new, "\n")).otherwise(docs[text]).alias(c) if c == text else docs[c] for c in docs.columns]
    return met.select(*columns, F.when(changed, F.size(old) - F.size(new)).otherwise(0).alias(dropped))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` with its remaining text and the number of lines dropped."""
    return drop_boilerplate(table(spark, folder, "documents").select("doc_id", "source", "text"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; every row stays."""
    out = drop_boilerplate(docs)
    return out.drop(out.columns[-1])
