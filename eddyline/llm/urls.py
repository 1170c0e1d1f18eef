"""URL filters: block pages by host and path rules and by lists of single URLs.

A list of URLs may be far too large to send to every task.  A blocked Bloom filter of it
is not: each listed URL sets eight bits in one block of 256, and the blocks are a table
whose number of rows is bounded.  It is broadcast and lets most pages pass at once.  The
few possible hits meet the list itself in a hash join, which removes false ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.frames import saved

# 16 bits for each listed URL, in blocks of 256 bits.  The largest filter has 2**20 blocks
# (32 MB of bits, for 16 million URLs); of longer lists it lets more false hits through.
URLS_PER_BLOCK = 16
MOST_BLOCKS = 1 << 20
WORDS = ("w0", "w1", "w2", "w3")
SALTS = 16
TRACKING = "^(utm_.*|gclid|fbclid)(=|$)"


class Rule(NamedTuple):
    """``verdict`` for all paths that start with ``path`` on ``host`` and its subdomains."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _after_scheme(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, f"(?s)^.*?://{pattern}", 1), F.lit(""))


def host(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty for null and for text without it."""
    return _lower(_after_scheme(url, r"([^/?#]*)"))


def path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return _after_scheme(url, r"[^/?#]*([^?#]*)")


def canonical(url: Column) -> Column:
    """One spelling for URLs that lead to the same page; null for text without ``://``.

    Scheme, ``www.``, a usual port, slashes at the end, fragment and tracking arguments
    go, and the remaining arguments are sorted.
    """
    site = F.regexp_replace(host(url), r"^www\.|\.?(:80|:443)?$", "")
    arguments = F.filter(F.split(_after_scheme(url, r"[^?#]*\?([^#]*)"), "&"), lambda a: (a != "") & ~a.rlike(TRACKING))
    query = F.array_join(F.array_sort(arguments), "&")
    whole = F.concat(site, F.regexp_replace(path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(url.contains("://"), whole)


def _place(key: Column, blocks: int) -> list[Column]:
    """The block of a key and the two bits that it sets in each of the block's four words."""
    bits = F.xxhash64(key, F.lit("bits"))
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(bits, 6 * k).bitwiseAND(63).cast("int"))
    masks = [bit(2 * k).bitwiseOR(bit(2 * k + 1)).alias(f"m{k}") for k in range(len(WORDS))]
    return [F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), *masks]


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter of the strings in the only column of ``keys``: a row for each block that isn't empty."""
    placed = keys.select(*_place(F.col(keys.columns[0]), blocks))
    return placed.groupBy("block").agg(*(F.bit_or(f"m{k}").alias(w) for k, w in enumerate(WORDS)))


def possible(rows: DataFrame, key: str, bloom: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with ``listed``: false only if their ``key`` is surely not among the filter's."""
    placed = rows.select("*", *_place(F.col(key), blocks))
    met = placed.join(F.broadcast(bloom), "block", "left")
    hit = F.lit(True)
    for k, w in enumerate(WORDS):
        hit = hit & (F.col(w).bitwiseAND(F.col(f"m{k}")) == F.col(f"m{k}"))
    return met.select(*rows.columns, F.coalesce(hit & F.col(key).isNotNull(), F.lit(False)).alias("listed"))


def first_rule(site: Column, place: Column, rules: list[Rule]) -> list[Column]:
    """Name and verdict of the longest rule that fits; both null without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = F.concat(F.lit("."), site).endswith(f".{r.host}") & place.startswith(r.path)
        name, verdict = F.when(fits, r.name).otherwise(name), F.when(fits, r.verdict).otherwise(verdict)
    return [name.alias("rule"), verdict.alias("verdict")]


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], id: str = "page_id", url: str = "url", most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every row of ``pages``.

    The longest rule that fits decides; without one, a page is blocked if the first
    column of ``listed`` holds its URL in any spelling with the same canonical form.
    Null URLs and those without ``://`` have an empty host and path and are allowed, null
    ones in the list are ignored.  Repeated rows and ids stay; other columns are left out.
    """
    found = saved(listed.select(canonical(F.col(f"`{listed.columns[0]}`")).alias("key")).where("key is not null"), "listed-urls")
    blocks = max(1, min(most_blocks, found.count() // URLS_PER_BLOCK + 1))
    address = F.col(f"`{url}`")
    rows = pages.select(F.col(f"`{id}`").alias("id"), host(address).alias("host"), path(address).alias("path"), canonical(address).alias("key"))
    ruled = rows.select("*", *first_rule(F.col("host"), F.col("path"), rules))
    open_ = F.when(F.col("rule").isNull(), F.col("key"))  # a rule decides without the list
    marked = saved(possible(ruled.withColumn("key", open_), "key", bloom_blocks(found, blocks), blocks), "marked-urls")
    hits = marked.where("listed").drop("listed")
    # Many pages may share one URL: the list is asked once for each, and its answers are dealt out.
    sure = hits.select("key").distinct().join(found.hint("shuffle_hash"), "key", "left_semi")
    dealt = sure.withColumn("salt", F.explode(F.array(*map(F.lit, range(SALTS))))).withColumn("sure", F.lit(True))
    decided = hits.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).join(dealt, ["key", "salt"], "left")
    out = ["id", "host", "path", "rule"]
    passed = marked.where("not listed").select(*out, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    return passed.union(decided.select(*out, F.when(F.col("sure"), "block").otherwise("allow"))).withColumnRenamed("id", id)
