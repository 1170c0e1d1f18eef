"""Near-duplicate groups by SimHash fingerprints within a few differing bits.

Fingerprints of 64 bits are cut into three segments.  If two fingerprints differ in
at most four bits, some segment differs in at most one.  Each fingerprint is indexed
by every segment as it is and by every variant of a segment with one bit left out;
an equality join on these keys finds all pairs, and their full distance is verified.

To keep keys selective over very many fingerprints, each key also holds a block of
the other bits.  Where the segment agrees, four or fewer of the other bits differ,
so one of five blocks of them agrees; where one segment bit differs, three or fewer
do, so one of four blocks agrees.  No pair within the distance is missed.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.components import components
from eddyline.llm.frames import fresh, saved, table, text_function

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64


def signed(n: int) -> int:
    """The same 64 bits as a signed long."""
    return n - (1 << BITS) if n >> (BITS - 1) else n


def index_masks(max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """The (kept bits, left-out bit) masks of all keys; the left-out bit is 0 for whole segments."""
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        inside = list(range(lo, hi))
        others = [b for b in range(BITS) if b not in inside]
        for gap in [None, *inside]:
            parts = max_bits + 1 if gap is None else max_bits
            kept = sum(1 << b for b in inside if b != gap)
            for p in range(parts):
                block = others[len(others) * p // parts:len(others) * (p + 1) // parts]
                out.append((kept | sum(1 << b for b in block), 0 if gap is None else 1 << gap))
    return out


def fingerprint(words: list[bytes], shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the XXH64 hashes (seed 42) of all shingles; 0 without words."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    first = [0, *ends[:len(last) - 1].tolist()]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(text[i:j], 42) for i, j in zip(first, last)]), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS):
    """Column of the fingerprint (long) of each whole text, lower-cased in A-Z."""
    make = text_function(
        docs.sparkSession,
        lambda texts: {"bits": [signed(fingerprint(t.lower().split(), shingle_words)) for t in texts]},
        "bits long",
    )
    return make(F.col(text)).getField("bits")


def linked(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (``a``, ``b``) of the distinct fingerprints ``bits`` that differ in 1 to ``max_bits`` bits."""
    masks = F.array(*(F.struct(F.lit(signed(kept)).alias("kept"), F.lit(signed(gap)).alias("gap")) for kept, gap in index_masks(max_bits)))
    rows = prints.select("bits", F.posexplode(masks).alias("key", "mask"))
    key = F.xxhash64("key", F.col("bits").bitwiseAND(F.col("mask.kept"))).alias("hash")
    gap = F.col("bits").bitwiseAND(F.col("mask.gap"))
    # Of a variant with a bit left out, one side has that bit and the other has not.
    left = rows.where(gap == 0).select(key, F.col("bits").alias("a"))
    right = rows.where((gap != 0) | (F.col("mask.gap") == 0)).select(key, F.col("bits").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark estimates a side by the table it comes from, not by the rows made here, and would broadcast it.
    return left.hint("merge").join(right, (left["hash"] == right["hash"]) & near.between(1, max_bits)).select("a", "b")


def near_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id``, ``bits`` and ``component`` (the smallest id reachable over links) of every row.

    Equal fingerprints count as linked and enter the join once.  Texts without a
    word, null ones included, share fingerprint zero.
    """
    prints = saved(docs.select(F.col(id).alias("id"), fingerprints(docs, text, shingle_words).alias("bits")), "fingerprints")
    first = prints.groupBy("bits").agg(F.min("id").alias("first"))
    pairs = linked(first.select("bits"), max_bits).distinct()
    names = [first.select(F.col("bits").alias(c), F.col("first").alias(f"{c}_id")) for c in "ab"]
    edges = pairs.join(names[0], "a").join(names[1], "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    found = components(edges)
    group = first.join(found, first["first"] == found["node"], "left").select("bits", F.coalesce("component", "first").alias("component"))
    return prints.join(group, "bits").select(F.col("id").alias(id), "bits", "component")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in ``documents``."""
    groups = near_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def keep_first_of_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that of the smallest id.

    Rows are told apart by a number of their own, written once with them, so that rows
    without an id or with the same id count as any others.  Null ids come last.
    """
    number, kept = fresh(docs, "row_number", "kept_row")
    rows = saved(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    order = F.struct(F.col("doc_id").isNull().alias("without"), F.col("doc_id").alias("id"), F.col(number).alias("row"))
    groups = near_groups(rows.select(order.alias("place"), "text"), id="place")
    first = groups.select(F.col("component.row").alias(kept)).distinct()
    return rows.join(first, rows[number] == first[kept], "left_semi").drop(number)
