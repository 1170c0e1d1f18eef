"""Benchmark decontamination by spaced-seed hashing.

A seed is a fixed mask over a run of tokens: its ones are hashed and its zeros are
ignored, so a copied passage still meets its source after single words were
replaced.  All seeds of the test items and of the corpus meet in an equality join;
around each hit the tokens are then compared on the same alignment, and a pair
counts if enough of them agree.

An item barely longer than the masks would escape them if its first or last words were
replaced.  Its tokens are dealt to one class more than may be replaced, so that one
class stays whole, and each class is a seed.  An item too short for a mask has one seed,
the hash of all its tokens, and only a copy of the whole item counts.

Tokens are lower-cased words without punctuation.  In scripts that put no spaces
between words, each character is a token, and two of them weigh as much as a word.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.frames import arrow_map, fresh, saved, table
from eddyline.llm.words import Words, blocks, mix, powers, split_words

MASKS = ("1110100111", "1101011011", "1011101101")
OVERLAP = 16
AGREE = 0.8
FILTER_BITS = 24

_PUNCTUATION = string.punctuation.encode()
# Chinese and Japanese marks end a word; ASCII ones are taken out.
_MARKS = re.compile("[\u3000-\u3003\u3008-\u3011\u3014-\u301f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
# Thai, Lao, Tibetan, Burmese, Khmer, Tai scripts, kana and Chinese characters.
_UNSPACED = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\ua9e0-\ua9ff\uaa60-\uaadf"
    "\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+"
)
_HITS = "doc_id long, at long, tokens array<int>, seed array<long>, place array<int>"


def _spaced(text: str) -> str:
    """``text`` with spaces around each character of a script that has none between words."""
    if text.isascii():
        return text
    return _UNSPACED.sub(lambda run: f" {' '.join(run[0])} ", _MARKS.sub(" ", text))


def tokens(texts: Iterator[str | None]) -> Words:
    """Hashed tokens of each text."""
    return split_words([_spaced((t or "").lower()).encode().translate(None, _PUNCTUATION) for t in texts])


def tokens_a_word(text: str | None, n_tokens: int) -> int:
    """2 if most of the text's tokens are single characters of a script without spaces, else 1."""
    return 1 + (2 * sum(map(len, _UNSPACED.findall(text or ""))) > n_tokens)


def seeds(words: Words, masks: tuple[str, ...] = MASKS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the first word and the hash of every masked run within one text."""
    out, owner = [], words.owner()
    for k, mask in enumerate(masks):
        n = len(words.hashes) - len(mask) + 1
        if n <= 0:
            out.append((np.zeros(0, np.int64), np.zeros(0, np.int64)))
            continue
        at = np.flatnonzero(owner[:n] == owner[len(mask) - 1:])
        sums = np.full(n, k + 1, np.uint64)
        for i, c in enumerate(mask):
            if c == "1":
                sums += words.hashes[i:i + n] * powers(0xC2B2AE3D27D4EB4F, len(mask) + 1)[i + 1]
        out.append((at, mix(sums[at]).astype(np.int64)))
    return out


def short_seeds(words: Words, lengths: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of ``lengths``, the first word and the hash of every run of so many words within one text."""
    out, owner = [], words.owner()
    sums = np.zeros(len(words.hashes), np.uint64)
    for k in range(1, max(lengths, default=0) + 1):
        n = max(0, len(words.hashes) - k + 1)
        sums = sums[:n] + words.hashes[k - 1:] * powers(0xC2B2AE3D27D4EB4F, len(MASKS[0]) + 1)[k]
        if k in lengths:
            at = np.flatnonzero(owner[:n] == owner[k - 1:])
            out.append((at, mix(sums[at] + np.uint64(len(MASKS) + k)).astype(np.int64)))
    return out


def class_seeds(words: Words, lengths: list[int], agree: float = AGREE) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of ``lengths``, the first word and hashes of every run of so many words within one text.

    Each hash covers every k-th word, where k is one more than the words that may differ.
    """
    out, owner = [], words.owner()
    for size in lengths:
        n, classes = max(0, len(words.hashes) - size + 1), size - math.ceil(agree * size) + 1
        at = np.flatnonzero(owner[:n] == owner[size - 1:])
        for k in range(classes):
            sums = np.full(n, (size << 8) + k, np.uint64)
            for i in range(k, size, classes):
                sums += words.hashes[i:i + n] * powers(0xC2B2AE3D27D4EB4F, OVERLAP + 1)[i + 1]
            out.append((at, mix(sums[at]).astype(np.int64)))
    return out


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeds of each test item; its first row also carries its tokens.

    ``short`` is the number of tokens of an item that has one seed for all of them, else 0.
    """
    for batch in batches:
        ids, texts = (c.to_pylist() for c in batch.columns)
        for i, t in zip(ids, texts):
            w = tokens([t])
            size = len(w.hashes)
            short = size if size < len(MASKS[0]) else 0
            weight = tokens_a_word(t, size)
            kept = [w.hashes.astype(np.int32)]
            for at, h in short_seeds(w, [short]) if short else [*seeds(w), *class_seeds(w, [size] if size < OVERLAP else [])]:
                n = len(at)
                if n:
                    kept = kept[:1] + [[]] * (n - len(kept[:1]))
                    columns = [pa.array([i] * n, pa.int64()), pa.array(at, pa.int32()), pa.array(h), pa.array(kept, pa.list_(pa.int32())), pa.array([short] * n, pa.int32()), pa.array([weight] * n, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["item_id", "item_at", "seed", "item_tokens", "short", "weight"])
                    kept = []


def _filter(test: DataFrame) -> np.ndarray:
    """A table of fixed size that is true at the leading bits of every test seed."""
    word = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    rows = test.select(F.shiftright(word, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for r in rows.groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        bits[r.word] = r.bits & (1 << 64) - 1
    return bits


def _regions(known: np.ndarray, reach: int, lengths: list[int]):
    """Runs of words around possible hits, with the seeds that lie in them.

    ``lengths`` are those of the items that are too short for the masks, or barely longer.
    """
    short, barely = [n for n in lengths if n < len(MASKS[0])], [n for n in lengths if n >= len(MASKS[0])]
    shift = np.uint64(64 - FILTER_BITS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.unpackbits(known.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            ids, start = batch.column(0).to_pylist(), 0
            for block in blocks(((t or "").encode() for t in batch.column(1).to_pylist())):
                words = tokens(t.decode() for t in block)
                found = [(at[hit], h[hit]) for at, h in [*seeds(words), *short_seeds(words, short), *class_seeds(words, barely)] for hit in [seen[h.view(np.uint64) >> shift]]]
                at, h = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                at, h = at[order], h[order]
                owner = words.owner()[at]
                cut = np.flatnonzero((np.diff(at) > reach) | (np.diff(owner) > 0)) + 1
                rows = []
                for a, s, o in zip(np.split(at, cut), np.split(h, cut), np.split(owner, cut)):
                    if len(a):
                        lo = max(a[0] - reach, words.first[o[0]])
                        hi = min(a[-1] + len(MASKS[0]) + reach, words.first[o[0] + 1])
                        rows.append((ids[start + o[0]], int(lo - words.first[o[0]]), words.hashes[lo:hi].astype(np.int32), s, (a - lo).astype(np.int32)))
                start += len(block)
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "at", "tokens", "seed", "place"])

    return find


def _verify(overlap: int, agree: float):
    """The best aligned window of each candidate: where it starts and how many tokens agree."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                doc, item, shift = np.array(r["tokens"]), np.array(r["item_tokens"]), r["shift"]
                lo, hi = max(0, shift), min(len(doc), len(item) + shift)
                same = doc[lo:hi] == item[lo - shift:hi - shift]
                n = min(overlap * r["weight"], len(item))
                least = n if len(item) < len(MASKS[0]) * r["weight"] else agree * n
                if len(same) >= n:
                    sums = np.cumsum(np.concatenate([[0], same]))
                    got = sums[n:] - sums[:-n]
                    best = int(np.argmax(got))
                    if got[best] >= least:
                        rows.append((r["doc_id"], r["item_id"], r["at"] + lo + best, int(same.sum()), int(got[best]) / n))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "item_id", "word_at", "n_same", "agreement"])

    return check


def overlaps(docs: DataFrame, benchmark: DataFrame, overlap: int = OVERLAP, agree: float = AGREE) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    A pair counts if some window of ``overlap`` words (the whole item, if shorter)
    agrees in at least ``agree`` of them.  Of items under ten words, all words must
    agree: an item of one or two everyday words thus matches every text that has them.
    Null and empty texts match nothing.  Returns one row for each pair with ``word_at`` (where the first such
    window starts), ``n_same`` and ``agreement`` (the largest); repeated rows of either table
    give no further rows.
    """
    test = saved(arrow_map(benchmark.select("item_id", "text").distinct(), _items, "item_id long, item_at int, seed long, item_tokens array<int>, short int, weight int"), "test-seeds")
    sizes = test.select(F.size("item_tokens").alias("n")).where(F.col("n").between(1, OVERLAP - 1)).distinct()
    lengths = [r.n for r in sizes.collect()]
    regions = saved(arrow_map(docs.select("doc_id", "text"), _regions(_filter(test), 2 * overlap, lengths), _HITS), "seed-hits")
    region = F.xxhash64("doc_id", "at", "tokens").alias("region")
    hits = regions.select(region, F.explode(F.arrays_zip("seed", "place")).alias("hit")).select("region", "hit.*")
    shift = F.col("place") - F.col("item_at")
    met = hits.join(test.select("seed", "item_id", "item_at", "short"), "seed")
    # A short item's seed holds all of it, so its first place in a region is enough.
    met = met.groupBy("region", "item_id", F.when(F.col("short") == 0, shift).alias("line")).agg(F.min(shift).alias("shift")).drop("line")
    items = test.where(F.size("item_tokens") > 0).select("item_id", "item_tokens", "weight")
    pairs = met.join(regions.select(region, "doc_id", "at", "tokens").distinct(), "region").join(items, "item_id")
    good = arrow_map(
        pairs.select("doc_id", "item_id", "at", "tokens", "item_tokens", "shift", "weight"), _verify(overlap, agree),
        "doc_id long, item_id long, word_at long, n_same long, agreement double",
    )
    return good.groupBy("doc_id", "item_id").agg(F.min("word_at").alias("word_at"), F.max("n_same").alias("n_same"), F.max("agreement").alias("agreement"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that share a passage."""
    return overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that share no passage with ``benchmark``.

    Rows are told apart by a number of their own, written once with them, so that rows
    without an id or with the same id count as any others.
    """
    number, found = fresh(docs, "row_number", "found_row")
    rows = saved(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    hits = overlaps(rows.select(F.col(number).alias("doc_id"), "text"), table(spark, folder, "benchmark")).select(F.col("doc_id").alias(found)).distinct()
    return rows.join(hits, rows[number] == hits[found], "left_anti").drop(number)
