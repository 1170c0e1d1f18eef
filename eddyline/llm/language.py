"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in the tasks and sums them by bucket.  The
resulting matrix of log probabilities has one row for each language and a fixed
number of columns, a few megabytes for hundreds of languages, and is sent to every
task, where numpy scores whole blocks of texts by gathering only the buckets that
occur in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.frames import arrow_map, table, text_function
from eddyline.llm.words import blocks

BUCKET_BITS = 14
ORDERS = (2, 3)
UNKNOWN = "und"
HELD_LANGUAGES = 64

_LETTERS = np.array([chr(c).isalpha() for c in range(128)])


class Model(NamedTuple):
    """Language names, log prior of each and log probability of each bucket in each."""

    names: list[str]
    prior: np.ndarray
    grams: np.ndarray


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every character n-gram; ASCII non-letters count as one character."""
    strings = [t.decode().lower() for t in texts]
    chars = np.frombuffer("\0".join(strings).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(s) + 1 for s in strings])[:len(chars)]
    plain = np.where((chars < 128) & ~_LETTERS[np.minimum(chars, 127)], 32, chars).astype(np.uint64)
    owners, buckets = [], []
    for n in ORDERS:
        if len(chars) < n:
            continue
        h = plain[:len(chars) - n + 1] + np.uint64(n)
        for k in range(1, n):
            h = h * np.uint64(0x9E3779B97F4A7C15) + plain[k:len(chars) - n + 1 + k]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        whole = owner[:len(h)] == owner[n - 1:]
        owners.append(owner[:len(h)][whole])
        buckets.append((h >> np.uint64(64 - BUCKET_BITS))[whole].astype(np.int64))
    return (np.concatenate(owners), np.concatenate(buckets)) if owners else (np.zeros(0, np.int64),) * 2


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (bucket -1) and n-grams of each language in this task."""
    held: dict[str, np.ndarray] = {}

    def give() -> Iterator[pa.RecordBatch]:
        for name, n in held.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used - 1), pa.array(n[used])], ["lang", "bucket", "n"])
        held.clear()

    for batch in batches:
        langs, start = batch.column(0).to_pylist(), 0
        for block in blocks(t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()):
            owner, gram = _grams(block)
            edges = np.searchsorted(owner, np.arange(len(block) + 1))
            names = np.array(langs[start:start + len(block)], object)
            of = np.unique(names, return_inverse=True)
            order = of[1][owner]
            for k, name in enumerate(of[0]):
                if name not in held:
                    if len(held) >= HELD_LANGUAGES:
                        yield from give()
                    held[name] = np.zeros(1 + (1 << BUCKET_BITS), np.int64)
                held[name][1:] += np.bincount(gram[order == k], minlength=1 << BUCKET_BITS)
                held[name][0] += np.count_nonzero((of[1] == k) & (np.diff(edges) > 0))
            start += len(block)
    yield from give()


def fit(examples: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Learn from all rows with a text and a language.

    Texts without an n-gram teach nothing; a language with no other texts is not learned.
    """
    rows = arrow_map(examples.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(lang, text), _count, "lang string, bucket long, n long")
    got = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(got.lang.unique())
    n = np.zeros((len(names), 1 + (1 << BUCKET_BITS)))
    n[np.searchsorted(names, got.lang), got.bucket + 1] = got.n
    grams = n[:, 1:] + 0.5
    return Model(names, np.log(np.maximum(n[:, 0], 1) / max(n[:, 0].sum(), 1)), np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def language(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """Struct of ``lang`` and ``score``, the posterior probability of that language.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if nothing was learned.  Equally likely languages resolve to the first by name.
    """

    def score(texts: list[bytes]) -> dict[str, list | np.ndarray]:
        if not model.names:
            return {"lang": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        owner, gram = _grams(texts)
        total = np.stack([np.bincount(owner, row[gram], minlength=len(texts)) for row in model.grams], axis=1) + model.prior
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return {"lang": [model.names[k] for k in best], "score": share}

    found = text_function(docs.sparkSession, score, "lang string, score double")(F.col(text))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.col(text).rlike(r"\p{L}"), found).otherwise(nothing)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them by a hash of their id."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
