"""Quality rules: simple text counts, then a log-likelihood ratio of hashed word n-grams.

Two multinomials over hashed words and word pairs are fitted, one on a trusted
target set and one on the whole raw corpus.  A text's score is the mean of
``log p_target - log p_raw`` over its n-grams, so texts of all lengths compare.
Every text is kept or rejected by fixed limits; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.frames import arrow_map, fresh, table, text_function
from eddyline.llm.words import SPACES, blocks, split_words, windows

BUCKET_BITS = 14
TRUSTED_ROWS = 20_000
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, llr double"

_IS_SYMBOL = bytes(c in SYMBOLS for c in range(256))
_IS_WORD_CHAR = bytes(c not in SPACES and c & 0xC0 != 0x80 for c in range(256))


class Model(NamedTuple):
    """Log-likelihood ratio of each n-gram bucket, and the score below which a text is rejected."""

    ratio: np.ndarray
    cut: float


def _grams(words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and word pair."""
    owner, shift = words.owner(), np.uint64(64 - BUCKET_BITS)
    at, pairs = windows(words, 2)
    return np.concatenate([owner, owner[at]]), (np.concatenate([words.hashes, pairs]) >> shift).astype(np.int64)


def gram_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each n-gram bucket occurs in all texts: counted in the tasks, then summed by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for block in blocks(t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()):
                total += np.bincount(_grams(split_words(block))[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    rows = arrow_map(docs.select(text), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(1 << BUCKET_BITS)
    for r in rows.toLocalIterator():
        out[r.bucket] = r.n
    return out


def fit(docs: DataFrame, trusted: DataFrame, text: str = "text") -> Model:
    """Fit both multinomials and place the cut below the scores of the trusted texts.

    ``trusted`` holds a bounded set of texts known to be good.  The cut lies under
    their 0.1 % quantile by half the distance from there to their median, which
    leaves room for good texts that the set does not resemble.  Without trusted
    texts every score is 0 and nothing is rejected for it.
    """
    target = gram_counts(trusted, text)
    if not target.sum():
        return Model(np.zeros(len(target)), -np.inf)
    raw = gram_counts(docs, text)
    ratio = np.log((target + 1) / (target.sum() + len(target))) - np.log((raw + 1) / (raw.sum() + len(raw)))
    got = trusted.select(measures(trusted, Model(ratio, 0.0), text).alias("m")).where(F.col("m.n_words") >= MIN_WORDS)
    low, middle = got.agg(F.percentile("m.llr", F.array(F.lit(0.001), F.lit(0.5)))).first()[0] or (-np.inf, 0.0)
    return Model(ratio, low - (middle - low) / 2)


def measures(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """A struct of the counts and the score (``llr``) of each text.

    An empty or null text has zero for all; a text's score is 0 if it has no word.
    """
    ratio = model.ratio

    def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
        n = len(texts)
        words = split_words(texts)
        owner, gram = _grams(words)
        at, triples = windows(words, 3)
        of = words.owner()[at]
        order = np.lexsort((triples, of))
        same = (triples[order][1:] == triples[order][:-1]) & (of[order][1:] == of[order][:-1])
        again = np.zeros(len(order) + 1, bool)
        again[1:-1] = same
        hit = at[order[again[1:] | again[:-1]]] if len(order) else at
        covered = np.zeros(len(words.hashes), bool)
        for k in range(3):
            covered[hit + k] = True
        lines = [[x for x in t.split(b"\n") if x.strip(SPACES)] for t in texts]
        return {
            "n_words": np.diff(words.first),
            "word_chars": [int(np.count_nonzero(np.frombuffer(t.translate(_IS_WORD_CHAR), bool))) for t in texts],
            "n_symbols": [int(np.count_nonzero(np.frombuffer(t.translate(_IS_SYMBOL), bool))) for t in texts],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": np.bincount(words.owner()[covered], minlength=n),
            "llr": np.bincount(owner, ratio[gram], minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1),
        }

    return text_function(docs.sparkSession, measure, FIELDS)(F.col(text))


def judge(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with one more column, a struct of the measures, ``base_failed`` and ``kept``.

    The column is called ``quality``, or that with underscores before it where
    ``docs`` has such a column; it is the last one.
    """
    (name,) = fresh(docs, "quality")
    m = F.col(name)
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > 50 * m.n_words)
    return docs.withColumn(name, measures(docs, model, text)).withColumn(
        name, m.withField("base_failed", failed).withField("kept", ~failed & (m.llr >= F.lit(float(model.cut))))
    )


def trusted_texts(docs: DataFrame, labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Texts labelled good and not toxic, at most ``rows`` of them, chosen by a hash of their id."""
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
    some = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id", "left_semi")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The counts, score and verdict of every document in ``documents``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, trusted_texts(docs, table(spark, folder, "labels")))
    return judge(docs, model).select("doc_id", "quality.*")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are."""
    trusted = trusted_texts(docs, table(spark, folder, "labels"))
    judged = judge(docs, fit(docs, trusted))
    return judged.where(F.col(judged.columns[-1]).kept).select(*(F.col(f"`{c}`") for c in docs.columns))
