"""A hidden Markov language model over word classes, trained and applied on the cluster.

Each frequent word is a class of its own and all others share classes by hash.  A text
is its words and one end token.  Its probability is that of its classes under the
hidden Markov model times that of each word within its class, which comes from word
counts over all training texts with one unseen word for each shared class.

Training counts expected transitions and emissions in every task (Baum-Welch) over
all training texts, and sums them over the tasks, round after round until the likelihood
hardly grows.  Long texts are read in stretches that overlap, so that all of them advance
together; a state depends little on tokens further away than the overlap.
Scoring runs the scaled forward recursion over each whole text, which gives its exact
likelihood under the model.

Words are runs without white space, lower-cased in A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.frames import arrow_map, saved, table
from eddyline.llm.words import Words, blocks, split_words

STATES = 8
OWN_CLASSES = 2048
SHARED_CLASSES = 2048
SENT_WORDS = 1 << 18
STRETCH = 96
RUN_UP = 16
LEAST_GAIN = 0.01
BLOCK = 1 << 20
END = np.uint64(0x5851F42D4C957F2D)


class Lexicon(NamedTuple):
    """Counts of the most frequent words, totals over all, and the size of each word class."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    tokens: int
    distinct: int
    class_size: np.ndarray


class Chain(NamedTuple):
    """Start (of a text, anywhere within one), transition and emission probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def tokens(texts: list[bytes]) -> Words:
    """The words of each text and its end token."""
    w = split_words([t.lower() for t in texts])
    return Words(np.insert(w.hashes, w.first[1:], END), w.first + np.arange(len(w.first)))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (hash) and ``n`` over all texts, first summed in blocks within the tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def give() -> pa.RecordBatch:
            word, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for block in blocks((t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()), BLOCK):
                held.append(tokens(block).hashes)
                size += len(held[-1])
                if size > 4 * BLOCK:
                    yield give()
                    size = 0
        if held:
            yield give()

    return arrow_map(docs.select(text), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def lexicon(counts: DataFrame) -> Lexicon:
    """Gather totals, class sizes and the most frequent words, ``SENT_WORDS`` at most.

    How many words have each frequency tells the least one to keep, so that tasks send
    only words that stay.
    """
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    held = sizes[sizes.words.cumsum() <= SENT_WORDS]
    top = counts.where(F.col("n") >= int(held.n.min())).toPandas() if len(held) else counts.limit(0).toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True])
    words, n = top.word.to_numpy(np.int64).view(np.uint64), top.n.to_numpy(np.int64)
    own = np.sort(words[:OWN_CLASSES])
    shared = F.shiftrightunsigned("word", 64 - SHARED_CLASSES.bit_length() + 1)
    of = counts.groupBy(shared.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    size = np.ones(OWN_CLASSES + SHARED_CLASSES)
    np.add.at(size, OWN_CLASSES + of["class"].to_numpy(np.int64), (of.n + of.words).to_numpy(float))
    first = slice(0, len(own))
    np.subtract.at(size, OWN_CLASSES + _shared(words[first]), n[first] + 1)
    size[np.searchsorted(own, words[first])] = n[first] + 1
    order = np.argsort(words)
    return Lexicon(words[order], n[order], own, int(of.n.sum()), int(of.words.sum()), size)


def _shared(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SHARED_CLASSES.bit_length() + 1)).astype(np.int64)


def find(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in the sorted array ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


def classes(words: np.ndarray, lex: Lexicon) -> np.ndarray:
    at, own = find(words, lex.own)
    return np.where(own, at, OWN_CLASSES + _shared(words))


def first_chain(lex: Lexicon, states: int = STATES) -> Chain:
    """A start near the class frequencies, different for each state by fixed pseudo-random factors.

    States begin by nearly always staying as they are, which lets them settle on the topics
    or languages of whole passages within few rounds.
    """
    draw = np.random.default_rng(7)
    emit = lex.class_size * (draw.exponential(1, (states, len(lex.class_size))) + 0.05)
    move = draw.uniform(0.5, 1.5, (states, states)) + 100 * np.eye(states)
    return Chain(np.full((2, states), 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def expected(of: np.ndarray, first: np.ndarray, chain: Chain, stretch: int = STRETCH, run_up: int = RUN_UP) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, transitions and emissions over the texts, and their log10 likelihood.

    Stretches advance together.  Each is read with ``run_up`` tokens before and after it,
    which carry the state over its ends and count for the stretches next to it.
    """
    length = np.diff(first)
    parts = -(-length // stretch)
    text = np.repeat(np.arange(len(length)), parts)
    own = stretch * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
    begin = np.maximum(own - run_up, 0)
    size = np.minimum(own + stretch + run_up, length[text]) - begin
    steps = int(size.max(initial=0))
    step = np.arange(steps)[:, None]
    real = step < size
    counted = real & (step >= own - begin) & (step < own - begin + stretch)
    seen = np.where(real, of[np.minimum(first[text] + begin + step, len(of) - 1)], chain.emit.shape[1])
    likely = np.vstack([chain.emit.T, np.ones(len(chain.move))])[seen]  # step, stretch, state; 1 after the end
    ahead = np.empty_like(likely)
    scale = np.empty(likely.shape[:2])
    for t in range(steps):
        now = (chain.start[(begin > 0).astype(int)] if t == 0 else ahead[t - 1] @ chain.move) * likely[t]
        scale[t] = now.sum(1)
        ahead[t] = now / scale[t][:, None]
    back = np.ones((len(text), len(chain.move)))
    move = np.zeros_like(chain.move)
    share = np.empty_like(likely)
    for t in range(steps - 1, -1, -1):
        share[t] = ahead[t] * back
        if t:
            came = likely[t] * back / scale[t][:, None]
            move += (ahead[t - 1] * counted[t][:, None]).T @ came
            back = came @ chain.move.T
    cells = seen[counted][:, None] * len(chain.move) + np.arange(len(chain.move))
    emit = np.bincount(cells.ravel(), share[counted].ravel(), minlength=chain.emit.size).reshape(chain.emit.shape[::-1]).T
    start = share[0][own == 0].sum(0) if steps else np.zeros(len(chain.move))
    return np.stack([start, emit.sum(1)]), move * chain.move, emit, float(np.log10(scale[counted]).sum())


def class_texts(docs: DataFrame, lex: Lexicon, text: str = "text") -> DataFrame:
    """``classes``: the word classes of each text, as 16-bit numbers in a row."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks((t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()), BLOCK):
                words = tokens(block)
                of = classes(words.hashes, lex).astype(np.int16)
                ends = [None, pa.py_buffer((2 * words.first).astype(np.int64)), pa.py_buffer(of)]
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.large_binary(), len(block), ends).cast(pa.binary())], ["classes"])

    return arrow_map(docs.select(text), look, "classes binary")


def train(docs: DataFrame, lex: Lexicon, text: str = "text", least_gain: float = LEAST_GAIN) -> Chain:
    """Baum-Welch over all texts: each round sums the tasks' expected counts.

    Ends when a round's log10 likelihood is less than ``least_gain`` a token above the last one's.
    Words are looked up once; the rounds read a table of their classes.
    """
    texts = saved(class_texts(docs, lex, text), "word-classes")
    chain, before = first_chain(lex), -np.inf
    n = len(chain.move)
    while True:

        def gather(batches: Iterator[pa.RecordBatch], chain: Chain = chain) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for block in blocks(iter(batch.column(0).to_pylist()), BLOCK // 4):
                    of = np.frombuffer(b"".join(block), np.int16).astype(np.int64)
                    first = np.cumsum([0, *map(len, block)]) // 2
                    got = np.concatenate([np.ravel(x) for x in expected(of, first, chain)])
                    total = got if total is None else total + got
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

        rows = arrow_map(texts, gather, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(2 * n + n * n + chain.emit.size + 1)
        total[rows.cell] = rows.n
        start, move, emit, likely = np.split(total, np.cumsum([2 * n, n * n, chain.emit.size]))
        # Every class keeps a small share of each state, so that no text is impossible.
        start, move, emit = start.reshape(2, n) + 0.1, move.reshape(n, n) + 0.1, emit.reshape(n, -1) + 0.01
        chain = Chain(*(x / x.sum(1, keepdims=True) for x in (start, move, emit)))
        if likely[0] - before < least_gain * max(lex.tokens, 1):
            return chain
        before = likely[0]


def likelihood(of: np.ndarray, first: np.ndarray, chain: Chain) -> np.ndarray:
    """Log10 probability of each text's classes, all texts advancing together."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    emit = np.ascontiguousarray(chain.emit.T)
    total, now = np.zeros(len(order)), None
    alive = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
    for t, n in enumerate(alive):
        now = (np.broadcast_to(chain.start[0], (n, len(chain.move))) if t == 0 else now[:n] @ chain.move) * emit[of[begin[:n] + t]]
        scale = now.sum(1)
        now = now / scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def score(docs: DataFrame, counts: DataFrame, lex: Lexicon, chain: Chain, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``n_known``, ``base_score`` (add-one unigrams) and ``score``.

    A null text is empty and has its end token alone.  Rows that repeat both id and
    text are summed together, and each is given.  The most frequent words are looked up in the tasks; the
    others meet their counts in a join, so that every count is exact.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column(0).to_numpy(), batch.column(1)
            seen, first = [], [np.zeros(1, np.int64)]
            at = 0
            for block in blocks((t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()), BLOCK):
                words = tokens(block)
                n = len(block)
                owner = words.owner()
                place, known = find(words.hashes, lex.words)
                of = classes(words.hashes, lex)
                log = np.where(known, np.log10(lex.counts[place] + 1) if len(lex.words) else 0.0, 0.0)
                rare, times = np.unique(np.stack([owner[~known].astype(np.uint64), words.hashes[~known]]), axis=1, return_counts=True) if not known.all() else (np.zeros((2, 0), np.uint64), np.zeros(0, np.int64))
                some = at + rare[0].astype(np.int64)
                yield _rows(keys[some], None, rare[1].view(np.int64), times, None, None, None, None)
                texts = slice(at, at + n)
                add = lambda w: np.bincount(owner, w, minlength=n)
                yield _rows(keys[texts], ids.slice(at, n), keys[texts], np.zeros(n, np.int64), np.diff(words.first), add(known).astype(np.int64), add(log), -add(np.log10(lex.class_size[of])))
                seen.append(of.astype(np.int32))
                first.append(words.first[1:] + first[-1][-1])
                at += n
            if at:
                n = len(keys)
                yield _rows(keys, None, keys, np.zeros(n, np.int64), None, None, None, likelihood(np.concatenate(seen), np.concatenate(first), chain))

    rows = docs.select(F.xxhash64(id, text).alias("key"), F.col(id).alias("id"), F.col(text).alias("text"))
    found = arrow_map(rows, look, "key long, id long, word long, times long, n_tokens long, n_known long, log double, model double")
    met = found.join(counts, "word", "left").groupBy("key").agg(
        F.first("id", ignorenulls=True).alias("id"),
        F.count("n_tokens").alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        (F.coalesce(F.sum("n_known"), F.lit(0)) + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("log") + F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1))).alias("log"),
        F.sum("model").alias("model"),
    )
    met = met.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    each = lambda c: F.col(c) / F.col("copies")
    return met.select(
        F.col("id").alias(id), each("n_tokens").cast("long").alias("n_tokens"), each("n_known").cast("long").alias("n_known"),
        (each("log") - each("n_tokens") * float(np.log10(lex.tokens + lex.distinct + 1))).alias("base_score"),
        (each("log") + each("model")).alias("score"),
    )


def _rows(key, ids, word, times, n_tokens, n_known, log, model) -> pa.RecordBatch:
    """Part of what is known of each text; missing columns are null and add nothing."""
    n = len(key)
    made = [pa.array(key), ids if ids is not None else pa.nulls(n, pa.int64()), pa.array(word), pa.array(times)]
    for x, kind in ((n_tokens, pa.int64()), (n_known, pa.int64()), (log, pa.float64()), (model, pa.float64())):
        made.append(pa.nulls(n, kind) if x is None else pa.array(x, kind))
    return pa.RecordBatch.from_arrays(made, ["key", "id", "word", "times", "n_tokens", "n_known", "log", "model"])


def sequence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model learned from six sevenths of them, chosen by a hash of their id."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    learned = docs.where(~held_out)
    counts = saved(count_words(learned), "word-counts")
    lex = lexicon(counts)
    scored = score(docs, counts, lex, train(learned, lex))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(lex.tokens).cast("long").alias("train_tokens"), "base_score", "score")
