"""Periodic runs of words: stretches that repeat a passage of theirs at once, such as "a b c a b c a".

The search is online.  Words are appended in any portions; for every power of two,
completed blocks of that many words become catchers.  Each appended word ends a suffix
that is compared with the few catchers of each size that lie at a distance which no
other size is responsible for.  A match starts a comparison of the text with itself at
that distance; once it covers a full period it is a square, and the squares of one
stretch merge into a run.  Comparisons that reach the last word stay open for the next.
"""

from __future__ import annotations

from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.frames import text_function

MIN_LENGTH = 12
STEP = 1 << 16
# Two polynomial hashes modulo the prime 2**31 - 1; a stretch must agree in both.
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_664_525_013)
UNBASE = pow(BASES[0], -1, PRIME)
_POWERS: dict[int, np.ndarray] = {}


class Runs(NamedTuple):
    """Runs by their first word, number of words and smallest period, ordered by start and period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo the prime for i below ``n`` or more, kept for later calls."""
    have = _POWERS.get(base, np.ones(1, np.int64))
    while len(have) < n:
        have = np.concatenate([have, have * pow(base, len(have), PRIME) % PRIME])
    _POWERS[base] = have
    return have


class Catchers:
    """Finds all runs of at least ``min_length`` words in a growing sequence of word numbers.

    ``longest``, if given, is the length of the longest text in the sequence: no run
    has a period above half of it.
    """

    def __init__(self, min_length: int = MIN_LENGTH, longest: int | None = None):
        self.min_length, self.longest = min_length, longest
        self.n = 0
        # A run of period p agrees with itself over max(min_length - p, p) words or more, which
        # hold a whole aligned block of B words if they are 2 B - 1 or more.
        self.least = 1 << (((min_length + 1) // 2 + 1) // 2).bit_length() - 1
        self.sums = [np.zeros(1, np.int64) for _ in BASES]
        self.caught: dict[int, np.ndarray] = {}  # hashes of the completed blocks of each size
        self.open = np.zeros((2, 0), np.int64)  # first agreeing word and distance
        self.found = [np.zeros((3, 0), np.int64)]

    def append(self, words: np.ndarray) -> None:
        """Advance all comparisons by ``words``, given as numbers from 0 up."""
        a, b = self.n, self.n + len(words)
        for k, base in enumerate(BASES):
            more = np.cumsum((words + 1) * powers(base, b + 1)[a:b] % PRIME)
            self.sums[k] = np.concatenate([self.sums[k], (self.sums[k][-1] + more) % PRIME])
        self.n = b
        begun, size, nearest = [self.open], self.least, 1
        while size <= b and (self.longest is None or nearest <= self.longest // 2):
            begun.append(self._catch(a, b, size, nearest))
            size, nearest = 2 * size, 4 * size - 1
        start, distance = np.unique(np.concatenate(begun, axis=1), axis=1)
        at = np.maximum(start, a)
        end = at + self._agree(at, distance, b - at)
        still = end == b
        self.open = np.stack([start[still], distance[still]])
        self.found.append(self._runs(start[~still], end[~still], distance[~still]))

    def runs(self) -> Runs:
        """The runs so far, those that reach the last word included."""
        last = self._runs(self.open[0], np.full(self.open.shape[1], self.n), self.open[1])
        found = np.concatenate([*self.found, last], axis=1)
        found = found[:, np.lexsort(found[::-1])]
        # A stretch also repeats with every multiple of its smallest period.
        new = np.ones(found.shape[1], bool)
        new[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
        found = found[:, new]
        return Runs(*found[:, np.lexsort((found[2], found[0]))])

    def _runs(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Start, length and period of those comparisons that cover a square and enough words."""
        length = end - start + distance
        return np.stack([start - distance, length, distance])[:, length >= np.maximum(self.min_length, 2 * distance)]

    def _catch(self, a: int, b: int, size: int, nearest: int) -> np.ndarray:
        """Comparisons begun by the words from ``a`` to ``b`` that complete a copy of a block of ``size`` words.

        Each is given by its first agreeing word and its distance, from ``nearest`` to ``4 * size - 2``.
        """
        end = np.arange(max(a, size - 1), b)
        # The hash of the suffix at each word, moved to position 0 to be comparable.
        lo, sums = end[0] + 1 - size, self.sums[0]
        here = (sums[lo + size:] - sums[lo:-size]) % PRIME * powers(UNBASE, b)[lo:b + 1 - size] % PRIME
        held = np.concatenate([self.caught.get(size, end[:0]), here[-(end[0] + 1) % size::size]])
        self.caught[size] = held
        newest, farthest, met = (end - nearest + 1) // size - 1, 4 * size - 2, []
        for block in (newest - back for back in range((farthest - nearest) // size + 2)):
            ok = np.flatnonzero(held[np.maximum(block, 0)] == here)
            distance = end[ok] + 1 - (block[ok] + 1) * size
            met.append(np.stack([distance, end[ok]])[:, (block[ok] >= 0) & (distance <= farthest)])
        distance, end = np.concatenate(met, axis=1)
        order = np.lexsort((end, distance))
        distance, end = distance[order], end[order]
        # Of blocks that follow each other at one distance, the first leads to the same start.
        first = np.ones(len(end), bool)
        first[1:] = (distance[1:] != distance[:-1]) | (end[1:] - end[:-1] != size)
        distance, after = distance[first], end[first] + 1
        back = self._agree(after, distance, after - distance, backward=True)
        return np.stack([after - back, distance])[:, back >= size]

    def _agree(self, at: np.ndarray, distance: np.ndarray, most: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those ``distance`` earlier, ``most`` at most."""
        low, high = np.zeros_like(at), most.copy()
        while len(left := np.flatnonzero(low < high)):
            n = (low[left] + high[left] + 1) // 2
            n = np.where(low[left] == 0, np.minimum(n, 64), n)  # most comparisons end soon
            lo = at[left] - n if backward else at[left]
            same = self._equal(lo, lo + n, distance[left])
            low[left[same]] = n[same]
            high[left[~same]] = n[~same] - 1
        return low

    def _equal(self, lo: np.ndarray, hi: np.ndarray, distance: np.ndarray) -> np.ndarray:
        same = np.ones(len(lo), bool)
        for sums, base in zip(self.sums, BASES):
            before = (sums[hi - distance] - sums[lo - distance]) % PRIME * powers(base, self.n)[distance] % PRIME
            same &= before == (sums[hi] - sums[lo]) % PRIME
        return same


def word_numbers(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, one number for each different word, and where texts start.

    A number that occurs nowhere else follows each text, so that no run crosses its end.
    """
    words = [t.split() for t in texts]
    known: dict[bytes, int] = {}
    numbers = [[known.setdefault(w, len(known)) for w in some] for some in words]
    for i, some in enumerate(numbers):
        some.append(len(known) + i)
    first = np.cumsum([0, *map(len, numbers)])
    return words, np.concatenate([np.array(x, np.int64) for x in numbers]), first


def find_runs(numbers: np.ndarray, min_length: int = MIN_LENGTH, longest: int | None = None, step: int = STEP) -> Runs:
    """The runs of a whole sequence, appended ``step`` words at a time."""
    catchers = Catchers(min_length, longest)
    for at in range(0, len(numbers), step):
        catchers.append(numbers[at:at + step])
    return catchers.runs()


def collapse(words: list[list[bytes]], first: np.ndarray, runs: Runs) -> list[bytes]:
    """Each text's words joined by one space, without what a run repeats after its first period."""
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.start + runs.length, -1)
    kept = np.cumsum(change) == 0
    whole = np.logical_and.reduceat(kept, first[:-1]).tolist()
    return [b" ".join(w if full else compress(w, kept[at:at + len(w)].tolist())) for w, at, full in zip(words, first.tolist(), whole)]


def runs_of(text: Column, spark: SparkSession, min_length: int = MIN_LENGTH) -> Column:
    """A struct of a text's ``n_words``, its ``runs`` and the ``collapsed`` text."""

    def run(texts: list[bytes]) -> dict[str, list]:
        words, numbers, first = word_numbers(texts)
        found = find_runs(numbers, min_length, max(map(len, words)))
        edge = np.searchsorted(found.start, first)
        owner = np.repeat(first[:-1], np.diff(edge))
        rows = [{"start": s, "length": n, "period": p} for s, n, p in zip((found.start - owner).tolist(), found.length.tolist(), found.period.tolist())]
        return {
            "n_words": [len(w) for w in words],
            "runs": [rows[a:b] for a, b in zip(edge, edge[1:])],
            "collapsed": [t.decode() for t in collapse(words, first, found)],
        }

    return text_function(spark, run, "n_words long, runs array<struct<start long, length long, period long>>, collapsed string")(text)


def periodic_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``id``, ``n_words``, ``runs`` and ``collapsed`` for each row of ``docs``.

    A run is a stretch of ``min_length`` words or more that holds its smallest period
    twice and that no neighbouring word extends.  Words are what stands between spaces,
    tabs, newlines, vertical tabs, form feeds and carriage returns.  Null counts as an
    empty text, which has no runs.  Repeated rows and ids stay; other columns are left out.
    """
    rows = docs.select(F.col(f"`{id}`"), runs_of(F.col(f"`{text}`"), docs.sparkSession, min_length).alias("_made"))
    return rows.select(F.col(f"`{id}`"), "_made.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each ``doc_id``: the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    # The longest run comes first; of equally long ones the earliest, then that of the smallest period.
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("_best", F.array_min(ranked))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", (-F.col("_best.less")).alias("length"), "_best.period",
        F.expr("-1000 * _best.less div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
