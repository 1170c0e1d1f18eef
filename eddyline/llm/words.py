"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  A word's hash is a polynomial of its bytes modulo 2**64,
taken from prefix sums, followed by a bit mixer; equal words have equal hashes and
different words of ordinary text differ with a probability of about 1 - 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

BLOCK = 1 << 17
SPACES = b" \t\n\x0b\x0c\r"
NOT_SPACE = bytes(c not in SPACES for c in range(256))

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
_TABLES: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    key = str(base)
    have = _TABLES.get(key)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * BLOCK), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _TABLES[key] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket number."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def blocks(texts: Iterable[bytes], size: int = BLOCK) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``size`` bytes; a longer text comes alone."""
    held, n = [], 0
    for t in texts:
        if held and n + len(t) > size:
            yield held
            held, n = [], 0
        held.append(t)
        n += len(t)
    if held:
        yield held


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in ``data``."""
    a = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(a) + 2, np.int8)
    inside[1:-1] = np.frombuffer(data.translate(NOT_SPACE), np.int8)
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    sums = np.zeros(len(a) + 1, np.uint64)
    np.cumsum(a * powers(BASE, len(a)), out=sums[1:])
    h = (sums[end] - sums[start]) * powers(UNBASE, len(a) + 1)[start]
    return start, mix(h + (end - start).astype(np.uint64))


def split_words(texts: list[bytes]) -> Words:
    """The words of ``texts``; a long text is read in blocks cut between words."""
    data = b"\n".join(texts) + b"\n"
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + 2 * BLOCK)
        if end < len(data):
            cut = max(data.rfind(c, at, end) for c in (b" ", b"\n"))
            end = cut + 1 if cut >= at else min([len(data), *(p + 1 for c in (b" ", b"\n") if (p := data.find(c, end)) >= 0)])
        s, h = _hash_words(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(start, bounds))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all runs of ``n`` words that lie within one text."""
    h, count = words.hashes, len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + h[k:k + count]
    owner = words.owner()
    whole = np.flatnonzero(owner[:count] == owner[n - 1:])
    return whole, mix(out[whole])
