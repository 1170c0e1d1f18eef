"""Periodic runs against every period and start tried one by one; all texts are made up for the test."""

import random

import numpy as np
import pytest

from eddyline.llm import runs


def every_run(words, least):
    """All maximal stretches of a smallest period that occurs twice in them, by trying all periods."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = p
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - p]:
                j += 1
            if j - i + p >= max(least, 2 * p):
                found.setdefault((i - p, j - i + p), p)
            i = j + 1
    return sorted((s, p, n) for (s, n), p in found.items())


def listed(found):
    return list(zip(found.start.tolist(), found.period.tolist(), found.length.tolist()))


def repeating(draw, n):
    """Words with runs inside runs: passages are drawn, repeated and changed in places."""
    words = []
    while len(words) < n:
        some = draw.choices(range(draw.choice((1, 2, 3, 50))), k=draw.randint(1, 12))
        words += (some * draw.randint(1, 6))[:draw.randint(1, 40)]
        if draw.random() < 0.3:
            words += words[-draw.randint(1, len(words)):]
    return words[:n]


@pytest.mark.parametrize("least", [1, 2, 5, 12, 20])
def test_all_runs_are_found_for_any_portions(least):
    draw = random.Random(least)
    for _ in range(150):
        words = repeating(draw, draw.randint(1, 150))
        expected = every_run(words, least)
        assert listed(runs.find_runs(np.array(words), least)) == expected
        assert listed(runs.find_runs(np.array(words), least, step=draw.randint(1, 20))) == expected


def test_sequences_without_squares_and_with_one_word():
    parity = [bin(i).count("1") % 2 for i in range(1 << 13)]  # no run of it holds more than two periods
    gaps = np.diff(np.flatnonzero(np.array(parity) == 0))
    assert listed(runs.find_runs(gaps, 2)) == []
    assert listed(runs.find_runs(np.zeros(50_000, np.int64), step=7_000)) == [(0, 1, 50_000)]
    assert listed(runs.find_runs(np.zeros(0, np.int64))) == []


def test_runs_and_collapsed_texts_of_a_table(spark):
    draw = random.Random(1)
    texts = [None, "", " \n", "a " * 11, " a" * 12, "x\x0by\tz " * 5, "é漢 é漢 ü " * 4, "once more " * 30_000]
    texts += ["  ".join(map(str, repeating(draw, draw.randint(1, 120)))) for _ in range(300)]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, "a " * 14, ""), (2, "a " * 14, ""), (2, "a " * 14, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    expected = []
    for key, text, _ in rows:
        words = (text or "").encode().split()
        found = every_run(words, 12) if len(words) < 1000 else [(0, 2, len(words))]
        gone = {i for s, p, n in found for i in range(s + p, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        expected.append((key, len(words), [(s, n, p) for s, p, n in found], kept))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert runs.periodic_runs(spark.createDataFrame([], docs.schema)).collect() == []
    best = {r.doc_id: r for r in runs.run_digests(docs.where("doc_id in (1, 5)")).collect()}
    assert (best[5].n_runs, best[5].start, best[5].length, best[5].period, best[5].exponent_milli) == (1, 0, 15, 3, 5000)
    assert best[1].n_runs == 0 and best[1].start is None and best[1].exponent_milli is None and best[1].runs_sha256
