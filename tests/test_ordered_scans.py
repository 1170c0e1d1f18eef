"""Chunked ordered scans and the trigger scan against direct computations."""

import random
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eddyline.operators import ordered, triggers
from eddyline.operators.callbacks import window_process


def _random_rows(n, keys, seed):
    rng = random.Random(seed)
    # One key holds most rows, to exercise a hot key split over many chunks.
    return [(rng.choice(keys) if rng.random() < 0.5 else keys[0], i, rng.randint(0, 5000), rng.randint(-50, 50)) for i in range(n)]


def test_prefix_scan_matches_plain_window(spark):
    rows = _random_rows(3000, ["a", "b", "c", ""], 7)
    df = spark.createDataFrame(rows, "k string, seq long, ms long, v long").repartition(5)
    sorted_ms = df.withColumn("t", F.col("seq") * 10)
    got = ordered.prefix_scan(sorted_ms, ["k"], ["t"], ordered.time_chunk("t", 700),
                              {"s": ("sum", "v", True), "m": ("max", "v", False), "n": ("count", F.lit(1), True),
                               "f": ("first", F.nullif("v", F.lit(rows[0][3])), True)})
    w = Window.partitionBy("k").orderBy("t")
    want = sorted_ms.select(
        "k", "seq",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.first(F.nullif("v", F.lit(rows[0][3]))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("f"),
    )
    order = lambda df: sorted(map(tuple, df.select("k", "seq", "s", "m", "n", "f").collect()), key=lambda r: r[:2])
    assert order(got) == order(want)


def test_global_prior_max_with_small_chunks(spark):
    rows = _random_rows(2000, ["a"], 3)
    df = spark.createDataFrame(rows, "k string, seq long, ms long, v long")
    got = ordered.prefix_scan(df, [], ["seq"], ordered.range_chunk(df, "seq", 97), {"p": ("max", "ms", False)})
    best, want = None, {}
    for _, seq, ms, _ in rows:
        want[seq] = best
        best = ms if best is None else max(best, ms)
    assert {r.seq: r.p for r in got.collect()} == want


def _brute_trigger(pdf, threshold, horizon):
    out = {}
    for _, g in pdf.groupby("k"):
        g = g.sort_values("seq")
        anchor, seen = None, []
        for r in g.itertuples():
            seen.append(r)
            fires = False
            if anchor is None:
                anchor = r.d
            elif r.d - anchor > threshold:
                fires, anchor = True, r.d
            top = max(x.ms for x in seen)
            live = [x for x in seen if x.ms > top - horizon]
            best = sorted(live, key=lambda x: (-x.sp, x.seq))[0]
            out[r.seq] = (fires, best.seq)
    return out


@pytest.mark.parametrize("chunks", [1, 7, 60])
def test_trigger_scan_matches_brute_force(spark, chunks):
    rng = random.Random(11)
    rows, dist = [], {}
    for i in range(1500):
        k = rng.choice(["x", "y", "z", "z", "z", "z"])  # one key goes over most chunks
        dist[k] = dist.get(k, 0.0) + rng.choice([0.0, 5.5, 20.0, 49.0, 50.0, 51.0])
        ms = i * 700 - (rng.randint(0, 15000) if rng.random() < 0.1 else 0)
        rows.append((k, i, dist[k], ms, rng.randint(0, 9)))
    df = spark.createDataFrame(rows, "k string, seq long, d double, ms long, sp int").repartition(4)
    scan = triggers.delta_trigger_scan(df, key="k", order=["seq"], metric="d", threshold=50.0, ids=["seq"],
                                       time="ms", horizon_ms=10000, pick="sp", carry=["seq"], num_partitions=chunks)
    got = {r.seq: (r.fires, r.best_seq) for r in scan.collect()}
    assert got == _brute_trigger(pd.DataFrame(rows, columns=["k", "seq", "d", "ms", "sp"]), 50.0, 10000)


def test_large_key_is_scanned_by_many_tasks(spark):
    """Metrics that go up and down, falls as triggers, and nine tenths of the rows under one key."""
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.9 else f"k{i % 9}", i, rng.randint(0, 120), i * 40) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, seq long, v long, ms long").repartition(3)
    scan = triggers.delta_trigger_scan(df, key="k", order=["seq"], metric="v", threshold=50, direction="fall", ids=["seq"],
                                       time="ms", horizon_ms=10000, pick="v", carry=["seq"], num_partitions=20)
    placed = scan.withColumn("task", F.spark_partition_id()).collect()
    want = _brute_trigger(pd.DataFrame([(k, i, -v, ms, v) for k, i, v, ms in rows], columns=["k", "seq", "d", "ms", "sp"]), 50, 10000)
    assert {r.seq: (r.fires, r.best_seq) for r in placed} == want
    assert max(Counter(r.task for r in placed).values()) < 600


@given(st.lists(st.integers(-9, 9), max_size=40), st.integers(-12, 12), st.integers(0, 5))
def test_anchor_steps_match_a_walk(values, anchor, threshold):
    steps = triggers.anchor_steps(values, threshold)
    left = anchor
    for v in values:
        left = v if v - left > threshold else left
    assert triggers.anchor_after(steps, anchor, threshold) == left


def test_window_callback_sees_whole_groups_in_order(spark):
    rows = _random_rows(3000, ["a", "b", "c"], 5)
    df = spark.createDataFrame(rows, "k string, seq long, ms long, v long").repartition(6)
    text = lambda pdf: pd.DataFrame({"k": [pdf.k.iloc[0]], "seqs": [",".join(map(str, pdf.seq))]})
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "100")  # groups go over many batches
    got = {r.k: r.seqs for r in window_process(df, ["k"], text, "k string, seqs string", order=["seq"]).collect()}
    spark.conf.set(size, before)
    assert got == {k: ",".join(str(r[1]) for r in rows if r[0] == k) for k in "abc"}
