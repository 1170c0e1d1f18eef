"""Streams against batch results, across micro-batches and restarts."""

import os
import pathlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddyline.plans import bus as busjobs
from eddyline.plans import lines
from eddyline.session import kept_on_disk


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_outputs_of_the_fanout_share_one_shuffle(spark):
    """Records next to the turn of an hour, two at the same time, a word of no letters."""
    at = [("a", 3_599_999, 1), ("a", 3_600_000, 2), ("a", 3_600_000, 4), ("b", 5, 7), ("", -1, 3), ("", 0, 5)]
    words = spark.createDataFrame([(0, i, *row) for i, row in enumerate(at)], "kpartition int, koffset bigint, word string, ms bigint, count bigint")
    words = kept_on_disk(busjobs.words_by_hour(words.withColumn("broker_ts", F.timestamp_millis("ms")).drop("ms")))
    raw, pairs, timed = busjobs.word_branches(words)
    assert rows(raw.select("word", "count")) == sorted([(word, count) for word, _, count in at], key=repr)
    assert rows(pairs.select("word", "count")) == [("", 8), ("a", 3)]
    assert rows(timed.select("word", "count", "window_start")) == sorted(
        [("a", 1, 3_590_000), ("a", 6, 3_600_000), ("b", 7, 0), ("", 3, -10_000), ("", 5, 0)], key=repr)
    for branch in (raw, timed):
        plan = branch._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[:plan.index("InMemoryTableScan")]
    assert len({r.task for r in words.select(F.spark_partition_id().alias("task")).collect()}) == 1  # so few rows need no more
    words.unpersist()


def test_long_loops_end_by_themselves(spark):
    from eddyline.operators.iterate import iterate_until

    step = lambda df: df.select((F.col("v") - 1).alias("v"))
    start = spark.createDataFrame([(12,)], "v long").coalesce(1)
    got = iterate_until(start, step, lambda df: F.col("v") > 0)
    assert sorted(r.v for r in got.collect()) == list(range(12))
    with pytest.raises(RuntimeError):
        iterate_until(start, step, lambda df: F.col("v") > 0, max_rounds=5)


def test_cells_last_between_runs(spark, sf001, scratch):
    from eddyline.plans.assets import asset_cell_upsert_job

    once = rows(asset_cell_upsert_job(spark, sf001, f"{scratch}/cells"))
    assert rows(asset_cell_upsert_job(spark, sf001, f"{scratch}/cells")) == once


@pytest.fixture()
def bus_folder(spark, scratch):
    """Made-up bus records in several part files: 40 words and their copies, 20 broken messages."""
    body = F.format_string('{"jsonString": "{\\"word\\": \\"w%d\\", \\"count\\": 2}"}', "id")
    records = spark.range(60).select(
        F.lit(busjobs.WORD_TOPIC).alias("topic"), F.lit(0).alias("kpartition"), F.col("id").alias("koffset"),
        F.timestamp_millis(F.lit(1_700_000_000_000) + F.col("id")).alias("broker_ts"), F.lit("k").alias("msg_key"),
        F.when(F.col("id") < 40, body).otherwise("broken").alias("value"),
    )
    records.union(records.where("koffset < 40")).repartition(3).write.parquet(f"{scratch}/bus_messages.parquet")
    return scratch


def test_landing_takes_all_part_files(spark, bus_folder):
    assert sorted(r.koffset for r in busjobs.bus_landing_dedup(spark, bus_folder).collect()) == list(range(60))


def test_dead_letters_come_from_all_part_files(spark, bus_folder):
    letters = busjobs.dead_letter_publish_job(spark, bus_folder).collect()
    assert sorted((r.source_koffset, r.value) for r in letters) == [(i, "broken") for i in range(40, 60)]


def test_words_are_published_from_all_part_files(spark, bus_folder):
    assert sorted((r.source_koffset, r.value) for r in busjobs.word_publish_job(spark, bus_folder).collect()) == [(i, f"w{i} : 2") for i in range(40)]


@pytest.fixture()
def lines_folder(spark, scratch):
    """Made-up chatter lines in several part files, all of one second."""
    lines = spark.range(30).select(
        F.lit("chatter").alias("feed"), F.lit("a.txt").alias("path"), (F.col("id") + 1).alias("line_no"), F.lit("x y x").alias("line"),
        F.timestamp_millis(F.lit(1_700_000_000_000) + F.col("id")).alias("landed_ts"),
    )
    lines.repartition(3).write.parquet(f"{scratch}/landed_lines.parquet")
    return scratch


def test_word_counts_are_rendered_from_all_part_files(spark, lines_folder):
    from eddyline.plans.lines import line_sliding_word_count_job

    assert sorted(r.rendered for r in line_sliding_word_count_job(spark, lines_folder).collect()) == ["x : 60"] * 5 + ["y : 30"] * 5


@pytest.mark.parametrize("size_s, slide_s", [(5, 1), (6, 2), (5, 2), (2, 3)])
def test_windows_from_seconds(spark, size_s, slide_s):
    """Seconds counted in several batches, next to each other, at the turn of an hour, before 1970 or null."""
    hour = 3600
    seconds = [("a", hour - 2, 1), ("a", hour - 1, 2), ("a", hour - 1, 4), ("a", hour + 3, 8), ("b", hour, 1), ("b", hour + 40, 1),
               ("", 0, 3), ("", -1, 5), ("c", None, 1), (None, 7, 1)]
    want = Counter()
    for word, at, count in seconds:
        for start in range(at - size_s + 1, at + 1) if at is not None else ():
            if start % slide_s == 0:
                want[word, start * 1000, (start + size_s) * 1000] += count
    counts = spark.createDataFrame([(w, None if s is None else s * 1000, c) for w, s, c in seconds], "word string, second bigint, count bigint")
    got = lines.sliding_word_counts(counts, size_s * 1000, slide_s * 1000)
    assert rows(got) == sorted(((*window, count) for window, count in want.items()), key=repr)


def test_no_task_gathers_windows(spark):
    """Only counts by second are shuffled and held; the windows, several times as many, are passed on one by one."""
    seconds = spark.range(0, 60_000, 1000).select(F.lit("a").alias("word"), F.col("id").alias("second"), F.lit(1).cast("bigint").alias("count"))
    plan = lines.sliding_word_counts(seconds)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    assert "window_start" in plan and "window_start" not in plan[plan.index("Exchange"):]
