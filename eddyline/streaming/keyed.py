"""Streams that keep a state for each key: top speeds at distance triggers, totals that expire.

Input arrives in order of time, in any number of batches, and a job may stop and resume
between any two of them: results are those of one pass over all rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators import parse
from eddyline.operators.keyed_state import step_by_key
from eddyline.plans import bus
from eddyline.plans.common import feed, table
from eddyline.session import prepare, run_folder
from eddyline.sources.tables import read_parquet_stream
from eddyline.streaming.jobs import _sink, run_until_drained

HORIZON_MS = 10_000
DISTANCE = 50.0
TTL_MS = 1000
FIRED = "fired_path string, fired_line_no bigint, car int, speed int, distance double, ms bigint"
TOTAL = "key string, kpartition int, koffset bigint, first_tag string, total bigint"


def in_turn(rows: DataFrame, time: str, parts: int, folder: str, name: str) -> Iterator[int]:
    """Land ``rows`` in ``folder`` in ``parts`` deliveries by ``time``; gives control back after each."""
    cuts = rows.select(F.percentile_approx(F.unix_micros(time), [i / parts for i in range(1, parts)], 1000)).first()[0] or []
    at = F.unix_micros(time)
    edges = [None, *sorted(set(cuts)), None]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = rows if lo is None else rows.where(at > lo)
        (part if hi is None else part.where(at <= hi)).write.parquet(f"{folder}/{name}-{i:04d}.parquet")
        yield i


# --- top speeds --------------------------------------------------------------

def top_speed_step(state: tuple | None, rows: pd.DataFrame) -> tuple[pd.DataFrame, tuple]:
    """Fastest reading of the last 10 s whenever the distance has grown by more than 50 since the last time.

    The state is the anchor's distance, the largest time, the number of readings so far,
    and the readings of the last 10 s with their numbers.
    """
    anchor, latest, count, heap = None, None, 0, []
    if state:
        anchor, latest, count = state[:3]
        heap = [(-speed, n, ms, distance) for speed, n, ms, distance in zip(*state[3:])]
        heapq.heapify(heap)
    fired = []
    for path, line_no, car, speed, distance, ms in rows[["path", "line_no", "car", "speed", "distance", "ms"]].itertuples(index=False, name=None):
        latest = ms if latest is None else max(latest, ms)
        heapq.heappush(heap, (-speed, count, ms, distance))
        count += 1
        if anchor is None:
            anchor = distance
        elif distance - anchor > DISTANCE:
            anchor = distance
            while heap[0][2] <= latest - HORIZON_MS:
                heapq.heappop(heap)
            best = heap[0]
            fired.append((path, line_no, car, -best[0], best[3], best[2]))
    heap = [x for x in heap if x[2] > latest - HORIZON_MS]
    lists = [[-x[0] for x in heap], *([x[k] for x in heap] for k in (1, 2, 3))]
    return pd.DataFrame(fired, columns=FIRED.replace(",", "").split()[::2]), (anchor, latest, count, *lists)


def run_top_speeds(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Continue the top speeds in ``out`` with new telemetry ``lines``; returns all firings so far.

    Lines that cannot be parsed go to ``out/quarantine``.
    """
    accepted, rejected = parse.quarantine(parse.parse_car(lines.where(F.col("feed") == "cars")))
    run_until_drained(_sink(rejected.select("path", "line_no", "line", "reject_reason"), f"{out}/quarantine", f"{out}/quarantine-checkpoint").start())
    readings = accepted.select(F.unix_micros("landed_ts").alias("landed"), "path", "line_no", "car", "speed", "distance", "ms")
    held = "anchor double, latest bigint, count bigint, speeds array<int>, numbers array<bigint>, times array<bigint>, distances array<double>"
    fired = step_by_key(readings, "car", ["landed", "path", "line_no"], top_speed_step, FIRED, held)
    run_until_drained(_sink(fired, f"{out}/fired", f"{out}/checkpoint").start())
    return spark.read.schema(FIRED).parquet(f"{out}/fired")


def car_top_speed_stream(spark: SparkSession, folder: str, stops: int = 2) -> DataFrame:
    """Top speeds followed while telemetry lands; the stream stops and resumes between deliveries."""
    out = run_folder(prepare(spark), "car_top_speed_stream")
    cars = feed(spark, folder, "cars").withColumn("feed", F.lit("cars"))
    for _ in in_turn(cars, "landed_ts", stops + 1, f"{out}/arrivals", "landed_lines"):
        fired = run_top_speeds(spark, read_parquet_stream(spark, f"{out}/arrivals", "landed_lines"), out)
    return fired


# --- totals that expire ------------------------------------------------------

def expiring_total_step(state: tuple | None, rows: pd.DataFrame) -> tuple[pd.DataFrame, tuple]:
    """Running total and first tag since the last silence of 1 s; the state is both and the last time in microseconds."""
    tag, total, last = state or (None, 0, None)
    made = []
    for key, kpartition, koffset, at, this, amount in rows[["key", "kpartition", "koffset", "at", "tag", "amount"]].itertuples(index=False, name=None):
        if last is None or at - last >= TTL_MS * 1000:
            tag, total = this, 0
        total, last = total + amount, at
        made.append((key, kpartition, koffset, tag, total))
    return pd.DataFrame(made, columns=TOTAL.replace(",", "").split()[::2]), (tag, total, last)


def run_expiring_totals(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Continue the expiring totals in ``out`` with new bus records; returns all totals so far.

    A silent key's state leaves the store when the stream's watermark has passed it.
    """
    tallies, _ = parse.quarantine(parse.decode_tally_envelopes(records.where(F.col("topic") == bus.TALLY_TOPIC)))
    timed = tallies.withWatermark("broker_ts", f"{TTL_MS} milliseconds").select(
        "broker_ts", F.unix_micros("broker_ts").alias("at"), F.unix_millis("broker_ts").alias("ms"), "kpartition", "koffset", "key", "tag", "amount",
    )
    totals = step_by_key(timed, "key", ["at", "kpartition", "koffset"], expiring_total_step, TOTAL, "tag string, total bigint, last bigint", "ms", TTL_MS)
    run_until_drained(_sink(totals, f"{out}/totals", f"{out}/checkpoint").start())
    return spark.read.schema(TOTAL).parquet(f"{out}/totals")


def tally_running_sum_ttl_stream(spark: SparkSession, folder: str, stops: int = 2) -> DataFrame:
    """Expiring totals kept over a live stream, which stops and resumes between deliveries."""
    out = run_folder(prepare(spark), "tally_running_sum_ttl_stream")
    for _ in in_turn(table(spark, folder, "bus_messages"), "broker_ts", stops + 1, f"{out}/arrivals", "bus_messages"):
        totals = run_expiring_totals(spark, read_parquet_stream(spark, f"{out}/arrivals", "bus_messages"), out)
    return totals
