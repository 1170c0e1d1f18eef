"""Streams with a state for each key against the batch jobs, for several cuts and stops."""

import json

import pytest

from eddyline.plans import bus, lines
from eddyline.sources.tables import read_parquet_stream
from eddyline.streaming import keyed


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("stops", [0, 3])
def test_top_speeds_equal_the_batch_job(spark, sf001, stops):
    assert rows(keyed.car_top_speed_stream(spark, sf001, stops)) == rows(lines.car_top_speed_job(spark, sf001))


@pytest.mark.parametrize("stops", [0, 3])
def test_expiring_totals_equal_the_batch_job(spark, sf001, stops):
    columns = ["key", "kpartition", "koffset", "first_tag", "total"]
    assert rows(keyed.tally_running_sum_ttl_stream(spark, sf001, stops)) == rows(bus.tally_running_sum_ttl(spark, sf001).select(columns))


def test_silent_keys_leave_the_state_and_copies_count_once(spark, scratch):
    """Messages made up for the test: key ``a`` falls silent, ``b`` goes on, each batch comes again in the next."""
    def message(n, key, ms):
        body = json.dumps({"messageHeader": {"serialNo": str(n), "systemSourceId": "s", "createTime": 1, "messageType": "t"}, "jsonString": f"{key}|t{n}|1"})
        return ("tally-envelopes", 0, n, ms, None, body)

    batches = [[(0, "a", 0), (1, "b", 500)], [(2, "b", 1400), (3, "b", 3000)], [(4, "b", 3500), (5, "b", 60_000)], [(6, "a", 61_000)]]
    kept, before = [], []
    for i, batch in enumerate(batches):
        df = spark.createDataFrame([message(*m) for m in [*before, *batch]], "topic string, kpartition int, koffset long, ms long, msg_key string, value string")
        df.selectExpr("topic", "kpartition", "koffset", "timestamp_millis(ms + 1740000000000) broker_ts", "msg_key", "value").write.parquet(f"{scratch}/in/bus_messages-{i}.parquet")
        totals = keyed.run_expiring_totals(spark, read_parquet_stream(spark, f"{scratch}/in", "bus_messages"), scratch)
        kept.append({r.key for r in spark.read.format("statestore").load(f"{scratch}/checkpoint").select("key.*").collect()})
        before = batch if i < 2 else []
    assert [(r.koffset, r.first_tag, r.total) for r in totals.orderBy("koffset").collect()] == [
        (0, "t0", 1), (1, "t1", 1), (2, "t1", 2), (3, "t3", 1), (4, "t3", 2), (5, "t5", 1), (6, "t6", 1)]
    assert "a" in kept[0] and "a" not in kept[2]
