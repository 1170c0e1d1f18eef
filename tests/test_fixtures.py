"""Small hand-built cases that pin boundaries and ties the generated tables may miss."""

import datetime as dt

from pyspark.sql import functions as F

from eddyline.functions.text import whitespace_tokens
from eddyline.operators import cells, iterate, joins, ordered, parse, triggers
from eddyline.operators.windows import assign_sliding, assign_tumbling
from eddyline.plans.events import concat_windows, event_sessions
from eddyline.plans.lines import count_window_sums


def ts(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_sessions_merge_at_exactly_the_gap(spark):
    rows = [("p", 20, 5), ("q", 21, 2), ("q", 24, 4), ("q", 26, 1), ("p", 31, 3), ("r", 40, 1), ("r", 44, 6)]
    df = spark.createDataFrame([(k, ms, n, i) for i, (k, ms, n) in enumerate(rows)], "src_key string, event_ms long, qty int, seq long")
    got = {(r.src_key, r.session_start, r.session_end, r.qty_sum) for r in event_sessions(df, 3, chunk_ms=4).collect()}
    assert got == {("p", 20, 23, 5), ("p", 31, 34, 3), ("q", 21, 29, 7), ("r", 40, 43, 1), ("r", 44, 47, 6)}
    edge = spark.createDataFrame([("k", 1, 1, 0), ("k", 4, 1, 1), ("k", 8, 1, 2)], "src_key string, event_ms long, qty int, seq long")
    got = sorted((r.session_start, r.session_end, r.rows) for r in event_sessions(edge, 3, chunk_ms=2).collect())
    assert got == [(1, 7, 2), (8, 11, 1)]


def test_bounded_watermark_concat_and_drop_rule(spark):
    """A window takes rows until the watermark reaches its last millisecond."""
    base = 1_200_000_000_000
    rows = [("x", "p", 1000), ("x", "q", 20_098), ("y", "r", 3000), ("x", "s", 20_099), ("y", "t", 4000)]
    df = spark.createDataFrame([(i, k, p, base + t) for i, (k, p, t) in enumerate(rows)], "seq long, src_key string, payload string, event_ms long")
    windows, dropped = concat_windows(df, 5100, 15_000)
    assert sorted(r.rendered for r in windows.collect()) == ["x:p", "x:qs", "y:r"]
    assert [r.payload for r in dropped.collect()] == ["t"]
    windows, dropped = concat_windows(df, 5101, 15_000)
    assert sorted(r.rendered for r in windows.collect()) == ["x:p", "x:qs", "y:rt"] and dropped.count() == 0


def test_word_time_windows(spark):
    lines = spark.createDataFrame([(i, f"wren {t}") for i, t in enumerate([1740819600000, 1740819635000, 1740819690000])],
                                  "line_no long, line string")
    parsed = parse.parse_word_time(lines)
    assert assign_tumbling(parsed, "event_ms", 1000).groupBy("window_start").count().count() == 3
    sliding = assign_sliding(parsed, "event_ms", 10000, 5000)
    assert sliding.count() == 6
    assert {r.window_start for r in sliding.collect()} == {t - d for t in [1740819600000, 1740819635000, 1740819690000] for d in (0, 5000)}
    daily = assign_tumbling(parsed, "event_ms", 86_400_000, -8 * 3_600_000).groupBy("window_start").count().collect()
    assert [(r.window_start, r["count"]) for r in daily] == [(1740758400000, 3)]


def test_countdown_loop_equals_closed_form(spark):
    df = spark.range(0, 6).select(F.col("id").alias("seq"), F.col("id").alias("v"))
    looped = iterate.iterate_until(df, lambda d: d.select("seq", (F.col("v") - 1).alias("v")), lambda d: F.col("v") > 0)
    rows = looped.collect()
    assert len(rows) == 16 and sum(r.fed_back for r in rows) == 10
    closed = df.select("seq", F.explode(iterate.countdown("v")).alias("v"))
    assert sorted((r.seq, r.v) for r in rows) == sorted((r.seq, r.v) for r in closed.collect())
    left = {r.seq: r.v for r in rows if not r.fed_back}
    assert left == {0: -1, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0}


def test_car_delta_trigger_and_trailing_fastest(spark):
    raw = ["(0,90,0.0,0)", "(0,60,50.0,4000)", "(0,70,51.0,5000)", "(0,70,102.0,10000)", "(0,40,151.0,12000)", "(0,45,153.0,14000)"]
    lines = spark.createDataFrame([(i + 1, l) for i, l in enumerate(raw)], "seq long, line string")
    cars = parse.parse_car(lines).repartition(3)
    scan = triggers.delta_trigger_scan(cars, key="car", order=["seq"], metric="distance", threshold=50.0,
                                       ids=["seq"], time="ms", horizon_ms=10000, pick="speed", carry=["seq"])
    fired = sorted((r.seq, r.best_seq) for r in scan.where("fires").collect())
    assert fired == [(3, 1), (4, 3), (6, 3)]


def test_word_count_fall_trigger(spark):
    df = spark.createDataFrame([(i + 1, "w", c, i * 1000) for i, c in enumerate([100, 120, 50, 49])],
                               "seq long, word string, count long, ms long")
    scan = triggers.delta_trigger_scan(df, key="word", order=["seq"], metric="count", threshold=50, direction="fall",
                                       ids=["seq"], time="ms", horizon_ms=10000, pick="count", carry=["count"])
    assert [(r.seq, r.best_count) for r in scan.where("fires").collect()] == [(4, 120)]


def test_window_join_pairs(spark):
    g = spark.createDataFrame([("tom", 1, 0), ("tom", 2, 1999), ("bob", 3, 1999)], "name string, grade int, ms long")
    s = spark.createDataFrame([("tom", 10, 500), ("tom", 20, 1500), ("bob", 30, 2000)], "name string, salary int, ms long")
    out = joins.window_join(g, s.withColumnRenamed("ms", "sms"), "name", "ms", "sms", 2000)
    assert sorted((r.name, r.grade, r.salary) for r in out.collect()) == [("tom", 1, 10), ("tom", 1, 20), ("tom", 2, 10), ("tom", 2, 20)]


def test_line_tokens_and_amount_key(spark):
    cases = ["1 a", "-2 a x", "3  a", "4 ", " 5 a", "x a", "", " "]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(cases)], "line_no long, line string")
    toks = {r.line_no: r.t for r in df.select("line_no", whitespace_tokens("line").alias("t")).collect()}
    assert [toks[i] for i in range(len(cases))] == [["1", "a"], ["-2", "a", "x"], ["3", "", "a"], ["4"], ["", "5", "a"], ["x", "a"], [""], []]
    parsed = {r.line_no: (r.amount, r.key) for r in parse.parse_amount_key(df).collect()}
    assert [parsed[i] for i in range(len(cases))] == [(1, "a"), (-2, "a"), (3, ""), (None, None), (None, None), (None, None), (None, None), (None, None)]


def test_count_windows_and_running_totals(spark):
    df = spark.createDataFrame([("k", i, i) for i in range(1, 8)], "key string, amount long, n long")
    assert [r.amount_sum for r in count_window_sums(df, "key", "amount", 2).orderBy("end_n").collect()] == [3, 7, 11]
    assert [r.amount_sum for r in count_window_sums(df, "key", "amount", 4, 3).orderBy("end_n").collect()] == [6, 18]
    rows = spark.createDataFrame([("a", "x", 10, 0), ("a", "y", 5, 999), ("a", "z", -3, 1999)], "key string, tag string, amount long, ms long")
    seg = ordered.gap_segments(rows, ["key"], "ms", [], 1000, 1000, starts_at_gap=True, out="seg")
    tot = ordered.prefix_scan(seg, ["key", "seg"], ["ms"], ordered.time_chunk("ms", 1000), {"total": ("sum", "amount", True)})
    first = seg.groupBy("key", "seg").agg(F.min_by("tag", "ms").alias("first_tag"))
    got = [(r.first_tag, r.total) for r in tot.join(first, ["key", "seg"]).orderBy("ms").collect()]
    assert got == [("x", 10), ("x", 15), ("z", -3)]


def test_envelopes(spark):
    # Made-up messages for the test.
    vals = ['{"jsonString":"{\\"word\\":\\"w\\",\\"count\\":3}"}', '{"jsonString":"{\\"word\\":\\"w\\"}"}', "", "not json",
            '{"jsonString":"{\\"word\\":\\"w\\",\\"count\\":\\"7\\"}"}', '{"jsonString":"{\\"word\\":\\"w\\",\\"count\\":\\" 7\\"}"}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, value string")
    got = {r.i: (r.word, r["count"], r.serial_no) for r in parse.decode_word_envelopes(df).collect()}
    assert got == {0: ("w", 3, None), 1: ("w", 0, None), 2: (None, None, None), 3: (None, None, None), 4: ("w", 7, None), 5: (None, None, None)}
    t = spark.createDataFrame([(0, '{"jsonString":"a|x|10"}'), (1, '{"jsonString":"a|x"}'), (2, '{"jsonString":"a|x| 10"}')], "i int, value string")
    got = {r.i: (r.key, r.tag, r.amount) for r in parse.decode_tally_envelopes(t).collect()}
    assert got == {0: ("a", "x", 10), 1: (None, None, None), 2: (None, None, None)}


def test_binary_codec(spark):
    frames = ["0101A8C002000000", "0100000A00000000", "FFFFFFFF06000000", "0000000007000000", "0101A8C0", "0101A8C002000000FF"]
    df = spark.createDataFrame([(i, bytes.fromhex(h)) for i, h in enumerate(frames)], "i int, payload binary")
    dec = {r.i: (r.address, r.ip, r.type, r.reject_reason is None) for r in parse.decode_frames(df).collect()}
    assert dec[0] == (-1062731519, "192.168.1.1", "c", True)
    assert dec[1] == (167772161, "10.0.0.1", "a", True)
    assert dec[2] == (-1, "255.255.255.255", "g", True)
    assert not dec[3][3] and not dec[4][3] and dec[5][3]
    enc = parse.encode_frames(parse.quarantine(parse.decode_frames(df))[0]).collect()
    assert {r.i: r.frame.hex().upper() for r in enc} == {0: frames[0], 1: frames[1], 2: frames[2], 5: frames[0]}


def test_cell_upsert_and_lookup(spark):
    writes = spark.createDataFrame([(1, "r1", "in", "上海", "s1"), (2, "r1", "out", "桂林", "s1"), (3, "r2", "in", "北京", "s2")],
                                   "seq long, row_key string, type string, area string, sku string")
    c = cells.merge_cells(cells.cells_from_columns(writes, "row_key", "", ["type", "area", "sku"], "seq"))
    assert c.count() == 6
    again = cells.merge_cells(cells.cells_from_columns(writes, "row_key", "", ["type", "area", "sku"], "seq"), c)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, c.collect()))
    req = spark.createDataFrame([(1, "r1", "", "type"), (2, "r3", "", "type")], "req_id long, row_key string, family string, qualifier string")
    got = {r.req_id: r.value for r in joins.bulk_lookup(req, c, ["row_key", "family", "qualifier"], "value", "value").collect()}
    assert got == {1: "out", 2: None}
    prov = spark.createDataFrame([("上海", "上海"), ("桂林", "广西")], "area string, province string")
    got = {r.seq: r.province for r in joins.lookup(writes, prov, "area", "province", "province").collect()}
    assert got == {1: "上海", 2: "广西", 3: ""}
