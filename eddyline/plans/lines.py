"""Jobs over lines of text files dropped in landing folders.

Feeds: ``chatter`` (free text), ``word_time`` (``word epoch_ms``), ``amount_key``
(``amount key``), ``key_value`` (``key,epoch_ms``), ``cars``
(``(car,speed,distance,epoch_ms)``) and ``word_counts`` (``word,count,epoch_ms``).
Arrival order is ``(landed_ts, path, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline import sinks
from eddyline.functions.timecols import to_ms
from eddyline.operators import ordered, parse, triggers
from eddyline.operators.aggregates import window_label
from eddyline.operators.windows import assign_sliding, assign_tumbling
from eddyline.plans.common import KEY_CHUNK_MS, LINE_ORDER, feed
from eddyline.session import run_folder


# --- parsers -----------------------------------------------------------------

def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Chatter lines split at single whitespace characters into positioned tokens."""
    lines = feed(spark, folder, "chatter").select("path", "line_no", "line")
    return parse.line_tokens(lines).select("path", "line_no", F.col("pos").cast("int"), "token")


def chatter_words(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty chatter tokens with their line's landing time."""
    lines = feed(spark, folder, "chatter").select("path", "line_no", "line", "landed_ts")
    return parse.line_tokens(lines).where(F.col("token") != "").withColumnRenamed("token", "word")


def line_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every non-empty chatter token over the whole feed."""
    return chatter_words(spark, folder).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """``word time`` lines to word, count 1 and event_ms, with reject reasons."""
    lines = feed(spark, folder, "word_time").select("path", "line_no", "line")
    return parse.parse_word_time(lines).select("path", "line_no", "word", "count", "event_ms", "reject_reason")


def amount_key_parse(spark: SparkSession, folder: str) -> DataFrame:
    """``amount key`` lines to a long amount and a key, with reject reasons."""
    lines = feed(spark, folder, "amount_key").select("path", "line_no", "line")
    return parse.parse_amount_key(lines).select("path", "line_no", "amount", "key", "reject_reason")


def key_value_parse(spark: SparkSession, folder: str, rows_per_chunk: int = 500_000) -> DataFrame:
    """``key,value`` lines, with ``value_drop``: the value is below the largest
    value of earlier accepted lines of the whole feed (a running maximum in
    arrival order, computed as a chunked global scan)."""
    lines = feed(spark, folder, "key_value").select("path", "line_no", "line", "landed_ts")
    parsed = parse.parse_key_value(lines).withColumn("_ms", to_ms("landed_ts"))
    ok = F.col("reject_reason").isNull()
    chunk = ordered.range_chunk(parsed, "_ms", rows_per_chunk)
    scanned = ordered.prefix_scan(
        parsed, [], LINE_ORDER, chunk, {"_prior_max": ("max", F.when(ok, F.col("value")), False)}
    )
    drop = F.when(ok, F.coalesce(F.col("value") < F.col("_prior_max"), F.lit(False)))
    return scanned.select("path", "line_no", "key", "value", drop.alias("value_drop"), "reject_reason")


def car_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """``(car,speed,distance,ms)`` telemetry lines to typed columns, with reject reasons."""
    lines = feed(spark, folder, "cars").select("path", "line_no", "line")
    return parse.parse_car(lines).select("path", "line_no", "car", "speed", "distance", "ms", "reject_reason")


def word_count_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """``word,count,ms`` lines to typed columns, with reject reasons."""
    lines = feed(spark, folder, "word_counts").select("path", "line_no", "line")
    return parse.parse_word_count(lines).select("path", "line_no", "word", "count", "ms", "reject_reason")


# --- word counts over arrival-time windows -----------------------------------

def count_by_second(words: DataFrame) -> DataFrame:
    """Occurrences per word and ``second`` of landing time (epoch ms)."""
    seconds = assign_tumbling(words.withColumn("_ms", to_ms("landed_ts")), "_ms", 1000, start="second")
    return seconds.groupBy("word", "second").agg(F.count(F.lit(1)).alias("count"))


def sliding_word_counts(seconds: DataFrame, size_ms: int = 5000, slide_ms: int = 1000) -> DataFrame:
    """Occurrences per word and sliding window, from counts by second; both sizes are whole seconds.

    A task sorts the seconds of each word and hour, with those that the hour's last windows
    reach into, and makes each window at the first second in it that has the word.  So it
    holds the counts by second, not the several times as many windows.
    """
    hours = assign_sliding(seconds, "second", KEY_CHUNK_MS + size_ms, KEY_CHUNK_MS, start="hour", end="hour_end")
    in_order = Window.partitionBy("word", "hour").orderBy("second")
    sums = [F.sum("count").over(in_order.rangeBetween(0, ms)) for ms in range(0, size_ms, 1000)]
    summed = hours.select("word", "hour", "second", F.lag("second").over(in_order).alias("before"), F.array(*sums).alias("sums"))
    windows = assign_sliding(summed, "second", size_ms, slide_ms)
    start = F.col("window_start")
    is_first = F.col("before").isNull() | (F.col("before") < start)
    starts_in_hour = (start >= F.col("hour")) & (start < F.col("hour") + KEY_CHUNK_MS)
    seconds_left = ((F.col("window_end") - F.col("second")) / 1000).cast("int")
    return windows.where(is_first & starts_in_hour).select(
        "word", "window_start", "window_end", F.get("sums", seconds_left - 1).alias("count")
    )


def line_sliding_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of streamed chatter lines (the empty token included) over 5 s windows sliding by 1 s.

    Also writes the counts as ``word : count`` text files.
    """
    from eddyline.streaming.jobs import stream_line_word_count

    out = run_folder(spark, "line_sliding_word_count")
    counts = stream_line_word_count(spark, folder).withColumn("rendered", sinks.word_count_text("word", "count"))
    sinks.write_table(counts, f"{out}/counts")
    result = spark.read.parquet(f"{out}/counts")
    sinks.write_text(result, "rendered", f"{out}/text")
    return result


def approx_distinct_words_hourly(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct chatter words per hour of landing (HyperLogLog++, mergeable map-side)."""
    words = chatter_words(spark, folder)
    hourly = assign_tumbling(words.withColumn("_ms", to_ms("landed_ts")), "_ms", 3_600_000, start="hour_start")
    return hourly.groupBy("hour_start").agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def word_count_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals written as ``word : count`` text lines; returns the lines read back."""
    out = run_folder(spark, "word_count_text_export")
    totals = line_word_totals(spark, folder)
    sinks.write_text(totals, sinks.word_count_text("word", "count"), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


# --- word_time jobs ----------------------------------------------------------

def _word_time_accepted(spark: SparkSession, folder: str, quarantine_to: str | None = None) -> DataFrame:
    lines = feed(spark, folder, "word_time").select("path", "line_no", "line", "landed_ts")
    parsed = parse.parse_word_time(lines)
    accepted, rejected = parse.quarantine(parsed)
    if quarantine_to:
        sinks.write_quarantine(rejected, quarantine_to)
    return accepted


def word_time_tumbling_counts(accepted: DataFrame, size_ms: int = 1000) -> DataFrame:
    windows = assign_tumbling(accepted, "event_ms", size_ms)
    return windows.groupBy("word", "window_start", "window_end").agg(F.sum("count").alias("count"))


def word_time_tumbling_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over 1 s event-time windows; rejected lines go to quarantine."""
    out = run_folder(spark, "word_time_tumbling")
    accepted = _word_time_accepted(spark, folder, quarantine_to=f"{out}/quarantine")
    sinks.write_table(word_time_tumbling_counts(accepted), f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def word_time_sliding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts over 10 s event-time windows sliding by 5 s, with the last-arrived line's time."""
    accepted = _word_time_accepted(spark, folder)
    windows = assign_sliding(accepted, "event_ms", 10_000, 5_000)
    last = F.max_by("event_ms", F.struct(*LINE_ORDER))
    return windows.groupBy("word", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"), last.alias("last_time")
    )


def word_time_daily_utc8(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per word and UTC+8 calendar day (1 day windows offset by -8 h)."""
    accepted = _word_time_accepted(spark, folder)
    windows = assign_tumbling(accepted, "event_ms", 86_400_000, offset_ms=-8 * 3_600_000)
    return windows.groupBy("word", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


def arrival_sliding_offset_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per word over 12 h landing-time windows sliding by 1 h, starts shifted by -8 h."""
    accepted = _word_time_accepted(spark, folder).withColumn("_ms", to_ms("landed_ts"))
    windows = assign_sliding(accepted, "_ms", 43_200_000, 3_600_000, offset_ms=-8 * 3_600_000)
    return windows.groupBy("word", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


# --- amount_key jobs ---------------------------------------------------------

def _amount_key_accepted(spark: SparkSession, folder: str, quarantine_to: str | None = None) -> DataFrame:
    lines = feed(spark, folder, "amount_key").select("path", "line_no", "line", "landed_ts")
    accepted, rejected = parse.quarantine(parse.parse_amount_key(lines))
    if quarantine_to:
        sinks.write_quarantine(rejected, quarantine_to)
    return accepted


def arrival_session_sum(spark: SparkSession, folder: str, gap_ms: int = 1000) -> DataFrame:
    """Amount sums per key over landing-time sessions with a 1 s gap."""
    rows = _amount_key_accepted(spark, folder).withColumn("_ms", to_ms("landed_ts"))
    seg = ordered.gap_segments(rows, ["key"], "_ms", ["path", "line_no"], gap_ms, KEY_CHUNK_MS, out="session_start")
    return seg.groupBy("key", "session_start").agg(
        (F.max("_ms") + F.lit(gap_ms)).alias("session_end"),
        F.sum("amount").alias("amount_sum"),
        F.count(F.lit(1)).alias("lines"),
    )


def count_window_sums(rows: DataFrame, key: str, value: str, size: int, slide: int | None = None) -> DataFrame:
    """Sums over count windows of numbered rows (column ``n``); complete windows only."""
    win = ordered.count_windows(rows, [key], "n", size, slide)
    return (
        win.groupBy(key, "end_n")
        .agg(F.sum(value).alias("amount_sum"), F.max("n").alias("_last"))
        .where(F.col("_last") == F.col("end_n"))
        .drop("_last")
    )


def amount_key_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, amount sums over count windows of 2 and of 4 sliding by 3, in arrival order."""
    out = run_folder(spark, "amount_key_windows")
    accepted = _amount_key_accepted(spark, folder, quarantine_to=f"{out}/quarantine")
    chunk = ordered.time_chunk(to_ms("landed_ts"), KEY_CHUNK_MS)
    numbered = ordered.number_rows(accepted.select("key", "amount", *LINE_ORDER), ["key"], LINE_ORDER, chunk)
    sinks.write_table(numbered, f"{out}/numbered")
    numbered = spark.read.parquet(f"{out}/numbered")
    pairs = count_window_sums(numbered, "key", "amount", 2).withColumn("kind", F.lit("count2"))
    fours = count_window_sums(numbered, "key", "amount", 4, 3).withColumn("kind", F.lit("count4by3"))
    return pairs.unionByName(fours).select("kind", "key", "end_n", "amount_sum")


# --- key_value jobs ----------------------------------------------------------

def key_value_window_count_job(spark: SparkSession, folder: str, size_ms: int = 5000) -> DataFrame:
    """Accepted ``key,value`` rows counted per key in 5 s landing-time windows, with a text label."""
    out = run_folder(spark, "key_value_window_count")
    lines = feed(spark, folder, "key_value").select("path", "line_no", "line", "landed_ts")
    accepted, rejected = parse.quarantine(parse.parse_key_value(lines))
    sinks.write_quarantine(rejected, f"{out}/quarantine")
    windows = assign_tumbling(accepted.withColumn("_ms", to_ms("landed_ts")), "_ms", size_ms)
    counts = windows.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("label", window_label(F.col("window_start"), F.col("window_end"), F.col("count")))


# --- car telemetry -----------------------------------------------------------

def _cars(spark: SparkSession, folder: str, quarantine_to: str | None = None) -> DataFrame:
    lines = feed(spark, folder, "cars").select("path", "line_no", "line", "landed_ts")
    accepted, rejected = parse.quarantine(parse.parse_car(lines))
    if quarantine_to:
        sinks.write_quarantine(rejected, quarantine_to)
    return accepted.drop("line", "reject_reason")


def _car_scan(cars: DataFrame) -> DataFrame:
    return triggers.delta_trigger_scan(
        cars, key="car", order=LINE_ORDER, metric="distance", threshold=50.0, direction="rise",
        ids=["path", "line_no"], time="ms", horizon_ms=10_000, pick="speed",
        carry=["path", "line_no", "speed", "distance", "ms"],
    )


def car_delta_fire_points(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry rows where a car's distance grew more than 50 past the anchor."""
    scan = triggers.delta_trigger_scan(
        _cars(spark, folder), key="car", order=LINE_ORDER, metric="distance", threshold=50.0,
        ids=["path", "line_no"],
    )
    return scan.select("path", "line_no", "car", F.col("anchor_before").alias("anchor_distance"), "fires")


def car_trailing_fastest(spark: SparkSession, folder: str) -> DataFrame:
    """For each telemetry row, the car's fastest row within the trailing 10 s seen so far."""
    scan = _car_scan(_cars(spark, folder))
    return scan.select(
        "path", "line_no", "best_path", "best_line_no", F.col("best_speed"), F.col("best_ms"),
    )


def car_top_speeds(cars: DataFrame) -> DataFrame:
    fired = _car_scan(cars).where("fires")
    return fired.select(
        F.col("path").alias("fired_path"), F.col("line_no").alias("fired_line_no"), "car",
        F.col("best_speed").alias("speed"), F.col("best_distance").alias("distance"), F.col("best_ms").alias("ms"),
    )


def car_top_speed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest recent reading at every distance trigger; quarantines bad lines, writes ``(car,speed,distance,ms)`` text."""
    out = run_folder(spark, "car_top_speed")
    result = car_top_speeds(_cars(spark, folder, quarantine_to=f"{out}/quarantine"))
    sinks.write_table(result, f"{out}/fired")
    fired = spark.read.parquet(f"{out}/fired")
    sinks.write_text(fired, sinks.tuple_text("car", "speed", "distance", "ms"), f"{out}/text")
    return fired


def car_order_violations(spark: SparkSession, folder: str, rows_per_chunk: int = 500_000) -> DataFrame:
    """Rows whose time is at or below the ascending watermark (max earlier time - 1) of the whole car feed."""
    cars = _cars(spark, folder).withColumn("_lms", to_ms("landed_ts"))
    chunk = ordered.range_chunk(cars, "_lms", rows_per_chunk)
    scanned = ordered.prefix_scan(cars, [], LINE_ORDER, chunk, {"_prior": ("max", "ms", False)})
    wm = F.col("_prior") - F.lit(1)
    return scanned.select(
        "path", "line_no", "ms", wm.alias("watermark_before"),
        F.coalesce(F.col("ms") <= wm, F.lit(False)).alias("out_of_order"),
    )


# --- word_counts feed --------------------------------------------------------

def word_drop_peak_job(spark: SparkSession, folder: str) -> DataFrame:
    """When a word's count falls more than 50 below the anchor, the highest count of the trailing 10 s."""
    out = run_folder(spark, "word_drop_peak")
    lines = feed(spark, folder, "word_counts").select("path", "line_no", "line", "landed_ts")
    accepted, rejected = parse.quarantine(parse.parse_word_count(lines))
    sinks.write_quarantine(rejected, f"{out}/quarantine")
    scan = triggers.delta_trigger_scan(
        accepted.drop("line", "reject_reason"), key="word", order=LINE_ORDER, metric="count", threshold=50,
        direction="fall", ids=["path", "line_no"], time="ms", horizon_ms=10_000, pick="count",
        carry=["count", "ms"],
    )
    return scan.where("fires").select(
        F.col("path").alias("fired_path"), F.col("line_no").alias("fired_line_no"), "word",
        F.col("best_count").alias("count"), F.col("best_ms").alias("ms"),
    )
