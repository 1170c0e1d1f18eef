"""Jobs over records consumed from the message bus.

``bus_messages`` holds one row per consumed record: ``topic``, ``kpartition``,
``koffset`` (together the record id), ``broker_ts`` and the JSON envelope in
``value``.  Redelivered copies repeat a record id with identical content, so
jobs that count records first reduce to one row per id (a map-side combined
aggregate, no global sort).  Arrival order within a key is
``(broker_ts, kpartition, koffset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline import sinks
from eddyline.functions import envelope
from eddyline.functions.timecols import to_ms
from eddyline.operators import ordered, parse
from eddyline.operators.windows import assign_tumbling
from eddyline.plans.common import BUS_ORDER, KEY_CHUNK_MS, table
from eddyline.session import checkpoint_root, kept_on_disk, prepare, run_folder
from eddyline.sources.tables import FILES_PER_BATCH, RECORD_ID, read_table_stream

WORD_TOPIC = "wc-envelopes"
TALLY_TOPIC = "tally-envelopes"
# What a running tally keeps of the records so far.
TOTALS = {"total": ("sum", "amount", True), "first_tag": ("first", "tag", True)}


def bus(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    df = table(spark, folder, "bus_messages")
    return df.where(F.col("topic") == topic) if topic else df


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record id; redelivered copies are identical, so any copy will do."""
    return df.dropDuplicates(RECORD_ID)


# --- landing and audits ------------------------------------------------------

def bus_landing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Land bus records incrementally, once per record id; returns the landing table.

    Runs the streaming landing job (``eddyline.streaming.bus.land_records``) over
    the table until it is drained, then reads the landed table back.
    """
    from eddyline.streaming.bus import land_records

    out = run_folder(spark, "bus_landing")
    land_records(spark, folder, f"{out}/landing", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/landing").drop("dt")


def bus_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: offset range, distinct offsets, gaps and redelivered copies."""
    per_offset = bus(spark, folder).groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
    return per_offset.groupBy("topic", "kpartition").agg(
        F.min("koffset").alias("min_offset"),
        F.max("koffset").alias("max_offset"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        (F.max("koffset") - F.min("koffset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
    )


# --- envelope decoding -------------------------------------------------------

def envelope_word_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every word-count envelope (copies kept) decoded to header fields, word and count."""
    decoded = parse.decode_word_envelopes(bus(spark, folder, WORD_TOPIC).select("kpartition", "koffset", "value"))
    return decoded.select(
        "kpartition", "koffset", "serial_no", "system_source_id", "create_ms", "message_type",
        "word", "count", "reject_reason",
    )


def envelope_tally_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every tally envelope (copies kept) decoded to key, tag and amount."""
    decoded = parse.decode_tally_envelopes(bus(spark, folder, TALLY_TOPIC).select("kpartition", "koffset", "value"))
    return decoded.select("kpartition", "koffset", "key", "tag", "amount", "reject_reason")


def message_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, rejected and redelivered record counts per topic and hour of broker time."""
    records = bus(spark, folder).groupBy(*RECORD_ID).agg(
        F.first("value").alias("value"), F.first("broker_ts").alias("broker_ts"), F.count(F.lit(1)).alias("copies")
    )
    words = parse.decode_word_envelopes(records.where(F.col("topic") == WORD_TOPIC))
    tallies = parse.decode_tally_envelopes(records.where(F.col("topic") == TALLY_TOPIC))
    other = records.where(~F.col("topic").isin(WORD_TOPIC, TALLY_TOPIC)).withColumn("reject_reason", F.lit("unknown topic"))
    cols = ["topic", "broker_ts", "copies", "reject_reason"]
    judged = words.select(*cols).unionByName(tallies.select(*cols)).unionByName(other.select(*cols))
    hourly = assign_tumbling(judged.withColumn("_ms", to_ms("broker_ts")), "_ms", 3_600_000, start="hour_start")
    return hourly.groupBy("topic", "hour_start").agg(
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
    )


def decoded_words(spark: SparkSession, folder: str, quarantine_to: str | None = None) -> DataFrame:
    """Accepted word records, one per record id, with ``broker_ts``."""
    records = distinct_records(bus(spark, folder, WORD_TOPIC).select(*RECORD_ID, "broker_ts", "value"))
    accepted, rejected = parse.quarantine(parse.decode_word_envelopes(records))
    if quarantine_to:
        sinks.write_quarantine(rejected, quarantine_to)
    return accepted.select("kpartition", "koffset", "broker_ts", "word", "count")


def decoded_tallies(spark: SparkSession, folder: str, quarantine_to: str | None = None) -> DataFrame:
    """Accepted tally records, one per record id, with ``broker_ts``."""
    records = distinct_records(bus(spark, folder, TALLY_TOPIC).select(*RECORD_ID, "broker_ts", "value"))
    accepted, rejected = parse.quarantine(parse.decode_tally_envelopes(records))
    if quarantine_to:
        sinks.write_quarantine(rejected, quarantine_to)
    return accepted.select("kpartition", "koffset", "broker_ts", "key", "tag", "amount")


# --- word records ------------------------------------------------------------

def words_by_hour(words: DataFrame) -> DataFrame:
    """Decoded records with their ``hour``, those of one word and hour in the same partition."""
    return words.withColumn("hour", ordered.time_chunk(to_ms("broker_ts"), KEY_CHUNK_MS)).repartition("word", "hour")


def word_branches(words: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three outputs of the word fan-out over decoded records (see message_word_fanout_job).

    ``words`` come from ``words_by_hour``; once that is stored, no output shuffles the records again.
    """
    raw = words.select(
        F.lit("raw").alias("branch"), "word", "count",
        F.lit(None).cast("bigint").alias("window_start"), F.lit(None).cast("bigint").alias("window_end"),
    )
    numbered = ordered.number_rows(words, ["word"], BUS_ORDER, F.col("hour"))
    pairs = (
        ordered.count_windows(numbered, ["word"], "n", 2)
        .groupBy("word", "end_n")
        .agg(F.sum("count").alias("count"), F.max("n").alias("_last"))
        .where(F.col("_last") == F.col("end_n"))
        .select(
            F.lit("count").alias("branch"), "word", "count",
            F.lit(None).cast("bigint").alias("window_start"), F.lit(None).cast("bigint").alias("window_end"),
        )
    )
    timed = (
        assign_tumbling(words.withColumn("_ms", to_ms("broker_ts")), "_ms", 10_000)
        .groupBy("word", "hour", "window_start", "window_end")  # a window lies within its hour
        .agg(F.sum("count").alias("count"))
        .select(F.lit("time").alias("branch"), "word", "count", "window_start", "window_end")
    )
    return raw, pairs, timed


def message_word_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode word envelopes once, then write raw pairs, count-of-two sums and 10 s window sums
    to their own outputs; returns the three outputs, labelled by ``branch``.

    ``eddyline.streaming.jobs.run_word_fanout`` keeps the same three outputs over a
    stream that stops and resumes.
    """
    out = run_folder(spark, "message_word_fanout")
    words = decoded_words(spark, folder, quarantine_to=f"{out}/quarantine")
    sinks.write_table(words, f"{out}/decoded")
    landed = kept_on_disk(words_by_hour(spark.read.parquet(f"{out}/decoded")))
    raw, pairs, timed = word_branches(landed)
    for name, df in (("raw", raw), ("count", pairs), ("time", timed)):
        sinks.write_table(df, f"{out}/{name}")
    landed.unpersist()
    return (
        spark.read.parquet(f"{out}/raw")
        .unionByName(spark.read.parquet(f"{out}/count"))
        .unionByName(spark.read.parquet(f"{out}/time"))
    )


def publish_records(words: DataFrame, topic: str = "word-out") -> DataFrame:
    """Decoded words shaped as unkeyed bus records with the record time in an ``event_ms`` header."""
    return words.select(
        F.col("kpartition").alias("source_kpartition"), F.col("koffset").alias("source_koffset"),
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
        sinks.word_count_text("word", "count").alias("value"), to_ms("broker_ts").cast("string").alias("event_ms"),
    )


def word_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish word counts as ``word : count`` records of the ``word-out`` topic; returns the published records."""
    from eddyline.streaming.jobs import publish_words

    messages = read_table_stream(prepare(spark), folder, "bus_messages", FILES_PER_BATCH)
    return publish_words(spark, messages, run_folder(spark, "word_publish"))


def dead_letters(rejected: DataFrame, topic: str = "dead-letter") -> DataFrame:
    """Rejected messages, unchanged, as bus records that say where they came from and what is wrong."""
    return rejected.select(
        F.col("topic").alias("source_topic"), F.col("kpartition").alias("source_kpartition"),
        F.col("koffset").alias("source_koffset"), F.lit(topic).alias("topic"), F.col("msg_key").alias("key"), "value",
        F.col("reject_reason").alias("reason"),
    )


def dead_letter_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every message that cannot be decoded to the ``dead-letter`` topic; returns the published records."""
    from eddyline.streaming.jobs import publish_dead_letters

    messages = read_table_stream(prepare(spark), folder, "bus_messages", FILES_PER_BATCH)
    return publish_dead_letters(spark, messages, run_folder(spark, "dead_letter_publish"))


def producer_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long messages take from their creation at the producer to the bus, per topic and hour.

    Percentiles are exact; a task holds the different delays of an hour, not its messages.
    """
    records = distinct_records(bus(spark, folder).select(*RECORD_ID, "broker_ts", "value"))
    sent = records.withColumn("_env", envelope.parse("value")).withColumn("_ms", to_ms("broker_ts"))
    delays = sent.select("topic", "_ms", (F.col("_ms") - envelope.header_columns(F.col("_env"))["create_ms"]).alias("delay"))
    hourly = assign_tumbling(delays, "_ms", 3_600_000, start="hour_start")
    at = lambda share: F.expr(f"cast(percentile_disc({share}) within group (order by delay) as bigint)")
    return hourly.groupBy("topic", "hour_start").agg(
        F.count("delay").alias("timed"), F.count_if(F.col("delay").isNull()).alias("untimed"),
        at(0.5).alias("p50_ms"), at(0.99).alias("p99_ms"), F.max("delay").alias("max_ms"),
    )


def approx_top_words_daily(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` heaviest words per UTC day by summed count.

    Daily totals are combined map-side; the per-day top-k keeps at most ``k``
    rows per day in each task before the shuffle (Spark's window group limit).
    """
    words = decoded_words(spark, folder)
    daily = assign_tumbling(words.withColumn("_ms", to_ms("broker_ts")), "_ms", 86_400_000, start="day_start")
    totals = daily.groupBy("day_start", "word").agg(F.sum("count").alias("est_total"))
    rank = F.row_number().over(Window.partitionBy("day_start").orderBy(F.desc("est_total"), F.asc("word")))
    return totals.withColumn("_r", rank).where(F.col("_r") <= k).drop("_r")


# --- tally records -----------------------------------------------------------

def materialized(df: DataFrame) -> DataFrame:
    """Write decoded records to the session's checkpoint folder before several branches read them,
    so the decode runs once and lineage stays short."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def running_totals(tallies: DataFrame) -> DataFrame:
    """Per key, in arrival order: the key's first tag and the running amount total."""
    chunk = ordered.time_chunk(to_ms("broker_ts"), KEY_CHUNK_MS)
    totals = ordered.prefix_scan(tallies, ["key"], BUS_ORDER, chunk, TOTALS)
    return totals.select("key", "kpartition", "koffset", "first_tag", "total")


def message_running_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running tally totals per key after every record; rejects quarantined, totals written to a table.

    ``eddyline.streaming.balances.run_totals`` keeps the same totals over a stream that
    stops and resumes.
    """
    out = run_folder(spark, "message_running_totals")
    tallies = materialized(decoded_tallies(spark, folder, quarantine_to=f"{out}/quarantine"))
    sinks.write_table(running_totals(tallies), f"{out}/totals")
    return spark.read.parquet(f"{out}/totals")


def tally_running_sum_ttl(spark: SparkSession, folder: str, ttl_ms: int = 1000) -> DataFrame:
    """Running totals whose state expires after ``ttl_ms`` without a write: a record at least
    ``ttl_ms`` after the key's previous one restarts the total and the first tag."""
    tallies = materialized(decoded_tallies(spark, folder).withColumn("_ms", to_ms("broker_ts")))
    seg = ordered.gap_segments(
        tallies, ["key"], "_ms", ["kpartition", "koffset"], ttl_ms, KEY_CHUNK_MS, starts_at_gap=True, out="_segment"
    )
    chunk = ordered.time_chunk("_ms", KEY_CHUNK_MS)
    totals = ordered.prefix_scan(seg, ["key", "_segment"], BUS_ORDER, chunk, TOTALS)
    return totals.select("key", "kpartition", "koffset", "first_tag", "total")


def tally_count_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, amount sums over consecutive pairs of records, with the first record's tag."""
    tallies = materialized(decoded_tallies(spark, folder))
    chunk = ordered.time_chunk(to_ms("broker_ts"), KEY_CHUNK_MS)
    numbered = ordered.number_rows(tallies, ["key"], BUS_ORDER, chunk)
    return (
        ordered.count_windows(numbered, ["key"], "n", 2)
        .groupBy("key", "end_n")
        .agg(F.min_by("tag", "n").alias("tag"), F.sum("amount").alias("amount_sum"), F.max("n").alias("_last"))
        .where(F.col("_last") == F.col("end_n"))
        .drop("_last")
    )


def tally_arrival_window_sum(spark: SparkSession, folder: str, size_ms: int = 10_000) -> DataFrame:
    """Tally amount sums and record counts per key over 10 s windows of broker time."""
    tallies = decoded_tallies(spark, folder).withColumn("_ms", to_ms("broker_ts"))
    return (
        assign_tumbling(tallies, "_ms", size_ms)
        .groupBy("key", "window_start", "window_end")
        .agg(F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("records"))
    )
