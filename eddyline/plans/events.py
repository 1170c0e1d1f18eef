"""Jobs over keyed timed events in arrival order.

``timed_events`` rows carry ``seq`` (arrival order), ``src_key``, ``payload``,
``qty``, ``event_ms`` (event time, may be null), ``marker`` (a watermark marker
row) and ``arrival_ts``.  Event time trails arrival, sometimes by hours, so the
watermark audits here replay watermark policies over the arrival log.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline import sinks
from eddyline.functions.timecols import render_ms, to_ms
from eddyline.operators import lateness, ordered
from eddyline.operators.aggregates import max_by_row, ordered_concat, sum_keep_first, sum_keep_last, window_label
from eddyline.operators.callbacks import window_process as run_window_process
from eddyline.operators.callbacks import window_reduce as run_window_reduce
from eddyline.operators.iterate import countdown, iterate_until
from eddyline.operators.windows import assign_tumbling
from eddyline.plans.common import table
from eddyline.session import run_folder

MINUTE = 60_000


def events(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "timed_events")


def timed(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows with an event time (markers and rows without a time left out)."""
    return events(spark, folder).where(~F.col("marker") & F.col("event_ms").isNotNull())


# --- per-row jobs ------------------------------------------------------------

def event_time_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's timestamp: its event time, else its arrival time, with a ms text rendering."""
    e = events(spark, folder)
    ts = F.coalesce(F.col("event_ms"), to_ms("arrival_ts"))
    return e.select(
        "seq", ts.alias("ts_ms"), F.col("event_ms").isNull().alias("from_arrival"), render_ms(ts).alias("ts_text")
    )


def filter_split(spark: SparkSession, folder: str) -> DataFrame:
    """``v = qty - 1`` and the branch the loop's filter sends it to (null counts as false)."""
    v = (F.col("qty") - 1).cast("bigint")
    return events(spark, folder).select(
        "seq", v.alias("v"), F.when(v > 0, F.lit("positive")).otherwise(F.lit("rest")).alias("branch")
    )


def qty_countdown_iterate(spark: SparkSession, folder: str) -> DataFrame:
    """Every step of the countdown loop started at each event's qty.

    Uses the loop's closed form (one pass); ``eddyline.operators.iterate.iterate_until``
    runs the same loop round by round and gives the same rows.
    """
    e = events(spark, folder).where(F.col("qty").isNotNull())
    steps = e.select("seq", F.posexplode(countdown("qty")).alias("i", "value"))
    return steps.select(
        "seq", (F.col("i") + 1).cast("int").alias("step"), "value", (F.col("value") > 0).alias("fed_back")
    )


def countdown_iteration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Send every event's qty round a loop that subtracts 1 until no value is positive.

    Writes two outputs, all results (``minusOne``) and those fed back
    (``stillGreaterThanZero``), and returns them with their label.
    """
    out = run_folder(spark, "countdown_iteration")
    start = events(spark, folder).where(F.col("qty").isNotNull()).select("seq", F.col("qty").cast("bigint").alias("value"))
    steps = iterate_until(start, lambda df: df.withColumn("value", F.col("value") - 1), lambda df: F.col("value") > 0)
    for label, rows in (("minusOne", steps), ("stillGreaterThanZero", steps.where("fed_back"))):
        sinks.write_table(rows.select("seq", "round", "value"), f"{out}/label={label}")
    return spark.read.parquet(out).select("label", "seq", "round", "value")


# --- event-time windows ------------------------------------------------------

def event_tumbling_qty(spark: SparkSession, folder: str, size_ms: int = MINUTE) -> DataFrame:
    """qty sums and row counts per key over 1 minute event-time windows."""
    w = assign_tumbling(timed(spark, folder), "event_ms", size_ms)
    return w.groupBy("src_key", "window_start", "window_end").agg(
        F.sum("qty").cast("bigint").alias("qty_sum"), F.count(F.lit(1)).alias("rows")
    )


def event_window_sum_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """qty sum per key and minute, with payload and time of the first-arrived row."""
    w = assign_tumbling(timed(spark, folder), "event_ms", MINUTE)
    out = sum_keep_first(w, ["src_key", "window_start"], "qty", "seq",
                         {"first_payload": "payload", "first_event_ms": "event_ms"}, total="qty_sum")
    return out.withColumn("qty_sum", F.col("qty_sum").cast("bigint"))


def event_window_sum_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """qty sum per key and minute, with payload and time of the last-arrived row."""
    w = assign_tumbling(timed(spark, folder), "event_ms", MINUTE)
    out = sum_keep_last(w, ["src_key", "window_start"], "qty", "seq",
                        {"last_payload": "payload", "last_event_ms": "event_ms"}, total="qty_sum")
    return out.withColumn("qty_sum", F.col("qty_sum").cast("bigint"))


def event_window_max_qty_row(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and minute, the row with the largest qty (first arrived on ties)."""
    rows = timed(spark, folder).where(F.col("qty").isNotNull())
    w = assign_tumbling(rows, "event_ms", MINUTE)
    return max_by_row(w, ["src_key", "window_start"], "qty", "seq", ["seq", "payload", "qty", "event_ms"])


def event_sessions(rows: DataFrame, gap_ms: int, chunk_ms: int = 3_600_000) -> DataFrame:
    """qty sums per key over event-time sessions (rows at most ``gap_ms`` apart merge)."""
    seg = ordered.gap_segments(rows, ["src_key"], "event_ms", ["seq"], gap_ms, chunk_ms, out="session_start")
    return seg.groupBy("src_key", "session_start").agg(
        (F.max("event_ms") + F.lit(gap_ms)).alias("session_end"),
        F.sum("qty").cast("bigint").alias("qty_sum"),
        F.count(F.lit(1)).alias("rows"),
    )


def event_session_sum_job(spark: SparkSession, folder: str, gap_ms: int = 3) -> DataFrame:
    """Event-time sessions per key with a 3 ms gap, written to a table; returns the sessions."""
    out = run_folder(spark, "event_session_sum")
    sinks.write_table(event_sessions(timed(spark, folder), gap_ms), f"{out}/sessions")
    return spark.read.parquet(f"{out}/sessions")


# --- watermark traces and lateness audits -------------------------------------

def bounded_watermark_trace(spark: SparkSession, folder: str, delay_ms: int = 5100) -> DataFrame:
    """The bounded-out-of-orderness watermark in force before each timed event."""
    rows = lateness.prior_max(timed(spark, folder).select("seq", "event_ms"), "seq", "event_ms", "_prior")
    return rows.select("seq", "event_ms", lateness.bounded_watermark("_prior", delay_ms).alias("watermark_before"))


def marker_watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """A watermark moved only by marker rows: the largest event time of earlier markers."""
    e = events(spark, folder).select("seq", "event_ms", "marker")
    marker_ms = F.when(F.col("marker") & F.col("event_ms").isNotNull(), F.col("event_ms"))
    rows = lateness.prior_max(e, "seq", marker_ms, "watermark_before")
    return rows.select("seq", "watermark_before", (F.col("event_ms") < F.col("watermark_before")).alias("behind"))


def late_event_audit(spark: SparkSession, folder: str, delay_ms: int = 600_000, window_ms: int = 3_600_000) -> DataFrame:
    """Each timed event classed on_time, late_kept or dropped under a bounded watermark."""
    rows = lateness.prior_max(timed(spark, folder).select("seq", "event_ms"), "seq", "event_ms", "_prior")
    wm = lateness.bounded_watermark("_prior", delay_ms)
    end = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(window_ms)) + F.lit(window_ms)
    return rows.select(
        "seq", end.alias("window_end"), wm.alias("watermark_before"),
        lateness.classify("event_ms", wm, window_ms).alias("class"),
    )


CANDIDATE_DELAYS_MS = [0, 1000, 5100, 10_000, 60_000, 600_000, 3_600_000]


def lateness_delay_choice(spark: SparkSession, folder: str, window_ms: int = 3_600_000) -> DataFrame:
    """For each candidate watermark delay, how many events would be on time, kept late or dropped."""
    rows = lateness.prior_max(timed(spark, folder).select("seq", "event_ms"), "seq", "event_ms", "_prior")
    return lateness.delay_choice(rows, "_prior", "event_ms", CANDIDATE_DELAYS_MS, window_ms)


def lateness_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of how far events lag the largest earlier event time."""
    rows = lateness.prior_max(timed(spark, folder).select("seq", "event_ms"), "seq", "event_ms", "_prior")
    lag = F.coalesce(F.greatest(F.col("_prior") - F.col("event_ms"), F.lit(0)), F.lit(0))
    qs = [0.5, 0.9, 0.99, 0.999]
    approx = rows.select(lag.alias("lag")).agg(F.percentile_approx("lag", qs, accuracy).alias("v"))
    return approx.select(
        F.posexplode("v").alias("i", "lag_ms")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("lag_ms").cast("bigint"))


def windowed(rows: DataFrame, delay_ms: int, window_ms: int) -> DataFrame:
    """Rows with their window, the bounded watermark before them, and ``_dropped`` if it had passed the window."""
    traced = lateness.prior_max(rows, "seq", "event_ms", "_prior")
    w = assign_tumbling(traced, "event_ms", window_ms).withColumn("watermark_before", lateness.bounded_watermark("_prior", delay_ms))
    return w.withColumn("_dropped", F.col("watermark_before").isNotNull() & (F.col("window_end") - 1 <= F.col("watermark_before")))


def concat_windows(rows: DataFrame, delay_ms: int, window_ms: int) -> tuple[DataFrame, DataFrame]:
    """Payloads concatenated per key and window in arrival order, after dropping rows the
    bounded watermark has passed; returns (windows, dropped rows)."""
    w = windowed(rows, delay_ms, window_ms)
    kept = w.where(~F.col("_dropped"))
    dropped = w.where(F.col("_dropped")).select("seq", "src_key", "payload", "event_ms", "window_start", "window_end", "watermark_before")
    windows = kept.groupBy("src_key", "window_start", "window_end").agg(
        ordered_concat("payload", "seq").alias("concat"), F.count(F.lit(1)).alias("rows")
    ).withColumn("rendered", F.concat(F.col("src_key"), F.lit(":"), F.col("concat")))
    return windows, dropped


def watermark_concat_job(spark: SparkSession, folder: str) -> DataFrame:
    """15 s window concatenation with a 5,100 ms watermark; dropped rows go to a side output."""
    out = run_folder(spark, "watermark_concat")
    windows, dropped = concat_windows(timed(spark, folder), 5100, 15_000)
    sinks.write_table(dropped, f"{out}/dropped")
    sinks.write_table(windows, f"{out}/windows")
    return spark.read.parquet(f"{out}/windows")


def window_correction_log_job(spark: SparkSession, folder: str, delay_ms: int = 5100, window_ms: int = 15_000) -> DataFrame:
    """Each key's window total when the window closes, and a corrected one for every row that comes after.

    Only late rows are put in order; all others meet in partial sums.
    """
    rows = windowed(timed(spark, folder).withColumn("qty", F.col("qty").cast("bigint")), delay_ms, window_ms)
    window = ["src_key", "window_start", "window_end"]
    closed = rows.where(~F.col("_dropped")).groupBy(*window).agg(F.sum("qty").alias("qty_sum"), F.count(F.lit(1)).alias("rows"))
    so_far = Window.partitionBy(*window).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    late = rows.where("_dropped").select(*window, F.col("seq").alias("late_seq"), F.sum("qty").over(so_far).alias("more"), F.row_number().over(Window.partitionBy(*window).orderBy("seq")).alias("version"))
    both = F.when(F.col("qty_sum").isNotNull() | F.col("more").isNotNull(), F.coalesce("qty_sum", F.lit(0)) + F.coalesce("more", F.lit(0)))
    corrected = late.join(closed, window, "left").select(*window, "version", both.alias("qty_sum"), (F.coalesce("rows", F.lit(0)) + F.col("version")).alias("rows"), "late_seq")
    return closed.select(*window, F.lit(0).alias("version"), "qty_sum", "rows", F.lit(None).cast("bigint").alias("late_seq")).union(corrected)


# --- user callbacks ----------------------------------------------------------

def window_reduce(spark: SparkSession, folder: str, window_ms: int = 15_000) -> DataFrame:
    """A user fold over each key's 15 s event-time window in arrival order: payloads
    concatenated, qty summed, first event time kept."""
    rows = assign_tumbling(timed(spark, folder), "event_ms", window_ms)
    rows = rows.withColumn("qty", F.coalesce(F.col("qty"), F.lit(0)).cast("bigint"))

    def fold(acc, row):
        return F.struct(
            F.concat(acc["payload"], row["payload"]).alias("payload"),
            (acc["qty"] + row["qty"]).alias("qty"),
            acc["event_ms"].alias("event_ms"),
        )

    return run_window_reduce(rows, ["src_key", "window_start", "window_end"], "seq", ["payload", "qty", "event_ms"], fold)


def describe_windows(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example window function over complete windows: row count, distinct payloads,
    median qty and a ``Window: [start, end)count: n`` label per key and window."""
    keys = ["src_key", "window_start", "window_end"]
    out = pdf.groupby(keys, sort=False).agg(
        rows=("payload", "size"), distinct_payloads=("payload", "nunique"), median_qty=("qty", "median")
    ).reset_index()
    out["label"] = (
        "Window: [" + out["window_start"].astype(str) + ", " + out["window_end"].astype(str)
        + ")count: " + out["rows"].astype(str)
    )
    return out[[*keys, "rows", "distinct_payloads", "median_qty", "label"]]


def window_process(spark: SparkSession, folder: str, window_ms: int = MINUTE) -> DataFrame:
    """User code over every key's 1 minute window with its bounds (a pandas function per window)."""
    rows = assign_tumbling(timed(spark, folder), "event_ms", window_ms).select(
        "src_key", "window_start", "window_end", "payload", "qty", "seq"
    )
    schema = ("src_key string, window_start bigint, window_end bigint, rows bigint, "
              "distinct_payloads bigint, median_qty double, label string")
    return run_window_process(rows, ["src_key", "window_start", "window_end"], describe_windows, schema, batched=True, order=["seq"])
