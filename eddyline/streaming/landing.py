"""Taking in text files as they land, as a lasting table of numbered lines.

A large file is read by many tasks, each a range of its bytes.  Lines are numbered within
each range, and the ranges' line counts say where each one starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.session import few_listing_tasks
from eddyline.sinks.chunks import ChunkTable
from eddyline.streaming.jobs import run_until_drained

# Text that one micro-batch takes.  Counting bytes, not files, keeps many small files from making many batches.
BATCH_BYTES = 1 << 30


def number_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``line_no``, from 1 in each ``file``; ``start`` is the first byte of a line's range.

    The rows must come straight from the files, in their order.
    """
    counts = lines.groupBy("file", "start").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    ranges = counts.select("file", "start", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("file", "start").orderBy("place"))
    placed = lines.withColumn("place", F.monotonically_increasing_id()).withColumn("within", within)
    return placed.join(ranges, ["file", "start"]).withColumn("line_no", F.col("before") + F.col("within")).drop("place", "within", "before", "start")


def ingest_lines(spark: SparkSession, folder: str, out: str, labels: Sequence[str] = (), batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Take in the text files that ``folder`` has gained since the last run; returns all lines so far.

    The result has ``file``, ``line_no`` (from 1), ``line`` and one column for each of
    ``labels``, which are folders named ``label=value`` on the way to a file.  A line ends
    at a line feed or at a carriage return and line feed; all else is kept.  Each batch is
    a chunk of the table, so a batch repeated after a stop replaces itself.
    """
    named = "".join(f", {c} string" for c in labels)
    table = ChunkTable(spark, f"{out}/lines", f"batch bigint, file string, line_no bigint, line string{named}", "batch")

    def keep(batch: DataFrame, number: int) -> None:
        batch.persist()  # lines are counted first, then numbered; their files are opened once
        rows = number_lines(batch).withColumn("batch", F.lit(number).cast("bigint"))
        table.replace(rows.select("batch", "file", "line_no", "line", *labels))
        batch.unpersist()

    reader = spark.readStream.format("text").schema(f"value string{named}").option("lineSep", "\n").option("maxBytesPerTrigger", batch_bytes)
    with few_listing_tasks(spark):
        lines = reader.load(folder).select(
            F.regexp_replace("value", r"\r\z", "").alias("line"), *labels, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
        run_until_drained(lines.writeStream.foreachBatch(keep).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    return table.read().drop("batch")
