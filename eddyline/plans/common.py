"""Shared plumbing for the jobs: table loading and arrival-order columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.session import prepare
from eddyline.sources.tables import read_table

# Arrival order of landed lines: landing time, then file and line number.
LINE_ORDER = ["landed_ts", "path", "line_no"]
# Arrival order of bus records within a key.
BUS_ORDER = ["broker_ts", "kpartition", "koffset"]
# Chunk width of per-key ordered scans (see eddyline.operators.ordered).
KEY_CHUNK_MS = 3_600_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(prepare(spark), folder, name)


def feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lines of one landing feed (the filter is pushed into the Parquet scan)."""
    return table(spark, folder, "landed_lines").where(F.col("feed") == name).drop("feed")
