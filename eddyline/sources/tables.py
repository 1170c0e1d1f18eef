"""Reading the raw input tables, as batches or as streams.

Every table lives in one folder as ``<name>.parquet``.  Batch reads let Catalyst
prune columns and push filters into the Parquet scan; stream reads use an
explicit schema (file streams cannot infer one) and a glob filter so that one
table can be streamed out of a shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Explicit schemas of the raw tables, as landed.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bus_messages": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "landed_lines": T.StructType([
        T.StructField("feed", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_ts", T.TimestampType()),
    ]),
    "timed_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("src_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("marker", T.BooleanType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]),
    "binary_frames": T.StructType([
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]),
    "grades": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]),
    "salaries": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]),
    "asset_moves": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("written_ts", T.TimestampType()),
    ]),
    "area_provinces": T.StructType([
        T.StructField("area", T.StringType()),
        T.StructField("province", T.StringType()),
    ]),
    "cell_requests": T.StructType([
        T.StructField("req_id", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
    ]),
}


# What tells one bus record from another; redelivered copies repeat it.
RECORD_ID = ["topic", "kpartition", "koffset"]

# Files that one micro-batch takes, so that a long backlog is read in steps of bounded size.
FILES_PER_BATCH = 200


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table; the schema is the stored one."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table out of ``folder``.

    Each entry of ``folder`` named ``<name>*.parquet`` belongs to the table, be it a file
    or a folder of part files with any names.  New entries, and new files in those folders,
    are picked up once each, tracked by the query's checkpoint.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(folder, f"{name}*"))


def read_parquet_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file under ``folder`` (searched recursively) with the schema of table ``name``."""
    reader = (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
