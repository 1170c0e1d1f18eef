"""Jobs over 8-byte binary event frames consumed from the bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.timecols import to_ms
from eddyline.operators import parse
from eddyline.operators.windows import assign_tumbling
from eddyline.plans.common import table


def frames(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "binary_frames")


def binary_event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame decoded to signed address, dotted IPv4, type letter and label, with reject reasons."""
    decoded = parse.decode_frames(frames(spark, folder))
    return decoded.select("kpartition", "koffset", "address", "ip", "type", "label", "reject_reason")


def binary_event_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted decoded events encoded back into 8-byte frames."""
    accepted, _ = parse.quarantine(parse.decode_frames(frames(spark, folder)))
    return parse.encode_frames(accepted).select("kpartition", "koffset", "frame")


def binary_event_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """For each accepted frame, whether decode-then-encode restores its first eight bytes."""
    accepted, _ = parse.quarantine(parse.decode_frames(frames(spark, folder)))
    enc = parse.encode_frames(accepted)
    ok = F.coalesce(F.col("frame") == F.substring("payload", 1, 8), F.lit(False))
    return enc.select("kpartition", "koffset", ok.alias("ok"))


def binary_type_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events, once per record, counted per address, type and hour of broker time."""
    records = frames(spark, folder).dropDuplicates(["kpartition", "koffset"])
    accepted, _ = parse.quarantine(parse.decode_frames(records))
    hourly = assign_tumbling(accepted.withColumn("_ms", to_ms("broker_ts")), "_ms", 3_600_000, start="hour_start")
    return hourly.groupBy("ip", "type", "hour_start").agg(F.count(F.lit(1)).alias("count"))
