"""Reports that help plan keyed jobs: how skewed are the keys of each table?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.plans.common import table


def key_counts(df: DataFrame, key: str, source: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("source", F.lit(source))
    )


def top_key_shares(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys per source with their share of the source's keyed rows."""
    totals = counts.groupBy("source").agg(F.sum("rows").alias("_total"))
    rank = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("rows"), F.asc("key")))
    top = counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    return top.join(F.broadcast(totals), "source").select(
        "source", "rank", "key", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def hot_key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 key shares of bus producer keys, event keys and asset row keys."""
    counts = (
        key_counts(table(spark, folder, "bus_messages"), "msg_key", "bus_messages")
        .unionByName(key_counts(table(spark, folder, "timed_events"), "src_key", "timed_events"))
        .unionByName(key_counts(table(spark, folder, "asset_moves"), "row_key", "asset_moves"))
    )
    return top_key_shares(counts)
