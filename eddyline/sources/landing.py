"""Landing folders of text files, read as lines with their file, line number and arrival time.

A file's lines keep their order only inside the file, so each file is read whole
(``wholetext``) and split with ``posexplode``, which numbers lines from 1.  The
arrival time of a line is its file's modification time.  Setting ``wholetext``
through ``.option`` before ``.text(path)`` is ignored, so it is passed to ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eddyline.session import run_folder


def _lines(files: DataFrame) -> DataFrame:
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_ts"),
        F.posexplode(F.split(body, r"\r?\n", -1)).alias("i", "line"),
    ).select("path", (F.col("i") + 1).cast("bigint").alias("line_no"), "line", "landed_ts")


def read_landing(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """All lines of the text files in ``folder`` as ``path, line_no, line, landed_ts``."""
    return _lines(spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True))


def read_landing_stream(spark: SparkSession, folder: str, glob: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land in ``folder``; each file is picked up once."""
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(reader.text(folder, wholetext=True))


def backfill_folder(df: DataFrame, order: str, files: int, folder: str, name: str) -> list[str]:
    """Re-land a table as ``files`` Parquet files cut by ranges of ``order``, written one
    after another so a file stream picks them up in order (e.g. to replay an arrival log).

    The table is first cut in one parallel job, so that each file is written from its own rows only."""
    from eddyline.operators.ordered import range_chunk

    n = df.count()
    chunk = range_chunk(df, order, max(1, -(-n // max(1, files))))
    cut = run_folder(df.sparkSession, "backfill")
    df.withColumn("_part", chunk).repartition("_part").write.mode("append").partitionBy("_part").parquet(cut)
    staged = df.sparkSession.read.schema(StructType([*df.schema.fields, StructField("_part", LongType())])).parquet(cut)
    parts = [r["_part"] for r in staged.select("_part").distinct().orderBy("_part").collect()]
    paths = []
    for p in parts:
        path = f"{folder}/{name}-{p:06d}.parquet"
        staged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths
