"""Window join of the grades and salaries feeds on name and ingestion-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline import sinks
from eddyline.functions.timecols import to_ms
from eddyline.operators.joins import window_join
from eddyline.plans.common import table
from eddyline.session import run_folder


def grade_salary_pairs(grades: DataFrame, salaries: DataFrame, size_ms: int = 2000) -> DataFrame:
    """Every (grade, salary) pair with the same name in the same ``size_ms`` window."""
    g = grades.select("name", "grade", to_ms("arrival_ts").alias("_gms"))
    s = salaries.select("name", "salary", to_ms("arrival_ts").alias("_sms"))
    return window_join(g, s, "name", "_gms", "_sms", size_ms).select("name", "window_start", "grade", "salary")


def grade_salary_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grades joined to salaries within 2 s windows, also written as ``(name,grade,salary)`` text."""
    out = run_folder(spark, "grade_salary_join")
    pairs = grade_salary_pairs(table(spark, folder, "grades"), table(spark, folder, "salaries"))
    sinks.write_table(pairs, f"{out}/pairs")
    result = spark.read.parquet(f"{out}/pairs")
    sinks.write_text(result, sinks.tuple_text("name", "grade", "salary"), f"{out}/text")
    return result
