"""Prepare a text corpus for training: judge, clean, deduplicate, decontaminate and encode it.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is
written as Parquet and read again as the next stage's ``docs``.  ``folder`` holds the
tables that stages consult beside the documents (``labels``, ``benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddyline.llm.bpe import encode_corpus
from eddyline.llm.decontaminate import drop_contaminated
from eddyline.llm.frames import saved, table
from eddyline.llm.linededup import without_boilerplate
from eddyline.llm.quality import keep_good
from eddyline.llm.simhash import keep_first_of_group

STAGES = [
    ("quality rules", keep_good),
    ("line dedup", without_boilerplate),
    ("near-duplicate documents", keep_first_of_group),
    ("benchmark decontamination", drop_contaminated),
    ("subword encoding", encode_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
