"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from eddyline.llm.words import blocks
from eddyline.session import run_folder, ship_package


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The written table cuts the lineage and survives lost executors, so several
    plans can read it without repeating the work above it.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that no column of ``df`` has in any case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        out.append(name)
    return out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def arrow_map(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package available to the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def text_function(spark: SparkSession, fn: Callable[[list[bytes]], dict[str, np.ndarray | list]], schema: str):
    """A column function from a text to a struct of ``schema``, computed for many texts at once.

    ``fn`` gets the UTF-8 texts of a block (null: empty) and returns one array or
    list for each field.  The other columns of the table stay in the JVM.
    """
    ship_package(spark)
    kind = StructType.fromDDL(schema)
    arrow = pa.struct([(f.name, to_arrow_type(f.dataType)) for f in kind])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = []
            for block in blocks(t or b"" for t in column.cast(pa.binary()).to_pylist()):
                got = fn(block)
                parts.append(pa.StructArray.from_arrays([pa.array(got[f.name], f.type) for f in arrow], fields=list(arrow)))
            yield pa.concat_arrays(parts) if parts else pa.array([], arrow)

    return F.arrow_udf(run, kind).asNondeterministic()
