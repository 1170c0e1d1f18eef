"""Feedback loops over DataFrames.

Spark streams are acyclic, so a loop whose step feeds some results back is run
as a sequence of batch rounds: each round applies the step to the rows fed back
by the previous one, keeps every step's output, and stops when nothing is fed
back.  Each round's fed-back rows are checkpointed to the
session's reliable checkpoint folder so lineage stays short and a lost executor
does not replay the whole loop.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.session import checkpoint_root


def iterate_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    feed_back: Callable[[DataFrame], Column],
    max_rounds: int | None = None,
) -> DataFrame:
    """Run ``step`` repeatedly; rows where ``feed_back`` holds go round again.

    Returns every step's output with ``round`` (1-based) and ``fed_back`` columns.
    With ``max_rounds``, a loop that has not ended by then raises an error.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    outputs = []
    current = df
    for r in count(1):
        if max_rounds is not None and r > max_rounds:
            raise RuntimeError(f"rows are still fed back after {max_rounds} rounds")
        stepped = step(current)
        stepped = stepped.withColumn("fed_back", F.coalesce(feed_back(stepped), F.lit(False)))
        stepped = stepped.withColumn("round", F.lit(r)).checkpoint(eager=True)
        outputs.append(stepped)
        current = stepped.where("fed_back").drop("fed_back", "round")
        if current.isEmpty():
            break
    result = outputs[0]
    for o in outputs[1:]:
        result = result.unionByName(o)
    return result


def countdown(start: str | Column) -> Column:
    """Closed form of the countdown loop: the values ``v - 1, v - 2, ...`` down to
    the first one that is not positive (one step for a start of 0 or less)."""
    v = F.col(start) if isinstance(start, str) else start
    return F.transform(F.sequence(F.lit(1), F.greatest(v, F.lit(1))), lambda i: (v - i).cast("bigint"))
