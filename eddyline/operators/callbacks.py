"""User callbacks over a key's window: a two-argument fold and a whole-window function.

:func:`window_reduce` keeps the fold JVM-side: the window's rows are collected,
sorted by arrival and folded with Spark's higher-order ``aggregate``, seeded with
the first row.  It buffers one key's window, so prefer the built-in aggregates in
``eddyline.operators.aggregates`` when one fits.

:func:`window_process` hands each key's window, with its bounds, to a pandas
function, many windows per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.session import ship_package


def window_reduce(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    fields: Sequence[str],
    fold: Callable[[Column, Column], Column],
) -> DataFrame:
    """Fold each group's rows, in ``order``, with ``fold(acc, row) -> acc``.

    ``acc`` and ``row`` are structs of ``fields``; the fold must return a struct
    of the same fields and types.  One output row per group with those fields.
    """
    rows = F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *[F.col(f) for f in fields])))
    per_group = df.groupBy(*group).agg(rows.alias("_rows"))
    as_fields = F.transform("_rows", lambda r: F.struct(*[r[f].alias(f) for f in fields]))
    folded = F.aggregate(F.slice(as_fields, 2, F.size(as_fields)), as_fields[0], fold)
    return per_group.select(*group, folded.alias("_acc")).select(*group, "_acc.*")


def window_process(
    df: DataFrame,
    group: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    batched: bool = False,
    order: Sequence[str] = (),
) -> DataFrame:
    """Run ``fn`` over all rows of each group (for example a key and its window bounds).

    ``fn`` receives one group's rows as a pandas DataFrame (group columns
    included) and returns rows of ``schema``.  With ``batched=True`` it receives
    several complete groups at once and must group them itself, which lets it
    use vectorized pandas instead of one Python call per window.  Within a group, rows
    come sorted by ``order``.  Rows are hash-partitioned by the
    group and sorted within partitions, and each task walks its Arrow batches,
    calling ``fn`` once per group; a group cut by a batch boundary is held until
    the next batch.  This avoids the per-group serialization cost of
    ``applyInPandas`` when windows are many and small.
    """
    group = list(group)
    ship_package(df.sparkSession)

    runs = lambda pdf: (pdf[group] != pdf[group].shift()).any(axis=1).cumsum()

    def give(done: pd.DataFrame) -> pd.DataFrame:
        return fn(done) if batched else pd.concat([fn(g) for _, g in done.groupby(runs(done), sort=False)], ignore_index=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the last group met, which the next batch may continue
        for pdf in batches:
            if not len(pdf):
                continue
            ids = runs(pdf)
            ends = ids == ids.iloc[-1]
            if held and ends.all() and (held[-1][group].iloc[-1] == pdf[group].iloc[0]).all():
                held.append(pdf)
                continue
            done = [*held, pdf[~ends]]
            held = [pdf[ends]]
            if sum(map(len, done)):
                yield give(pd.concat(done, ignore_index=True))
        if held:
            yield give(pd.concat(held, ignore_index=True))

    return df.repartition(*group).sortWithinPartitions(*group, *order).mapInPandas(run, schema)
