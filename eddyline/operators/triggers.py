"""Delta triggers with a trailing time horizon over a per-key global window.

A key's first row is the anchor and does not fire; a later row fires when its
metric has moved more than a threshold away from the anchor, and then becomes the
anchor.  For each row the scan can also tell which row among those seen so far
with ``time > max(time so far) - horizon`` has the largest ``pick`` value (the
earliest arrived wins ties).

Whether a row fires depends on every earlier firing of its key.  A key of any size
is still scanned by many tasks at once:

1. Rows are partitioned by ranges of ``(key, order)`` and checkpointed, so that all
   tasks hold about as many rows and a large key covers several *chunks*.
2. Only keys that go over a border need more.  Each of their chunks works out what it
   makes of any anchor that comes in: the first of its running maxima that exceeds the
   anchor by the threshold fires, and what follows from there depends on that row alone.
   It also keeps the rows that may still be the best after its end.
3. These summaries are chained in order, which gives the state at the start of each chunk.
4. All chunks are scanned at once, each from its own state.

One state a chunk goes through the driver.  It holds at most one row for each
millisecond of the horizon, as no two rows of one time can both be the best later.
A task holds one chunk's metrics and the rows inside the horizon.  Keys must not be null.
"""

from __future__ import annotations

import heapq
import pickle
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddyline.operators.ordered import CHUNK
from eddyline.session import checkpoint_root, ship_package

# A row inside the horizon: minus its pick value, its number in arrival order, its time, its carried columns.
Seen = tuple[Any, int, Any, tuple]


def _ddl(schema: T.StructType, names: Sequence[str], rename: dict[str, str] | None = None) -> list[str]:
    rename = rename or {}
    by_name = {f.name: f.dataType for f in schema.fields}
    return [f"`{rename.get(n, n)}` {by_name[n].simpleString()}" for n in names]


def anchor_steps(values: Sequence[Any], threshold: float) -> list[tuple[Any, Any]]:
    """What ``values``, in order, make of an anchor that comes in.

    Gives ``(maximum, anchor after the last value)``, largest maximum first, for the running
    maxima of ``values``; `anchor_after` looks an anchor up.  Neighbours with the same outcome are one.
    """
    steps: list[tuple[Any, Any]] = []
    for v in reversed(values):
        if v != v:  # a missing value never fires
            continue
        after = anchor_after(steps, v, threshold)
        while steps and steps[-1][0] <= v:
            steps.pop()
        steps.append((v, after))
    return [s for i, s in enumerate(steps) if i == 0 or s[1] != steps[i - 1][1]]


def anchor_after(steps: list[tuple[Any, Any]], anchor: Any, threshold: float) -> Any:
    """The anchor that ``steps`` leave: that of the smallest maximum that fires, or ``anchor`` itself."""
    firing = bisect_left(steps, True, key=lambda s: not s[0] - anchor > threshold)
    return steps[firing - 1][1] if firing else anchor


def still_best(seen: Iterable[Seen], floor: Any) -> list[Seen]:
    """Rows later than ``floor`` that may be the best at some time: no better row lasts as long."""
    kept = []
    for row in sorted(seen, key=lambda s: s[:2]):
        if row[2] > floor:
            kept.append(row)
            floor = row[2]
    return kept


def _before(seen: list[Seen]) -> list[Seen]:
    """The same rows, numbered as arrived before row 0."""
    return [(pick, i - len(seen), at, carried) for i, (pick, _, at, carried) in enumerate(seen)]


def delta_trigger_scan(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    metric: str,
    threshold: float,
    direction: str = "rise",
    ids: Sequence[str] = (),
    time: str | None = None,
    horizon_ms: int | None = None,
    pick: str | None = None,
    carry: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Run the delta trigger (and optionally the trailing best-row search) per key.

    Output: ``ids``, ``key``, ``anchor_before`` (the anchor's metric before the
    row, null for the key's first row) and ``fires``.  With ``time``, ``horizon_ms``
    and ``pick``, also ``best_<c>`` for each ``c`` in ``carry``: the carried
    columns of the trailing best row.  ``direction`` is ``"rise"``
    (``metric - anchor > threshold``) or ``"fall"`` (``anchor - metric > threshold``).
    ``threshold`` must not be negative.
    """
    if direction not in ("rise", "fall"):
        raise ValueError("direction must be 'rise' or 'fall'")
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    with_best = time is not None and horizon_ms is not None and pick is not None
    ids, carry, order = list(ids), list(carry), list(order)
    schema = df.schema
    out_fields = _ddl(schema, [*ids, key]) + [
        f"anchor_before {dict((f.name, f.dataType) for f in schema.fields)[metric].simpleString()}",
        "fires boolean",
    ]
    if with_best:
        out_fields += _ddl(schema, carry, {c: f"best_{c}" for c in carry})
    need = list(dict.fromkeys([*ids, key, *order, metric, *([time, pick] if with_best else []), *carry]))
    sign = 1 if direction == "rise" else -1

    def seen_rows(pdf: pd.DataFrame, arrival: int) -> list[Seen]:
        carried = zip(*[pdf[c].tolist() for c in carry]) if carry else [()] * len(pdf)
        return [(-p, arrival + i, t, c) for i, (p, t, c) in enumerate(zip(pdf[pick].tolist(), pdf[time].tolist(), carried))]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each key of a chunk: its first metric, anchor steps, largest time and rows that may still be best."""
        cur, chunk, values, latest, seen, arrival = None, None, [], None, [], 0

        def summary() -> pd.DataFrame:
            made = pickle.dumps((values[0], anchor_steps(values, threshold), latest, seen))
            return pd.DataFrame({key: [cur], CHUNK: [chunk], "part": [made]})

        for pdf in batches:
            for k, rows in pdf.groupby(key, sort=False):
                if values and k != cur:
                    yield summary()
                    values, latest, seen, arrival = [], None, [], 0
                cur, chunk = k, int(rows[CHUNK].iat[0])
                values += (sign * rows[metric]).tolist()
                if with_best:
                    top = rows[time].max()
                    latest = top if latest is None else max(latest, top)
                    live = rows[rows[time] > latest - horizon_ms]
                    seen = still_best([*seen, *seen_rows(live, arrival)], latest - horizon_ms)
                    arrival += len(rows)
        if values:
            yield summary()

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The state at the start of each chunk that continues a key: anchor, largest time and rows that may still be best."""
        cur, anchor, latest, seen = None, None, None, []
        for pdf in batches:
            states = []
            for k, part in zip(pdf[key].tolist(), pdf["part"]):
                first, steps, top, new = pickle.loads(part)
                if k != cur:
                    cur, anchor, latest, seen = k, first, top, []
                    states.append(None)
                else:
                    states.append(pickle.dumps((sign * anchor, latest, seen)))
                anchor = anchor_after(steps, anchor, threshold)
                if with_best:
                    latest = max(latest, top)
                    seen = still_best([*_before(seen), *new], latest - horizon_ms)
            yield pdf[[key, CHUNK]].assign(state=states)

    ship_package(df.sparkSession)
    checkpoint_root(df.sparkSession)
    place = [F.col(c) for c in (key, *order)]
    parts = df.select(*need)
    parts = parts.repartitionByRange(num_partitions, *place) if num_partitions else parts.repartitionByRange(*place)
    rows = parts.sortWithinPartitions(*place).withColumn(CHUNK, F.spark_partition_id()).checkpoint()

    # A key that goes over a border is the first or last of two chunks at least.
    ends = rows.groupBy(CHUNK).agg(F.array_distinct(F.array(F.min(key), F.max(key))).alias("ends"))
    over = ends.select(F.explode("ends").alias(key)).groupBy(key).count().where("count > 1")
    split = [r[0] for r in over.collect()]
    states: dict[tuple[Any, int], bytes] = {}
    if split:
        kinds = ", ".join(_ddl(schema, [key]))
        summaries = rows.where(F.col(key).isin(split)).mapInPandas(summarize, f"{kinds}, {CHUNK} int, part binary")
        chained = summaries.repartition(key).sortWithinPartitions(key, CHUNK).mapInPandas(chain, f"{kinds}, {CHUNK} int, state binary")
        states = {(r[0], r[1]): bytes(r[2]) for r in chained.where("state is not null").collect()}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sentinel = object()
        cur = sentinel
        anchor = None
        heap: list = []
        max_t = None
        arrival = 0
        compact_at = 1024
        for pdf in batches:
            n = len(pdf)
            keys = pdf[key].tolist()
            vals = pdf[metric].tolist()
            anchors_out: list = [None] * n
            fires_out = [False] * n
            if with_best:
                new = seen_rows(pdf, arrival)
                arrival += n
                best_out: list = [None] * n
            for i in range(n):
                k = keys[i]
                if cur is sentinel or k != cur:
                    cur, anchor, heap, max_t, compact_at = k, None, [], None, 1024
                    held = states.get((k, int(pdf[CHUNK].iat[i])))
                    if held:
                        anchor, max_t, heap = pickle.loads(held)
                        heap = _before(heap)
                v = vals[i]
                if anchor is None:
                    anchor = v
                else:
                    anchors_out[i] = anchor
                    if sign * (v - anchor) > threshold:
                        fires_out[i] = True
                        anchor = v
                if with_best:
                    t = new[i][2]
                    max_t = t if max_t is None or t > max_t else max_t
                    heapq.heappush(heap, new[i])
                    floor_t = max_t - horizon_ms
                    while heap[0][2] <= floor_t:
                        heapq.heappop(heap)
                    if len(heap) > compact_at:
                        heap = still_best(heap, floor_t)
                        compact_at = max(1024, 2 * len(heap))
                    best_out[i] = heap[0][3]
            out = {c: pdf[c] for c in [*ids, key]}
            out["anchor_before"] = pd.Series(anchors_out, dtype=object)
            out["fires"] = pd.Series(fires_out, dtype=bool)
            if with_best:
                for j, c in enumerate(carry):
                    out[f"best_{c}"] = pd.Series([b[j] for b in best_out], dtype=object)
            yield pd.DataFrame(out)

    return rows.mapInPandas(scan, ", ".join(out_fields))
