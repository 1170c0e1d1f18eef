"""State of each key that lasts from row to row, from batch to batch and over restarts.

A step function gets a key's new rows in order, with what it returned as state the last
time, and gives output rows and the next state.  Structured Streaming keeps the states
in the query's checkpoint together with the input's progress, so after a stop each row
is stepped over once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eddyline.session import ship_package

Step = Callable[[tuple | None, pd.DataFrame], tuple[pd.DataFrame, tuple]]


def _plain(values: Sequence[Any]) -> tuple:
    """The values as Python objects, which the state store takes."""
    return tuple(v.item() if hasattr(v, "item") else v for v in values)


def step_by_key(rows: DataFrame, key: str, order: Sequence[str], step: Step, output: str, state: str,
                time_ms: str | None = None, release_after_ms: int | None = None) -> DataFrame:
    """Step over a stream's rows key by key, in ``order``; the stream must arrive in that order.

    ``order`` names numbers or strings that place a row among all of its key.  A row at
    or before the last place of its key is a copy and left out.  ``output`` and ``state``
    are the types of what ``step`` returns.  With ``release_after_ms`` a key's state goes
    once the stream's watermark is that far past the key's last ``time_ms``; ``rows`` must
    then have a watermark.
    """
    order = list(order)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    held_type = ", ".join([*(f"_{c} {kinds[c]}" for c in order), state])

    def advance(_: tuple, frames: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
        if held.hasTimedOut:
            held.remove()
            return
        last, kept = None, None
        if held.exists:
            last, kept = tuple(held.get[:len(order)]), tuple(held.get[len(order):])
        new = pd.concat(list(frames)).drop_duplicates(order).sort_values(order, ignore_index=True)
        if last is not None:
            places = zip(*(new[c].tolist() for c in order))
            new = new[[p > last for p in places]].reset_index(drop=True)
        if len(new):
            made, kept = step(kept, new)
            held.update(_plain([*(new[c].iloc[-1] for c in order), *kept]))
            if release_after_ms is not None:
                due = int(new[time_ms].iloc[-1]) + release_after_ms
                held.setTimeoutTimestamp(max(due, held.getCurrentWatermarkMs() + 1))
            yield made

    ship_package(rows.sparkSession)
    timeout = GroupStateTimeout.NoTimeout if release_after_ms is None else GroupStateTimeout.EventTimeTimeout
    return rows.groupBy(key).applyInPandasWithState(advance, output, held_type, "append", timeout)
