"""A user's functions with state and event-time timers, for each key of a stream.

The functions see a key's rows in order of time, whatever order and batches they
arrive in, and a timer goes off between the rows it lies between. So results don't
depend on how the stream was cut.
"""

from __future__ import annotations

import bisect
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ..session import ship_package
from .stateful import STATE_STORE

# (rows for the output, the new state or None to forget the key, the next deadline in epoch ms or None)
Answer = tuple[list[tuple], tuple | None, int | None]


def take_due(key, waiting: list[tuple], state: tuple | None, deadline: int | None, passed: int,
             on_row: Callable[..., Answer], on_timer: Callable[..., Answer]) -> tuple[list[tuple], tuple]:
    """Hand a key's rows up to the time ``passed`` on one by one; return the output and what is kept."""
    waiting.sort()
    due = bisect.bisect_right(waiting, passed, key=itemgetter(0))
    out: list[tuple] = []
    for row in [*waiting[:due], None]:
        # A row exactly on the deadline comes before it.
        while deadline is not None and (deadline < row[0] if row else deadline <= passed):
            found, state, deadline = on_timer(key, deadline, state)
            out += found
        if row:
            found, state, deadline = on_row(key, row, state)
            out += found
    return out, (waiting[due:], state, deadline)


def run_share(names: list[str], output: list[str], on_row: Callable[..., Answer], on_timer: Callable[..., Answer],
              share: tuple, rows: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the rows of a share's keys until the watermark has passed them. State: waiting rows, state and deadline of each key."""
    keys = pickle.loads(held.get[0]) if held.exists else {}
    for batch in rows if not held.hasTimedOut else ():
        own = batch[names].astype(object)
        for key, *row in zip(*(own[c].where(own[c].notna(), None).tolist() for c in names)):
            keys.setdefault(key, ([], None, None))[0].append(tuple(row))
    passed = held.getCurrentWatermarkMs()
    out, kept, following = [], {}, []
    for key, (waiting, state, deadline) in keys.items():
        found, (waiting, state, deadline) = take_due(key, waiting, state, deadline, passed, on_row, on_timer)
        out += found
        if waiting or state is not None or deadline is not None:
            kept[key] = waiting, state, deadline
            following += [t for t in (deadline, waiting[0][0] if waiting else None) if t is not None]
    if kept:
        held.update((pickle.dumps(kept),))
        if following:
            held.setTimeoutTimestamp(max(1, min(following) - 1))  # goes off once the watermark is beyond it
    elif held.exists:
        held.remove()
    if out:
        yield pd.DataFrame(out, columns=output)


def apply_keyed(stream: DataFrame, key: str, time_ms: str, fields: Sequence[str], on_row: Callable[..., Answer],
                on_timer: Callable[..., Answer], output: str, delay: str, shares: int = 4096) -> DataFrame:
    """Run ``on_row(key, row, state)`` and ``on_timer(key, deadline, state)`` for each key.

    ``row`` is a tuple of ``time_ms`` and ``fields``; rows of one time come in the order
    of their fields, so the first of these must not be null where times tie. Both
    functions return rows of ``output``, the new state (a tuple, or None to
    forget it) and the next deadline, which replaces the last one (None: no timer).
    Rows more than ``delay`` late are dropped; state is None for a new key. Keys are dealt
    into ``shares`` groups that are loaded and saved together, as this costs far more than a row.
    """
    from pyspark import cloudpickle
    spark = stream.sparkSession
    ship_package(spark)
    for module in {__name__, *(getattr(f, "func", f).__module__ for f in (on_row, on_timer))} - {"__main__"}:
        # Executors may not have the modules that the functions come from.
        cloudpickle.register_pickle_by_value(sys.modules[module])
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    rows = stream.where(F.col(key).isNotNull() & F.col(time_ms).isNotNull()).select(key, time_ms, *fields)
    timed = rows.withColumn("_at", F.timestamp_millis(time_ms)).withWatermark("_at", delay)
    run = partial(run_share, [key, time_ms, *fields], StructType.fromDDL(output).names, on_row, on_timer)
    shared = timed.withColumn("_share", F.pmod(F.xxhash64(key), F.lit(shares)))
    return shared.groupBy("_share").applyInPandasWithState(run, output, "keys binary", "append", GroupStateTimeout.EventTimeTimeout)
