"""When users order: visits (orders without a long pause between them) and the short windows that hold an order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from .keyed import apply_keyed
from .runner import cores, run_available
from .windows import with_event_time


def add_order(pause_ms: int, user_id: int, row: tuple, state: tuple | None):
    """Add an order to the visit; it ends when nothing follows for ``pause_ms``. Copies follow each other and count once."""
    ms, order_id, amount = row
    first, n, total, last = state or (ms, 0, 0, None)
    if order_id != last:
        n, total = n + 1, total + int(amount or 0)
    return [], (first, n, total, order_id), ms + pause_ms


def end_visit(user_id: int, deadline: int, state: tuple):
    return [(user_id, *state[:3], deadline)], None, None


def visits(orders: DataFrame, pause_ms: int = 600_000, delay: str = "1 hour") -> DataFrame:
    """``user_id, first_ms, orders, total, ended_ms`` of each visit in a live order stream, once it has ended."""
    rows = orders.selectExpr("user_id", "event_ms", "order_id", "coalesce(amount, 0) as amount")
    return apply_keyed(rows, "user_id", "event_ms", ["order_id", "amount"], partial(add_order, pause_ms), end_visit,
                       "user_id long, first_ms long, orders long, total long, ended_ms long", delay)


def follow_order_windows(orders: DataFrame, folder: str, delay: str = "1 hour") -> DataFrame:
    """``user_id, window_start, window_end`` of all closed windows of 5 seconds in which a user ordered, by SQL over the live orders.

    ``folder`` keeps them and the open ones' state, and the next call with it goes on where this one stopped.
    """
    with_event_time(orders, "event_ms", delay).createOrReplaceTempView("live_orders")
    found = orders.sparkSession.sql("""
        SELECT user_id, window.start AS window_start, window.end AS window_end
        FROM live_orders GROUP BY user_id, window(event_ts, '5 seconds')""")
    run_available(found, f"{folder}/rows", f"{folder}/checkpoint", partitions=cores(orders.sparkSession))
    return orders.sparkSession.read.schema(found.schema).parquet(f"{folder}/rows")
