"""Keyed state in live streams: Spark's stateful processor API with list and value state.

Rows of one key reach the processor in micro-batch chunks, unsorted. Threshold alerts
sort each chunk by the arrival column. The processors that go by event time keep rows
until the watermark has passed them, so neither their order within the delay nor the
cuts between batches change a result.
"""

from __future__ import annotations

import pickle
import sys
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType
from ..session import ship_package

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _portable_processors() -> None:
    """Send the processor classes by value: Spark also unpickles them in a driver-side
    Python process that does not see files added with ``addPyFile``."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ThresholdAlertProcessor(StatefulProcessor):
    """Per key, gathers values at or above a threshold; every ``size`` of them form one alert.

    State: the pending (arrival, value) list and the number of alerts emitted.
    Both survive restarts through the query checkpoint.
    """

    def __init__(self, threshold: int = 100, size: int = 3, arrival: str = "order_id", value: str = "amount"):
        self.threshold, self.size, self.arrival, self.value = threshold, size, arrival, value

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getListState(
            "pending", StructType([StructField("arrival", LongType()), StructField("value", IntegerType())]))
        self.count = handle.getValueState("alerts", StructType([StructField("n", IntegerType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.arrival, kind="stable")
        batch = batch[batch[self.value].notna() & (batch[self.value] >= self.threshold)]
        held = list(self.pending.get()) if self.pending.exists() else []
        n = self.count.get()[0] if self.count.exists() else 0
        out = []
        for a, v in zip(batch[self.arrival], batch[self.value]):
            held.append((int(a), int(v)))
            if len(held) == self.size:
                n += 1
                out.append((key[0], n, [x[1] for x in held], [x[0] for x in held]))
                held = []
        self.pending.clear()
        if held:
            self.pending.put(held)
        self.count.update((n,))
        if out:
            yield pd.DataFrame(out, columns=["user_id", "alert_no", "amounts", "order_ids"])

    def close(self) -> None:
        pass


ALERT_SCHEMA = "user_id bigint, alert_no int, amounts array<int>, order_ids array<bigint>"


def threshold_alert_stream(orders: DataFrame, threshold: int = 100, size: int = 3) -> DataFrame:
    """Amount alerts over a live order stream, keyed by user, with state kept in the checkpoint."""
    spark = orders.sparkSession
    ship_package(spark)
    _portable_processors()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return (orders.select("user_id", "order_id", "amount").groupBy("user_id")
            .transformWithStateInPandas(ThresholdAlertProcessor(threshold, size), ALERT_SCHEMA, "append", "none"))


class InOrderProcessor(StatefulProcessor):
    """Takes a key's rows in order of time, each once the watermark has passed it.

    Rows may come in any order and in any batches within the watermark delay. State:
    the rows that still wait. Subclasses keep what they need between two calls of
    ``take`` and leave a timer for their own deadlines.
    """

    def __init__(self, time_col: str, tiebreak: str, value_col: str):
        self.time_col, self.tiebreak, self.value_col = time_col, tiebreak, value_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", StructType([
            StructField("t", LongType()), StructField("tiebreak", LongType()), StructField("v", DoubleType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            columns = (batch[c] for c in (self.time_col, self.tiebreak, self.value_col))
            self.waiting.appendList([(int(t), int(n), float(v)) for t, n, v in zip(*columns)])
            self.handle.registerTimer(int(batch[self.time_col].min()))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs()
        held = sorted(tuple(r) for r in self.waiting.get()) if self.waiting.exists() else []
        due = [r for r in held if r[0] <= passed]
        if due:
            self.waiting.clear()
            if len(due) < len(held):
                self.waiting.put(held[len(due):])
                self.handle.registerTimer(held[len(due)][0])
        out = self.take(key[0], due, passed)
        if out:
            yield pd.DataFrame(out, columns=self.out_cols)

    def take(self, key, rows: list[tuple[int, int, float]], passed: int) -> list[tuple]:
        """Results of the next rows; no other row up to the time ``passed`` will come."""
        raise NotImplementedError

    def close(self) -> None:
        pass


class RiseAlertProcessor(InOrderProcessor):
    """Alerts when a key's value rises and then does not fall for ``hold_ms`` (event time).

    State per key: the last value, and the pending deadline with the rise that set it.
    A row exactly on the deadline can still call the alert off.
    """

    def __init__(self, key_col: str, time_col: str, tiebreak: str, value_col: str, hold_ms: int = 1_000):
        super().__init__(time_col, tiebreak, value_col)
        self.hold_ms, self.out_cols = hold_ms, [key_col, "alert_ms", "rise_ms"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.last = handle.getValueState("last", StructType([StructField("v", DoubleType())]))
        self.pending = handle.getValueState(
            "pending", StructType([StructField("deadline", LongType()), StructField("rise", LongType())]))

    def take(self, key, rows, passed):
        last = self.last.get()[0] if self.last.exists() else None
        deadline, rise = self.pending.get() if self.pending.exists() else (None, None)
        out = []
        for t, _, v in rows:
            if deadline is not None and t > deadline:
                out.append((key, deadline, rise))
                deadline = None
            if last is None or v < last:
                deadline = None
            elif v > last and deadline is None:
                deadline, rise = t + self.hold_ms, t
            last = v
        if deadline is not None and deadline <= passed:
            out.append((key, deadline, rise))
            deadline = None
        if rows:
            self.last.update((last,))
        if deadline is None:
            self.pending.clear()
        else:
            self.pending.update((deadline, rise))
            self.handle.registerTimer(deadline)
        return out


def rise_alert_stream(readings: DataFrame, delay: str, key_col: str = "sensor_id", time_col: str = "reading_ms",
                      tiebreak: str = "seq", value_col: str = "temperature", hold_ms: int = 1_000) -> DataFrame:
    """Rise alerts over a live reading stream with value state and event-time timers.

    The stream's event time is ``time_col`` (epoch ms). Results equal those of the batch
    job for rows at most ``delay`` late, however they are ordered; Spark drops later ones.
    Rows without a time or value are left out.
    """
    spark = readings.sparkSession
    ship_package(spark)
    _portable_processors()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    usable = readings.where(F.col(time_col).isNotNull() & F.col(value_col).isNotNull() & ~F.isnan(value_col))
    timed = usable.withColumn("_event_ts", F.timestamp_millis(time_col)).withWatermark("_event_ts", delay)
    schema = f"{key_col} string, alert_ms bigint, rise_ms bigint"
    return (timed.select(key_col, time_col, tiebreak, value_col, "_event_ts").groupBy(key_col)
            .transformWithStateInPandas(RiseAlertProcessor(key_col, time_col, tiebreak, value_col, hold_ms),
                                        schema, "append", "EventTime"))


class InactivityProcessor(InOrderProcessor):
    """Emits a key's running row count each time ``timeout_ms`` of event time pass without a row.

    State per key: the count (never reset) and the pending deadline. A row exactly
    on the deadline is counted first and moves it.
    """

    def __init__(self, key_col: str, time_col: str, tiebreak: str, timeout_ms: int):
        super().__init__(time_col, tiebreak, time_col)
        self.timeout_ms, self.out_cols = timeout_ms, [key_col, "emit_ms", "count"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.count = handle.getValueState("count", StructType([StructField("n", LongType())]))
        self.deadline = handle.getValueState("deadline", StructType([StructField("t", LongType())]))

    def take(self, key, rows, passed):
        n = self.count.get()[0] if self.count.exists() else 0
        deadline = self.deadline.get()[0] if self.deadline.exists() else None
        out = []
        for t, _, _ in rows:
            if deadline is not None and t > deadline:
                out.append((key, deadline, n))
            n += 1
            deadline = t + self.timeout_ms
        if deadline is not None and deadline <= passed:
            out.append((key, deadline, n))
            deadline = None
        if rows:
            self.count.update((n,))
        if deadline is None:
            self.deadline.clear()
        else:
            self.deadline.update((deadline,))
            self.handle.registerTimer(deadline)
        return out


def inactivity_stream(events: DataFrame, delay: str, key_col: str = "user_id", time_col: str = "event_ms",
                      tiebreak: str = "order_id", timeout_ms: int = 60_000) -> DataFrame:
    """Inactivity counts over a live stream with value state and event-time timers.

    Results equal those of the batch job for rows at most ``delay`` late, however they
    are ordered; Spark drops later ones. Rows without a time are left out.
    """
    spark = events.sparkSession
    ship_package(spark)
    _portable_processors()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    timed = events.where(F.col(time_col).isNotNull()).withColumn("_event_ts", F.timestamp_millis(time_col)) \
        .withWatermark("_event_ts", delay)
    key_type = dict(events.dtypes)[key_col]
    schema = f"{key_col} {key_type}, emit_ms bigint, count bigint"
    return (timed.select(key_col, time_col, tiebreak, "_event_ts").groupBy(key_col)
            .transformWithStateInPandas(InactivityProcessor(key_col, time_col, tiebreak, timeout_ms),
                                        schema, "append", "EventTime"))


def release_batches(size: int, window_ms: int, key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Release each word's occurrences in batches of ``size`` as they arrive, the rest when their window ends.

    State: how often each word has occurred in each window that is still open.
    """
    counts = pickle.loads(state.get[0]) if state.exists else {}
    arrived: Counter = Counter()
    for batch in rows if not state.hasTimedOut else ():
        arrived.update(zip(batch["start"].tolist(), batch["word"].tolist()))
    out = []
    for (start, word), n in arrived.items():
        before = counts.get((start, word), 0)
        counts[start, word] = before + n
        out += [(word, start, start + window_ms, no, size) for no in range(before // size + 1, (before + n) // size + 1)]
    passed = state.getCurrentWatermarkMs()
    still_open = {}
    for (start, word), n in counts.items():
        if start + window_ms > passed:
            still_open[start, word] = n
        elif n % size:
            out.append((word, start, start + window_ms, n // size + 1, n % size))
    if still_open:
        state.update((pickle.dumps(still_open),))
        state.setTimeoutTimestamp(min(start for start, _ in still_open) + window_ms - 1)  # goes off once the watermark is beyond it
    elif state.exists:
        state.remove()
    if out:
        yield pd.DataFrame(out, columns=["word", "start_ms", "end_ms", "batch_no", "size"])


def count_trigger_stream(tokens: DataFrame, delay: str, time_col: str = "broker_ts", size: int = 2,
                         window_ms: int = 10_000, shares: int = 256) -> DataFrame:
    """Word batches per tumbling window over a live token stream (``word`` plus a timestamp column).

    The words are dealt into ``shares`` groups, each with one state, as a call of Python for
    each word and window takes far longer than the counting.
    """
    spark = tokens.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    ms = F.unix_millis(F.col(time_col))
    windowed = tokens.withWatermark(time_col, delay).select(
        "word", time_col, (ms - F.pmod(ms, F.lit(window_ms))).alias("start"), F.pmod(F.xxhash64("word"), F.lit(shares)).alias("share"))
    out = windowed.groupBy("share").applyInPandasWithState(
        partial(release_batches, size, window_ms), "word string, start_ms bigint, end_ms bigint, batch_no int, size int",
        "counts binary", "append", GroupStateTimeout.EventTimeTimeout)
    return out.select("word", F.timestamp_millis("start_ms").alias("window_start"),
                      F.timestamp_millis("end_ms").alias("window_end"), "batch_no", "size")


class DeltaEvictProcessor(StatefulProcessor):
    """Per (key, window): buffer rows until the window ends, then drop those lying
    ``threshold`` or more below the latest arrival's value and emit the rest."""

    def __init__(self, threshold: float, window_ms: int):
        self.threshold, self.window_ms = threshold, window_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("rows", StructType([
            StructField("seq", LongType()), StructField("event_ms", LongType()), StructField("value", DoubleType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        if not self.rows.exists():
            self.handle.registerTimer(int(key[1]) + self.window_ms)
        self.rows.appendList([(int(s), int(t), float(v)) for s, t, v in zip(batch["seq"], batch["event_ms"], batch["value"])])
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        held = list(self.rows.get()) if self.rows.exists() else []
        self.rows.clear()
        if held:
            last = max(held, key=lambda r: r[0])[2]
            kept = [(int(r[0]), key[0], int(r[1]), float(r[2]), int(key[1])) for r in held
                    if not (last - r[2] >= self.threshold)]
            if kept:
                yield pd.DataFrame(kept, columns=["seq", "code", "event_ms", "value", "ws"])

    def close(self) -> None:
        pass


def delta_evict_stream(quotes: DataFrame, delay: str, threshold: float = 10.0, window_ms: int = 20_000) -> DataFrame:
    """Quote eviction per instrument and window over a live stream of (seq, code, event_ms, value)."""
    spark = quotes.sparkSession
    ship_package(spark)
    _portable_processors()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    timed = (quotes.withColumn("_event_ts", F.timestamp_millis("event_ms")).withWatermark("_event_ts", delay)
             .withColumn("ws", F.col("event_ms") - F.pmod("event_ms", F.lit(window_ms))))
    out = (timed.select("code", "ws", "seq", "event_ms", "value", "_event_ts").groupBy("code", "ws")
           .transformWithStateInPandas(DeltaEvictProcessor(threshold, window_ms),
                                       "seq long, code string, event_ms long, value double, ws long",
                                       "append", "EventTime"))
    return out.select("seq", "code", "event_ms", "value", F.timestamp_millis("ws").alias("window_start"),
                      F.timestamp_millis(F.col("ws") + window_ms).alias("window_end"))
