"""Event-time windows and watermarks over epoch-millisecond (or timestamp) columns.

Tumbling and hopping windows are computed arithmetically from the epoch, so a
window aggregate is one hash aggregate with map-side partial aggregation. The
watermark follows the arrival order: the largest event time of the rows that
arrived earlier, minus a delay; it is computed with the range-split scan of
``ordering``, so no single task sees the whole stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import hop_start_ms, tumble_start_ms
from . import ordering


def tumbling(df: DataFrame, time_ms: str, size_ms: int, start: str = "_ws") -> DataFrame:
    """Add the epoch-aligned window start (epoch ms) of each row."""
    return df.withColumn(start, tumble_start_ms(F.col(time_ms), size_ms))


def bounds(start_ms: Column, size_ms: int) -> list[Column]:
    """``window_start`` and ``window_end`` timestamps of a window given by its start."""
    return [F.timestamp_millis(start_ms).alias("window_start"),
            F.timestamp_millis(start_ms + F.lit(size_ms)).alias("window_end")]


def ts_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def tumble_ts(ts: Column, size_ms: int) -> Column:
    """Epoch-aligned window start (timestamp) for a timestamp column."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_ms * 1000)))


def hop_ts(ts: Column, size_ms: int, slide_ms: int) -> Column:
    """Window start for hopping windows whose slide is at least their size; null in the gaps."""
    us = F.unix_micros(ts)
    off = F.pmod(us, F.lit(slide_ms * 1000))
    return F.when(off < F.lit(size_ms * 1000), F.timestamp_micros(us - off))


def hop_start(time_ms: Column, size_ms: int, slide_ms: int) -> Column:
    return hop_start_ms(time_ms, size_ms, slide_ms)


def arrival_watermark(df: DataFrame, arrival: str, time_ms: str, delay_ms: int, out: str = "watermark_ms",
                      keys: Sequence[str] = (), width: int | None = None) -> DataFrame:
    """The watermark each row meets: max event time of rows that arrived before it, minus ``delay_ms``.

    Rows arriving together as identical copies count one after the other. The
    first row (per key, if ``keys`` are given) gets null.
    """
    w = width or ordering.range_width(df, arrival)
    ranged = ordering.with_range(df, arrival, w)
    scanned = ordering.running_aggregate(ranged, list(keys), [arrival], time_ms, "_max_before", "max",
                                         inclusive=False)
    return scanned.withColumn(out, F.col("_max_before") - F.lit(delay_ms)).drop("_max_before", ordering.BUCKET)


def running_max_in_arrival(df: DataFrame, arrival: str, value: str, out: str,
                           keys: Sequence[str] = (), width: int | None = None) -> DataFrame:
    """Largest ``value`` among rows that arrived up to and including each row."""
    w = width or ordering.range_width(df, arrival)
    ranged = ordering.with_range(df, arrival, w)
    return ordering.running_aggregate(ranged, list(keys), [arrival], value, out, "max").drop(ordering.BUCKET)


def is_late(window_start_ms: Column, size_ms: int, watermark_ms: Column) -> Column:
    """A window is closed for a row when its last millisecond is at or behind the watermark."""
    return F.coalesce(window_start_ms + F.lit(size_ms - 1) <= watermark_ms, F.lit(False))


def sessions(df: DataFrame, keys: Sequence[str], time_ms: str, gap_ms: int, out: str = "session_start_ms",
             width: int | None = None) -> DataFrame:
    """Start time of each row's session: a row more than ``gap_ms`` after the previous one opens a new session.

    A row exactly ``gap_ms`` later joins the session. Works on the distinct
    (key, time) pairs, then joins the session start back to the rows.
    """
    times = df.select(*keys, time_ms).distinct()
    w = width or ordering.range_width(times, time_ms)
    ranged = ordering.with_range(times, time_ms, w)
    prev = ordering.previous_values(ranged, keys, [time_ms], [time_ms], w)
    opener = F.when(F.col(f"prev_{time_ms}").isNull()
                    | (F.col(time_ms) - F.col(f"prev_{time_ms}") > F.lit(gap_ms)), F.col(time_ms))
    marked = prev.withColumn("_opens", opener)
    starts = ordering.running_aggregate(marked, keys, [time_ms], "_opens", out, "max")
    starts = starts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(time_ms).alias("_k_t"), out)
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col(time_ms) == F.col("_k_t")]
    joined = df.join(starts, cond, "inner")
    return joined.drop(*[f"_k_{k}" for k in keys], "_k_t")
