"""Live forms of the windowed jobs: event time, watermark, windows that are
emitted once the watermark passes their end.

The batch jobs in ``plans.windows`` compute the same results from the whole
history; a live query agrees with them for every row that arrives within the
watermark delay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_event_time(stream: DataFrame, time_ms: str, delay: str, ts_col: str = "event_ts") -> DataFrame:
    """Declare event time (from epoch ms) and a watermark trailing the largest seen time by ``delay``."""
    return stream.withColumn(ts_col, F.timestamp_millis(time_ms)).withWatermark(ts_col, delay)


def tumbling_aggregate(stream: DataFrame, keys: Sequence[str], ts_col: str, size: str,
                       aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per key and tumbling window, emitted in append mode when the window closes."""
    g = stream.groupBy(*keys, F.window(ts_col, size).alias("w")).agg(*aggs)
    return g.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *[c for c in g.columns if c not in (*keys, "w")])


def session_aggregate(stream: DataFrame, keys: Sequence[str], ts_col: str, gap: str,
                      aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per key and session (a gap longer than ``gap`` closes it), emitted when closed."""
    g = stream.groupBy(*keys, F.session_window(ts_col, gap).alias("s")).agg(*aggs)
    return g.select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                    *[c for c in g.columns if c not in (*keys, "s")])
