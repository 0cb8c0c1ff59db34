"""Counts of words and of whole messages per window of arrival time, each window written once, when it closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import decode_utf8, word_tokens
from .runner import cores, run_available
from .stateful import count_trigger_stream
from .windows import tumbling_aggregate


def _follow(log: DataFrame, value: Column, name: str, size: str, folder: str, delay: str) -> DataFrame:
    messages = log.where((F.col("topic") == "word_feed") & F.col("value").isNotNull()).withWatermark("broker_ts", delay)
    counts = tumbling_aggregate(messages.select("broker_ts", value.alias(name)), [name], "broker_ts", size, [F.count(F.lit(1)).alias("count")])
    run_available(counts, f"{folder}/rows", f"{folder}/checkpoint", partitions=cores(log.sparkSession))
    return log.sparkSession.read.schema(counts.schema).parquet(f"{folder}/rows")


def follow_word_counts(log: DataFrame, folder: str, size: str = "5 seconds", delay: str = "1 second") -> DataFrame:
    """Word counts of the word feed for all windows closed so far; ``folder`` keeps them and the open ones' state.

    The next call with the same ``folder`` goes on where this one stopped.
    """
    found = _follow(log, F.explode(word_tokens(decode_utf8(F.col("value")))), "word", size, folder, delay)
    return found.select("window_start", "window_end", "word", "count")


def follow_value_counts(log: DataFrame, folder: str, size: str = "20 seconds", delay: str = "1 second") -> DataFrame:
    """Like :func:`follow_word_counts`, for each distinct message as it is."""
    return _follow(log, decode_utf8(F.col("value")), "value_text", size, folder, delay).select(
        "value_text", "window_start", "window_end", "count")


def follow_word_batches(log: DataFrame, folder: str, delay: str = "1 second") -> DataFrame:
    """Words of the feed released two at a time within 10 seconds, the odd one out when its window ends; ``folder`` as above."""
    messages = log.where((F.col("topic") == "word_feed") & F.col("value").isNotNull())
    fired = count_trigger_stream(messages.select("broker_ts", F.explode(word_tokens(decode_utf8(F.col("value")))).alias("word")), delay)
    run_available(fired, f"{folder}/rows", f"{folder}/checkpoint", partitions=cores(log.sparkSession))
    return log.sparkSession.read.schema(fired.schema).parquet(f"{folder}/rows")


WORD_COUNTS_SQL = """
WITH t AS (SELECT epoch_us(broker_ts) AS us,
                  unnest(list_filter(regexp_split_to_array(lower(decode(value)), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
           FROM feed_messages WHERE topic = 'word_feed' AND value IS NOT NULL)
SELECT make_timestamp(us - us % 5000000)::TIMESTAMPTZ, make_timestamp(us - us % 5000000 + 5000000)::TIMESTAMPTZ,
       word, count(*) FROM t GROUP BY ALL
"""

VALUE_COUNTS_SQL = """
WITH t AS (SELECT decode(value) AS v, epoch_us(broker_ts) AS us FROM feed_messages
           WHERE topic = 'word_feed' AND value IS NOT NULL)
SELECT v, make_timestamp(us - us % 20000000)::TIMESTAMPTZ, make_timestamp(us - us % 20000000 + 20000000)::TIMESTAMPTZ,
       count(*) FROM t GROUP BY ALL
"""
