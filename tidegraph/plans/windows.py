"""Windowed jobs: tumbling, hopping and session aggregates, window buffers, SQL
tumbling windows, watermarks and the late rows they drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decode_utf8, url_path, word_tokens
from ..functions.time import parse_epoch_ms
from ..operators import relational as rel
from ..operators import windows as win
from ..session import scratch_path
from ..sources.tables import read_table

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def user_spend_daily_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average order amount per user and 24-hour UTC window, with the count and total."""
    o = read_table(spark, base_dir, "order_events").where(F.col("amount").isNotNull())
    w = win.tumbling(o, "event_ms", DAY_MS)
    agg = w.groupBy("user_id", "_ws").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast("bigint").alias("total"))
    return agg.select("user_id", *win.bounds(F.col("_ws"), DAY_MS), "n", "total",
                      (F.col("total") / F.col("n")).alias("avg_amount"))


USER_SPEND_DAILY_AVG_SQL = """
SELECT user_id, make_timestamp((event_ms - event_ms % 86400000) * 1000)::TIMESTAMPTZ AS window_start,
       make_timestamp((event_ms - event_ms % 86400000 + 86400000) * 1000)::TIMESTAMPTZ AS window_end,
       count(*) AS n, CAST(sum(amount) AS BIGINT) AS total, sum(amount) / count(*) AS avg_amount
FROM order_events WHERE amount IS NOT NULL GROUP BY ALL
"""


def sensor_window_count_bounds(spark: SparkSession, base_dir: str, size_ms: int = 10) -> DataFrame:
    """Row count per sensor and 10 ms window, with the window bounds."""
    r = win.tumbling(read_table(spark, base_dir, "sensor_readings"), "reading_ms", size_ms)
    agg = r.groupBy("sensor_id", "_ws").agg(F.count(F.lit(1)).alias("count"))
    return agg.select("sensor_id", *win.bounds(F.col("_ws"), size_ms), "count")


SENSOR_WINDOW_COUNT_BOUNDS_SQL = """
SELECT sensor_id, make_timestamp((reading_ms - reading_ms % 10) * 1000)::TIMESTAMPTZ,
       make_timestamp((reading_ms - reading_ms % 10 + 10) * 1000)::TIMESTAMPTZ, count(*)
FROM sensor_readings GROUP BY ALL
"""


def user_session_amount(spark: SparkSession, base_dir: str, gap_ms: int = 10_000) -> DataFrame:
    """Per user, sessions of orders separated by more than 10 s of quiet, with sum, count and mean."""
    o = read_table(spark, base_dir, "order_events").select("user_id", "event_ms", "amount")
    # Pre-aggregate rows at the same (user, time) so repeats and bursts shrink before the scan.
    per_time = o.groupBy("user_id", "event_ms").agg(
        F.count(F.lit(1)).alias("c"), F.count("amount").alias("ca"), F.sum("amount").alias("sa"))
    s = win.sessions(per_time, ["user_id"], "event_ms", gap_ms)
    agg = s.groupBy("user_id", "session_start_ms").agg(
        F.max("event_ms").alias("last_ms"), F.sum("c").alias("n_orders"), F.sum("ca").alias("n_amounts"),
        F.sum("sa").cast("bigint").alias("total"))
    return agg.select("user_id", F.timestamp_millis("session_start_ms").alias("session_start"),
                      F.timestamp_millis(F.col("last_ms") + gap_ms).alias("session_end"),
                      F.col("n_orders").cast("bigint").alias("n_orders"),
                      F.col("n_amounts").cast("bigint").alias("n_amounts"), "total",
                      F.when(F.col("n_amounts") > 0, F.col("total") / F.col("n_amounts")).alias("avg_amount"))


USER_SESSION_AMOUNT_SQL = """
WITH t AS (SELECT user_id, event_ms, amount, lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS prev
           FROM order_events),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ms - prev > 10000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT user_id, make_timestamp(min(event_ms) * 1000)::TIMESTAMPTZ,
       make_timestamp((max(event_ms) + 10000) * 1000)::TIMESTAMPTZ,
       count(*), count(amount), CAST(sum(amount) AS BIGINT), sum(amount) / nullif(count(amount), 0)
FROM s GROUP BY user_id, sid
"""


def usable_temperature(c=None):
    t = F.col("temperature") if c is None else c
    return t.isNotNull() & ~F.isnan(t)


def sensor_window_max(spark: SparkSession, base_dir: str, size_ms: int = 20_000) -> DataFrame:
    """Highest temperature per sensor and 20 s window (null and NaN ignored)."""
    r = read_table(spark, base_dir, "sensor_readings").where(usable_temperature())
    agg = win.tumbling(r, "reading_ms", size_ms).groupBy("sensor_id", "_ws").agg(
        F.max("temperature").alias("max_temperature"))
    return agg.select("sensor_id", *win.bounds(F.col("_ws"), size_ms), "max_temperature")


SENSOR_WINDOW_MAX_SQL = """
SELECT sensor_id, make_timestamp((reading_ms - reading_ms % 20000) * 1000)::TIMESTAMPTZ,
       make_timestamp((reading_ms - reading_ms % 20000 + 20000) * 1000)::TIMESTAMPTZ, max(temperature)
FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY ALL
"""


def order_tumble_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL over the order stream: one row per user and 5 s window in which the user ordered."""
    o = read_table(spark, base_dir, "order_events")
    o.select("user_id", F.timestamp_millis("event_ms").alias("rowtime")).createOrReplaceTempView("orders_timed")
    return spark.sql("""
        SELECT user_id, window.start AS window_start, window.end AS window_end
        FROM orders_timed GROUP BY user_id, window(rowtime, '5 seconds')""")


ORDER_TUMBLE_SQL_SQL = """
SELECT DISTINCT user_id, make_timestamp((event_ms - event_ms % 5000) * 1000)::TIMESTAMPTZ,
       make_timestamp((event_ms - event_ms % 5000 + 5000) * 1000)::TIMESTAMPTZ FROM order_events
"""


def product_tumbling_sum(spark: SparkSession, base_dir: str, size_ms: int = 20_000) -> DataFrame:
    """Order amount per product and 20 s window, with the window's first order and user."""
    o = win.tumbling(read_table(spark, base_dir, "order_events"), "event_ms", size_ms)
    agg = o.groupBy("product", "_ws").agg(
        F.sum("amount").cast("bigint").alias("total"),
        F.min_by(F.struct("order_id", "user_id"), F.col("order_id")).alias("first"))
    return agg.select("product", *win.bounds(F.col("_ws"), size_ms), "total",
                      F.col("first.order_id").alias("first_order_id"), F.col("first.user_id").alias("first_user_id"))


PRODUCT_TUMBLING_SUM_SQL = """
SELECT product, make_timestamp((event_ms - event_ms % 20000) * 1000)::TIMESTAMPTZ,
       make_timestamp((event_ms - event_ms % 20000 + 20000) * 1000)::TIMESTAMPTZ,
       CAST(sum(amount) AS BIGINT), min(order_id), arg_min(user_id, order_id)
FROM order_events GROUP BY ALL
"""


def window_rows_emit(spark: SparkSession, base_dir: str, size_ms: int = 20_000) -> DataFrame:
    """Every reading emitted with the bounds of its sensor's 20 s window."""
    r = win.tumbling(read_table(spark, base_dir, "sensor_readings"), "reading_ms", size_ms)
    return r.select("sensor_id", *win.bounds(F.col("_ws"), size_ms), "seq", "reading_ms", "temperature")


WINDOW_ROWS_EMIT_SQL = """
SELECT sensor_id, make_timestamp((reading_ms - reading_ms % 20000) * 1000)::TIMESTAMPTZ,
       make_timestamp((reading_ms - reading_ms % 20000 + 20000) * 1000)::TIMESTAMPTZ, seq, reading_ms, temperature
FROM sensor_readings
"""


def word_feed_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """(broker_ts, word) per token of the word feed, repeated deliveries kept."""
    fm = read_table(spark, base_dir, "feed_messages")
    rows = fm.where((F.col("topic") == "word_feed") & F.col("value").isNotNull())
    return rows.select("broker_ts", F.explode(word_tokens(decode_utf8(F.col("value")))).alias("word"))


_TOKENS_SQL = """
WITH t AS (SELECT epoch_us(broker_ts) AS us,
                  unnest(list_filter(regexp_split_to_array(lower(decode(value)), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
           FROM feed_messages WHERE topic = 'word_feed' AND value IS NOT NULL)
"""

def sliding_word_count(spark: SparkSession, base_dir: str, size_ms: int = 5_000, slide_ms: int = 10_000) -> DataFrame:
    """Word counts per hopping window of size 5 s starting every 10 s; tokens in the gaps are not counted."""
    t = word_feed_tokens(spark, base_dir).withColumn("window_start", win.hop_ts(F.col("broker_ts"), size_ms, slide_ms))
    agg = t.where(F.col("window_start").isNotNull()).groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))
    return agg.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {size_ms} MILLISECONDS")).alias("window_end"),
                      "word", "count")


SLIDING_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT make_timestamp(us - us % 10000000)::TIMESTAMPTZ, make_timestamp(us - us % 10000000 + 5000000)::TIMESTAMPTZ,
       word, count(*) FROM t WHERE us % 10000000 < 5000000 GROUP BY ALL
"""


def sensor_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly temperature profile per sensor with its kind and the readings above its alarm level.

    Readings are shuffled once, by (sensor, hour): redeliveries (equal seq) fall
    into the same partition, so dropping them and aggregating need no further
    exchange. The 600-row register is joined by broadcast.
    """
    r = (read_table(spark, base_dir, "sensor_readings")
         .where(usable_temperature() & (F.col("temperature") != -999.0)))
    h = win.tumbling(r, "reading_ms", HOUR_MS).repartition("sensor_id", "_ws")
    once = h.dropDuplicates(["sensor_id", "_ws", "seq"])
    sites = read_table(spark, base_dir, "sensor_sites").select("sensor_id", "kind", "alarm_c")
    j = once.join(F.broadcast(sites), "sensor_id", "left")
    agg = j.groupBy("sensor_id", "_ws", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.min("temperature").alias("min_t"), F.max("temperature").alias("max_t"),
        F.avg("temperature").alias("avg_t"), F.count(F.when(F.col("temperature") > F.col("alarm_c"), 1)).alias("n_over"))
    return agg.select("sensor_id", F.timestamp_millis("_ws").alias("window_start"), "kind", "n", "min_t", "max_t",
                      "avg_t", "n_over")


SENSOR_HOURLY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings
           WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature <> -999.0)
SELECT r.sensor_id, make_timestamp((reading_ms - reading_ms % 3600000) * 1000)::TIMESTAMPTZ AS ws, any_value(s.kind),
       count(*), min(temperature), max(temperature), avg(temperature), count(*) FILTER (WHERE temperature > s.alarm_c)
FROM r LEFT JOIN sensor_sites s ON r.sensor_id = s.sensor_id GROUP BY r.sensor_id, ws
"""


def _late_rows_dropped(df: DataFrame, arrival: str, time_ms: str, size_ms: int, delay_ms: int) -> DataFrame:
    """Rows kept by a windowed job whose watermark trails the largest earlier event time by ``delay_ms``."""
    marked = win.arrival_watermark(df, arrival, time_ms, delay_ms)
    marked = win.tumbling(marked, time_ms, size_ms)
    return marked.where(~win.is_late(F.col("_ws"), size_ms, F.col("watermark_ms")))


def page_route_hourly(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Hourly hits per route and url path, rows behind a 10-minute watermark dropped; written to a table."""
    hits = read_table(spark, base_dir, "page_hits").dropDuplicates(["seq"])
    routed = rel.route(hits, "terminal", ("web", "mobile", "cs")).withColumn("path", url_path(F.col("url")))
    kept = _late_rows_dropped(routed, "seq", "hit_ms", HOUR_MS, 600_000)
    agg = kept.groupBy("route", "path", "_ws").agg(F.count(F.lit(1)).alias("hits"))
    result = agg.select("route", "path", F.timestamp_millis("_ws").alias("window_start"), "hits")
    target = output or scratch_path(spark, "page-route-hourly")
    result.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


_WATERMARK_SQL = """
, w AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm FROM src)
, k AS (SELECT *, t - t % {size} AS ws FROM w WHERE wm IS NULL OR (t - t % {size}) + {size} - 1 > wm)
"""

PAGE_ROUTE_HOURLY_SQL = """
WITH src AS (SELECT DISTINCT ON (seq) seq, hit_ms AS t,
                    CASE WHEN terminal IN ('web', 'mobile', 'cs') THEN terminal ELSE 'main' END AS route,
                    split_part(url, '?', 1) AS path FROM page_hits)
""" + _WATERMARK_SQL.format(delay=600000, size=3600000) + """
SELECT route, path, make_timestamp(ws * 1000)::TIMESTAMPTZ, count(*) FROM k GROUP BY ALL
"""


def keyed_window_count_watermark(spark: SparkSession, base_dir: str, size_ms: int = 20_000,
                                 delay_ms: int = 10_000) -> DataFrame:
    """Per sensor, counts in 20 s windows under a 10 s watermark; rows arriving after their window closed are dropped."""
    r = read_table(spark, base_dir, "sensor_readings").select("seq", "sensor_id", "reading_ms")
    kept = _late_rows_dropped(r, "seq", "reading_ms", size_ms, delay_ms)
    agg = kept.groupBy("sensor_id", "_ws").agg(F.count(F.lit(1)).alias("count"))
    return agg.select("sensor_id", *win.bounds(F.col("_ws"), size_ms), "count")


KEYED_WINDOW_COUNT_WATERMARK_SQL = """
WITH src AS (SELECT seq, sensor_id, reading_ms AS t FROM sensor_readings)
""" + _WATERMARK_SQL.format(delay=10000, size=20000) + """
SELECT sensor_id, make_timestamp(ws * 1000)::TIMESTAMPTZ, make_timestamp((ws + 20000) * 1000)::TIMESTAMPTZ, count(*)
FROM k GROUP BY ALL
"""


def late_reading_audit(spark: SparkSession, base_dir: str, size_ms: int = 20_000, delay_ms: int = 10_000) -> DataFrame:
    """Every reading with the watermark it meets and whether a 20 s / 10 s-watermark job drops it."""
    r = read_table(spark, base_dir, "sensor_readings").select("seq", "sensor_id", "reading_ms")
    m = win.tumbling(win.arrival_watermark(r, "seq", "reading_ms", delay_ms), "reading_ms", size_ms)
    return m.select("seq", "sensor_id", "reading_ms", F.timestamp_millis("_ws").alias("window_start"),
                    "watermark_ms", win.is_late(F.col("_ws"), size_ms, F.col("watermark_ms")).alias("is_late"))


LATE_READING_AUDIT_SQL = """
WITH w AS (SELECT seq, sensor_id, reading_ms,
                  max(reading_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm
           FROM sensor_readings)
SELECT seq, sensor_id, reading_ms, make_timestamp((reading_ms - reading_ms % 20000) * 1000)::TIMESTAMPTZ, wm,
       coalesce((reading_ms - reading_ms % 20000) + 19999 <= wm, false) FROM w
"""


def watermark_progress(spark: SparkSession, base_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Event time seen so far and the watermark, along the arrival order of the readings."""
    r = read_table(spark, base_dir, "sensor_readings").select("seq", "reading_ms").dropDuplicates(["seq"])
    m = win.running_max_in_arrival(r, "seq", "reading_ms", "max_seen_ms")
    return m.select("seq", "reading_ms", "max_seen_ms", (F.col("max_seen_ms") - delay_ms).alias("watermark_ms"))


WATERMARK_PROGRESS_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) seq, reading_ms FROM sensor_readings)
SELECT seq, reading_ms, max(reading_ms) OVER (ORDER BY seq) AS m, max(reading_ms) OVER (ORDER BY seq) - 10000 FROM d
"""


def trade_monotonic_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trade stamped with the running maximum event time, so stragglers move forward."""
    t = (read_table(spark, base_dir, "trade_ticks").dropDuplicates(["seq"])
         .select("seq", "code", parse_epoch_ms(F.col("time_ms")).alias("own_ms")))
    return win.running_max_in_arrival(t, "seq", "own_ms", "stamped_ms").select("seq", "code", "own_ms", "stamped_ms")


TRADE_MONOTONIC_TIME_SQL = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, code,
                  CASE WHEN regexp_full_match(regexp_replace(time_ms, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]{1,18}')
                       THEN CAST(trim(time_ms, E' \t\n\x0B\f\r') AS BIGINT) END AS own FROM trade_ticks)
SELECT seq, code, own, max(own) OVER (ORDER BY seq) FROM d
"""


def arrival_time_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages stamped with their arrival time and a watermark one second behind it."""
    fm = read_table(spark, base_dir, "feed_messages").dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    return fm.select("topic", "kafka_partition", "kafka_offset", F.col("broker_ts").alias("arrival_ts"),
                     (F.col("broker_ts") - F.expr("INTERVAL 1 SECOND")).alias("watermark_ts"))


ARRIVAL_TIME_STAMP_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, broker_ts - INTERVAL 1 SECOND FROM feed_messages
"""
