"""Stateful jobs in batch form: word batches per window, early session totals,
quote eviction, amount alerts, temperature rise alerts and inactivity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import parse_epoch_ms
from ..operators import alerts as al
from ..operators import spans
from ..operators import windows as win
from ..sources.tables import read_table
from .windows import word_feed_tokens


def word_count_batches(spark: SparkSession, base_dir: str, size_ms: int = 10_000, batch: int = 2) -> DataFrame:
    """Per word and 10 s window of arrival time, occurrences released in batches of two, the rest at window end."""
    t = word_feed_tokens(spark, base_dir).withColumn("window_start", win.tumble_ts(F.col("broker_ts"), size_ms))
    counts = t.groupBy("word", "window_start").agg(F.count(F.lit(1)).alias("n"))
    b = al.count_batches(counts, "n", batch)
    return b.select("word", "window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {size_ms} MILLISECONDS")).alias("window_end"),
                    "batch_no", "size")


WORD_COUNT_BATCHES_SQL = """
WITH t AS (SELECT epoch_us(broker_ts) AS us,
                  unnest(list_filter(regexp_split_to_array(lower(decode(value)), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
           FROM feed_messages WHERE topic = 'word_feed' AND value IS NOT NULL),
c AS (SELECT word, us - us % 10000000 AS ws, count(*) AS n FROM t GROUP BY ALL)
SELECT word, make_timestamp(ws)::TIMESTAMPTZ, make_timestamp(ws + 10000000)::TIMESTAMPTZ, CAST(b AS INTEGER),
       CAST(CASE WHEN b <= n // 2 THEN 2 ELSE 1 END AS INTEGER)
FROM c, LATERAL (SELECT unnest(range(1, CAST(ceil(n / 2) AS BIGINT) + 1)) AS b)
"""


def user_early_results(spark: SparkSession, base_dir: str, gap_ms: int = 10_000, every: int = 11) -> DataFrame:
    """Per user session, the running order total on every 11th order and a final total."""
    o = read_table(spark, base_dir, "order_events").select("user_id", "order_id", "event_ms", "amount")
    s = win.sessions(o, ["user_id"], "event_ms", gap_ms)
    r = al.early_results(s, ["user_id", "session_start_ms"], "order_id", "amount", every)
    return r.select("user_id", F.timestamp_millis("session_start_ms").alias("session_start"),
                    "rows_seen", "running_total", "is_final")


USER_EARLY_RESULTS_SQL = """
WITH t AS (SELECT *, lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS prev FROM order_events),
s AS (SELECT *, max(CASE WHEN prev IS NULL OR event_ms - prev > 10000 THEN event_ms END)
               OVER (PARTITION BY user_id ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS ss FROM t),
r AS (SELECT user_id, ss, row_number() OVER w AS k, coalesce(sum(amount) OVER w, 0) AS tot FROM s
      WINDOW w AS (PARTITION BY user_id, ss ORDER BY order_id ROWS UNBOUNDED PRECEDING))
SELECT user_id, make_timestamp(ss * 1000)::TIMESTAMPTZ, k, CAST(tot AS BIGINT), false FROM r WHERE k % 11 = 0
UNION ALL
SELECT user_id, make_timestamp(ss * 1000)::TIMESTAMPTZ, count(*), CAST(coalesce(sum(amount), 0) AS BIGINT), true
FROM s GROUP BY user_id, ss
"""


def quote_delta_evict(spark: SparkSession, base_dir: str, size_ms: int = 20_000, threshold: float = 10.0) -> DataFrame:
    """Per instrument and 20 s window, quotes 10 or more below the latest arrival's price are dropped."""
    q = read_table(spark, base_dir, "quote_ticks").select(
        "seq", "code", parse_epoch_ms(F.col("time_ms")).alias("event_ms"), "value")
    q = win.tumbling(q.where(F.col("event_ms").isNotNull() & F.col("value").isNotNull()), "event_ms", size_ms)
    kept = al.delta_evict(q, ["code", "_ws"], "seq", "value", threshold)
    return kept.select("seq", "code", "event_ms", "value", *win.bounds(F.col("_ws"), size_ms))


QUOTE_DELTA_EVICT_SQL = r"""
WITH p AS (SELECT seq, code, CASE WHEN regexp_full_match(regexp_replace(time_ms, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]{1,18}')
                    THEN CAST(regexp_replace(time_ms, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END AS ms, value FROM quote_ticks),
q AS (SELECT *, ms - ms % 20000 AS ws FROM p WHERE ms IS NOT NULL AND value IS NOT NULL),
l AS (SELECT *, arg_max(value, seq) OVER (PARTITION BY code, ws) AS last FROM q)
SELECT seq, code, ms, value, make_timestamp(ws * 1000)::TIMESTAMPTZ, make_timestamp((ws + 20000) * 1000)::TIMESTAMPTZ
FROM l WHERE NOT (last - value >= 10)
"""


def amount_threshold_alert(spark: SparkSession, base_dir: str, threshold: int = 100, size: int = 3) -> DataFrame:
    """Per user, every three orders of 100 or more (in arrival order) as one alert."""
    o = read_table(spark, base_dir, "order_events").where(F.col("amount") >= threshold)
    a = al.gather_alerts(o.select("user_id", "order_id", "amount"), ["user_id"], "order_id", ["amount", "order_id"], size)
    return a.select("user_id", "alert_no", F.col("amount").alias("amounts"), F.col("order_id").alias("order_ids"))


AMOUNT_THRESHOLD_ALERT_SQL = """
WITH r AS (SELECT user_id, order_id, amount, row_number() OVER (PARTITION BY user_id ORDER BY order_id) AS k
           FROM order_events WHERE amount >= 100),
c AS (SELECT user_id, CAST((k - 1) // 3 + 1 AS INTEGER) AS alert_no, list(amount ORDER BY k) AS amounts,
             list(order_id ORDER BY k) AS order_ids, count(*) AS n FROM r GROUP BY ALL)
SELECT user_id, alert_no, amounts, order_ids FROM c WHERE n = 3
"""


def temperature_rise_alert(spark: SparkSession, base_dir: str, hold_ms: int = 1_000) -> DataFrame:
    """Alert when a sensor's temperature rises and then does not fall for one second."""
    r = read_table(spark, base_dir, "sensor_readings").where(
        F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    return al.rise_alerts(r, "sensor_id", "reading_ms", "seq", "temperature", hold_ms)


def user_inactivity_count(spark: SparkSession, base_dir: str, timeout_ms: int = 60_000) -> DataFrame:
    """A user's running order count, emitted each time 60 s pass without an order."""
    o = read_table(spark, base_dir, "order_events")
    return al.inactivity_counts(o, "user_id", "event_ms", "order_id", timeout_ms)


USER_INACTIVITY_COUNT_SQL = """
WITH r AS (SELECT user_id, event_ms, row_number() OVER w AS c, lead(event_ms) OVER w AS nxt FROM order_events
           WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, order_id))
SELECT user_id, event_ms + 60000, c FROM r WHERE nxt IS NULL OR nxt > event_ms + 60000
"""


def sensor_alarm_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every episode in which a sensor stayed above its alarm level: where, from when to when, and how hot it got.

    Readings without a real temperature or from an unset clock are left out, and so
    are sensors without an alarm level.
    """
    sites = read_table(spark, base_dir, "sensor_sites").where("alarm_c is not null and not isnan(alarm_c)").select("sensor_id", "site", "alarm_c")
    readings = read_table(spark, base_dir, "sensor_readings").where(
        "temperature is not null and not isnan(temperature) and temperature != -999.0 and reading_ms > 0")
    known = readings.join(sites.drop("site"), "sensor_id")
    found = spans.episodes(known, "sensor_id", "reading_ms", "seq", F.col("temperature") > F.col("alarm_c"), "temperature")
    return found.join(sites.drop("alarm_c"), "sensor_id").select(
        F.col("start").alias("start_seq"), "sensor_id", "site", "start_ms", "end_ms", F.col("rows").alias("readings"), F.col("peak").alias("peak_t"))


SENSOR_ALARM_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT s.seq, s.sensor_id, s.reading_ms AS ms, s.temperature AS t, p.site, s.temperature > p.alarm_c AS hot
           FROM sensor_readings s JOIN sensor_sites p USING (sensor_id)
           WHERE t IS NOT NULL AND NOT isnan(t) AND t <> -999 AND reading_ms > 0 AND alarm_c IS NOT NULL AND NOT isnan(alarm_c)),
n AS (SELECT *, lead(ms) OVER w AS next_ms, row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, hot ORDER BY ms, seq) AS run
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ms, seq))
SELECT arg_min(seq, (ms, seq)), sensor_id, any_value(site), min(ms), nullif(arg_max(coalesce(next_ms, -1), (ms, seq)), -1), count(*), max(t)
FROM n WHERE hot GROUP BY sensor_id, run
"""


def sensor_silence_report(spark: SparkSession, base_dir: str, minutes: float = 1) -> DataFrame:
    """Each sensor's silences: the gaps of more than ``minutes`` between its readings. An unset clock's readings are left out."""
    readings = read_table(spark, base_dir, "sensor_readings").where("reading_ms > 0")
    return spans.gaps(readings, "sensor_id", "reading_ms", int(minutes * 60_000)).withColumn("gap_ms", F.col("to_ms") - F.col("from_ms"))


SENSOR_SILENCE_REPORT_SQL = """
SELECT sensor_id, ms, next_ms, next_ms - ms FROM (
    SELECT sensor_id, reading_ms AS ms, lead(reading_ms) OVER (PARTITION BY sensor_id ORDER BY reading_ms) AS next_ms
    FROM sensor_readings WHERE reading_ms > 0) WHERE next_ms - ms > 60000
"""
