"""Text and record jobs: tokenizing, parsing with a reject output, rendering,
time conversion, numeric derivations, JSON decoding and encoding, blank-line
filtering, and per-company link sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as js
from ..functions.records import hash_record, parse_three_fields
from ..functions.text import decode_utf8, has_visible_char, word_tokens
from ..functions.time import ms_to_ts, ts_to_ms, utc_date_of_ms
from ..sources.tables import read_table


def topic_rows(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    fm = read_table(spark, base_dir, "feed_messages")
    return fm.where(F.col("topic") == topic)


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word rows of the word feed: lower-cased, split on non-word characters, with position."""
    rows = topic_rows(spark, base_dir, "word_feed").where(F.col("value").isNotNull())
    toks = rows.select("kafka_partition", "kafka_offset",
                       F.posexplode(word_tokens(decode_utf8(F.col("value")))).alias("p", "token"))
    return toks.select("kafka_partition", "kafka_offset", (F.col("p") + 1).cast("int").alias("pos"), "token")


TOKENIZE_LINES_SQL = """
WITH t AS (
  SELECT kafka_partition, kafka_offset,
         list_filter(regexp_split_to_array(lower(decode(value)), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks
  FROM feed_messages WHERE topic = 'word_feed' AND value IS NOT NULL
)
SELECT kafka_partition, kafka_offset, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
FROM t
"""


def parse_temperature_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature CSV lines parsed into (sensor_id, time_s, temperature), with ``ok``.

    Lines that do not parse keep null fields and ok = false; ``rejected_temperature_lines``
    gives them as their own output.
    """
    rows = topic_rows(spark, base_dir, "temperature_csv")
    line = decode_utf8(F.col("value"))
    parsed = rows.select("kafka_partition", "kafka_offset", line.alias("line"),
                         parse_three_fields(line).alias("p"))
    return parsed.select("kafka_partition", "kafka_offset", "line",
                         F.col("p.id").alias("sensor_id"), F.col("p.number").alias("time_s"),
                         F.col("p.value").alias("temperature"), F.col("p.ok").alias("ok"))


def rejected_temperature_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reject output of ``parse_temperature_lines``."""
    return parse_temperature_lines(spark, base_dir).where(~F.col("ok"))


PARSE_TEMPERATURE_LINES_SQL = r"""
WITH t AS (
  SELECT kafka_partition, kafka_offset, decode(value) AS line FROM feed_messages WHERE topic = 'temperature_csv'
), p AS (
  SELECT *, CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ','), ',') END AS parts FROM t
), f AS (
  SELECT *, regexp_replace(parts[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS a,
            regexp_replace(parts[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS b,
            regexp_replace(parts[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS c FROM p
), g AS (
  SELECT *, coalesce(len(parts) = 3 AND length(a) > 0 AND regexp_full_match(b, '[+-]?[0-9]{1,18}')
                     AND regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS ok FROM f
)
SELECT kafka_partition, kafka_offset, line, CASE WHEN ok THEN a END AS sensor_id,
       CASE WHEN ok THEN CAST(b AS BIGINT) END AS time_s, CASE WHEN ok THEN CAST(c AS DOUBLE) END AS temperature, ok
FROM g
"""


def format_tick_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trade rendered as the text record time#code#value."""
    t = read_table(spark, base_dir, "trade_ticks")
    return t.select("seq", hash_record(F.col("time_ms"), F.col("code"), F.col("value")).alias("line"))


FORMAT_TICK_LINES_SQL = """
SELECT seq, coalesce(time_ms, 'null') || '#' || coalesce(code, 'null') || '#' || coalesce(CAST(value AS VARCHAR), 'null')
FROM trade_ticks
"""


def event_time_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading times as timestamps and UTC dates, and converted back to epoch milliseconds."""
    r = read_table(spark, base_dir, "sensor_readings")
    ts = ms_to_ts(F.col("reading_ms"))
    return r.select("seq", "reading_ms", ts.alias("event_ts"), utc_date_of_ms(F.col("reading_ms")).alias("event_date"),
                    ts_to_ms(ts).alias("back_ms"))


EVENT_TIME_CONVERT_SQL = """
SELECT seq, reading_ms, make_timestamp(reading_ms * 1000)::TIMESTAMPTZ AS event_ts,
       CAST(make_timestamp(reading_ms * 1000) AS DATE) AS event_date, reading_ms AS back_ms
FROM sensor_readings
"""


def derive_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ownership edge: id sum, smaller and larger id, parity and share fraction."""
    h = read_table(spark, base_dir, "holdings")
    a, b = F.col("investor_id"), F.col("investee_id")
    return h.select("investor_id", "investee_id", (a + b).alias("id_sum"), F.least(a, b).alias("low_id"),
                    F.greatest(a, b).alias("high_id"), (b % 2).alias("parity"),
                    (F.col("share_pct") / 100).alias("share_fraction"))


DERIVE_NUMERIC_SQL = """
SELECT investor_id, investee_id, investor_id + investee_id, least(investor_id, investee_id),
       greatest(investor_id, investee_id), investee_id % 2, share_pct / 100 FROM holdings
"""

READING_FIELDS = [("sensor", "string"), ("ts", "bigint"), ("temp", "double"), ("unit", "string"),
                  ("tags", "array<string>")]
READING_TAIL = [("note", "string")]
READING_NESTED = {"fw": [("ver", "string"), ("build", "int")]}


def json_decode_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading messages decoded under a fixed schema; a field of the wrong JSON type is null."""
    rows = topic_rows(spark, base_dir, "reading_json").where(F.col("value").isNotNull())
    d = js.decode_objects(rows.select("kafka_partition", "kafka_offset", "value"), "value",
                          READING_FIELDS + READING_TAIL, READING_NESTED)
    return d.select("kafka_partition", "kafka_offset", "valid", "sensor", "ts", "temp", "unit", "tags", "fw", "note")


def json_encode_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor readings as UTF-8 JSON message bytes (null fields left out, NaN as "NaN")."""
    r = read_table(spark, base_dir, "sensor_readings")
    return r.select("seq", js.encode_json(F.col("seq"), F.col("sensor_id"), F.col("reading_ms"),
                                          F.col("temperature")).alias("value"))


# White space as Java defines it: space separators other than the no-break spaces,
# plus tab, line feed, vertical tab, form feed, carriage return and U+001C..U+001F.
_JAVA_SPACE = r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"


def drop_blank_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-feed rows without null, empty or white-space-only values."""
    rows = topic_rows(spark, base_dir, "word_feed")
    text = decode_utf8(F.col("value"))
    return rows.select("kafka_partition", "kafka_offset", text.alias("value_text")) \
        .where(has_visible_char(F.col("value_text")))


DROP_BLANK_LINES_SQL = f"""
SELECT kafka_partition, kafka_offset, decode(value) AS value_text FROM feed_messages
WHERE topic = 'word_feed' AND value IS NOT NULL AND regexp_matches(decode(value), '[^{_JAVA_SPACE}]')
"""


def company_link_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: investors, investees, their overlap and difference, and incoming share."""
    h = read_table(spark, base_dir, "holdings")
    incoming = h.groupBy(F.col("investee_id").alias("company_id")).agg(
        F.array_sort(F.collect_set("investor_id")).alias("investors"), F.sum("share_pct").alias("share_in"))
    outgoing = h.groupBy(F.col("investor_id").alias("company_id")).agg(
        F.array_sort(F.collect_set("investee_id")).alias("investees"))
    j = incoming.join(outgoing, "company_id", "full")
    empty = F.array().cast("array<bigint>")
    inv = F.coalesce(F.col("investors"), empty)
    out_ = F.coalesce(F.col("investees"), empty)
    return j.select("company_id", inv.alias("investors"), out_.alias("investees"),
                    F.array_sort(F.array_intersect(inv, out_)).alias("mutual"),
                    F.array_sort(F.array_except(inv, out_)).alias("only_investors"), "share_in")


COMPANY_LINK_ARRAYS_SQL = """
WITH i AS (SELECT investee_id AS company_id, list_sort(list(DISTINCT investor_id)) AS investors,
                  sum(share_pct) AS share_in FROM holdings GROUP BY 1),
     o AS (SELECT investor_id AS company_id, list_sort(list(DISTINCT investee_id)) AS investees FROM holdings GROUP BY 1),
     j AS (SELECT coalesce(i.company_id, o.company_id) AS company_id, coalesce(investors, []::BIGINT[]) AS investors,
                  coalesce(investees, []::BIGINT[]) AS investees, share_in FROM i FULL JOIN o ON i.company_id = o.company_id)
SELECT company_id, investors, investees, list_sort(list_intersect(investors, investees)) AS mutual,
       list_sort(list_filter(investors, lambda x: NOT list_contains(investees, x))) AS only_investors, share_in FROM j
"""
