"""Batch jobs over the order, reading, tick, page-hit and message tables:
counting, grouping, top-n, projection, filtering, tagging and routing."""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decode_utf8, split_dropping_trailing
from ..operators import relational as rel
from ..sources.tables import read_table


def word_feed_lines(spark: SparkSession, base_dir: str, topic: str = "word_feed") -> DataFrame:
    """Text lines of one topic of the message log; null values skipped, repeats kept."""
    fm = read_table(spark, base_dir, "feed_messages")
    return (fm.where((F.col("topic") == topic) & F.col("value").isNotNull())
            .select("kafka_partition", "kafka_offset", decode_utf8(F.col("value")).alias("line")))


def comma_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count comma-separated pieces of the word feed, as the batch word count does."""
    lines = word_feed_lines(spark, base_dir)
    pieces = lines.select(F.explode(split_dropping_trailing(F.col("line"), ",")).alias("word"))
    return pieces.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


COMMA_WORD_COUNT_SQL = """
WITH lines AS (
  SELECT decode(value) AS line FROM feed_messages WHERE topic = 'word_feed' AND value IS NOT NULL
), parts AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS p FROM lines
)
SELECT word, count(*) AS count FROM (SELECT unnest(p) AS word FROM parts) GROUP BY word
"""


def product_amount_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total order amount per product, products grouped exactly as stored."""
    orders = read_table(spark, base_dir, "order_events")
    orders.createOrReplaceTempView("order_events_view")
    return spark.sql("SELECT product, CAST(SUM(amount) AS BIGINT) AS total "
                     "FROM order_events_view GROUP BY product")


PRODUCT_AMOUNT_SUM_SQL = """
SELECT product, CAST(SUM(amount) AS BIGINT) AS total FROM order_events GROUP BY product
"""


def distinct_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor readings with repeated rows removed (nulls and NaN compare equal)."""
    return read_table(spark, base_dir, "sensor_readings").select(
        "seq", "sensor_id", "reading_ms", "temperature").distinct()


DISTINCT_READINGS_SQL = """
SELECT DISTINCT seq, sensor_id, reading_ms, temperature FROM sensor_readings
"""


ORDER_COLUMNS = ["order_id", "user_id", "product", "amount", "event_ms"]


def first_n_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Any five orders."""
    return rel.first_n(read_table(spark, base_dir, "order_events").select(*ORDER_COLUMNS), n)


def group_first_n(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Any two orders of each user (the earliest two by order id)."""
    orders = read_table(spark, base_dir, "order_events")
    picked = rel.group_first_n(orders, ["user_id"], n, [F.col("order_id")])
    return picked.select("user_id", "order_id", "product", "amount", "event_ms")


def group_top_n(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Each user's two largest orders by amount; ties go to the smaller order id."""
    orders = read_table(spark, base_dir, "order_events")
    top = rel.group_top_n(orders, ["user_id"], n,
                          [F.col("amount").desc_nulls_last(), F.col("order_id")])
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "order_id", "amount")


GROUP_TOP_N_SQL = """
SELECT user_id, CAST(rnk AS INTEGER) AS rank, order_id, amount FROM (
  SELECT user_id, order_id, amount,
         row_number() OVER (PARTITION BY user_id ORDER BY amount DESC NULLS LAST, order_id) AS rnk
  FROM order_events) WHERE rnk <= 2
"""


def sort_within_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings sorted by sensor and time inside each partition only (no global sort)."""
    readings = read_table(spark, base_dir, "sensor_readings")
    return (readings.repartition("sensor_id")
            .sortWithinPartitions("sensor_id", "reading_ms", "seq")
            .select("sensor_id", "reading_ms", "seq", "temperature"))


def project_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order mapped to (order_id, user_id, amount + 1)."""
    o = read_table(spark, base_dir, "order_events")
    return o.select("order_id", "user_id", (F.col("amount") + 1).cast("int").alias("amount_plus_one"))


PROJECT_ROWS_SQL = """
SELECT order_id, user_id, CAST(amount + 1 AS INTEGER) AS amount_plus_one FROM order_events
"""


def filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose amount plus one exceeds five."""
    o = read_table(spark, base_dir, "order_events")
    return o.where(F.col("amount") + 1 > 5).select(*ORDER_COLUMNS)


FILTER_ROWS_SQL = """
SELECT order_id, user_id, product, amount, event_ms FROM order_events WHERE amount + 1 > 5
"""


def flat_map_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per space-separated piece of each word-feed line."""
    lines = word_feed_lines(spark, base_dir)
    return lines.select("kafka_partition", "kafka_offset",
                        F.explode(split_dropping_trailing(F.col("line"), " ")).alias("piece"))


FLAT_MAP_TOKENS_SQL = """
WITH lines AS (
  SELECT kafka_partition, kafka_offset, decode(value) AS line
  FROM feed_messages WHERE topic = 'word_feed' AND value IS NOT NULL
)
SELECT kafka_partition, kafka_offset, unnest(
  CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(line, ' '), ' ') END) AS piece FROM lines
"""


def order_tag_select(spark: SparkSession, base_dir: str, wanted: tuple[str, ...] = ("large", "refund")) -> DataFrame:
    """Tag each order (large, refund, even, odd) and keep those carrying a wanted tag."""
    o = read_table(spark, base_dir, "order_events")
    a = F.col("amount")
    tagged = rel.tag(o, {"large": a >= 100, "refund": a < 0,
                         "even": F.pmod(a, F.lit(2)) == 0, "odd": F.pmod(a, F.lit(2)) == 1})
    return rel.select_tagged(tagged, list(wanted)).select("order_id", "amount", "tags")


ORDER_TAG_SELECT_SQL = """
SELECT order_id, amount, list_filter([
    CASE WHEN amount >= 100 THEN 'large' END, CASE WHEN amount < 0 THEN 'refund' END,
    CASE WHEN amount % 2 = 0 THEN 'even' END, CASE WHEN amount % 2 <> 0 THEN 'odd' END], lambda x: x IS NOT NULL) AS tags
FROM order_events WHERE amount >= 100 OR amount < 0
"""


def typed_table_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """People records as a typed table and back; nothing changes."""
    people = read_table(spark, base_dir, "people_records")
    schema = "id string, name string, age int, ctime date"
    table = people.select("id", "name", "age", "ctime").to(spark.createDataFrame([], schema).schema)
    return table.to(spark.createDataFrame([], schema).schema)


TYPED_TABLE_ROUNDTRIP_SQL = "SELECT id, name, age, ctime FROM people_records"


def union_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades and quotes merged into one stream of rows tagged with their side."""
    t = read_table(spark, base_dir, "trade_ticks").select(F.lit("trade").alias("side"), "seq", "time_ms", "code", "value")
    q = read_table(spark, base_dir, "quote_ticks").select(F.lit("quote").alias("side"), "seq", "time_ms", "code", "value")
    return t.unionByName(q)


UNION_TICKS_SQL = """
SELECT 'trade' AS side, seq, time_ms, code, value FROM trade_ticks
UNION ALL SELECT 'quote' AS side, seq, time_ms, code, value FROM quote_ticks
"""

PAGE_ROUTES = ("web", "mobile", "cs")


def terminal_side_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page hits labelled with their output: web, mobile, cs by exact terminal, else main.

    ``terminal_outputs`` gives each route as its own DataFrame.
    """
    hits = read_table(spark, base_dir, "page_hits").select("seq", "terminal", "url", "hit_ms")
    return rel.route(hits, "terminal", PAGE_ROUTES)


def terminal_outputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The routed page hits delivered as one DataFrame per output."""
    return rel.split_routes(terminal_side_outputs(spark, base_dir), list(PAGE_ROUTES) + ["main"])


TERMINAL_SIDE_OUTPUTS_SQL = """
SELECT seq, terminal, url, hit_ms,
       CASE WHEN terminal IN ('web', 'mobile', 'cs') THEN terminal ELSE 'main' END AS route
FROM page_hits
"""


class PartitionResource(contextlib.AbstractContextManager):
    """A resource opened once per partition (a connection, a client, a model)."""

    def __enter__(self):
        self.rows = 0
        return self

    def __exit__(self, *exc):
        return False


def map_partitions_passthrough(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Page hits processed partition by partition around one shared resource, unchanged.

    Without a number of partitions, those of the scan are used, which grow with the table.
    """
    hits = read_table(spark, base_dir, "page_hits").select("seq", "terminal", "url", "hit_ms")

    def passthrough(resource, pdf):
        resource.rows += len(pdf)
        return pdf

    return rel.per_partition(hits, PartitionResource, passthrough, hits.schema, partitions)


MAP_PARTITIONS_PASSTHROUGH_SQL = "SELECT seq, terminal, url, hit_ms FROM page_hits"
