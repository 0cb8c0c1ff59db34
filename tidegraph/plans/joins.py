"""Joins of sensor readings with the sensor register: inner and padded outer
joins, a grid of kinds by days, broadcast side lists, side files and lookups."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date_of_ms
from ..operators import enrich
from ..operators import relational as rel
from ..sources.tables import read_table


def reading_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sensor id seen in readings with its row count, repeats included."""
    return (read_table(spark, base_dir, "sensor_readings")
            .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_readings")))


def register(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_sites").select("sensor_id", "site")


def sensor_site_inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor reading counts joined to the register on the exact sensor id."""
    return reading_counts(spark, base_dir).join(register(spark, base_dir), "sensor_id", "inner") \
        .select("sensor_id", "n_readings", "site")


SENSOR_SITE_INNER_JOIN_SQL = """
SELECT r.sensor_id, r.n AS n_readings, s.site FROM
 (SELECT sensor_id, count(*) AS n FROM sensor_readings GROUP BY sensor_id) r
 JOIN sensor_sites s ON r.sensor_id = s.sensor_id
"""


def sensor_site_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sensor seen in readings, with its site, or '-' when it is not registered."""
    j = rel.padded_join(reading_counts(spark, base_dir), register(spark, base_dir), "sensor_id", "left",
                        right_fill={"site": "-"})
    return j.select("sensor_id", "n_readings", "site")


SENSOR_SITE_LEFT_JOIN_SQL = """
SELECT r.sensor_id, r.n AS n_readings, CASE WHEN s.sensor_id IS NULL THEN '-' ELSE s.site END AS site FROM
 (SELECT sensor_id, count(*) AS n FROM sensor_readings GROUP BY sensor_id) r
 LEFT JOIN sensor_sites s ON r.sensor_id = s.sensor_id
"""


def sensor_site_right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registered sensor with its reading count, 0 when it sent nothing."""
    j = rel.padded_join(reading_counts(spark, base_dir), register(spark, base_dir), "sensor_id", "right",
                        left_fill={"n_readings": 0})
    return j.select("sensor_id", F.col("n_readings").cast("bigint").alias("n_readings"), "site")


SENSOR_SITE_RIGHT_JOIN_SQL = """
SELECT s.sensor_id, coalesce(r.n, 0) AS n_readings, s.site FROM
 (SELECT sensor_id, count(*) AS n FROM sensor_readings GROUP BY sensor_id) r
 RIGHT JOIN sensor_sites s ON r.sensor_id = s.sensor_id
"""


def sensor_site_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors from readings and register; '-' for an unregistered site, 0 for no readings."""
    j = rel.padded_join(reading_counts(spark, base_dir), register(spark, base_dir), "sensor_id", "full",
                        left_fill={"n_readings": 0}, right_fill={"site": "-"})
    return j.select("sensor_id", F.col("n_readings").cast("bigint").alias("n_readings"), "site")


SENSOR_SITE_FULL_JOIN_SQL = """
SELECT coalesce(r.sensor_id, s.sensor_id) AS sensor_id, coalesce(r.n, 0) AS n_readings,
       CASE WHEN s.sensor_id IS NULL THEN '-' ELSE s.site END AS site FROM
 (SELECT sensor_id, count(*) AS n FROM sensor_readings GROUP BY sensor_id) r
 FULL JOIN sensor_sites s ON r.sensor_id = s.sensor_id
"""


def kind_day_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sensor kind crossed with every UTC day that has readings."""
    kinds = read_table(spark, base_dir, "sensor_sites").select("kind").distinct()
    days = (read_table(spark, base_dir, "sensor_readings")
            .select(utc_date_of_ms(F.col("reading_ms")).alias("day")).distinct())
    return rel.cross_pairs(days, kinds).select("kind", "day")


KIND_DAY_GRID_SQL = """
SELECT k.kind, d.day FROM (SELECT DISTINCT kind FROM sensor_sites) k,
 (SELECT DISTINCT CAST(make_timestamp(reading_ms * 1000) AS DATE) AS day FROM sensor_readings) d
"""


def broadcast_site_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with the sorted list of alarm-equipped sensor ids and whether it is one."""
    readings = read_table(spark, base_dir, "sensor_readings").select("seq", "sensor_id")
    alarm_ids = read_table(spark, base_dir, "sensor_sites").where(F.col("alarm_c").isNotNull()).select("sensor_id")
    flagged = readings.join(alarm_ids.distinct().withColumn("listed", F.lit(True)), "sensor_id", "left")
    out = rel.attach_list(flagged, alarm_ids, "sensor_id", "alarm_ids")
    return out.select("seq", "sensor_id", "alarm_ids", F.coalesce("listed", F.lit(False)).alias("has_alarm"))


BROADCAST_SITE_LIST_SQL = """
WITH ids AS (SELECT list_sort(list(sensor_id)) AS alarm_ids FROM sensor_sites WHERE alarm_c IS NOT NULL)
SELECT r.seq, r.sensor_id, coalesce(ids.alarm_ids, []::VARCHAR[]) AS alarm_ids,
       coalesce(list_contains(ids.alarm_ids, r.sensor_id), false) AS has_alarm
FROM sensor_readings r, ids
"""


def side_file_alarm_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag readings above their sensor's alarm level, the register shipped to every task as a file."""
    sites = read_table(spark, base_dir, "sensor_sites").select("sensor_id", "alarm_c")
    name = enrich.ship_side_file(spark, sites, "sensor-register")
    readings = read_table(spark, base_dir, "sensor_readings").select("seq", "sensor_id", "temperature")

    def flag(batches):
        reg = enrich.read_side_file(name, pa.schema([("sensor_id", pa.string()), ("alarm_c", pa.float64())]))
        for b in batches:
            alarm = enrich.lookup_column(b.column("sensor_id"), reg, "sensor_id", "alarm_c")
            temp = b.column("temperature")
            over = pc.if_else(pc.is_nan(temp), pa.scalar(None, pa.bool_()), pc.greater(temp, alarm))
            yield pa.RecordBatch.from_arrays(
                [b.column("seq"), b.column("sensor_id"), temp, alarm, over],
                names=["seq", "sensor_id", "temperature", "alarm_c", "over_alarm"])

    schema = "seq bigint, sensor_id string, temperature double, alarm_c double, over_alarm boolean"
    return readings.mapInArrow(flag, schema)


SIDE_FILE_ALARM_ENRICH_SQL = """
SELECT r.seq, r.sensor_id, r.temperature, s.alarm_c,
       CASE WHEN r.temperature IS NULL OR isnan(r.temperature) OR s.alarm_c IS NULL THEN NULL
            ELSE r.temperature > s.alarm_c END AS over_alarm
FROM sensor_readings r LEFT JOIN sensor_sites s ON r.sensor_id = s.sensor_id
"""


def _site_lookup(spark: SparkSession, base_dir: str):
    """A per-task lookup of a sensor's non-null site names, from the shipped register."""
    sites = read_table(spark, base_dir, "sensor_sites").select("sensor_id", "site")
    name = enrich.ship_side_file(spark, sites, "site-lookup")

    def make():
        reg = enrich.read_side_file(name, pa.schema([("sensor_id", pa.string()), ("site", pa.string())]))
        table: dict = {}
        for sid, site in zip(reg.column("sensor_id").to_pylist(), reg.column("site").to_pylist()):
            if site is not None:
                table.setdefault(sid, []).append(site)
        return lambda sensor_id: sorted(table.get(sensor_id, []))

    return make


def reading_site_lookup_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading enriched by a concurrent site lookup, results in input order."""
    readings = read_table(spark, base_dir, "sensor_readings").select("seq", "sensor_id", "reading_ms")
    # Contiguous seq ranges per task keep "input order" meaningful; a fixed task
    # count keeps the Python lookups spread even when the data is small.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered_input = readings.repartitionByRange(tasks, "seq").sortWithinPartitions("seq")
    return enrich.async_lookup(ordered_input, None, "sensor_id", "sites", "array<string>",
                               ordered=True, make_lookup=_site_lookup(spark, base_dir))


READING_SITE_LOOKUP_ORDERED_SQL = """
SELECT r.seq, r.sensor_id, r.reading_ms,
       coalesce((SELECT list_sort(list(s.site)) FROM sensor_sites s
                 WHERE s.sensor_id = r.sensor_id AND s.site IS NOT NULL), []::VARCHAR[]) AS sites
FROM sensor_readings r
"""


def reading_site_lookup_unordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same enrichment, each row released as soon as its lookup completes."""
    readings = read_table(spark, base_dir, "sensor_readings").select("seq", "sensor_id", "reading_ms")
    return enrich.async_lookup(readings, None, "sensor_id", "sites", "array<string>",
                               ordered=False, make_lookup=_site_lookup(spark, base_dir))


READING_SITE_LOOKUP_UNORDERED_SQL = READING_SITE_LOOKUP_ORDERED_SQL
