"""Each user's average spend per day over a live feed, updated while the day runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_valid_utf8, strip_space
from .keyed import apply_keyed
from .runner import cores, run_available

DAY_MS = 86_400_000
EVERY = 11


def add_message(user_id: int, row: tuple, state: tuple | None):
    """Add a message to its day; every eleventh gives an early row. A second delivery follows the first at once."""
    ms, _, partition, offset, spend = row
    day, n, total, *last = state or (ms - ms % DAY_MS, 0, 0.0, None, None)
    if last == [partition, offset]:
        return [], state, day + DAY_MS - 1
    n, total = n + 1, total + spend
    early = [(user_id, day, n, total, False)] if n % EVERY == 0 else []
    return early, (day, n, total, partition, offset), day + DAY_MS - 1


def end_day(user_id: int, deadline: int, state: tuple):
    return [(user_id, *state[:3], True)], None, None


def follow_spend(log: DataFrame, folder: str, delay: str = "1 second") -> tuple[DataFrame, DataFrame]:
    """Process what is available of the ``spend_csv`` topic; return all results and all bad messages so far.

    A good message is ``user_id,spend``. Results are ``user_id, window_start, n, total,
    avg_spend, is_final``: an early row after every eleventh message of a user's day,
    and a final one once the day is over. Bad messages keep their place in the log,
    their time and their bytes; those without a value are skipped.

    One query writes both, under ``folder``, and keeps its state there too, so the next
    call goes on where this one stopped. Messages may come up to ``delay`` out of order.
    """
    spark = log.sparkSession
    parts = F.split(F.when(is_valid_utf8(F.col("value")), F.col("value").cast("string")), ",", -1)
    user, spend = strip_space(F.get(parts, 0)), strip_space(F.get(parts, 1))
    good = (F.size(parts) == 2) & user.rlike(r"\A[0-9]+\z") & user.try_cast("bigint").isNotNull() & spend.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")
    read = log.where((F.col("topic") == "spend_csv") & F.col("value").isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_ts", "value", F.coalesce(good, F.lit(False)).alias("good"),
        user.try_cast("bigint").alias("user_id"), spend.try_cast("double").alias("spend"),
        F.unix_millis("broker_ts").alias("ms"), F.unix_micros("broker_ts").alias("us"))
    days = apply_keyed(read.where("good"), "user_id", "ms", ["us", "kafka_partition", "kafka_offset", "spend"], add_message, end_day,
                       "user_id long, day long, n long, total double, is_final boolean", delay)
    bad = read.where("not good").select("kafka_partition", "kafka_offset", "broker_ts", "value", F.lit("quarantine").alias("outcome"))
    both = days.withColumn("outcome", F.lit("days")).unionByName(bad, allowMissingColumns=True)
    run_available(both, f"{folder}/rows", f"{folder}/checkpoint", partition_by=["outcome"], partitions=cores(spark))
    rows = spark.read.schema(both.schema).parquet(f"{folder}/rows")
    results = rows.where("outcome = 'days'").select(
        "user_id", F.timestamp_millis("day").alias("window_start"), "n", "total", (F.col("total") / F.col("n")).alias("avg_spend"), "is_final")
    return results, rows.where("outcome = 'quarantine'").select("kafka_partition", "kafka_offset", "broker_ts", "value").dropDuplicates(
        ["kafka_partition", "kafka_offset"])
