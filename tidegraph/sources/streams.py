"""Streaming sources: a table folder replayed as a stream, and message-log topics
read from Kafka or from a dump of the log with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decode_utf8
from .tables import read_table, table_path

LOG_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "broker_ts", "key", "value"]


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream (the schema comes from the table itself)."""
    schema = read_table(spark, base_dir, name).schema
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob keeps the file source happy with a single-file table.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in a folder, read as a stream; each file is read once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """One Kafka topic from the earliest offset of every partition, in the message-log layout."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").options(**options).load())
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("broker_ts"), "key", "value")


def topic_values(log: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic with the value decoded as text (invalid bytes become U+FFFD; null stays null)."""
    return log.where(F.col("topic") == topic).select("topic", "kafka_partition", "kafka_offset",
                                                     decode_utf8(F.col("value")).alias("value_text"))
