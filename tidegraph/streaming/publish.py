"""Publishing rows as messages: to a Kafka topic, or to a folder in the same layout."""

from __future__ import annotations

from pyspark.sql import DataFrame

from .runner import run_available


def publish(stream: DataFrame, checkpoint: str, topic: str | None = None, bootstrap_servers: str | None = None,
            folder: str | None = None) -> None:
    """Write each row (``value`` and optional ``key``) as one message.

    With ``bootstrap_servers`` the rows go to the Kafka ``topic``; otherwise to
    Parquet files in ``folder`` with the same columns.
    """
    if bootstrap_servers:
        q = (stream.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
             .option("topic", topic).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
        return
    if not folder:
        raise ValueError("give bootstrap_servers and topic, or a folder")
    run_available(stream, folder, checkpoint)
