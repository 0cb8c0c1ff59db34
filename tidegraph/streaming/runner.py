"""Running a streaming query over what is available now, into a table folder."""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame


@contextlib.contextmanager
def state_partitions(spark, n: int | None):
    """Start a stateful query with ``n`` state partitions (fixed in its checkpoint from then on)."""
    if not n:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def cores(spark) -> int:
    """One state partition per core of the cluster is the default for the jobs' stateful queries."""
    return max(1, spark.sparkContext.defaultParallelism)


def run_available(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "append",
                  fmt: str = "parquet", partition_by: list[str] | None = None, partitions: int | None = None) -> None:
    """Process everything available, commit it to ``sink`` with exactly-once file output, and stop.

    Restarting with the same ``checkpoint`` resumes after the last committed batch.
    """
    with state_partitions(stream.sparkSession, partitions):
        _run_available(stream, sink, checkpoint, output_mode, fmt, partition_by)


def _run_available(stream, sink, checkpoint, output_mode, fmt, partition_by) -> None:
    w = stream.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.trigger(availableNow=True).start(sink)
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def run_batches(stream: DataFrame, handle, checkpoint: str, output_mode: str = "update",
                partitions: int | None = None) -> None:
    """Process everything available through ``handle(batch_df, batch_id)`` and stop."""
    with state_partitions(stream.sparkSession, partitions):
        _run_batches(stream, handle, checkpoint, output_mode)


def _run_batches(stream, handle, checkpoint, output_mode) -> None:
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(handle).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
