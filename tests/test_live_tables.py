"""Tables kept up to date batch by batch: what a batch costs, and what it tells."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tidegraph.sources.streams import folder_stream
from tidegraph.streaming.changelog import retract_changelog

LOG = "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, key binary, value binary"
NOON = dt.datetime(2026, 3, 2, 12, 0, 0, 123456)


def test_a_batch_tells_only_what_it_changes(spark, tmp_path):
    batches = [[("x", 1.5), (None, 2.0), ("", 3.0)], [("x", 1.0)], [(None, 1.0), ("y", float("nan"))]]
    schema, last, want = "name string, amount double", {}, []
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = folder_stream(spark, str(tmp_path / "in"), spark.createDataFrame([], schema).schema)
        totals = stream.groupBy("name").agg(F.sum("amount").alias("total"), F.max(F.lit(NOON)).alias("at"))
        path = retract_changelog(totals, ["name"], str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        for name, amount in rows:
            want += [(n, False, name, str(last[name]))] if name in last else []
            last[name] = last.get(name, 0.0) + amount
            want.append((n, True, name, str(last[name])))
        written = spark.read.parquet(os.path.join(str(tmp_path / "out"), "updates", f"batch_id={n}"))
        assert written.count() == len(rows)
    got = spark.read.parquet(path).collect()
    assert sorted(((r.batch_id, r.is_add, r.name, str(r.total)) for r in got), key=str) == sorted(want, key=str)
    assert {r["at"] for r in got} == {NOON}
