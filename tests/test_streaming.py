"""Live window queries against the batch jobs, on replayed files.

Each replay ends with a closing row far in the future (made up for the test) so
the watermark passes every real window; it is filtered from the results.
"""

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidegraph.plans import windows
from tidegraph.streaming import windows as live
from tidegraph.streaming.runner import run_available

FAR = 4_102_444_800_000  # 2100-01-01, a closing time later than any real row


def replay(spark, rows_table, folder):
    """Write the real rows as one file, and the closing row as a second file."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(rows_table, os.path.join(folder, "part-0.parquet"))
    closing = rows_table.slice(0, 1).to_pylist()[0]
    closing.update(event_ms=FAR)
    pq.write_table(pa.Table.from_pylist([closing], schema=rows_table.schema), os.path.join(folder, "part-1.parquet"))
    return spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", 1).parquet(folder)


def replay_late(spark, rows, times_ms, closing, folder, late_ms=600_000, batches=4):
    """The rows in several batches, each row up to ``late_ms`` after its time, and a closing row in one more."""
    rng = random.Random(5)
    arrival = [t + rng.randrange(late_ms) for t in times_ms]
    order = sorted(range(len(arrival)), key=arrival.__getitem__)
    step = -(-len(order) // batches)
    parts = [rows.take(order[i:i + step]) for i in range(0, len(order), step)]
    parts.append(pa.Table.from_pylist([closing], schema=rows.schema))
    os.makedirs(folder)
    for k, part in enumerate(parts):
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))  # files are read in the order of their time
    return spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_live_tumbling_sum_matches_batch(spark, sf001):
    orders = pq.read_table(os.path.join(sf001, "order_events.parquet"))
    base = tempfile.mkdtemp(prefix="replay-")
    s = live.with_event_time(replay(spark, orders, os.path.join(base, "in")), "event_ms", "10 seconds")
    agg = live.tumbling_aggregate(s, ["product"], "event_ts", "20 seconds",
                                  [F.sum("amount").cast("bigint").alias("total"),
                                   F.min_by(F.struct("order_id", "user_id"), "order_id").alias("first")])
    run_available(agg, os.path.join(base, "out"), os.path.join(base, "ck"))
    got = (spark.read.parquet(os.path.join(base, "out")).where(F.col("window_start") < F.timestamp_millis(F.lit(FAR)))
           .select("product", "window_start", "window_end", "total", "first.order_id", "first.user_id"))
    want = windows.product_tumbling_sum(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_live_sessions_match_batch(spark, sf001):
    orders = pq.read_table(os.path.join(sf001, "order_events.parquet"))
    base = tempfile.mkdtemp(prefix="replay-")
    s = live.with_event_time(replay(spark, orders, os.path.join(base, "in")), "event_ms", "10 seconds")
    agg = live.session_aggregate(s, ["user_id"], "event_ts", "10 seconds",
                                 [F.count(F.lit(1)).alias("n_orders"), F.count("amount").alias("n_amounts"),
                                  F.sum("amount").cast("bigint").alias("total")])
    run_available(agg, os.path.join(base, "out"), os.path.join(base, "ck"))
    got = (spark.read.parquet(os.path.join(base, "out"))
           .where(F.col("session_start") < F.timestamp_millis(F.lit(FAR)))
           .select("user_id", "session_start", "session_end", "n_orders", "n_amounts", "total"))
    want = windows.user_session_amount(spark, sf001).drop("avg_amount")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_live_rise_alerts_match_batch(spark, sf001):
    from tidegraph.operators.alerts import rise_alerts
    from tidegraph.streaming.stateful import rise_alert_stream
    # Readings stamped at the epoch itself are behind a live query's initial
    # watermark and are dropped as late, so both sides leave them out.
    readings = pq.read_table(os.path.join(sf001, "sensor_readings.parquet")).filter(
        pa.compute.greater(pa.compute.field("reading_ms"), 0))
    base = tempfile.mkdtemp(prefix="replay-")
    # A made-up closing reading far in the future moves the watermark past every deadline.
    closing = {"seq": 2**62, "sensor_id": "closing", "reading_ms": FAR, "temperature": 0.0}
    s = replay_late(spark, readings, readings["reading_ms"].to_pylist(), closing, os.path.join(base, "in"))
    run_available(rise_alert_stream(s, "10 minutes"), os.path.join(base, "out"), os.path.join(base, "ck"))
    got = spark.read.parquet(os.path.join(base, "out")).where("sensor_id <> 'closing'")
    batch = spark.read.parquet(os.path.join(base, "in")).where(
        "sensor_id <> 'closing' AND temperature IS NOT NULL AND NOT isnan(temperature)")
    want = rise_alerts(batch, "sensor_id", "reading_ms", "seq", "temperature", 1_000)
    missing = want.exceptAll(got).collect()
    assert got.exceptAll(want).count() == 0 and not missing, missing


def test_live_inactivity_counts_match_batch(spark, sf001):
    from tidegraph.operators.alerts import inactivity_counts
    from tidegraph.streaming.stateful import inactivity_stream
    orders = pq.read_table(os.path.join(sf001, "order_events.parquet")).filter(
        pa.compute.greater(pa.compute.field("event_ms"), 0))
    base = tempfile.mkdtemp(prefix="replay-")
    # A made-up closing order of a made-up user, far in the future.
    closing = {"order_id": 2**62, "user_id": -1, "product": None, "amount": None, "event_ms": FAR}
    s = replay_late(spark, orders, orders["event_ms"].to_pylist(), closing, os.path.join(base, "in"))
    run_available(inactivity_stream(s, "10 minutes"), os.path.join(base, "out"), os.path.join(base, "ck"))
    got = spark.read.parquet(os.path.join(base, "out")).where("user_id <> -1")
    want = inactivity_counts(spark.read.parquet(os.path.join(base, "in")).where("event_ms < %d" % FAR), "user_id",
                             "event_ms", "order_id", 60_000)
    missing = want.exceptAll(got).collect()
    assert got.exceptAll(want).count() == 0 and not missing, missing[:5]


def test_live_count_trigger_matches_batch(spark, sf001):
    import datetime as dt
    from tidegraph.functions.text import decode_utf8, word_tokens
    from tidegraph.plans import alerts
    from tidegraph.streaming.stateful import count_trigger_stream
    log = pq.read_table(os.path.join(sf001, "feed_messages.parquet"))
    base = tempfile.mkdtemp(prefix="replay-")
    folder = os.path.join(base, "in")
    os.makedirs(folder)
    pq.write_table(log, os.path.join(folder, "part-0.parquet"))
    # A made-up closing message far in the future fires every window-end timer.
    closing = pa.Table.from_pylist([{"topic": "word_feed", "kafka_partition": 0, "kafka_offset": 2**62,
                                     "broker_ts": dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc),
                                     "key": None, "value": b"closing"}], schema=log.schema)
    pq.write_table(closing, os.path.join(folder, "part-1.parquet"))
    s = spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", 1).parquet(folder)
    tokens = s.where((F.col("topic") == "word_feed") & F.col("value").isNotNull()).select(
        "broker_ts", F.explode(word_tokens(decode_utf8(F.col("value")))).alias("word"))
    run_available(count_trigger_stream(tokens, "1 second"), os.path.join(base, "out"), os.path.join(base, "ck"))
    got = spark.read.parquet(os.path.join(base, "out")).where("word <> 'closing'")
    want = alerts.word_count_batches(spark, sf001)
    missing = want.exceptAll(got).collect()
    assert got.exceptAll(want).count() == 0 and not missing, missing[:5]


def test_live_delta_evict_matches_batch(spark, sf001):
    from tidegraph.functions.time import parse_epoch_ms
    from tidegraph.plans import alerts
    from tidegraph.streaming.stateful import delta_evict_stream
    quotes = pq.read_table(os.path.join(sf001, "quote_ticks.parquet"))
    base = tempfile.mkdtemp(prefix="replay-")
    # A made-up closing quote far in the future fires every window-end timer.
    closing = {"seq": 2**62, "time_ms": str(FAR), "code": "closing", "value": 1.0}
    times = [int(t) if t and t.strip().isdigit() else 0 for t in quotes["time_ms"].to_pylist()]
    s = replay_late(spark, quotes, times, closing, os.path.join(base, "in"))
    parsed = s.select("seq", "code", parse_epoch_ms(F.col("time_ms")).alias("event_ms"), "value").where(
        "event_ms IS NOT NULL AND event_ms > 0 AND value IS NOT NULL")
    run_available(delta_evict_stream(parsed, "10 minutes"), os.path.join(base, "out"), os.path.join(base, "ck"))
    got = spark.read.parquet(os.path.join(base, "out")).where("code <> 'closing'")
    want = alerts.quote_delta_evict(spark, sf001).where("event_ms > 0")
    missing = want.exceptAll(got).collect()
    assert got.exceptAll(want).count() == 0 and not missing, missing[:5]
