"""Keys of live streams share their state: many keys must not mean as many calls of Python."""

from pyspark.sql import functions as F

from tidegraph.streaming.stateful import count_trigger_stream
from tidegraph.streaming.visits import visits


def state_rows(spark, stream, folder) -> int:
    """Run ``stream`` into ``folder`` and return the most state rows it had."""
    query = stream.writeStream.option("checkpointLocation", f"{folder}-checkpoint").trigger(availableNow=True).start(folder)
    query.awaitTermination()
    return max(p.stateOperators[0].numRowsTotal for p in query.recentProgress)


def test_words_share_their_state(spark, tmp_path):
    at = F.timestamp_seconds(1_000_000_000 + 10 * F.col("id").cast("long"))
    spark.range(600).select(F.concat(F.lit("w"), F.col("id") % 200).alias("word"), at.alias("broker_ts")).write.parquet(f"{tmp_path}/in")
    tokens = spark.readStream.schema("word string, broker_ts timestamp").parquet(f"{tmp_path}/in")
    assert state_rows(spark, count_trigger_stream(tokens, "1 second"), f"{tmp_path}/out") <= 256
    # The last two windows stay open, as the watermark is a second behind the last word.
    out = spark.read.parquet(f"{tmp_path}/out")
    assert out.count() == 598 and out.where("size = 1 and batch_no = 1").count() == 598


def test_users_share_their_state(spark, tmp_path):
    schema = "user_id long, event_ms long, order_id long, amount int"
    # One order of each of 6,000 users, then one far ahead that ends their visits.
    spark.range(6001).selectExpr("id", "if(id = 6000, 9000000000000, 1000000000000 + id)", "id", "5").toDF("user_id", "event_ms", "order_id", "amount") \
        .write.parquet(f"{tmp_path}/in")
    ended = visits(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"))
    assert state_rows(spark, ended, f"{tmp_path}/out") <= 4096
    out = spark.read.parquet(f"{tmp_path}/out")
    assert out.count() == 6000 and out.where("orders = 1 and total = 5 and ended_ms = first_ms + 600000").count() == 6000
