"""How many trades had no quote near them, and how many quotes no trade, per instrument and hour, while both streams run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import ordering
from .runner import cores, run_batches

HOUR_MS = 3_600_000
ROW = "side string, code string, seq long, ms long"
RESULT = "code string, hour long, trades long, unquoted_trades long, quotes long, untraded_quotes long"


def hourly_coverage(rows: DataFrame, window_ms: int) -> DataFrame:
    """Counts per ``code`` and hour; a row is alone if its window holds none of the other side. Rows with equal ``seq`` count once."""
    once = rows.dropDuplicates(["side", "code", "ms", "seq"])
    windows = once.groupBy("code", F.expr(f"ms div {window_ms}").alias("w")).agg(
        F.count(F.when(F.col("side") == "trade", 1)).alias("t"), F.count(F.when(F.col("side") == "quote", 1)).alias("q"))
    return windows.groupBy("code", F.expr(f"w * {window_ms} div {HOUR_MS} * {HOUR_MS}").alias("hour")).agg(
        F.sum("t").alias("trades"), F.sum(F.when(F.col("q") == 0, F.col("t")).otherwise(0)).alias("unquoted_trades"),
        F.sum("q").alias("quotes"), F.sum(F.when(F.col("t") == 0, F.col("q")).otherwise(0)).alias("untraded_quotes"))


def follow_coverage(trades: DataFrame, quotes: DataFrame, folder: str, late_ms: int = HOUR_MS, window_ms: int = 3_000) -> DataFrame:
    """Process what is available of two streams of ``code, seq, ms``; return the hours that have closed so far.

    ``seq`` rises with arrival. A row is late, and dropped, when it lies more than
    ``late_ms`` behind the largest time that arrived before it on its side. This
    looks at rows, not at batches, so the cuts between batches change nothing. An hour
    closes once neither side can bring another row for it; then it is written once
    and its rows are released. State, results and the place in both streams are kept
    under ``folder``; a batch that runs again replaces its own output.
    """
    spark = trades.sparkSession
    both = trades.select(F.lit("trade").alias("side"), "code", "seq", "ms").union(quotes.select(F.lit("quote").alias("side"), "code", "seq", "ms"))

    def before(name: str, batch_id: int, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{folder}/{name}/{batch_id - 1}") if batch_id else spark.createDataFrame([], schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where("ms > 0").persist()
        reached = {r["side"]: r["ms"] for r in before("reached", batch_id, "side string, ms long").collect()}  # one row for each side
        known = F.coalesce(F.when(F.col("side") == "trade", F.lit(reached.get("trade"))).otherwise(F.lit(reached.get("quote"))), F.lit(0)).cast("long")
        ranged = ordering.with_range(batch, "seq", ordering.range_width(batch, "seq"))
        seen = ordering.running_aggregate(ranged, ["side"], ["seq"], "ms", "largest", "max", inclusive=False)
        in_time = seen.where(F.greatest("largest", known) - F.col("ms") <= late_ms).select("side", "code", "seq", "ms")
        for r in batch.groupBy("side").agg(F.max("ms").alias("ms")).collect():
            reached[r["side"]] = max(r["ms"], reached.get(r["side"], 0))
        closed = (min(reached.values()) - late_ms) // HOUR_MS * HOUR_MS if len(reached) == 2 else 0
        rows = before("open", batch_id, ROW).unionByName(in_time)
        spark.createDataFrame(list(reached.items()), "side string, ms long").write.mode("overwrite").parquet(f"{folder}/reached/{batch_id}")
        hourly_coverage(rows.where(F.col("ms") < closed), window_ms).write.mode("overwrite").parquet(f"{folder}/hours/batch_id={batch_id}")
        rows.where(F.col("ms") >= closed).write.mode("overwrite").parquet(f"{folder}/open/{batch_id}")
        batch.unpersist()

    run_batches(both, handle, f"{folder}/checkpoint", "append", cores(spark))
    return spark.read.schema(RESULT).parquet(f"{folder}/hours").select(
        "code", F.timestamp_millis("hour").alias("window_start"), "trades", "unquoted_trades", "quotes", "untraded_quotes")
