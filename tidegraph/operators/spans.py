"""Stretches of time along a key's rows: gaps without rows, and episodes in which a condition held.

Rows are cut into ranges of time, and each task walks one range of one key. What
touches a range's border is settled by a summary with two lines for each range at
most, so a key with most of the rows is no single task's work and the rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import ordering
from .ordering import BUCKET


def gaps(df: DataFrame, key: str, time_ms: str, longer_than_ms: int, width: int | None = None) -> DataFrame:
    """``key, from_ms, to_ms`` of every two successive times of a key that lie more than ``longer_than_ms`` apart."""
    rows = ordering.with_range(df.select(key, time_ms), time_ms, width or ordering.range_width(df, time_ms))
    ahead = F.lead(time_ms).over(Window.partitionBy(key, BUCKET).orderBy(time_ms))
    inside = rows.select(key, F.col(time_ms).alias("from_ms"), ahead.alias("to_ms"))
    ends = rows.groupBy(key, BUCKET).agg(F.min(time_ms).alias("_first"), F.max(time_ms).alias("from_ms"))
    between = ends.select(key, "from_ms", F.lead("_first").over(Window.partitionBy(key).orderBy(BUCKET)).alias("to_ms"))
    return inside.unionByName(between).where(F.col("to_ms") - F.col("from_ms") > longer_than_ms)


def episodes(df: DataFrame, key: str, time_ms: str, tiebreak: str, holds: Column, peak: str, width: int | None = None) -> DataFrame:
    """Longest runs of a key's successive rows for which ``holds`` is true.

    Output: ``key``, ``start`` (``tiebreak`` of the first row), ``start_ms``, ``end_ms``
    (time of the first row after the run, null if none follows), ``rows`` and ``peak``,
    the largest value of that column. Rows equal in time and ``tiebreak`` are copies
    and count once.
    """
    rows = df.select(key, time_ms, tiebreak, F.col(peak).alias("_value"), holds.alias("_holds"))
    rows = ordering.with_range(rows, time_ms, width or ordering.range_width(df, time_ms))
    along = Window.partitionBy(key, BUCKET).orderBy(time_ms, tiebreak)
    point = F.struct(F.col(time_ms).alias("ms"), F.col(tiebreak).alias("row"))
    marked = rows.select(key, BUCKET, "_value", "_holds", point.alias("_at"), F.lag(point).over(along).alias("_last_at"),
                         (F.col("_holds") != F.lag("_holds").over(along)).alias("_turns"))
    numbered = marked.withColumn("_run", F.count(F.when(F.col("_turns"), 1)).over(
        Window.partitionBy(key, BUCKET).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    fresh = F.col("_last_at").isNull() | (F.col("_last_at") != F.col("_at"))
    runs = numbered.groupBy(key, BUCKET, "_run").agg(
        F.first("_holds").alias("_holds"), F.min("_at").alias("_first"), F.count(F.when(fresh, 1)).alias("rows"), F.max("_value").alias("peak"))
    in_range = Window.partitionBy(key, BUCKET).orderBy("_run")
    runs = runs.withColumn("_next_ms", F.lead("_first.ms").over(in_range)).withColumn("_opens", F.col("_run") == 0)

    def result(found: DataFrame, end_ms: Column) -> DataFrame:
        return found.select(key, F.col("_first.row").alias("start"), F.col("_first.ms").alias("start_ms"), end_ms.alias("end_ms"), "rows", "peak")

    whole = result(runs.where("_holds and not _opens and _next_ms is not null"), F.col("_next_ms"))
    # The first and the last run of a range may go on in its neighbours.
    across = Window.partitionBy(key).orderBy("_first")
    border = runs.where("_opens or _next_ms is null").withColumn("_end", F.coalesce("_next_ms", F.lead("_first.ms").over(across)))
    continues = F.col("_holds") & F.lag("_holds").over(across) & (F.col(BUCKET) != F.lag(BUCKET).over(across))
    border = border.withColumn("_episode", F.count(F.when(~F.coalesce(continues, F.lit(False)), 1)).over(
        across.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where("_holds")
    merged = border.groupBy(key, "_episode").agg(F.min("_first").alias("_first"), F.max_by("_end", "_first").alias("_end"),
                                                 F.sum("rows").alias("rows"), F.max("peak").alias("peak"))
    return whole.unionByName(result(merged, F.col("_end")))
