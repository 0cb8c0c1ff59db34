"""Positions of rows in a sort order, without sorting any group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegraph.session import cut_lineage


def number_rows(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``row`` (unique, rising through the whole order), ``place`` (from 0 in its group) and ``group_rows``.

    All tasks sort one range of ``group, *order`` each, so a group with most of the
    rows is spread like any other. How many rows of a group lie in earlier ranges
    comes from a summary with one line for each group and range. Nulls come first
    and a null group is a group of its own. Equal rows get different places.
    """
    ranged = cut_lineage(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                         .withColumn("row", F.monotonically_increasing_id()))
    span = F.shiftright("row", 33)  # the upper bits hold the number of the range
    per_span = ranged.groupBy(span.alias("_span"), F.col(group).alias("_group")).agg(
        F.min("row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    same = Window.partitionBy("_group")
    earlier = same.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    per_span = per_span.select("_span", "_group", "_first", F.sum("_rows").over(same).alias("group_rows"),
                               F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return ranged.join(per_span, (span == F.col("_span")) & F.col(group).eqNullSafe(F.col("_group"))).select(
        *ranged.columns, (F.col("row") - F.col("_first") + F.col("_before")).alias("place"), "group_rows")
