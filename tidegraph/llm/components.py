"""Connected components of a link table that may hold very large components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegraph.session import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of ``links``; the component is its smallest node.

    Alternates two rewirings until nothing moves: each node hands the smallest
    node around it to its larger neighbours, then to its smaller ones. The number
    of steps grows with the logarithm of the component's size, not its diameter.
    Links with a null end are ignored, self-links and repeats do no harm.
    """
    hi, lo = F.greatest(F.col(a), F.col(b)), F.least(F.col(a), F.col(b))
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    stars = cut_lineage(ends.select(hi.alias("u"), lo.alias("v")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state[0] == 0 or state == seen:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct())
        seen = state
        around = stars.union(stars.select("v", "u"))
        least = around.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
        large = around.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"),
                                                                              F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"),
                                                                              F.col("m").alias("v"))
        stars = cut_lineage(small.union(least).distinct())
