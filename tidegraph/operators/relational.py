"""Relational operators: top-n per key, joins that pad missing sides, routing,
tagging, side inputs and per-partition processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from ..session import ship_package

# A side input attached to every row is broadcast; beyond this many rows the
# operators refuse rather than ship an unbounded set to every task.
MAX_SIDE_ROWS = 1_000_000


def first_n(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows. Spark stops reading once it has them (CollectLimit)."""
    return df.limit(n)


def group_first_n(df: DataFrame, keys: Sequence[str], n: int, order: Sequence[Column]) -> DataFrame:
    """``n`` rows per key (the first ones in ``order``).

    ``row_number() <= n`` is planned with a per-partition group limit before the
    shuffle, so a hot key sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)


def group_top_n(df: DataFrame, keys: Sequence[str], n: int, order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows per key by ``order``, numbered 1..n in ``rank_col``."""
    return group_first_n(df, keys, n, order).withColumnRenamed("_rank", rank_col)


def padded_join(left: DataFrame, right: DataFrame, on: str, how: str,
                left_fill: dict[str, object] | None = None,
                right_fill: dict[str, object] | None = None) -> DataFrame:
    """Equi-join on ``on`` that fills columns of a missing side with given values.

    A presence marker decides the fill, so a real null on a matched row stays
    null. The key is taken from whichever side has it.
    """
    lm = left.withColumn("_left_present", F.lit(True))
    rm = right.withColumn("_right_present", F.lit(True))
    j = lm.join(rm, on=on, how=how)
    for c, v in (left_fill or {}).items():
        j = j.withColumn(c, F.when(F.col("_left_present").isNull(), F.lit(v)).otherwise(F.col(c)))
    for c, v in (right_fill or {}).items():
        j = j.withColumn(c, F.when(F.col("_right_present").isNull(), F.lit(v)).otherwise(F.col(c)))
    return j.drop("_left_present", "_right_present")


def checked_small(df: DataFrame, max_rows: int = MAX_SIDE_ROWS, what: str = "side input") -> DataFrame:
    """Return ``df`` once its row count is known to be at most ``max_rows``."""
    n = df.count()
    if n > max_rows:
        raise ValueError(f"{what} has {n} rows, more than the {max_rows} allowed for broadcasting")
    return df


def cross_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every (left, right) pair, for grids whose output is the product itself (every kind x every day).

    Spark broadcasts a side when it is small enough and pairs up partitions otherwise.
    """
    return left.crossJoin(right)


def attach_list(df: DataFrame, side: DataFrame, value_col: str, list_col: str) -> DataFrame:
    """Attach the whole ``side`` column, sorted, as one list to every row.

    The list is part of each output row, so it is meant for small sides. Rows are
    dealt out to all tasks before they grow, as few files can hold many of them.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks).crossJoin(side.agg(F.sort_array(F.collect_list(value_col)).alias(list_col)))


def route(df: DataFrame, col: str, routes: Sequence[str], default: str = "main",
          route_col: str = "route") -> DataFrame:
    """Name each row's output: the first route equal to ``col`` exactly, else ``default``."""
    expr = F.lit(default)
    for r in reversed(list(routes)):
        expr = F.when(F.col(col) == F.lit(r), F.lit(r)).otherwise(expr)
    return df.withColumn(route_col, expr)


def split_routes(df: DataFrame, names: Sequence[str], route_col: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per named route (each a filter over the same plan)."""
    return {n: df.where(F.col(route_col) == n) for n in names}


def tag(df: DataFrame, tags: dict[str, Column], tags_col: str = "tags") -> DataFrame:
    """A list of the tag names whose condition holds, in the given order."""
    parts = [F.when(cond, F.lit(name)) for name, cond in tags.items()]
    return df.withColumn(tags_col, F.array_compact(F.array(*parts)))


def select_tagged(df: DataFrame, wanted: Sequence[str], tags_col: str = "tags") -> DataFrame:
    return df.where(F.arrays_overlap(F.col(tags_col), F.array(*[F.lit(t) for t in wanted])))


def per_partition(df: DataFrame, open_resource: Callable[[], object],
                  fn: Callable[[object, "object"], "object"], schema,
                  partitions: int | None = None) -> DataFrame:
    """Run ``fn(resource, batch)`` over each partition's Arrow batches.

    ``open_resource`` is called once per partition before its first batch and
    must return a context manager; it is closed after the last batch.
    """
    ship_package(df.sparkSession)
    src = df.repartition(partitions) if partitions else df

    def run(batches: Iterator):
        with open_resource() as resource:
            for pdf in batches:
                yield fn(resource, pdf)

    return src.mapInPandas(run, schema)
