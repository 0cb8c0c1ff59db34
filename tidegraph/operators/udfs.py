"""User functions: per row (with one-time setup per task), per row emitting many
rows, mergeable aggregates, and whole windows or co-grouped sides.

All of them move data to Python in Arrow batches; built-in expressions are
preferred wherever they can say the same thing.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from ..session import ship_package


def python_tasks(spark) -> int:
    """Task count for a stage whose work is Python: at least one per core, so small
    inputs are not coalesced into a single Python worker."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def apply_scalar(col: Column, fn: Callable[[Any, pd.Series], pd.Series], return_type: str,
                 setup: Callable[[], Any] | None = None) -> Column:
    """A column from ``fn(context, batch)``; ``setup()`` runs once per task to build the context."""

    from pyspark.sql import SparkSession
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    @F.pandas_udf(return_type)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        context = setup() if setup else None
        for s in batches:
            yield fn(context, s)

    return run(col)


def apply_table_function(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Rows from ``fn(batch)``, which may emit any number of rows per input row."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


class Accumulator(Protocol):
    def create(self) -> Any: ...
    def add(self, acc: Any, row: dict) -> Any: ...
    def merge(self, a: Any, b: Any) -> Any: ...
    def result(self, acc: Any) -> Any: ...


def apply_aggregate(df: DataFrame, keys: Sequence[str], columns: Sequence[str], agg: Accumulator,
                    result_type: str, result_name: str = "result") -> DataFrame:
    """Aggregate each key's rows with a mergeable user accumulator.

    Every task first folds its own rows into one accumulator per key (the
    map-side combine), so only one small state per key and task is shuffled;
    the states are then merged per key and finished. A hot key costs one state
    per task, not all its rows in one place.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                k = tuple(rec[c] for c in keys)
                accs[k] = agg.add(accs[k] if k in accs else agg.create(), rec)
        if accs:
            yield pd.DataFrame([list(k) + [pickle.dumps(a)] for k, a in accs.items()], columns=keys + ["_state"])

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = agg.create()
        for blob in pdf["_state"]:
            acc = agg.merge(acc, pickle.loads(blob))
        return pd.DataFrame([[pdf[c].iloc[0] for c in keys] + [agg.result(acc)]], columns=keys + [result_name])

    states = df.select(*keys, *columns).mapInPandas(partial, f"{key_schema}, _state binary")
    return map_groups(states, keys, finish, f"{key_schema}, `{result_name}` {result_type}")


def apply_window(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``fn`` over all rows of each group (a key's window); the group is bounded by the window length."""
    return map_groups(df, keys, fn, schema)


def _walk_sorted(df: DataFrame, keys: list[str], handle: Callable[[pd.DataFrame], list], schema: str) -> DataFrame:
    """Hash-partition by ``keys``, sort inside partitions, and call ``handle`` on each
    Arrow batch's complete keys; a key cut by a batch border is carried to the next batch."""
    ship_package(df.sparkSession)
    ordered = df.repartition(python_tasks(df.sparkSession), *keys).sortWithinPartitions(*keys)
    out_cols = [f.strip().split()[0].strip("`") for f in schema.split(",")]

    def collect(outs: list) -> list[pd.DataFrame]:
        rows = [o for o in outs if isinstance(o, dict)]
        frames = [o for o in outs if isinstance(o, pd.DataFrame)]
        return frames + ([pd.DataFrame(rows, columns=out_cols)] if rows else [])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            is_last = pd.Series(True, index=pdf.index)
            for k in keys:
                v = pdf[k].iloc[-1]
                is_last &= (pdf[k] == v) | (pdf[k].isna() & pd.isna(v))
            carry, done = pdf[is_last], pdf[~is_last]
            outs = collect(handle(done)) if len(done) else []
            if outs:
                yield pd.concat(outs, ignore_index=True)[out_cols]
        if carry is not None and len(carry):
            outs = collect(handle(carry))
            if outs:
                yield pd.concat(outs, ignore_index=True)[out_cols]

    return ordered.mapInPandas(run, schema)


def map_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str) -> DataFrame:
    """``fn`` once per key over that key's rows, many keys per Python call.

    ``fn`` returns a DataFrame, or a dict for a single output row. Rows are
    hash-partitioned by the key and sorted inside each partition; only one key's
    rows are held at a time.
    """
    keys = list(keys)
    return _walk_sorted(df, keys, lambda pdf: [fn(g) for _, g in pdf.groupby(keys, sort=False, dropna=False)],
                        schema)


def apply_cogroup(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``fn(left_rows, right_rows)`` for each key present on either side (a missing side is empty).

    Both sides are tagged and unioned; each batch is split by side once and
    grouped per side, then ``fn`` runs per key.
    """
    keys = list(keys)
    lcols, rcols = list(left.columns), list(right.columns)
    tagged = (left.withColumn("_side", F.lit(0))
              .unionByName(right.withColumn("_side", F.lit(1)), allowMissingColumns=True))

    def handle(pdf: pd.DataFrame) -> list:
        side = pdf["_side"].to_numpy()
        lp, rp = pdf.loc[side == 0, lcols], pdf.loc[side == 1, rcols]
        lg = dict(iter(lp.groupby(keys, sort=False, dropna=False))) if len(lp) else {}
        rg = dict(iter(rp.groupby(keys, sort=False, dropna=False))) if len(rp) else {}
        return [fn(lg.get(k, lp.iloc[0:0]), rg.get(k, rp.iloc[0:0])) for k in dict.fromkeys([*lg, *rg])]

    return _walk_sorted(tagged, keys, handle, schema)
