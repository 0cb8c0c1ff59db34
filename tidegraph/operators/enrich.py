"""Enrichment: side files shipped to every task, and concurrent per-row lookups."""

from __future__ import annotations

import concurrent.futures as cf
import itertools
import os
import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.json as pa_json
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, ship_package
from .relational import MAX_SIDE_ROWS, checked_small


def ship_side_file(spark: SparkSession, side: DataFrame, name: str,
                   max_rows: int = MAX_SIDE_ROWS) -> str:
    """Write ``side`` as one file of JSON lines and register it with every task.

    Returns the file's name; tasks open it with ``SparkFiles.get``. It is a single file,
    as clusters refuse to ship folders from a file system path.
    """
    checked_small(side, max_rows, "side file")
    ship_package(spark)
    folder = scratch_path(spark, name)
    side.select(F.to_json(F.struct(*side.columns)).alias("value")).coalesce(1).write.text(folder)
    (file,) = spark.read.text(folder).inputFiles()
    spark.sparkContext.addFile(file)
    return os.path.basename(file)


def read_side_file(name: str, schema: "pa.Schema") -> "pa.Table":
    """Inside a task: the rows of a shipped side file as an Arrow table (nulls kept)."""
    file = SparkFiles.get(name)
    if os.path.getsize(file) == 0:
        return schema.empty_table()
    return pa_json.read_json(file, parse_options=pa_json.ParseOptions(explicit_schema=schema))


def lookup_column(keys: "pa.Array", table: "pa.Table", key: str, value: str) -> "pa.Array":
    """Vectorised exact-match lookup of ``keys`` in a small side table (first match wins)."""
    idx = pc.index_in(keys, value_set=table.column(key).combine_chunks())
    return pc.take(table.column(value).combine_chunks(), idx)


def finished_lookups(pool: cf.Executor, fn: Callable, keys: list, capacity: int,
                     timeout_s: float) -> Iterator[dict[int, object]]:
    """Answers by position in ``keys``, those that are ready together at a time.

    Raises TimeoutError once a lookup has taken, or hangs for, more than ``timeout_s``.
    """

    def timed(key):
        begun = time.monotonic()
        return fn(key), time.monotonic() - begun

    todo, running = enumerate(keys), {}
    while True:
        for i, key in itertools.islice(todo, capacity - len(running)):
            running[pool.submit(timed, key)] = i
        if not running:
            return
        done, _ = cf.wait(running, timeout_s, cf.FIRST_COMPLETED)
        ready = {running.pop(f): f.result() for f in done}
        if not ready or any(seconds > timeout_s for _, seconds in ready.values()):
            raise TimeoutError(f"a lookup took longer than {timeout_s} s")
        yield {i: answer for i, (answer, _) in ready.items()}


def async_lookup(df: DataFrame, lookup: Callable[[object], object], key_col: str, out_col: str,
                 out_type: str, ordered: bool = True, capacity: int = 20,
                 timeout_s: float = 1.0, make_lookup: Callable[[], Callable] | None = None) -> DataFrame:
    """Enrich each row by a concurrent lookup of ``key_col``.

    Each distinct key of a batch is looked up once, at most ``capacity`` at a time per
    task; a lookup that raises or takes longer than ``timeout_s`` fails the task (and so
    the job). With ``ordered`` results leave in the order rows arrived within the
    partition; otherwise rows leave as soon as their key's lookup completes.
    ``make_lookup`` builds the lookup once per task (a client, a shipped table).
    """
    ship_package(df.sparkSession)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema.fields)}, `{out_col}` {out_type}"

    def run(batches: Iterator[pd.DataFrame]):
        fn = make_lookup() if make_lookup else lookup
        pool = cf.ThreadPoolExecutor(max_workers=capacity)
        try:
            for pdf in batches:
                codes, keys = pd.factorize(pdf[key_col], use_na_sentinel=False)
                keys = [None if pd.isna(k) else k for k in keys.tolist()]
                rows = np.split(np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes, minlength=len(keys)))[:-1])
                answers: dict[int, object] = {}
                for ready in finished_lookups(pool, fn, keys, capacity, timeout_s):
                    if ordered:
                        answers.update(ready)
                    else:
                        at = np.concatenate([rows[i] for i in ready])
                        yield pdf.iloc[at].assign(**{out_col: [ready[c] for c in codes[at]]})
                if ordered:
                    yield pdf.assign(**{out_col: [answers[c] for c in codes]})
        finally:
            pool.shutdown(wait=False, cancel_futures=True)  # a hanging lookup must not hold the task

    return df.mapInPandas(run, schema)
