"""Keyed, order-dependent operators in batch form: count-based batches, early
results, delta eviction, threshold alerts, rise alerts and inactivity counts.

Each is written with aggregates and the range-split ordered scans of
``ordering``, so a key holding a large share of the rows is still spread over
many tasks. ``streaming.stateful`` holds the live forms with state and timers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import ordering


def count_batches(counts: DataFrame, n_col: str, batch_size: int = 2) -> DataFrame:
    """Expand a count per (key, window) into its released batches.

    A window fires and clears every ``batch_size`` rows, and the remainder is
    released at window end: ``batch_no`` 1, 2, ... with ``size``.
    """
    n = F.col(n_col)
    batches = F.ceil(n / F.lit(batch_size)).cast("int")
    full = F.floor(n / F.lit(batch_size)).cast("int")
    out = counts.withColumn("batch_no", F.explode(F.sequence(F.lit(1), batches)))
    return out.withColumn("size", F.when(F.col("batch_no") <= full, F.lit(batch_size))
                          .otherwise(n - full * F.lit(batch_size)).cast("int"))


def delta_evict(df: DataFrame, keys: Sequence[str], arrival: str, value: str, threshold: float) -> DataFrame:
    """Drop rows lying ``threshold`` or more below the value of the group's latest arrival.

    The difference is signed: rows above the latest value stay. The latest value
    per group is a small aggregate (partially aggregated before its shuffle) that
    is joined back, so a hot group is split by the join rather than sorted in
    one task.
    """
    last = df.groupBy(*keys).agg(F.max_by(F.col(value), F.col(arrival)).alias("_last"))
    last = last.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_last")
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    j = df.join(last, cond, "inner").drop(*[f"_k{i}" for i in range(len(keys))])
    return j.where(~(F.col("_last") - F.col(value) >= F.lit(threshold))).drop("_last")


def gather_alerts(df: DataFrame, keys: Sequence[str], arrival: str, values: Sequence[str], size: int,
                  width: int | None = None) -> DataFrame:
    """Chunk each key's rows, in arrival order, into alerts of ``size`` rows; a leftover is not emitted.

    Output: keys, ``alert_no`` and one ordered list per column of ``values``.
    """
    w = width or ordering.range_width(df, arrival)
    ranked = ordering.rank_in_order(ordering.with_range(df, arrival, w), list(keys), [arrival], "_pos", w)
    chunked = ranked.withColumn("alert_no", F.floor((F.col("_pos") - 1) / F.lit(size)).cast("int") + 1)
    agg = chunked.groupBy(*keys, "alert_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct(F.col("_pos"), *[F.col(v) for v in values]))).alias("_rows"))
    full = agg.where(F.col("_n") == size)
    return full.select(*keys, "alert_no", *[F.col("_rows").getField(v).alias(v) for v in values])


def rise_alerts(df: DataFrame, key: str, time_ms: str, tiebreak: str, value: str, hold_ms: int,
                width: int | None = None) -> DataFrame:
    """Alert when a key's value rises and then does not fall for ``hold_ms``.

    Per key, in (time, tiebreak) order: the first value, or one below the
    previous value, cancels a pending deadline; a higher value sets deadline =
    time + hold_ms unless one is pending; an equal value changes nothing. A
    deadline fires when a later row is past it or the input ends; a row exactly
    on the deadline is handled first.

    Rows are cut into non-falling runs (a fall opens a run). Inside a run the
    deadlines form a chain: the first rise, then the first rise past the previous
    deadline, and so on; every deadline but the last fires on a later row of the
    run. The last fires unless the fall opening the next run comes at or before it.
    Output: key, ``alert_ms`` (the deadline), ``rise_ms``.
    """
    order = [time_ms, tiebreak]
    w = width or ordering.range_width(df, time_ms)
    ranged = ordering.with_range(df.select(key, time_ms, tiebreak, value), time_ms, w)
    prev = ordering.previous_values(ranged, [key], order, [value], w)
    p = F.col(f"prev_{value}")
    marked = (prev.withColumn("_fall", (p.isNull() | (F.col(value) < p)).cast("int"))
              .withColumn("_rise", F.when(p.isNotNull() & (F.col(value) > p), F.col(time_ms))))
    runs = ordering.running_aggregate(marked, [key], order, "_fall", "_run", "sum")
    per_run = runs.groupBy(key, "_run").agg(F.sort_array(F.collect_list("_rise")).alias("_rises"))
    next_fall = runs.where(F.col("_fall") == 1).select(
        F.col(key).alias("_nk"), (F.col("_run") - 1).alias("_nrun"), F.col(time_ms).alias("_next_fall_ms"))
    joined = per_run.join(next_fall, (F.col(key) == F.col("_nk")) & (F.col("_run") == F.col("_nrun")), "left")
    chain = F.aggregate(
        "_rises", F.array().cast("array<bigint>"),
        lambda acc, t: F.when((F.size(acc) == 0) | (t > F.element_at(acc, -1) + F.lit(hold_ms)),
                              F.concat(acc, F.array(t.cast("bigint")))).otherwise(acc))
    with_chain = joined.withColumn("_chain", chain).where(F.size("_chain") > 0)
    last_fires = F.col("_next_fall_ms").isNull() | (F.col("_next_fall_ms") > F.element_at("_chain", -1) + F.lit(hold_ms))
    fired = with_chain.withColumn("_fired", F.when(last_fires, F.col("_chain"))
                                  .otherwise(F.slice("_chain", 1, F.size("_chain") - 1)))
    out = fired.select(key, F.explode("_fired").alias("rise_ms"))
    return out.select(key, (F.col("rise_ms") + F.lit(hold_ms)).alias("alert_ms"), "rise_ms")


def inactivity_counts(df: DataFrame, key: str, time_ms: str, tiebreak: str, timeout_ms: int,
                      width: int | None = None) -> DataFrame:
    """Each time ``timeout_ms`` passes without a row, the key's running row count.

    After a row at time t the deadline is t + timeout; it fires when the next row
    is later than it, or at the end of input. The count never resets. Output:
    key, ``emit_ms`` (the deadline), ``count``.
    """
    order = [time_ms, tiebreak]
    # Identical copies collapse into one row with a weight, so the order is total.
    weighted = df.groupBy(key, time_ms, tiebreak).agg(F.count(F.lit(1)).alias("_copies"))
    w = width or ordering.range_width(weighted, time_ms)
    ranged = ordering.with_range(weighted, time_ms, w)
    nxt = ordering.previous_values(ranged, [key], order, [time_ms], w, prefix="next_", following=True)
    ranked = ordering.running_aggregate(nxt, [key], order, "_copies", "count", "sum")
    emits = ranked.where(F.col(f"next_{time_ms}").isNull()
                         | (F.col(f"next_{time_ms}") > F.col(time_ms) + F.lit(timeout_ms)))
    return emits.select(key, (F.col(time_ms) + F.lit(timeout_ms)).alias("emit_ms"),
                        F.col("count").cast("bigint").alias("count"))


def early_results(df: DataFrame, keys: Sequence[str], arrival: str, value: str, every: int,
                  width: int | None = None) -> DataFrame:
    """Per key, the running sum of ``value`` after every ``every``-th row, and a final row.

    Output: keys, ``rows_seen``, ``running_total`` (nulls skipped, 0 if none) and
    ``is_final``.
    """
    w = width or ordering.range_width(df, arrival)
    ranged = ordering.with_range(df.select(*keys, arrival, value), arrival, w)
    summed = ordering.running_aggregates(ranged, list(keys), [arrival],
                                         [(F.lit(1), "rows_seen", "count"), (value, "running_total", "sum")])
    early = summed.where(F.col("rows_seen") % F.lit(every) == 0).select(
        *keys, F.col("rows_seen").cast("bigint").alias("rows_seen"),
        F.col("running_total").cast("bigint").alias("running_total"), F.lit(False).alias("is_final"))
    final = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_seen"),
                                  F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("running_total")) \
        .withColumn("is_final", F.lit(True))
    return early.unionByName(final)
