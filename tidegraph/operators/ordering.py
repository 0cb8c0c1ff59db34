"""Ordered scans per key that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends all rows of a key to one
task. Here rows are split into ranges of the ordering column (``_b``); the scan
runs inside each (key, range), and a small per-range summary, scanned per key,
carries the state across range borders. The summary has one row per non-empty
(key, range), so its size is set by the range width, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_b"


def range_width(df: DataFrame, order_col: str, target_rows: int = 1_000_000) -> int:
    """Width of ordering ranges holding about ``target_rows`` rows across all keys.

    One aggregate pass (count and approximate 1st/99th percentiles, so stray
    values such as 0 timestamps do not stretch the range); any single key then
    holds at most about ``target_rows`` rows per range.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col(order_col), [0.01, 0.99], 10_000).alias("q")).first()
    n, q = row["n"], row["q"]
    if not n or q is None or q[0] is None:
        return 1
    span = max(1, int(q[1]) - int(q[0]))
    ranges = max(1, n // max(1, target_rows))
    return max(1, span // ranges)


def with_range(df: DataFrame, order_col: str, width: int) -> DataFrame:
    return df.withColumn(BUCKET, F.expr(f"CAST(`{order_col}` AS BIGINT) div {int(width)}"))


def _key_match(keys: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    cond = left[BUCKET] == right[BUCKET]
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def _attach(df: DataFrame, summary: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    s = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col(BUCKET).alias("_s_b"), *cols)
    cond = F.col(BUCKET) == F.col("_s_b")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    joined = df.join(s, cond, "left")
    return joined.drop(*[f"_s_{k}" for k in keys], "_s_b")


def _order_cols(order: Sequence[str | Column], descending: bool = False) -> list[Column]:
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return [c.desc() for c in cols] if descending else cols


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                    width: int, prefix: str = "prev_", following: bool = False) -> DataFrame:
    """Add ``prev_<c>`` (or the next row's values with ``following``) for each column.

    ``order`` must order each key's rows totally, apart from identical copies.
    ``df`` must already carry the range column (see ``with_range``).
    """
    in_range = Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order, following))
    rn = "_rn_scan"
    out = df.withColumn(rn, F.row_number().over(in_range))
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.lag(c).over(in_range))
    pick = F.max_by if not following else F.min_by
    edge = (df.groupBy(*keys, BUCKET)
            .agg(pick(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) for o in order])).alias("_edge")))
    across = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc() if following else F.col(BUCKET))
    edge = edge.withColumn("_carry", F.lag("_edge").over(across)).drop("_edge")
    out = _attach(out, edge, keys, ["_carry"])
    for c in cols:
        out = out.withColumn(f"{prefix}{c}",
                             F.when(F.col(rn) == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"{prefix}{c}")))
    return out.drop(rn, "_carry")


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str,
                      out_col: str, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Running ``sum``, ``max`` or ``count`` of ``value`` per key in ``order``.

    ``inclusive=False`` leaves the current row out. Nulls are skipped; a running
    max with nothing seen yet is null, a running sum or count is 0.
    """
    return running_aggregates(df, keys, order, [(value, out_col, how)], inclusive)


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       specs: Sequence[tuple[Column | str, str, str]], inclusive: bool = True) -> DataFrame:
    """Several running aggregates ``(value, out_col, how)`` in one scan and one summary join."""
    frame_end = Window.currentRow if inclusive else -1
    in_range = (Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))
                .rowsBetween(Window.unboundedPreceding, frame_end))
    across = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    fns = {"sum": F.sum, "max": F.max, "count": F.count}
    out, base, tot_cols, carry_cols = df, df, [], []
    for i, (value, _, how) in enumerate(specs):
        v = F.col(value) if isinstance(value, str) else value
        out = out.withColumn(f"_v{i}", v)
        base = base.withColumn(f"_v{i}", v)
        out = out.withColumn(f"_local{i}", fns[how](f"_v{i}").over(in_range))
        tot_cols.append(fns[how](f"_v{i}").alias(f"_tot{i}"))
    summary = base.groupBy(*keys, BUCKET).agg(*tot_cols)
    for i, (_, _, how) in enumerate(specs):
        carry = F.max if how == "max" else F.sum
        summary = summary.withColumn(f"_carry{i}", carry(f"_tot{i}").over(across))
        carry_cols.append(f"_carry{i}")
    out = _attach(out, summary, keys, carry_cols)
    for i, (_, name, how) in enumerate(specs):
        if how == "max":
            total = F.greatest(F.col(f"_carry{i}"), F.col(f"_local{i}"))
        else:
            total = F.coalesce(F.col(f"_carry{i}"), F.lit(0)) + F.coalesce(F.col(f"_local{i}"), F.lit(0))
        out = out.withColumn(name, total).drop(f"_v{i}", f"_local{i}", f"_carry{i}")
    return out


def rank_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], out_col: str,
                  width: int) -> DataFrame:
    """1-based position of each row within its key in ``order`` (copies get consecutive ranks)."""
    ranged = df if BUCKET in df.columns else with_range(df, order[0], width)
    return running_aggregate(ranged, keys, order, F.lit(1), out_col, "count")
