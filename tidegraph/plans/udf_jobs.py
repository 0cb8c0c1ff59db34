"""Jobs built on user functions: a per-row normaliser with per-task setup, a
function emitting many rows per row, a mergeable accumulator and a function over
co-grouped windows."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import parse_epoch_ms
from ..operators import udfs
from ..sources.tables import read_table


def _product_key_setup():
    # White-space characters folded to a plain space before collapsing runs.
    spaces = {ord(c): " " for c in "   \t\r\n"}
    return spaces


def _product_key(spaces, s: pd.Series) -> pd.Series:
    def one(x):
        if x is None:
            return None
        t = unicodedata.normalize("NFKD", x.translate(spaces))
        t = "".join(ch for ch in t if not unicodedata.combining(ch))
        return " ".join(t.casefold().split())
    return s.map(one)


def apply_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with a product key from a user normaliser (case, spacing and accents folded)."""
    o = read_table(spark, base_dir, "order_events")
    key = udfs.apply_scalar(F.col("product"), _product_key, "string", setup=_product_key_setup)
    return o.select("order_id", "product", key.alias("product_key"))


def _path_segments(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for seq, url in zip(pdf["seq"], pdf["url"]):
        path = (url or "").split("?", 1)[0]
        for i, part in enumerate(p for p in path.split("/") if p):
            rows.append((seq, i + 1, part))
    return pd.DataFrame(rows, columns=["seq", "depth", "segment"])


def apply_table_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page hit expanded into one row per non-empty url path segment, with its depth."""
    hits = read_table(spark, base_dir, "page_hits").select("seq", "url")
    return udfs.apply_table_function(hits, _path_segments, "seq bigint, depth bigint, segment string")


APPLY_TABLE_FUNCTION_SQL = """
WITH p AS (SELECT seq, list_filter(string_split(split_part(url, '?', 1), '/'), lambda x: x <> '') AS parts FROM page_hits)
SELECT seq, generate_subscripts(parts, 1), unnest(parts) FROM p
"""


class MeanAccumulator:
    """Count and sum of non-null amounts; the result is their mean (null when nothing was added)."""

    def create(self):
        return (0, 0)

    def add(self, acc, row):
        a = row["amount"]
        if a is None or (isinstance(a, float) and np.isnan(a)):
            return acc
        return (acc[0] + 1, acc[1] + int(a))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return acc[1] / acc[0] if acc[0] else None


def apply_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean order amount per user through a user accumulator with map-side partial states."""
    o = read_table(spark, base_dir, "order_events")
    return udfs.apply_aggregate(o, ["user_id"], ["amount"], MeanAccumulator(), "double", "avg_amount")


APPLY_AGGREGATE_SQL = "SELECT user_id, avg(amount) FROM order_events GROUP BY user_id"


def _spread(trades: pd.DataFrame, quotes: pd.DataFrame) -> pd.DataFrame:
    src = trades if len(trades) else quotes
    code, ws = src["code"].iloc[0], src["ws"].iloc[0]
    tv = trades["value"].dropna() if len(trades) else pd.Series([], dtype="float64")
    qv = quotes["value"].dropna() if len(quotes) else pd.Series([], dtype="float64")
    return {"code": code, "ws": int(ws), "n_trades": len(trades), "n_quotes": len(quotes),
            "trade_median": float(tv.median()) if len(tv) else None,
            "quote_median": float(qv.median()) if len(qv) else None}


def apply_window(spark: SparkSession, base_dir: str, size_ms: int = 3_000) -> DataFrame:
    """Per instrument and 3 s window, a user function over the co-grouped trades and quotes."""
    def side(name):
        t = read_table(spark, base_dir, name)
        p = t.select("code", parse_epoch_ms(F.col("time_ms")).alias("ms"), "value").where(F.col("ms").isNotNull())
        return p.select("code", (F.col("ms") - F.pmod("ms", F.lit(size_ms))).alias("ws"), "value")

    out = udfs.apply_cogroup(side("trade_ticks"), side("quote_ticks"), ["code", "ws"], _spread,
                             "code string, ws bigint, n_trades bigint, n_quotes bigint, "
                             "trade_median double, quote_median double")
    return out.select("code", F.timestamp_millis("ws").alias("window_start"), "n_trades", "n_quotes",
                      "trade_median", "quote_median")


_TICKS_SQL = r"""
WITH tp AS (SELECT code, CASE WHEN regexp_full_match(regexp_replace(time_ms, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]{1,18}')
                    THEN CAST(regexp_replace(time_ms, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END AS ms, value FROM trade_ticks),
     qp AS (SELECT code, CASE WHEN regexp_full_match(regexp_replace(time_ms, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]{1,18}')
                    THEN CAST(regexp_replace(time_ms, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END AS ms, value FROM quote_ticks),
     t AS (SELECT code, ms - ms % 3000 AS ws, count(*) AS n, median(value) AS med FROM tp WHERE ms IS NOT NULL GROUP BY ALL),
     q AS (SELECT code, ms - ms % 3000 AS ws, count(*) AS n, median(value) AS med FROM qp WHERE ms IS NOT NULL GROUP BY ALL)
"""

APPLY_WINDOW_SQL = _TICKS_SQL + """
SELECT coalesce(t.code, q.code), make_timestamp(coalesce(t.ws, q.ws) * 1000)::TIMESTAMPTZ, coalesce(t.n, 0),
       coalesce(q.n, 0), t.med, q.med FROM t FULL JOIN q ON t.code = q.code AND t.ws = q.ws
"""
