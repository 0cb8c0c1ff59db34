"""Host-level quality rules.

Each document is measured and judged by rules of its own. The failures are then
added up per host, every host's failure rate is shrunk towards the rate that is
usual among hosts (a beta prior fitted to the hosts themselves), and documents
of hosts whose shrunk rate is too high go as well, however good they look alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm.words import WHITE_SPACE, map_batches, texts, word_ids
from tidegraph.session import cut_lineage
from tidegraph.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more (a power of two)."""
    n = len(words)
    if n <= window:
        return 0
    ranks, width = word_ids(words), 1
    while width < window:
        pairs = ranks[:-width] * n + ranks[width:]
        found, ranks = np.unique(pairs, return_inverse=True)
        width *= 2
        if len(found) == len(pairs):  # no window of this width repeats, so no wider one does
            return 0
    starts = np.bincount(ranks)[ranks] > 1
    edges = np.zeros(n + 1, np.int64)
    edges[:len(starts)] += starts
    edges[window:window + len(starts)] -= starts
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: bytes) -> int:
    """How many lines that hold a word are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(batch: pa.RecordBatch) -> dict:
    raw = texts(batch, "text")
    out = {"id": batch.column("id"), "host": batch.column("host"), "n_words": [], "word_chars": [], "n_symbols": [],
           "n_dup_lines": [], "n_repeat_words": []}
    for text in raw:
        words, chars = text.split(), text.decode("utf-8", "replace")
        out["n_words"].append(len(words))
        out["word_chars"].append(len(chars) - sum(map(chars.count, WHITE_SPACE)))
        out["n_symbols"].append(sum(map(chars.count, SYMBOLS)))
        out["n_dup_lines"].append(repeated_lines(text))
        out["n_repeat_words"].append(repeated_words(words))
    return out


def document_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """``id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of each row."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(host_col).cast("string").alias("host"),
                       F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, measure, "id long, host string, n_words long, word_chars long, n_symbols long, "
                                      "n_dup_lines long, n_repeat_words long")


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of failure rates among hosts, by the method of moments.

    What chance alone adds to the spread of the observed rates is taken off.
    Without any spread left (one host, or all alike) the prior weighs as much as
    a hundred documents; without hosts it is flat.
    """
    rate = F.col("failed") / F.col("documents")
    row = hosts.agg(F.sum("failed").alias("failed"), F.sum("documents").alias("documents"),
                    F.var_samp(rate).alias("spread"), F.avg(1 / F.col("documents")).alias("inverse")).first()
    if not row["documents"]:
        return 1.0, 1.0
    mean = min(max(row["failed"] / row["documents"], 1e-4), 1 - 1e-4)
    own = (row["spread"] or 0.0) - mean * (1 - mean) * row["inverse"]
    weight = mean * (1 - mean) / own - 1 if own > 0 else 100.0
    weight = min(max(weight, 1.0), 100.0)
    return mean * weight, (1 - mean) * weight


def judge_by_host(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  min_words: int = 20, max_repeat_percent: int = 30, max_host_rate: float = 0.5) -> DataFrame:
    """Measures and verdict of each document.

    Returns ``id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, host_rate, kept``. Fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows, fail a document.
    Documents are kept that pass and whose host's shrunk failure rate is at most
    ``max_host_rate``.

    A null text counts as empty and fails. A null host is no host: such rows have
    a null ``host_rate`` and are judged alone. Repeated rows are judged and counted
    one by one; an empty table gives an empty result; other columns are ignored.
    """
    measured = document_measures(docs, id_col, text_col, host_col).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent))
    measured = cut_lineage(measured)  # the texts are read once
    hosts = measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("base_failed").alias("failed"))
    a, b = beta_prior(hosts)
    rates = hosts.select("host", ((F.col("failed") + a) / (F.col("documents") + a + b)).alias("host_rate"))
    return measured.join(rates, "host", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "host_rate",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality measures and host-aware verdict of every document."""
    return judge_by_host(read_table(spark, table_dir, "documents"))
