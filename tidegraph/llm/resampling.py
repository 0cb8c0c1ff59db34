"""Draws the documents of a corpus that look like a target corpus.

Both are described by how often their hashed words and word pairs occur. What a
feature says for the target is the logarithm of how much more common it is there,
and a document's weight is the mean over its features. Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement, with
chances in proportion to the exponential of the weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm.ranking import number_rows
from tidegraph.llm.words import map_batches, map_stream, texts
from tidegraph.session import cut_lineage
from tidegraph.sources.tables import read_table

# Letters and digits stay, the letters in lower case; so do all bytes of characters beyond
# ASCII. Every other byte becomes a blank.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def feature_hashes(words: list[bytes], longest: int) -> Iterator[Iterable[int]]:
    """Checksums of all runs of one word, of two words joined by a blank, and so on up to ``longest``.

    The checksum of a run goes on from that of the run without its last word.
    """
    hashes = list(map(crc32, words))
    yield hashes
    spaced = [b" " + w for w in words]
    for size in range(2, min(longest, len(words)) + 1):
        hashes = list(map(crc32, islice(spaced, size - 1, None), hashes))
        yield hashes


def bucket_counts(docs: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            found = Counter()
            for text in texts(batch, "text"):
                for hashes in feature_hashes(words_of(text), longest):
                    found.update(hashes)
            slots = np.fromiter(found.keys(), np.int64, len(found)) % buckets
            np.add.at(totals, slots, np.fromiter(found.values(), np.int64, len(found)))
        yield {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}

    parts = map_stream(docs.select(F.col(text_col).cast("string").alias("text")), run, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, with one more feature in each bucket."""
    total, wanted, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (total + buckets) / ((s + 1) * (wanted + buckets))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def gumbel(key: object, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number that depends on the key and the seed alone."""
    drawn = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``id_col, n_features, weight, score, rank`` of each row; those with a rank are drawn.

    Drawn are ``percent`` of the documents with at least ``least_words`` words, by the
    highest ``score`` (weight and noise), equal scores by the smaller id. The same seed
    draws the same documents, however they are stored.

    Null and empty texts have no features and the weight 0. Null ids share one
    noise value and come first among equal scores. Repeated rows are drawn one by one.
    Without documents the result is empty; an empty target makes all features of equal use.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_text_col, buckets, longest))

    def score(batch: pa.RecordBatch) -> dict:
        features, weights, enough = [], [], []
        for text in texts(batch, "text"):
            words = words_of(text)
            n = total = 0
            for hashes in feature_hashes(words, longest):
                n += len(hashes)
                total += int(gains[np.array(hashes, np.int64) % buckets].sum())
            features.append(n)
            weights.append(total // max(n, 1))
            enough.append(len(words) >= least_words)
        noise = [gumbel(key, seed) for key in batch.column("id").to_pylist()]
        return {"id": batch.column("id"), "n_features": features, "weight": weights, "score": np.add(weights, noise, dtype=np.int64),
                "enough": enough}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = cut_lineage(map_batches(rows, score, "id long, n_features long, weight long, score long, enough boolean"))
    placed = number_rows(scored.withColumn("short", ~F.col("enough")).withColumn("falling", -F.col("score")), "short", ["falling", "id"])
    drawn = ~F.col("short") & (F.col("place") < F.expr(f"group_rows * {percent} div 100"))
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"))


def benchmark_like_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like the benchmark."""
    return resample(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
