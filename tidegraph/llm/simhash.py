"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit k tells whether more than half of the text's
shingles have bit k set in their hash. Texts that differ little have fingerprints
that differ in few bits.

All fingerprints within the radius are found, not most of them: two fingerprints
that differ in at most r bits agree in one of r + 1 blocks of bits, so those that
share a block meet in one task. There they are sorted by their number of set bits
and compared tile by tile, exclusive-or and bit count on whole numpy tiles; a pair
of tiles whose bit counts lie further apart than the radius cannot hold a match
and is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm.components import connected_components
from tidegraph.llm.words import map_batches, map_stream, texts
from tidegraph.session import cut_lineage
from tidegraph.sources.tables import read_table

HASH_SEED = 42
TILE = 1024
# Blocks shared by more fingerprints than this are compared in several tasks.
TASK_ROWS = 32 * TILE


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """The fingerprint of a text; ASCII letters count as lower case, texts without words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    spans = zip(starts.tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    hashes = np.array([digest(joined[i:j], seed) for i, j in spans], "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id, bits`` of each row, the 64 bits as a signed long."""

    def run(batch: pa.RecordBatch) -> dict:
        bits = np.array([simhash(t, shingle_words) for t in texts(batch, "text")], np.uint64)
        return {"id": batch.column("id"), "bits": bits.view(np.int64)}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, run, "id long, bits long")


class Forest:
    """Groups of row numbers, joined many links at a time; a group is named by its smallest row."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def link_tiles(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of links that join all fingerprints within ``radius`` of one another, one less than rows at most."""
    weight = np.bitwise_count(bits).astype(np.int64)
    order = np.argsort(weight, kind="stable")
    bits, weight, forest = bits[order], weight[order], Forest(len(bits))
    for i in range(0, len(bits), TILE):
        tile = bits[i:i + TILE, None]
        heaviest = weight[min(i + TILE, len(bits)) - 1]
        for j in range(i, len(bits), TILE):
            if weight[j] - heaviest > radius:
                break  # tiles further on hold still more set bits
            a, b = np.nonzero(np.bitwise_count(tile ^ bits[None, j:j + TILE]) <= radius)
            new = a + i < b + j
            forest.join(a[new] + i, b[new] + j)
    tied = np.flatnonzero(forest.root != np.arange(len(bits)))
    return order[tied], order[forest.root[tied]]


def link_shared_blocks(radius: int):
    """Links among the rows of each run of equal ``cell``; the input comes sorted by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rest = np.empty((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is None:
                full, rest = rest, None
            else:
                rest = np.concatenate([rest, [batch.column(k).to_numpy() for k in ("cell", "node", "bits")]], axis=1)
                cut = np.searchsorted(rest[0], rest[0, -1]) if rest.shape[1] else 0
                full, rest = rest[:, :cut], rest[:, cut:]
            cells, node, bits = full
            edges = np.flatnonzero(np.diff(cells, prepend=cells[:1] - 1, append=cells[-1:] + 1))
            found = []
            for i, j in zip(edges[:-1], edges[1:]):
                if j - i > 1:
                    a, b = link_tiles(bits[i:j].view(np.uint64), radius)
                    found.append((node[a + i], node[b + i]))
            if found:
                yield dict(zip("ab", map(np.concatenate, zip(*found))))

    return run


def links_within(prints: DataFrame, radius: int, equal_blocks: int = 1) -> DataFrame:
    """Links ``a, b`` between nodes that connect all of ``prints`` (``node, bits``, each ``bits`` once) within ``radius``.

    Fingerprints meet where they share ``equal_blocks`` of ``radius + equal_blocks``
    blocks. With billions of them, 2 makes the meetings smaller at the price of more
    copies; the links connect the same rows.
    """
    blocks = radius + equal_blocks
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in chosen) for chosen in combinations(range(blocks), equal_blocks)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m).cast("long")))
                               for k, m in enumerate(signed)])).alias("key")
    meet = prints.select("node", "bits", keys)
    crowded = meet.groupBy("key").count().where(F.col("count") > TASK_ROWS).select(
        "key", F.ceil(F.col("count") / TASK_ROWS).alias("parts"))
    # A crowded block is cut into parts and every two parts meet in a cell of their own.
    part = F.pmod(F.xxhash64("bits", F.lit(1)), F.coalesce("parts", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    cells = meet.join(crowded, "key", "left").select("key", "node", "bits", part.alias("p"), other.alias("q")).select(
        F.xxhash64("key", F.least("p", "q"), F.greatest("p", "q")).alias("cell"), "node", "bits")
    return map_stream(cells.repartition("cell").sortWithinPartitions("cell"), link_shared_blocks(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    radius: int = 4) -> DataFrame:
    """``id_col, fingerprint, component_id`` of each row.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    the component is the smallest id that links lead to. Null, empty and blank texts
    have the fingerprint zero and are linked like any other. Rows with a null id get
    the component of their fingerprint, or null if no row of it has an id. Repeated
    rows appear as often as in the input; an empty table gives an empty result.
    """
    rows = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))  # the texts are read once
    prints = cut_lineage(rows.groupBy("bits").agg(F.min("id").alias("node")))
    whole = connected_components(links_within(prints.where(F.col("node").isNotNull()), radius), "a", "b")
    groups = prints.join(whole, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return rows.join(groups, "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def corpus_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, table_dir, "documents"))
