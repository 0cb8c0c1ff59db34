"""Finding benchmark items inside documents, exactly copied or slightly edited.

1. Where to look. An item is cut into more pieces than it may have edits, of 8 bytes
   at most. A passage within d edits of it holds all but d of them unchanged, each
   shifted by d bytes at most. Only where that many lie near one diagonal of one
   document can the item be, so none is missed.
2. What these places hold is compared with the item by exact edit distance.

Case of ASCII letters and the amount of white space make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm.words import map_batches, texts
from tidegraph.sources.tables import read_table

PIECE = 8
# Items are searched in blocks of this many bytes, one pass over the documents each.
BLOCK_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
TABLE_BITS = 22
MIX = np.uint64(0x9E3779B97F4A7C15)


def normalise(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


def edits_inside(item: bytes, text: bytes) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (Myers' bit vectors, a column per character)."""
    if item in text:
        return 0
    n = len(item)
    full, top = (1 << n) - 1, 1 << n - 1
    where: dict[int, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    more, less, now = full, 0, n
    best = n
    for c in text:
        same = where.get(c, 0)
        across = (((same & more) + more) ^ more) | same | less
        up, down = less | ~(across | more) & full, more & across
        now += bool(up & top) - bool(down & top)
        best = min(best, now)
        up, down = up << 1 & full, down << 1 & full
        vertical = same | less
        more, less = down | ~(vertical | up) & full, up & vertical
    return best


class Items(NamedTuple):
    """Benchmark items that are cut into pieces of one size, prepared for the search."""

    ids: list[int]
    texts: list[bytes]
    size: int             # bytes of a piece
    edits: np.ndarray     # allowed for each item
    needed: np.ndarray    # intact pieces that leaves at least
    pieces: np.ndarray    # distinct pieces in order, as numbers
    first: np.ndarray     # where each piece's uses begin in item and offset
    item: np.ndarray
    offset: np.ndarray
    table: np.ndarray     # which piece hashes occur


def piece_size(length: int, edits: int) -> int:
    """The largest size that cuts an item into more pieces than it may have edits."""
    return max((size for size in range(1, PIECE + 1) if length // size > edits), default=1)


def slots(pieces: np.ndarray) -> np.ndarray:
    return (pieces * MIX) >> np.uint64(64 - TABLE_BITS)


def prepare(ids: list[int], items: list[bytes], max_edit_share: float) -> list[Items]:
    """The items by the size of their pieces."""
    allowed = [int(len(t) * max_edit_share) for t in items]
    sizes, blocks = [piece_size(len(t), e) for t, e in zip(items, allowed)], []
    for size in sorted(set(sizes)):
        own = [k for k, s in enumerate(sizes) if s == size]
        held, edits = [items[k] for k in own], np.array([allowed[k] for k in own])
        uses = [(int.from_bytes(t[o:o + size], "little"), k, o) for k, t in enumerate(held)
                for o in range(0, len(t) - size + 1, size)]
        value, item, offset = (np.array(x, d) for x, d in zip(zip(*sorted(uses)), (np.uint64, np.int64, np.int64)))
        pieces, first = np.unique(value, return_index=True)
        table = np.zeros(1 << TABLE_BITS, bool)
        table[slots(pieces)] = True
        needed = np.maximum(1, np.array([len(t) // size for t in held]) - edits)
        blocks.append(Items([ids[k] for k in own], held, size, edits, needed, pieces, np.append(first, len(value)), item,
                            offset, table))
    return blocks


def pieces_at(buffer: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as a number."""
    padded = np.concatenate([buffer, np.zeros(PIECE + -len(buffer) % PIECE, np.uint8)])
    pieces = np.empty(len(padded) - PIECE, np.uint64)
    for shift in range(PIECE):
        pieces[shift::PIECE] = padded[shift:len(padded) - PIECE + shift].view("<u8")
    return pieces


def likely_places(pieces: np.ndarray, begins: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Item, document and the range of starts wherever enough intact pieces lie together in one document.

    ``begins`` has the documents' starts. Starts of items may lie before them, if bytes were left out.
    """
    if items.size < PIECE:
        pieces = pieces & np.uint64((1 << 8 * items.size) - 1)
    at = np.flatnonzero(items.table[slots(pieces)])
    k = np.minimum(np.searchsorted(items.pieces, pieces[at]), len(items.pieces) - 1)
    hit = items.pieces[k] == pieces[at]
    at, k = at[hit], k[hit]
    uses = items.first[k + 1] - items.first[k]
    use = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses) + np.repeat(items.first[k], uses)
    # Documents are moved apart, so that pieces of two never lie near one diagonal.
    longest = max(map(len, items.texts))
    moved = np.arange(len(begins)) * (longest + 2 * int(items.edits.max()) + 1)
    item, diagonal = items.item[use], np.repeat(at + moved[np.searchsorted(begins, at, "right") - 1], uses) - items.offset[use]
    span = 1 << 43
    line = np.sort(item * span + diagonal + (span >> 1))
    item = line // span
    near = np.searchsorted(line, line + 2 * items.edits[item], "right") - np.arange(len(line))
    enough = near >= items.needed[item]
    line, item = line[enough], item[enough]
    new = np.flatnonzero(np.diff(line, prepend=-span) > 2 * items.edits[item])
    first, last = (line[k] % span - (span >> 1) for k in (new, np.append(new[1:], len(line))[:len(new)] - 1))
    doc = np.searchsorted(begins + moved - longest, first, "right") - 1
    yield from zip(item[new].tolist(), doc.tolist(), (first - moved[doc]).tolist(), (last - moved[doc]).tolist())


def held_items(docs: list[int], parts: list[bytes], blocks: list[Items]) -> Iterator[tuple[int, int, int]]:
    """Document, item and edits of the items in some documents' normalised texts."""
    buffer, ends = b"\n".join(parts), np.cumsum([len(p) + 1 for p in parts])
    begins, pieces = ends - [len(p) + 1 for p in parts], pieces_at(np.frombuffer(buffer, np.uint8))
    for items in blocks:
        for item, doc, first, last in likely_places(pieces, begins, items):
            text, most = items.texts[item], int(items.edits[item])
            lower, upper = int(begins[doc]), int(ends[doc]) - 1
            edits = edits_inside(text, buffer[max(first - most, lower):min(last + len(text) + 2 * most, upper)])
            if edits <= most:
                yield docs[doc], items.ids[item], edits


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", max_edit_share: float = 0.1) -> DataFrame:
    """``id_col, item_col, edits``: the benchmark items that each document holds.

    An item is held by a document if some part of it is at most ``max_edit_share`` of
    the item's length in edits away. The benchmark may have any size: it is searched
    in blocks, each in a pass over the documents. Null texts and ids hold nothing and
    are held by nothing, nor are items of fewer than 8 bytes. Repeated documents and
    items appear once in the result; empty tables give an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .where("id is not null and text is not null")

    def search_block(ids: list[int], items: list[bytes]) -> DataFrame:
        known = prepare(ids, items, max_edit_share)

        def run(batch: pa.RecordBatch) -> dict:
            found, docs, parts, size = [], [], [], 0
            for doc, text in zip(batch.column("id").to_pylist(), texts(batch, "text")):
                docs.append(doc)
                parts.append(normalise(text))
                size += len(parts[-1])
                if size > CHUNK_BYTES:
                    found += held_items(docs, parts, known)
                    docs, parts, size = [], [], 0
            if docs:
                found += held_items(docs, parts, known)
            return dict(zip(("id", "item", "edits"), zip(*found) if found else ([], [], [])))

        return map_batches(rows, run, "id long, item long, edits long")

    found = docs.sparkSession.createDataFrame([], "id long, item long, edits long")
    ids, items, size = [], [], 0
    listed = benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col).cast("string")).dropna().distinct()
    for item, text in listed.toLocalIterator():
        text = normalise(text.encode())
        if len(text) >= PIECE:
            ids.append(item)
            items.append(text)
            size += len(text)
        if size > BLOCK_BYTES:
            found, ids, items, size = found.union(search_block(ids, items)), [], [], 0
    if ids:
        found = found.union(search_block(ids, items))
    return found.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.min("edits").alias("edits"))


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with the number of edits."""
    return find_items(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
