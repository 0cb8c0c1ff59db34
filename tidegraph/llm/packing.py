"""Packing tokenised documents into training sequences of a fixed length.

Bounded-space online best fit: a task keeps a fixed number of sequences open. A
piece goes where it leaves the least room; if it fits nowhere a new sequence is
opened, and when that is one too many the fullest one closes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm.byte_tokens import byte_encoding
from tidegraph.llm.words import map_stream, texts
from tidegraph.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096
# A task numbers its sequences from its partition number times this.
SEQUENCES_PER_TASK = 1 << 40


class OpenSequences:
    """Open sequences by their free space; bit f of ``free`` is set while one with f tokens left is open."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.free, self.count = 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, room: int) -> int:
        sequence = self.by_free[room].pop()
        if not self.by_free[room]:
            self.free ^= 1 << room
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = room - length
        if left:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
            if self.count > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, room


def pieces(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but the first."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Returns ``id_col, piece, start, length, ids_crc32, sequence_id, offset``, and
    the token ids as ``ids`` if ``keep_ids``. A document is its tokens and one
    ``end_id``; only documents longer than ``capacity`` are cut. Every task packs
    the rows it reads, longest pieces of an Arrow batch first, so nothing is
    shuffled and the memory needed is that of one batch and the open sequences.

    Null and empty texts are a lone ``end_id``. Repeated rows are packed once
    each; an empty table gives an empty result; other columns are ignored.
    """
    schema = "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    schema += ", ids array<int>" if keep_ids else ""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = byte_encoding(tokenizer).encode_to_numpy
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), texts(batch, "text")):
                ids = encode(text.decode("utf-8", "replace"), allowed_special="all").astype("<u4").tobytes() + end
                for k, (start, length) in enumerate(pieces(len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((doc, k, start, length, zlib.crc32(part), part if keep_ids else None))
            places = [(0, 0)] * len(rows)
            for i in sorted(range(len(rows)), key=lambda i: -rows[i][3]):
                sequence, room = sequences.place(rows[i][3])
                places[i] = sequence, capacity - room
            doc, piece, start, length, crc, part = zip(*rows) if rows else [()] * 6
            out = {"id": doc, "piece": piece, "start": start, "length": length, "ids_crc32": crc,
                   "sequence_id": [s for s, _ in places], "offset": [o for _, o in places]}
            if keep_ids:
                out["ids"] = [np.frombuffer(p, "<u4").astype(np.int32) for p in part]
            yield out

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_stream(rows, run, schema).withColumnRenamed("id", id_col)


def packed_corpus(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, table_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
