"""Removing passages that an earlier document holds already, byte for byte.

A passage counts from a minimum length on. All strings of that length that occur in
several documents are found with suffix arrays, built over many small parts of the
corpus instead of the whole:

1. The smallest hash of the 20-byte strings inside a window of the minimum length
   depends on the window's bytes alone, so equal windows get equal keys, wherever
   they lie. Neighbouring windows mostly share their key and form a run.
2. Runs meet by key, as numbers only. Those whose key no other document has are
   dropped, and copies of a whole run follow the first one.
3. Different runs with one key may still agree in part, at the borders of passages and
   around small edits. Their text goes through a Burrows-Wheeler transform: starting
   from single characters, every interval of equal beginnings is extended backwards
   by the character in front of it, one length after the other, up to the minimum
   length. What still shares an interval then is equal.
4. A line between ever different neighbours in very many documents gives one key more text
   than a task can sort. Such windows meet by a hash of all their bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm.words import map_batches, map_stream, texts
from tidegraph.session import scratch_path
from tidegraph.sources.tables import read_table

MIN_BYTES = 50
GRAM = 20
CHUNK_BYTES = 1 << 20
BLOCK_BYTES = 8 << 20
# Corpus text per bucket of keys and per shard of documents, and text that is sorted at a time.
BUCKET_BYTES = 16 << 20
SORT_BYTES = 1 << 20
# Text of one key from which on its windows are compared one by one, by their hashes. Sorting takes about 50 times as much memory.
CROWDED_BYTES = 4 << 20
# What is kept of a run's hashes. Keys may clash without harm: the text decides then.
KEY_BYTES, WHOLE_BYTES = 5, 7
END = b"\xff"  # never part of UTF-8
MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def gram_hashes(buffer: np.ndarray) -> np.ndarray:
    """A hash of the 20 bytes from each position on."""
    n = len(buffer)
    padded = np.concatenate([buffer, np.zeros(16 + -n % 8, np.uint8)])
    eight = np.empty(len(padded) - 8, np.uint64)
    for shift in range(8):
        eight[shift::8] = padded[shift:len(padded) - 8 + shift].view("<u8")
    least = (eight[:n - GRAM + 1] * MIX[0] ^ eight[8:n - GRAM + 9]) * MIX[1] ^ eight[GRAM - 8:n - 7]
    least *= MIX[0]
    least ^= least >> np.uint64(29)
    least *= MIX[2]
    return least ^ least >> np.uint64(32)


def smallest(least: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes the smallest hash in it."""
    width, wanted = 1, length - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:len(least) - (wanted - width)], least[wanted - width:])


class Runs(NamedTuple):
    """Neighbouring windows with one key: text number, first start, windows, key, and a hash of all their bytes."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    whole: np.ndarray


def key_runs(parts: list[bytes], length: int) -> Runs:
    """The runs of some texts."""
    sizes = np.array([len(p) for p in parts], np.int64)
    ends = np.cumsum(sizes)
    buffer = np.frombuffer(b"".join(parts), np.uint8)
    if len(buffer) < length:
        return Runs(*[np.empty(0, np.int64)] * 3, *[np.empty(0, np.uint64)] * 2)
    grams = gram_hashes(buffer)
    keys = smallest(grams, length)
    text = np.repeat(np.arange(len(parts)), sizes)[:len(keys)]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])]))
    text, begin = text[new], (ends - sizes)[text[new]]
    windows = np.minimum(np.append(new[1:], len(keys)), ends[text] - length + 1) - new
    inside = windows > 0
    text, begin, new, windows = text[inside], begin[inside], new[inside], windows[inside]
    # A polynomial over the run's 20-byte hashes; dividing by the power at its start makes it independent of the place.
    power = np.full(len(grams) + 1, MIX[0])
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * power[1:], dtype=np.uint64)])
    back = np.full(len(grams) + 1, np.uint64(pow(int(MIX[0]), -1, 1 << 64)))
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    whole = (total[new + windows + length - GRAM] - total[new]) * back[new]
    return Runs(text, new - begin, windows, keys[new], whole ^ whole >> np.uint64(31))


def equal_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each the number of its interval: equal if the first ``length`` bytes are equal.

    Strings must not run over the end of ``text``.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    rank = np.zeros(n, np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | padded[k:n + k]
    width = 8
    while True:
        order = np.argsort(rank, kind="stable")
        if width >= length:
            break
        ordered = rank[order]
        dense = np.empty(n + width, np.uint64)
        dense[n:] = 0
        dense[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]).astype(bool)).astype(np.uint64) + np.uint64(1)
        rank = dense[:n] << np.uint64(32) | dense[width:n + width]
        width *= 2
    place = np.empty(n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    before = text[order - 1]                           # the transform
    extended = place[order - 1]                        # where a suffix lands when that character is put in front
    source = np.empty(n, np.int32)
    source[extended] = np.arange(n, dtype=np.int32)
    first = before[source]
    border = np.concatenate([[False], first[1:] != first[:-1]])
    interval = np.cumsum(border, dtype=np.int32)
    apart = border.copy()
    for _ in range(length - 1):
        came_from = interval[source]
        np.not_equal(came_from[1:], came_from[:-1], out=apart[1:])
        np.cumsum(apart | border, dtype=np.int32, out=interval)
    return order, interval


def earliest_holders(contexts: list[bytes], holder: np.ndarray, length: int) -> np.ndarray:
    """The smallest holder of each window of the contexts, one context's windows after the other."""
    sizes = np.array([len(c) + 1 for c in contexts])
    text = np.frombuffer(END.join(contexts) + END, np.uint8)
    context = np.repeat(np.arange(len(contexts)), sizes)
    is_window = np.arange(len(text)) <= np.cumsum(sizes)[context] - 1 - length
    order, interval = equal_strings(text, length)
    rows = np.flatnonzero(is_window[order])
    begins = np.flatnonzero(np.diff(interval[rows], prepend=-1))
    least = np.minimum.reduceat(holder[context[order[rows]]], begins)
    out = np.zeros(len(text), np.int64)
    out[order[rows]] = np.repeat(least, np.diff(begins, append=len(rows)))
    return out[is_window]


def pack(numbers: np.ndarray, width: int = 4) -> bytes:
    """The low ``width`` bytes of the numbers, all lowest bytes first: mostly empty high ones then compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(blob: bytes, width: int = 4) -> np.ndarray:
    full = np.zeros((len(blob) // width, 8), np.uint8)
    full[:, :width] = np.frombuffer(blob, np.uint8).reshape(width, -1).T
    return full.view("<i8").ravel()


def split(numbers: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Part and row numbers of the ids or keys that belong to it."""
    numbers = numbers.view(np.int64)
    part = (numbers ^ numbers >> 7 ^ numbers >> 15) % parts
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1)).tolist()
    for i, j in zip(cuts, cuts[1:]):
        yield int(part[order[i]]), order[i:j]


SPANS = "shard long, id binary, version binary, first binary, windows binary, open binary"


def pack_spans(shards: int, id: np.ndarray, version: np.ndarray, first: np.ndarray, windows: np.ndarray,
               open: np.ndarray) -> dict:
    """Rows of ``SPANS``: windows that go, or if ``open`` are to be compared."""
    rows = [(s, id[r].tobytes(), version[r].tobytes(), pack(first[r]), pack(windows[r]), pack(open[r]))
            for s, r in split(id, shards)]
    return dict(zip(("shard", "id", "version", "first", "windows", "open"), zip(*rows) if rows else [()] * 6))


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The joined columns of each bucket; the rows come sorted by ``bucket``."""
    now, held = None, []
    for row in (r for batch in batches for r in batch.to_pylist()):
        if row["bucket"] != now and held:
            yield {name: [r[name] for r in held] for name in row}
            held = []
        now = row["bucket"]
        held.append(row)
    if held:
        yield {name: [r[name] for r in held] for name in held[0]}


def numbers(blobs: list[bytes], kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def compare_runs(shards: int, length: int, crowded_bytes: int):
    """Spans of the runs whose key occurs under more than one id: copies of a run go, different runs stay open.

    Open runs of keys with more than ``crowded_bytes`` of text are in shards below 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in whole_buckets(batches):
            key = np.concatenate([unpack(k, KEY_BYTES) for k in b["key"]])
            order = np.argsort(key, kind="stable")
            count = np.concatenate([unpack(c) for c in b["runs"]])
            ids, key = np.repeat(numbers(b["id"]), count)[order], key[order]
            begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            several = np.minimum.reduceat(ids, begins) != np.maximum.reduceat(ids, begins)
            chosen = np.repeat(several, np.diff(begins, append=len(key)))
            order, ids, key = order[chosen], ids[chosen], key[chosen]
            if not len(key):
                continue
            whole = np.concatenate([unpack(w, WHOLE_BYTES) for w in b["whole"]])[order]
            again = np.lexsort((ids, whole, key))
            order, ids, key, whole = order[again], ids[again], key[again], whole[again]
            new_key = np.concatenate([[True], key[1:] != key[:-1]])
            new = np.flatnonzero(new_key | np.concatenate([[True], whole[1:] != whole[:-1]]))
            size = np.diff(new, append=len(key))
            copy = ids > np.repeat(ids[new], size)
            kinds = np.bincount(np.cumsum(new_key[new]) - 1)      # different runs of each key
            open = ~copy & (kinds[np.cumsum(new_key) - 1] > 1)
            version, first = np.repeat(numbers(b["version"]), count)[order], np.concatenate([unpack(c) for c in b["first"]])[order]
            windows, number = np.concatenate([unpack(c) for c in b["windows"]])[order], np.cumsum(new_key) - 1
            crowded = open & (np.bincount(number, open * (windows + length - 1))[number] > crowded_bytes)
            for chosen in ((copy | open) & ~crowded, crowded):
                told = np.flatnonzero(chosen)
                rows = pack_spans(shards, ids[told], version[told], first[told], windows[told], open[told])
                yield rows | {"shard": [-1 - k for k in rows["shard"]]} if chosen is crowded else rows

    return run


def compare_text(shards: int, length: int):
    """Spans of the windows that a smaller id holds too, among the open runs of a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in whole_buckets(batches):
            key, ids, version, first = (numbers(b[k], d) for k, d in
                                        (("key", np.uint64), ("id", np.int64), ("version", np.int64), ("first", np.int64)))
            sizes, text = np.concatenate([unpack(c) for c in b["size"]]), b"".join(b["text"])
            order, ends = np.argsort(key, kind="stable"), np.cumsum(sizes)
            begins = np.flatnonzero(np.diff(key[order].astype(np.int64), prepend=~key[order[:1]].astype(np.int64)))
            load = np.cumsum(sizes[order])[np.append(begins[1:], len(key)) - 1] // SORT_BYTES  # keys sorted together
            cuts = [*begins[np.flatnonzero(np.diff(load, prepend=-1))].tolist(), len(key)]
            for rows in (order[i:j] for i, j in zip(cuts, cuts[1:])):
                number: dict[bytes, int] = {}
                held = [text[e - s:e] for e, s in zip(ends[rows].tolist(), sizes[rows].tolist())]
                context = np.array([number.setdefault(t, len(number)) for t in held])
                holder = np.full(len(number), np.iinfo(np.int64).max)
                np.minimum.at(holder, context, ids[rows])
                least = earliest_holders([*number], holder, length)
                windows = np.array([len(t) - length + 1 for t in number])
                offset, count = (np.cumsum(windows) - windows)[context], windows[context]
                row = np.repeat(np.arange(len(rows)), count)
                start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                gone = least[offset[row] + start] < ids[rows][row]
                row, start = row[gone], start[gone]
                new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1))
                of = rows[row[new]]
                yield pack_spans(shards, ids[of], version[of], first[of] + start[new], np.diff(new, append=len(row)),
                                 np.zeros(len(new)))

    return run


def gather_spans(open: bool):
    """First starts and numbers of windows of each text, by their start; the rows are ``SPANS`` by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in whole_buckets(batches):
            ids, version = numbers(b["id"]), numbers(b["version"])
            first, windows, is_open = (np.concatenate([unpack(r) for r in b[k]]) for k in ("first", "windows", "open"))
            order = np.lexsort((first, version, ids))
            order = order[is_open[order] == open]
            ids, version, first, windows = ids[order], version[order], first[order], windows[order]
            new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (version[1:] != version[:-1])])[:len(ids)])
            cuts = [*new.tolist(), len(ids)]
            yield {"id": ids[new], "version": version[new], "first": [pack(first[i:j]) for i, j in zip(cuts, cuts[1:])],
                   "windows": [pack(windows[i:j]) for i, j in zip(cuts, cuts[1:])]}

    return run


def by_text(spans: DataFrame, open: bool) -> DataFrame:
    """A row ``id, version, first, windows`` for each text that has spans."""
    rows = spans.withColumnRenamed("shard", "bucket").repartition("bucket").sortWithinPartitions("bucket")
    return map_stream(rows, gather_spans(open), "id long, version long, first binary, windows binary")


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The windows to remove from ``docs`` (``id, version, text``), as :func:`by_text` gives them."""
    shards = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            raw, ids, versions = texts(batch, "text"), batch.column("id").to_numpy(), batch.column("version").to_numpy()
            found, begin, size, block = [], 0, 0, 0
            for k, text in enumerate(raw):
                size += len(text)
                last = k == len(raw) - 1
                if size > CHUNK_BYTES or last:
                    part = key_runs(raw[begin:k + 1], min_bytes)
                    found.append(part._replace(text=part.text + begin))
                    begin, size, block = k + 1, 0, block + size
                if block > BLOCK_BYTES or last:
                    doc, first, windows, key, whole = map(np.concatenate, zip(*found))
                    found, block, rows = [], 0, []
                    for bucket, r in split(key, shards):
                        new = np.flatnonzero(np.diff(doc[r], prepend=-1))
                        rows.append((bucket, ids[doc[r][new]].tobytes(), versions[doc[r][new]].tobytes(),
                                     pack(np.diff(new, append=len(r))), pack(key[r], KEY_BYTES), pack(whole[r], WHOLE_BYTES),
                                     pack(first[r]), pack(windows[r])))
                    yield dict(zip(("bucket", "id", "version", "runs", "key", "whole", "first", "windows"),
                                   zip(*rows) if rows else [()] * 8))

    names = ("bucket", "key", "id", "version", "first", "size", "text")

    def open_text(batch: pa.RecordBatch) -> dict:
        cut, firsts = [], [unpack(f) for f in batch.column("first").to_pylist()]
        for text, first, windows in zip(texts(batch, "text"), firsts, batch.column("windows").to_pylist()):
            cut += [text[i:i + n + min_bytes - 1] for i, n in zip(first.tolist(), unpack(windows).tolist())]
        if not cut:
            return dict.fromkeys(names, ())
        # All windows of a run have its key, the first one too.
        heads = np.frombuffer(b"".join([t[:min_bytes] for t in cut]), np.uint8)
        key = smallest(gram_hashes(heads), min_bytes)[::min_bytes]
        count = [len(f) for f in firsts]
        id, version = (np.repeat(batch.column(c).to_numpy(), count) for c in ("id", "version"))
        first, size = np.concatenate(firsts), np.array([len(t) for t in cut])
        return dict(zip(names, zip(*[(b, key[r].tobytes(), id[r].tobytes(), version[r].tobytes(), first[r].tobytes(),
                                      pack(size[r]), b"".join([cut[i] for i in r.tolist()])) for b, r in split(key, shards)])))

    def each_window(batch: pa.RecordBatch) -> dict:
        found = []
        for text, id, version, first, windows in zip(texts(batch, "text"), *(batch.column(c).to_pylist() for c in (
                "id", "version", "first", "windows"))):
            found += [(blake2b(text[k:k + min_bytes], digest_size=16).digest(), id, version, k)
                      for i, n in zip(unpack(first).tolist(), unpack(windows).tolist()) for k in range(i, i + n)]
        return dict(zip(("window", "id", "version", "first"), zip(*found) if found else [()] * 4))

    def single_windows(batch: pa.RecordBatch) -> dict:
        id, version, first = (batch.column(c).to_numpy() for c in ("id", "version", "first"))
        return pack_spans(shards, id, version, first, np.ones(len(id)), np.zeros(len(id)))

    keyed = map_stream(docs.where(F.col("id").isNotNull() & (F.octet_length("text") >= min_bytes)), runs,
                       "bucket long, id binary, version binary, runs binary, key binary, whole binary, first binary, "
                       "windows binary")
    spans = write_scratch(map_stream(keyed.repartition("bucket").sortWithinPartitions("bucket"), compare_runs(shards, min_bytes, CROWDED_BYTES), SPANS),
                          "repeated-spans")
    crowded, spans = spans.where("shard < 0"), spans.where("shard >= 0")
    opened = map_batches(docs.join(by_text(spans, True), ["id", "version"]), open_text,
                         "bucket long, key binary, id binary, version binary, first binary, size binary, text binary")
    compared = map_stream(opened.repartition("bucket").sortWithinPartitions("bucket"), compare_text(shards, min_bytes), SPANS)
    if not crowded.isEmpty():
        windows = write_scratch(map_batches(docs.join(by_text(crowded, True), ["id", "version"]), each_window,
                                            "window binary, id long, version long, first long"), "crowded-windows")
        least = windows.groupBy("window").agg(F.min("id").alias("least"))
        later = windows.join(least, "window").where("id > least").select("id", "version", "first")
        compared = compared.union(map_batches(later, single_windows, SPANS))
    return by_text(spans.union(compared), False)


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """The rows, written as a table into the shared scratch folder; compressed, unlike a checkpoint."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_out(text: bytes, begins: list[int], ends: list[int]) -> tuple[bytes, int]:
    """The text without the spans, which come by their begin, and how many separate parts went."""
    kept, parts, at = [], 0, -1
    for begin, end in zip(begins, ends):
        if begin > at:
            kept.append(text[max(at, 0):begin])
            parts += 1
        at = max(at, end)
    return b"".join([*kept, text[max(at, 0):]]), parts


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_bytes: int = MIN_BYTES) -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept, text_hash`` of each row.

    Every byte goes that lies in a string of ``min_bytes`` bytes which a document
    with a smaller id holds too, judged on the input. ``kept`` has the remaining
    bytes; they may begin or end inside a character. ``text_hash`` is the XXH64 of the
    text as it was (null: empty), which tells rows with equal ids apart.

    Null texts count as empty. Rows with a null id are kept whole and take nothing from
    others; so do repeated rows, whose ids are equal. An empty table gives an
    empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))

    def cut(batch: pa.RecordBatch) -> dict:
        raw, kept = texts(batch, "text"), []
        for text, first, windows in zip(raw, batch.column("first").to_pylist(), batch.column("windows").to_pylist()):
            begin, count = unpack(first or b""), unpack(windows or b"")
            kept.append(cut_out(text, begin.tolist(), (begin + count + min_bytes - 1).tolist()))
        return {"id": batch.column("id"), "n_bytes": [len(t) for t in raw],
                "n_removed": [len(t) - len(k) for t, (k, _) in zip(raw, kept)], "n_spans": [n for _, n in kept],
                "kept": [k for k, _ in kept], "text_hash": batch.column("version")}

    return map_batches(rows.join(repeated_spans(rows, min_bytes), ["id", "version"], "left"), cut,
                       "id long, n_bytes long, n_removed long, n_spans long, kept binary, text_hash long").withColumnRenamed("id", id_col)


def corpus_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and the SHA-256 of the rest."""
    return remove_repeats(read_table(spark, table_dir, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
