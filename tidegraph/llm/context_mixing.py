"""Scoring texts with a language model that mixes hashed-context bit predictors.

A word is spelled byte by byte, each byte bit by bit, and closes with a space. Five
predictors give the odds of every bit from how often it was set before in the same
context: after the last one, two, three and four bytes, and after all of the word so
far. A logistic mixer weighs them, with other weights for each bit of a byte and each
number of contexts that are known; it learns online, word after word, and counts
for every word only what the other words say. The result is the total of bits a text
takes.

A spelled word is likelier where it has followed the word before it in other texts, and
where the text has used it already. How much trust either deserves is settled text by
text: several shares run side by side, and each counts as far as it has predicted the
text well so far. What a text itself added to the pairs of words doesn't count for it,
so texts that were learnt from and others can be compared.

The corpus is read once. What is learnt depends on its words, its pairs of words and their
number alone, so tasks exchange each distinct word and pair of a block of documents, never
the texts, and a word is spelled once however often it occurs. The table of pairs is spread
over all tasks and grows with the corpus. Pairs are known by a 48-bit hash: among a billion
of them, one in 280,000 shares its count with another.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm.repeated_text import numbers, pack, split, unpack, whole_buckets, write_scratch
from tidegraph.llm.words import map_stream, texts
from tidegraph.sources.tables import read_table

TEXT_END = b"\n"
ORDERS = 5
# Counters of each predictor, a power of two. The model has this size whatever the corpus.
SLOT_BITS = 21
SLOTS = 1 << SLOT_BITS
PARTS = 4 * ORDERS
GATES = 8 * (ORDERS + 1)
BLOCK_TOKENS = 1_500_000
BUCKET_BYTES = 16 << 20
SPELLED_TOGETHER = 12_000
STEP_BITS = 1 << 15
STEP_TOKENS = 1 << 17
MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
LOG10_2 = math.log10(2)
# Shares of the chance that go by a word's count in training, and by its earlier use in the same text.
KNOWN_SHARE = 0.7
OWN_SHARES = (0.0, 0.15, 0.35, 0.6, 0.9)
# A word counts as seen after the one before it this often in advance, shared out as if there were none before.
PRIORS = (10, 1000)
PAIR_BITS = 48


class Spelling:
    """The bytes of sorted distinct words, each shared beginning once.

    ``row, column`` tell where a byte occurs first, ``weight`` how many tokens pass it.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray):
        self.size = np.array([len(w) + (w != TEXT_END) for w in words])
        width = int(self.size.max())
        flat = b"".join([(w if w == TEXT_END else w + b" ").ljust(width, b"\0") for w in words])
        letters = np.frombuffer(flat, np.uint8).reshape(-1, width)
        new = np.ones(letters.shape, bool)
        new[1:] = np.logical_or.accumulate(letters[1:] != letters[:-1], axis=1)
        inside = np.arange(width) < self.size[:, None]
        column, row = np.nonzero(new.T)
        total = np.append(0, np.cumsum(counts))
        follow = np.where(np.append(column[1:], -1) == column, np.append(row[1:], 0), len(words))
        weight = total[follow] - total[row]
        real = inside[row, column]
        self.row, self.column, self.weight = row[real], column[real], weight[real]
        self.letter = letters[self.row, self.column].astype(np.uint64)
        before = np.concatenate([np.full((len(words), 4), 32, np.uint8), letters], axis=1)
        last = [before[self.row, self.column + 3 - k].astype(np.uint64) for k in range(4)]
        whole = np.zeros((len(words), width), np.uint64)
        for j in range(1, width):
            whole[:, j] = (whole[:, j - 1] + letters[:, j - 1] + np.uint64(1)) * MIX[0]
        known, contexts = np.zeros(len(self.row), np.uint64), []
        for k in range(4):
            known = known << np.uint64(8) | last[k]
            contexts.append(known)
        self.contexts = np.stack([*contexts, whole[self.row, self.column]], axis=1)
        first = np.zeros(letters.shape, np.int64)
        first[self.row, self.column] = np.arange(len(self.row))
        at = np.maximum.accumulate(np.where(new, np.arange(len(words))[:, None], 0), axis=0)
        self.path, self.inside = first[at, np.arange(width)], inside

    def bits(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each bit of the bytes, its number, the counters of its contexts and its value."""
        for k in range(8):
            node = self.letter >> np.uint64(8 - k) | np.uint64(1 << k)
            mixed = (self.contexts ^ node[:, None] << np.uint64(40)) * MIX[1]
            mixed = (mixed ^ mixed >> np.uint64(32)) * MIX[0]
            slot = (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + np.arange(ORDERS) * SLOTS
            yield k, slot, (self.letter >> np.uint64(7 - k) & np.uint64(1)).astype(np.int64)

    def per_word(self, cost: np.ndarray) -> np.ndarray:
        """Sums over each word's bytes."""
        return np.where(self.inside, cost[self.path], 0).sum(axis=1)


def spellings(words: list[bytes], counts: np.ndarray) -> Iterator[tuple[np.ndarray, Spelling]]:
    """All words, those of like length together, with their places in the list."""
    length = np.array([max(len(w), 12).bit_length() for w in words])
    for size in np.unique(length):
        rows = sorted(np.flatnonzero(length == size).tolist(), key=words.__getitem__)
        step = max(1, SPELLED_TOGETHER >> max(0, int(size) - 4))
        for i in range(0, len(rows), step):
            part = np.array(rows[i:i + step])
            yield part, Spelling([words[k] for k in part.tolist()], counts[part])


# What is written of a block: its words by bucket, and one row with the texts.
BLOCK_FIELDS = {"bucket": "long", "block": "long", "words": "binary", "counts": "binary", "ids": "array<long>", "sizes": "binary",
                "tokens": "binary", "codes": "binary"}

# Counts are kept in a byte each: exact up to 32, then in steps of a twelfth.
LEVELS = np.concatenate([np.arange(32), 32 * 1.085 ** np.arange(224)]).astype(np.float32)


class Mixer:
    """Weights of the predictors by gate, learnt online."""

    def __init__(self, counters: np.ndarray, weights: np.ndarray | None = None):
        self.counters = counters
        self.weights = np.full((GATES, ORDERS), 0.3) if weights is None else weights
        self.squares, self.seen = np.full((GATES, ORDERS), 1e-4), np.zeros(GATES)

    def inputs(self, k: int, slot: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Gate and predictors' odds; ``own`` is the bit of one occurrence that doesn't count."""
        zeros, ones = LEVELS[self.counters[0][slot]], LEVELS[self.counters[1][slot]]
        if own is not None:
            own = own[:, None].astype(np.float32)
            zeros, ones = np.maximum(zeros - (1 - own), 0), np.maximum(ones - own, 0)
        known = (zeros + ones > 0.5).sum(axis=1)
        return k * (ORDERS + 1) + known, np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05)))

    def chance(self, gate: np.ndarray, given: np.ndarray) -> np.ndarray:
        mixed = np.einsum("ij,ij->i", self.weights[gate], given)
        return np.clip(1 / (1 + np.exp(-np.clip(mixed, -30, 30))), 1 / 65536, 1 - 1 / 65536)

    def learn(self, spelling: Spelling, rate: float = 0.02) -> None:
        used = np.flatnonzero(spelling.weight > 0)
        for k, slot, bit in spelling.bits():
            for i in range(0, len(used), STEP_BITS):
                part = used[i:i + STEP_BITS]
                gate, given = self.inputs(k, slot[part], bit[part])
                error = (bit[part] - self.chance(gate, given)) * spelling.weight[part]
                load = np.bincount(gate, spelling.weight[part], GATES)
                slope = np.stack([np.bincount(gate, error * given[:, j], GATES) for j in range(ORDERS)], axis=1)
                slope /= np.maximum(load, 1)[:, None]
                self.squares += slope ** 2
                self.weights = self.weights + rate * slope / np.sqrt(self.squares)
                self.seen += load

    def cost(self, spelling: Spelling) -> np.ndarray:
        """Bits that each word takes."""
        total = np.zeros(len(spelling.row))
        for k, slot, bit in spelling.bits():
            chance = self.chance(*self.inputs(k, slot))
            total -= np.log2(np.where(bit == 1, chance, 1 - chance))
        return spelling.per_word(total)


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and the place of each value among them, with half the memory of ``np.unique``."""
    order = np.argsort(values)
    values = values[order]
    new = np.diff(values, prepend=~values[:1]) != 0
    place = np.empty(len(values), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[new], place


def word_pairs(token: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct pairs of a token and the one before it, and the pair of every token.

    ``code`` holds a hash of each word. Texts follow each other, each with its end, so a
    first word comes after an end; the first of all after the last.
    """
    mixed = code[np.roll(token, 1)] * MIX[0] + code[token]
    mixed = (mixed ^ mixed >> np.uint64(29)) * MIX[1]
    mixed >>= np.uint64(64 - PAIR_BITS)
    return numbered(mixed.view(np.int64))


def within_text(text: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """How often each token's kind occurs in its text."""
    _, at, count = np.unique(text << 32 | kind, return_inverse=True, return_counts=True)
    return count[at]


def after_others(bits: np.ndarray, seen: np.ndarray, before: np.ndarray) -> list[np.ndarray]:
    """Bits of each token given the one before, for each of ``PRIORS``.

    ``before`` tells how often that one was seen, ``seen`` how often with this token after it.
    """
    with np.errstate(divide="ignore"):
        return [np.log2(before + prior) - np.where(seen > 0, np.log2(seen + prior * np.exp2(-bits)), np.log2(prior) - bits)
                for prior in PRIORS]


def some_texts(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Where some texts stand at a time, and where their tokens do. Working through them so keeps memory low."""
    ends = np.cumsum(sizes)
    first = np.append(np.flatnonzero(np.diff((ends - 1) // STEP_TOKENS, prepend=-1)), len(sizes)).tolist()
    for begin, end in zip(first, first[1:]):
        yield slice(begin, end), slice(ends[begin] - sizes[begin], ends[end - 1])


def adapted(choices: list[np.ndarray], token: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bits of each text when its earlier words are likelier to come again; ``choices`` are ways to tell the tokens' own bits.

    Texts don't depend on each other and are taken some at a time.
    """
    return np.concatenate([adapted_together([bits[at] for bits in choices], token[at], sizes[some]) for some, at in some_texts(sizes)])


def adapted_together(choices: list[np.ndarray], token: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(text << 32 | token, kind="stable")
    sorted_key = (text << 32 | token)[order]
    first = np.flatnonzero(np.diff(sorted_key, prepend=-1))
    earlier = np.empty(len(token))
    earlier[order] = np.arange(len(token)) - np.repeat(first, np.diff(first, append=len(token)))
    at = np.arange(len(token)) - begins[text]
    own, trust, totals = earlier / np.maximum(at, 1), at / (at + 20), []
    for bits in choices:
        chance = np.exp2(-bits)
        for share in OWN_SHARES:
            with np.errstate(divide="ignore"):
                log = np.where(share * trust * own > 0, np.log2((1 - share * trust) * chance + share * trust * own),
                               np.log2(1 - share * trust) - bits)
            totals.append(np.add.reduceat(log, begins))
    best = np.max(totals, axis=0)
    return -(best + np.log2(np.exp2(totals - best).mean(axis=0)))


def distinct_words(bucket: dict) -> tuple[list[bytes], np.ndarray, list[list[bytes]]]:
    """The words of a bucket, how often each occurs in training, and the words of each block in order."""
    blocks, total = [blob.split(b" ") for blob in bucket["words"]], {}
    for words, counts in zip(blocks, bucket["counts"]):
        for word, n in zip(words, unpack(counts).tolist()):
            total[word] = total.get(word, 0) + n
    return [*total], np.fromiter(total.values(), np.int64, len(total)), blocks


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7,
                held_out_fold: int = 2) -> DataFrame:
    """``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each row.

    Texts are scored as lower-case words (ASCII letters) and one end of text. The model
    learns from those whose id's CRC-32 modulo ``folds`` isn't ``held_out_fold``.
    ``score`` is its log10 probability of the text, ``base_score`` that of a word count
    with one added; ``n_known`` counts the tokens seen in training.

    Null texts count as empty: a lone end. Rows with a null id are held out. Repeated
    rows are learnt from and scored once each; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    buckets = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1

    def learnt_from(ids: list[int | None]) -> np.ndarray:
        return np.array([i is not None and zlib.crc32(str(i).encode()) % folds != held_out_fold for i in ids], bool)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        task, block = TaskContext.get().partitionId(), 0
        known, ids, sizes, tokens, training, held = {TEXT_END: 0}, [], [], [], [], 0

        def rows_of_block() -> dict:
            words, token = [*known], np.concatenate(tokens)
            counts = np.bincount(token, np.repeat(training, sizes), len(words)).astype(np.int64)
            hashes = np.fromiter((zlib.crc32(w[:4]) for w in words), np.int64, len(words))  # like spellings meet
            place, out, n = np.empty(len(words), np.int64), [], 0
            for bucket, r in split(hashes, buckets):
                place[r] = np.arange(n, n + len(r))
                n += len(r)
                out.append({"bucket": bucket, "words": b" ".join([words[i] for i in r.tolist()]), "counts": pack(counts[r])})
            code = np.empty(len(words), np.uint64)
            code[place] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            out.append({"bucket": -1, "ids": pa.array(ids, pa.int64()), "sizes": pack(np.array(sizes)), "tokens": pack(place[token]),
                        "codes": code.tobytes()})
            return {name: [row.get(name, (task << 32) + block if name == "block" else None) for row in out] for name in BLOCK_FIELDS}

        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), texts(batch, "text")):
                words = text.lower().split()
                for word in words:
                    if word not in known:
                        known[word] = len(known)
                ids.append(doc)
                sizes.append(len(words) + 1)
                tokens.append(np.fromiter(map(known.__getitem__, [*words, TEXT_END]), np.int32, len(words) + 1))
                training.append(learnt_from([doc])[0])
                held += len(words) + 1
                if held > BLOCK_TOKENS:
                    yield rows_of_block()
                    block += 1
                    known, ids, sizes, tokens, training, held = {TEXT_END: 0}, [], [], [], [], 0
        if ids:
            yield rows_of_block()

    blocks = write_scratch(map_stream(rows, read, ", ".join(f"{name} {kind}" for name, kind in BLOCK_FIELDS.items())), "word-blocks")
    asked = blocks.where("bucket >= 0").select("bucket", "block", "words", "counts")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for bucket in whole_buckets(batches):
            words, counts, lists = distinct_words(bucket)
            index = {w: i for i, w in enumerate(words)}
            places = [pack(np.fromiter(map(index.__getitem__, own), np.int64, len(own))) for own in lists]
            yield {"bucket": bucket["bucket"][:1], "words": [b" ".join(words)], "counts": [pack(counts)],
                   "train_tokens": [counts.sum()], "train_words": [np.count_nonzero(counts)],
                   "blocks": [bucket["block"]], "places": [places]}

    vocabulary = write_scratch(map_stream(asked.repartition("bucket").sortWithinPartitions("bucket"), collect,
                                          "bucket long, words binary, counts binary, train_tokens long, train_words long, "
                                          "blocks array<long>, places array<binary>"), "vocabulary")
    n, v = vocabulary.agg(F.sum("train_tokens"), F.sum("train_words")).first()
    n, v = n or 0, v or 0
    words = vocabulary.select("words", "counts").coalesce(docs.sparkSession.sparkContext.defaultParallelism)

    def each_spelling(batches: Iterator[pa.RecordBatch], trained: bool) -> Iterator[Spelling]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            own, counts = row["words"].split(b" "), unpack(row["counts"])
            chosen = np.flatnonzero(counts).tolist() if trained else range(len(own))
            if len(chosen):
                yield from (s for _, s in spellings([own[i] for i in chosen], counts[chosen]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counters = np.zeros((2, ORDERS * SLOTS), np.uint32)
        for spelling in each_spelling(batches, True):
            weight = spelling.weight.astype(np.uint32)
            several = np.flatnonzero(weight > 1)
            for _, slot, bit in spelling.bits():
                for j in range(ORDERS):  # what one word alone says of a long context is no help with others
                    rows = slice(None) if j < 3 else several
                    np.add.at(counters, (bit[rows], slot[rows, j]), weight[rows])
        for k, part in enumerate(np.split(counters, PARTS, axis=1)):
            yield {"part": [k], "counters": [pack(part.ravel())]}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in whole_buckets(batches):
            total = sum(map(unpack, b["counters"]))
            level = np.searchsorted(LEVELS, total, "right") - 1
            yield {"part": b["bucket"][:1], "counters": [level.astype(np.uint8).tobytes()]}

    # Of a fixed size, so it may pass through the driver.
    counted = map_stream(words, count, "part int, counters binary").withColumnRenamed("part", "bucket")
    counted = map_stream(counted.repartition("bucket").sortWithinPartitions("bucket"), add, "part int, counters binary")
    parts = sorted((r["part"], bytes(r["counters"])) for r in counted.toLocalIterator())
    model = docs.sparkSession.sparkContext.broadcast([c for _, c in parts] or [bytes(2 * ORDERS * SLOTS // PARTS)] * PARTS)
    del parts

    def counters() -> np.ndarray:
        return np.concatenate([np.frombuffer(c, np.uint8).reshape(2, -1) for c in model.value], axis=1)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        mixer = Mixer(counters())
        for spelling in each_spelling(batches, True):
            mixer.learn(spelling)
        yield {"weights": [mixer.weights.ravel().tolist()], "seen": [mixer.seen.tolist()]}

    learnt = map_stream(words, learn, "weights array<double>, seen array<double>").collect()
    seen = np.array([r["seen"] for r in learnt]).reshape(-1, GATES, 1) + 1e-9
    weights = (np.array([r["weights"] for r in learnt]).reshape(-1, GATES, ORDERS) * seen).sum(axis=0) / seen.sum(axis=0) \
        if learnt else None

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        mixer = Mixer(counters(), weights)
        for row in (r for batch in batches for r in batch.to_pylist()):
            own, counts = row["words"].split(b" "), unpack(row["counts"])
            cost = np.zeros(len(own))
            for part, spelling in spellings(own, counts):
                cost[part] = mixer.cost(spelling)
            places = [unpack(p) for p in row["places"]]
            yield {"bucket": [row["bucket"]] * len(places), "block": row["blocks"],
                   "counts": [pack(counts[p]) for p in places], "costs": [cost[p].astype(np.float32).tobytes() for p in places]}

    answers = map_stream(vocabulary.select("bucket", "words", "counts", "blocks", "places"), answer,
                         "bucket long, block long, counts binary, costs binary")

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            pairs, pair = word_pairs(unpack(row["tokens"]), np.frombuffer(row["codes"], np.uint64))
            counts = np.bincount(pair, np.repeat(learnt_from(row["ids"]), unpack(row["sizes"])), len(pairs)).astype(np.int64)
            bucket = pairs // ((1 << PAIR_BITS) // buckets + 1)
            begins = np.flatnonzero(np.diff(bucket, prepend=-1))
            yield {"bucket": bucket[begins], "block": [row["block"]] * len(begins),
                   "pairs": [pack(np.diff(p, prepend=0), PAIR_BITS // 8) for p in np.split(pairs, begins[1:])],
                   "counts": [pack(c) for c in np.split(counts, begins[1:])]}

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in whole_buckets(batches):
            counts = [unpack(c) for c in b["counts"]]
            distinct, at = numbered(np.concatenate([np.cumsum(unpack(p, PAIR_BITS // 8)) for p in b["pairs"]]))
            total = np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)[at]
            told = np.split(total, np.cumsum([len(c) for c in counts])[:-1])
            yield {"bucket": b["bucket"], "block": b["block"], "pair_counts": [pack(t) for t in told]}

    asking = blocks.where("bucket < 0").select("bucket", "block", "ids", "sizes", "tokens", "codes")
    pairs = map_stream(asking.drop("bucket"), ask_pairs, "bucket long, block long, pairs binary, counts binary")
    followed = map_stream(pairs.repartition("bucket").sortWithinPartitions("bucket"), count_pairs, "bucket long, block long, pair_counts binary")
    together = asking.unionByName(answers, allowMissingColumns=True).unionByName(followed, allowMissingColumns=True) \
        .withColumnRenamed("bucket", "source") \
        .withColumnRenamed("block", "bucket").repartition("bucket").sortWithinPartitions("bucket", "source")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in whole_buckets(batches):
            all_ids, all_sizes, tokens = b["ids"][0], unpack(b["sizes"][0]), unpack(b["tokens"][0]).astype(np.int32)
            counts = np.concatenate([unpack(c) for c in b["counts"] if c is not None])
            costs = numbers([c for c in b["costs"] if c is not None], np.float32).astype(float)
            base = np.log10((counts + 1) / (n + v + 1))
            # A frequent word is as likely as it was frequent; the spelling is there for the others.
            bits = -np.log2(KNOWN_SHARE * counts / max(n, 1) + (1 - KNOWN_SHARE) * np.exp2(-costs))
            pairs, before = word_pairs(tokens, np.frombuffer(b["codes"][0], np.uint64))[1], np.roll(tokens, 1)
            pair_counts = np.concatenate([unpack(c) for c in b["pair_counts"] if c is not None])
            for some, at in some_texts(all_sizes):
                ids, sizes, token, pair, last = all_ids[some], all_sizes[some], tokens[at], pairs[at], before[at]
                begins, learnt = np.cumsum(sizes) - sizes, learnt_from(ids)
                text, own = np.repeat(np.arange(len(sizes)), sizes), np.repeat(learnt, sizes)
                others = after_others(bits[token], pair_counts[pair] - own * within_text(text, pair), counts[last] - own * within_text(text, last))
                yield {"id": ids, "held_out": ~learnt,
                       "n_tokens": sizes, "n_known": np.add.reduceat((counts > 0).astype(np.int64)[token], begins),
                       "train_tokens": np.full(len(ids), n), "base_score": np.add.reduceat(base[token], begins),
                       "score": -adapted(others, token, sizes) * LOG10_2}

    return map_stream(together, finish, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                        "base_score double, score double").withColumnRenamed("id", id_col)


def corpus_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's probability under a model learnt from six sevenths of them."""
    return score_texts(read_table(spark, table_dir, "documents"))
