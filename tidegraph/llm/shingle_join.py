"""Joins documents whose sets of word runs (shingles) are nearly the same.

Two sets that overlap enough share one of their rarest shingles, the prefix. If the
prefix is longer by k - 1 shingles they share at least k of them. A longer prefix
costs more rows, but asks for more matches before the sets themselves are compared.
Each document picks its own length: it weighs how many rows its prefix is
likely to meet against how many of them would still be compared. Most prefixes
hold rare shingles only and stay short; documents built from common passages take
long ones.

How common a shingle is comes from counts in a table of fixed size. Shingles that
share an entry look a little more common than they are. That changes the work, not
the result: all documents sort by the same counts, and links are checked on the
whole sets.

A group of thousands of near-copies would meet in millions of pairs. So
each document first meets a few of its crowd and is compared with the closest of them, and then
only pairs are left whose documents are not connected yet. If these are still many, the
closest are compared first again.

Before texts are sent to be compared, short sketches of their sets rule out most pairs
that don't overlap enough. A sketch tells how many shingles two sets differ in at
least, so no link is lost. Where many documents meet, their sketches are there too, and
such pairs are never sent on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, count
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegraph.llm.components import connected_components
from tidegraph.llm.words import map_batches, map_stream, texts
from tidegraph.session import cut_lineage
from tidegraph.sources.tables import read_table

# Counters for how common shingles are, sent in slices.
SLOTS, SLICES = 1 << 18, 64
# The longest prefixes ask for this many matches. Comparing two sets costs as much as this many meetings.
MOST_MATCHES, COMPARISON = 8, 8
# Shingles that more documents meet at than this are split over several tasks.
TASK_ROWS = 1024
# In a crowd of more documents than this, each one is first compared with a few others, in several deals.
CROWD, HUBS, DEALS = 4096, 16, 3
# With more pairs for each document than this, the closest ones are compared first.
FEW = 4
# Where more documents than this meet at a shingle, sketches rule out pairs on the spot.
SKETCHED = 32
# Bits of the filter that finds the documents to compare. With far more documents it only saves less.
FILTER_BITS = 1 << 26
# Meetings of documents that a task keeps to add them up, before it sends them on.
KEPT_MEETINGS = 1 << 19
# Sketches that are compared at a time.
SKETCH_BYTES = 1 << 24


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Hashes of the distinct runs of words, sorted; a shorter text is one run, and one without words has none.

    ASCII letters count as lower case.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + len(runs)]
    runs.sort()
    return runs[np.diff(runs, prepend=~runs[:1]) != 0]


def set_key(tokens: np.ndarray) -> int:
    """A hash that stands for the whole set, as a signed long."""
    digest = xxhash.xxh64_intdigest(tokens.tobytes())
    return digest - (digest >> 63 << 64)


def sketch(tokens: np.ndarray) -> bytes:
    """For each cell that tokens fall into, whether their number is odd; two to four cells for a token."""
    cells = max(64, 1 << (2 * len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """How many tokens are in only one of two sets, at least, by their sketches."""
    width = min(len(one), len(other))
    folded = [np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, width), axis=0) for s in (one, other)]
    return int(np.bitwise_count(folded[0] ^ folded[1]).sum())


def too_different(apart: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these ``sizes`` in all overlap too little if at least ``apart`` tokens are in only one of them."""
    return (100 + percent) * apart > (100 - percent) * sizes


class Sketches:
    """Sketches of many nodes, to compare many pairs at once. Each is kept in its own width and in half of it."""

    def __init__(self, known: dict[int, bytes]):
        kept: dict[int, dict[int, np.ndarray]] = {}
        for node, one in known.items():
            cells = np.frombuffer(one, np.uint8)
            kept.setdefault(len(cells), {})[node] = cells
            kept.setdefault(len(cells) // 2, {})[node] = np.bitwise_xor(*np.split(cells, 2))
        self.tables = []
        for width, rows in kept.items():
            nodes = np.fromiter(rows, np.int64, len(rows))
            order = np.argsort(nodes)
            self.tables.append((width, nodes[order], np.stack([*rows.values()])[order]))

    def least_differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Like :func:`least_difference` for each pair of nodes; zero if a sketch is missing."""
        apart = np.zeros(len(a), np.int64)
        for width, nodes, cells in self.tables:
            i, j = (np.minimum(np.searchsorted(nodes, x), len(nodes) - 1) for x in (a, b))
            both = np.flatnonzero((nodes[i] == a) & (nodes[j] == b))
            for some in np.array_split(both, len(both) * width // SKETCH_BYTES + 1):
                differ = np.bitwise_count(cells[i[some]] ^ cells[j[some]]).sum(axis=1, dtype=np.int64)
                apart[some] = np.maximum(apart[some], differ)
        return apart


def needed(sizes, percent: int):
    """How many shingles of a set any partner holds at least."""
    return -(-percent * sizes // 100)


def describe(docs: DataFrame, shingle_words: int) -> tuple[DataFrame, np.ndarray]:
    """``id, node, size, sketch`` of each row, equal nodes for equal sets, and the shared counts of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in texts(batch, "text")]
            counts += np.bincount(np.concatenate([*sets, np.empty(0, np.uint64)]).astype(np.int64) % SLOTS, minlength=SLOTS)
            yield {"id": batch.column("id"), "node": [set_key(s) for s in sets], "size": [len(s) for s in sets], "sketch": [sketch(s) for s in sets],
                   "slice": pa.nulls(len(sets), pa.int32()), "counts": pa.nulls(len(sets), pa.binary())}
        for k, part in enumerate(np.split(np.minimum(counts, 2 ** 31 - 1).astype("<i4"), SLICES)):
            yield {"id": [None], "node": [None], "size": [None], "sketch": [None], "slice": [k], "counts": [compress(part.tobytes(), 1)]}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(decompress(part), "<i4").astype(np.int64)
        yield {"slice": list(sums), "counts": [s.tobytes() for s in sums.values()]}

    found = cut_lineage(map_stream(docs, run, "id long, node long, size long, sketch binary, slice int, counts binary"))
    slices = found.where("slice is not null").select("slice", "counts").repartition("slice")
    summed = {r["slice"]: np.frombuffer(r["counts"], np.int64) for r in map_stream(slices, add_up, "slice int, counts binary").collect()}
    counts = np.concatenate([summed.get(k, np.zeros(SLOTS // SLICES, np.int64)) for k in range(SLICES)])
    return found.where("slice is null").select("id", "node", "size", "sketch"), counts


def prefix(tokens: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The rarest tokens of a set, rarest first, and how many of them a partner must share.

    Counts up to ``usual`` are taken to belong to other tokens of the same entry.
    """
    seen = counts[tokens.astype(np.int64) % SLOTS]
    order = np.argsort(seen, kind="stable")
    least = needed(len(tokens), percent)
    shortest, longest = len(tokens) - least + 1, min(MOST_MATCHES, least)
    met = np.cumsum(np.maximum(seen[order[:shortest + longest - 1]] - usual, 0))[shortest - 1:]
    matches = int(np.argmin(met * (1 + COMPARISON / np.arange(1, longest + 1)))) + 1
    return tokens[order[:shortest + matches - 1]], matches


def shared_prefixes(docs: DataFrame, counts: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """``token, node, place, size, matches`` of all prefix tokens that two sets or more have in theirs."""
    typical = float(np.median(counts))
    usual = typical + 5 * np.sqrt(typical)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        done = set()
        for batch in batches:
            rows = []
            for text in texts(batch, "text"):
                tokens = shingle_set(text, shingle_words)
                if len(tokens) and (node := set_key(tokens)) not in done:
                    done.add(node)
                    rare, matches = prefix(tokens, counts, usual, percent)
                    rows.append((rare, node, len(tokens), matches))
            if rows:
                tokens, nodes, sizes, matches = zip(*rows)
                lengths = list(map(len, tokens))
                yield {"token": np.concatenate(tokens).view(np.int64), "node": np.repeat(nodes, lengths),
                       "place": np.concatenate([np.arange(n) for n in lengths]), "size": np.repeat(sizes, lengths),
                       "matches": np.repeat(matches, lengths)}

    names = ("token", "node", "place", "size", "matches")

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        last, joined = np.empty((5, 0), np.int64), np.zeros(0, bool)
        for batch in chain(batches, [None]):
            rows = last if batch is None else np.concatenate([last, [batch.column(c).to_numpy() for c in names]], axis=1)
            rows = rows[:, np.diff(rows[:2], prepend=~rows[:2, :1]).any(axis=0)]  # a set that several tasks sent counts once
            after = rows[0, 1:] == rows[0, :-1]
            keep = np.concatenate([after, np.zeros(rows.shape[1] - len(after), bool)])
            keep[1:] |= after
            keep[:len(joined)] |= joined
            end = rows.shape[1] - (batch is not None)
            yield dict(zip(names, rows[:, :end][:, keep[:end]]))
            last, joined = rows[:, end:], keep[end:]

    sent = map_stream(docs, run, "token long, node long, place int, size int, matches int")
    return cut_lineage(map_stream(sent.repartition("token").sortWithinPartitions("token", "node"), met,
                                  "token long, node long, place int, size int, matches int"))


def meeting_places(shared: DataFrame, labels: DataFrame | None, deal: int = 0) -> DataFrame:
    """``shared`` with each node's ``component`` and ``turn``, and how many ``rows`` its token has.

    Tokens whose nodes are all connected by ``labels`` (``node, component``) are left
    out. Each ``deal`` puts the nodes into another order. Tokens that mostly
    the same nodes hold mostly get the same ``crowd``, the first turn among them.
    """
    named = shared.withColumn("component", F.col("node"))
    if labels is not None:
        named = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    token, turn = Window.partitionBy("token"), F.xxhash64("node", F.lit(deal))
    mixed = named.withColumns({"rows": F.count(F.lit(1)).over(token), "one": F.min("component").over(token), "other": F.max("component").over(token),
                               "crowd": F.min(turn).over(token)}).where("one != other").drop("one", "other")
    return mixed.withColumn("turn", turn)


def add_up_meetings(found: list[np.ndarray]) -> np.ndarray:
    """One column for each pair of ``a, b, sizes, matches, met, left``: its meetings, and the least that is left."""
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort(rows[1::-1])]
    begins = np.flatnonzero(np.diff(rows[:2], prepend=~rows[:2, :1]).any(axis=0))
    return np.stack([*rows[:4, begins], np.add.reduceat(rows[4], begins), np.minimum.reduceat(rows[5], begins)])


def candidates(places: DataFrame, chosen: DataFrame, percent: int, hubs: int | None = None) -> DataFrame:
    """Pairs of nodes ``a, b`` of different components that share enough of their prefixes to be worth a comparison, and their ``sizes`` in all.

    ``chosen`` has each node's ``sketch``. With ``hubs``, nodes meet only that many others of their part of a token.
    """
    # Parts never meet each other's hubs, and hubs cost little, so crowds are only cut for them if they are huge.
    parts = F.ceil(F.col("rows") / (CROWD if hubs else TASK_ROWS)).cast("int")
    cells = places.withColumn("parts", parts).withColumn("part", F.pmod("turn", F.col("parts")).cast("int"))
    if hubs:
        cells = cells.withColumn("with", F.col("part"))
    else:
        cells = cells.withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
    low, high = F.least("part", "with"), F.greatest("part", "with")
    cells = cells.select(F.xxhash64("token", low, high).alias("cell"), F.xxhash64("crowd", low, high).alias("task"), "turn", "node", "place", "size",
                         "matches", "component", "part", (F.col("part") == F.col("with")).alias("home"), "rows")
    if not hubs:  # hubs make few pairs
        sketches = cells.where(F.col("rows") > SKETCHED).select("task", "node").distinct().join(chosen.select("node", "sketch"), "node")
        cells = cells.unionByName(sketches, allowMissingColumns=True)
    else:
        cells = cells.withColumn("sketch", F.lit(None).cast("binary"))
    cells = cells.drop("rows")

    sent = ("a", "b", "sizes", "matches", "met", "left")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        names = ("cell", "node", "place", "size", "matches", "component", "part", "home")
        rest, found, kept = np.empty((len(names), 0), np.int64), [], 0
        known, sketches = {}, Sketches({})

        def summed() -> np.ndarray:
            rows = add_up_meetings(found)
            return rows[:, ~too_different(sketches.least_differences(rows[0], rows[1]), rows[2], percent)]

        for batch in chain(batches, [None]):
            if batch is None:
                full, rest = rest, None
            else:
                own = batch.filter(batch.column("cell").is_null())  # sketches come before all meetings
                if len(own):
                    known.update(zip(own.column("node").to_pylist(), own.column("sketch").to_pylist()))
                    batch = batch.filter(batch.column("cell").is_valid())
                if known and len(batch):
                    sketches, known = Sketches(known), {}
                rest = np.concatenate([rest, [batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in names]], axis=1)
                cut = np.searchsorted(rest[0], rest[0, -1]) if rest.shape[1] else 0
                full, rest = rest[:, :cut], rest[:, cut:]
            cell, node, place, size, matches, component, part, home = full
            level = np.maximum(place - (size - needed(size, percent)) + 1, 1)
            first = np.arange(len(cell))
            after = first + 1
            if hubs:
                first = first[first - np.searchsorted(cell, cell) < hubs]
            else:  # nodes of one component stand together and needn't meet
                ends = np.append(np.flatnonzero((np.diff(cell) != 0) | (np.diff(component) != 0)) + 1, len(cell))
                after = ends[np.searchsorted(ends, first, "right")]
            for gap in count():
                first = first[after[first] + gap < len(cell)]
                first = first[cell[first] == cell[after[first] + gap]]
                if not len(first):
                    break
                i, j = first, after[first] + gap
                # Nodes of one part meet in the cell of that part alone.
                fit = (component[i] != component[j]) & ((part[i] != part[j]) | (home[i] > 0))
                i, j = i[fit], j[fit]
                both, least = size[i] + size[j], np.minimum(matches[i], matches[j])
                # Sets of these sizes that are similar have this many tokens in common, and so many of them this early.
                common = -(-percent * both // (100 + percent))
                fit = (np.maximum(level[i], level[j]) <= least) & (common <= np.minimum(size[i], size[j]))
                fit &= np.maximum(place[i] - size[i], place[j] - size[j]) < least - common
                # Before this token no more can be shared than the smaller place tells, behind it no more than is left.
                left = np.minimum(size[i] - place[i], size[j] - place[j]) - 1
                fit &= np.minimum(place[i], place[j]) + 1 + left >= common
                i, j = i[fit], j[fit]
                found.append(np.stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j]), both[fit], least[fit], np.ones_like(i), left[fit]]))
                kept += len(i)
                if kept > KEPT_MEETINGS:
                    found = [summed()]
                    kept = found[0].shape[1]
                    if kept > KEPT_MEETINGS // 2:
                        yield dict(zip(sent, found[0]))
                        found, kept = [], 0
        if kept:
            yield dict(zip(sent, summed()))

    # The tokens of one crowd go to one task, so that each pair's meetings are added up there before they are sent on.
    pairs = map_stream(cells.repartition("task").sortWithinPartitions("cell", "turn" if hubs else "component"), pair,
                       "a long, b long, sizes long, matches int, met long, left int")
    # Behind the last shared token at most the rest of the smaller set can be shared too.
    met, left = F.sum("met"), F.min("left")
    return pairs.groupBy("a", "b", "sizes", "matches").agg(met.alias("met"), left.alias("left")).where(
        (F.col("met") >= F.col("matches")) & ((F.col("met") + F.col("left")) * (100 + percent) >= F.col("sizes") * percent)).select("a", "b", "sizes")


def listed(pairs: DataFrame, chosen: DataFrame) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Keeps the rows whose ``id`` stands for a node of ``pairs``, and a few others."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(chosen.select("node", "id"), "node")
    bit = F.pmod(F.col("id"), F.lit(FILTER_BITS)) + 1
    blocks = wanted.where("id is not null").groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()  # of fixed size, whatever the corpus
    filled = {r["block"] - 1: bytes(r["bits"]) for r in blocks}
    block_bits = 8 * max(map(len, filled.values()), default=1)

    def known(key: int | None) -> bool:
        if key is None:
            return True
        block, at = divmod(key % FILTER_BITS, block_bits)
        return block in filled and filled[block][at >> 3] >> (at & 7) & 1 == 1

    return lambda batch: batch.filter(pa.array(map(known, batch.column("id").to_pylist()), pa.bool_()))


def maybe_overlapping(pairs: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose sketches differ too much for sets that overlap enough, and how much the others differ: ``apart``."""
    near = listed(pairs, chosen)

    def find(batch: pa.RecordBatch) -> dict:
        rows = near(batch)
        return {c: rows.column(c) for c in ("node", "sketch")}

    def compare(batch: pa.RecordBatch) -> dict:
        apart = np.fromiter(map(least_difference, batch.column("one").to_pylist(), batch.column("other").to_pylist()), np.int64, len(batch))
        fit = ~too_different(apart, batch.column("sizes").to_numpy(), percent)
        return {"a": batch.column("a").to_numpy()[fit], "b": batch.column("b").to_numpy()[fit], "apart": apart[fit]}

    found = map_batches(chosen.select("id", "node", "sketch"), find, "node long, sketch binary")
    both = pairs.join(found.select(F.col("node").alias("a"), F.col("sketch").alias("one")), "a").join(
        found.select(F.col("node").alias("b"), F.col("sketch").alias("other")), "b")
    return cut_lineage(map_batches(both, compare, "a long, b long, apart long"))


def closest(pairs: DataFrame, deal: int) -> DataFrame:
    """Of each node's ``pairs`` with nodes before it in the order of the ``deal``, the one whose sketches differ least."""
    a, b = (F.struct(F.xxhash64(c, F.lit(deal)).alias("turn"), F.col(c).alias("node")) for c in ("a", "b"))
    first = pairs.groupBy(F.greatest(a, b)["node"].alias("node")).agg(F.min(F.struct("apart", F.least(a, b).alias("hub")))["hub"]["node"].alias("hub"))
    return cut_lineage(first.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")))


def unconnected(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose nodes are in different components by ``labels``."""
    for c in ("a", "b"):
        pairs = pairs.join(labels.select(F.col("node").alias(c), F.col("component").alias(f"{c}_component")), c, "left")
    return cut_lineage(pairs.where(F.coalesce("a_component", "a") != F.coalesce("b_component", "b")).select("a", "b", "apart"))


def many(pairs: DataFrame) -> bool:
    """Whether there are more than ``FEW`` pairs for each of their nodes."""
    return pairs.count() > FEW * pairs.select("a").union(pairs.select("b")).distinct().count()


def overlapping(pairs: DataFrame, docs: DataFrame, chosen: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose sets overlap enough. ``chosen`` names a document for each node."""
    near = listed(pairs, chosen)

    def find(batch: pa.RecordBatch) -> dict:
        found = {set_key(shingle_set(t, shingle_words)): t for t in texts(near(batch), "text")}
        return {"node": list(found), "text": list(found.values())}

    def compare(batch: pa.RecordBatch) -> dict:
        kept = []
        for pair in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist()):
            both = np.sort(np.concatenate([shingle_set(t, shingle_words) for t in pair]))
            common = np.count_nonzero(both[1:] == both[:-1])
            kept.append(100 * common >= percent * (len(both) - common))
        return {c: batch.column(c).to_numpy()[np.array(kept, bool)] for c in ("a", "b")}

    found = map_batches(docs, find, "node long, text binary").groupBy("node").agg(F.first("text").alias("text"))
    both = pairs.join(found.select(F.col("node").alias("a"), F.col("text").alias("one")), "a").join(
        found.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")
    return cut_lineage(map_batches(both, compare, "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                      percent: int = 80) -> DataFrame:
    """``id_col, n_shingles, component_id`` of each row.

    Documents are linked when their sets of shingles have at least ``percent`` of their
    union in common; the component is the smallest id that links lead to. Null, empty
    and blank texts have no shingles and no links. Rows with a null id get the
    component of the documents they are linked with, or null. Repeated rows appear as
    often as in the input; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described, counts = describe(rows, shingle_words)
    chosen = cut_lineage(described.where("size > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")))
    shared = shared_prefixes(rows, counts, shingle_words, percent)

    tried = links = rows.sparkSession.createDataFrame([], "a long, b long")
    labels = found = None
    for deal in count():
        places = cut_lineage(meeting_places(shared, labels, deal))
        shared = places.select(shared.columns)  # tokens whose nodes are all connected never matter again
        # Once no crowd is left that more hubs would connect, all others meet.
        last = deal == DEALS or deal > 0 and (found.isEmpty() or places.where(F.col("rows") > CROWD).isEmpty())
        hubs = None if last else HUBS
        pairs = cut_lineage(candidates(places, chosen, percent, hubs).join(tried, ["a", "b"], "left_anti"))
        pairs = maybe_overlapping(pairs, chosen, percent)
        earlier, links, tried = links, [], [tried]
        for again in range(DEALS):
            if not many(pairs):
                break
            some = closest(pairs, deal + again)
            tried.append(some)
            links.append(overlapping(some, rows, chosen, shingle_words, percent))
            labels = connected_components(reduce(DataFrame.union, links, earlier), "a", "b")
            pairs = unconnected(pairs.join(some, ["a", "b"], "left_anti"), labels)
        found = reduce(DataFrame.union, links, overlapping(pairs, rows, chosen, shingle_words, percent))
        links, tried = earlier.union(found), reduce(DataFrame.union, [*tried, pairs.select("a", "b")])
        labels = connected_components(links, "a", "b")
        if last:
            break
    named = chosen.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = named.join(smallest, "component").select("node", "component_id")
    empty = described.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    return described.where("size > 0").join(groups, "node").select("id", "size", "component_id").union(empty).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def corpus_similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group of every document among those that hold nearly the same runs of five words."""
    return similar_documents(read_table(spark, table_dir, "documents"))
