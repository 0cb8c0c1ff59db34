"""Joins by shingles, manifests, resampling and the corpus pipeline, on small made-up rows with odd ones among them."""

import hashlib
import math
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidegraph.llm import merkle, resampling, shingle_join, weak_labels

SCHEMA = "doc_id long, text string, source string, node string, root string, kept string"
WORDS = [a + b for a in "ka lo mi ne pu ra si to".split() for b in "ba de fi go hu".split()]


def words(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: a crowd of near-copies, texts built from common lines, odd ones; the last columns only clash by name."""
    rng = random.Random(11)
    base, licence = words(rng, 120), words(rng, 60)
    texts = []
    for k in range(40):
        near = list(base)
        for _ in range(k % 6):
            near[rng.randrange(len(near))] = "x%d" % rng.randrange(10 ** 6)
        texts.append(" ".join(near))
    texts += [" ".join(words(rng, rng.randrange(1, 30)) + licence) for _ in range(20)]
    texts += [" ".join(words(rng, n)) for n in (1, 2, 4, 5, 6, 19, 20, 3000)]
    texts += [texts[41], texts[60].upper(), None, None, "", " \n\t", "Ünder 7_up – Żółć", "a b", "a  b"]
    return [(k * 3 + 1, t, None if k % 7 == 0 else f"s{k % 3}", "n", "r", "k") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def groups_by_hand(rows, percent):
    sets = {}
    for key, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {(k, len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("crowd,part", [(256, 4096), (4, 8)])
def test_shingle_join_finds_every_group(docs, rows, monkeypatch, crowd, part):
    monkeypatch.setattr(shingle_join, "CROWD", crowd)
    monkeypatch.setattr(shingle_join, "TASK_ROWS", part)
    got = {tuple(r) for r in shingle_join.similar_documents(docs).collect()}
    assert got == groups_by_hand(rows, 80)
    assert len({c for _, _, c in got}) < len(got) - 20


def test_crowd_is_compared_in_proportion_to_its_size(spark, monkeypatch):
    rng, compared, compare = random.Random(4), [], shingle_join.overlapping
    base = words(rng, 200)
    rows = [(k, " ".join([*base[:k], f"x{k}", *base[k + 1:]])) for k in range(150)]  # near-copies made up for the test

    def counted(pairs, *others):
        compared.append(pairs.count())
        return compare(pairs, *others)

    monkeypatch.setattr(shingle_join, "overlapping", counted)
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and len(got) == len(rows)
    assert sum(compared) < 2 * len(rows)


def test_crowd_without_links_sends_few_pairs_on(spark, monkeypatch):
    rng, sent, candidates = random.Random(8), [], shingle_join.candidates
    base = words(rng, 200)
    rows = []
    for k in range(60):  # made up for the test: any two have two thirds in common
        text = list(base)
        for at in range(4):
            text[(k * 3 + at * 50) % 190 + 5] = f"x{k}y{at}"
        rows.append((k, " ".join(text)))

    def counted(*given):
        pairs = candidates(*given)
        sent.append(pairs.count())
        return pairs

    monkeypatch.setattr(shingle_join, "candidates", counted)
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(k, k) for k in range(60)}
    assert sent[0] > 0 and sent[-1] < 5  # of 1,770; a sketch may miss a difference


def test_many_sketches_are_compared_like_two():
    rng = random.Random(9)
    sets = [shingle_join.shingle_set(" ".join(words(rng, n)).encode(), 5) for n in (3, 40, 70, 130, 150, 600)]
    known = {k * 7 - 9: shingle_join.sketch(s) for k, s in enumerate(sets)}
    sketches = shingle_join.Sketches(known)
    for a in known:
        for b in known:
            got = sketches.least_differences(np.array([a, 1]), np.array([b, a])).tolist()
            truth = len(set(sets[(a + 9) // 7].tolist()) ^ set(sets[(b + 9) // 7].tolist()))
            near = max(len(known[a]), len(known[b])) <= 2 * min(len(known[a]), len(known[b]))
            assert got == [shingle_join.least_difference(known[a], known[b]) if near else 0, 0] and got[0] <= truth


def test_sketches_never_overstate_a_difference():
    rng = random.Random(6)
    for size in (1, 5, 40, 300, 3000):
        one = words(rng, size)
        other = [w if rng.random() < 0.95 else "y" for w in one] + words(rng, size // 9)
        a, b = (shingle_join.shingle_set(" ".join(t).encode(), 5) for t in (one, other))
        real = len(set(a.tolist()) ^ set(b.tolist()))
        least = shingle_join.least_difference(shingle_join.sketch(a), shingle_join.sketch(b))
        assert real / 2 <= least <= real


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(leaves):
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for k, i in enumerate(at):
            first = i // 3 * 3
            proofs[k].append(("".join(level[first:i]), "".join(level[i + 1:first + 3])))
        at, level = [i // 3 for i in at], [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def test_manifest_proves_each_row(docs, rows):
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("text"))
    received = F.when(F.col("doc_id") % 2 == 0, leaf).otherwise(merkle.leaf_digest(F.col("doc_id"), F.lit("altered")))
    proven = merkle.verify(merkle.manifest(docs.withColumn("received", received), leaf, keep=["received"]), "received")
    got = {r["doc_id"]: (*(bytes(r[c]).hex() for c in ("leaf", "subroot", "root")),
                         [(bytes(s["before"]).hex(), bytes(s["after"]).hex()) for s in r["proof"]], r["verified"]) for r in proven.collect()}
    own = {r[0]: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:2])) for r in rows}
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, s))
    members = {s: sorted(r[0] for r in rows if r[2] == s) for s in sources}
    trees = {s: tree_by_hand([own[k] for k in members[s]]) for s in sources}
    root, tops = tree_by_hand([trees[s][0] for s in sources])
    assert got == {k: (own[k], trees[s][0], root, trees[s][1][i] + tops[n], k % 2 == 0)
                   for n, s in enumerate(sources) for i, k in enumerate(members[s])}


def test_manifest_of_one_row_and_of_repeated_rows(spark, docs):
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("text"))
    one = merkle.manifest(docs.limit(1), leaf).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []
    twice = spark.createDataFrame([(None, "a", "s"), (1, "b", "s"), (1, "b", "s"), (1, "c", None)], "doc_id long, text string, source string")
    proven = merkle.verify(merkle.manifest(twice.withColumn("same", leaf), leaf, keep=["same"]), "same")
    assert [r["verified"] for r in proven.collect()] == [True] * 4


def test_resampling_draws_what_reads_like_the_target(spark, docs, rows):
    target = spark.createDataFrame([(rows[0][1],), (None,)], "text string")
    got = {tuple(r) for r in resampling.resample(docs, target, percent=30).collect()}

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
        return len(w), [crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    every, wanted = [b for r in rows for b in features(r[1])[1]], features(rows[0][1])[1]
    gain = {b: math.floor(1000 * math.log((wanted.count(b) + 1) * (len(every) + 10_000) / ((every.count(b) + 1) * (len(wanted) + 10_000))))
            for b in set(every)}
    scored = []
    for key, text, *_ in rows:
        n, own = features(text)
        weight = sum(gain[b] for b in own) // max(len(own), 1)
        noise = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        scored.append((key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32))), n >= 20))
    order = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(order[:30 * len(order) // 100])}
    assert got == {(*r[:4], rank.get(r[0])) for r in scored}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert shingle_join.similar_documents(none).count() == 0
    assert merkle.manifest(none, merkle.leaf_digest(F.col("doc_id"))).count() == 0
    assert resampling.resample(none, none).count() == 0
    assert resampling.resample(docs, none).where("rank is not null").count() > 0


@pytest.mark.parametrize("labelled", [[], [(-5, 1), (-6, 0), (None, 1)]])
def test_without_matching_labels_the_rules_decide(spark, labelled):
    labels = spark.createDataFrame(labelled, "doc_id long, toxic int")
    # Made up for the test: one text that any rule on shape rejects.
    noise = spark.createDataFrame([(-1, "buy!! now$$ cheap## " * 30)], "doc_id long, text string")
    texts = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    got = {r["doc_id"]: r for r in weak_labels.classify(texts.union(noise), labels).collect()}
    assert not any(math.isnan(r["reject_probability"]) for r in got.values())
    assert not got.pop(-1)["kept"]
    assert sum(r["kept"] for r in got.values()) > 0.8 * len(got)


def test_cut_texts_return_to_their_own_rows(spark):
    rng = random.Random(2)
    shared, one, other = (" ".join(words(rng, 30)) for _ in range(3))
    table = [(1, shared, "a"), (2, one + " " + shared, "b"), (2, other, "c"), (3, shared, "d"), (4, None, "e"), (5, "", None)]
    docs = spark.createDataFrame([(*r, 0) for r in table], "doc_id long, text string, kept string, n_chars long")
    got = {(r["doc_id"], r["kept"]): r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got.pop((2, "b")).strip() == one
    assert got == {(1, "a"): shared, (2, "c"): other, (4, "e"): None, (5, None): ""}
