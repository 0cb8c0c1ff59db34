"""The language model's view of running text: pairs of words, on texts made up for the test."""

import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from tidegraph.llm import context_mixing

AFTER = {w: random.Random(w).sample("river stone light paper garden window under over quiet seven early cold".split(), 3)
         for w in "river stone light paper garden window under over quiet seven early cold".split()}


def running_text(rng, n):
    words = [rng.choice([*AFTER])]
    while len(words) < n:
        words.append(rng.choice(AFTER[words[-1]]))
    return words


def test_running_text_beats_its_shuffled_words(spark):
    rng = random.Random(3)
    held = [k for k in range(10_000, 10_700) if zlib.crc32(str(k).encode()) % 7 == 2]
    learnt = [k for k in range(1500) if zlib.crc32(str(k).encode()) % 7 != 2]
    rows = [(k, " ".join(running_text(rng, 40))) for k in learnt]
    real, shuffled = held[:len(held) // 2], held[len(held) // 2:]
    for a, b in zip(real, shuffled):
        words = running_text(rng, 40)
        rows += [(a, " ".join(words)), (b, " ".join(rng.sample(words, len(words))))]
    got = {r.doc_id: r.score for r in context_mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pairs = list(zip(real, shuffled))
    assert sum(got[a] > got[b] for a, b in pairs) >= 0.9 * len(pairs)
    # What a text taught the model about itself doesn't count: both kinds take about as many bits.
    mean = {kind: np.mean([got[k] for k in ids]) for kind, ids in (("learnt", learnt), ("held out", real))}
    assert mean["learnt"] == pytest.approx(mean["held out"], rel=0.05)


def test_chances_after_a_word_add_up_to_one():
    rng = random.Random(5)
    token = np.array([rng.randrange(1, 6) if k % 9 else 0 for k in range(1, 901)])  # every ninth ends a text
    pair = context_mixing.word_pairs(token, np.random.default_rng(5).integers(0, 2 ** 63, 6, np.uint64))[1]
    seen = Counter(zip(np.roll(token, 1).tolist(), token.tolist()))
    assert np.bincount(pair)[pair].tolist() == [seen[a, b] for a, b in zip(np.roll(token, 1).tolist(), token.tolist())]
    alone = -np.log2(np.bincount(token) / len(token))
    for before in range(6):
        follow = np.array([seen[before, word] for word in range(6)])
        for bits in context_mixing.after_others(alone, follow, np.full(6, follow.sum())):
            assert np.exp2(-bits).sum() == pytest.approx(1)


def test_kinds_within_a_text():
    text, kind = np.array([0, 0, 0, 1, 1, 2]), np.array([4, 4, 7, 4, 7, 7])
    assert context_mixing.within_text(text, kind).tolist() == [2, 2, 1, 1, 1, 1]


def test_many_texts_take_little_more_memory_than_some():
    rng, peaks = np.random.default_rng(1), []
    for texts in (500, 4000):
        sizes = np.full(texts, 300)
        token = rng.integers(0, 5000, sizes.sum())
        bits = [rng.uniform(1, 20, len(token)) for _ in range(2)]
        tracemalloc.start()
        got = context_mixing.adapted(bits, token, sizes)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        alone = [context_mixing.adapted([b[k * 300:k * 300 + 300] for b in bits], token[k * 300:k * 300 + 300], sizes[:1])[0] for k in range(0, texts, 99)]
        assert got[::99] == pytest.approx(alone)
    assert peaks[1] < 2 * peaks[0]


def test_numbering_pairs_of_words_takes_little_memory():
    rng = np.random.default_rng(2)
    token, code = rng.integers(0, 50_000, 1_000_000, np.int32), rng.integers(0, 2 ** 63, 50_000, np.uint64)
    tracemalloc.start()
    pairs, pair = context_mixing.word_pairs(token, code)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.diff(pairs) > 0).all() and len(pairs) == pair.max() + 1
    assert peak < 45 * len(token)
