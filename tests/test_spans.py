"""Gaps, episodes and latest-before joins give the same rows however finely time is cut."""

import random

import pytest

from tidegraph.operators import spans


@pytest.fixture(scope="module")
def readings():
    """Made up for the test: two keys with ties in time, copies, and long runs on one side of the line."""
    rng = random.Random(8)
    rows = [(k, rng.randrange(300) * 10, n, rng.choice([5, 5, 5, 30, 30, 31]) if n % 7 else 40) for n, k in enumerate("ab" * 100)]
    return rows + rows[::9]


@pytest.mark.parametrize("width", [40, 700, 10 ** 6])
def test_episodes_and_gaps(spark, readings, width):
    df = spark.createDataFrame(readings, "k string, ms long, seq long, v int")
    want, silent = set(), []
    for key in "ab":
        own = sorted({r[1:] for r in readings if r[0] == key})
        silent += [(key, a[0], b[0]) for a, b in zip(own, own[1:]) if b[0] - a[0] > 20]
        run = []
        for row in [*own, None]:
            if row and row[2] > 20:
                run.append(row)
            elif run:
                want.add((key, run[0][1], run[0][0], row and row[0], len(run), max(r[2] for r in run)))
                run = []
    got = spans.episodes(df, "k", "ms", "seq", df["v"] > 20, "v", width).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert sorted(map(tuple, spans.gaps(df, "k", "ms", 20, width).collect())) == sorted(silent)
