"""Control, effective ownership and influence against direct computations of their definitions."""

import math
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidegraph.plans import graph_jobs

from .graph_by_hand import scc_labels


def stakes_by_hand(companies, holdings):
    last = {}
    for r in holdings:
        u, v, share = r["investor_id"], r["investee_id"], r["share_pct"]
        if share is not None and math.isfinite(share) and u != v and u in companies and v in companies:
            last[u, v] = max(last.get((u, v), (r["filed"], share)), (r["filed"], share))
    return {pair: share for pair, (_, share) in last.items() if share > 0}


def control_by_hand(stakes):
    out, found = defaultdict(dict), {}
    for (u, v), share in stakes.items():
        out[u][v] = share
    for c in list(out):
        group = {c}
        while True:
            sums = defaultdict(list)
            for holder in group:
                for v, share in out.get(holder, {}).items():
                    if v != c:
                        sums[v].append((holder, share))
            now = {c} | {v for v, held in sums.items() if round(sum(s for _, s in held), 6) > 50}
            if now == group:
                break
            group = now
        found |= {(c, v): (round(sum(s for _, s in sums[v]), 6), sorted(h for h, _ in sums[v])) for v in group - {c}}
    return found


def effective_by_hand(companies, holdings, stakes):
    label = scc_labels(sorted({x for p in stakes for x in p}), sorted(stakes))
    out = defaultdict(list)
    for (u, v), share in stakes.items():
        if label[u] != label[v]:
            out[u].append((v, share))
    found = {}
    for owner in companies - {r["investee_id"] for r in holdings}:
        level = {owner: 1.0}
        while level:
            ahead = defaultdict(float)
            for u, worth in level.items():
                for v, share in out[u]:
                    ahead[v] += worth * share / 100
            for v, worth in ahead.items():
                found[owner, v] = found.get((owner, v), 0) + 100 * worth
            level = ahead
    return {pair: (total, dict(out[pair[0]]).get(pair[1], 0.0)) for pair, total in found.items()}


def ranks_by_hand(companies, stakes):
    total, n = defaultdict(float), len(companies)
    for (_, v), share in stakes.items():
        total[v] += share
    rank = dict.fromkeys(companies, 1 / n)
    for _ in range(250):
        loose = sum(r for v, r in rank.items() if v not in total)
        ahead = dict.fromkeys(companies, 0.15 / n + 0.85 * loose / n)
        for (u, v), share in stakes.items():
            ahead[u] += 0.85 * rank[v] * share / total[v]
        rank = ahead
    return rank


def check(spark, folder):
    companies = {r["company_id"] for r in pq.read_table(os.path.join(folder, "companies.parquet")).to_pylist()}
    holdings = pq.read_table(os.path.join(folder, "holdings.parquet")).to_pylist()
    stakes = stakes_by_hand(companies, holdings)
    got = [tuple(r) for r in graph_jobs.company_control(spark, folder).collect()]
    want = control_by_hand(stakes)
    assert {(c, v): h for c, v, _, h in got} == {pair: h for pair, (_, h) in want.items()} and len(got) == len(want)
    assert all(abs(pct - want[c, v][0]) < 2e-6 for c, v, pct, _ in got)
    got = {(o, v): (e, d) for o, v, e, d in graph_jobs.effective_ownership(spark, folder).collect()}
    want = effective_by_hand(companies, holdings, stakes)
    assert got.keys() == want.keys()
    assert all(got[p] == pytest.approx(want[p], rel=1e-9) for p in want)
    got = dict(map(tuple, graph_jobs.company_influence_rank(spark, folder).collect()))
    want = ranks_by_hand(companies, stakes)
    assert got.keys() == want.keys() and all(abs(got[c] - want[c]) <= 1e-4 * want[c] for c in want)
    return control_by_hand(stakes)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ownership_analyses(spark, which):
    check(spark, os.path.join(os.environ["TEST_DATA_DIR"], which))


def test_groups_control_together_and_cycles_end(spark, tmp_path):
    """A made-up network: 1 controls 4 only through 2 and 3, then 5 through 4; 6, 7 and 8 hold each other."""
    stakes = [(1, 2, 60), (1, 3, 50.5), (2, 4, 30), (3, 4, 20.5), (4, 5, 26), (1, 5, 25), (5, 1, 90), (6, 7, 80), (7, 8, 80),
              (8, 6, 80), (1, 6, 20), (9, 9, 100), (9, 2, 0), (9, 3, None), (10, 99, 70), (10, 9, 50.0000004)]
    pq.write_table(pa.table({"company_id": list(range(1, 12)), "name": ["n"] * 11, "kind": ["fund"] * 11,
                             "registered": pa.array([0] * 11, pa.date32()), "capital": [1.0] * 11}), str(tmp_path / "companies.parquet"))
    pq.write_table(pa.table({"investor_id": [s[0] for s in stakes], "investee_id": [s[1] for s in stakes],
                             "share_pct": pa.array([s[2] for s in stakes], pa.float64()),
                             "filed": pa.array([0] * len(stakes), pa.date32())}), str(tmp_path / "holdings.parquet"))
    found = check(spark, str(tmp_path))
    assert found[1, 4] == (50.5, [2, 3]) and found[1, 5] == (51.0, [1, 4]) and (6, 6) not in found and (10, 9) not in found
    assert {v for c, v in found if c == 6} == {7, 8}
