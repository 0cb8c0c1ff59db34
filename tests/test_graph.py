import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidegraph.plans import graph_jobs

from . import graph_by_hand
from .compare import assert_same, norm


def read(which, name):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], which, f"{name}.parquet")).to_pylist()


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ownership_analyses_match_direct_computation(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    companies = {r["company_id"]: r["name"] for r in read(which, "companies")}
    holdings = [(r["investor_id"], r["investee_id"], r["share_pct"]) for r in read(which, "holdings")]
    members, summary = graph_by_hand.ownership(companies, holdings)
    got = rows(graph_jobs.group_membership(spark, d).drop("mem_type", "tag"))
    assert_same(got, [tuple(norm(x) for x in m) for m in members], "group_membership")
    assert_same(rows(graph_jobs.group_owner_summary(spark, d)), [tuple(norm(x) for x in s) for s in summary],
                "group_owner_summary")
    assert_same(rows(graph_jobs.root_paths(spark, d)),
                [tuple(norm(x) for x in r) for r in graph_by_hand.root_paths(companies, holdings)], "root_paths")


def write_graph(vertices, edges):
    d = tempfile.mkdtemp(prefix="graph-case-")
    pq.write_table(pa.table({"company_id": pa.array([v for v in vertices], pa.int64()),
                             "name": [f"n{v}" for v in vertices], "kind": ["fund"] * len(vertices),
                             "registered": pa.array([0] * len(vertices), pa.date32()),
                             "capital": pa.array([1e6] * len(vertices), pa.float64())}),
                   os.path.join(d, "companies.parquet"))
    pq.write_table(pa.table({"investor_id": pa.array([e[0] for e in edges], pa.int64()),
                             "investee_id": pa.array([e[1] for e in edges], pa.int64()),
                             "share_pct": pa.array([e[2] for e in edges], pa.float64()),
                             "filed": pa.array([0] * len(edges), pa.date32())}),
                   os.path.join(d, "holdings.parquet"))
    return d


# The eight-company example: roots 2, 7 and 8; the stake 5 -> 1 is filed twice.
EIGHT = [(2, 1, 40), (3, 1, 20), (4, 1, 60), (5, 1, 20), (5, 1, 20), (4, 3, 60), (2, 3, 40), (2, 4, 20),
         (6, 4, 40), (5, 4, 40), (2, 6, 40), (5, 6, 40), (7, 6, 20), (8, 5, 40)]


def test_eight_company_example(spark):
    d = write_graph(range(1, 9), EIGHT)
    m = {(r.target_id, r.group_id): (r.score, r.score_total) for r in graph_jobs.group_membership(spark, d).collect()}
    assert len(m) == 16
    assert m[(1, 2)] == (120.0, 120.0) and m[(1, 8)] == (80.0, 100.0) and m[(4, 8)] == (40.0, 80.0)
    assert m[(6, 7)] == (20.0, 20.0) and m[(8, 8)] == (100.0, 100.0)
    p = {(r.id, r.root_id): r.path for r in graph_jobs.root_paths(spark, d).collect()}
    assert len(p) == 13
    assert p[(1, 7)] == "7#6#4" and p[(3, 8)] == "8#5#4" and p[(4, 8)] == "8#5" and p[(1, 2)] == "2"
    assert sorted(r.company_id for r in graph_jobs.graph_roots(spark, d).collect()) == [2, 7, 8]


def test_cycles_self_stakes_and_long_chains(spark):
    # 1 -> 2 -> 3 -> 2 is a cycle; 4 holds itself; a chain 10 -> 11 -> ... -> 22 is longer than ten levels.
    chain = [(i, i + 1, 10.0) for i in range(10, 22)]
    edges = [(1, 2, 50.0), (2, 3, 30.0), (3, 2, 30.0), (4, 4, 5.0), (1, 4, 60.0), (1, 5, None)] + chain
    d = write_graph(list(range(1, 6)) + list(range(10, 23)) + [30], edges)
    companies = {v: f"n{v}" for v in list(range(1, 6)) + list(range(10, 23)) + [30]}
    members, summary = graph_by_hand.ownership(companies, edges)
    got = rows(graph_jobs.group_membership(spark, d).drop("mem_type", "tag"))
    assert_same(got, [tuple(norm(x) for x in m) for m in members], "group_membership")
    assert_same(rows(graph_jobs.group_owner_summary(spark, d)), [tuple(norm(x) for x in s) for s in summary], "summary")
    assert_same(rows(graph_jobs.root_paths(spark, d)),
                [tuple(norm(x) for x in r) for r in graph_by_hand.root_paths(companies, edges)], "root_paths")
    deepest = {r.id: r.hops for r in graph_jobs.root_paths(spark, d).collect() if r.root_id == 10}
    assert max(deepest.values()) == 10 and 21 not in deepest and 20 in deepest
    dist = {r.company_id: r.distance for r in graph_jobs.shortest_paths(spark, d).collect()}
    assert dist[1] == 0.0 and dist[3] == 80.0 and dist[5] == float("inf") and dist[30] == float("inf")


def test_stake_cycles(spark):
    # A made-up graph: 1 -> 2 -> 3 -> 1 is a cycle, 4 holds itself, 5 -> 6 is acyclic.
    edges = [(1, 2, 10.0), (2, 3, 20.0), (3, 1, 30.0), (4, 4, 5.0), (5, 6, 50.0), (3, 5, 1.0)]
    d = write_graph(range(1, 7), edges)
    got = sorted(tuple(r) for r in graph_jobs.stake_cycles(spark, d).collect())
    assert got == [(1, 3, 3, 60.0), (4, 1, 1, 5.0)]
