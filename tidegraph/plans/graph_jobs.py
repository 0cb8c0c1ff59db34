"""Jobs over the ownership graph: companies are vertices, holdings are stake
edges from investor to investee, weighted by share in percent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..graph import Graph
from ..graph import algorithms as alg
from ..graph import iterate as it
from ..graph import ownership as own
from ..session import cut_lineage
from ..sources.tables import read_table

log = logging.getLogger(__name__)


def ownership_graph(spark: SparkSession, base_dir: str) -> Graph:
    """Vertices ``(id, name, kind, registered, capital)``; edges ``(src, dst, value, filed)``."""
    c = read_table(spark, base_dir, "companies")
    h = read_table(spark, base_dir, "holdings")
    v = c.select(F.col("company_id").alias("id"), "name", "kind", "registered", "capital")
    e = h.select(F.col("investor_id").alias("src"), F.col("investee_id").alias("dst"),
                 F.col("share_pct").alias("value"), "filed")
    return Graph(v, e)


def _edges_out(g: Graph, *extra: str) -> DataFrame:
    return g.edges.select(F.col("src").alias("investor_id"), F.col("dst").alias("investee_id"),
                          F.col("value").alias("share_pct"), *extra)


def graph_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stakes whose investor or investee is not a known company."""
    d = ownership_graph(spark, base_dir).dangling_edges()
    return d.select(F.col("src").alias("investor_id"), F.col("dst").alias("investee_id"),
                    F.col("value").alias("share_pct"), "filed", "missing_src", "missing_dst")


GRAPH_VALIDATE_SQL = """
SELECT investor_id, investee_id, share_pct, filed,
       investor_id NOT IN (SELECT company_id FROM companies), investee_id NOT IN (SELECT company_id FROM companies)
FROM holdings
WHERE investor_id NOT IN (SELECT company_id FROM companies) OR investee_id NOT IN (SELECT company_id FROM companies)
"""


def graph_map_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every company vertex valued by its capital in millions."""
    g = ownership_graph(spark, base_dir).map_vertices(F.col("capital") / 1_000_000)
    return g.vertices.select(F.col("id").alias("company_id"), "value")


GRAPH_MAP_VERTICES_SQL = "SELECT company_id, capital / 1000000 FROM companies"


def graph_map_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stake valued as a fraction, self-stakes as 0.0."""
    g = ownership_graph(spark, base_dir)
    g = g.map_edges(F.when(F.col("src") == F.col("dst"), F.lit(0.0)).otherwise(F.col("value") / 100))
    return g.edges.select(F.col("src").alias("investor_id"), F.col("dst").alias("investee_id"), "value")


GRAPH_MAP_EDGES_SQL = """
SELECT investor_id, investee_id, CASE WHEN investor_id = investee_id THEN 0.0 ELSE share_pct / 100 END FROM holdings
"""


def translated_graph(spark: SparkSession, base_dir: str) -> Graph:
    """The ownership graph with ids as text keys ('C' and the digits), in vertices and edges alike."""
    return ownership_graph(spark, base_dir).translate_ids(lambda c: F.concat(F.lit("C"), c.cast("string")))


def graph_translate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stake edges with both ends translated to text keys."""
    g = translated_graph(spark, base_dir)
    return g.edges.select(F.col("src").alias("src_key"), F.col("dst").alias("dst_key"), F.col("value").alias("share_pct"))


GRAPH_TRANSLATE_SQL = "SELECT 'C' || investor_id, 'C' || investee_id, share_pct FROM holdings"

MILLION = 1_000_000


def filtered_graph(spark: SparkSession, base_dir: str) -> Graph:
    """Companies with capital of at least one million and the stakes between them."""
    return ownership_graph(spark, base_dir).filter_vertices(F.col("capital") >= MILLION)


def graph_filter_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stakes between companies with capital of at least one million (``filtered_graph`` has the vertices)."""
    return _edges_out(filtered_graph(spark, base_dir))


_BIG = "(SELECT company_id FROM companies WHERE capital >= 1000000)"
GRAPH_FILTER_VERTICES_SQL = f"""
SELECT investor_id, investee_id, share_pct FROM holdings WHERE investor_id IN {_BIG} AND investee_id IN {_BIG}
"""


def graph_subgraph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority stakes between companies with capital of at least one million."""
    g = ownership_graph(spark, base_dir).subgraph(F.col("capital") >= MILLION, F.col("value") >= 50)
    return _edges_out(g)


GRAPH_SUBGRAPH_SQL = GRAPH_FILTER_VERTICES_SQL + " AND share_pct >= 50"


def graph_in_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming stakes per company, zeros included."""
    return ownership_graph(spark, base_dir).in_degrees().withColumnRenamed("id", "company_id")


GRAPH_IN_DEGREES_SQL = """
SELECT c.company_id, count(h.investee_id) FROM companies c LEFT JOIN holdings h ON h.investee_id = c.company_id
GROUP BY c.company_id
"""


def graph_join_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex value (its id) increased by the number of stakes pointing to it; unmatched keep theirs."""
    g = ownership_graph(spark, base_dir).map_vertices(F.col("id"))
    counts = g.edges.groupBy(F.col("dst").alias("key")).agg(F.count(F.lit(1)).alias("input"))
    g = g.join_vertices(counts, "key", lambda old, n: old + n)
    return g.vertices.select(F.col("id").alias("company_id"), F.col("value").cast("bigint").alias("value"))


GRAPH_JOIN_VERTICES_SQL = """
SELECT c.company_id, c.company_id + coalesce(n, 0) FROM companies c
LEFT JOIN (SELECT investee_id, count(*) AS n FROM holdings GROUP BY 1) h ON h.investee_id = c.company_id
"""


def graph_join_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stake as a portion of the total listed stakes of its investor."""
    g = ownership_graph(spark, base_dir)
    totals = g.edges.groupBy(F.col("src").alias("key")).agg(F.sum("value").alias("input"))
    g = g.map_edges(F.col("value"), "share_pct").join_edges(
        totals, "key", lambda share, total: F.when(total != 0, share / total), on="src")
    return g.edges.select(F.col("src").alias("investor_id"), F.col("dst").alias("investee_id"), "share_pct", "value")


GRAPH_JOIN_EDGES_SQL = """
SELECT h.investor_id, h.investee_id, h.share_pct, h.share_pct / nullif(t.total, 0)
FROM holdings h JOIN (SELECT investor_id, sum(share_pct) AS total FROM holdings GROUP BY 1) t
  ON h.investor_id = t.investor_id
"""


def graph_reverse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stake flipped to point from investee to investor."""
    e = ownership_graph(spark, base_dir).reverse().edges
    return e.select("src", "dst", F.col("value").alias("share_pct"))


GRAPH_REVERSE_SQL = "SELECT investee_id, investor_id, share_pct FROM holdings"


def graph_undirected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stake and its reverse, nothing deduplicated."""
    e = ownership_graph(spark, base_dir).undirected().edges
    return e.select("src", "dst", F.col("value").alias("share_pct"))


GRAPH_UNDIRECTED_SQL = """
SELECT investor_id, investee_id, share_pct FROM holdings UNION ALL SELECT investee_id, investor_id, share_pct FROM holdings
"""


def graph_add_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placeholder vertices (kind 'unknown') for stake ends missing from the company list."""
    g = ownership_graph(spark, base_dir)
    ends = g.edges.select(F.col("src").alias("id")).union(g.edges.select(F.col("dst").alias("id"))).distinct()
    new = ends.select("id", F.lit(None).cast("string").alias("name"), F.lit("unknown").alias("kind"))
    g = g.add_vertices(new)
    return g.vertices.select(F.col("id").alias("company_id"), "name", "kind")


GRAPH_ADD_VERTICES_SQL = """
SELECT company_id, name, kind FROM companies UNION ALL
SELECT DISTINCT id, NULL, 'unknown' FROM (SELECT investor_id AS id FROM holdings UNION SELECT investee_id FROM holdings)
WHERE id NOT IN (SELECT company_id FROM companies)
"""


def mutated_graph(spark: SparkSession, base_dir: str) -> Graph:
    """The graph without special-purpose vehicles and the stakes touching them."""
    return ownership_graph(spark, base_dir).remove_vertices(F.col("kind") == "spv")


def graph_mutate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stakes left after removing special-purpose vehicles (``mutated_graph`` has the vertices)."""
    return _edges_out(mutated_graph(spark, base_dir), "filed")


_SPV = "(SELECT company_id FROM companies WHERE kind = 'spv')"
GRAPH_MUTATE_SQL = f"""
SELECT investor_id, investee_id, share_pct, filed FROM holdings
WHERE investor_id NOT IN {_SPV} AND investee_id NOT IN {_SPV}
"""


def filing_graphs(spark: SparkSession, base_dir: str) -> tuple[Graph, Graph]:
    """Graph A: stakes filed before 2023; graph B: filed from 2022 on. Vertices are edge ends."""
    e = ownership_graph(spark, base_dir).edges

    def of(edges):
        ids = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
        return Graph(ids, edges)

    return (of(e.where(F.col("filed") < F.lit("2023-01-01").cast("date"))),
            of(e.where(F.col("filed") >= F.lit("2022-01-01").cast("date"))))


def union_graph(spark: SparkSession, base_dir: str) -> Graph:
    a, b = filing_graphs(spark, base_dir)
    return a.union(b)


def graph_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stakes of both filing-period graphs (``union_graph`` has the distinct vertices)."""
    return _edges_out(union_graph(spark, base_dir), "filed")


GRAPH_UNION_SQL = """
SELECT investor_id, investee_id, share_pct, filed FROM holdings WHERE filed < DATE '2023-01-01' UNION ALL
SELECT investor_id, investee_id, share_pct, filed FROM holdings WHERE filed >= DATE '2022-01-01'
"""


def graph_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stakes of graph A not touching any vertex of graph B."""
    a, b = filing_graphs(spark, base_dir)
    return _edges_out(a.difference(b), "filed")


_BV = "(SELECT investor_id FROM holdings WHERE filed >= DATE '2022-01-01' UNION SELECT investee_id FROM holdings WHERE filed >= DATE '2022-01-01')"
GRAPH_DIFFERENCE_SQL = f"""
SELECT investor_id, investee_id, share_pct, filed FROM holdings
WHERE filed < DATE '2023-01-01' AND investor_id NOT IN {_BV} AND investee_id NOT IN {_BV}
"""


def graph_intersect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stakes present in both filing-period graphs with equal ends and share."""
    a, b = filing_graphs(spark, base_dir)
    e = a.intersect_edges(b, ["src", "dst", "value"])
    return e.select(F.col("src").alias("investor_id"), F.col("dst").alias("investee_id"), F.col("value").alias("share_pct"))


GRAPH_INTERSECT_SQL = """
SELECT investor_id, investee_id, share_pct FROM holdings WHERE filed < DATE '2023-01-01' INTERSECT
SELECT investor_id, investee_id, share_pct FROM holdings WHERE filed >= DATE '2022-01-01'
"""


def graph_reduce_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's smallest outgoing share; companies without one are absent."""
    g = ownership_graph(spark, base_dir)
    r = g.reduce_on_edges(F.col("value"), F.min, "out", "min_share").where(F.col("min_share").isNotNull())
    return r.join(g.vertices.select("id"), "id", "left_semi").select(F.col("id").alias("company_id"), "min_share")


GRAPH_REDUCE_EDGES_SQL = """
SELECT investor_id, min(share_pct) FROM holdings WHERE share_pct IS NOT NULL
  AND investor_id IN (SELECT company_id FROM companies) GROUP BY 1
"""


def graph_reduce_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each company, the summed capital of the companies investing in it."""
    g = ownership_graph(spark, base_dir)
    r = g.reduce_on_neighbors("capital", F.sum, "in", "investor_capital")
    return r.join(g.vertices.select("id"), "id", "left_semi").select(F.col("id").alias("company_id"), "investor_capital")


GRAPH_REDUCE_NEIGHBORS_SQL = """
SELECT h.investee_id, sum(c.capital) FROM holdings h JOIN companies c ON c.company_id = h.investor_id
WHERE h.investee_id IN (SELECT company_id FROM companies) GROUP BY 1
"""


def graph_group_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's outgoing stakes as one list sorted by investee, then share (nulls first)."""
    g = ownership_graph(spark, base_dir)
    entry = F.struct(F.col("dst").alias("investee_id"), F.col("value").alias("share_pct"))
    r = g.group_edges(entry, direction="out", name="stakes")
    r = r.withColumn("stakes", F.array_sort("stakes", lambda a, b: F.when(a["investee_id"] != b["investee_id"],
                                                                          F.when(a["investee_id"] < b["investee_id"], -1).otherwise(1))
                                             .when(a["share_pct"].isNull() & b["share_pct"].isNull(), 0)
                                             .when(a["share_pct"].isNull(), -1).when(b["share_pct"].isNull(), 1)
                                             .when(a["share_pct"] < b["share_pct"], -1)
                                             .when(a["share_pct"] > b["share_pct"], 1).otherwise(0)))
    r = r.join(g.vertices.select("id"), "id", "left_semi")
    return r.select(F.col("id").alias("company_id"), F.col("n").alias("n_stakes"), "stakes")


GRAPH_GROUP_NEIGHBORS_SQL = """
SELECT investor_id, count(*), list({'investee_id': investee_id, 'share_pct': share_pct}
                                  ORDER BY investee_id, share_pct NULLS FIRST)
FROM holdings WHERE investor_id IN (SELECT company_id FROM companies) GROUP BY 1
"""


def stake_graph(spark: SparkSession, base_dir: str) -> Graph:
    """Stakes with a share between known companies, weighted by share."""
    g = ownership_graph(spark, base_dir)
    ids = g.vertices.select("id")
    e = (g.edges.where(F.col("value").isNotNull())
         .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return Graph(g.vertices, e)


def shortest_paths(spark: SparkSession, base_dir: str, source: int = 1, max_hops: int = 10) -> DataFrame:
    """Least total stake weight from one company to every company over at most ten stakes."""
    g = stake_graph(spark, base_dir)
    res = alg.shortest_paths(g, g.vertices.where(F.col("id") == source).select("id"), max_hops)
    log.info("shortest paths: %d rounds, stopped early by the hop limit: %s", res.rounds, res.stopped_early)
    return res.distances.select(F.col("id").alias("company_id"), "distance")


SHORTEST_PATHS_SQL = """
WITH RECURSIVE e AS (SELECT investor_id AS s, investee_id AS d, min(share_pct) AS w FROM holdings
                     WHERE share_pct IS NOT NULL AND investor_id IN (SELECT company_id FROM companies)
                       AND investee_id IN (SELECT company_id FROM companies) GROUP BY 1, 2),
r(id, dist, hops) AS (SELECT 1::BIGINT, 0.0::DOUBLE, 0 WHERE 1 IN (SELECT company_id FROM companies)
                      UNION SELECT e.d, min(r.dist + e.w), r.hops + 1 FROM r JOIN e ON r.id = e.s
                      WHERE r.hops < 10 GROUP BY e.d, r.hops + 1)
SELECT c.company_id, coalesce(min(r.dist), 'Infinity'::DOUBLE) FROM companies c LEFT JOIN r ON r.id = c.company_id
GROUP BY 1
"""


def graph_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ultimate owners: companies no one holds a stake in, each scored 100."""
    g = ownership_graph(spark, base_dir)
    return alg.roots(g.vertices, g.edges).select(F.col("id").alias("company_id"), F.lit(100.0).alias("group_score"))


GRAPH_ROOTS_SQL = """
SELECT company_id, 100.0::DOUBLE FROM companies WHERE company_id NOT IN (SELECT investee_id FROM holdings)
"""


def kept_stakes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stakes with a share between known companies, without those inside a cycle."""
    return alg.edges_outside_cycles(stake_graph(spark, base_dir).edges)


def _membership(spark: SparkSession, base_dir: str):
    g = ownership_graph(spark, base_dir)
    root_ids = alg.roots(g.vertices, g.edges)
    members, levels = alg.group_membership(root_ids, kept_stakes(spark, base_dir), max_rounds=10)
    return g, root_ids, members, levels


def group_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every ultimate owner, the companies of its group within ten levels, scored, with their supporting stakes."""
    _, _, members, _ = _membership(spark, base_dir)
    return members.select("target_id", "group_id", "score", "score_total", F.lit(1).alias("mem_type"),
                          F.lit(0).alias("tag"), "rel")


def root_paths(spark: SparkSession, base_dir: str, max_hops: int = 10) -> DataFrame:
    """For each company, every ultimate owner above it and one fewest-hop path from it."""
    g = ownership_graph(spark, base_dir)
    ids = g.vertices.select("id")
    e = (g.edges.where(F.col("src") != F.col("dst"))
         .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    p = alg.root_paths(alg.roots(g.vertices, g.edges), e, max_hops)
    return p.select("id", F.col("root").alias("root_id"), F.col("hops").cast("int").alias("hops"),
                    F.array_join(F.transform("path", lambda x: x.cast("string")), "#").alias("path"))


def group_owner_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ultimate owner: its name, group size, deepest member level and majority-held members."""
    g, root_ids, members, levels = _membership(spark, base_dir)
    m = members.where(F.col("target_id") != F.col("group_id"))
    lv = levels.where(F.col("hops") > 0).select(F.col("root").alias("group_id"), F.col("id").alias("target_id"), "hops")
    per = m.join(lv, ["group_id", "target_id"], "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("members"), F.max("hops").alias("max_hops"),
        F.count(F.when(F.col("score") >= 50, 1)).alias("majority"))
    names = g.vertices.select(F.col("id").alias("group_id"), "name")
    out = root_ids.select(F.col("id").alias("group_id")).join(names, "group_id", "left").join(per, "group_id", "left")
    return out.select("group_id", "name", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                      F.coalesce("max_hops", F.lit(0)).cast("int").alias("max_hops"),
                      F.coalesce("majority", F.lit(0)).cast("bigint").alias("majority"))


def _sp_graph(spark, base_dir, source):
    g = stake_graph(spark, base_dir)
    e = g.edges.groupBy("src", "dst").agg(F.min("value").alias("value"))
    v = g.vertices.select("id", F.when(F.col("id") == source, F.lit(0.0)).otherwise(F.lit(float("inf"))).alias("value"))
    return Graph(v, e), v.where(F.col("value") == 0.0)


def vertex_centric_iteration(spark: SparkSession, base_dir: str, source: int = 1, max_rounds: int = 10) -> DataFrame:
    """Shortest stake-weight distances computed in the vertex-centric model with a min combiner."""
    g, start = _sp_graph(spark, base_dir, source)
    res = it.vertex_centric(g, compute_update=lambda old, msg: F.least(old, msg),
                            compute_changed=lambda old, msg: msg < old,
                            message=lambda d, w: d + w, combiner=F.min, max_rounds=max_rounds,
                            initially_active=start)
    return res.vertices.select(F.col("id").alias("company_id"), F.col("value").alias("distance"))


def scatter_gather_iteration(spark: SparkSession, base_dir: str, source: int = 1, max_rounds: int = 10) -> DataFrame:
    """Shortest stake-weight distances computed in the scatter-gather model."""
    g, start = _sp_graph(spark, base_dir, source)
    res = it.scatter_gather(g, scatter=lambda d, w: d + w, gather=F.min, apply=lambda old, msg: F.least(old, msg),
                            is_better=lambda old, msg: msg < old, max_rounds=max_rounds, sources=start)
    return res.vertices.select(F.col("id").alias("company_id"), F.col("value").alias("distance"))


def gather_sum_apply_iteration(spark: SparkSession, base_dir: str, source: int = 1, max_rounds: int = 10) -> DataFrame:
    """Shortest stake-weight distances computed in the gather-sum-apply model."""
    g, start = _sp_graph(spark, base_dir, source)
    res = it.gather_sum_apply(g, gather=lambda d, w: d + w, sum_=F.min, apply=lambda old, msg: msg,
                              changes=lambda old, msg: msg < old, max_rounds=max_rounds, sources=start)
    return res.vertices.select(F.col("id").alias("company_id"), F.col("value").alias("distance"))


VERTEX_CENTRIC_ITERATION_SQL = SHORTEST_PATHS_SQL
SCATTER_GATHER_ITERATION_SQL = SHORTEST_PATHS_SQL
GATHER_SUM_APPLY_ITERATION_SQL = SHORTEST_PATHS_SQL


def graph_round_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sum of vertex values (company ids) recorded per round; no messages, so one round."""
    g = ownership_graph(spark, base_dir).map_vertices(F.col("id"))
    res = it.vertex_centric(Graph(g.vertices.select("id", "value"), g.edges.select("src", "dst", "value")),
                            compute_update=lambda old, msg: old, compute_changed=lambda old, msg: F.lit(False),
                            message=lambda d, w: F.lit(None).cast("bigint"), combiner=F.min, max_rounds=10,
                            round_aggregate=F.sum)
    table = res.aggregate_table()
    return table.where(F.col("round") <= F.lit(max(res.rounds, 1))).select(
        F.col("round").cast("int").alias("round"), F.col("aggregate").cast("bigint").alias("aggregate"))


GRAPH_ROUND_AGGREGATE_SQL = "SELECT 1 AS round, CAST(sum(company_id) AS BIGINT) FROM companies"


def stake_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ownership cycles among the stakes that group membership drops.

    One row per strongly connected set of two or more companies, and per company
    holding a stake in itself: the smallest member id as ``cycle_id``, the number
    of members, and the number and total share of the stakes inside it.
    """
    stakes = stake_graph(spark, base_dir).edges
    scc = alg.strongly_connected(stakes.select("src", "dst"))
    s = scc.select(F.col("id").alias("src"), F.col("scc").alias("cs"))
    d = scc.select(F.col("id").alias("dst"), F.col("scc").alias("cd"))
    inside = (stakes.join(s, "src", "left").join(d, "dst", "left")
              .where((F.col("src") == F.col("dst")) | (F.col("cs").isNotNull() & (F.col("cs") == F.col("cd"))))
              .select(F.coalesce("cs", "src").alias("label"), "src", "dst", "value"))
    members = (scc.select(F.col("scc").alias("label"), "id")
               .unionByName(inside.where(F.col("src") == F.col("dst")).select("label", F.col("src").alias("id")))
               .distinct())
    m = members.groupBy("label").agg(F.min("id").alias("cycle_id"), F.count(F.lit(1)).alias("members"))
    e = inside.groupBy("label").agg(F.count(F.lit(1)).alias("stakes"), F.sum("value").alias("total_share"))
    return m.join(e, "label").select("cycle_id", "members", "stakes", "total_share")


def held_stakes(spark: SparkSession, base_dir: str) -> DataFrame:
    """``src, dst, value``: the stake that each company holds in another by its latest filing.

    Of several filings on the same day the largest share counts. Shares of 0 or less
    end a stake; filings without a finite share say nothing.
    """
    finite = F.col("share_pct").isNotNull() & ~F.isnan("share_pct") & (F.abs("share_pct") != float("inf"))
    filings = read_table(spark, base_dir, "holdings").where(finite & (F.col("investor_id") != F.col("investee_id")))
    latest = filings.groupBy(F.col("investor_id").alias("src"), F.col("investee_id").alias("dst")).agg(
        F.max(F.struct("filed", "share_pct")).alias("last")).select("src", "dst", F.col("last.share_pct").alias("value"))
    ids = read_table(spark, base_dir, "companies").select(F.col("company_id").alias("id"))
    return (latest.where("value > 0").join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst", "value"))


def company_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who controls whom: with the companies it controls, a company holds more than half of another."""
    found = own.control(cut_lineage(held_stakes(spark, base_dir)))
    return found.select(F.col("controller").alias("controller_id"), F.col("id").alias("company_id"), F.col("total").alias("pct"),
                        F.col("holders").alias("holder_ids"))


def effective_ownership(spark: SparkSession, base_dir: str) -> DataFrame:
    """The part of each company that every ultimate owner really owns, through all chains of stakes.

    Stakes on ownership cycles are left out.
    """
    g = ownership_graph(spark, base_dir)
    stakes = cut_lineage(alg.edges_outside_cycles(cut_lineage(held_stakes(spark, base_dir))))
    found = own.effective_shares(alg.roots(g.vertices, g.edges), stakes)
    return found.select(F.col("owner").alias("owner_id"), F.col("id").alias("company_id"), F.col("effective").alias("effective_pct"),
                        F.col("direct").alias("direct_pct"))


def company_influence_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every company's share of all influence, which companies pass up to their investors."""
    companies = read_table(spark, base_dir, "companies").select(F.col("company_id").alias("id"))
    found = own.influence(companies, held_stakes(spark, base_dir))
    log.info("influence: %d rounds, ranks within %g of their value, tolerance reached: %s", found.rounds, found.error, found.reached)
    return found.ranks.select(F.col("id").alias("company_id"), "rank")
