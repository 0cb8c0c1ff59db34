"""Frontier iterations over a graph, in three user-facing models.

All three run the same loop: the vertices that changed in the last round send
values along their out-edges, messages are reduced per target with a built-in
aggregate (the combiner, applied map-side before the shuffle), and targets
update when the rule says so. Each round's state is checkpointed into
``spark.checkpoint.dir`` so lineage stays short and a lost executor only costs
the current round.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .core import Graph

Combine = Callable[[Column], Column]

# Column with the global aggregate of the round before: null in the first round, or without an aggregate.
LAST_AGGREGATE = "last_aggregate"


@dataclass
class IterationResult:
    vertices: DataFrame            # (id, value)
    rounds: int                    # rounds that ran
    converged: bool                # False when max_rounds stopped it with work left
    aggregates: list[DataFrame] = field(default_factory=list)   # per-round global aggregates

    def aggregate_table(self) -> DataFrame:
        out = self.aggregates[0]
        for a in self.aggregates[1:]:
            out = out.unionByName(a)
        return out


def _run(vertices: DataFrame, edges: DataFrame, initial_active: DataFrame | None,
         send: Callable[[Column, Column], Column], combine: Combine | None,
         update: Callable[[Column, Column], Column], changed: Callable[[Column, Column], Column],
         max_rounds: int, round_aggregate: Combine | None = None) -> IterationResult:
    """Shared loop.

    ``send(src_value, edge_value)`` gives a message; ``combine`` reduces messages
    per target (without it they stay apart, as an array); ``update(old, msg)`` gives
    the new value and ``changed(old, msg)`` whether the vertex takes part in the next round.
    """
    v = cut_lineage(vertices.select("id", "value"))
    active = v if initial_active is None else initial_active.select("id", "value")
    e = edges.select("src", "dst", F.col("value").alias("edge_value"))
    aggregates: list[DataFrame] = []
    last = F.lit(None)
    rounds = 0
    converged = False

    def messages() -> DataFrame:
        """What the active vertices send in this round, per target."""
        return (active.withColumn(LAST_AGGREGATE, last).join(e, active["id"] == e["src"], "inner")
                .select(F.col("dst").alias("id"), send(F.col("value"), F.col("edge_value")).alias("msg"))
                .where(F.col("msg").isNotNull())
                .groupBy("id").agg((combine or F.collect_list)(F.col("msg")).alias("msg")))

    while True:
        recorded = last
        if round_aggregate is not None:
            total = v.agg(round_aggregate(F.col("value")).alias("aggregate"))
            recorded = F.lit(total.first()[0]).cast(total.schema["aggregate"].dataType)
            if rounds == 0:
                last = F.lit(None).cast(total.schema["aggregate"].dataType)
            aggregates.append(v.sparkSession.range(1).select(F.lit(rounds + 1).alias("round"),
                                                             recorded.alias("aggregate")))
        if rounds >= max_rounds:
            break
        joined = v.join(messages(), "id", "left").withColumn(LAST_AGGREGATE, last)
        hit = F.col("msg").isNotNull() & changed(F.col("value"), F.col("msg"))
        flagged = cut_lineage(joined.withColumn("_changed", F.coalesce(hit, F.lit(False)))
                              .withColumn("value", F.when(F.col("_changed"), update(F.col("value"), F.col("msg")))
                                          .otherwise(F.col("value"))).drop("msg", LAST_AGGREGATE))
        rounds += 1
        last = recorded
        active = flagged.where("_changed").select("id", "value")
        v = flagged.select("id", "value")
        if active.isEmpty():
            converged = True
            break
    if not converged and rounds >= max_rounds:
        # Work is left when another round would still change a vertex.
        probe = (v.join(messages(), "id").withColumn(LAST_AGGREGATE, last)
                 .where(changed(F.col("value"), F.col("msg"))))
        converged = probe.isEmpty()
    return IterationResult(v, rounds, converged, aggregates)


def vertex_centric(graph: Graph, compute_update: Callable[[Column, Column], Column],
                   compute_changed: Callable[[Column, Column], Column],
                   message: Callable[[Column, Column], Column], combiner: Combine | None, max_rounds: int,
                   initially_active: DataFrame | None = None, round_aggregate: Combine | None = None
                   ) -> IterationResult:
    """Each round a vertex reads its messages, may update, and (if it did) sends new ones.

    Without a combiner the vertex functions get the single messages of the round as an
    array, in no fixed order. Give one wherever vertices can have very many in-edges.
    """
    return _run(graph.vertices, graph.edges, initially_active, message, combiner, compute_update,
                compute_changed, max_rounds, round_aggregate)


def scatter_gather(graph: Graph, scatter: Callable[[Column, Column], Column], gather: Combine,
                   apply: Callable[[Column, Column], Column], is_better: Callable[[Column, Column], Column],
                   max_rounds: int, sources: DataFrame | None = None) -> IterationResult:
    """Updated vertices scatter along out-edges; receivers gather the messages and apply them."""
    return _run(graph.vertices, graph.edges, sources, scatter, gather, apply, is_better, max_rounds)


def gather_sum_apply(graph: Graph, gather: Callable[[Column, Column], Column], sum_: Combine,
                     apply: Callable[[Column, Column], Column], changes: Callable[[Column, Column], Column],
                     max_rounds: int, sources: DataFrame | None = None) -> IterationResult:
    """A value per edge from its source, reduced per target, applied when it changes the vertex."""
    return _run(graph.vertices, graph.edges, sources, gather, sum_, apply, changes, max_rounds)
