"""Graph transforms expressed as joins and projections of the vertex and edge DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    """An immutable directed multigraph. ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst``."""

    vertices: DataFrame
    edges: DataFrame

    # -- values -------------------------------------------------------------
    def map_vertices(self, value: Column, name: str = "value") -> "Graph":
        return Graph(self.vertices.withColumn(name, value), self.edges)

    def map_edges(self, value: Column, name: str = "value") -> "Graph":
        return Graph(self.vertices, self.edges.withColumn(name, value))

    def translate_ids(self, fn: Callable[[Column], Column]) -> "Graph":
        """Apply one id translation to vertex ids and both edge ends, so joins still hold."""
        return Graph(self.vertices.withColumn("id", fn(F.col("id"))),
                     self.edges.withColumn("src", fn(F.col("src"))).withColumn("dst", fn(F.col("dst"))))

    # -- filtering ----------------------------------------------------------
    def filter_vertices(self, predicate: Column) -> "Graph":
        """Keep matching vertices and the edges whose both ends are kept."""
        kept = self.vertices.where(predicate)
        ids = kept.select("id")
        e = (self.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
        return Graph(kept, e)

    def subgraph(self, vertex_predicate: Column, edge_predicate: Column) -> "Graph":
        g = self.filter_vertices(vertex_predicate)
        return Graph(g.vertices, g.edges.where(edge_predicate))

    def filter_edges(self, predicate: Column) -> "Graph":
        return Graph(self.vertices, self.edges.where(predicate))

    # -- degrees and joins --------------------------------------------------
    def in_degrees(self) -> DataFrame:
        """``(id, in_degree)`` for every vertex, zeros included; parallel edges count."""
        counts = self.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
        return (self.vertices.select("id").join(counts, "id", "left")
                .select("id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))

    def out_degrees(self) -> DataFrame:
        counts = self.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
        return (self.vertices.select("id").join(counts, "id", "left")
                .select("id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")))

    def join_vertices(self, table: DataFrame, key: str, update: Callable[[Column, Column], Column],
                      value: str = "value", input_col: str = "input") -> "Graph":
        """Update matched vertices' ``value`` from ``table(key, input)``; others keep theirs."""
        t = table.select(F.col(key).alias("_jk"), F.col(input_col).alias("_in"), F.lit(True).alias("_hit"))
        v = self.vertices.join(t, F.col("id") == F.col("_jk"), "left")
        v = v.withColumn(value, F.when(F.col("_hit"), update(F.col(value), F.col("_in"))).otherwise(F.col(value)))
        return Graph(v.drop("_jk", "_in", "_hit"), self.edges)

    def join_edges(self, table: DataFrame, key: str, update: Callable[[Column, Column], Column],
                   on: str = "src", value: str = "value", input_col: str = "input") -> "Graph":
        """Update edge values from a table keyed by the edge's ``src`` or ``dst``; unmatched keep theirs."""
        t = table.select(F.col(key).alias("_jk"), F.col(input_col).alias("_in"), F.lit(True).alias("_hit"))
        e = self.edges.join(t, F.col(on) == F.col("_jk"), "left")
        e = e.withColumn(value, F.when(F.col("_hit"), update(F.col(value), F.col("_in"))).otherwise(F.col(value)))
        return Graph(self.vertices, e.drop("_jk", "_in", "_hit"))

    # -- shape --------------------------------------------------------------
    def reverse(self) -> "Graph":
        cols = [c for c in self.edges.columns if c not in ("src", "dst")]
        return Graph(self.vertices, self.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *cols))

    def undirected(self) -> "Graph":
        """Each edge plus its reverse; nothing is deduplicated."""
        return Graph(self.vertices, self.edges.unionByName(self.reverse().edges))

    def add_vertices(self, new: DataFrame) -> "Graph":
        """Add vertices whose id is not already present."""
        fresh = new.join(self.vertices.select("id"), "id", "left_anti")
        return Graph(self.vertices.unionByName(fresh, allowMissingColumns=True), self.edges)

    def add_edges(self, new: DataFrame) -> "Graph":
        return Graph(self.vertices, self.edges.unionByName(new, allowMissingColumns=True))

    def remove_vertices(self, predicate: Column) -> "Graph":
        """Drop matching vertices and every edge touching one of them."""
        gone = self.vertices.where(predicate).select("id")
        e = (self.edges.join(gone.withColumnRenamed("id", "src"), "src", "left_anti")
             .join(gone.withColumnRenamed("id", "dst"), "dst", "left_anti"))
        return Graph(self.vertices.where(~predicate | predicate.isNull()), e)

    def remove_edges(self, predicate: Column) -> "Graph":
        return Graph(self.vertices, self.edges.where(~predicate | predicate.isNull()))

    def dangling_edges(self) -> DataFrame:
        """Edges with an end that is not a vertex, with ``missing_src`` and ``missing_dst``."""
        ids = self.vertices.select(F.col("id").alias("_vid"), F.lit(True).alias("_p"))
        e = (self.edges.join(ids.withColumnRenamed("_vid", "_s").withColumnRenamed("_p", "_ps"),
                             F.col("src") == F.col("_s"), "left")
             .join(ids.withColumnRenamed("_vid", "_d").withColumnRenamed("_p", "_pd"),
                   F.col("dst") == F.col("_d"), "left"))
        e = e.withColumn("missing_src", F.col("_ps").isNull()).withColumn("missing_dst", F.col("_pd").isNull())
        return e.where(F.col("missing_src") | F.col("missing_dst")).drop("_s", "_ps", "_d", "_pd")

    # -- set operations -----------------------------------------------------
    def union(self, other: "Graph") -> "Graph":
        """Distinct vertices, all edges of both."""
        return Graph(self.vertices.unionByName(other.vertices).distinct(), self.edges.unionByName(other.edges))

    def difference(self, other: "Graph") -> "Graph":
        """Remove the other graph's vertices and every edge touching them."""
        ids = other.vertices.select("id")
        v = self.vertices.join(ids, "id", "left_anti")
        e = (self.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_anti")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti"))
        return Graph(v, e)

    def intersect_edges(self, other: "Graph", cols: list[str]) -> DataFrame:
        """Distinct edges present in both graphs with equal ``cols`` (nulls equal)."""
        return self.edges.select(*cols).intersect(other.edges.select(*cols))

    # -- neighbourhood reductions --------------------------------------------
    def reduce_on_edges(self, value: Column, agg: Callable[[Column], Column], direction: str = "out",
                        name: str = "reduced") -> DataFrame:
        """Reduce the values of each vertex's edges (``out``, ``in`` or ``all``); vertices without any are absent."""
        e = self.edges.select("src", "dst", value.alias("_v"))
        if direction == "out":
            keyed = e.select(F.col("src").alias("id"), "_v")
        elif direction == "in":
            keyed = e.select(F.col("dst").alias("id"), "_v")
        else:
            keyed = e.select(F.col("src").alias("id"), "_v").unionByName(e.select(F.col("dst").alias("id"), "_v"))
        return keyed.groupBy("id").agg(agg(F.col("_v")).alias(name))

    def reduce_on_neighbors(self, vertex_value: str, agg: Callable[[Column], Column], direction: str = "in",
                            name: str = "reduced") -> DataFrame:
        """Reduce neighbours' ``vertex_value`` per vertex; each edge contributes once (parallel edges repeat)."""
        v = self.vertices.select(F.col("id").alias("_nid"), F.col(vertex_value).alias("_nv"))
        near, far = ("dst", "src") if direction == "in" else ("src", "dst")
        j = self.edges.select(near, far).join(v, F.col(far) == F.col("_nid"), "inner")
        return j.groupBy(F.col(near).alias("id")).agg(agg(F.col("_nv")).alias(name))

    def group_edges(self, entry: Column, sort_key: Callable[[Column], Column] | None = None,
                    direction: str = "out", name: str = "edges") -> DataFrame:
        """All of each vertex's edges collected into one sorted list."""
        key = "src" if direction == "out" else "dst"
        g = self.edges.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n"),
                                                          F.collect_list(entry).alias(name))
        return g.withColumn(name, F.array_sort(F.col(name)))
