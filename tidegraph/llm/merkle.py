"""A manifest that proves each row of a data set by itself.

Rows are the leaves of hash trees, one tree for each group of rows (a source, a
shard), and the groups' roots are the leaves of one more tree. Whoever has the
last root, a row and the row's proof can tell that the row belongs to the data set
unchanged, without reading any other row.

The proof of a row holds the siblings of every node between the row and the root.
Nobody walks up the tree for them. Each node starts with a pointer to its parent
and the siblings on that step. Joining the nodes with themselves replaces the
pointer by the parent's and appends the parent's siblings, so the distance
doubles, and the rows reach the root after as many joins as the logarithm of the
tree's height.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegraph.llm.ranking import number_rows
from tidegraph.session import cut_lineage

FAN_OUT = 3
# All rows below a node look for it at once; one copy of the node serves this many of them.
ROWS_PER_COPY = 243


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes, a colon and its value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*framed).cast("binary"), 256))


def as_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(leaf: Column, proof: Column) -> Column:
    """The root, as lowercase hex, that a leaf and its proof lead to."""
    return F.aggregate(proof, as_text(leaf), lambda digest, step: F.sha2(
        F.concat(as_text(step["before"]), digest, as_text(step["after"])).cast("binary"), 256))


def joined(digests: Column) -> Column:
    """Digests one after the other, as text."""
    return F.array_join(F.transform(digests, as_text), "")


def grow(nodes: DataFrame, level: int, top: bool, fan_out: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Hash the trees of ``nodes`` up to their roots, a level at a time.

    Returns the steps from every node to its parent, the roots, and the next unused
    level. Each level has a ``fan_out``-th of the rows of the one below.
    """
    steps, roots = [], [nodes.where("group_rows = 1")]
    widest = nodes.agg(F.max("group_rows")).first()[0] or 0
    while widest > 1:
        run = F.sort_array(F.collect_list(F.struct("place", "node", "digest", "leaves", "entry")))
        runs = nodes.where("group_rows > 1").groupBy("tree", F.expr(f"place div {fan_out}").alias("place")).agg(
            run.alias("run"), F.sum("leaves").alias("leaves"), F.max("group_rows").alias("group_rows"))
        runs = cut_lineage(runs.withColumn("digest", F.unhex(F.sha2(joined(F.col("run.digest")).cast("binary"), 256))))
        parent = F.struct(F.lit(level).alias("level"), F.col("run")[0]["node"]["row"].alias("row"))
        siblings = F.struct(F.unhex(joined(F.slice("run.digest", 1, F.col("pos")))).alias("before"),
                            F.unhex(joined(F.slice("run.digest", F.col("pos") + 2, fan_out))).alias("after"))
        steps.append(runs.select("*", F.posexplode("run").alias("pos", "own")).select(
            "own.node", "own.leaves", "own.entry", parent.alias("up"), F.col("leaves").alias("up_leaves"),
            F.array(siblings).alias("proof"), (F.col("own.digest") if top else F.lit(None).cast("binary")).alias("subroot")))
        nodes = runs.select("tree", "place", F.ceil(F.col("group_rows") / fan_out).alias("group_rows"), parent.alias("node"),
                            "digest", "leaves", F.lit(None).cast(nodes.schema["entry"].dataType).alias("entry"))
        roots.append(nodes.where("group_rows = 1"))
        widest, level = -(-widest // fan_out), level + 1
    return steps, reduce(DataFrame.unionByName, roots), level


def jump(nodes: DataFrame, onward: DataFrame) -> DataFrame:
    """Move the pointers of ``nodes`` on by as far as those of ``onward`` reach, with all siblings on the way."""
    targets = onward.select(
        F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("up_leaves").alias("_up_leaves"), F.col("proof").alias("_proof"),
        F.col("subroot").alias("_subroot"), F.explode(F.expr(f"sequence(0, (leaves - 1) div {ROWS_PER_COPY})")).alias("_copy"))
    copy = F.pmod(F.xxhash64("node"), F.expr(f"(up_leaves - 1) div {ROWS_PER_COPY} + 1"))
    return nodes.join(targets, (F.col("up") == F.col("_node")) & (copy == F.col("_copy"))).select(
        "node", "leaves", "entry", F.col("_up").alias("up"), F.col("_up_leaves").alias("up_leaves"),
        F.concat("proof", "_proof").alias("proof"), F.coalesce("subroot", "_subroot").alias("subroot"))


def manifest(rows: DataFrame, leaf: Column, key: str = "doc_id", group: str = "source", keep: Sequence[str] = (),
             fan_out: int = FAN_OUT) -> DataFrame:
    """``key, *keep, leaf, subroot, root, proof`` of each row; digests are binary.

    In each group the leaves stand in the order of ``key``. Every ``fan_out``
    neighbours are hashed into one node, level by level, until one is left, the
    subroot; a lone leaf is its own. The subroots, in the order of ``group``, are
    hashed to the root in the same way. ``proof`` has a step for each level, with
    the siblings ``before`` and ``after`` the node on the way.

    Null groups form the first group and null keys come first in theirs. Rows with
    equal keys stand in the order of their digests, and repeated rows get a proof
    each. An empty table gives an empty result. Other columns are ignored.
    """
    kept = [F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep)]
    leaves = cut_lineage(rows.select(F.col(group).cast("string").alias("tree"), F.col(key).alias("key"), leaf.alias("digest"),
                                     F.struct(F.col(key).alias("key"), leaf.alias("leaf"), *kept).alias("entry")))
    leaves = number_rows(leaves, "tree", ["key", "digest"])
    steps, subroots, level = grow(leaves.select(
        "tree", "place", "group_rows", F.struct(F.lit(0).alias("level"), "row").alias("node"), "digest",
        F.lit(1).cast("long").alias("leaves"), "entry"), 1, False, fan_out)
    trees = number_rows(subroots.select(F.lit("").alias("all"), F.col("tree").alias("name"), "node", "digest", "leaves", "entry"),
                        "all", ["name"])
    more, top, level = grow(trees.withColumnRenamed("all", "tree").drop("name", "row"), level, True, fan_out)

    top = cut_lineage(top)  # one row, or none for an empty table
    root = F.lit(bytes(top.first()["digest"]) if not top.isEmpty() else None).cast("binary")
    # The root points to itself, so what has arrived there stays.
    arrived = top.select("node", "leaves", "entry", F.col("node").alias("up"), F.col("leaves").alias("up_leaves"),
                         F.array().cast("array<struct<before:binary,after:binary>>").alias("proof"),
                         F.lit(None).cast("binary").alias("subroot"))
    pointers = reduce(DataFrame.unionByName, [*steps, *more, arrived])
    paths, nodes = pointers.where("entry is not null"), pointers.where("entry is null")
    height, reach = level - 1, 1
    while reach < height:
        paths, reach = jump(paths, nodes), 2 * reach
        if reach < height:
            nodes = cut_lineage(jump(nodes, nodes))
    return paths.select(F.col("entry.key").alias(key), *[F.col(f"entry.kept_{k}").alias(c) for k, c in enumerate(keep)],
                        "entry.leaf", F.coalesce("subroot", root).alias("subroot"), root.alias("root"), "proof")


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf upwards and from left to right."""
    return F.sha2(joined(F.flatten(F.transform(proof, lambda step: F.array(step["before"], step["after"])))).cast("binary"), 256)


def verify(proven: DataFrame, received: str) -> DataFrame:
    """``proven``, a manifest, with the ``folded_root`` that the digests in ``received`` lead to, and whether it is the root.

    A null digest leads nowhere and isn't verified.
    """
    folded = proven.withColumn("folded_root", fold(F.col(received), F.col("proof")))
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == as_text(F.col("root")), F.lit(False)))
