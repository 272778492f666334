"""Reachability and cycles over edge tables, as iterated joins.

``reachable`` is a breadth-first frontier loop: each round joins the newest
frontier to the edges, drops pairs already seen, and checkpoints the new
level to the shared checkpoint folder, so every level is written once, the
plan never grows, and a lost executor recomputes one level at most.  It
starts from seeds, never from all pairs, and a cycle ends the walk because a
pair is only ever discovered once.  Rounds equal the graph's depth, which
for model dependencies is small.

The edge table is shuffled again in every round on purpose.  Keeping it
pre-partitioned by source (cached) would spare that shuffle, but it would pin
all edges of a shared node that thousands of models depend on to one task in
every round, where adaptive skew-join splitting cannot reach them; a
shuffled side can be split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.session import cut_lineage


def reachable(edges: DataFrame, seeds: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every ``(seed, node)`` reachable from a seed along ``src -> dst`` edges, with least depth.

    ``seeds`` has columns ``seed`` (the label reported) and ``node`` (where
    the walk starts).  Depth counts edges and is at least 1, so a start node
    is its own descendant only through a cycle.
    """
    e = cut_lineage(edges.select(F.col("src").alias("_from"), F.col("dst").alias("_to")).distinct())
    frontier = seeds.select("seed", "node").distinct()
    levels: list[DataFrame] = []
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = frontier.join(e, frontier["node"] == e["_from"]).select("seed", F.col("_to").alias("node")).distinct()
        if levels:
            seen = reduce(DataFrame.unionByName, [lv.select("seed", "node") for lv in levels])
            step = step.join(seen, ["seed", "node"], "left_anti")
        step = cut_lineage(step)
        if step.isEmpty():
            break
        levels.append(step.withColumn("depth", F.lit(depth)))
        frontier = step
    if not levels:
        return seeds.select("seed", "node").filter(F.lit(False)).withColumn("depth", F.lit(0))
    return reduce(DataFrame.unionByName, levels)


def trim_acyclic(edges: DataFrame) -> DataFrame:
    """Edges that can lie on a cycle: repeatedly drop edges from a node with no
    incoming edge or into a node with no outgoing edge."""
    e = cut_lineage(edges.select("src", "dst").distinct())
    n = e.count()
    while True:
        has_in = e.select(F.col("dst").alias("src")).distinct()
        has_out = e.select(F.col("src").alias("dst")).distinct()
        kept = cut_lineage(e.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi"))
        k = kept.count()
        if k == n:
            return kept
        e, n = kept, k


def _max_reaching_label(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node, the greatest node id among the nodes that reach it (itself included)."""
    label = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    while True:
        pushed = edges.join(label, edges["src"] == label["node"]).select(F.col("dst").alias("node"), "label")
        new = cut_lineage(label.unionByName(pushed).groupBy("node").agg(F.max("label").alias("label")))
        changed = new.join(label.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old"))
        if changed.isEmpty():
            return new
        label = new


def _components_of_roots(edges: DataFrame, label: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in the component of a root (a node labelled with itself).

    Members are found walking edges backwards from the root, over edges whose
    two ends carry the root's label.
    """
    ls, ld = label.select(F.col("node").alias("src"), F.col("label").alias("ls")), label.select(F.col("node").alias("dst"), F.col("label").alias("ld"))
    same = cut_lineage(edges.join(ls, "src").join(ld, "dst").filter(F.col("ls") == F.col("ld"))
                       .select("src", "dst", F.col("ls").alias("root")))
    members = cut_lineage(label.filter(F.col("node") == F.col("label")).select("node", F.col("label").alias("root")))
    frontier = members
    while True:
        step = (same.join(frontier, (same["dst"] == frontier["node"]) & (same["root"] == frontier["root"]))
                .select(F.col("src").alias("node"), same["root"]).distinct()
                .join(members, ["node", "root"], "left_anti"))
        step = cut_lineage(step)
        if step.isEmpty():
            return members
        members = cut_lineage(members.unionByName(step))
        frontier = step


def cycle_members(edges: DataFrame) -> DataFrame:
    """``(node, cycle_size)`` for every node that reaches itself.

    ``cycle_size`` is the size of the node's strongly connected component.
    Components are found by colouring, never by listing reachable pairs:
    nodes that cannot be on a cycle are trimmed; every node takes the
    greatest id among the nodes reaching it; a node labelled with its own id
    is a root, and the nodes of its label that reach it backwards form its
    component.  Found components are removed and the rest is coloured again;
    each round removes at least the component of the greatest remaining id.
    """
    e = trim_acyclic(edges)
    found: list[DataFrame] = []
    while not e.isEmpty():
        nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
        members = _components_of_roots(e, _max_reaching_label(e, nodes))
        found.append(members)
        done = members.select("node")
        e = trim_acyclic(
            e.join(done.withColumnRenamed("node", "src"), "src", "left_anti").join(done.withColumnRenamed("node", "dst"), "dst", "left_anti")
        )
    if not found:
        return edges.select(F.col("src").alias("node")).filter(F.lit(False)).withColumn("cycle_size", F.lit(0).cast("bigint"))
    members = reduce(DataFrame.unionByName, found)
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("cycle_size"))
    self_loops = edges.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct().withColumn("loop", F.lit(True))
    return (
        members.join(sizes, "root")
        .join(self_loops, "node", "left")
        .filter((F.col("cycle_size") > 1) | F.col("loop").isNotNull())
        .select("node", F.col("cycle_size").cast("bigint"))
    )
