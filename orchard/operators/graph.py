"""Graph algorithms as iterative DataFrame jobs, on undirected edge lists
``(src, dst)`` or on sets that are linked by what they share. Each iteration's state is checkpointed, so plans stay short
and a lost executor only costs the current step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.ranking import with_positions
from orchard.operators.similarity import TokenSets, linked_labels
from orchard.session import checkpoint_root, stored


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def both_directions(edges: DataFrame) -> DataFrame:
    """Directed arcs (src, dst) for every undirected edge."""
    return (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, root): for each node with an edge to a smaller reachable node,
    the smallest node that it reaches. Roots and single nodes have no row.

    Alternates two steps until the edges stop changing. In the first, each
    node hands its larger neighbours to its smallest one; in the second, each
    node and its smaller neighbours attach to the smallest of them. Every
    component ends as a star around its root after a number of rounds that
    grows with the logarithm of its size, not with the length of its paths.
    """
    def pointed(frame: DataFrame) -> DataFrame:
        """Distinct edges from the larger node to the smaller one."""
        return (frame.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                .where(F.col("src") != F.col("dst")).distinct())

    def smallest_neighbour(frame: DataFrame) -> DataFrame:
        return frame.groupBy("src").agg(F.min("dst").alias("low"))

    current, before = stored(pointed(edges), "edges"), None
    while True:
        state = current.agg(F.count(F.lit(1)).alias("n"), F.sum(
            F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h")).first()
        if not state["n"] or state == before:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        before = state
        arcs = both_directions(current)
        lows = smallest_neighbour(arcs).select("src", F.least("src", "low").alias("low"))
        handed = pointed(arcs.where(F.col("dst") > F.col("src")).join(lows, "src")
                         .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
        handed = stored(handed, "edges")
        lows = smallest_neighbour(handed)
        attached = handed.join(lows, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        current = stored(pointed(attached.unionByName(lows.select("src", F.col("low").alias("dst")))), "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): each node of an edge labelled with the smallest node
    of its component."""
    edges = stored(edges.select("src", "dst"), "edges")
    nodes = both_directions(edges).select(F.col("src").alias("node")).distinct()
    return (nodes.join(smallest_reachable(edges), "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))


def edge_betweenness(edges: DataFrame) -> DataFrame:
    """Shortest-path betweenness of every undirected edge (Brandes 2001),
    run from all sources at once: rows are keyed by (source, node), so the
    work spreads over sources and never sits in one task.

    Forward: breadth-first levels count shortest paths (sigma) per
    (source, node). Backward: from the deepest level up, each arc v->w on a
    shortest path gets credit sigma(v)/sigma(w) * (1 + delta(w)), and
    delta(v) sums its credits. An unordered pair {s, t} is reached from both
    ends, so credits are halved.
    """
    arcs = _checkpoint(both_directions(edges))
    nodes = arcs.select(F.col("src").alias("node")).distinct()
    frontier = nodes.select(F.col("node").alias("s"), F.col("node").alias("v"),
                            F.lit(1.0).alias("sigma"))
    levels = [_checkpoint(frontier)]
    while True:
        # a node next to the last level lies in it, in the one before, or is new
        visited = levels[-1].select("s", "v")
        if len(levels) > 1:
            visited = visited.unionByName(levels[-2].select("s", "v"))
        step = (levels[-1].join(arcs.withColumnRenamed("src", "v"), "v")
                .select("s", F.col("dst").alias("v"), "sigma")
                .join(visited, ["s", "v"], "left_anti")
                .groupBy("s", "v").agg(F.sum("sigma").alias("sigma")))
        step = _checkpoint(step)
        if step.limit(1).count() == 0:
            break
        levels.append(step)
    credits = []
    delta_next = None
    for d in range(len(levels) - 2, -1, -1):
        upper = levels[d].select("s", "v", F.col("sigma").alias("sv"))
        lower = levels[d + 1].select("s", F.col("v").alias("w"), F.col("sigma").alias("sw"))
        if delta_next is not None:
            lower = lower.join(delta_next.withColumnRenamed("v", "w"), ["s", "w"], "left")
        else:
            lower = lower.withColumn("delta", F.lit(0.0))
        arcs_vw = arcs.select(F.col("src").alias("v"), F.col("dst").alias("w"))
        credit = (upper.join(arcs_vw, "v").join(lower, ["s", "w"])
                  .select("s", "v", "w",
                          (F.col("sv") / F.col("sw") * (1 + F.coalesce("delta", F.lit(0.0))))
                          .alias("c")))
        credit = _checkpoint(credit)
        credits.append(credit.select("v", "w", "c"))
        delta_next = _checkpoint(credit.groupBy("s", "v").agg(F.sum("c").alias("delta")))
    if not credits:
        return edges.select("src", "dst", F.lit(0.0).alias("betweenness")).limit(0)
    allc = credits[0]
    for c in credits[1:]:
        allc = allc.unionByName(c)
    per_edge = (allc.select(F.least("v", "w").alias("src"), F.greatest("v", "w").alias("dst"), "c")
                .groupBy("src", "dst").agg((F.sum("c") / 2).alias("betweenness")))
    canon = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return (canon.join(per_edge, ["src", "dst"], "left")
            .select("src", "dst", F.coalesce("betweenness", F.lit(0.0)).alias("betweenness")))


def label_propagation(sets: TokenSets, t: int, rounds: int = 5) -> DataFrame:
    """(node, label) after ``rounds`` synchronous rounds in which each node
    takes the label most common among its neighbours (ties to the smallest).

    Nodes are sets, and those that share at least ``t`` tokens are neighbours.
    Such a graph can have very many edges, so each round finds them again block
    by block instead of storing them. Nodes and labels go by numbers in the
    order of their names.
    """
    if t < 1:
        raise ValueError("t must be >= 1")
    nodes = stored(with_positions(sets.sizes.select("id"), "id").select(F.col("position").cast("int").alias("node"), "id"), "nodes")
    tokens = with_positions(sets.edges.select("token").distinct(), "token").withColumnRenamed("position", "number")
    rows = stored(sets.edges.join(nodes, "id").join(tokens, "token").select(
        F.col("node").alias("id"), F.col("number").cast("int").alias("token")), "tokens")
    n = nodes.count()
    # at first every label is different, so the smallest neighbour's wins
    labels = stored(linked_labels(rows.withColumn("label", F.col("id")), n, t, smallest=True).select("id", "label"), "labels")
    if rounds < 1:
        labels = labels.withColumn("label", F.col("id"))
    for _ in range(rounds - 1):
        before = labels
        votes = linked_labels(rows.join(before, "id"), n, t)
        most = F.max(F.struct("votes", (-F.col("label")).alias("label")))["label"]
        labels = stored(votes.groupBy("id").agg((-most).alias("label")), "labels")
        if labels.join(before, ["id", "label"], "left_anti").isEmpty():
            break  # further rounds would change nothing
    names = nodes.select(F.col("node").alias("label"), F.col("id").alias("name"))
    return (labels.withColumnRenamed("id", "node").join(nodes, "node").join(names, "label")
            .select(F.col("id").alias("node"), F.col("name").alias("label")))
