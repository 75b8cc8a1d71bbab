"""Graph operators on edge DataFrames.

The friendship graph is undirected: ``undirected_edges`` keeps each pair once as
``(a, b)`` with ``a < b`` and ``adjacency`` lists it both ways as ``(node,
neighbor)``. All operators are joins and aggregations over these tables.

Neighbour-pair enumeration (``neighbor_pairs``) is the expensive step: a node
with d neighbours yields d·(d−1)/2 pairs. Each node's neighbour list is cut
into tiles of at most ``tile`` users and every pair of tiles is joined as its
own group, so a popular user's pairs are spread over many tasks with at most
``tile²`` pairs each, instead of all landing in one task. Where only sums over these
pairs are wanted, ``two_steps`` adds them up without making a row for each.

Iterative algorithms (components, PageRank, breadth-first search) cut their
lineage every round with ``DataFrame.checkpoint()``, which writes to the
cluster's shared checkpoint folder, so a lost executor only recomputes one
round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.two_steps import TILE, Sums, two_steps
from tallyframe.session import checkpoint_root


def undirected_edges(connections: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected pairs ``(a, b)``, ``a < b``; self-loops and repeats dropped."""
    s, d = F.col(src), F.col(dst)
    return (
        connections.where(s != d)
        .select(F.least(s, d).alias("a"), F.greatest(s, d).alias("b"))
        .distinct()
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """``(node, neighbor)`` in both directions from undirected pairs."""
    return edges.select(F.col("a").alias("node"), F.col("b").alias("neighbor")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("neighbor"))
    )


def graph_nodes(connections: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every user id appearing in ``src`` or ``dst`` (self-loops included)."""
    return (
        connections.select(F.col(src).alias("user_id"))
        .unionByName(connections.select(F.col(dst).alias("user_id")))
        .distinct()
    )


def degrees(adj: DataFrame) -> DataFrame:
    return adj.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def neighbor_pairs(adj: DataFrame, tile: int = 2000) -> DataFrame:
    """``(center, x, y)`` for every pair of distinct neighbours ``x < y`` of ``center``.

    Each center's neighbours are hashed into ``ceil(degree / tile)`` tiles; the
    join on ``(center, lower tile, higher tile)`` gives groups of at most about
    ``tile²`` pairs, each two tiles once. Low-degree centers have one tile and no
    replication.
    """
    deg = degrees(adj)
    tiled = adj.join(deg, "node").withColumn(
        "tiles", F.greatest(F.lit(1), F.ceil(F.col("degree") / F.lit(tile))).cast("int")
    )
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("neighbor"), F.col("tiles")).cast("int"))
    onward, back = F.explode(F.sequence(F.col("tile"), F.col("tiles") - 1)), F.explode(F.sequence(F.lit(0), F.col("tile")))
    left = tiled.select(
        F.col("node").alias("center"),
        F.col("neighbor").alias("x"),
        F.col("tile").alias("tx"),
        onward.alias("ty"),
    )
    right = tiled.select(
        F.col("node").alias("center"),
        F.col("neighbor").alias("y"),
        back.alias("tx"),
        F.col("tile").alias("ty"),
    )
    joined = left.join(right, ["center", "tx", "ty"])
    pairs = joined.where((F.col("tx") < F.col("ty")) | (F.col("x") < F.col("y")))
    return pairs.select("center", F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))


def onward_links(adj: DataFrame) -> DataFrame:
    """Friendships as the second of two steps, each counting once."""
    return adj.select(F.col("node").alias("via"), F.col("neighbor").alias("to"), F.lit(1).cast("bigint").alias("weight"))


def mutual_counts(adj: DataFrame, tile: int = TILE) -> DataFrame:
    """``(a, b, mutual_count)`` for every pair ``a < b`` with at least one common neighbour."""

    def pairs(sums: Sums) -> dict[str, np.ndarray]:
        a = sums.nodes[sums.row]
        once = a < sums.end
        return {"a": a[once], "b": sums.end[once], "mutual_count": sums.total[once]}

    links = adj.withColumnRenamed("neighbor", "via")
    return two_steps(links, onward_links(adj), pairs, "a bigint, b bigint, mutual_count bigint", tile)


def two_step_reach(adj: DataFrame, tile: int = TILE) -> DataFrame:
    """``(node, reach)``: how many others each node of ``adj`` reaches in one or two steps."""

    def others(sums: Sums) -> dict[str, np.ndarray]:
        away = sums.end != sums.nodes[sums.row]
        return {"node": sums.nodes, "reach": np.bincount(sums.row[away], minlength=len(sums.nodes))}

    # Whoever stays for the second step has reached a neighbour.
    staying = adj.select(F.col("node").alias("neighbor"), "node").distinct()
    links = adj.withColumnRenamed("neighbor", "via")
    counts = two_steps(links, onward_links(adj.unionByName(staying)), others, "node bigint, reach bigint", tile)
    return counts.groupBy("node").agg(F.sum("reach").alias("reach"))


def triangles_per_node(edges: DataFrame) -> DataFrame:
    """``(node, triangles)`` for nodes in at least one triangle.

    Edges are oriented from the lower to the higher (degree, id); each node only
    pairs its *higher* neighbours, which bounds the pairs per node by about the
    square root of the edge count, then each pair is closed against the edge
    set. Every triangle is found once and credited to its three corners.
    """
    adj = adjacency(edges)
    deg = degrees(adj)
    ranked = edges.join(deg.select(F.col("node").alias("a"), F.col("degree").alias("da")), "a").join(
        deg.select(F.col("node").alias("b"), F.col("degree").alias("db")), "b"
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("low"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("high"),
    )
    o1 = oriented.select(F.col("low").alias("n"), F.col("high").alias("x"))
    o2 = oriented.select(F.col("low").alias("n"), F.col("high").alias("y"))
    wedges = o1.join(o2, "n").where(F.col("x") < F.col("y"))
    closing = edges.select(F.col("a").alias("x"), F.col("b").alias("y"))
    found = wedges.join(closing, ["x", "y"])
    corners = found.select(F.explode(F.array("n", "x", "y")).alias("node"))
    return corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))


def _checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def connected_components(spark: SparkSession, nodes: DataFrame, adj: DataFrame) -> DataFrame:
    """``(user_id, component_id)``: the smallest id reachable from each node.

    Minimum-label propagation with pointer jumping: every round each node takes
    the smallest label among itself and its neighbours, then the label of that
    label (always an id of the same component). Jumping shortens long chains
    geometrically, so the rounds grow with the logarithm of the diameter rather
    than the diameter. Stops when no label changes; each round is checkpointed.
    """
    labels = _checkpointed(
        spark, nodes.select("user_id", F.col("user_id").alias("component_id"))
    )
    while True:
        offered = adj.join(
            labels.select(F.col("user_id").alias("neighbor"), F.col("component_id").alias("offer")),
            "neighbor",
        ).groupBy(F.col("node").alias("user_id")).agg(F.min("offer").alias("offer"))
        propagated = labels.join(offered, "user_id", "left").select(
            "user_id",
            F.least("component_id", F.coalesce("offer", "component_id")).alias("component_id"),
            F.col("component_id").alias("_before"),
        )
        hop = propagated.select(F.col("user_id").alias("component_id"), F.col("component_id").alias("_jump"))
        jumped = propagated.join(hop, "component_id", "left").select(
            "user_id",
            F.least("component_id", F.coalesce("_jump", "component_id")).alias("component_id"),
            "_before",
        )
        updated = _checkpointed(spark, jumped)
        if updated.where(F.col("component_id") < F.col("_before")).limit(1).count() == 0:
            return updated.drop("_before")
        labels = updated.drop("_before")


def pagerank(
    spark: SparkSession,
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    rounds_per_checkpoint: int = 5,
) -> DataFrame:
    """``(user_id, score)``: PageRank with dangling nodes spreading evenly to all nodes.

    Because dangling mass is spread like the teleport term (uniformly), the
    scores are the normalised solution of ``z = (1 − d)/N + d·M·z``, where M
    only holds real out-links. That iteration needs no global sum per round, so
    ``rounds_per_checkpoint`` rounds (each reading the previous scores once)
    are chained lazily between checkpoints; it stops when the relative L1
    change across those rounds falls below ``tolerance`` and normalises once at
    the end (scores sum to 1).
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("user_id", F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n
    out = edges.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("out"))
    members = _checkpointed(
        spark,
        nodes.join(out, "user_id", "left").select(
            "user_id", F.coalesce("out", F.lit(0)).alias("out")
        ),
    )
    links = _checkpointed(
        spark,
        edges.join(members.where(F.col("out") > 0), edges["src"] == members["user_id"]).select(
            "src", "dst", (F.lit(1.0) / F.col("out")).alias("weight")
        ),
    )

    def one_round(z: DataFrame) -> DataFrame:
        incoming = links.join(z.withColumnRenamed("user_id", "src"), "src").groupBy(
            F.col("dst").alias("user_id")
        ).agg(F.sum(F.col("z") * F.col("weight")).alias("incoming"))
        return members.join(incoming, "user_id", "left").select(
            "user_id", (F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("z")
        )

    state = _checkpointed(spark, members.select("user_id", F.lit(1.0 / n).alias("z")))
    while True:
        stepped = state
        for _ in range(rounds_per_checkpoint):
            stepped = one_round(stepped)
        stepped = _checkpointed(spark, stepped)
        change, total = (
            stepped.join(state.withColumnRenamed("z", "_before"), "user_id")
            .agg(F.sum(F.abs(F.col("z") - F.col("_before"))), F.sum("z"))
            .first()
        )
        state = stepped
        if change <= tolerance * total:
            break
    return state.select("user_id", (F.col("z") / F.lit(total)).alias("score"))


def hops_from(spark: SparkSession, source: int, adj: DataFrame) -> DataFrame:
    """``(user_id, hops)``: breadth-first distance from ``source`` to every reachable user."""
    visited = _checkpointed(
        spark, spark.range(1).select(F.lit(source).cast("bigint").alias("user_id"), F.lit(0).alias("hops"))
    )
    frontier = visited
    depth = 0
    while True:
        depth += 1
        reached = (
            frontier.select(F.col("user_id").alias("node"))
            .join(adj, "node")
            .select(F.col("neighbor").alias("user_id"))
            .distinct()
            .join(visited, "user_id", "left_anti")
        )
        frontier = _checkpointed(spark, reached.select("user_id", F.lit(depth).alias("hops")))
        if frontier.limit(1).count() == 0:
            return visited
        visited = _checkpointed(spark, visited.unionByName(frontier))
