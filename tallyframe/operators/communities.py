"""Communities of a graph by how densely their members are linked.

Nodes move to the neighbouring group that raises modularity most: many links into
the group, compared with what the group's size alone would bring. When nothing
moves any more, each group becomes one node of a smaller graph and the same is done
there, so groups of any size are found. Links count the same in both directions.

A round is joins and sums that Spark combines before they are exchanged, so a
user with very many links is never one task's work. Each round is written. Joins merge
sorted partitions: broadcast, each round would send tables of all nodes to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.graph import adjacency
from tallyframe.session import fresh_folder


def _kept(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Written and read again: unlike a checkpoint, a table carries no constraints, which would double each round."""
    folder = fresh_folder(spark, "communities")
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def moved_nodes(spark: SparkSession, links: DataFrame, rounds: int, least_moved: float) -> DataFrame:
    """``(node, group)`` after moving single nodes; ``links`` are ``(node, neighbor, weight)`` both ways."""
    places = links.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("group", F.col("node"))
    places = _kept(spark, places)
    whole, nodes = places.agg(F.sum("degree"), F.count("*")).first()
    before = nodes
    for turn in range(rounds):
        totals = places.groupBy("group").agg(F.sum("degree").alias("total"))
        near = places.select(F.col("node").alias("neighbor"), "group")
        toward = links.where("node <> neighbor").join(near.hint("merge"), "neighbor").groupBy("node", "group").agg(F.sum("weight").alias("inward"))
        # A node may always stay where it is, even without a link there.
        staying = places.select("node", "group", F.lit(0).cast("bigint").alias("inward"))
        choices = toward.unionByName(staying).groupBy("node", "group").agg(F.sum("inward").alias("inward"))
        own = places.select("node", "degree", F.col("group").alias("now"))
        choices = choices.join(own.hint("merge"), "node").join(totals.hint("merge"), "group")
        stays = F.col("group") == F.col("now")
        others = F.col("total") - F.when(stays, F.col("degree")).otherwise(0)
        gain = F.col("inward") * F.lit(whole) - F.col("degree") * others
        best = F.min(F.struct((-gain).alias("cost"), (~stays).alias("moves"), "group")).alias("best")
        chosen = choices.groupBy("node", "degree", "now").agg(best)
        # Only half of the nodes move at a time, or neighbours would swap places for ever.
        may = F.pmod(F.xxhash64("node", F.lit(turn // 2)), F.lit(2)) == turn % 2
        placed = chosen.select("node", "degree", F.when(may, F.col("best.group")).otherwise(F.col("now")).alias("group"), "now")
        placed = _kept(spark, placed)
        moved = placed.where(F.col("group") != F.col("now")).count()
        places = placed.drop("now")
        if turn % 2 and moved + before <= least_moved * nodes:
            break
        before = moved
    return places.select("node", "group")


def dense_groups(spark: SparkSession, edges: DataFrame, rounds: int = 12, least_moved: float = 0.002) -> DataFrame:
    """``(node, group)`` for every node of the distinct undirected ``(a, b)``; a group's id is its smallest node.

    Each level runs at most ``rounds`` rounds, and stops earlier when two of them move
    no more than the share ``least_moved`` of the nodes. Levels end when one of them
    hardly joins any groups.
    """
    links = _kept(spark, adjacency(edges).withColumn("weight", F.lit(1).cast("bigint")))
    groups = links.select("node", F.col("node").alias("group")).distinct()
    before, count = None, groups.count()
    while before is None or count < 0.99 * before:
        moved = moved_nodes(spark, links, rounds, least_moved)
        before, count = count, moved.select("group").distinct().count()
        onward = moved.select(F.col("node").alias("group"), F.col("group").alias("next"))
        groups = _kept(spark, groups.join(onward.hint("merge"), "group").select("node", F.col("next").alias("group")))
        ends = onward.select(F.col("group").alias("neighbor"), F.col("next").alias("to"))
        links = links.join(onward.withColumnRenamed("group", "node").hint("merge"), "node").join(ends.hint("merge"), "neighbor")
        links = links.groupBy(F.col("next").alias("node"), F.col("to").alias("neighbor")).agg(F.sum("weight").alias("weight"))
        links = _kept(spark, links)
    names = groups.groupBy("group").agg(F.min("node").alias("name"))
    return groups.join(names.hint("merge"), "group").select("node", F.col("name").alias("group"))
