"""Circles of friends: groups whose members are mostly connected to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.communities import dense_groups
from tallyframe.operators.graph import adjacency, graph_nodes, undirected_edges
from tallyframe.sources.tables import read_table


def friend_groups(spark: SparkSession, connections: DataFrame) -> DataFrame:
    """``(user_id, group_id, members, friends, friends_in_group)`` for every user.

    Unlike connected communities, groups are split where only few friendships lead
    across. ``group_id`` is the smallest user id of the group; a user without
    friends is a group alone.
    """
    edges = undirected_edges(connections)
    groups = dense_groups(spark, edges)
    users = graph_nodes(connections).join(groups.withColumnRenamed("node", "user_id").hint("merge"), "user_id", "left")
    users = users.select("user_id", F.coalesce("group", "user_id").alias("group_id"))
    there = groups.select(F.col("node").alias("neighbor"), F.col("group").alias("other"))
    friends = adjacency(edges).join(groups.hint("merge"), "node").join(there.hint("merge"), "neighbor").groupBy(F.col("node").alias("user_id")).agg(
        F.count(F.lit(1)).alias("friends"), F.count_if(F.col("group") == F.col("other")).alias("friends_in_group")
    )
    sizes = users.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    return users.join(sizes.hint("merge"), "group_id").join(friends.hint("merge"), "user_id", "left").select(
        "user_id", "group_id", "members", F.coalesce("friends", F.lit(0)).alias("friends"),
        F.coalesce("friends_in_group", F.lit(0)).alias("friends_in_group"),
    )


def friend_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friend_groups(spark, read_table(spark, tables_dir, "connections"))
