"""Communities: groups of entities that are related mostly to each other.

A grouping is good if more relations lie inside its groups than chance would put there. Each entity
starts alone. In a round, about half of them move to the neighbouring group that gains most by it;
the others wait, so that two neighbours don't keep swapping places. After some rounds each group
becomes one node with the summed relations of its members, and the rounds begin again on this
smaller graph, until the grouping gets no better. At the end a group whose members don't all hold
together becomes several.

A round is a join of links with the groups of their ends and grouped sums. All sums are reduced
before they are shuffled, so a node with very many links costs no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factweave.model import Graph
from factweave.operators.traversal import connected_components
from factweave.session import remove_own, write_through

#: Rounds between two merges of groups into nodes.
ROUNDS = 8
#: The search ends when a merge raises the quality by no more than this part of it.
LEAST_GAIN = 0.002


def _moved(links: DataFrame, total: int) -> tuple[DataFrame, str]:
    """``(node, degree, community)``: the nodes of ``links(a, degree, b, n)`` after all rounds."""
    spark = links.sparkSession
    nodes, folder = write_through(links.select(
        F.col("a").alias("node"), "degree", F.col("a").alias("community")).distinct(), "communities")
    between = links.where("a <> b")
    for turn in range(ROUNDS):
        sizes = nodes.groupBy("community").agg(F.sum("degree").alias("size"))
        near = (between.join(nodes.select(F.col("node").alias("b"), "community"), "b")
                .select(F.col("a").alias("node"), between["degree"], "community", "n", F.lit(0).alias("own"))
                .unionByName(nodes.select("*", F.lit(0).alias("n"), F.lit(1).alias("own")))
                .groupBy("node", "degree", "community")
                .agg(F.sum("n").alias("n"), F.max("own").alias("own")))
        others = F.col("size") - F.col("own") * F.col("degree")
        gain = F.col("n") - F.col("degree") * others / F.lit(float(total))
        choice = near.join(sizes, "community").groupBy("node", "degree").agg(
            F.max(F.struct(gain.alias("gain"), "own", "community")).alias("best"),
            F.max(F.when(F.col("own") == 1, F.col("community"))).alias("current"))
        moves = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        following, next_folder = write_through(choice.select(
            "node", "degree", F.when(moves, F.col("best.community")).otherwise(F.col("current"))
            .alias("community")), "communities")
        remove_own(spark, folder)
        nodes, folder = following, next_folder
    return nodes, folder


def _with_degrees(links: DataFrame) -> tuple[DataFrame, str]:
    links, folder = write_through(links, "community-links")
    degrees = links.groupBy("a").agg(F.sum("n").alias("degree"))
    result = write_through(links.join(degrees, "a").select("a", "degree", "b", "n"), "community-links")
    remove_own(links.sparkSession, folder)
    return result


def communities(graph: Graph) -> DataFrame:
    """``(name, community, size)``: each entity's group, named by its smallest member.

    Relations count as undirected links, parallel and opposite ones each; loops and types do not
    count. Any two members of a group are joined by links inside it, so an entity without links is
    alone. A graph without entities gives no rows.
    """
    spark = graph.entities.sparkSession
    ids, ids_folder = write_through(graph.entities.select(
        "name", F.monotonically_increasing_id().alias("node")), "numbered-names")
    ends = (graph.relations.where("from_name <> to_name")
            .join(ids.select(F.col("name").alias("from_name"), F.col("node").alias("a")), "from_name")
            .join(ids.select(F.col("name").alias("to_name"), F.col("node").alias("b")), "to_name"))
    links, links_folder = _with_degrees(ends.select("a", "b").unionByName(
        ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    total = links.agg(F.sum("n")).first()[0] or 0
    members, members_folder = write_through(ids.withColumn("community", F.col("node")), "members")
    quality, gained = 0.0, total > 0
    while gained:
        nodes, nodes_folder = _moved(links, total)
        group = nodes.select("node", F.col("community").alias("into"))
        joined, joined_folder = write_through(
            members.join(group.withColumnRenamed("node", "community"), "community", "left")
            .select("name", F.coalesce("into", "community").alias("community")), "members")
        merged, merged_folder = _with_degrees(
            links.join(group.select(F.col("node").alias("a"), F.col("into").alias("_a")), "a")
            .join(group.select(F.col("node").alias("b"), F.col("into").alias("_b")), "b")
            .groupBy(F.col("_a").alias("a"), F.col("_b").alias("b")).agg(F.sum("n").alias("n")))
        for folder in (nodes_folder, members_folder, links_folder):
            remove_own(spark, folder)
        members, members_folder, links, links_folder = joined, joined_folder, merged, merged_folder
        inside = F.sum(F.when(F.col("a") == F.col("b"), F.col("n")).otherwise(0) / total)
        chance = merged.select("a", "degree").distinct().agg(F.sum(F.pow(F.col("degree") / total, 2)))
        now = merged.agg(inside).first()[0] - chance.first()[0]
        gained, quality = now - quality > LEAST_GAIN * abs(now), now
    of = lambda end: members.select(F.col("name").alias(end), F.col("community").alias(f"_{end}"))
    kept = (graph.relations.join(of("from_name"), "from_name").join(of("to_name"), "to_name")
            .where("_from_name = _to_name").select(*graph.relations.columns))
    result = connected_components(Graph(graph.entities, graph.observations, kept)).select(
        "name", F.col("component").alias("community"), "size")
    for folder in (ids_folder, links_folder, members_folder):
        remove_own(spark, folder)
    return result
