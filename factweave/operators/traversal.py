"""Graph traversal: bounded neighbourhoods and weakly connected components.

Relations are taken as undirected edges between entity names. Both algorithms
are iterations of joins and grouped minima; each round's result is written out
to cut the lineage, so a long iteration neither re-plans from scratch nor
recomputes earlier rounds after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factweave.model import Graph
from factweave.session import ensure_checkpoint_dir, remove_own, write_through


def undirected_edges(graph: Graph) -> DataFrame:
    """``(src, dst)`` in both directions, distinct, self-loops dropped."""
    r = graph.relations.where(F.col("from_name") != F.col("to_name"))
    return (r.select(F.col("from_name").alias("src"), F.col("to_name").alias("dst"))
            .unionByName(r.select(F.col("to_name").alias("src"), F.col("from_name").alias("dst")))
            .distinct())


def neighbourhood(graph: Graph, seed: str, max_hops: int = 3) -> DataFrame:
    """``(name, hops)``: entities within ``max_hops`` edges of ``seed`` (fewest edges)."""
    spark = graph.entities.sparkSession
    ensure_checkpoint_dir(spark)
    edges = undirected_edges(graph)
    reached = graph.entities.where(F.col("name") == seed).select(
        "name", F.lit(0).alias("hops"))
    frontier = reached
    for hop in range(1, max_hops + 1):
        step = (frontier.select(F.col("name").alias("src"))
                .join(edges, "src").select(F.col("dst").alias("name")).distinct()
                .join(reached.select("name"), "name", "left_anti")
                .select("name", F.lit(hop).alias("hops")))
        frontier = step.checkpoint(eager=True)
        reached = reached.unionByName(frontier)
    return reached


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(node, label)``: each node of ``edges(a, b)`` with the smallest node it reaches.

    Alternates two steps until the edges stop changing. The first links every
    larger neighbour of a node to the node's smallest neighbour, the second links
    the smaller neighbours to it. Each pass shortens paths by a factor, so the
    number of rounds grows with the logarithm of the longest path. Both steps are a
    grouped minimum (reduced map-side, so a hub costs no single task) and a join.
    Nodes may be of any type with an order; rows with a null end are ignored.
    """
    spark = edges.sparkSession
    links = (edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .where("a is not null and b is not null and hi <> lo").distinct())
    links, folder = write_through(links, "component-links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy("hi").agg(F.min("lo").alias("m"))
        large = (both.join(nearest, "hi").where(F.col("lo") > F.col("hi"))
                 .select(F.col("lo").alias("hi"), F.least("hi", "m").alias("lo")).distinct())
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(lowest, "hi")
                 .select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo"))
                         .alias("hi"), F.col("m").alias("lo")).distinct())
        following, next_folder = write_through(small, "component-links")
        now = following.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
                            ).first()
        remove_own(spark, folder)
        links, folder = following, next_folder
        if now == state:
            break
        state = now
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("label"))
            .unionByName(links.select(F.col("lo").alias("node"), F.col("lo").alias("label"))
                         .distinct()))


def connected_components(graph: Graph) -> DataFrame:
    """``(name, component, size)``: component = smallest name in it (binary order)."""
    r = graph.relations.select(F.col("from_name").alias("a"), F.col("to_name").alias("b"))
    labels = smallest_reachable(r)
    named = graph.entities.select("name").join(
        labels.select(F.col("node").alias("name"), "label"), "name", "left").select(
        "name", F.coalesce("label", "name").alias("component"))
    sizes = named.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return named.join(sizes, "component").select("name", "component", "size")
