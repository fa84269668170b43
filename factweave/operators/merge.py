"""Merging entities that are one thing under several names.

A group of names becomes one entity, under the name that was stored first. Its texts come first;
the other members' texts follow in the order of their ids, without those that it already holds.
Relations move to the merged entities, and those that become equal count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factweave.functions.normalize import normalise_col
from factweave.model import Graph


def same_names(entities: DataFrame) -> DataFrame:
    """``(name, into, member, n_merged)`` for ``entities(id, name)``.

    Names that differ only by case, spacing or Unicode form are one group: ``into`` is the name
    with the smallest id in it, ``member`` the name's place by id from 0.
    """
    by_id = Window.partitionBy("norm").orderBy("id")
    named = entities.select("id", "name", normalise_col("name").alias("norm"))
    sizes = named.groupBy("norm").agg(F.count(F.lit(1)).alias("n_merged"),
                                      F.min_by("name", "id").alias("into"))
    several = named.join(sizes.where("n_merged > 1"), "norm").select(
        "name", "into", (F.row_number().over(by_id) - 1).cast("bigint").alias("member"), "n_merged")
    alone = named.join(sizes.where("n_merged = 1"), "norm").select(
        "name", F.col("name").alias("into"), F.lit(0).cast("bigint").alias("member"), "n_merged")
    return several.unionByName(alone)


def merge_entities(graph: Graph, groups: DataFrame) -> Graph:
    """The graph with each group of ``groups(name, into, member)`` merged into one entity.

    Every entity must have a row. Of the texts of a member, those stay that no earlier member
    holds; repeats within one member are kept. Merged texts keep their order by getting call
    numbers beyond those of earlier members.
    """
    span = (graph.observations.agg(F.max("seq")).first()[0] or 0) + 1
    entities = graph.entities.join(groups.where("member = 0").select("name"), "name", "left_semi")
    texts = graph.observations.join(
        groups.select(F.col("name").alias("entity_name"), "into", "member"), "entity_name")
    # Texts and relations are dealt once, in ranges of the order in which graphs are saved: finding
    # the first member and saving the result then move no text again.
    of_text = Window.partitionBy("entity_name", "content").orderBy("member")
    observations = (texts.select(F.col("into").alias("entity_name"), "member", "content", "created_at",
                                 (F.col("seq") + F.col("member") * span).alias("seq"), "pos", "idx")
                    .repartitionByRange("entity_name", "content")
                    .withColumn("_place", F.rank().over(of_text)).where("_place = 1")
                    .drop("member", "_place"))
    triple = ["from_name", "to_name", "relation_type"]
    ends = groups.select("name", "into")
    relations = (graph.relations
                 .join(ends.select(F.col("name").alias("from_name"), F.col("into").alias("f")), "from_name")
                 .join(ends.select(F.col("name").alias("to_name"), F.col("into").alias("t")), "to_name")
                 .select(F.col("f").alias("from_name"), F.col("t").alias("to_name"), "relation_type",
                         "created_at")
                 .repartitionByRange(*triple)
                 .groupBy(*triple).agg(F.min("created_at").alias("created_at")))
    return Graph(entities, observations, relations)
