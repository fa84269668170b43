"""What differs between two graphs, and where a graph's texts come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factweave.functions.calls import distinct_calls
from factweave.model import Graph

_ITEM = ["kind", "name", "target", "text"]


def graph_items(graph: Graph) -> DataFrame:
    """``(kind, name, target, text)``: one row per entity, observation and relation."""
    none = F.lit("")
    return (graph.entities.select(F.lit("entity").alias("kind"), "name", none.alias("target"),
                                  F.col("entity_type").alias("text"))
            .unionByName(graph.observations.select(
                F.lit("observation").alias("kind"), F.col("entity_name").alias("name"),
                none.alias("target"), F.col("content").alias("text")))
            .unionByName(graph.relations.select(
                F.lit("relation").alias("kind"), F.col("from_name").alias("name"),
                F.col("to_name").alias("target"), F.col("relation_type").alias("text"))))


def graph_changes(before: Graph, after: Graph) -> DataFrame:
    """``(kind, change, name, target, text, copies)``: what turns ``before`` into ``after``.

    ``change`` is ``add`` or ``remove``. Both graphs count as collections with repeats; their
    order and times don't matter. One grouped sum finds all differences, and items that both
    sides hold equally often are summed up before the shuffle.
    """
    signed = (graph_items(after).withColumn("n", F.lit(1))
              .unionByName(graph_items(before).withColumn("n", F.lit(-1))))
    return (signed.groupBy(*_ITEM).agg(F.sum("n").alias("n")).where("n <> 0")
            .select("kind", F.when(F.col("n") > 0, "add").otherwise("remove").alias("change"),
                    "name", "target", "text", F.abs("n").alias("copies")))


def apply_changes(items: DataFrame, changes: DataFrame) -> DataFrame:
    """The items of a graph after :func:`graph_changes` rows were taken out and put in."""
    signed = F.when(F.col("change") == "add", F.col("copies")).otherwise(-F.col("copies"))
    left = (items.groupBy(*_ITEM).agg(F.count(F.lit(1)).alias("n"))
            .unionByName(changes.select(*_ITEM, signed.alias("n")))
            .groupBy(*_ITEM).agg(F.sum("n").alias("n")))
    return left.select(*_ITEM, F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_")
                       ).drop("_")


def trace_observations(graph: Graph, calls: DataFrame) -> DataFrame:
    """``(name, content, copies, seq, tool, session_id)``: which call stored each text.

    ``graph`` is the result of applying the log ``calls``: its observations carry the number of
    the call that stored them, since a text that is already there isn't stored again. Texts from
    before the log have no call: their ``seq``, ``tool`` and ``session_id`` are null. A
    call that was delivered more than once counts once.
    """
    source = distinct_calls(calls).select(F.col("seq").alias("_seq"), "seq", "tool", "session_id")
    texts = (graph.observations.groupBy(F.col("entity_name").alias("name"), "content")
             .agg(F.count(F.lit(1)).alias("copies"), F.max("seq").alias("_seq")))
    # All texts from before the log have number 0: joined to the calls, they would meet in one task.
    logged = texts.where("_seq > 0").join(source, "_seq", "left").drop("_seq")
    return logged.unionByName(texts.where("_seq = 0").drop("_seq"), allowMissingColumns=True).select(
        "name", "content", "copies", "seq", "tool", "session_id")
