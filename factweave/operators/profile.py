"""Graph profiling: sizes per type, degrees, loops, reciprocal and parallel edges.

All counts come from grouped aggregations with map-side partial aggregation,
so hot entities (a few are referenced from everywhere) are pre-aggregated
before their shuffle. Per-entity figures are aggregated first and only then
outer-joined to the entity table, so entities with nothing attached get 0.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factweave.model import Graph


def _count_by(df: DataFrame, key: str, alias: str, out: str) -> DataFrame:
    return df.groupBy(F.col(key).alias(alias)).agg(F.count(F.lit(1)).alias(out))


def entity_degree(graph: Graph) -> DataFrame:
    """``(name, out_degree, in_degree, n_observations)`` for every entity."""
    outd = _count_by(graph.relations, "from_name", "name", "out_degree")
    ind = _count_by(graph.relations, "to_name", "name", "in_degree")
    nobs = _count_by(graph.observations, "entity_name", "name", "n_observations")
    zero = F.lit(0).cast("bigint")
    return (graph.entities.select("name")
            .join(outd, "name", "left").join(ind, "name", "left").join(nobs, "name", "left")
            .select("name",
                    F.coalesce("out_degree", zero).alias("out_degree"),
                    F.coalesce("in_degree", zero).alias("in_degree"),
                    F.coalesce("n_observations", zero).alias("n_observations")))


def total_degree(graph: Graph) -> DataFrame:
    """``(name, degree)``: out- plus in-degree (a self-loop counts 2), zeros included."""
    ends = (graph.relations.select(F.col("from_name").alias("name"))
            .unionByName(graph.relations.select(F.col("to_name").alias("name"))))
    deg = ends.groupBy("name").agg(F.count(F.lit(1)).alias("degree"))
    return (graph.entities.select("name").join(deg, "name", "left")
            .select("name", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))


def top_connected(graph: Graph, k: int = 50) -> DataFrame:
    """The ``k`` entities with the highest degree, ties by name (binary order).

    Each partition keeps only its own top ``k`` before the single final ranking,
    so at most ``k`` rows per partition reach one task.
    """
    deg = total_degree(graph)
    ranked = deg.orderBy(F.col("degree").desc(), F.col("name").asc()).limit(k)
    w = Window.orderBy(F.col("degree").desc(), F.col("name").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "name", "degree")


def profile_by_type(graph: Graph) -> DataFrame:
    """Per exact entity type: entities, observations, relations out and in."""
    types = graph.entities.select("name", "entity_type")
    nobs = _count_by(graph.observations, "entity_name", "name", "n")
    outd = _count_by(graph.relations, "from_name", "name", "o")
    ind = _count_by(graph.relations, "to_name", "name", "i")
    per = (types.join(nobs, "name", "left").join(outd, "name", "left")
           .join(ind, "name", "left"))
    return (per.groupBy("entity_type")
            .agg(F.count(F.lit(1)).alias("n_entities"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_observations"),
                 F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("n_out_relations"),
                 F.coalesce(F.sum("i"), F.lit(0)).cast("bigint").alias("n_in_relations")))


def relation_type_counts(graph: Graph) -> DataFrame:
    """Per exact relation type: edges, distinct sources and distinct targets."""
    return (graph.relations.groupBy("relation_type")
            .agg(F.count(F.lit(1)).alias("n_relations"),
                 F.countDistinct("from_name").alias("n_sources"),
                 F.countDistinct("to_name").alias("n_targets")))


def isolated_entities(graph: Graph) -> DataFrame:
    """Entities owning no observation and touching no relation."""
    return (graph.entities
            .join(graph.observations.select(F.col("entity_name").alias("name")), "name",
                  "left_anti")
            .join(graph.relations.select(F.col("from_name").alias("name")), "name", "left_anti")
            .join(graph.relations.select(F.col("to_name").alias("name")), "name", "left_anti")
            .select("name", "entity_type", "created_at"))


def repeated_observations(graph: Graph) -> DataFrame:
    """``(name, content, copies)`` for texts stored at least twice for one entity."""
    return (graph.observations.groupBy(F.col("entity_name").alias("name"), "content")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def self_loops(graph: Graph) -> DataFrame:
    """Relations from an entity to itself."""
    return (graph.relations.where(F.col("from_name") == F.col("to_name"))
            .select(F.col("from_name").alias("name"),
                    F.col("relation_type").alias("relationType")))


def reciprocal_relations(graph: Graph) -> DataFrame:
    """Unordered pairs related both ways by the same type (name_a < name_b).

    Each edge is keyed by its unordered pair and type; a pair is reciprocal when
    both directions occur, found by one aggregation instead of a self-join.
    """
    r = graph.relations.where(F.col("from_name") != F.col("to_name"))
    keyed = r.select(F.least("from_name", "to_name").alias("name_a"),
                     F.greatest("from_name", "to_name").alias("name_b"),
                     F.col("relation_type").alias("relationType"),
                     (F.col("from_name") < F.col("to_name")).alias("fwd"))
    return (keyed.groupBy("name_a", "name_b", "relationType")
            .agg(F.countDistinct("fwd").alias("_dirs"))
            .where(F.col("_dirs") == 2).drop("_dirs"))


def parallel_relations(graph: Graph) -> DataFrame:
    """Ordered pairs joined by two or more relation types, with the sorted types."""
    return (graph.relations
            .groupBy(F.col("from_name").alias("from"), F.col("to_name").alias("to"))
            .agg(F.count(F.lit(1)).alias("n_types"),
                 F.array_sort(F.collect_set("relation_type")).alias("types"))
            .where(F.col("n_types") >= 2))


def monthly_observation_activity(graph: Graph) -> DataFrame:
    """Observations and distinct owners per calendar month and owner type."""
    obs = graph.observations.where(F.col("created_at").isNotNull())
    joined = obs.join(graph.entities.select(F.col("name").alias("entity_name"), "entity_type"),
                      "entity_name", "inner")
    return (joined.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"),
                           "entity_type")
            .agg(F.count(F.lit(1)).alias("n_observations"),
                 F.countDistinct("entity_name").alias("n_entities")))


def latest_observation(observations: DataFrame, entities: DataFrame) -> DataFrame:
    """Each entity's last observation by created_at then store id (null time last).

    Takes the store's tables. Observations are reduced to one per ``entity_id`` before names are
    joined, so no task has to hold the texts of an entity that owns a large share of them.
    """
    key = F.struct(F.col("created_at").isNull().alias("late"), "created_at", "id")
    last = (observations.groupBy("entity_id")
            .agg(F.max(F.struct(key.alias("key"), "content")).alias("last"),
                 F.count(F.lit(1)).alias("n")))
    named = last.join(entities.select(F.col("id").alias("entity_id"), "name"), "entity_id")
    return (named.groupBy("name").agg(F.max("last").alias("last"), F.sum("n").alias("n_observations"))
            .select("name", "last.content", "last.key.created_at", "n_observations"))


def stale_entities(graph: Graph, cutoff: _dt.datetime) -> DataFrame:
    """Entities with no observation at or after ``cutoff`` (or none at all)."""
    last = (graph.observations.groupBy(F.col("entity_name").alias("name"))
            .agg(F.max("created_at").alias("last_observed_at")))
    return (graph.entities.select("name", "entity_type").join(last, "name", "left")
            .where(F.col("last_observed_at").isNull()
                   | (F.col("last_observed_at") < F.lit(cutoff).cast("timestamp_ntz"))))
