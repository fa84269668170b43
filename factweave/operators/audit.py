"""Integrity audit of the id-keyed store exports.

The store declares not-null, unique and foreign-key rules that Parquet exports
do not enforce. Each rule becomes one filter or keyed aggregation, and the
report has one row per (rule, table, offending row id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rows(df: DataFrame, rule: str, table: str) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                     F.col("id").alias("row_id"))


def audit_graph(entities: DataFrame, observations: DataFrame,
                relations: DataFrame) -> DataFrame:
    """``(rule, table_name, row_id)`` for every broken store rule."""
    ids = entities.select(F.col("id").alias("_eid")).where(F.col("_eid").isNotNull())
    dup_names = (entities.where(F.col("name").isNotNull()).groupBy("name")
                 .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("name"))
    ent = (_rows(entities.where(F.col("name").isNull()), "null_name", "entities")
           .unionByName(_rows(entities.where(F.col("entity_type").isNull()), "null_type",
                              "entities"))
           .unionByName(_rows(entities.join(dup_names, "name", "left_semi"), "duplicate_name",
                              "entities")))
    orphan = observations.join(ids, observations["entity_id"] == ids["_eid"], "left_anti")
    obs = (_rows(observations.where(F.col("content").isNull()), "null_content", "observations")
           .unionByName(_rows(orphan, "orphan_observation", "observations")))
    triple = ["from_entity_id", "to_entity_id", "relation_type"]
    complete = relations.where(F.col("from_entity_id").isNotNull()
                               & F.col("to_entity_id").isNotNull()
                               & F.col("relation_type").isNotNull())
    dup_triples = (complete.groupBy(*triple).agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1).select(*triple))
    dangling_from = relations.join(ids, relations["from_entity_id"] == ids["_eid"], "left_anti")
    dangling_to = relations.join(ids, relations["to_entity_id"] == ids["_eid"], "left_anti")
    rel = (_rows(relations.where(F.col("relation_type").isNull()), "null_type", "relations")
           .unionByName(_rows(dangling_from, "dangling_from", "relations"))
           .unionByName(_rows(dangling_to, "dangling_to", "relations"))
           .unionByName(_rows(complete.join(dup_triples, triple, "left_semi"),
                              "duplicate_relation", "relations")))
    return ent.unionByName(obs).unionByName(rel)
