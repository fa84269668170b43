"""Filling an empty store from a file of entity and relation items."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factweave.model import Graph
from factweave.operators import writes
from factweave.operators.ordering import numbered


@dataclass(frozen=True)
class Migration:
    rows: DataFrame      # table_name, id, entity_id, to_entity_id, text, entity_type
    rejected: DataFrame  # kind, pos, reason
    skipped: DataFrame   # relation items that name a missing entity


def migrate_items(entities: DataFrame, relations: DataFrame) -> Migration:
    """The rows that an empty store holds after these items, with the keys it would give them.

    Items apply in the order of ``pos``: the first one with a name wins, and a relation needs both
    ends and a new triple. Keys run from 1 without gaps in each table, by item and by place in it.
    """
    empty = Graph.empty(entities.sparkSession)
    graph, accepted = writes.create_entities(empty, entities, seq=0)
    _, inserted = writes.create_relations(graph, relations)
    no_text, no_place = F.lit(None).cast("string"), F.lit(0)
    stored = (
        accepted.select(F.lit("entities").alias("table_name"), "pos", no_place.alias("idx"),
                        no_text.alias("owner"), no_text.alias("target"), F.col("name").alias("text"),
                        F.col("entityType").alias("entity_type"))
        .unionByName(accepted.select(
            F.lit("observations").alias("table_name"), "pos", F.col("name").alias("owner"),
            no_text.alias("target"), no_text.alias("entity_type"),
            F.posexplode("observations").alias("idx", "text")))
        .unionByName(inserted.select(
            F.lit("relations").alias("table_name"), "pos", no_place.alias("idx"),
            F.col("from").alias("owner"), F.col("to").alias("target"),
            F.col("relationType").alias("text"), no_text.alias("entity_type"))))
    placed = numbered(stored, "table_name", ["pos", "idx"], "migrated-items")
    keys = placed.where("table_name = 'entities'").select("text", "position")
    owners = keys.toDF("owner", "entity_id")
    targets = keys.toDF("target", "to_entity_id")
    rows = (placed.withColumnRenamed("position", "id")
            .join(owners, "owner", "left").join(targets, "target", "left")
            .select("table_name", "id", "entity_id", "to_entity_id", "text", "entity_type"))
    rejected = (writes.entity_item_rejects(entities).select(F.lit("entity").alias("kind"), "pos", "reason")
                .unionByName(writes.relation_item_rejects(relations).select(
                    F.lit("relation").alias("kind"), "pos", "reason")))
    skipped = (writes.resolve_relations(graph, writes.valid_relation_items(relations))
               .where(~F.col("from_found") | ~F.col("to_found")))
    return Migration(rows, rejected, skipped)
