"""Graph writes as set-based transformations.

The service applies a write call item by item inside one transaction, so each
item sees the inserts of the items before it. Here the same outcome comes from
keyed aggregations and anti joins over the whole batch at once:

* create_entities: the first item (lowest ``pos``) of each new name wins whole;
* create_relations: the first item of each new triple with both endpoints present;
* add_observations: per (entity, text), only the earliest item holding the text
  adds it, with every copy inside that item; an unknown entity fails the call;
* deletes: anti joins, with the cascade from entities to their observations and
  relations; unknown targets are ignored.

Inputs are DataFrames in the service's item shapes. A ``pos`` column states the items' order;
items without one come last, in the order of their table.
Every write returns a new ``Graph`` and leaves its input untouched.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factweave.model import Graph
from factweave.session import write_through

# Positions of items that came without one lie beyond all stated ones.
_UNPLACED = 2 ** 62


class UnknownEntityError(ValueError):
    """An add_observations item names an entity that does not exist."""


def _stamp(at, seq):
    at = at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if seq is None:
        seq = int(at.replace(tzinfo=_dt.timezone.utc).timestamp() * 1_000_000)
    return at, seq


def with_positions(items: DataFrame) -> DataFrame:
    """``items`` with a ``pos`` for every row.

    New positions are written out with their items: read twice, rows need not come in one order.
    """
    if "pos" not in items.columns:
        items = items.withColumn("pos", F.lit(None).cast("bigint"))
    elif items.where("pos is null").isEmpty():
        return items
    placed = F.coalesce("pos", F.monotonically_increasing_id() + F.lit(_UNPLACED))
    return write_through(items.withColumn("pos", placed), "placed-items")[0]


def _first_per_pos(items: DataFrame) -> DataFrame:
    """One row per ``pos``: repeated rows with the same pos are copies; rows without one are not."""
    return (items.where(F.col("pos").isNotNull()).dropDuplicates(["pos"])
            .unionByName(items.where(F.col("pos").isNull())))


def valid_entity_items(items: DataFrame) -> DataFrame:
    """Entity items with a name, a type and an array free of null texts."""
    return _first_per_pos(items).where(
        F.col("name").isNotNull() & F.col("entityType").isNotNull()
        & F.col("observations").isNotNull()
        & F.forall("observations", lambda x: x.isNotNull()))


def valid_append_items(items: DataFrame) -> DataFrame:
    """Entity items that can add texts: a name and an array free of null texts."""
    return _first_per_pos(items).where(
        F.col("name").isNotNull() & F.col("observations").isNotNull()
        & F.forall("observations", lambda x: x.isNotNull()))


def entity_item_rejects(items: DataFrame) -> DataFrame:
    """``(pos, reason, ...item)`` for invalid entity items, first failing rule only."""
    reason = (F.when(F.col("name").isNull(), "null name")
              .when(F.col("entityType").isNull(), "null type")
              .when(F.col("observations").isNull(), "null observations")
              .when(~F.forall("observations", lambda x: x.isNotNull()), "null observation"))
    return (_first_per_pos(items).withColumn("reason", reason)
            .where(F.col("reason").isNotNull()))


def valid_relation_items(items: DataFrame) -> DataFrame:
    """Relation items with both endpoints and a type."""
    return _first_per_pos(items).where(
        F.col("from").isNotNull() & F.col("to").isNotNull()
        & F.col("relationType").isNotNull())


def relation_item_rejects(items: DataFrame) -> DataFrame:
    """``(reason, ...item)`` for invalid relation items, first failing rule only."""
    reason = (F.when(F.col("from").isNull(), "null from").when(F.col("to").isNull(), "null to")
              .when(F.col("relationType").isNull(), "null type"))
    return (_first_per_pos(items).withColumn("reason", reason)
            .where(F.col("reason").isNotNull()))


def create_entities(graph: Graph, items: DataFrame, at=None, seq=None
                    ) -> tuple[Graph, DataFrame]:
    """Insert items whose name is new; return the new graph and the accepted items.

    The first item of a name wins; an existing or repeated name is skipped whole.
    Accepted items are echoed as ``(pos, name, entityType, observations)``.
    """
    at, seq = _stamp(at, seq)
    valid = valid_entity_items(with_positions(items))
    first = (valid.groupBy("name")
             .agg(F.min_by(F.struct("pos", "entityType", "observations"), "pos").alias("w"))
             .select("name", "w.pos", "w.entityType", "w.observations"))
    accepted = first.join(graph.entities.select("name"), "name", "left_anti")
    accepted = accepted.select("pos", "name", "entityType", "observations")
    new_ents = accepted.select(
        "name", F.col("entityType").alias("entity_type"),
        F.lit(at).cast("timestamp_ntz").alias("created_at"),
        F.lit(at).cast("timestamp_ntz").alias("updated_at"))
    new_obs = accepted.select(
        F.col("name").alias("entity_name"), "pos",
        F.posexplode("observations").alias("idx", "content")).select(
        "entity_name", "content", F.lit(at).cast("timestamp_ntz").alias("created_at"),
        F.lit(seq).cast("bigint").alias("seq"), "pos", F.col("idx").cast("int"))
    out = Graph(graph.entities.unionByName(new_ents),
                graph.observations.unionByName(new_obs),
                graph.relations)
    return out, accepted


def resolve_relations(graph: Graph, items: DataFrame) -> DataFrame:
    """Items with ``from_found`` and ``to_found``: whether each endpoint exists."""
    names = graph.entities.select("name")
    f = names.select(F.col("name").alias("_f"))
    t = names.select(F.col("name").alias("_t"))
    return (items.join(f, items["from"] == f["_f"], "left")
            .join(t, items["to"] == t["_t"], "left")
            .withColumn("from_found", F.col("_f").isNotNull())
            .withColumn("to_found", F.col("_t").isNotNull())
            .drop("_f", "_t"))


def create_relations(graph: Graph, items: DataFrame, at=None
                     ) -> tuple[Graph, DataFrame]:
    """Insert new triples whose endpoints both exist; return graph and inserted items.

    Items with a missing endpoint are skipped (see :func:`resolve_relations`).
    """
    at, _ = _stamp(at, 0)
    names = graph.entities.select("name")
    valid = valid_relation_items(with_positions(items))
    resolvable = (valid.join(names.select(F.col("name").alias("from")), "from", "left_semi")
                  .join(names.select(F.col("name").alias("to")), "to", "left_semi"))
    first = (resolvable.groupBy("from", "to", "relationType")
             .agg(F.min("pos").alias("pos")))
    existing = graph.relations.select(F.col("from_name").alias("from"),
                                      F.col("to_name").alias("to"),
                                      F.col("relation_type").alias("relationType"))
    inserted = (first.join(existing, ["from", "to", "relationType"], "left_anti")
                .select("pos", "from", "to", "relationType"))
    new_rels = inserted.select(F.col("from").alias("from_name"), F.col("to").alias("to_name"),
                               F.col("relationType").alias("relation_type"),
                               F.lit(at).cast("timestamp_ntz").alias("created_at"))
    return Graph(graph.entities, graph.observations,
                 graph.relations.unionByName(new_rels)), inserted


def missing_entities(graph: Graph, items: DataFrame) -> DataFrame:
    """Items whose ``entityName`` names no entity of the graph."""
    return items.join(graph.entities.select(F.col("name").alias("entityName")),
                      "entityName", "left_anti")


def add_observations(graph: Graph, items: DataFrame, at=None, seq=None,
                     check: bool = True) -> tuple[Graph, DataFrame]:
    """Append texts each entity lacks; return graph and ``(pos, entityName, addedObservations)``.

    With ``check`` the whole call fails, eagerly and before anything is applied,
    when an item names an unknown entity. Repeats inside one item are all added;
    a text already stored, or added by an earlier item, is not.
    """
    at, seq = _stamp(at, seq)
    items = _first_per_pos(with_positions(items))
    if check:
        bad = missing_entities(graph, items.select("pos", "entityName")).orderBy("pos").limit(1).collect()
        if bad:
            raise UnknownEntityError(f"Entity with name {bad[0]['entityName']} not found")
    texts = items.select("pos", "entityName",
                         F.posexplode("contents").alias("idx", "content"))
    stored = graph.observations.select(F.col("entity_name").alias("entityName"), "content")
    fresh = texts.join(stored, ["entityName", "content"], "left_anti")
    earliest = fresh.groupBy("entityName", "content").agg(F.min("pos").alias("pos"))
    added = fresh.join(earliest, ["entityName", "content", "pos"], "left_semi")
    per_item = (added.groupBy("pos")
                .agg(F.array_sort(F.collect_list(F.struct("idx", "content"))).alias("_a"))
                .select("pos", F.transform("_a", lambda x: x["content"]).alias("_added")))
    result = (items.select("pos", "entityName").join(per_item, "pos", "left")
              .select("pos", "entityName",
                      F.coalesce("_added", F.array().cast("array<string>"))
                      .alias("addedObservations")))
    new_obs = added.select(F.col("entityName").alias("entity_name"), "content",
                           F.lit(at).cast("timestamp_ntz").alias("created_at"),
                           F.lit(seq).cast("bigint").alias("seq"), "pos",
                           F.col("idx").cast("int"))
    return Graph(graph.entities, graph.observations.unionByName(new_obs),
                 graph.relations), result


def _names_frame(graph: Graph, names: Iterable[str] | DataFrame) -> DataFrame:
    if isinstance(names, DataFrame):
        return names.select(F.col(names.columns[0]).alias("name"))
    return graph.entities.sparkSession.createDataFrame(
        [(n,) for n in dict.fromkeys(names)], "name string")


def delete_entities(graph: Graph, names: Iterable[str] | DataFrame) -> Graph:
    """Remove entities with their observations and every relation touching them."""
    gone = _names_frame(graph, names)
    return Graph(
        graph.entities.join(gone, "name", "left_anti"),
        graph.observations.join(gone.select(F.col("name").alias("entity_name")),
                                "entity_name", "left_anti"),
        graph.relations
        .join(gone.select(F.col("name").alias("from_name")), "from_name", "left_anti")
        .join(gone.select(F.col("name").alias("to_name")), "to_name", "left_anti"))


def delete_observations(graph: Graph, deletions: DataFrame) -> Graph:
    """Remove every stored copy of each listed text from its listed entity."""
    pairs = deletions.select(F.col("entityName").alias("entity_name"),
                             F.explode("observations").alias("content")).distinct()
    return Graph(graph.entities,
                 graph.observations.join(pairs, ["entity_name", "content"], "left_anti"),
                 graph.relations)


def delete_relations(graph: Graph, items: DataFrame) -> Graph:
    """Remove exact ``(from, to, relationType)`` triples; direction matters."""
    triples = items.select(F.col("from").alias("from_name"), F.col("to").alias("to_name"),
                           F.col("relationType").alias("relation_type")).distinct()
    return Graph(graph.entities, graph.observations,
                 graph.relations.join(triples, ["from_name", "to_name", "relation_type"],
                                      "left_anti"))
