"""Graph reads: whole graph, named entities, ordered observations, induced edges.

Every read returns lazily planned DataFrames in the service's field names. The
ordered observation array of an entity is built by aggregating *before* the outer
join to entities, so an entity without observations gets ``[]`` rather than one
element of nulls. Name sets are applied with semi joins and never collected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factweave.model import Graph, observation_order_key
from factweave.session import ensure_checkpoint_dir


def _name_frame(graph: Graph, names: Iterable[str] | DataFrame) -> DataFrame:
    """One-column ``name`` DataFrame from a Python list or a DataFrame."""
    if isinstance(names, DataFrame):
        return names.select(F.col(names.columns[0]).alias("name"))
    spark = graph.entities.sparkSession
    rows = [(n,) for n in dict.fromkeys(names)]
    return spark.createDataFrame(rows, "name string")


def in_reply_order(entities: DataFrame, relations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entities by name and relations by endpoints and type, as the service replies."""
    return entities.orderBy("name"), relations.orderBy("from", "to", "relationType")


def nest_observations(graph: Graph, entities: DataFrame | None = None) -> DataFrame:
    """Entity rows ``(name, entityType, observations)`` with ordered arrays.

    ``entities`` restricts the result to a subset of ``graph.entities``; the
    observations are semi-joined to that subset first, so only needed rows shuffle.
    """
    ents = graph.entities if entities is None else entities
    obs = graph.observations
    if entities is not None:
        obs = obs.join(ents.select(F.col("name").alias("entity_name")),
                       "entity_name", "left_semi")
    nested = (obs.where(F.col("content").isNotNull())
              .groupBy("entity_name")
              .agg(F.sort_array(F.collect_list(
                  F.struct(observation_order_key().alias("k"), F.col("content"))))
                   .alias("_items"))
              .select(F.col("entity_name").alias("name"),
                      F.transform("_items", lambda x: x["content"]).alias("_obs")))
    return (ents.select("name", F.col("entity_type").alias("entityType"))
            .join(nested, "name", "left")
            .select("name", "entityType",
                    F.coalesce("_obs", F.array().cast("array<string>"))
                    .alias("observations")))


def relation_items(relations: DataFrame) -> DataFrame:
    """Relations in the service's field names."""
    return relations.select(F.col("from_name").alias("from"),
                            F.col("to_name").alias("to"),
                            F.col("relation_type").alias("relationType"))


def read_graph(graph: Graph, ordered: bool = False) -> tuple[DataFrame, DataFrame]:
    """Every entity with its observations, and every relation.

    ``ordered`` sorts as the service replies (entities by name, relations by
    endpoints and type); leave it off for bulk consumers, as it adds a range shuffle.
    """
    ents = nest_observations(graph)
    rels = relation_items(graph.relations)
    return in_reply_order(ents, rels) if ordered else (ents, rels)


def lookup_entities(graph: Graph, names: Iterable[str] | DataFrame) -> DataFrame:
    """Exact, case-sensitive lookup: ``(name, entityType)`` of the names that exist."""
    ents = graph.entities.select("name", F.col("entity_type").alias("entityType"))
    if isinstance(names, DataFrame):
        return ents.join(_name_frame(graph, names), "name", "left_semi")
    return ents.where(F.col("name").isin(list(dict.fromkeys(names))))


def induced_relations(graph: Graph, names: Iterable[str] | DataFrame) -> DataFrame:
    """Relations whose both endpoints lie in ``names`` (name-keyed rows)."""
    rels = graph.relations
    if isinstance(names, DataFrame):
        nm = _name_frame(graph, names)
        return (rels.join(nm.select(F.col("name").alias("from_name")), "from_name", "left_semi")
                .join(nm.select(F.col("name").alias("to_name")), "to_name", "left_semi")
                .select(*graph.relations.columns))
    wanted = list(dict.fromkeys(names))
    return rels.where(F.col("from_name").isin(wanted) & F.col("to_name").isin(wanted))


def open_nodes(graph: Graph, names: Iterable[str] | DataFrame, ordered: bool = False
               ) -> tuple[DataFrame, DataFrame]:
    """The named entities that exist, with observations, and the relations among them.

    A list of names is also a filter on observations and relations, so a saved graph's
    files, which are sorted by name, are skipped where they hold none of them.
    """
    if isinstance(names, DataFrame):
        chosen = graph.entities.join(_name_frame(graph, names), "name", "left_semi")
    else:
        wanted = list(dict.fromkeys(names))
        chosen = graph.entities.where(F.col("name").isin(wanted))
        graph = Graph(graph.entities,
                      graph.observations.where(F.col("entity_name").isin(wanted)),
                      induced_relations(graph, wanted))
    ents = nest_observations(graph, chosen)
    rels = relation_items(induced_relations(graph, chosen.select("name")))
    return in_reply_order(ents, rels) if ordered else (ents, rels)


def entity_observations(graph: Graph, names: Iterable[str] | DataFrame,
                        partitions: int | None = None) -> DataFrame:
    """``(entityName, position, content)``: each named entity's observations, oldest first.

    Positions are numbered without gathering an entity in one task: rows are
    range-partitioned on (entity, order key), so a hot entity spans many
    partitions; each partition numbers its sorted rows, and a small table of
    per-(partition, entity) counts gives every partition its starting offset.
    """
    if isinstance(names, DataFrame):
        obs = graph.observations.join(
            _name_frame(graph, names).select(F.col("name").alias("entity_name")),
            "entity_name", "left_semi")
    else:
        obs = graph.observations.where(F.col("entity_name").isin(list(dict.fromkeys(names))))
    spark = graph.entities.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    late = F.col("created_at").isNull().alias("_late")
    keys = ["entity_name", "seq", "_late", "created_at", "pos", "idx"]
    ranged = (obs.select("entity_name", "content", "seq", late, "created_at", "pos", "idx")
              .repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part", "entity_name").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy("entity_name").orderBy("_part")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (ranged.join(offsets, ["_part", "entity_name"])
            .select(F.col("entity_name").alias("entityName"),
                    (F.col("_before") + F.col("_row") - F.col("_first") + 1)
                    .cast("bigint").alias("position"),
                    "content"))
