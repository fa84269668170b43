"""Turn the id-keyed store exports into the name-keyed graph.

The store keeps serial ids; callers only ever see names. Import resolves every
id to its entity's name with equi-joins and drops rows whose id is null or names
no exported entity (orphan observations, dangling relations), as an inner join
does. The joins are on ``id``: the observation side is large and skewed (a few
well-known entities own much of it), which adaptive execution handles by
splitting the hot partitions; the entity side is broadcast only when its
measured size allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.model import Graph
from factweave.sources.tables import path_exists, read_table, table_path


def from_normalized(entities: DataFrame, observations: DataFrame,
                    relations: DataFrame) -> Graph:
    """Name-keyed graph from id-keyed store tables (orphans and dangling rows dropped)."""
    ids = entities.select(F.col("id").alias("_eid"), F.col("name").alias("_ename"))
    ents = entities.select("name", "entity_type", "created_at", "updated_at")
    obs = (observations
           .join(ids, observations["entity_id"] == ids["_eid"], "inner")
           .select(F.col("_ename").alias("entity_name"), "content", "created_at",
                   F.lit(0).cast("bigint").alias("seq"), F.col("id").alias("pos"),
                   F.lit(0).alias("idx")))
    src = ids.select(F.col("_eid").alias("_fid"), F.col("_ename").alias("from_name"))
    dst = ids.select(F.col("_eid").alias("_tid"), F.col("_ename").alias("to_name"))
    rels = (relations
            .join(src, relations["from_entity_id"] == src["_fid"], "inner")
            .join(dst, relations["to_entity_id"] == dst["_tid"], "inner")
            .select("from_name", "to_name", "relation_type", "created_at"))
    return Graph(ents, obs, rels)


def load_store(spark: SparkSession, store_dir: str) -> Graph:
    """Read the three store exports of ``store_dir`` and build the graph ``G``.

    Missing exports give the empty graph, as a first start would.
    """
    if not path_exists(spark, table_path(store_dir, "entities")):
        return Graph.empty(spark)
    return from_normalized(read_table(spark, store_dir, "entities"),
                           read_table(spark, store_dir, "observations"),
                           read_table(spark, store_dir, "relations"))


@dataclass(frozen=True)
class ImportReport:
    graph: Graph
    dropped: DataFrame  # table_name, n_dropped


def dropped_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows per export that import drops for a null or unknown id; none without exports."""
    if not path_exists(spark, table_path(store_dir, "entities")):
        return spark.createDataFrame([], "table_name string, n_dropped bigint")
    ents = read_table(spark, store_dir, "entities").select("id")
    obs = read_table(spark, store_dir, "observations")
    rels = read_table(spark, store_dir, "relations")
    orphan = obs.join(ents, obs["entity_id"] == ents["id"], "left_anti")
    src = ents.select(F.col("id").alias("_fid"))
    dst = ents.select(F.col("id").alias("_tid"))
    tagged = (rels.join(src, rels["from_entity_id"] == src["_fid"], "left")
              .join(dst, rels["to_entity_id"] == dst["_tid"], "left"))
    dangling = tagged.where(F.col("_fid").isNull() | F.col("_tid").isNull())
    return (orphan.select(F.lit("observations").alias("table_name"))
            .unionByName(dangling.select(F.lit("relations").alias("table_name")))
            .groupBy("table_name").agg(F.count(F.lit(1)).alias("n_dropped")))
