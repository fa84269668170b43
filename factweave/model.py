"""The name-keyed knowledge graph.

A graph is three DataFrames. Entity names are unique, immutable and the only
identity a caller sees, so every table is keyed by names rather than store ids:

``entities``      name, entity_type, created_at, updated_at
``observations``  entity_name, content, created_at, seq, pos, idx
``relations``     from_name, to_name, relation_type, created_at

An entity's observations are ordered by ``(seq, created_at nulls last, pos, idx)``:
``seq`` numbers the write call that stored the text (0 for loaded data), ``pos``
the item within the call (the store id for loaded data) and ``idx`` the text
within the item. A ``Graph`` is immutable: every write returns a new one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTITY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("entity_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("idx", T.IntegerType()),
])
RELATION_SCHEMA = T.StructType([
    T.StructField("from_name", T.StringType()),
    T.StructField("to_name", T.StringType()),
    T.StructField("relation_type", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Result shapes in the service's field names.
ENTITY_ITEM_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("entityType", T.StringType()),
    T.StructField("observations", T.ArrayType(T.StringType())),
])
RELATION_ITEM_SCHEMA = T.StructType([
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("relationType", T.StringType()),
])

TABLES = ("entities", "observations", "relations")
TABLE_SCHEMAS = {
    "entities": ENTITY_SCHEMA,
    "observations": OBSERVATION_SCHEMA,
    "relations": RELATION_SCHEMA,
}
# The key each table is sorted by when saved, so Parquet statistics can skip row groups.
TABLE_KEYS = {
    "entities": ["name"],
    "observations": ["entity_name", "content", "seq", "pos", "idx"],
    "relations": ["from_name", "to_name", "relation_type"],
}


def observation_order_key() -> Column:
    """Struct whose ascending order is the observations' stored order."""
    return F.struct(
        F.col("seq"),
        F.col("created_at").isNull().alias("late"),
        F.col("created_at"),
        F.col("pos"),
        F.col("idx"),
    )


@dataclass(frozen=True)
class Graph:
    """Immutable holder of the three graph tables."""

    entities: DataFrame
    observations: DataFrame
    relations: DataFrame

    @staticmethod
    def empty(spark: SparkSession) -> "Graph":
        """The graph a first start has: three empty tables."""
        return Graph(
            spark.createDataFrame([], ENTITY_SCHEMA),
            spark.createDataFrame([], OBSERVATION_SCHEMA),
            spark.createDataFrame([], RELATION_SCHEMA),
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def conform(self) -> "Graph":
        """Project each table to exactly its declared columns and types."""
        def fix(df: DataFrame, schema: T.StructType) -> DataFrame:
            return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
        return Graph(fix(self.entities, ENTITY_SCHEMA),
                     fix(self.observations, OBSERVATION_SCHEMA),
                     fix(self.relations, RELATION_SCHEMA))

    def names(self) -> DataFrame:
        """One-column DataFrame of entity names."""
        return self.entities.select("name")
