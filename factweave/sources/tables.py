"""Declared schemas and readers for the service's stored and logged tables.

Every input is read with a declared schema, so a file with a drifted or widened
type fails at the scan instead of silently changing results, and no schema
inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()

STORE_SCHEMAS = {
    # Id-keyed exports of the service's store.
    "entities": T.StructType([
        T.StructField("id", _L), T.StructField("name", _S),
        T.StructField("entity_type", _S), T.StructField("created_at", _TS),
        T.StructField("updated_at", _TS)]),
    "observations": T.StructType([
        T.StructField("id", _L), T.StructField("entity_id", _L),
        T.StructField("content", _S), T.StructField("created_at", _TS)]),
    "relations": T.StructType([
        T.StructField("id", _L), T.StructField("from_entity_id", _L),
        T.StructField("to_entity_id", _L), T.StructField("relation_type", _S),
        T.StructField("created_at", _TS)]),
    # The service's log of tool calls.
    "calls": T.StructType([
        T.StructField("seq", _L), T.StructField("ts", _TS),
        T.StructField("session_id", _S), T.StructField("tool", _S),
        T.StructField("arguments", _S)]),
    # Bulk-load files in the service's item shapes.
    "entity_import": T.StructType([
        T.StructField("pos", _L), T.StructField("name", _S),
        T.StructField("entityType", _S),
        T.StructField("observations", T.ArrayType(_S))]),
    "relation_import": T.StructType([
        T.StructField("pos", _L), T.StructField("from", _S),
        T.StructField("to", _S), T.StructField("relationType", _S)]),
    "search_terms": T.StructType([
        T.StructField("query_id", _L), T.StructField("query", _S)]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(STORE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (possibly remote) file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
