"""Save and load the name-keyed graph as three Parquet tables in one folder.

Parquet tables cannot be updated in place, and overwriting a folder that the
current plan still reads would delete its input, so every save goes to a new
folder and refuses to touch an existing one. Unless asked
otherwise, each table is written sorted by its key, so its files cover disjoint key
ranges and later name lookups can skip row groups by their min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from factweave.model import TABLE_KEYS, TABLE_SCHEMAS, TABLES, Graph
from factweave.sources.tables import path_exists


def save_graph(graph: Graph, path: str, in_order: bool = True) -> str:
    """Write ``graph`` under ``path``; fail if ``path`` already exists.

    A graph that is only read whole, before a newer one replaces it, need not be ``in_order``.
    """
    spark = graph.entities.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"refusing to overwrite existing graph folder {path}")
    conformed = graph.conform()
    for name in TABLES:
        table = conformed.table(name)
        if in_order:
            table = table.orderBy(*TABLE_KEYS[name])
        table.write.mode("errorifexists").parquet(f"{path}/{name}")
    return path


def load_graph(spark: SparkSession, path: str) -> Graph:
    """Read a saved graph; a folder holding no graph gives the empty graph."""
    if not path_exists(spark, f"{path}/entities"):
        return Graph.empty(spark)
    return Graph(*[spark.read.schema(TABLE_SCHEMAS[n]).parquet(f"{path}/{n}")
                   for n in TABLES])
