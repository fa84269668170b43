"""Import, persistence and exchange jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.model import TABLES, Graph
from factweave.operators.ordering import numbered, write_lines
from factweave.operators.reads import open_nodes
from factweave.operators.search import search_nodes
from factweave.session import new_folder, write_through
from factweave.sources.graph_store import load_graph, save_graph
from factweave.sources.json_lines import answer_lines, export_json
from factweave.sources.store import dropped_rows, load_store
from factweave.sources.tables import read_table


def import_store(spark: SparkSession, data_dir: str) -> tuple[Graph, DataFrame]:
    """Import the store exports, save the name-keyed graph to a new folder, reload it.

    Returns the saved graph and the rows dropped per table for a null or
    unknown id.
    """
    g = load_store(spark, data_dir)
    folder = save_graph(g, new_folder(spark, "imported-graph"))
    return load_graph(spark, folder), write_through(dropped_rows(spark, data_dir), "dropped-rows")[0]


def import_graph_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name-keyed entity table of the imported graph."""
    return import_store(spark, data_dir)[0].entities


def import_graph_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations attached to their owner's name; orphans dropped."""
    return import_store(spark, data_dir)[0].observations.select(
        "pos", "entity_name", "content", "created_at")


def import_graph_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations by endpoint names; dangling edges dropped."""
    return import_store(spark, data_dir)[0].relations


def _compare(table: str, saved: DataFrame, reloaded: DataFrame, same_types: bool) -> DataFrame:
    """``(table_name, n_rows, same)``: reloaded row count and multiset equality."""
    diff = saved.exceptAll(reloaded).unionByName(reloaded.exceptAll(saved))
    tagged = (reloaded.select(F.lit(1).alias("_k"))
              .unionByName(diff.select(F.lit(2).alias("_k"))))
    return tagged.agg(
        F.count(F.when(F.col("_k") == 1, 1)).alias("n_rows"),
        F.count(F.when(F.col("_k") == 2, 1)).alias("_diff")).select(
        F.lit(table).alias("table_name"), "n_rows",
        ((F.col("_diff") == 0) & F.lit(same_types)).alias("same"))


def save_and_reload_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the graph to a new folder, load it back, and compare table by table.

    A folder that holds no graph loads as three empty tables.
    """
    g = load_store(spark, data_dir)
    folder = save_graph(g, new_folder(spark, "saved-graph"))
    back = load_graph(spark, folder)
    conformed = g.conform()
    def types(df):
        return [(f.name, f.dataType) for f in df.schema]
    rows = [_compare(t, conformed.table(t), back.table(t),
                     types(back.table(t)) == types(conformed.table(t))) for t in TABLES]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def export_graph_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph as JSON Lines to a new folder and return the written lines."""
    g = load_store(spark, data_dir)
    folder = export_json(g, new_folder(spark, "graph-json"))
    ent = spark.read.text(f"{folder}/entity").select(F.lit("entity").alias("kind"),
                                                     F.col("value").alias("json"))
    rel = spark.read.text(f"{folder}/relation").select(F.lit("relation").alias("kind"),
                                                       F.col("value").alias("json"))
    return ent.unionByName(rel)



def export_read_answers(spark: SparkSession, data_dir: str, query: str = "Summit 2025") -> DataFrame:
    """The answers to a search for ``query`` and to opening all names of the entity load.

    Each answer is written as JSON Lines to a new folder, in the order of ``position``.
    """
    g = load_store(spark, data_dir)
    answers = {"search_nodes": search_nodes(g, query),
               "open_nodes": open_nodes(g, read_table(spark, data_dir, "entity_import").select("name")
                                        .distinct())}
    lines = None
    for request, answer in answers.items():
        own = answer_lines(*answer).withColumn("request", F.lit(request))
        lines = own if lines is None else lines.unionByName(own)
    placed, _ = write_through(
        numbered(lines, "request", ["part", "first", "second", "third"]).select(
            "request", "position", "json"), "read-answers")
    folder = new_folder(spark, "read-answer-lines")
    for request in answers:
        write_lines(placed.where(F.col("request") == request), "json", f"{folder}/{request}")
    return placed


# Reference SQL (DuckDB, tables registered as views under their names) for the
# jobs above whose result SQL states exactly; tests compare the jobs with them.
IMPORT_GRAPH_ENTITIES_SQL = """
SELECT name, entity_type, created_at, updated_at FROM entities
"""

IMPORT_GRAPH_OBSERVATIONS_SQL = """
SELECT o.id AS pos, e.name AS entity_name, o.content, o.created_at
FROM observations o JOIN entities e ON o.entity_id = e.id
"""

IMPORT_GRAPH_RELATIONS_SQL = """
SELECT f.name AS from_name, t.name AS to_name, r.relation_type, r.created_at
FROM relations r JOIN entities f ON r.from_entity_id = f.id
JOIN entities t ON r.to_entity_id = t.id
"""
