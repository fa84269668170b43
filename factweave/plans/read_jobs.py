"""Read and search jobs over a folder of store exports.

Each job takes ``(spark, data_dir)`` plus keyword parameters, builds the
name-keyed graph from the exports in ``data_dir`` and returns a lazily planned
DataFrame in the service's field names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.operators import ranking, reads, search
from factweave.session import new_folder, write_through
from factweave.sources.graph_store import save_graph
from factweave.sources.store import load_store
from factweave.sources.tables import read_table

DEFAULT_SEARCH = "hiking"
DEFAULT_OPEN = ("default_user", "Quillon Labs", "Home", "home", "Nobody Known", "default_user")
DEFAULT_LISTED = ("default_user", "Home", "reading list", "Nobody Known")
DEFAULT_PATTERN = "0\\% off"
DEFAULT_FULLTEXT = "hiked the mountains"


def read_graph_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity with its ordered observations."""
    return reads.read_graph(load_store(spark, data_dir))[0]


def read_graph_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every relation by endpoint names."""
    return reads.read_graph(load_store(spark, data_dir))[1]


def search_nodes_entities(spark: SparkSession, data_dir: str,
                          query: str = DEFAULT_SEARCH) -> DataFrame:
    """Entities matching ``query`` by pattern or full text, with all observations."""
    return search.search_nodes(load_store(spark, data_dir), query)[0]


def search_nodes_relations(spark: SparkSession, data_dir: str,
                           query: str = DEFAULT_SEARCH) -> DataFrame:
    """Relations among the entities ``query`` matches."""
    return search.search_nodes(load_store(spark, data_dir), query)[1]


def open_nodes_entities(spark: SparkSession, data_dir: str,
                        names=DEFAULT_OPEN) -> DataFrame:
    """The listed entities that exist, with their observations."""
    return reads.open_nodes(load_store(spark, data_dir), list(names))[0]


def open_nodes_relations(spark: SparkSession, data_dir: str,
                         names=DEFAULT_OPEN) -> DataFrame:
    """Relations among the listed entities."""
    return reads.open_nodes(load_store(spark, data_dir), list(names))[1]


def lookup_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored search text looked up as an exact entity name."""
    ents = read_table(spark, data_dir, "entities")
    terms = read_table(spark, data_dir, "search_terms")
    return (terms.where(F.col("query").isNotNull())
            .join(ents, terms["query"] == ents["name"], "inner")
            .select("query_id", "name", F.col("entity_type").alias("entityType")))


def entity_observations(spark: SparkSession, data_dir: str,
                        names=DEFAULT_LISTED) -> DataFrame:
    """Each listed entity's observations, oldest first, with 1-based positions."""
    return reads.entity_observations(load_store(spark, data_dir), list(names))


def induced_relations(spark: SparkSession, data_dir: str,
                      entity_type: str = "person") -> DataFrame:
    """Relations with both endpoints among the entities of one exact type."""
    g = load_store(spark, data_dir)
    chosen = g.entities.where(F.col("entity_type") == entity_type).select("name")
    return reads.relation_items(reads.induced_relations(g, chosen))


def match_pattern(spark: SparkSession, data_dir: str,
                  query: str = DEFAULT_PATTERN) -> DataFrame:
    """Observation rows whose text matches the LIKE-style search text."""
    obs = read_table(spark, data_dir, "observations")
    return search.match_pattern(obs, "content", query).select("id", "content")


def match_fulltext(spark: SparkSession, data_dir: str,
                   query: str = DEFAULT_FULLTEXT) -> DataFrame:
    """Observation rows whose text holds every stemmed word of ``query``."""
    obs = read_table(spark, data_dir, "observations")
    return search.match_fulltext(obs.select("id", "content"), "content", query)


def build_text_index_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, lexeme)`` for every observation row, saved beside the graph built from them."""
    folder = save_graph(load_store(spark, data_dir), new_folder(spark, "indexed-graph"))
    obs = read_table(spark, data_dir, "observations")
    return search.save_text_index(search.build_text_index(obs, ["id"], "content"),
                                  f"{folder}/observation_lexemes")


def build_text_index_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(name, lexeme)`` for every entity name."""
    ents = read_table(spark, data_dir, "entities")
    return search.build_text_index(ents, ["name"], "name")


def search_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(query_id, name)`` for every stored search text and entity it matches."""
    g = load_store(spark, data_dir)
    return search.search_many(g, read_table(spark, data_dir, "search_terms"))


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities and relations the graph search returns, per stored search text."""
    g = load_store(spark, data_dir)
    return search.search_hit_counts(g, read_table(spark, data_dir, "search_terms"))


def rank_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most relevant observations for every stored search text, best first."""
    texts = load_store(spark, data_dir).observations.select(
        F.col("pos").alias("id"), F.col("entity_name").alias("name"), "content")
    index, _ = write_through(ranking.build_ranked_index(texts, "content"), "ranked-index")
    return ranking.rank_texts(index, read_table(spark, data_dir, "search_terms"))


# Reference SQL (DuckDB, tables registered as views under their names) for the
# jobs above whose result SQL states exactly; tests compare the jobs with them.
READ_GRAPH_RELATIONS_SQL = """
SELECT f.name AS "from", t.name AS "to", r.relation_type AS "relationType"
FROM relations r JOIN entities f ON r.from_entity_id = f.id
JOIN entities t ON r.to_entity_id = t.id
"""

LOOKUP_ENTITIES_SQL = """
SELECT s.query_id, e.name, e.entity_type AS "entityType"
FROM search_terms s JOIN entities e ON s.query = e.name
"""

INDUCED_RELATIONS_SQL = """
SELECT f.name AS "from", t.name AS "to", r.relation_type AS "relationType"
FROM relations r JOIN entities f ON r.from_entity_id = f.id
JOIN entities t ON r.to_entity_id = t.id
WHERE f.entity_type = 'person' AND t.entity_type = 'person'
"""

MATCH_PATTERN_SQL = r"""
SELECT id, content FROM observations WHERE content ILIKE '%0\% off%' ESCAPE '\'
"""

ENTITY_OBSERVATIONS_SQL = """
SELECT e.name AS "entityName",
  row_number() OVER (PARTITION BY e.name ORDER BY o.created_at ASC NULLS LAST, o.id) AS position,
  o.content
FROM observations o JOIN entities e ON o.entity_id = e.id
WHERE e.name IN ('default_user', 'Home', 'reading list', 'Nobody Known')
"""

READ_GRAPH_ENTITIES_SQL = """
SELECT e.name, e.entity_type AS "entityType",
  coalesce(list(o.content ORDER BY o.created_at ASC NULLS LAST, o.id)
           FILTER (WHERE o.id IS NOT NULL), []) AS observations
FROM entities e LEFT JOIN observations o ON o.entity_id = e.id
GROUP BY e.name, e.entity_type
"""

OPEN_NODES_RELATIONS_SQL = """
SELECT f.name AS "from", t.name AS "to", r.relation_type AS "relationType"
FROM relations r JOIN entities f ON r.from_entity_id = f.id
JOIN entities t ON r.to_entity_id = t.id
WHERE f.name IN ('default_user', 'Quillon Labs', 'Home', 'home', 'Nobody Known')
  AND t.name IN ('default_user', 'Quillon Labs', 'Home', 'home', 'Nobody Known')
"""
