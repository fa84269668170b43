"""Profiling, log analytics, approximate statistics and audit jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.functions.calls import audit_calls as _audit_calls
from factweave.operators import audit, calllog, profile
from factweave.sources.store import load_store
from factweave.sources.tables import read_table

STALE_CUTOFF = _dt.datetime(2026, 1, 1)
DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def graph_profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities, observations and relation ends per exact entity type."""
    return profile.profile_by_type(load_store(spark, data_dir))


def relation_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges and distinct sources and targets per exact relation type."""
    return profile.relation_type_counts(load_store(spark, data_dir))


def entity_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree, in-degree and observation count of every entity."""
    return profile.entity_degree(load_store(spark, data_dir))


def top_connected_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 entities with the most relations."""
    return profile.top_connected(load_store(spark, data_dir), 50)


def isolated_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities with no observations and no relations."""
    return profile.isolated_entities(load_store(spark, data_dir))


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts stored more than once for the same entity."""
    return profile.repeated_observations(load_store(spark, data_dir))


def self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations from an entity to itself."""
    return profile.self_loops(load_store(spark, data_dir))


def reciprocal_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs related in both directions by the same type."""
    return profile.reciprocal_relations(load_store(spark, data_dir))


def parallel_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs joined by more than one relation type."""
    return profile.parallel_relations(load_store(spark, data_dir))


def monthly_observation_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per calendar month and owner type."""
    return profile.monthly_observation_activity(load_store(spark, data_dir))


def latest_observation_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's most recent observation."""
    return profile.latest_observation(read_table(spark, data_dir, "observations"),
                                      read_table(spark, data_dir, "entities"))


def stale_entities(spark: SparkSession, data_dir: str,
                   cutoff: _dt.datetime = STALE_CUTOFF) -> DataFrame:
    """Entities with no observation since ``cutoff``."""
    return profile.stale_entities(load_store(spark, data_dir), cutoff)


def call_volume_by_tool_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and sessions per day and tool."""
    return calllog.call_volume_by_tool_day(read_table(spark, data_dir, "calls"))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, writes and active span per client session."""
    return calllog.session_activity(read_table(spark, data_dir, "calls"))


def redelivered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that arrived more than once."""
    return calllog.redelivered_calls(read_table(spark, data_dir, "calls"))


def late_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls timed earlier than some call applied before them."""
    return calllog.late_calls(read_table(spark, data_dir, "calls"))


def approx_active_sessions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active sessions per day."""
    return calllog.approx_active_sessions_daily(read_table(spark, data_dir, "calls"))


def top_logged_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent logged search texts."""
    return calllog.top_logged_searches(read_table(spark, data_dir, "calls"))


def approx_distinct_texts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct observation texts per entity type."""
    g = load_store(spark, data_dir)
    return (g.observations.join(
        g.entities.select(F.col("name").alias("entity_name"), "entity_type"), "entity_name")
        .groupBy("entity_type")
        .agg(F.approx_count_distinct("content", 0.01).alias("distinct_texts")))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate degree quantiles (rank error at most 1e-4 of the entity count)."""
    deg = profile.total_degree(load_store(spark, data_dir))
    qs = list(DEGREE_QUANTILES)
    return (deg.agg(F.percentile_approx("degree", qs, 10000).alias("v"))
            .select(F.posexplode("v").alias("i", "degree"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1)
                    .alias("q"), F.col("degree").cast("bigint")))


def heavy_hitter_entities(spark: SparkSession, data_dir: str,
                          share: float = 0.01) -> DataFrame:
    """Owners of at least ``share`` of all observation rows with an owner id.

    Per-owner counts use map-side partial aggregation, so a hot owner never
    lands in one task unreduced; the counts are exact, well inside the allowed
    error, and only owners at or above the share are kept.
    """
    obs = read_table(spark, data_dir, "observations").where(F.col("entity_id").isNotNull())
    total = obs.agg(F.count(F.lit(1))).first()[0]
    return (obs.groupBy("entity_id").agg(F.count(F.lit(1)).alias("est_rows"))
            .where(F.col("est_rows") >= F.lit(share * total)))


def audit_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the store exports that break the store's rules."""
    return audit.audit_graph(read_table(spark, data_dir, "entities"),
                             read_table(spark, data_dir, "observations"),
                             read_table(spark, data_dir, "relations"))


def audit_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged calls whose tool or arguments break the declared shapes."""
    return _audit_calls(read_table(spark, data_dir, "calls"))


# Reference SQL (DuckDB, tables registered as views under their names) for the
# jobs above whose result SQL states exactly; tests compare the jobs with them.
GRAPH_CTE = """
WITH g_obs AS (
  SELECT o.id, e.name AS entity_name, o.content, o.created_at
  FROM observations o JOIN entities e ON o.entity_id = e.id),
g_rel AS (
  SELECT f.name AS from_name, t.name AS to_name, r.relation_type, r.created_at
  FROM relations r JOIN entities f ON r.from_entity_id = f.id
  JOIN entities t ON r.to_entity_id = t.id)
"""

ENTITY_DEGREE_SQL = GRAPH_CTE + """
SELECT e.name,
  (SELECT count(*) FROM g_rel WHERE from_name = e.name) AS out_degree,
  (SELECT count(*) FROM g_rel WHERE to_name = e.name) AS in_degree,
  (SELECT count(*) FROM g_obs WHERE entity_name = e.name) AS n_observations
FROM entities e
"""

GRAPH_PROFILE_BY_TYPE_SQL = GRAPH_CTE + """
SELECT e.entity_type, count(*) AS n_entities,
  sum((SELECT count(*) FROM g_obs WHERE entity_name = e.name))::BIGINT AS n_observations,
  sum((SELECT count(*) FROM g_rel WHERE from_name = e.name))::BIGINT AS n_out_relations,
  sum((SELECT count(*) FROM g_rel WHERE to_name = e.name))::BIGINT AS n_in_relations
FROM entities e GROUP BY e.entity_type
"""

RELATION_TYPE_COUNTS_SQL = GRAPH_CTE + """
SELECT relation_type, count(*) AS n_relations, count(DISTINCT from_name) AS n_sources,
  count(DISTINCT to_name) AS n_targets
FROM g_rel GROUP BY relation_type
"""

ISOLATED_ENTITIES_SQL = GRAPH_CTE + """
SELECT name, entity_type, created_at FROM entities e
WHERE NOT EXISTS (SELECT 1 FROM g_obs WHERE entity_name = e.name)
  AND NOT EXISTS (SELECT 1 FROM g_rel WHERE from_name = e.name OR to_name = e.name)
"""

REPEATED_OBSERVATIONS_SQL = GRAPH_CTE + """
SELECT entity_name AS name, content, count(*) AS copies
FROM g_obs GROUP BY entity_name, content HAVING count(*) >= 2
"""

SELF_LOOPS_SQL = GRAPH_CTE + """
SELECT from_name AS name, relation_type AS "relationType" FROM g_rel WHERE from_name = to_name
"""

RECIPROCAL_RELATIONS_SQL = GRAPH_CTE + """
SELECT a.from_name AS name_a, a.to_name AS name_b, a.relation_type AS "relationType"
FROM g_rel a JOIN g_rel b
  ON a.from_name = b.to_name AND a.to_name = b.from_name AND a.relation_type = b.relation_type
WHERE a.from_name < a.to_name
"""

MONTHLY_OBSERVATION_ACTIVITY_SQL = GRAPH_CTE + """
SELECT date_trunc('month', o.created_at)::DATE AS month, e.entity_type,
  count(*) AS n_observations, count(DISTINCT o.entity_name) AS n_entities
FROM g_obs o JOIN entities e ON e.name = o.entity_name
WHERE o.created_at IS NOT NULL GROUP BY 1, 2
"""

STALE_ENTITIES_SQL = GRAPH_CTE + """
SELECT e.name, e.entity_type, max(o.created_at) AS last_observed_at
FROM entities e LEFT JOIN g_obs o ON o.entity_name = e.name
GROUP BY e.name, e.entity_type
HAVING max(o.created_at) IS NULL OR max(o.created_at) < TIMESTAMP '2026-01-01 00:00:00'
"""

TOP_CONNECTED_ENTITIES_SQL = GRAPH_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY degree DESC, name ASC)::INT AS rank, name, degree FROM (
    SELECT e.name, (SELECT count(*) FROM g_rel WHERE from_name = e.name)
                 + (SELECT count(*) FROM g_rel WHERE to_name = e.name) AS degree
    FROM entities e)) WHERE rank <= 50
"""

CALL_VOLUME_BY_TOOL_DAY_SQL = """
SELECT ts::DATE AS day, tool, count(*) AS n_calls, count(DISTINCT session_id) AS n_sessions
FROM (SELECT DISTINCT * FROM calls) GROUP BY 1, 2
"""

SESSION_ACTIVITY_SQL = """
SELECT session_id, count(*) AS n_calls,
  count(*) FILTER (WHERE tool IN ('create_entities', 'create_relations', 'add_observations',
    'delete_entities', 'delete_observations', 'delete_relations')) AS n_writes,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM calls) GROUP BY session_id
"""

REDELIVERED_CALLS_SQL = """
SELECT seq, count(*) AS copies, any_value(tool) AS tool FROM calls GROUP BY seq
HAVING count(*) > 1
"""

LATE_CALLS_SQL = """
SELECT seq, ts, (epoch_us(prior) - epoch_us(ts)) / 1e6 AS lag_seconds FROM (
  SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    AS prior FROM (SELECT DISTINCT * FROM calls))
WHERE ts < prior
"""

AUDIT_GRAPH_SQL = """
SELECT 'null_name' AS rule, 'entities' AS table_name, id AS row_id FROM entities WHERE name IS NULL
UNION ALL SELECT 'null_type', 'entities', id FROM entities WHERE entity_type IS NULL
UNION ALL SELECT 'duplicate_name', 'entities', id FROM entities
  WHERE name IN (SELECT name FROM entities GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'null_content', 'observations', id FROM observations WHERE content IS NULL
UNION ALL SELECT 'orphan_observation', 'observations', id FROM observations o
  WHERE entity_id IS NULL OR NOT EXISTS (SELECT 1 FROM entities e WHERE e.id = o.entity_id)
UNION ALL SELECT 'null_type', 'relations', id FROM relations WHERE relation_type IS NULL
UNION ALL SELECT 'dangling_from', 'relations', id FROM relations r
  WHERE from_entity_id IS NULL OR NOT EXISTS (SELECT 1 FROM entities e WHERE e.id = r.from_entity_id)
UNION ALL SELECT 'dangling_to', 'relations', id FROM relations r
  WHERE to_entity_id IS NULL OR NOT EXISTS (SELECT 1 FROM entities e WHERE e.id = r.to_entity_id)
UNION ALL SELECT 'duplicate_relation', 'relations', id FROM relations
  WHERE (from_entity_id, to_entity_id, relation_type) IN (
    SELECT (from_entity_id, to_entity_id, relation_type) FROM relations
    WHERE from_entity_id IS NOT NULL AND to_entity_id IS NOT NULL AND relation_type IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1)
"""

PARALLEL_RELATIONS_SQL = GRAPH_CTE + """
SELECT from_name AS "from", to_name AS "to", count(*) AS n_types,
  list(relation_type ORDER BY relation_type) AS types
FROM g_rel GROUP BY from_name, to_name HAVING count(*) >= 2
"""

LATEST_OBSERVATION_PER_ENTITY_SQL = GRAPH_CTE + """
SELECT name, content, created_at, n_observations FROM (
  SELECT entity_name AS name, content, created_at,
    count(*) OVER (PARTITION BY entity_name) AS n_observations,
    row_number() OVER (PARTITION BY entity_name ORDER BY created_at DESC NULLS FIRST, id DESC)
      AS rn
  FROM g_obs) WHERE rn = 1
"""

TOP_LOGGED_SEARCHES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_calls DESC, query ASC)::INT AS rank, query, n_calls
  FROM (
    SELECT json_extract_string(arguments, '$.query') AS query, count(*) AS n_calls
    FROM (SELECT DISTINCT * FROM calls)
    WHERE tool = 'search_nodes' AND arguments IS NOT NULL AND json_valid(arguments)
      AND json_type(arguments) = 'OBJECT' AND json_type(arguments, '$.query') = 'VARCHAR'
    GROUP BY 1))
WHERE rank <= 20
"""
