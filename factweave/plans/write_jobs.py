"""Bulk write jobs: entity and relation loads, observation appends and deletes.

Loads read their item files with a declared schema (``<name>.parquet``, or JSON Lines in
``<name>.jsonl`` where there is no such file), set invalid rows aside, apply the service's rules as one
call, and write the resulting graph to a new folder under the shared
checkpoint base, leaving the input graph untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.functions.calls import validated_log, with_validity
from factweave.model import Graph
from factweave.operators import writes
from factweave.operators.changes import graph_changes
from factweave.operators.reads import nest_observations, relation_items
from factweave.session import new_folder
from factweave.sources.graph_store import load_graph, save_graph
from factweave.sources.json_lines import in_file_order
from factweave.sources.migrate import migrate_items
from factweave.sources.store import load_store
from factweave.sources.tables import STORE_SCHEMAS, path_exists, read_table, table_path

DELETE_TYPE = "task"
DELETIONS = (
    ("default_user", ("the widget", "likes coffees", "prefers coffee over tea")),
    ("Home", ("the widget",)),
    ("Nobody Known", ("x",)),
)


def read_items(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read an item load, ``entity_import`` or ``relation_import``.

    Items of a JSON Lines load that state no ``pos`` get one by their place in the files.
    """
    if path_exists(spark, table_path(data_dir, kind)):
        return read_table(spark, data_dir, kind)
    lines = f"{data_dir.rstrip('/')}/{kind}.jsonl"
    return in_file_order(spark.read.schema(STORE_SCHEMAS[kind]).json(lines))


def _entity_items(spark, data_dir):
    return read_items(spark, data_dir, "entity_import")


def _relation_items(spark, data_dir):
    return read_items(spark, data_dir, "relation_import")


def load_time(graph: Graph):
    """The newest insert time of the store: loaded rows carry it, so a rerun writes the same."""
    return graph.entities.agg(F.max("created_at")).first()[0]


def import_entities(spark: SparkSession, data_dir: str, graph: Graph | None = None,
                    quarantine: bool = False, at=None):
    """Apply the entity load to the store graph; returns (graph, accepted, rejects)."""
    g = load_store(spark, data_dir) if graph is None else graph
    items = _entity_items(spark, data_dir)
    rejects = writes.entity_item_rejects(items)
    if quarantine:
        rejects.write.mode("errorifexists").parquet(new_folder(spark, "entity-import-rejects"))
    g2, accepted = writes.create_entities(g, items, at=at, seq=0)
    return g2, accepted, rejects


def create_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity load items a bulk create accepts, as given."""
    return import_entities(spark, data_dir)[1]


def bulk_import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity load rows that fail validation, with the first failing reason.

    The rejected rows are also written unchanged to a new quarantine folder.
    """
    items = _entity_items(spark, data_dir)
    rejects = writes.entity_item_rejects(items)
    folder = new_folder(spark, "entity-import-rejects")
    rejects.drop("reason").write.mode("errorifexists").parquet(folder)
    return rejects.select("pos", "reason")


def bulk_import_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph entities after the entity load, saved to and read back from a new folder."""
    g2, _, _ = import_entities(spark, data_dir, quarantine=True)
    saved = load_graph(spark, save_graph(g2, new_folder(spark, "graph-after-entity-load")))
    return nest_observations(saved)


def import_relations(spark: SparkSession, data_dir: str, graph: Graph | None = None,
                     quarantine: bool = False, at=None):
    """Entity load then relation load; returns (graph, inserted, skipped).

    ``quarantine`` writes the invalid items of both loads, and the valid relation items
    skipped for a missing endpoint, to new folders.
    """
    g2, _, _ = import_entities(spark, data_dir, graph, quarantine, at)
    items = _relation_items(spark, data_dir)
    valid = writes.valid_relation_items(items)
    skipped = (writes.resolve_relations(g2, valid)
               .where(~F.col("from_found") | ~F.col("to_found")))
    if quarantine:
        writes.relation_item_rejects(items).write.mode("errorifexists").parquet(
            new_folder(spark, "relation-import-rejects"))
        skipped.write.mode("errorifexists").parquet(new_folder(spark, "relation-import-skipped"))
    g3, inserted = writes.create_relations(g2, items, at=at)
    return g3, inserted, skipped


def create_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relation load items that insert a new triple."""
    return import_relations(spark, data_dir)[1]


def skipped_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid relation load items skipped for a missing endpoint."""
    return import_relations(spark, data_dir)[2].select(
        "pos", "from", "to", "relationType", "from_found", "to_found")


def bulk_import_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph relations after both loads, saved to and read back from a new folder.

    Invalid and skipped items are reported in folders of their own.
    """
    g3, _, _ = import_relations(spark, data_dir, quarantine=True)
    saved = load_graph(spark, save_graph(g3, new_folder(spark, "graph-after-relation-load")))
    return relation_items(saved.relations)


def resolve_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every relation load item with flags for whether each endpoint exists."""
    items = _relation_items(spark, data_dir).dropDuplicates(["pos"])
    return writes.resolve_relations(load_store(spark, data_dir), items).select(
        "pos", "from", "to", "relationType", "from_found", "to_found")


def add_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity load items naming existing entities, applied as appends in one call."""
    g = load_store(spark, data_dir)
    items = (writes.valid_append_items(_entity_items(spark, data_dir))
             .join(g.entities.select("name"), "name", "left_semi")
             .select("pos", F.col("name").alias("entityName"),
                     F.col("observations").alias("contents")))
    return writes.add_observations(g, items, seq=0)[1]


def missing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged observation add/delete items naming an entity absent from the graph.

    Items are taken from calls whose arguments are an object holding an array
    of objects; an item counts when its ``entityName`` is a string.
    """
    g = load_store(spark, data_dir)
    calls = with_validity(read_table(spark, data_dir, "calls").dropDuplicates(["seq"])
                          .withColumn("error", F.lit(None).cast("string")))
    rows = []
    for tool, field in (("add_observations", "observations"),
                        ("delete_observations", "deletions")):
        arr = F.try_variant_get("args", f"$['{field}']", "array<variant>")
        items = (calls.where((F.col("tool") == tool)
                             & F.coalesce(F.schema_of_variant("args").startswith("OBJECT"),
                                          F.lit(False))
                             & arr.isNotNull()
                             & F.forall(arr, lambda e: F.coalesce(
                                 F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))))
                 .select("seq", F.posexplode(arr).alias("item", "it")))
        name = F.try_variant_get("it", "$.entityName", "variant")
        rows.append(items.where(F.schema_of_variant(name) == "STRING")
                    .select("seq", F.col("item").cast("int").alias("item"),
                            F.variant_get(name, "$", "string").alias("entityName")))
    found = rows[0].unionByName(rows[1])
    return writes.missing_entities(g, found).select("seq", "item", "entityName")


def _task_names(g: Graph) -> DataFrame:
    return g.entities.where(F.col("entity_type") == DELETE_TYPE).select("name")


def delete_entities_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving entities, with observation counts, after deleting every 'task'."""
    g = load_store(spark, data_dir)
    after = writes.delete_entities(g, _task_names(g))
    counts = after.observations.groupBy(F.col("entity_name").alias("name")).agg(
        F.count(F.lit(1)).alias("n"))
    return (after.entities.join(counts, "name", "left")
            .select("name", "entity_type",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_observations")))


def delete_entities_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations surviving the cascade after deleting every 'task' entity."""
    g = load_store(spark, data_dir)
    return relation_items(writes.delete_entities(g, _task_names(g)).relations)


def delete_observations(spark: SparkSession, data_dir: str, deletions=DELETIONS) -> DataFrame:
    """Remaining observations of the listed entities after removing the listed texts."""
    g = load_store(spark, data_dir)
    dels = spark.createDataFrame([(n, list(t)) for n, t in deletions],
                                 "entityName string, observations array<string>")
    after = writes.delete_observations(g, dels)
    listed = after.entities.join(dels.select(F.col("entityName").alias("name")), "name",
                                 "left_semi")
    return nest_observations(after, listed).select("name", "observations")


def delete_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations remaining after deleting the exact triples of the relation load."""
    g = load_store(spark, data_dir)
    items = _relation_items(spark, data_dir).where(
        F.col("from").isNotNull() & F.col("to").isNotNull() & F.col("relationType").isNotNull())
    return relation_items(writes.delete_relations(g, items).relations)


def migrate_json_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of an empty store after the entity and relation loads, with their keys.

    The three store tables, the rejected items with their reason and the relations skipped for a
    missing entity are written to new folders.
    """
    done = migrate_items(_entity_items(spark, data_dir), _relation_items(spark, data_dir))
    folder = new_folder(spark, "migrated-store")
    done.rows.write.partitionBy("table_name").parquet(folder)
    done.rejected.write.parquet(new_folder(spark, "migration-rejects"))
    done.skipped.write.parquet(new_folder(spark, "migration-skipped"))
    return spark.read.schema(done.rows.schema).parquet(folder).select(done.rows.columns)


def refresh(spark: SparkSession, data_dir: str) -> Graph:
    """Store exports, then both loads, then the call log; audit and save.

    Writes the audit report of the inputs, their invalid and skipped items, and the final
    graph to new folders.
    Every intermediate result is a written table, so a rerun after a failure
    recomputes from the inputs and yields the same contents.
    """
    from factweave.operators.audit import audit_graph
    from factweave.operators.replay import replay

    store = load_store(spark, data_dir)
    audit_graph(read_table(spark, data_dir, "entities"),
                read_table(spark, data_dir, "observations"),
                read_table(spark, data_dir, "relations")).write.mode("errorifexists").parquet(
        new_folder(spark, "audit-graph"))
    g3, _, _ = import_relations(spark, data_dir, store, quarantine=True, at=load_time(store))
    loaded = load_graph(spark, save_graph(g3, new_folder(spark, "graph-after-loads"), in_order=False))
    log = validated_log(read_table(spark, data_dir, "calls"))
    log.where(F.col("error").isNotNull()).write.mode("errorifexists").parquet(
        new_folder(spark, "call-quarantine"))
    result = replay(loaded, log)
    return load_graph(spark, save_graph(result.graph, new_folder(spark, "refreshed-graph")))


def refresh_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the refreshed graph."""
    return table_counts(refresh(spark, data_dir))


def publish_graph_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to add to and remove from the store so that it equals the refreshed graph."""
    return graph_changes(load_store(spark, data_dir), refresh(spark, data_dir))


def table_counts(graph: Graph) -> DataFrame:
    """``(table_name, n_rows)`` for the three tables, 0 for an empty one."""
    counts = [graph.table(t).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(t).alias("table_name"), "n_rows")
              for t in ("entities", "observations", "relations")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])



# Reference SQL (DuckDB, tables registered as views under their names) for the
# jobs above whose result SQL states exactly; tests compare the jobs with them.
_G_REL = """
SELECT f.name AS from_name, t.name AS to_name, r.relation_type, f.entity_type AS ft,
  t.entity_type AS tt
FROM relations r JOIN entities f ON r.from_entity_id = f.id
JOIN entities t ON r.to_entity_id = t.id
"""

DELETE_ENTITIES_RELATIONS_SQL = f"""
SELECT from_name AS "from", to_name AS "to", relation_type AS "relationType"
FROM ({_G_REL}) WHERE ft <> 'task' AND tt <> 'task'
"""

DELETE_RELATIONS_SQL = f"""
SELECT from_name AS "from", to_name AS "to", relation_type AS "relationType"
FROM ({_G_REL}) g
WHERE NOT EXISTS (SELECT 1 FROM relation_import i
  WHERE i."from" = g.from_name AND i."to" = g.to_name AND i."relationType" = g.relation_type)
"""

RESOLVE_RELATIONS_SQL = """
SELECT DISTINCT pos, "from", "to", "relationType",
  coalesce("from" IN (SELECT name FROM entities), false) AS from_found,
  coalesce("to" IN (SELECT name FROM entities), false) AS to_found
FROM relation_import
"""

BULK_IMPORT_REJECTS_SQL = """
SELECT DISTINCT pos, CASE
  WHEN name IS NULL THEN 'null name'
  WHEN "entityType" IS NULL THEN 'null type'
  WHEN observations IS NULL THEN 'null observations'
  ELSE 'null observation' END AS reason
FROM entity_import
WHERE name IS NULL OR "entityType" IS NULL OR observations IS NULL
  OR list_count(observations) < len(observations)
"""

_VALID_ENTITY_ITEMS = """
SELECT DISTINCT pos, name, "entityType", observations FROM entity_import
WHERE name IS NOT NULL AND "entityType" IS NOT NULL AND observations IS NOT NULL
  AND list_count(observations) = len(observations)
"""

CREATE_ENTITIES_SQL = f"""
SELECT pos, name, "entityType", observations FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY pos) AS rn
  FROM ({_VALID_ENTITY_ITEMS}))
WHERE rn = 1 AND name NOT IN (SELECT name FROM entities)
"""

_G2_NAMES = f"SELECT name FROM entities UNION SELECT name FROM ({CREATE_ENTITIES_SQL})"

_VALID_RELATION_ITEMS = """
SELECT DISTINCT pos, "from", "to", "relationType" FROM relation_import
WHERE "from" IS NOT NULL AND "to" IS NOT NULL AND "relationType" IS NOT NULL
"""

CREATE_RELATIONS_SQL = f"""
SELECT min(pos) AS pos, "from", "to", "relationType" FROM ({_VALID_RELATION_ITEMS}) i
WHERE "from" IN ({_G2_NAMES}) AND "to" IN ({_G2_NAMES})
  AND NOT EXISTS (SELECT 1 FROM ({_G_REL}) g
    WHERE g.from_name = i."from" AND g.to_name = i."to" AND g.relation_type = i."relationType")
GROUP BY "from", "to", "relationType"
"""

SKIPPED_RELATIONS_SQL = f"""
SELECT * FROM (
  SELECT pos, "from", "to", "relationType",
    "from" IN ({_G2_NAMES}) AS from_found, "to" IN ({_G2_NAMES}) AS to_found
  FROM ({_VALID_RELATION_ITEMS}))
WHERE NOT (from_found AND to_found)
"""

DELETE_ENTITIES_ENTITIES_SQL = """
SELECT e.name, e.entity_type,
  (SELECT count(*) FROM observations o WHERE o.entity_id = e.id) AS n_observations
FROM entities e WHERE e.entity_type <> 'task'
"""
