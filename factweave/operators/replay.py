"""Apply a whole log of write calls to a graph, with a fixed number of joins.

Running the calls one at a time would need one job per call. Instead the log is
exploded into item events and five set-based steps give the state the service
would reach applying the calls in ``seq`` order:

1. **Lifetimes.** Per name, creates and deletes ordered by ``(seq, item)``. A
   create is effective when the event before it is a delete or there is none (the
   name did not exist); a delete is effective when the event before it is a create.
   Effective events alternate, so each effective create's lifetime ends at the
   next effective event.
2. **Failed calls.** An add_observations call fails whole when one of its items
   names an entity with no lifetime covering that ``seq``.
3. **Entities** are the lifetimes still open at the end.
4. **Observations.** Per final entity, candidate texts are those of its final
   create and of later successful adds. Per ``(entity, content)`` those at or
   before its last delete are dropped, then every copy of the earliest remaining
   event is kept: a later add of a text already present adds nothing.
5. **Relations.** Per triple, the first create at or after both endpoints' final
   creates and after the triple's last delete.

The starting graph acts as one group of events at ``seq`` 0, before the log.
Calls that fail validation and read calls are skipped; a redelivered ``seq``
counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factweave.functions.calls import items_of, validated_log, with_validity
from factweave.model import Graph
from factweave.session import ensure_checkpoint_dir, write_through


@dataclass(frozen=True)
class ReplayResult:
    graph: Graph
    failed: DataFrame      # seq, reason
    lifetimes: DataFrame   # name, entity_type, created_seq, created_item, deleted_seq, created_at


def log_events(calls: DataFrame) -> dict[str, DataFrame]:
    """Item events of the valid write calls of a raw call log."""
    v = with_validity(calls).where(F.col("error").isNull())
    return {
        "creates": items_of(v, "create_entities", "entities"),
        "deletes": items_of(v, "delete_entities", "entityNames")
        .withColumnRenamed("value", "name"),
        "adds": items_of(v, "add_observations", "observations"),
        "obs_deletes": items_of(v, "delete_observations", "deletions"),
        "rel_creates": items_of(v, "create_relations", "relations"),
        "rel_deletes": items_of(v, "delete_relations", "relations"),
    }


def lifetimes(start_entities: DataFrame, creates: DataFrame, deletes: DataFrame,
              partitions: int | None = None) -> DataFrame:
    """Per name, each span from an effective create to the next delete (null if open).

    Events are range-partitioned on (name, seq, item), so the events of a hot
    name spread over many partitions. The event before (and the effective event
    after) each event is found inside its (partition, name) group; at a group's
    edge it comes from the neighbouring group of the same name, through a small
    table with one row per group.
    """
    spark = start_entities.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    start = start_entities.select(
        "name", "entity_type", F.lit(0).cast("bigint").alias("seq"),
        F.lit(0).cast("int").alias("item"), F.lit("c").alias("kind"),
        F.col("created_at").alias("ts"))
    made = creates.select("name", F.col("entityType").alias("entity_type"), "seq",
                          F.col("item").cast("int"), F.lit("c").alias("kind"), "ts")
    gone = deletes.select("name", F.lit(None).cast("string").alias("entity_type"), "seq",
                          F.col("item").cast("int"), F.lit("d").alias("kind"), "ts")
    events = (start.unionByName(made).unionByName(gone)
              .repartitionByRange(n, "name", "seq", "item")
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    order = F.struct("seq", "item")
    local = Window.partitionBy("_part", "name").orderBy("seq", "item")
    by_part = Window.partitionBy("name").orderBy("_part")

    # The event before each event: inside the group, else the previous group's last.
    group_last = (events.groupBy("name", "_part")
                  .agg(F.max_by("kind", order).alias("_last"))
                  .withColumn("_before", F.lag("_last").over(by_part))
                  .select("name", "_part", "_before"))
    prev = (events.withColumn("_prev", F.lag("kind").over(local))
            .join(group_last, ["name", "_part"])
            .withColumn("prev", F.coalesce("_prev", "_before")))
    effective = prev.where(
        ((F.col("kind") == "c") & (F.col("prev").isNull() | (F.col("prev") == "d")))
        | ((F.col("kind") == "d") & (F.col("prev") == "c"))
    ).select("name", "entity_type", "seq", "item", "kind", "ts", "_part")

    # Effective events alternate c, d, c, ...: a create's end is the next one.
    group_first = (effective.groupBy("name", "_part")
                   .agg(F.min_by("seq", order).alias("_first"))
                   .withColumn("_after", F.lead("_first").over(by_part))
                   .select("name", "_part", "_after"))
    return (effective.withColumn("_next", F.lead("seq").over(local))
            .join(group_first, ["name", "_part"])
            .withColumn("deleted_seq", F.coalesce("_next", "_after"))
            .where(F.col("kind") == "c")
            .select("name", "entity_type", F.col("seq").alias("created_seq"),
                    F.col("item").alias("created_item"), "deleted_seq",
                    F.col("ts").alias("created_at")))


def failed_adds(adds: DataFrame, spans: DataFrame) -> DataFrame:
    """Seqs of add_observations calls with an item naming an absent entity."""
    life = spans.select(F.col("name").alias("_n"), "created_seq", "deleted_seq")
    alive = adds.select("seq", "item", "entityName").join(
        life,
        (F.col("entityName") == F.col("_n")) & (F.col("created_seq") < F.col("seq"))
        & (F.col("deleted_seq").isNull() | (F.col("deleted_seq") > F.col("seq"))),
        "left_anti")
    return alive.select("seq").distinct()


def _after_last_delete(events: DataFrame, removed: DataFrame, of_item: WindowSpec) -> DataFrame:
    """The ``events`` of each item that come after the item's ``del_seq`` in ``removed``.

    ``removed`` has an item's key and ``del_seq``; ``of_item`` is the window of an item's events.
    The result is dealt in ranges of the key, so grouping by it or sorting by it needs no shuffle.
    """
    key = [name for name in removed.columns if name != "del_seq"]
    both = events.unionByName(removed, allowMissingColumns=True).repartitionByRange(*key)
    whole = of_item.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (both.withColumn("_deleted", F.max("del_seq").over(whole))
            .where(F.col("ev_seq").isNotNull()
                   & (F.col("_deleted").isNull() | (F.col("ev_seq") > F.col("_deleted"))))
            .drop("del_seq", "_deleted"))


def replay(start: Graph, calls: DataFrame) -> ReplayResult:
    """The graph after applying every valid write call of ``calls`` in ``seq`` order.

    ``calls`` is a raw log, or one from :func:`validated_log`.
    """
    if "error" not in calls.columns:
        calls = validated_log(calls)
    ev = log_events(calls)
    # Lifetimes and failed calls feed every output table: computed once.
    spans = lifetimes(start.entities, ev["creates"], ev["deletes"]).checkpoint(eager=True)
    failed = failed_adds(ev["adds"], spans).checkpoint(eager=True)
    finals = spans.where(F.col("deleted_seq").isNull())
    # What belongs to an entity of the starting graph stays unless the log deletes the entity. The
    # deleted names are a small table of known size, so that texts need no shuffle to meet them.
    ended, _ = write_through(spans.where((F.col("created_seq") == 0) & F.col("deleted_seq").isNotNull())
                             .select("name"), "ended-names")

    def of_lasting(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col(name).isNotNull()).join(
            ended.withColumnRenamed("name", name), name, "left_anti")

    # Step 3: entities.
    kept_start = of_lasting(start.entities, "name")
    new_ents = finals.where(F.col("created_seq") > 0).select(
        "name", "entity_type", "created_at", F.col("created_at").alias("updated_at"))
    entities = kept_start.unionByName(new_ents)

    # Step 4: observations, with event keys (ev_seq, ev_item) and order keys.
    fin = finals.select(F.col("name").alias("entity_name"), F.col("created_seq").alias("cs"),
                        F.col("created_item").alias("ci"))
    from_start = (of_lasting(start.observations, "entity_name")
                  .withColumn("ev_seq", F.lit(0).cast("bigint"))
                  .withColumn("ev_item", F.lit(0).cast("int")))
    created = (ev["creates"]
               .join(fin.where(F.col("cs") > 0),
                     (F.col("name") == F.col("entity_name")) & (F.col("seq") == F.col("cs"))
                     & (F.col("item") == F.col("ci")), "inner")
               .select("entity_name", "seq", "item", "ts",
                       F.posexplode("observations").alias("idx", "content")))
    added = (ev["adds"].join(failed, "seq", "left_anti")
             .join(fin, F.col("entityName") == F.col("entity_name"), "inner")
             .where(F.col("seq") > F.col("cs"))
             .select("entity_name", "seq", "item", "ts",
                     F.posexplode("contents").alias("idx", "content")))
    logged = created.unionByName(added).select(
        "entity_name", "content", F.col("ts").alias("created_at"), "seq",
        F.col("item").cast("bigint").alias("pos"), F.col("idx").cast("int"),
        F.col("seq").alias("ev_seq"), F.col("item").cast("int").alias("ev_item"))
    removed = (ev["obs_deletes"]
               .select(F.col("entityName").alias("entity_name"), "seq",
                       F.explode("observations").alias("content"))
               .join(fin, "entity_name", "inner").where(F.col("seq") > F.col("cs"))
               .groupBy("entity_name", "content").agg(F.max("seq").alias("del_seq")))
    # Texts and their deletions are dealt once, in ranges of the order in which graphs are saved:
    # finding the first event and saving the result then move no text again.
    of_text = Window.partitionBy("entity_name", "content").orderBy("ev_seq", "ev_item")
    surviving = _after_last_delete(from_start.unionByName(logged), removed, of_text)
    observations = (surviving.withColumn("_event", F.rank().over(of_text))
                    .where(F.col("_event") == 1)
                    .select("entity_name", "content", "created_at", "seq", "pos", "idx"))

    # Step 5: relations.
    rels_from_start = (of_lasting(of_lasting(start.relations, "from_name"), "to_name")
                       .select("from_name", "to_name", "relation_type", "created_at",
                               F.lit(0).cast("bigint").alias("ev_seq"),
                               F.lit(0).cast("int").alias("ev_item")))
    fin_from = fin.select(F.col("entity_name").alias("from_name"), F.col("cs").alias("cf"))
    fin_to = fin.select(F.col("entity_name").alias("to_name"), F.col("cs").alias("ct"))
    triple = ["from_name", "to_name", "relation_type"]
    named = [F.col("from").alias("from_name"), F.col("to").alias("to_name"),
             F.col("relationType").alias("relation_type")]
    rels_logged = (ev["rel_creates"]
                   .select(*named, F.col("ts").alias("created_at"), F.col("seq").alias("ev_seq"),
                           F.col("item").cast("int").alias("ev_item"))
                   .join(fin_from, "from_name", "inner").join(fin_to, "to_name", "inner")
                   .where(F.col("ev_seq") >= F.greatest("cf", "ct")).drop("cf", "ct"))
    rels_removed = ev["rel_deletes"].groupBy(*named).agg(F.max("seq").alias("del_seq"))
    of_triple = Window.partitionBy(*triple).orderBy("ev_seq", "ev_item")
    relations = (_after_last_delete(rels_from_start.unionByName(rels_logged), rels_removed,
                                    of_triple)
                 .groupBy(*triple)
                 .agg(F.min(F.struct("ev_seq", "ev_item", "created_at")).alias("_f"))
                 .select(*triple, F.col("_f.created_at").alias("created_at")))

    failed_all = (calls.where(F.col("error").isNotNull())
                  .select("seq", F.lit("invalid").alias("reason"))
                  .unionByName(failed.select("seq", F.lit("unknown entity").alias("reason"))))
    return ReplayResult(Graph(entities, observations, relations), failed_all, spans)
