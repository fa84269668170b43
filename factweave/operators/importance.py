"""Importance of entities: how much the graph's relations lead to each of them.

A reader who follows relations at random, and starts anew at a random entity every now and
then or where no relation leads on, is at each entity for some share of the time. That share is
the entity's importance. It solves a linear system, found here by power iteration.

Names are numbered once, so that a step moves numbers only. A step is a join with the relations'
shares and a grouped sum; relations of an entity with very many of them are dealt into parts, each
of which gets its own copy of the entity's value. Small groups of entities that lead to nothing
else settle slowly, so each pass ends with an extrapolation: the mean of its steps, weighted so
that their changes cancel best. The weights come from one sum over all entities per two steps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factweave.model import Graph
from factweave.session import remove_own, write_through

DAMPING = 0.85
#: The iteration ends when a step changes no value by more than this part of itself.
TOLERANCE = 1e-9
#: Steps between two written tables.
PASS_STEPS = 8
#: Most relations that one part of an entity holds.
PART_RELATIONS = 100_000


def _shares(graph: Graph, part_relations: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """``nodes(node, name, parts)`` and ``shares(node, part, to, share)``, with their folders.

    A relation passes on an equal share of its source's damped value. One row per entity leads
    to itself without a share: it hands the entity's own state to the next step.
    """
    spark = graph.entities.sparkSession
    ids, ids_folder = write_through(
        graph.entities.select("name", F.monotonically_increasing_id().alias("node")), "numbered-names")
    ends, ends_folder = write_through(
        graph.relations.groupBy("from_name", "to_name").agg(F.count(F.lit(1)).alias("n"))
        .join(ids.select(F.col("name").alias("from_name"), "node"), "from_name")
        .join(ids.select(F.col("name").alias("to_name"), F.col("node").alias("to")), "to_name")
        .select("node", "to", "n"), "numbered-relations")
    out = ends.groupBy("node").agg(F.sum("n").alias("out"), F.ceil(
        F.count(F.lit(1)) / part_relations).cast("int").alias("parts"))
    nodes, nodes_folder = write_through(ids.join(out, "node", "left").select(
        "node", "name", F.coalesce("parts", F.lit(1)).alias("parts")), "importance-nodes")
    shares, shares_folder = write_through(ends.join(out, "node").select(
        "node", F.pmod(F.xxhash64("to"), F.col("parts")).cast("int").alias("part"), "to",
        (DAMPING * F.col("n") / F.col("out")).alias("share"))
        .unionByName(ids.select("node", F.lit(0).alias("part"), F.col("node").alias("to"),
                                F.lit(None).cast("double").alias("share"))), "importance-shares")
    remove_own(spark, ids_folder)
    remove_own(spark, ends_folder)
    return nodes, shares, [nodes_folder, shares_folder]


def _step(values: DataFrame, shares: DataFrame, step: int, start: float) -> DataFrame:
    """Adds column ``x<step>``: each entity's start and what relations pass on to it."""
    known = ["parts", *[f"x{i}" for i in range(step)]]
    copies = values.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    own = F.col("share").isNull()
    passed_on = copies.join(shares, ["node", "part"]).select(
        F.col("to").alias("node"), *[F.when(own, F.col(c)).alias(c) for c in known],
        F.coalesce(F.col(f"x{step - 1}") * F.col("share"), F.lit(start)).alias("passed"))
    return passed_on.groupBy("node").agg(*[F.max(c).alias(c) for c in known],
                                         F.sum("passed").alias(f"x{step}"))


def _extrapolated(steps: DataFrame) -> tuple[DataFrame, float]:
    """The weighted mean of a pass's steps as ``x0``, and the last step's largest change."""
    last = F.col(f"x{PASS_STEPS}")
    moved = [(F.col(f"x{i + 1}") - F.col(f"x{i}")) / last for i in range(PASS_STEPS)]
    pairs = [(i, j) for i in range(PASS_STEPS) for j in range(i + 1)]
    *sums, change = steps.agg(*[F.sum(moved[i] * moved[j]) for i, j in pairs],
                              F.max(F.abs(moved[-1]))).first()
    products = np.zeros((PASS_STEPS, PASS_STEPS))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total or 0.0
    size = np.trace(products)
    if not size:
        return steps.select("node", "parts", last.alias("x0")), 0.0
    weights = np.linalg.lstsq(products / size + 1e-15 * np.eye(PASS_STEPS), np.ones(PASS_STEPS),
                              rcond=None)[0]
    weights /= weights.sum()
    mean = sum(F.lit(float(w)) * F.col(f"x{i + 1}") for i, w in enumerate(weights))
    return steps.select("node", "parts", F.when(mean > 0, mean).otherwise(last).alias("x0")), change


def entity_importance(graph: Graph, tolerance: float = TOLERANCE,
                      part_relations: int = PART_RELATIONS) -> DataFrame:
    """``(name, importance)`` for every entity; the importances are positive and sum to 1.

    With N entities, ``importance(v) = 0.15 / N + 0.85 * (S(v) + D / N)``: S(v) sums, over all
    relations to v, the importance of the source divided by the number of its relations; D sums
    the importances of entities without relations of their own. Self-loops and parallel relations
    count. A graph without entities gives no rows.

    The constant and D raise all values by one factor, so the steps leave D out and the result is
    scaled to sum to 1.
    """
    spark = graph.entities.sparkSession
    nodes, shares, folders = _shares(graph, part_relations)
    start = 1.0 / max(nodes.count(), 1)
    shares = shares.repartition("node", "part").persist()
    values, change = nodes.select("node", "parts", F.lit(start).alias("x0")), None
    while change is None or change > tolerance:
        for step in range(1, PASS_STEPS + 1):
            values = _step(values, shares, step, start)
        steps, folder = write_through(values, "importance-steps")
        folders.append(folder)
        values, change = _extrapolated(steps)
    shares.unpersist()
    total = values.agg(F.sum("x0")).first()[0] or 1.0
    result, _ = write_through(nodes.join(values.select("node", "x0"), "node").select(
        "name", (F.col("x0") / total).alias("importance")), "entity-importance")
    for folder in folders:
        remove_own(spark, folder)
    return result
