"""Analytics over the service's call log.

A redelivered call is an identical row with the same ``seq``; every figure here
counts a seq once unless it is about redelivery itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factweave.functions.calls import WRITE_TOOLS, distinct_calls


def call_volume_by_tool_day(calls: DataFrame) -> DataFrame:
    """Calls and distinct sessions per calendar day of ``ts`` and exact tool."""
    return (distinct_calls(calls)
            .groupBy(F.to_date("ts").alias("day"), "tool")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.countDistinct("session_id").alias("n_sessions")))


def session_activity(calls: DataFrame) -> DataFrame:
    """Per session: calls, write calls (valid or not), first and last call time."""
    return (distinct_calls(calls).groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count(F.when(F.col("tool").isin(*WRITE_TOOLS), 1)).alias("n_writes"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def redelivered_calls(calls: DataFrame) -> DataFrame:
    """Seqs that occur in more than one row, with their number of copies."""
    return (calls.groupBy("seq")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("tool").alias("tool"))
            .where(F.col("copies") > 1))


def late_calls(calls: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Calls whose ``ts`` is earlier than the latest ``ts`` of any lower ``seq``.

    A running maximum over the whole log must not run in one task, so seqs are
    cut into fixed ranges (``block_size``): each range takes the running maximum
    of its own rows, plus the maximum of all earlier ranges from a small
    per-range table.
    """
    c = distinct_calls(calls).select("seq", "ts").withColumn(
        "block", F.floor(F.col("seq") / F.lit(block_size)).cast("bigint"))
    per_block = c.groupBy("block").agg(F.max("ts").alias("block_max"))
    wb = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select("block", F.max("block_max").over(wb).alias("before_max"))
    wi = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    inner = c.withColumn("inner_max", F.max("ts").over(wi))
    prior = F.greatest("inner_max", "before_max")
    # Times have no zone: their difference is taken as written, whatever the session's zone.
    lag_s = (prior - F.col("ts")).cast("interval second").cast("decimal(20,6)")
    return (inner.join(F.broadcast(before), "block", "left")
            .where(prior.isNotNull() & (F.col("ts") < prior))
            .select("seq", "ts", lag_s.cast("double").alias("lag_seconds")))


def approx_active_sessions_daily(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per day (relative std. error ``rsd``)."""
    return (calls.groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("session_id", rsd).alias("sessions")))


def top_logged_searches(calls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` search texts sent most often, ties by text in binary order."""
    v = F.try_parse_json("arguments")
    q = F.try_variant_get(v, "$.query", "variant")
    searches = (distinct_calls(calls).where(F.col("tool") == "search_nodes")
                .select(F.when(F.schema_of_variant(q) == "STRING",
                               F.variant_get(q, "$", "string")).alias("query"))
                .where(F.col("query").isNotNull()))
    top = (searches.groupBy("query").agg(F.count(F.lit(1)).alias("n_calls"))
           .orderBy(F.col("n_calls").desc(), F.col("query").asc()).limit(k))
    w = Window.orderBy(F.col("n_calls").desc(), F.col("query").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "query", "n_calls")
