"""Ranked full-text search: the texts that answer a query best, for a whole table of queries.

The index keeps, for each text, its lexemes with their number of occurrences. A text answers a
query when it holds all its lexemes; rare lexemes and frequent ones within a short text earn it
more. Queries with the same lexemes are searched once, and only the best texts of each are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factweave.functions.text import lexeme_counts_col, lexemes_col
from factweave.session import write_through

BEST = 10
#: How soon further occurrences of a lexeme cease to count, and how much a text's length does.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def build_ranked_index(texts: DataFrame, column: str) -> DataFrame:
    """``texts`` with ``terms``, each lexeme's occurrences, in place of ``column``.

    ``length`` is the number of all lexeme occurrences in the text.
    """
    return (texts.withColumn("terms", lexeme_counts_col(F.col(column))).drop(column)
            .withColumn("length", F.aggregate(F.map_values("terms"), F.lit(0).cast("bigint"),
                                              lambda total, n: total + n)))


def relevance(n_texts: int, mean_length: float, holding: Column, n: Column, length: Column) -> Column:
    """What one lexeme earns a text that holds it ``n`` times; ``holding`` texts have it."""
    rarity = F.log(1 + (F.lit(n_texts) - holding + 0.5) / (holding + 0.5))
    slowed = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / F.lit(mean_length))
    return rarity * (SATURATION + 1) * n / (n + slowed)


def rank_texts(index: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``(query_id, rank, id, name, score)``: the best texts of ``index`` for each query.

    ``index`` comes from :func:`build_ranked_index` over texts with ``id`` and ``name``; it is
    read three times, so pass a stored table. Scores have six decimals; equal ones rank by id.
    Queries that are null or have no lexemes give no rows.
    """
    n_texts, occurrences = index.agg(F.count(F.lit(1)), F.sum("length")).first()
    mean_length = (occurrences or 0) / max(n_texts, 1)
    asked = (queries.where("query is not null")
             .select("query_id", F.array_sort(lexemes_col(F.col("query"))).alias("wanted"))
             .where(F.size("wanted") > 0))
    asked, _ = write_through(asked, "ranked-queries")
    wanted = asked.select("wanted").distinct().select("wanted", F.explode("wanted").alias("lexeme"))
    words = wanted.select("lexeme").distinct()
    found = (index.select("id", "name", "length", F.explode("terms").alias("lexeme", "n"))
             .join(words, "lexeme"))
    holding = found.groupBy("lexeme").agg(F.count(F.lit(1)).alias("holding"))
    earned = relevance(n_texts, mean_length or 1.0, F.col("holding"), F.col("n"), F.col("length"))
    scored = (found.join(wanted.join(holding, "lexeme"), "lexeme")
              .groupBy("wanted", "id", "name")
              .agg(F.count(F.lit(1)).alias("held"), F.round(F.sum(earned), 6).alias("score"))
              .where(F.col("held") == F.size("wanted")))
    by_score = Window.partitionBy("wanted").orderBy(F.desc("score"), "id")
    top = (scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best))
    return asked.join(top, "wanted").select("query_id", "rank", "id", "name", "score")
