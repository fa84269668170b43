"""Search: LIKE patterns, stemmed full text, the graph search and batched search.

An entity matches a search text when its name or type matches the pattern, its
name matches by full text, or any one of its observations matches by pattern or
full text. Full-text terms must all occur in *one* text; they never add up
across an entity's observations. A match returns all of the entity's
observations, and the relations returned are those with both ends matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factweave.functions.pattern import like_pattern, like_pattern_col, literal_col
from factweave.functions.text import fulltext_prefilter, lexemes_col, lexemes_of
from factweave.model import Graph
from factweave.operators.reads import (in_reply_order, induced_relations, nest_observations,
                                       relation_items)
from factweave.operators.substring import pattern_hits
from factweave.session import ensure_checkpoint_dir


def match_pattern(df: DataFrame, column: str, query: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` matches ``'%' + query + '%'`` case-insensitively."""
    return df.where(F.col(column).ilike(like_pattern(query)))


def fulltext_condition(text: Column, query: str) -> Column | None:
    """Condition that ``text`` holds every lexeme of ``query``; None when it has none."""
    wanted = lexemes_of(query)
    if not wanted:
        return None
    missing = F.array_except(F.array(*[F.lit(w) for w in wanted]), lexemes_col(text))
    return F.size(missing) == 0


def match_fulltext(df: DataFrame, column: str, query: str,
                   index: DataFrame | None = None) -> DataFrame:
    """Rows whose ``column`` holds every stemmed non-stop word of ``query``.

    A query without lexemes matches nothing. The query is stemmed once on the
    driver; each row's text is tokenised JVM-side and only its distinct words
    are stemmed in Python. With an ``index`` from :func:`build_text_index` over the
    same texts no stored text is read for matching; a saved one is sorted by lexeme,
    so only the files that hold the query's lexemes are read.
    """
    if index is not None:
        wanted = lexemes_of(query)
        keys = [c for c in index.columns if c != "lexeme"]
        found = (index.where(F.col("lexeme").isin(wanted)).groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("_held")).where(F.col("_held") == len(wanted)))
        return df.join(found.select(*keys), keys, "left_semi")
    cond = fulltext_condition(F.col(column), query)
    if cond is None:
        return df.limit(0)
    return df.where(fulltext_prefilter(F.col(column), lexemes_of(query))).where(cond)


def build_text_index(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """``(keys..., lexeme)``: one row per distinct lexeme of each text.

    ``keys`` must identify one text, so that full-text terms never add up
    across texts. Texts without lexemes give no rows.
    """
    return df.select(*keys, F.explode(lexemes_col(F.col(column))).alias("lexeme"))


def save_text_index(index: DataFrame, path: str) -> DataFrame:
    """Write an index sorted by lexeme to the new folder ``path`` and read it back."""
    index.orderBy("lexeme").write.mode("errorifexists").parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)


def matched_names(graph: Graph, query: str) -> DataFrame:
    """Distinct names of the entities that ``query`` matches."""
    pattern = like_pattern(query)
    ents = graph.entities
    obs = graph.observations.select(F.col("entity_name").alias("name"), "content")
    hits = (ents.where(F.col("name").ilike(pattern) | F.col("entity_type").ilike(pattern))
            .select("name")
            .unionByName(obs.where(F.col("content").ilike(pattern)).select("name")))
    wanted = lexemes_of(query)
    if wanted:
        # Full text runs the stemmer only on texts that pass a JVM-side prefilter.
        hits = (hits
                .unionByName(match_fulltext(ents.select("name"), "name", query).select("name"))
                .unionByName(match_fulltext(obs, "content", query).select("name")))
    return hits.distinct()


def search_nodes(graph: Graph, query: str, ordered: bool = False) -> tuple[DataFrame, DataFrame]:
    """Entities matching ``query`` with all their observations, and relations among them.

    ``ordered`` sorts both as the service replies.
    """
    names = matched_names(graph, query)
    chosen = graph.entities.join(names, "name", "left_semi")
    ents = nest_observations(graph, chosen)
    rels = relation_items(induced_relations(graph, names))
    return in_reply_order(ents, rels) if ordered else (ents, rels)


def _query_table(queries: DataFrame) -> DataFrame:
    """Per search text: its LIKE pattern, plain literal (if any) and lexemes."""
    q = queries.where(F.col("query").isNotNull())
    return (q.select("query_id", "query",
                     like_pattern_col(F.col("query")).alias("pattern"))
            .withColumn("literal", literal_col(F.col("pattern")))
            .withColumn("lexemes", lexemes_col(F.col("query")))
            .withColumn("n_lex", F.size("lexemes")))


def _fulltext_hits(texts: DataFrame, column: str, key: str, qt: DataFrame) -> DataFrame:
    """``(query_id, key)`` where the text in ``column`` holds every lexeme of the query.

    A text meets a query by an equality join on the query's longest lexeme and is then
    tested for the others, so only hits leave the join.
    """
    by_length = F.transform("lexemes", lambda word: F.struct(F.length(word).alias("n"),
                                                             word.alias("lexeme")))
    asked = qt.where(F.col("n_lex") > 0).select(
        "query_id", "lexemes", F.array_max(by_length)["lexeme"].alias("lexeme"))
    return (texts.select(key, lexemes_col(F.col(column)).alias("_held"))
            .select(key, "_held", F.explode("_held").alias("lexeme")).join(asked, "lexeme")
            .where(F.size(F.array_except("lexemes", "_held")) == 0).select("query_id", key))


def search_many(graph: Graph, queries: DataFrame) -> DataFrame:
    """``(query_id, name)``: the entities each search text matches, for a table of texts."""
    qt = _query_table(queries).cache()
    ents = graph.entities
    obs = graph.observations.select(F.col("entity_name").alias("name"), "content")
    ent_pat = pattern_hits(ents, ["name", "entity_type"], "name", qt)
    obs_pat = pattern_hits(obs, ["content"], "name", qt)
    name_ft = _fulltext_hits(ents, "name", "name", qt)
    obs_ft = _fulltext_hits(obs, "content", "name", qt)
    return ent_pat.unionByName(obs_pat).unionByName(name_ft).unionByName(obs_ft).distinct()


def search_hit_counts(graph: Graph, queries: DataFrame) -> DataFrame:
    """Per search text: entities matched and relations among them (0 for null texts).

    The matches feed two counts, so they are checkpointed once.
    """
    ensure_checkpoint_dir(graph.entities.sparkSession)
    hits = search_many(graph, queries).checkpoint(eager=True)
    n_ent = hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_entities"))
    rels = graph.relations.select("from_name", "to_name")
    f = hits.select("query_id", F.col("name").alias("from_name"))
    t = hits.select("query_id", F.col("name").alias("to_name"))
    n_rel = (rels.join(f, "from_name").join(t, ["query_id", "to_name"])
             .groupBy("query_id").agg(F.count(F.lit(1)).alias("n_relations")))
    return (queries.select("query_id")
            .join(n_ent, "query_id", "left").join(n_rel, "query_id", "left")
            .select("query_id",
                    F.coalesce("n_entities", F.lit(0)).cast("bigint").alias("n_entities"),
                    F.coalesce("n_relations", F.lit(0)).cast("bigint").alias("n_relations")))
