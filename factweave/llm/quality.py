"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each whole text becomes a short vector of transformed statistics. Per class, a mean and
a covariance are estimated from sums that Spark adds up; the covariance is shrunk towards
its diagonal. A document's score compares its log-densities under both classes, each a
Mahalanobis distance through a Cholesky factor that is computed once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.llm import textstats
from factweave.llm.corpus import read_corpus, whole_text
from factweave.session import write_through

SHRINKAGE = 0.2
#: Log-density differences are divided by this: statistics of one text are not independent.
TEMPERATURE = 6.0
THRESHOLD = 0.3
FOLDS = 5


def _statistics(text: Column, words: Column, lines: Column) -> Column:
    n = F.greatest(F.size(words), F.lit(1)).cast("double")
    length = F.greatest(F.length(text), F.lit(1)).cast("double")
    share = lambda count, of: F.sqrt(count / of)
    return F.array(
        F.log1p(F.size(words)),
        F.log1p(F.length(F.array_join(words, "")) / n),
        share(F.regexp_count(text, F.lit(textstats.SYMBOLS)), length),
        share(F.regexp_count(text, F.lit(r"\p{Lu}")), length),
        share(F.regexp_count(text, F.lit("!")), length),
        share(F.regexp_count(text, F.lit("[0-9]")), length),
        share(textstats.stop_word_count(words), n),
        share(F.size(F.array_distinct(words)), n),
        share(F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))), n),
        share(textstats.repeated_window_words(words), n),
        share(F.size(lines) - F.size(F.array_distinct(lines)), F.greatest(F.size(lines), F.lit(1))),
    )


DIMENSIONS = 11


def document_vectors(docs: DataFrame) -> DataFrame:
    """``(doc_id, x)``: the statistics of every whole text; a null text counts as empty."""
    text = whole_text()
    return docs.select("doc_id", textstats.bind(
        F.struct(textstats.words_of(text).alias("words"),
                 textstats.lines_with_words(text).alias("lines")),
        lambda t: _statistics(text, t["words"], t["lines"])).alias("x"))


def fit(examples: DataFrame, shrinkage: float = SHRINKAGE) -> dict[int, tuple]:
    """Per class of ``examples(quality, x)``: log share, mean, inverse Cholesky factor, log-determinant.

    A class without examples gets the statistics of all examples and the weight of one.
    """
    d = range(DIMENSIONS)
    at = lambda i: F.get("x", F.lit(i))
    sums = [F.count(F.lit(1)), *[F.sum(at(i)) for i in d],
            *[F.sum(at(i) * at(j)) for i in d for j in d if i <= j]]
    seen = {int(r[0]): np.array(r[1:], dtype=float)
            for r in examples.groupBy(F.col("quality").cast("int")).agg(*sums).collect()}
    total = sum(seen.values(), np.zeros(len(sums)))
    model = {}
    for label in (0, 1):
        n, *rest = seen.get(label, total)
        n = max(n, 1.0)
        mean = np.array(rest[:DIMENSIONS]) / n
        cov = np.zeros((DIMENSIONS, DIMENSIONS))
        cov[np.triu_indices(DIMENSIONS)] = np.array(rest[DIMENSIONS:]) / n
        cov = cov + np.triu(cov, 1).T - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + np.diag(shrinkage * np.diag(cov) + 1e-3)
        factor = np.linalg.cholesky(cov)
        weight = max(seen.get(label, [1.0])[0], 1.0)
        model[label] = (np.log(weight / max(total[0], 1.0)), mean, np.linalg.inv(factor),
                        2 * np.log(np.diag(factor)).sum())
    return model


def score(vectors: DataFrame, model: dict[int, tuple]) -> DataFrame:
    """``vectors`` with ``score``: how likely each row is of class 1, from 0 to 1."""
    @F.pandas_udf("double")
    def chance(x: pd.Series) -> pd.Series:
        rows = np.array(x.tolist(), dtype=float).reshape(len(x), DIMENSIONS)
        density = {}
        for label, (_, mean, inverse, log_det) in model.items():
            away = (rows - mean) @ inverse.T
            density[label] = -0.5 * ((away ** 2).sum(axis=1) + log_det)
        prior = model[1][0] - model[0][0]
        odds = (density[1] - density[0]) / TEMPERATURE + prior
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return vectors.withColumn("score", chance("x"))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` per row of ``docs(doc_id, text)``.

    Learns from ``labels(doc_id, quality)``, except from rows held out by the checksum of
    their doc_id; those measure accuracy. Labels that are null or name no document are
    ignored. Without any label every score is 0.5. Null texts count as empty and are
    scored too; repeated rows stay repeated; further columns are ignored.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS)) == 0
    vectors, _ = write_through(
        document_vectors(docs).withColumn("held_out", F.coalesce(held_out, F.lit(False))),
        "quality-vectors")
    examples = (vectors.where(~F.col("held_out"))
                .join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id"))
    return score(vectors, fit(examples)).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, learned from the labelled ones."""
    return classify(read_corpus(spark, data_dir, "documents"),
                    read_corpus(spark, data_dir, "labels"))
