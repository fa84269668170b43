"""Prepare a text corpus: from raw documents to clean, unique, encoded ones.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the
columns they came with; the last returns piece ids. Stages add nothing to a document but
what they are there for, and treat null texts as empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.llm import decontaminate, personal, pieces, quality, simhash
from factweave.llm.corpus import read_corpus
from factweave.session import write_through


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    It learns from the labels of the documents at hand. Rows without doc_id stay.
    """
    judged = quality.classify(docs, read_corpus(spark, data_dir, "labels"))
    rejected = judged.where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest doc_id, once.

    Rows without doc_id cannot be told apart and stay.
    """
    copies = simhash.near_duplicates(docs)
    first = copies.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    leaks = decontaminate.benchmark_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts; ``n_chars`` follows the new length."""
    masked = personal.mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, ids)``: every document as piece ids."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each on the written result of the last."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs, _ = write_through(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
