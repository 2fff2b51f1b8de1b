"""From raw documents to packed training sequences.

Each stage takes all rows that the one before it kept, and its result is
written and read again before the next begins, so a lost executor costs one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm import decontaminate, exact_dedup, near_duplicates, packing, toxicity
from aerolens.llm.tables import read_table, stored

TOXIC = 0.3
# Characters of the shortest passage that gives a document away. One-word
# answers and the like occur in clean documents too.
LEAST_LEAK = 20


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents whose toxicity score reaches ``TOXIC``."""
    model = toxicity.fit_documents(spark, tables_dir)
    return docs.where(toxicity.score_column(spark, model, F.col("text")) < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, for each class of near
    copies. Documents without an id stay, and so do rows that repeat an id
    if one of them is to stay."""
    classes = near_duplicates.near_duplicates(docs)
    lost = classes.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("class_id")).alias("stays")).where(~F.col("stays"))
    return docs.join(lost.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that contain passages of the benchmark of at
    least ``LEAST_LEAK`` characters. A phrase that many items share, such as
    the opening of a question, gives none of them away."""
    leaks = decontaminate.leak_column(read_table(spark, tables_dir, "benchmark"), F.col("text"))
    return docs.where(~F.exists(leaks, lambda leak: ~leak["shared"] & (leak["end"] - leak["start"] >= LEAST_LEAK)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("decontaminate", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
