"""Exact deduplication of texts that never gathers a group in one task.

Texts are equal when they are the same after each run of white space is
replaced by one space. Copies are combined in three steps, each of which
groups by the digest *and* the full normalised text, so a digest collision
cannot merge two texts: every task first combines the copies it holds, then
each (digest, salt) group is merged, and last the winners of the salts. A
text with any number of copies reaches the last step as at most ``salts``
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.llm.tables import read_table

SALTS = 16


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def text_groups(docs: DataFrame, digest=sha256, salts: int = SALTS) -> DataFrame:
    """One row per distinct text of ``docs`` (doc_id, text): ``digest``,
    ``body``, the smallest id as ``keep_id`` and the number of rows. A text
    whose rows all lack an id has a null ``keep_id``."""
    body = normalised(F.col("text"))
    salted = docs.select(
        "doc_id", body.alias("body"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    ).withColumn("digest", digest(F.col("body")))
    merged = salted.groupBy("digest", "salt", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("rows"))
    return merged.groupBy("digest", "body").agg(F.min("keep_id").alias("keep_id"), F.sum("rows").alias("group_size"))


def assign_copies(docs: DataFrame, digest=sha256, salts: int = SALTS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the row that stays for its
    text: ``doc_id, keep_id, group_size, kept, digest``.

    The row with the smallest id stays. Null text counts as empty. Of rows
    that repeat both id and text one stays; a row without an id stays only
    if no copy has one. Rows find their group by digest, length and a second
    hash, so the texts themselves move only to be compared.
    """
    def keys(prefix: str) -> list[Column]:
        return [
            F.col("digest").alias(f"{prefix}_digest"),
            F.length("body").alias(f"{prefix}_length"),
            F.xxhash64("body").alias(f"{prefix}_hash"),
        ]

    groups = text_groups(docs, digest, salts).select("keep_id", "group_size", *keys("group"))
    rows = (
        docs.select("doc_id", normalised(F.col("text")).alias("body"))
        .withColumn("digest", digest(F.col("body")))
        .select("doc_id", *keys("own"))
    )
    same = [F.col(f"own_{k}") == F.col(f"group_{k}") for k in ("digest", "length", "hash")]
    repeat = F.row_number().over(Window.partitionBy("doc_id", "own_digest", "own_hash").orderBy("group_size"))
    return rows.join(groups, same).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (repeat == 1)).alias("kept"),
        F.col("own_digest").alias("digest"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the
    smallest ``doc_id``. Other columns are passed through as they are."""
    row = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    lost = assign_copies(docs.select("doc_id", "text")).where(
        ~F.col("doc_id").eqNullSafe(F.col("keep_id"))
    ).select(row.alias("__row"), F.col("digest").alias("__digest"))
    marked = docs.withColumns({"__row": row, "__digest": sha256(normalised(F.col("text")))})
    # Both steps need the same rows together, so the texts move once for the two.
    key = ["__row", "__digest"]
    return marked.join(lost, key, "left_anti").dropDuplicates(key).select(docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each distinct text, for all documents."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return assign_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
