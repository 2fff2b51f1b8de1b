"""Reading input tables and storing intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.config import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own in the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new Parquet folder in the shared checkpoint
    folder and read back: later steps neither recompute it nor depend on the
    executors that made it."""
    path = new_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text: a split of the rows
    that stays the same wherever and whenever it is computed. Null for a
    null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def held_out(column: str, divisor: int, remainder: int) -> Column:
    """True for the ids kept out of training; rows without an id train."""
    return F.coalesce(id_remainder(column, divisor) == remainder, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, kept_out: Column, rows: int) -> DataFrame:
    """At most about ``rows`` texts with their ``label``, chosen by a hash of
    the id, without rows that lack an id or a label or that are kept out."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~kept_out).select(
        F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("label")
    )
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return stored(docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).select("text", "label"))
