"""Parquet table writes with replace-on-rerun semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` has rows for; others stay.

    A rerun over the same input rewrites the same partitions with the same
    rows, so it never adds copies.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` before the
    first write. A folder whose writes held no rows reads as empty too."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch under its own ``batch`` partition.

    A re-executed batch rewrites the same partition, so sink output stays
    exactly-once together with the stream's checkpoint.
    """
    replace_partitions(df.withColumn("batch", F.lit(batch_id)), path, [*partition_by, "batch"])


def finish_replacement(spark: SparkSession, path: str, partition_col: str, schema: str) -> None:
    """Complete a ``replace_safely`` of the table at ``path`` that was cut off."""
    pending = f"{path.rstrip('/')}_pending"
    if table_exists(spark, f"{pending}/_SUCCESS"):
        unfinished = spark.read.schema(schema).parquet(pending)
        if not unfinished.isEmpty():
            replace_partitions(unfinished, path, [partition_col])


def replace_safely(spark: SparkSession, df: DataFrame, path: str, partition_col: str, schema: str) -> None:
    """Replace the partitions that ``df`` has rows for, even if ``df`` reads them.

    The rows are written beside the table first. If a run ends while it
    replaces the partitions, ``finish_replacement`` finds them there.
    """
    pending = f"{path.rstrip('/')}_pending"
    overwrite(df, pending)
    replace_partitions(spark.read.schema(schema).parquet(pending), path, [partition_col])
    overwrite(spark.createDataFrame([], schema), pending)


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: Sequence[str],
    partition_col: str,
    schema: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    """Merge ``updates`` into the partitioned table at ``path`` by ``key``.

    Only partitions that ``updates`` touches are read and rewritten. An
    update replaces the stored row with its key, unless ``merge(updates,
    stored)`` says what becomes of the rows of both. A merge that was cut off
    is completed before anything else is merged.
    """
    finish_replacement(spark, path, partition_col, schema)
    updates = updates.persist()
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if touched:
        stored = read_or_empty(spark, path, schema).where(F.col(partition_col).isin(touched))
        merged = merge(updates, stored) if merge else _latest(updates, stored, key)
        replace_safely(spark, merged, path, partition_col, schema)
    updates.unpersist()


def _latest(updates: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    both = updates.withColumn("__age", F.lit(0)).unionByName(stored.withColumn("__age", F.lit(1)))
    winner = F.min_by(F.struct(*updates.columns), "__age").alias("__row")
    return both.groupBy(*key).agg(winner).select("__row.*")


def add_distinct(
    spark: SparkSession, rows: DataFrame, path: str, key: str, order: str, batch_id: int, schema: str
) -> None:
    """Add the rows of a micro-batch whose ``key`` the table at ``path`` lacks.

    Of rows with one key, that with the smallest ``order`` is stored. New keys
    land under the partition of their batch, so a batch costs a scan of the
    stored keys and no rewriting. Only when a smaller ``order`` arrives after
    its copy was stored is the copy replaced, in the partition that holds it.
    A repeated batch changes nothing.
    """
    finish_replacement(spark, path, "batch", schema)
    stored = read_or_empty(spark, path, schema).where(F.col("batch") != batch_id)
    known = stored.select(key, F.col(order).alias("__stored"), F.col("batch").alias("__batch"))
    first = rows.groupBy(key).agg(F.min_by(F.struct(*rows.columns), order).alias("__row")).select("__row.*")
    checked = first.join(known, key, "left").select(*rows.columns, "__stored", "__batch").persist()
    write_batch(checked.where(F.col("__batch").isNull()).select(*rows.columns), path, batch_id)
    earlier = checked.where(F.col(order) < F.col("__stored"))
    touched = [r[0] for r in earlier.select("__batch").distinct().collect()]
    if touched:
        others = stored.where(F.col("batch").isin(touched)).join(earlier.select(key), key, "left_anti")
        moved = earlier.select(*rows.columns, F.col("__batch").alias("batch"))
        replace_safely(spark, others.unionByName(moved), path, "batch", schema)
    checked.unpersist()


def empty_partitions(spark: SparkSession, path: str, schema, partition_col: str, values) -> None:
    """Replace the given partitions of the Parquet table at ``path`` with no
    rows, through Spark SQL's static-partition overwrite.

    The table is registered as an external table for the statement and
    unregistered afterwards; its data stays where it is.
    """
    import uuid

    name = f"aerolens_partitions_{uuid.uuid4().hex[:12]}"
    view = f"{name}_empty"
    fields = [f for f in schema.fields if f.name != partition_col]
    part = next(f for f in schema.fields if f.name == partition_col)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*fields, part])
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    try:
        from pyspark.sql.types import StructType

        spark.createDataFrame([], StructType(fields)).createOrReplaceTempView(view)
        cols = ", ".join(f"`{f.name}`" for f in fields)
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = '{value}') SELECT {cols} FROM {view}"
            )
    finally:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
