"""Kafka topics as envelopes, through Spark's Kafka connector.

The connector jar (spark-sql-kafka) must be on the classpath. Records are
normalised to the envelope every job reads: ``seq``, ``key``, ``value``
(UTF-8 text) and ``ingest_ts`` (the record timestamp). ``seq`` joins the
offset with the partition number, which makes it unique in the topic. Raw
topics are keyed by city, so all records of a city share a partition and
``seq`` orders them by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Room for partition numbers below the offset in ``seq``.
MAX_PARTITIONS = 65_536


def _envelope(records: DataFrame) -> DataFrame:
    return records.select(
        (F.col("offset") * F.lit(MAX_PARTITIONS) + F.col("partition")).alias("seq"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ingest_ts"),
    )


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a topic from the checkpointed offsets, or else the earliest."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return _envelope(reader.load())


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Batch read of everything currently in a topic."""
    records = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
    return _envelope(records)


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key`` (may be NULL) and ``value`` text columns to a topic."""
    (
        messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
