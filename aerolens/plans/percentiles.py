"""Percentiles over any range of days from stored daily summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.config import output_path
from aerolens.functions.clock import utc_date
from aerolens.operators import parse
from aerolens.operators.quantiles import histogram, percentiles_from_histogram, thin_histogram
from aerolens.sinks import tables as sink
from aerolens.sources.tables import stream_table
from aerolens.streaming.runner import drain

SUMMARIES = "city string, pm2_5 double, count bigint, day date, batch bigint"
Range = tuple[dt.date, dt.date]


def pm25_range_percentiles(
    spark: SparkSession, base_dir: str, ranges: Sequence[Range] | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """PM2.5 percentiles of each city over ranges of days.

    New messages are first taken into the summaries of their own days. The
    ranges, pairs of a first and a last day, are then answered from the
    summaries alone; by default there is one of three days for each day with
    readings, ending on it. ``n`` is exact, and the rank of a percentile is off
    by at most a fiftieth of ``n``.
    """
    path = output_path(spark, base_dir, "summaries", "pm25_daily")
    checkpoint = output_path(spark, base_dir, "_checkpoints", "pm25_daily")
    drain(
        stream_table(spark, base_dir, "air_messages", max_files_per_trigger), checkpoint,
        lambda batch, batch_id: sink.write_batch(daily_summaries(batch), path, batch_id, ["day"]),
    )
    stored = sink.read_or_empty(spark, path, SUMMARIES)
    if ranges is None:
        asked = stored.select(F.date_sub("day", 2).alias("first_day"), F.col("day").alias("last_day")).distinct()
    else:
        asked = spark.createDataFrame(list(ranges), "first_day date, last_day date").distinct()
    return range_percentiles(stored, asked)


def daily_summaries(messages: DataFrame) -> DataFrame:
    """PM2.5 of raw air messages in a few dozen rows for each city and day."""
    rows = parse.air_rows(messages).where(F.col("parse_error").isNull() & F.col("city").isNotNull() & F.col("pm2_5").isNotNull())
    by_day = rows.select("city", "pm2_5", utc_date(F.col("ingest_ts")).alias("day"))
    return thin_histogram(histogram(by_day, ["city", "day"], "pm2_5"), ["city", "day"], "pm2_5")


def range_percentiles(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Percentiles of each city and range (first_day, last_day) from ``summaries``."""
    days = ranges.where("first_day <= last_day").withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    group = ["city", "first_day", "last_day"]
    together = summaries.join(days, "day").groupBy(*group, "pm2_5").agg(F.sum("count").alias("count"))
    return percentiles_from_histogram(together, group, "pm2_5", {"p50": 50, "p90": 90, "p99": 99}).select(
        *group, F.col("count").alias("n"), "p50", "p90", "p99"
    )
