"""Streaming window summaries of the raw topics.

Raw messages are parsed, watermarked on ingest time and aggregated per city
and 2-minute window in append mode: a window is emitted once, when the
watermark (newest ingest time seen minus the delay) reaches its end. Rows
for windows that already closed are dropped by Spark and counted. Each
micro-batch of closed windows is written to a summary table and published
as flat 14-key JSON messages on the aggregated topic; both writes are keyed
by batch id, so a replayed batch replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolens.operators import parse, serving, summarize
from aerolens.sinks import tables as sink
from aerolens.streaming.runner import RowsRead, rows_in_open_windows

WEATHER = "weather"
AIR = "air"


@dataclass(frozen=True)
class SummaryStreamPaths:
    """Where one summary stream keeps its outputs and progress."""

    summaries: str
    topic: str
    checkpoint: str
    metrics: str


INGEST_CLOCK = "ingest"
PROCESSING_CLOCK = "processing"


def summary_frame(raw: DataFrame, stream: str, delay_minutes: int, clock: str = INGEST_CLOCK) -> DataFrame:
    """Watermarked window summaries of a raw topic stream.

    Windows follow the record's ingest time by default. With the
    processing clock they follow the time each micro-batch runs, so a
    backlog lands in the current window; the watermark then only holds a
    window open for ``delay_minutes`` of wall time.
    """
    if stream == WEATHER:
        rows = parse.weather_rows(raw, fenced=False)
    else:
        rows = parse.air_rows(raw, fenced=False)
    time_col = "ingest_ts"
    if clock == PROCESSING_CLOCK:
        time_col = "processed_at"
        rows = rows.withColumn(time_col, F.current_timestamp())
    rows = rows.withWatermark(time_col, f"{delay_minutes} minutes")
    if stream == WEATHER:
        return summarize.weather_summary(rows, time_col=time_col).select(*summarize.WEATHER_SUMMARY_COLUMNS)
    return summarize.air_summary(rows, time_col=time_col).select(*summarize.AIR_SUMMARY_COLUMNS)


def start_summary_stream(
    raw: DataFrame,
    stream: str,
    paths: SummaryStreamPaths,
    delay_minutes: int = 10,
    available_now: bool = True,
    clock: str = INGEST_CLOCK,
    watch: Callable[[DataFrame, int], None] | None = None,
    read: RowsRead | None = None,
) -> StreamingQuery:
    """Start the summary stream of one topic; returns the running query.
    ``watch`` sees each published batch of windows; ``read`` collects how
    many rows each batch has read."""
    read = read or RowsRead()
    summaries = summary_frame(raw, stream, delay_minutes, clock)
    encode = serving.encode_weather if stream == WEATHER else serving.encode_air

    def publish(batch: DataFrame, batch_id: int) -> None:
        read.note()
        batch = batch.persist()
        sink.write_batch(batch, paths.summaries, batch_id)
        messages = batch.select(
            F.lit(None).cast("string").alias("key"), encode(batch).alias("value"), "city", "window_start"
        )
        sink.write_batch(messages, paths.topic, batch_id)
        if watch:
            watch(batch, batch_id)
        batch.unpersist()

    writer = (
        summaries.writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    read.query = writer.start()
    return read.query


LATE_SCHEMA = "stream string, run_id string, late_rows long"


@dataclass
class LateRows:
    """Counts the rows that one run drops because their window had closed.

    Spark's own metric counts them after it has combined the rows of a city
    and window. Here they are what remains of the rows read after those in
    emitted windows and those that joined the open ones.
    """

    spark: SparkSession
    stream: str
    paths: SummaryStreamPaths

    def __post_init__(self) -> None:
        self.read = RowsRead()
        self.open_before = rows_in_open_windows(self.spark, self.paths.checkpoint)

    def record(self) -> int:
        """Append the ended run's count to the metrics table."""
        self.read.note()
        late = 0
        if self.read.by_batch:
            emitted_rows = (
                sink.read_or_empty(self.spark, self.paths.summaries, summary_schema(self.stream) + ", batch int")
                .where(F.col("batch") >= min(self.read.by_batch))
                .agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
            )
            joined = rows_in_open_windows(self.spark, self.paths.checkpoint) - self.open_before
            late = sum(self.read.by_batch.values()) - emitted_rows - joined
        row = self.spark.createDataFrame([(self.stream, str(self.read.query.runId), late)], LATE_SCHEMA)
        sink.append(row, self.paths.metrics)
        return late


def run_summary_stream(
    spark: SparkSession,
    raw: DataFrame,
    stream: str,
    paths: SummaryStreamPaths,
    delay_minutes: int = 10,
) -> DataFrame:
    """Drain the available input, record late rows, and return every
    window the stream has emitted so far."""
    late = LateRows(spark, stream, paths)
    start_summary_stream(raw, stream, paths, delay_minutes, read=late.read).awaitTermination()
    late.record()
    return emitted(spark, paths, stream)


def emitted(spark: SparkSession, paths: SummaryStreamPaths, stream: str) -> DataFrame:
    columns = summarize.WEATHER_SUMMARY_COLUMNS if stream == WEATHER else summarize.AIR_SUMMARY_COLUMNS
    return sink.read_or_empty(spark, paths.summaries, summary_schema(stream)).select(*columns)


def summary_schema(stream: str) -> str:
    common = "window_start timestamp, window_end timestamp, city string, n bigint, "
    if stream == WEATHER:
        return common + (
            "country string, state string, neighbourhood string, temperature double, "
            "feels_like_temp double, wind_speed double, humidity int, pressure int, cloud_cover int, "
            "visibility int, lat double, lon double, created_at timestamp_ntz"
        )
    return common + (
        "co double, no double, no2 double, o3 double, so2 double, pm2_5 double, pm10 double, "
        "nh3 double, aqi double, lat double, lon double, created_at timestamp_ntz, country string"
    )
