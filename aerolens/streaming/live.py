"""Live deployment of the summary streams between Kafka topics.

Raw weather and air topics are read from Kafka, summarized per city and
2-minute window as in the file-based jobs, and each closed window is
published as a flat JSON message on the aggregated topics. Each stream has
its own checkpoint under ``checkpoint_root``; the job runs until either
stream fails. Requires the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators import parse, serving
from aerolens.sources.kafka import read_topic_stream, write_topic
from aerolens.streaming.summaries import AIR, WEATHER, summary_frame
from aerolens.streaming.taps import console_tap


@dataclass(frozen=True)
class Topics:
    """Topic names, configured once."""

    raw_weather: str = "weather-topic"
    raw_air: str = "aqi_topic_producer"
    aggregated_weather: str = "aggregated-weather-topic"
    aggregated_air: str = "aggregated_aqi_producer"


def run_live(
    spark: SparkSession,
    bootstrap_servers: str,
    checkpoint_root: str,
    topics: Topics = Topics(),
    delay_minutes: int = 10,
    trigger_seconds: int = 30,
    tap: bool = False,
) -> None:
    """Start both summary streams and block until one of them stops. With
    ``tap`` the parsed messages and the windows are printed as they flow."""
    plan = {
        WEATHER: (topics.raw_weather, topics.aggregated_weather, serving.encode_weather),
        AIR: (topics.raw_air, topics.aggregated_air, serving.encode_air),
    }
    queries = []
    for stream, (source, target, encode) in plan.items():
        raw = read_topic_stream(spark, bootstrap_servers, source)
        summaries = summary_frame(raw, stream, delay_minutes)

        def publish(batch: DataFrame, batch_id: int, encode=encode, target=target) -> None:
            messages = batch.select(F.lit(None).cast("string").alias("key"), encode(batch).alias("value"))
            write_topic(messages, bootstrap_servers, target)

        queries.append(
            summaries.writeStream.outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/live/{stream}")
            .trigger(processingTime=f"{trigger_seconds} seconds")
            .foreachBatch(publish)
            .queryName(f"{stream}_summaries")
            .start()
        )
        if tap:
            parsed = parse.weather_rows(raw) if stream == WEATHER else parse.air_rows(raw)
            queries.append(console_tap(parsed, f"parsed {stream}"))
            queries.append(console_tap(summaries, f"aggregated {stream}"))
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
