"""Command-line runner: one job over a folder of tables, result written out.

    python -m aerolens JOB TABLES_DIR OUTPUT [--format parquet] [--param key=value ...]
    spark-submit --py-files aerolens.zip run_aerolens.py JOB TABLES_DIR OUTPUT
    python -m aerolens live KAFKA_SERVERS CHECKPOINTS [--tap]
    python -m aerolens load TABLES_DIR JDBC_URL [--user NAME] [--driver CLASS]

Session settings (master, shuffle partitions, ``spark.checkpoint.dir``)
come from ``spark-submit`` or the environment; the runner only adds a
name for the application.
"""

from __future__ import annotations

import argparse
import ast
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aerolens.plans import (
    air, alerts, archive, catalog, collect, context, drift, episodes, fallback, feed, maps, models, percentiles, rollups,
    series, serving, streams, topics, weather,
)
from aerolens.sinks import jdbc
from aerolens.streaming.live import run_live

# Environment variable holding the password of the serving database.
DATABASE_PASSWORD_ENV = "AEROLENS_DATABASE_PASSWORD"

JOBS: dict[str, Callable[..., DataFrame]] = {
    f.__name__: f
    for f in [
        air.air_parse, air.air_summary, air.city_window_aqi, air.aqi_sub_indices, air.aqi_score,
        air.air_summary_deduped, air.air_summary_by_city_country, air.air_sliding_mean,
        air.provider_category_agreement, air.pm25_outliers, air.approx_pm25_quantiles,
        weather.weather_parse, weather.weather_summary, weather.weather_summary_event_time,
        rollups.city_daily_air_rollup, rollups.country_window_rollup, rollups.aqi_band_counts,
        rollups.worst_cities_daily, rollups.dominant_pollutant, rollups.country_aqi_percentiles,
        rollups.city_rank_in_country, rollups.weather_air_window_join, rollups.wind_pm_correlation,
        rollups.city_hourly_weather, rollups.city_daily_dashboard, rollups.city_latest_conditions,
        rollups.city_weather_extremes,
        series.reading_gaps, series.aqi_band_transitions, series.exceedance_streaks,
        series.moving_average_aqi, series.temperature_gap_fill, series.city_reporting_sessions,
        topics.dedup_redeliveries, topics.late_arrivals, topics.key_skew_profile,
        topics.approx_distinct_cities, topics.approx_heavy_hitter_cities, topics.created_at_quality,
        topics.payload_key_census, topics.ingest_lag_stats, topics.parse_quarantine,
        topics.reading_range_validation, topics.city_stratified_sample,
        catalog.location_catalog_load, catalog.city_name_collisions, catalog.catalog_duplicates,
        catalog.stale_cities, catalog.label_mismatch, catalog.provider_name_mismatch,
        collect.weather_lookup, collect.air_lookup, collect.collect_readings, collect.collect_readings_replay,
        collect.catalog_sweep,
        collect.sweep_completeness, collect.lookup_failures, collect.sweep_timing,
        serving.load_weather_serving, serving.load_air_serving, serving.air_serving_dedup_load,
        serving.weather_end_to_end, serving.air_quality_end_to_end, serving.air_summary_backfill,
        serving.aqi_window_upsert, serving.summary_publish, serving.serving_tables_load,
        serving.serving_table_reconcile, archive.serving_table_archive, fallback.air_fallback_nearest,
        streams.weather_summary_stream, streams.air_summary_stream, streams.summary_streams_entry,
        streams.air_serving_stream, streams.weather_serving_stream, streams.weather_air_stream_join,
        streams.raw_stream_scan, streams.collect_readings_stream,
        streams.live_streams_with_taps, episodes.pollution_episodes,
        models.provider_category_model, models.aqi_forecast, models.city_pollution_clusters,
        alerts.silent_city_alerts, feed.provider_feed, context.air_with_latest_weather,
        percentiles.pm25_range_percentiles, maps.pollution_map, drift.pm25_follows_neighbour,
        drift.pm25_level_shifts, drift.wind_drop_pm25_rise,
        topics.late_row_report, serving.lookups_to_serving,
    ]
}


def _param(text: str) -> tuple[str, object]:
    key, _, raw = text.partition("=")
    try:
        value = ast.literal_eval(raw)
    except (ValueError, SyntaxError):
        value = raw
    return key, value


def live(argv: list[str]) -> None:
    """Run the summary streams between Kafka topics until one stops."""
    parser = argparse.ArgumentParser(prog="aerolens live", description="Summarize the raw Kafka topics as they flow.")
    parser.add_argument("servers", help="Kafka bootstrap servers")
    parser.add_argument("checkpoints", help="shared folder that keeps the streams' progress")
    parser.add_argument("--delay-minutes", type=int, default=10)
    parser.add_argument("--tap", action="store_true", help="print parsed messages and windows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("aerolens-live").getOrCreate()
    run_live(spark, args.servers, args.checkpoints, delay_minutes=args.delay_minutes, tap=args.tap)


def load(argv: list[str]) -> None:
    """Bring both serving tables of a database up to date, weather first."""
    parser = argparse.ArgumentParser(prog="aerolens load", description="Load new summaries into the serving database.")
    parser.add_argument("tables_dir", help="folder holding the aggregated topics")
    parser.add_argument("url", help="JDBC address of the database")
    parser.add_argument("--user")
    parser.add_argument("--driver", help="class of the JDBC driver, which must be on the classpath")
    parser.add_argument("--batch-size", type=int, default=50, help="rows of one insert")
    args = parser.parse_args(argv)
    settings = {"user": args.user, "driver": args.driver, "password": os.environ.get(DATABASE_PASSWORD_ENV)}
    append = jdbc.appender(args.url, {k: v for k, v in settings.items() if v}, args.batch_size)
    spark = SparkSession.builder.appName("aerolens-load").getOrCreate()
    serving.serving_tables_load(spark, args.tables_dir, append).show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["load"]:
        return load(argv[1:])
    if argv[:1] == ["live"]:
        return live(argv[1:])
    parser = argparse.ArgumentParser(prog="aerolens", description="Run one aerolens job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"aerolens-{args.job}").getOrCreate()
    params = dict(_param(p) for p in args.param)
    result = JOBS[args.job](spark, args.tables_dir, **params)
    result.write.mode("overwrite").format(args.format).save(args.output)
