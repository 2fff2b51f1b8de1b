"""Readings of one topic in the light of another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.clock import seconds_between
from aerolens.operators.asof import latest_before
from aerolens.plans import air, weather


def air_with_latest_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each air reading with the latest weather known for its city by then.

    Malformed readings and those without a city take no part, on either side.
    ``weather_age_seconds`` tells how old the weather was; it is NULL, like the
    weather, if the city had none yet.
    """
    def good(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.where(F.col("parse_error").isNull() & F.col("city").isNotNull()).select("seq", "city", "ingest_ts", *columns)

    readings = good(air.air_parse(spark, base_dir), "pm2_5")
    known = good(weather.weather_parse(spark, base_dir), "temperature", "humidity", "wind_speed")
    return latest_before(readings, known, ["city"], "ingest_ts", "seq", "weather").select(
        "seq", "city", "ingest_ts", "pm2_5", F.col("weather.seq").alias("weather_seq"),
        seconds_between(F.col("ingest_ts"), F.col("weather.ingest_ts")).alias("weather_age_seconds"),
        "weather.temperature", "weather.humidity", "weather.wind_speed",
    )


# Each air reading with the latest earlier weather of its city, in DuckDB SQL.
LATEST_WEATHER_SQL = f"""
WITH w AS (
  SELECT city, ingest_ts, arg_max(struct_pack(seq, temperature, humidity, wind_speed), seq) AS r
  FROM ({weather.WEATHER_PARSE_SQL}) WHERE parse_error IS NULL AND city IS NOT NULL GROUP BY city, ingest_ts),
a AS (SELECT seq, city, ingest_ts, pm2_5 FROM ({air.AIR_PARSE_SQL}) WHERE parse_error IS NULL AND city IS NOT NULL)
SELECT a.seq, a.city, a.ingest_ts, a.pm2_5, w.r.seq AS weather_seq,
       (epoch_us(a.ingest_ts) - epoch_us(w.ingest_ts)) / 1000000.0 AS weather_age_seconds,
       w.r.temperature AS temperature, w.r.humidity AS humidity, w.r.wind_speed AS wind_speed
FROM a ASOF LEFT JOIN w ON a.city = w.city AND a.ingest_ts >= w.ingest_ts
"""
