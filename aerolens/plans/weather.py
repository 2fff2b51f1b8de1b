"""Weather jobs over the raw weather topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.operators import parse, summarize
from aerolens.sources.tables import read_table


def weather_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed weather rows, one per raw message, with sentinels for malformed ones."""
    return parse.weather_rows(read_table(spark, base_dir, "weather_messages"))


def weather_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather summary per city and 2-minute ingest window."""
    rows = weather_parse(spark, base_dir)
    return summarize.weather_summary(rows).select(*summarize.WEATHER_SUMMARY_COLUMNS)


def weather_summary_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather summary per city over 2-minute windows of the provider's UTC
    observation time ``dt`` instead of ingest time."""
    from pyspark.sql import functions as F

    rows = parse.weather_rows(read_table(spark, base_dir, "weather_messages"), observed=True)
    good = rows.where(F.col("parse_error").isNull() & F.col("observed_at").isNotNull())
    out = summarize.weather_summary(good, time_col="observed_at")
    return out.select(
        "city", "window_start", "window_end", "n", "temperature", "feels_like_temp", "wind_speed",
        "humidity", "pressure", "country",
    )


_SQL_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _sql_int_field(path: str, name: str) -> str:
    kind = f"json_type(value, '{path}')"
    text = f"json_extract_string(value, '{path}')"
    return (
        f"CASE WHEN bad THEN 0 WHEN {kind} IS NULL THEN 0 "
        f"WHEN {kind} IN {_SQL_NUM} THEN TRY_CAST(trunc(CAST({text} AS DOUBLE)) AS INTEGER) "
        f"ELSE TRY_CAST(trim({text}) AS INTEGER) END AS {name}"
    )


def _sql_ok_int(path: str) -> str:
    kind = f"json_type(value, '{path}')"
    return (
        f"({kind} IS NULL OR {kind} IN {_SQL_NUM} OR ({kind} = 'VARCHAR' AND "
        f"regexp_full_match(json_extract_string(value, '{path}'), '[[:space:]]*[+-]?[0-9]+[[:space:]]*')))"
    )


def _sql_text(path: str, name: str) -> str:
    return (
        f"CASE WHEN bad THEN 'Unknown' WHEN json_type(value, '{path}') IS NULL THEN 'Unknown' "
        f"ELSE json_extract_string(value, '{path}') END AS {name}"
    )


# Typed weather rows from raw messages, stated in DuckDB SQL.
WEATHER_ROWS_SQL = f"""
WITH src AS (
  SELECT seq, ingest_ts, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj
  FROM weather_messages
), flagged AS (
  SELECT *, NOT coalesce(CASE WHEN obj THEN (
      coalesce(json_type(value, '$.main'), 'OBJECT') = 'OBJECT'
      AND coalesce(json_type(value, '$.wind'), 'OBJECT') = 'OBJECT'
      AND coalesce(json_type(value, '$.clouds'), 'OBJECT') = 'OBJECT'
      AND coalesce(json_type(value, '$.coord'), 'OBJECT') = 'OBJECT'
      AND (json_type(value, '$.main.temp') IS NULL OR json_type(value, '$.main.temp') IN {_SQL_NUM})
      AND (json_type(value, '$.main.feels_like') IS NULL OR json_type(value, '$.main.feels_like') IN {_SQL_NUM})
      AND (json_type(value, '$.wind.speed') IS NULL OR json_type(value, '$.wind.speed') IN {_SQL_NUM})
      AND {_sql_ok_int("$.main.humidity")} AND {_sql_ok_int("$.main.pressure")}
      AND {_sql_ok_int("$.clouds.all")} AND {_sql_ok_int("$.visibility")}) ELSE false END, false) AS bad
  FROM src
)
SELECT seq, ingest_ts,
  {_sql_text("$.country", "country")}, {_sql_text("$.state", "state")},
  CASE WHEN bad THEN 'Unknown' WHEN json_type(value, '$.city') IS NOT NULL THEN json_extract_string(value, '$.city')
       WHEN json_type(value, '$.name') IS NOT NULL THEN json_extract_string(value, '$.name') ELSE 'Unknown' END AS city,
  {_sql_text("$.neighbourhood", "neighbourhood")},
  CASE WHEN bad THEN 0.0 ELSE CAST(printf('%.2f',
       coalesce(CAST(json_extract_string(value, '$.main.temp') AS DOUBLE), 273.15) - 273.15) AS DOUBLE) END AS temperature,
  CASE WHEN bad THEN 0.0 ELSE CAST(printf('%.2f',
       coalesce(CAST(json_extract_string(value, '$.main.feels_like') AS DOUBLE), 273.15) - 273.15) AS DOUBLE) END
       AS feels_like_temp,
  CASE WHEN bad THEN 0.0 ELSE CAST(printf('%.2f',
       coalesce(CAST(json_extract_string(value, '$.wind.speed') AS DOUBLE), 0.0)) AS DOUBLE) END AS wind_speed,
  {_sql_int_field("$.main.humidity", "humidity")}, {_sql_int_field("$.main.pressure", "pressure")},
  {_sql_int_field("$.clouds.all", "cloud_cover")}, {_sql_int_field("$.visibility", "visibility")},
  CASE WHEN bad THEN 0.0 WHEN json_type(value, '$.coord.lat') IS NULL THEN 0.0
       ELSE TRY_CAST(json_extract_string(value, '$.coord.lat') AS DOUBLE) END AS lat,
  CASE WHEN bad THEN 0.0 WHEN json_type(value, '$.coord.lon') IS NULL THEN 0.0
       ELSE TRY_CAST(json_extract_string(value, '$.coord.lon') AS DOUBLE) END AS lon,
  CASE WHEN bad THEN NULL ELSE TRY_STRPTIME(json_extract_string(value, '$.created_at'), '%Y-%m-%d %H:%M:%S') END
       AS created_at,
  CASE WHEN bad THEN substr(value, 1, 100) END AS parse_error
FROM flagged
"""

_SQL_WMEAN = "CAST(printf('%.2f', sum(CAST(CAST({c} AS FLOAT) AS DOUBLE)) / count(*)) AS DOUBLE) AS {c}"
_SQL_IMEAN = "TRY_CAST(trunc(sum({c}) / count(*)) AS INTEGER) AS {c}"

# Weather summary per city and 2-minute window, in DuckDB SQL.
WEATHER_SUMMARY_SQL = f"""
WITH rows AS ({WEATHER_ROWS_SQL}),
g AS (
  SELECT make_timestamp((epoch_us(ingest_ts) // 120000000) * 120000000) AS window_start,
         make_timestamp((epoch_us(ingest_ts) // 120000000) * 120000000 + 120000000) AS window_end,
         city, count(*) AS n,
         arg_min(struct_pack(country := country, state := state, neighbourhood := neighbourhood,
                             lat := lat, lon := lon), seq) AS first,
         {", ".join(_SQL_WMEAN.format(c=c) for c in ("temperature", "feels_like_temp", "wind_speed"))},
         {", ".join(_SQL_IMEAN.format(c=c) for c in ("humidity", "pressure", "cloud_cover", "visibility"))},
         arg_max(created_at, seq) FILTER (WHERE created_at IS NOT NULL) AS created_at
  FROM rows GROUP BY 1, 2, city)
SELECT window_start, window_end, city, n, first.country AS country, first.state AS state,
       first.neighbourhood AS neighbourhood, temperature, feels_like_temp, wind_speed, humidity, pressure,
       cloud_cover, visibility, first.lat AS lat, first.lon AS lon, created_at
FROM g
"""

# Hourly weather rollup per city, in DuckDB SQL.
HOURLY_WEATHER_SQL = f"""
SELECT city, make_timestamp((epoch_us(window_start) // 3600000000) * 3600000000) AS hour,
       count(*) AS windows, sum(n) AS readings, avg(temperature) AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(CAST(humidity AS DOUBLE)) AS mean_humidity
FROM ({WEATHER_SUMMARY_SQL}) GROUP BY 1, 2
"""

# Typed weather rows in the job's column order, in DuckDB SQL.
WEATHER_PARSE_SQL = f"""
SELECT seq, ingest_ts, country, state, city, neighbourhood, temperature, feels_like_temp, wind_speed,
       humidity, pressure, cloud_cover, visibility, lat, lon, created_at, parse_error
FROM ({WEATHER_ROWS_SQL})
"""

# Weather summary over 2-minute windows of the payload's dt, in DuckDB SQL.
EVENT_TIME_SUMMARY_SQL = f"""
WITH rows AS (
  SELECT r.*, CASE WHEN r.parse_error IS NULL
                   THEN TRY_CAST(TRY_CAST(json_extract_string(m.value, '$.dt') AS DOUBLE) AS BIGINT) END AS dt
  FROM ({WEATHER_ROWS_SQL}) r JOIN weather_messages m USING (seq)
  WHERE CASE WHEN r.parse_error IS NULL AND json_type(m.value, '$.dt') IN {_SQL_NUM}
             THEN CAST(json_extract_string(m.value, '$.dt') AS DOUBLE)
                  = floor(CAST(json_extract_string(m.value, '$.dt') AS DOUBLE))
             ELSE false END)
SELECT city, make_timestamp((dt // 120) * 120000000) AS window_start,
       make_timestamp((dt // 120) * 120000000 + 120000000) AS window_end, count(*) AS n,
       {", ".join(_SQL_WMEAN.format(c=c) for c in ("temperature", "feels_like_temp", "wind_speed"))},
       {", ".join(_SQL_IMEAN.format(c=c) for c in ("humidity", "pressure"))},
       arg_min(struct_pack(c := country), seq).c AS country
FROM rows GROUP BY city, dt // 120
"""
