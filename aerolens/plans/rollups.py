"""Dashboards and rankings over scored city windows.

All of them start from the window summaries (one row per city and
2-minute window), so their input grows with cities and time, not with raw
message volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.functions import aqi as aqi_fn
from aerolens.functions.clock import utc_date, utc_hour
from aerolens.functions.numeric import correlation
from aerolens.operators import score
from aerolens.operators.quantiles import histogram, percentiles_from_histogram
from aerolens.plans import air, weather
from aerolens.operators.plan import with_json


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Air summary rows with ``score``, the window's AQI score."""
    summary = air.air_summary(spark, base_dir)
    return summary.withColumn(
        "score", aqi_fn.aqi_score(F.col("pm2_5"), F.col("pm10"), F.col("no2"), F.col("o3"))
    )


def city_daily_air_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily air-quality rollup per city from scored 2-minute windows."""
    df = _scored(spark, base_dir).where(F.col("city").isNotNull())
    return df.groupBy("city", utc_date(F.col("window_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("n").alias("readings"),
        F.avg("score").alias("mean_aqi"),
        F.max("score").alias("max_aqi"),
        F.avg("pm2_5").alias("mean_pm2_5"),
        F.max("pm2_5").alias("max_pm2_5"),
    )


def country_window_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and window: cities reporting, readings, mean and worst score."""
    df = _scored(spark, base_dir).where(F.col("city").isNotNull() & F.col("country").isNotNull())
    # A city has one summary row per window, so counting rows counts
    # distinct cities without the extra shuffle of a distinct aggregate.
    return df.groupBy("country", "window_start").agg(
        F.count("city").alias("cities"),
        F.sum("n").alias("readings"),
        F.avg("score").alias("mean_aqi"),
        F.max("score").alias("max_aqi"),
    )


def aqi_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, city windows in each AQI band and their share of the day."""
    df = _scored(spark, base_dir).where(F.col("city").isNotNull())
    counts = df.groupBy(
        utc_date(F.col("window_start")).alias("day"), aqi_fn.band_name(F.col("score")).alias("band")
    ).agg(F.count(F.lit(1)).alias("windows"))
    day_total = F.sum("windows").over(Window.partitionBy("day"))
    return counts.select("day", "band", "windows", (F.col("windows") / day_total).alias("share"))


def worst_cities_daily(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top-k cities per UTC day by their worst window score."""
    df = _scored(spark, base_dir).where(F.col("city").isNotNull() & F.col("score").isNotNull())
    per_city = df.groupBy(utc_date(F.col("window_start")).alias("day"), "city").agg(
        F.max("score").alias("max_aqi")
    )
    w = Window.partitionBy("day").orderBy(F.col("max_aqi").desc(), F.col("city").asc())
    ranked = per_city.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "city", "max_aqi")


def dominant_pollutant(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each city window, the pollutant whose sub-index sets the score."""
    df = air.air_summary(spark, base_dir)
    idx = aqi_fn.sub_indices(F.col("pm2_5"), F.col("pm10"), F.col("no2"), F.col("o3"))
    return df.select(
        "city",
        "window_start",
        aqi_fn.dominant(idx).alias("dominant"),
        F.greatest(*idx).alias("aqi"),
    )


def country_aqi_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and UTC day, exact nearest-rank median and 90th percentile."""
    df = _scored(spark, base_dir).where(
        F.col("city").isNotNull() & F.col("country").isNotNull() & F.col("score").isNotNull()
    )
    scores = histogram(df.withColumn("day", utc_date(F.col("window_start"))), ["country", "day"], "score")
    return percentiles_from_histogram(scores, ["country", "day"], "score", {"p50": 50, "p90": 90}).withColumnRenamed(
        "count", "scores"
    )


def city_rank_in_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities ranked within each country and day by mean window score."""
    df = _scored(spark, base_dir).where(
        F.col("city").isNotNull() & F.col("country").isNotNull() & F.col("score").isNotNull()
    )
    means = df.groupBy(utc_date(F.col("window_start")).alias("day"), "country", "city").agg(
        F.avg("score").alias("mean_aqi")
    )
    w = Window.partitionBy("day", "country").orderBy(F.col("mean_aqi").desc())
    return means.select("day", "country", "city", "mean_aqi", F.rank().over(w).alias("rank"))


def weather_air_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather and air summaries of the same city and window side by side."""
    w = weather.weather_summary(spark, base_dir).where(F.col("city").isNotNull()).select(
        "city", "window_start", F.col("n").alias("weather_n"), "temperature", "humidity", "wind_speed"
    )
    a = _scored(spark, base_dir).where(F.col("city").isNotNull()).select(
        "city", "window_start", F.col("n").alias("air_n"), "pm2_5", "no2", F.col("score").alias("aqi")
    )
    joined = w.join(a, on=["city", "window_start"], how="inner")
    return joined.select(
        "city", "window_start", "weather_n", "air_n", "temperature", "humidity", "wind_speed",
        "pm2_5", "no2", "aqi",
    )


def wind_pm_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, Pearson correlation of wind speed and PM2.5 over matched windows."""
    return wind_pm_correlations(weather_air_window_join(spark, base_dir))


def wind_pm_correlations(windows: DataFrame) -> DataFrame:
    """``wind_pm_correlation`` of matched windows (city, wind_speed, pm2_5)."""
    df = windows.where(F.col("wind_speed").isNotNull() & F.col("pm2_5").isNotNull())
    agg = df.groupBy("city").agg(F.count(F.lit(1)).alias("pairs"), correlation("wind_speed", "pm2_5").alias("r"))
    return agg.select("city", "pairs", F.when(F.col("pairs") >= 3, F.col("r")).alias("correlation"))


def city_hourly_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly weather rollup per city from the 2-minute summaries."""
    df = weather.weather_summary(spark, base_dir)
    return df.groupBy("city", utc_hour(F.col("window_start")).alias("hour")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("n").alias("readings"),
        F.avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg(F.col("humidity").cast("double")).alias("mean_humidity"),
    )


def city_daily_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and UTC day, weather and air quality side by side."""
    w = (
        weather.weather_summary(spark, base_dir)
        .where(F.col("city").isNotNull())
        .groupBy("city", utc_date(F.col("window_start")).alias("day"))
        .agg(F.count(F.lit(1)).alias("weather_windows"), F.avg("temperature").alias("mean_temperature"))
    )
    a = (
        _scored(spark, base_dir)
        .where(F.col("city").isNotNull())
        .groupBy("city", utc_date(F.col("window_start")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("air_windows"),
            F.avg("score").alias("mean_aqi"),
            F.max("score").alias("max_aqi"),
        )
    )
    joined = w.join(a, on=["city", "day"], how="full_outer")
    return joined.select(
        "city",
        "day",
        F.coalesce("weather_windows", F.lit(0)).alias("weather_windows"),
        F.coalesce("air_windows", F.lit(0)).alias("air_windows"),
        "mean_temperature",
        "mean_aqi",
        "max_aqi",
    )


def city_latest_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current conditions per city: the latest aggregated weather message and
    the latest scored air message, side by side for a dashboard snapshot.

    "Latest" is the largest seq per city, picked with ``max_by`` so each
    side is one aggregation that combines map-side.
    """
    from aerolens.functions.payload import STRING, Doc
    from aerolens.sources.tables import read_table

    def decoded(table: str):
        df = with_json(read_table(spark, base_dir, table), "value")
        doc = Doc(F.col("doc"), F.col("value"))
        city_ok = doc.is_object() & (doc.kind("$.city") == STRING)
        picked = df.where(city_ok).withColumn("city", doc.string("$.city"))
        return picked.where(F.col("city") != F.lit("Unknown")), doc

    w, wdoc = decoded("weather_summaries")
    w_latest = w.groupBy("city").agg(
        F.max_by(
            F.struct(
                F.col("seq").alias("weather_seq"),
                wdoc.number("$.temperature").alias("temperature"),
                wdoc.number("$.humidity").try_cast("int").alias("humidity"),
                F.col("ingest_ts").alias("w_ts"),
            ),
            F.col("seq"),
        ).alias("w")
    ).select("city", "w.*")
    a, adoc = decoded("air_summaries")
    score = aqi_fn.aqi_score(*[adoc.number(f"$.{p}") for p in ("pm2_5", "pm10", "no2", "o3")])
    a_latest = a.groupBy("city").agg(
        F.max_by(
            F.struct(F.col("seq").alias("air_seq"), score.alias("aqi"), F.col("ingest_ts").alias("a_ts")),
            F.col("seq"),
        ).alias("a")
    ).select("city", "a.*")
    both = w_latest.join(a_latest, on="city", how="full_outer")
    return both.select(
        "city", "weather_seq", "temperature", "humidity", "air_seq", "aqi",
        F.greatest("w_ts", "a_ts").alias("as_of"),
    )


def city_weather_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and UTC day, the hottest and the coldest 2-minute window with
    their temperatures, for heat and frost alerting.

    Ties go to the earlier window. Sentinel ('Unknown') and NULL cities are
    left out.
    """
    df = weather.weather_summary(spark, base_dir).where(
        F.col("city").isNotNull() & (F.col("city") != F.lit("Unknown"))
    )
    day = utc_date(F.col("window_start")).alias("day")
    hot = F.struct(F.col("temperature"), (-F.unix_micros("window_start")).alias("t"), F.col("window_start"))
    cold = F.struct((-F.col("temperature")).alias("neg"), (-F.unix_micros("window_start")).alias("t"),
                    F.col("window_start"), F.col("temperature"))
    agg = df.groupBy("city", day).agg(
        F.count(F.lit(1)).alias("windows"), F.max(hot).alias("hot"), F.max(cold).alias("cold")
    )
    return agg.select(
        "city", "day", "windows",
        F.col("hot.window_start").alias("hottest_window"), F.col("hot.temperature").alias("max_temperature"),
        F.col("cold.window_start").alias("coldest_window"), F.col("cold.temperature").alias("min_temperature"),
    )


# --- The same rollups stated in DuckDB SQL over the air summary statement. ---

_SQL_SCORED = f"""
SELECT *, {aqi_fn.sql_aqi_score("pm2_5", "pm10", "no2", "o3")} AS score,
       CAST(window_start AS DATE) AS day
FROM ({air.AIR_SUMMARY_SQL})
"""

_SQL_BAND = (
    "CASE WHEN score IS NULL THEN 'unknown' WHEN score <= 50 THEN 'good' WHEN score <= 100 THEN 'moderate' "
    "WHEN score <= 150 THEN 'unhealthy_sensitive' WHEN score <= 200 THEN 'unhealthy' "
    "WHEN score <= 300 THEN 'very_unhealthy' ELSE 'hazardous' END"
)

# Daily air rollup per city, in DuckDB SQL.
CITY_DAILY_AIR_SQL = f"""
SELECT city, day, count(*) AS windows, sum(n) AS readings, avg(score) AS mean_aqi, max(score) AS max_aqi,
       avg(pm2_5) AS mean_pm2_5, max(pm2_5) AS max_pm2_5
FROM ({_SQL_SCORED}) WHERE city IS NOT NULL GROUP BY city, day
"""

# Per country and window: cities, readings, mean and worst score, in DuckDB SQL.
COUNTRY_WINDOW_SQL = f"""
SELECT country, window_start, count(DISTINCT city) AS cities, sum(n) AS readings,
       avg(score) AS mean_aqi, max(score) AS max_aqi
FROM ({_SQL_SCORED}) WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY country, window_start
"""

# City windows per day and band with their share, in DuckDB SQL.
BAND_COUNTS_SQL = f"""
SELECT day, band, count(*) AS windows, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM (SELECT day, {_SQL_BAND} AS band FROM ({_SQL_SCORED}) WHERE city IS NOT NULL)
GROUP BY day, band
"""

# Top-10 cities per day by worst window score, in DuckDB SQL.
WORST_CITIES_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, city, max_aqi FROM (
  SELECT day, city, max_aqi, row_number() OVER (PARTITION BY day ORDER BY max_aqi DESC, city) AS rank
  FROM (SELECT day, city, max(score) AS max_aqi FROM ({_SQL_SCORED})
        WHERE city IS NOT NULL AND score IS NOT NULL GROUP BY day, city))
WHERE rank <= 10
"""

# Nearest-rank median and 90th percentile per country and day, in DuckDB SQL.
COUNTRY_PERCENTILES_SQL = f"""
WITH s AS (
  SELECT country, day, score,
         row_number() OVER (PARTITION BY country, day ORDER BY score) AS r,
         count(*) OVER (PARTITION BY country, day) AS scores
  FROM ({_SQL_SCORED}) WHERE city IS NOT NULL AND country IS NOT NULL AND score IS NOT NULL)
SELECT country, day, max(scores) AS scores,
       max(score) FILTER (WHERE r = (scores + 1) // 2) AS p50,
       max(score) FILTER (WHERE r = (9 * scores + 9) // 10) AS p90
FROM s GROUP BY country, day
"""

# The pollutant driving each city window's score, in DuckDB SQL.
DOMINANT_SQL = f"""
WITH i AS (
  SELECT city, window_start,
    {aqi_fn.sql_sub_index("pm2_5", aqi_fn.PM25_BANDS)} AS a,
    {aqi_fn.sql_sub_index("pm10", aqi_fn.PM10_BANDS)} AS b,
    {aqi_fn.sql_sub_index(f"(no2 * {aqi_fn.MOLAR_VOLUME!r} / {float(aqi_fn.NO2_WEIGHT)!r})", aqi_fn.NO2_BANDS)} AS c,
    {aqi_fn.sql_sub_index(f"(o3 * {aqi_fn.MOLAR_VOLUME!r} / {float(aqi_fn.O3_WEIGHT)!r})", aqi_fn.O3_BANDS)} AS d
  FROM ({air.AIR_SUMMARY_SQL}))
SELECT city, window_start,
  CASE WHEN greatest(a, b, c, d) IS NULL THEN NULL WHEN a = greatest(a, b, c, d) THEN 'pm2_5'
       WHEN b = greatest(a, b, c, d) THEN 'pm10' WHEN c = greatest(a, b, c, d) THEN 'no2' ELSE 'o3' END AS dominant,
  greatest(a, b, c, d) AS aqi
FROM i
"""

_SQL_WEATHER = weather.WEATHER_SUMMARY_SQL

# Weather and air summaries of the same city and window, in DuckDB SQL.
WINDOW_JOIN_SQL = f"""
SELECT w.city, w.window_start, w.n AS weather_n, a.n AS air_n, w.temperature, w.humidity, w.wind_speed,
       a.pm2_5, a.no2, a.score AS aqi
FROM ({_SQL_WEATHER}) w JOIN ({_SQL_SCORED}) a ON w.city = a.city AND w.window_start = a.window_start
"""

# Correlation of wind speed and PM2.5 per city over matched windows, in DuckDB SQL.
WIND_PM_SQL = f"""
SELECT city, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND stddev_samp(wind_speed) > 0 AND stddev_samp(pm2_5) > 0
            THEN corr(wind_speed, pm2_5) END AS correlation
FROM ({WINDOW_JOIN_SQL}) WHERE wind_speed IS NOT NULL AND pm2_5 IS NOT NULL GROUP BY city
"""

# Weather and air per city and day side by side, in DuckDB SQL.
DAILY_DASHBOARD_SQL = f"""
WITH w AS (SELECT city, CAST(window_start AS DATE) AS day, count(*) AS weather_windows,
                  avg(temperature) AS mean_temperature
           FROM ({_SQL_WEATHER}) WHERE city IS NOT NULL GROUP BY 1, 2),
a AS (SELECT city, day, count(*) AS air_windows, avg(score) AS mean_aqi, max(score) AS max_aqi
      FROM ({_SQL_SCORED}) WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(w.city, a.city) AS city, coalesce(w.day, a.day) AS day,
       coalesce(weather_windows, 0) AS weather_windows, coalesce(air_windows, 0) AS air_windows,
       mean_temperature, mean_aqi, max_aqi
FROM w FULL OUTER JOIN a ON w.city = a.city AND w.day = a.day
"""

# Hottest and coldest window per city and day, earlier window on ties, in DuckDB SQL.
WEATHER_EXTREMES_SQL = f"""
WITH r AS (
  SELECT city, CAST(window_start AS DATE) AS day, window_start, temperature,
         row_number() OVER (PARTITION BY city, CAST(window_start AS DATE) ORDER BY temperature DESC, window_start) AS hot,
         row_number() OVER (PARTITION BY city, CAST(window_start AS DATE) ORDER BY temperature, window_start) AS cold,
         count(*) OVER (PARTITION BY city, CAST(window_start AS DATE)) AS windows
  FROM ({_SQL_WEATHER}) WHERE city IS NOT NULL AND city <> 'Unknown')
SELECT city, day, max(windows) AS windows,
       max(window_start) FILTER (WHERE hot = 1) AS hottest_window, max(temperature) FILTER (WHERE hot = 1) AS max_temperature,
       max(window_start) FILTER (WHERE cold = 1) AS coldest_window, max(temperature) FILTER (WHERE cold = 1) AS min_temperature
FROM r GROUP BY city, day
"""

# Cities ranked within country and day by mean window score, in DuckDB SQL.
RANK_IN_COUNTRY_SQL = f"""
WITH m AS (SELECT day, country, city, avg(score) AS mean_aqi FROM ({_SQL_SCORED})
           WHERE city IS NOT NULL AND country IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2, 3)
SELECT day, country, city, mean_aqi,
       CAST(rank() OVER (PARTITION BY day, country ORDER BY mean_aqi DESC) AS INTEGER) AS rank
FROM m
"""

# Latest weather and scored air message per city, side by side, in DuckDB SQL.
LATEST_CONDITIONS_SQL = f"""
WITH w AS (
  SELECT json_extract_string(value, '$.city') AS city,
         arg_max(struct_pack(seq := seq, v := value, t := ingest_ts), seq) AS last
  FROM weather_summaries
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' AND json_type(value, '$.city') = 'VARCHAR'
             ELSE false END AND json_extract_string(value, '$.city') <> 'Unknown'
  GROUP BY 1),
a AS (
  SELECT json_extract_string(value, '$.city') AS city,
         arg_max(struct_pack(seq := seq, v := value, t := ingest_ts), seq) AS last
  FROM air_summaries
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' AND json_type(value, '$.city') = 'VARCHAR'
             ELSE false END AND json_extract_string(value, '$.city') <> 'Unknown'
  GROUP BY 1),
an AS (
  SELECT city, last.seq AS air_seq, last.t AS a_ts,
         {aqi_fn.sql_aqi_score(*[f"(CASE WHEN json_type(last.v, '$.{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(last.v, '$.{p}') AS DOUBLE) END)" for p in ("pm2_5", "pm10", "no2", "o3")])} AS aqi
  FROM a),
wn AS (
  SELECT city, last.seq AS weather_seq, last.t AS w_ts,
         CASE WHEN json_type(last.v, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(last.v, '$.temperature') AS DOUBLE) END AS temperature,
         CASE WHEN json_type(last.v, '$.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(trunc(CAST(json_extract_string(last.v, '$.humidity') AS DOUBLE)) AS INTEGER) END AS humidity
  FROM w)
SELECT coalesce(wn.city, an.city) AS city, weather_seq, temperature, humidity, air_seq, aqi,
       CASE WHEN w_ts IS NULL THEN a_ts WHEN a_ts IS NULL THEN w_ts ELSE greatest(w_ts, a_ts) END AS as_of
FROM wn FULL OUTER JOIN an ON wn.city = an.city
"""
