"""Per-city time-series jobs over window summaries and raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.functions import aqi as aqi_fn
from aerolens.functions.clock import MICROS_PER_SECOND, WINDOW_SECONDS
from aerolens.operators import series
from aerolens.plans import air, weather
from aerolens.plans.rollups import _scored
from aerolens.sources.tables import read_table

WINDOW_MICROS = WINDOW_SECONDS * MICROS_PER_SECOND


def reading_gaps(spark: SparkSession, base_dir: str, min_missing: int = 30) -> DataFrame:
    """Runs of at least ``min_missing`` windows in which a city sent no air readings."""
    present = air.air_summary(spark, base_dir).where(F.col("city").isNotNull()).select("city", "window_start")
    holes = series.gaps(present, ["city"])
    return holes.where(F.col("missing") >= min_missing).select(
        "city",
        F.col("gap_first").alias("gap_start"),
        F.col("next_start").alias("gap_end"),
        F.col("missing").alias("missing_windows"),
    )


def aqi_band_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of a city's AQI band between consecutive scored windows."""
    df = _scored(spark, base_dir).where(F.col("city").isNotNull() & F.col("score").isNotNull())
    w = Window.partitionBy("city").orderBy("window_start")
    band = aqi_fn.band_name(F.col("score"))
    steps = df.select(
        "city",
        "window_start",
        band.alias("to_band"),
        F.lag(band).over(w).alias("from_band"),
        F.lag("window_start").over(w).alias("prev_start"),
    )
    gap = (F.unix_micros("window_start") - F.unix_micros("prev_start")) / F.lit(WINDOW_MICROS)
    return steps.where(F.col("from_band").isNotNull() & (F.col("from_band") != F.col("to_band"))).select(
        "city", "window_start", "from_band", "to_band", gap.cast("long").alias("gap_windows")
    )


def exceedance_streaks(spark: SparkSession, base_dir: str, threshold: float = 100.0) -> DataFrame:
    """Runs of consecutive windows whose score stays above ``threshold``."""
    df = _scored(spark, base_dir).where(
        F.col("city").isNotNull() & F.col("score").isNotNull() & (F.col("score") > F.lit(float(threshold)))
    )
    labelled = series.runs(df.select("city", "window_start", "window_end", "score"), ["city"])
    return labelled.groupBy("city", "run_id").agg(
        F.min("window_start").alias("streak_start"),
        F.max("window_end").alias("streak_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("score").alias("peak_aqi"),
    ).drop("run_id")


def moving_average_aqi(spark: SparkSession, base_dir: str, frame: int = 5) -> DataFrame:
    """Per city, mean score over each window and up to ``frame - 1`` earlier ones."""
    df = _scored(spark, base_dir).where(F.col("city").isNotNull())
    w = Window.partitionBy("city").orderBy("window_start").rowsBetween(-(frame - 1), 0)
    return df.select(
        "city",
        "window_start",
        F.col("score").alias("aqi"),
        F.avg("score").over(w).alias("moving_aqi"),
        F.count("score").over(w).cast("int").alias("frame_scores"),
    )


def temperature_gap_fill(spark: SparkSession, base_dir: str, max_missing: int = 5) -> DataFrame:
    """Window temperatures per city with short holes filled by linear interpolation."""
    df = weather.weather_summary(spark, base_dir).where(
        F.col("city").isNotNull() & (F.col("city") != F.lit("Unknown"))
    ).select("city", "window_start", "temperature")
    present = df.select("city", "window_start", "temperature", F.lit(False).alias("filled"))

    w = Window.partitionBy("city").orderBy("window_start")
    pairs = df.select(
        "city",
        F.lag("window_start").over(w).alias("prev_start"),
        F.lag("temperature").over(w).alias("t0"),
        F.col("window_start").alias("next_start"),
        F.col("temperature").alias("t1"),
    ).where(F.col("prev_start").isNotNull())
    g = ((F.unix_micros("next_start") - F.unix_micros("prev_start")) / F.lit(WINDOW_MICROS)).cast("long") - 1
    holes = pairs.withColumn("g", g).where((F.col("g") >= 1) & (F.col("g") <= max_missing))
    filled = holes.select(
        "city", "prev_start", "t0", "t1", "g", F.explode(F.sequence(F.lit(1), F.col("g").cast("int"))).alias("k")
    ).select(
        "city",
        F.timestamp_micros(F.unix_micros("prev_start") + F.col("k") * F.lit(WINDOW_MICROS)).alias("window_start"),
        (F.col("t0") + (F.col("t1") - F.col("t0")) * F.col("k") / (F.col("g") + F.lit(1))).alias("temperature"),
        F.lit(True).alias("filled"),
    )
    return present.unionByName(filled)


def city_reporting_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Sessions of each key's raw weather messages split by silences of ``gap_minutes``."""
    msgs = read_table(spark, base_dir, "weather_messages").select("key", "ingest_ts")
    gap_seconds = gap_minutes * 60
    out = series.sessions(msgs, ["key"], "ingest_ts", gap_seconds)
    return out.select(
        "key",
        "session_start",
        F.timestamp_micros(F.unix_micros("session_last") + F.lit(gap_seconds * MICROS_PER_SECOND)).alias(
            "session_end"
        ),
        "rows",
    )


# Reporting sessions of raw weather keys with a 10-minute gap, in DuckDB SQL.
REPORTING_SESSIONS_SQL = """
WITH m AS (
  SELECT key, ingest_ts,
         CASE WHEN lag(ingest_ts) OVER w IS NULL
                   OR epoch_us(ingest_ts) - epoch_us(lag(ingest_ts) OVER w) >= 600000000 THEN 1 ELSE 0 END AS new
  FROM weather_messages WINDOW w AS (PARTITION BY key ORDER BY ingest_ts)),
s AS (SELECT key, ingest_ts, sum(new) OVER (PARTITION BY key ORDER BY ingest_ts
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m)
SELECT key, min(ingest_ts) AS session_start, max(ingest_ts) + INTERVAL 10 MINUTE AS session_end, count(*) AS rows
FROM s GROUP BY key, sid
"""


# --- Series jobs stated in DuckDB SQL over the air summary statement. ---

_SQL_SCORED = f"""
SELECT city, window_start, window_end,
       {aqi_fn.sql_aqi_score("pm2_5", "pm10", "no2", "o3")} AS score,
       epoch_us(window_start) // 120000000 AS idx
FROM ({air.AIR_SUMMARY_SQL}) WHERE city IS NOT NULL
"""

# Five-window moving average of scores per city, in DuckDB SQL.
MOVING_AVERAGE_SQL = f"""
SELECT city, window_start, score AS aqi,
       avg(score) OVER w AS moving_aqi, CAST(count(score) OVER w AS INTEGER) AS frame_scores
FROM ({_SQL_SCORED})
WINDOW w AS (PARTITION BY city ORDER BY window_start ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

# Runs of consecutive windows scoring above 100, in DuckDB SQL.
EXCEEDANCE_STREAKS_SQL = f"""
WITH e AS (
  SELECT *, idx - row_number() OVER (PARTITION BY city ORDER BY window_start) AS run
  FROM ({_SQL_SCORED}) WHERE score > 100)
SELECT city, min(window_start) AS streak_start, max(window_end) AS streak_end, count(*) AS windows,
       max(score) AS peak_aqi
FROM e GROUP BY city, run
"""

# Holes of at least 30 windows in each city's air windows, in DuckDB SQL.
READING_GAPS_SQL = f"""
WITH g AS (
  SELECT city, window_start, idx, lag(idx) OVER (PARTITION BY city ORDER BY window_start) AS prev_idx
  FROM ({_SQL_SCORED}))
SELECT city, make_timestamp((prev_idx + 1) * 120000000) AS gap_start, window_start AS gap_end,
       idx - prev_idx - 1 AS missing_windows
FROM g WHERE idx - prev_idx - 1 >= 30
"""

# Band changes between consecutive scored windows per city, in DuckDB SQL.
BAND_TRANSITIONS_SQL = f"""
WITH b AS (
  SELECT city, window_start, idx,
    CASE WHEN score <= 50 THEN 'good' WHEN score <= 100 THEN 'moderate' WHEN score <= 150 THEN 'unhealthy_sensitive'
         WHEN score <= 200 THEN 'unhealthy' WHEN score <= 300 THEN 'very_unhealthy' ELSE 'hazardous' END AS band
  FROM ({_SQL_SCORED}) WHERE score IS NOT NULL),
l AS (SELECT *, lag(band) OVER w AS from_band, lag(idx) OVER w AS prev_idx FROM b
      WINDOW w AS (PARTITION BY city ORDER BY window_start))
SELECT city, window_start, from_band, band AS to_band, idx - prev_idx AS gap_windows
FROM l WHERE from_band IS NOT NULL AND from_band <> band
"""

# Window temperatures with holes of up to 5 windows interpolated, in DuckDB SQL.
GAP_FILL_SQL = f"""
WITH w AS (
  SELECT city, window_start, temperature, epoch_us(window_start) // 120000000 AS idx
  FROM ({weather.WEATHER_SUMMARY_SQL}) WHERE city IS NOT NULL AND city <> 'Unknown'),
p AS (SELECT city, idx, temperature AS t1, lag(idx) OVER v AS prev_idx, lag(temperature) OVER v AS t0 FROM w
      WINDOW v AS (PARTITION BY city ORDER BY idx))
SELECT city, window_start, temperature, false AS filled FROM w
UNION ALL
SELECT city, make_timestamp((prev_idx + k) * 120000000) AS window_start,
       t0 + (t1 - t0) * k / (idx - prev_idx) AS temperature, true AS filled
FROM p, range(1, 6) r(k)
WHERE prev_idx IS NOT NULL AND idx - prev_idx - 1 BETWEEN 1 AND 5 AND k <= idx - prev_idx - 1
"""
