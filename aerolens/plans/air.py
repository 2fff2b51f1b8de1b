"""Air-quality jobs over the raw air topic and the aggregated air topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions import aqi as aqi_fn
from aerolens.functions.payload import Doc
from aerolens.operators import parse, score, summarize
from aerolens.operators.plan import with_json
from aerolens.sources.tables import read_table


def air_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed air rows, one per raw message, with sentinels for malformed ones."""
    return parse.air_rows(read_table(spark, base_dir, "air_messages"))


def air_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Air summary per city and 2-minute ingest window."""
    rows = air_parse(spark, base_dir)
    return summarize.air_summary(rows).select(*summarize.AIR_SUMMARY_COLUMNS)


def city_window_aqi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's AQI score in each 2-minute ingest window.

    Nothing filters the parsed rows here, so the parse is left unfenced and
    Catalyst computes only the four scored pollutants.
    """
    rows = parse.air_rows(read_table(spark, base_dir, "air_messages"), fenced=False)
    return score.window_scores(summarize.air_summary(rows))


def _summary_message_pollutants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregated air messages that decode to a JSON object, with the four
    scored pollutants as numbers (missing, JSON null or non-number: NULL)."""
    msgs = with_json(read_table(spark, base_dir, "air_summaries").select("seq", "value"), "value")
    doc = Doc(F.col("doc"), F.col("value"))
    return msgs.where(doc.is_object()).select(
        "seq",
        *[doc.number(f"$.{p}").alias(p) for p in ("pm2_5", "pm10", "no2", "o3")],
    )


def aqi_sub_indices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per aggregated air message, the four pollutant sub-indices."""
    df = score.with_sub_indices(_summary_message_pollutants(spark, base_dir))
    return df.select("seq", "pm25_index", "pm10_index", "no2_index", "o3_index")


def aqi_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per aggregated air message, the composite score."""
    df = _summary_message_pollutants(spark, base_dir)
    return df.select(
        "seq",
        aqi_fn.aqi_score(F.col("pm2_5"), F.col("pm10"), F.col("no2"), F.col("o3")).alias("aqi"),
    )


def air_summary_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Air summary per city and window after removing redelivered copies.

    Messages equal in key, value and ingest time count once, with their
    smallest seq. They are parsed first: a digest stands for the value from
    then on, so its text is never shuffled.
    """
    messages = read_table(spark, base_dir, "air_messages").withColumn("digest", F.sha2("value", 256))
    rows = parse.air_rows(messages, carry=("key", "digest"))
    distinct = rows.groupBy(*[c for c in rows.columns if c != "seq"]).agg(F.min("seq").alias("seq"))
    return summarize.air_summary(distinct).select(*summarize.AIR_SUMMARY_COLUMNS)


def air_summary_by_city_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Air summary per city, country and window, so same-named cities stay apart."""
    rows = air_parse(spark, base_dir)
    out = summarize.air_summary(rows, keys=("city", "country"))
    return out.select(
        "window_start", "window_end", "city", "country", "n", "co", "no", "no2", "o3", "so2",
        "pm2_5", "pm10", "nh3", "aqi", "lat", "lon", "created_at",
    )


def _good_air_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return air_parse(spark, base_dir).where(F.col("parse_error").isNull() & F.col("city").isNotNull())


def air_sliding_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-minute PM2.5 averages per city, sliding every two minutes over ingest time."""
    rows = _good_air_rows(spark, base_dir)
    grouped = rows.groupBy(F.window("ingest_ts", "10 minutes", "2 minutes").alias("w"), "city").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("pm2_5").alias("with_pm"),
        F.avg("pm2_5").alias("mean_pm2_5"),
        F.max("pm2_5").alias("max_pm2_5"),
    )
    return grouped.select(
        "city",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n",
        "with_pm",
        "mean_pm2_5",
        "max_pm2_5",
    )


def provider_category_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider 1-5 category against the band of the score of each raw reading."""
    rows = air_parse(spark, base_dir).where(F.col("parse_error").isNull())
    s = aqi_fn.aqi_score(F.col("pm2_5"), F.col("pm10"), F.col("no2"), F.col("o3"))
    provider = F.when(F.col("aqi") == F.floor(F.col("aqi")), F.col("aqi").try_cast("int"))
    return rows.groupBy(provider.alias("provider"), aqi_fn.band_number(s).alias("band")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def pm25_outliers(spark: SparkSession, base_dir: str, z: float = 5.0) -> DataFrame:
    """Raw PM2.5 readings far from their city's median by a robust z-score.

    Median and median absolute deviation are exact. Both come from one
    histogram of readings per (city, value): two-decimal readings keep it
    small, and a hot city is spread over its values instead of landing in
    one reducer. Readings are then compared with their city's statistics
    through a join that adaptive execution broadcasts when it is small.
    """
    from aerolens.operators.quantiles import histogram, median_from_histogram

    rows = _good_air_rows(spark, base_dir).where(F.col("pm2_5").isNotNull()).select("seq", "city", "pm2_5")
    hist = histogram(rows, ["city"], "pm2_5").checkpoint()
    med = median_from_histogram(hist, ["city"], "pm2_5", "med")
    dev_hist = (
        hist.join(med, on="city", how="inner")
        .groupBy("city", F.abs(F.col("pm2_5") - F.col("med")).alias("dev"))
        .agg(F.sum("count").alias("count"))
    )
    mad = median_from_histogram(dev_hist, ["city"], "dev", "mad")
    stats = med.join(mad, on="city", how="inner").where(F.col("mad") > 0)
    scale = F.lit(1.4826) * F.col("mad")
    scored = rows.join(stats, on="city", how="inner")
    out = scored.where(F.abs(F.col("pm2_5") - F.col("med")) > F.lit(z) * scale)
    return out.select("seq", "city", "pm2_5", "med", "mad", ((F.col("pm2_5") - F.col("med")) / scale).alias("score"))


def approx_pm25_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate PM2.5 median, 90th and 99th percentiles per city and UTC day.

    ``percentile_approx`` keeps a quantile sketch of bounded size per group
    and task; with ``accuracy`` 1,000 the rank error stays within n / 1,000,
    below the one-percent bound, and groups of fewer than 1,000 values are
    answered exactly.
    """
    from aerolens.functions.clock import utc_date

    rows = _good_air_rows(spark, base_dir).where(F.col("pm2_5").isNotNull())
    q = F.percentile_approx("pm2_5", [0.5, 0.9, 0.99], accuracy)
    grouped = rows.groupBy("city", utc_date(F.col("ingest_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return grouped.select(
        "city", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# Typed air rows from raw messages, stated in DuckDB SQL: the same parsing
# rules read with JSON path functions instead of VARIANT. ``{source}`` is
# the raw topic or a query over it.
_AIR_ROWS_TEMPLATE = """
WITH src AS (
  SELECT seq, ingest_ts, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj
  FROM {source}
), kinds AS (
  SELECT *,
    CASE WHEN obj THEN json_type(value, '$.list') END AS k_list,
    CASE WHEN obj THEN json_type(value, '$.list[0]') END AS k_first,
    CASE WHEN obj THEN json_type(value, '$.coord') END AS k_coord,
    CASE WHEN obj THEN json_type(value, '$.list[0].components') END AS k_comp,
    CASE WHEN obj THEN json_type(value, '$.list[0].main') END AS k_main
  FROM src
), flagged AS (
  SELECT *,
    NOT (obj AND (k_list IS NULL OR (k_list = 'ARRAY' AND coalesce(k_first, '') = 'OBJECT'))
         AND coalesce(k_coord, 'OBJECT') = 'OBJECT' AND coalesce(k_comp, 'OBJECT') = 'OBJECT'
         AND coalesce(k_main, 'OBJECT') = 'OBJECT') AS bad
  FROM kinds
)
SELECT seq, ingest_ts,
  CASE WHEN bad THEN 0.0 ELSE TRY_CAST(json_extract_string(value, '$.list[0].components.co') AS DOUBLE) END AS co,
  CASE WHEN bad THEN 0.0 ELSE TRY_CAST(json_extract_string(value, '$.list[0].components.no') AS DOUBLE) END AS no,
  CASE WHEN bad THEN 0.0 ELSE TRY_CAST(json_extract_string(value, '$.list[0].components.no2') AS DOUBLE) END AS no2,
  CASE WHEN bad THEN 0.0 ELSE TRY_CAST(json_extract_string(value, '$.list[0].components.o3') AS DOUBLE) END AS o3,
  CASE WHEN bad THEN 0.0 ELSE TRY_CAST(json_extract_string(value, '$.list[0].components.so2') AS DOUBLE) END AS so2,
  CASE WHEN bad THEN 0.0 ELSE TRY_CAST(json_extract_string(value, '$.list[0].components.pm2_5') AS DOUBLE) END AS pm2_5,
  CASE WHEN bad THEN 0.0 ELSE TRY_CAST(json_extract_string(value, '$.list[0].components.pm10') AS DOUBLE) END AS pm10,
  CASE WHEN bad THEN 0.0 ELSE TRY_CAST(json_extract_string(value, '$.list[0].components.nh3') AS DOUBLE) END AS nh3,
  CASE WHEN bad THEN 0.0 ELSE TRY_CAST(json_extract_string(value, '$.list[0].main.aqi') AS DOUBLE) END AS aqi,
  CASE WHEN bad THEN 0.0 WHEN json_type(value, '$.coord.lat') IS NULL THEN 0.0
       ELSE TRY_CAST(json_extract_string(value, '$.coord.lat') AS DOUBLE) END AS lat,
  CASE WHEN bad THEN 0.0 WHEN json_type(value, '$.coord.lon') IS NULL THEN 0.0
       ELSE TRY_CAST(json_extract_string(value, '$.coord.lon') AS DOUBLE) END AS lon,
  CASE WHEN bad THEN NULL ELSE TRY_STRPTIME(json_extract_string(value, '$.created_at'), '%Y-%m-%d %H:%M:%S') END AS created_at,
  CASE WHEN bad THEN NULL WHEN json_type(value, '$.city') IS NULL THEN 'Unknown'
       ELSE json_extract_string(value, '$.city') END AS city,
  CASE WHEN bad THEN NULL WHEN json_type(value, '$.country') IS NULL THEN 'Unknown'
       ELSE json_extract_string(value, '$.country') END AS country,
  CASE WHEN bad THEN substr(value, 1, 100) END AS parse_error
FROM flagged
"""

AIR_ROWS_SQL = _AIR_ROWS_TEMPLATE.format(source="air_messages")

_SQL_MEAN = "CAST(printf('%.2f', sum(CAST(CAST(coalesce({c}, 0) AS FLOAT) AS DOUBLE)) / count(*)) AS DOUBLE) AS {c}"

def _air_summary_sql(rows_sql: str) -> str:
    return f"""
WITH rows AS ({rows_sql})
SELECT make_timestamp((epoch_us(ingest_ts) // 120000000) * 120000000) AS window_start,
       make_timestamp((epoch_us(ingest_ts) // 120000000) * 120000000 + 120000000) AS window_end,
       city, count(*) AS n,
       {", ".join(_SQL_MEAN.format(c=c) for c in ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3", "aqi"))},
       arg_max(lat, seq) FILTER (WHERE lat IS NOT NULL AND lat <> 0) AS lat,
       arg_max(lon, seq) FILTER (WHERE lon IS NOT NULL AND lon <> 0) AS lon,
       arg_max(created_at, seq) FILTER (WHERE created_at IS NOT NULL) AS created_at,
       arg_max(country, seq) FILTER (WHERE country IS NOT NULL AND country <> '') AS country
FROM rows
GROUP BY 1, 2, city
"""


# Air summary per city and 2-minute window, in DuckDB SQL.
AIR_SUMMARY_SQL = _air_summary_sql(AIR_ROWS_SQL)

# Air summary over the raw topic without redelivered copies, in DuckDB SQL.
AIR_SUMMARY_DEDUPED_SQL = _air_summary_sql(
    _AIR_ROWS_TEMPLATE.format(
        source="(SELECT min(seq) AS seq, key, value, ingest_ts FROM air_messages GROUP BY key, value, ingest_ts)"
    )
)

# Each city's score per 2-minute window, in DuckDB SQL.
CITY_WINDOW_AQI_SQL = f"""
WITH s AS ({AIR_SUMMARY_SQL})
SELECT city, window_start, window_end, n, {aqi_fn.sql_aqi_score("pm2_5", "pm10", "no2", "o3")} AS aqi
FROM s
"""

_SQL_POLLUTANT = (
    "CASE WHEN json_type(value, '$.{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN CAST(json_extract_string(value, '$.{p}') AS DOUBLE) END AS {p}"
)

# Pollutants of aggregated air messages that decode to an object, in DuckDB SQL.
_SUMMARY_POLLUTANTS_SQL = f"""
SELECT seq, {", ".join(_SQL_POLLUTANT.format(p=p) for p in ("pm2_5", "pm10", "no2", "o3"))}
FROM air_summaries
WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
"""

# Composite score per aggregated air message, in DuckDB SQL.
MESSAGE_SCORES_SQL = f"""
WITH p AS ({_SUMMARY_POLLUTANTS_SQL})
SELECT seq, {aqi_fn.sql_aqi_score("pm2_5", "pm10", "no2", "o3")} AS aqi FROM p
"""

# The four sub-indices per aggregated air message, in DuckDB SQL.
MESSAGE_SUB_INDICES_SQL = f"""
WITH p AS ({_SUMMARY_POLLUTANTS_SQL})
SELECT seq,
  {aqi_fn.sql_sub_index("pm2_5", aqi_fn.PM25_BANDS)} AS pm25_index,
  {aqi_fn.sql_sub_index("pm10", aqi_fn.PM10_BANDS)} AS pm10_index,
  {aqi_fn.sql_sub_index(f"(no2 * {aqi_fn.MOLAR_VOLUME!r} / {float(aqi_fn.NO2_WEIGHT)!r})", aqi_fn.NO2_BANDS)} AS no2_index,
  {aqi_fn.sql_sub_index(f"(o3 * {aqi_fn.MOLAR_VOLUME!r} / {float(aqi_fn.O3_WEIGHT)!r})", aqi_fn.O3_BANDS)} AS o3_index
FROM p
"""


def _sql_air_summary(keys: str) -> str:
    """The air summary statement grouped by ``keys`` besides the window."""
    attrs = [
        "arg_max(lat, seq) FILTER (WHERE lat IS NOT NULL AND lat <> 0) AS lat",
        "arg_max(lon, seq) FILTER (WHERE lon IS NOT NULL AND lon <> 0) AS lon",
        "arg_max(created_at, seq) FILTER (WHERE created_at IS NOT NULL) AS created_at",
    ]
    return f"""
WITH rows AS ({AIR_ROWS_SQL})
SELECT make_timestamp((epoch_us(ingest_ts) // 120000000) * 120000000) AS window_start,
       make_timestamp((epoch_us(ingest_ts) // 120000000) * 120000000 + 120000000) AS window_end,
       {keys}, count(*) AS n,
       {", ".join(_SQL_MEAN.format(c=c) for c in ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3", "aqi"))},
       {", ".join(attrs)}
FROM rows GROUP BY 1, 2, {keys}
"""


# Air summary per city, country and window, in DuckDB SQL.
AIR_SUMMARY_BY_CITY_COUNTRY_SQL = _sql_air_summary("city, country")

# Provider category against the band of each reading's own score, in DuckDB SQL.
PROVIDER_AGREEMENT_SQL = f"""
WITH r AS (
  SELECT aqi, {aqi_fn.sql_aqi_score("pm2_5", "pm10", "no2", "o3")} AS score
  FROM ({AIR_ROWS_SQL}) WHERE parse_error IS NULL)
SELECT CASE WHEN aqi = floor(aqi) THEN CAST(aqi AS INTEGER) END AS provider,
       CASE WHEN score IS NULL THEN NULL WHEN score <= 50 THEN 1 WHEN score <= 100 THEN 2 WHEN score <= 150 THEN 3
            WHEN score <= 200 THEN 4 WHEN score <= 300 THEN 5 ELSE 6 END AS band,
       count(*) AS rows
FROM r GROUP BY 1, 2
"""

# Ten-minute PM2.5 windows sliding every two minutes, in DuckDB SQL.
SLIDING_MEAN_SQL = f"""
WITH r AS (SELECT city, pm2_5, epoch_us(ingest_ts) // 120000000 AS idx FROM ({AIR_ROWS_SQL}) WHERE city IS NOT NULL),
w AS (SELECT city, pm2_5, idx - k AS start_idx FROM r, range(5) t(k))
SELECT city, make_timestamp(start_idx * 120000000) AS window_start,
       make_timestamp(start_idx * 120000000 + 600000000) AS window_end,
       count(*) AS n, count(pm2_5) AS with_pm, avg(pm2_5) AS mean_pm2_5, max(pm2_5) AS max_pm2_5
FROM w GROUP BY city, start_idx
"""

# Robust z-score outliers of PM2.5 per city (z = 5), in DuckDB SQL.
PM25_OUTLIERS_SQL = f"""
WITH r AS (SELECT seq, city, pm2_5 FROM ({AIR_ROWS_SQL}) WHERE city IS NOT NULL AND pm2_5 IS NOT NULL),
m AS (SELECT city, quantile_cont(pm2_5, 0.5) AS med FROM r GROUP BY city),
d AS (SELECT r.city, quantile_cont(abs(r.pm2_5 - m.med), 0.5) AS mad FROM r JOIN m USING (city) GROUP BY r.city)
SELECT r.seq, r.city, r.pm2_5, m.med, d.mad, (r.pm2_5 - m.med) / (1.4826 * d.mad) AS score
FROM r JOIN m USING (city) JOIN d USING (city)
WHERE d.mad > 0 AND abs(r.pm2_5 - m.med) > 5 * 1.4826 * d.mad
"""

# Typed air rows in the job's column order, in DuckDB SQL.
AIR_PARSE_SQL = f"""
SELECT seq, ingest_ts, co, no, no2, o3, so2, pm2_5, pm10, nh3, aqi, lat, lon, created_at, city, country, parse_error
FROM ({AIR_ROWS_SQL})
"""

# Nearest-rank PM2.5 quantiles per city and UTC day, in DuckDB SQL; the job's
# sketch returns these exactly for groups of fewer than 1,000 values.
PM25_QUANTILES_SQL = f"""
WITH r AS (
  SELECT city, CAST(make_timestamp((epoch_us(ingest_ts) // 86400000000) * 86400000000) AS DATE) AS day, pm2_5,
         row_number() OVER (PARTITION BY city, CAST(make_timestamp((epoch_us(ingest_ts) // 86400000000) * 86400000000) AS DATE)
                            ORDER BY pm2_5) AS k,
         count(*) OVER (PARTITION BY city, CAST(make_timestamp((epoch_us(ingest_ts) // 86400000000) * 86400000000) AS DATE)) AS n
  FROM ({AIR_ROWS_SQL}) WHERE parse_error IS NULL AND city IS NOT NULL AND pm2_5 IS NOT NULL)
SELECT city, day, max(n) AS n,
       max(pm2_5) FILTER (WHERE k = (n + 1) // 2) AS p50,
       max(pm2_5) FILTER (WHERE k = (9 * n + 9) // 10) AS p90,
       max(pm2_5) FILTER (WHERE k = (99 * n + 99) // 100) AS p99
FROM r GROUP BY city, day
"""
