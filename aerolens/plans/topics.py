"""Monitoring of the raw and aggregated topics: copies, lateness, skew,
key census, timestamps and malformed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.config import output_path
from aerolens.functions.clock import LOCAL_TIME_PATTERN, seconds_between, utc_date, window_start
from aerolens.functions.payload import STRING, Doc
from aerolens.operators import parse, sample, series
from aerolens.schemas import AIR_TOPIC, WEATHER_TOPIC
from aerolens.sinks import tables as sink
from aerolens.sources.tables import read_table
from aerolens.operators.plan import with_json

RAW_TOPICS = [(WEATHER_TOPIC, "weather_messages"), (AIR_TOPIC, "air_messages")]


def _both_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both raw topics stacked, with a ``topic`` column."""
    frames = [
        read_table(spark, base_dir, table).withColumn("topic", F.lit(topic)) for topic, table in RAW_TOPICS
    ]
    return frames[0].unionByName(frames[1])


def dedup_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct message of each raw topic, with its copy count.

    Rows equal in key, value and ingest_ts are one message; the smallest seq
    is kept. The deduplicated topics (with their values) are written as
    tables.
    """
    out = []
    for topic, table in RAW_TOPICS:
        msgs = read_table(spark, base_dir, table)
        distinct = msgs.groupBy("key", "value", "ingest_ts").agg(
            F.min("seq").alias("seq"), F.count(F.lit(1)).cast("int").alias("copies")
        )
        path = output_path(spark, base_dir, "dedup", table)
        sink.overwrite(distinct.select("seq", "key", "value", "ingest_ts", "copies"), path)
        out.append(
            sink.read_back(spark, path).select(
                F.lit(topic).alias("topic"), "seq", "key", "ingest_ts", "copies"
            )
        )
    return out[0].unionByName(out[1])


def late_arrivals(spark: SparkSession, base_dir: str, delay_minutes: int = 10) -> DataFrame:
    """Raw messages that arrive after their window closed under a watermark delay.

    The newest ingest time seen before each row (in seq order) is computed
    per topic over ranges of seq values, so no single task sorts a whole
    topic.
    """
    msgs = _both_raw(spark, base_dir).select("topic", "seq", "key", "ingest_ts")
    with_prior = series.prior_max(msgs, ["topic"], "seq", "ingest_ts")
    start = window_start(F.col("ingest_ts"))
    close = F.timestamp_micros(F.unix_micros(start) + F.lit((120 + delay_minutes * 60) * 1_000_000))
    late = with_prior.where(F.col("prior_max") >= close)
    return late.select(
        "topic",
        "seq",
        "key",
        "ingest_ts",
        start.alias("window_start"),
        seconds_between(F.col("prior_max"), F.col("ingest_ts")).alias("behind_seconds"),
    )


LATE_REPORT = "rows bigint, late array<bigint>, topic string, run int"


def late_row_report(
    spark: SparkSession, base_dir: str, runs: int = 4, delays: Sequence[int] = (0, 5, 10, 30, 120)
) -> DataFrame:
    """How many raw messages would have come too late under several watermark
    delays (in minutes), to choose the delay.

    Each topic is taken in order of arrival, in ``runs`` equal parts. A message
    is late if an earlier one, of any part, was sent as long as the delay after
    the end of the message's own window. The figures are kept by topic and run.
    """
    msgs = _both_raw(spark, base_dir).select("topic", "seq", "ingest_ts")
    ordered = series.prior_max(msgs, ["topic"], "seq", "ingest_ts")
    totals = msgs.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    run = F.floor(F.col("rows_before") * runs / F.col("total")).cast("int") + 1
    over = F.unix_micros("prior_max") - F.unix_micros(window_start(F.col("ingest_ts"))) - 120 * 1_000_000
    late = [F.count_if(over >= delay * 60 * 1_000_000) for delay in delays]
    # One row for each topic, so that the join moves no messages.
    figures = ordered.join(F.broadcast(totals), "topic").groupBy("topic", run.alias("run")).agg(F.count(F.lit(1)).alias("rows"), F.array(*late).alias("late"))
    path = output_path(spark, base_dir, "late_rows", f"{runs}_runs", "_".join(map(str, delays)))
    sink.replace_partitions(figures, path, ["topic", "run"])
    each = F.arrays_zip(F.array(*[F.lit(d) for d in delays]).alias("delay_minutes"), F.col("late").alias("late_rows"))
    return sink.read_or_empty(spark, path, LATE_REPORT).select("topic", "run", "rows", F.explode(each).alias("d")).select(
        "topic", "run", F.col("d.delay_minutes").alias("delay_minutes"), "rows", F.col("d.late_rows").alias("late_rows")
    )


def _key_counts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows per raw topic and key, and rows per topic as ``total``."""
    counts = _both_raw(spark, base_dir).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("rows"))
    return counts, counts.groupBy("topic").agg(F.sum("rows").alias("total"))


def key_skew_profile(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top-k keys per raw topic with their share of rows.

    Each task keeps its own first ``k`` keys before they meet, so no task
    holds all keys of a topic.
    """
    counts, totals = _key_counts(spark, base_dir)
    by_rows = Window.partitionBy("topic").orderBy(F.col("rows").desc(), F.col("key").asc())
    top = counts.withColumn("rank", F.row_number().over(by_rows)).where(F.col("rank") <= k)
    return top.join(totals, "topic").select(
        "topic", "rank", "key", "rows", (F.col("rows") / F.col("total")).alias("share")
    )


def approx_distinct_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct city keys per topic and UTC day.

    The key domain is the city catalog, so distinct (topic, day, key) tuples
    are few and a two-step aggregation gives the exact count, which meets
    any error bound.
    """
    msgs = _both_raw(spark, base_dir)
    per_key = msgs.groupBy("topic", utc_date(F.col("ingest_ts")).alias("day"), "key").agg(F.lit(1).alias("one"))
    return per_key.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("distinct_keys"))


def approx_heavy_hitter_cities(spark: SparkSession, base_dir: str, phi: float = 0.01) -> DataFrame:
    """Keys carrying at least ``phi`` of each raw topic, with their row counts.

    Counts per key are combined map-side before the shuffle, so a hot key
    costs one partial count per task; the counts returned are exact.
    """
    counts, totals = _key_counts(spark, base_dir)
    heavy = counts.join(totals, "topic").where(F.col("rows") >= F.lit(phi) * F.col("total"))
    return heavy.select("topic", "key", F.col("rows").alias("est_rows"))


def _decoded_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = _both_raw(spark, base_dir)
    return with_json(msgs, "value")


def created_at_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How raw messages spell ``created_at``, per topic, UTC day and form."""
    df = _decoded_raw(spark, base_dir)
    doc = Doc(F.col("doc"), F.col("value"))
    kind = doc.kind("$.created_at")
    text = doc.string("$.created_at")
    readable = F.try_to_timestamp(text, F.lit(LOCAL_TIME_PATTERN)).isNotNull()
    padded = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & readable
    form = (
        F.when(kind == "missing", F.lit("missing"))
        .when(kind == "null", F.lit("null"))
        .when(kind != STRING, F.lit("not_text"))
        .when(text == F.lit(""), F.lit("empty"))
        .when(padded, F.lit("padded"))
        .when(readable, F.lit("unpadded"))
        .otherwise(F.lit("other"))
    )
    objs = df.where(doc.is_object())
    return objs.groupBy("topic", utc_date(F.col("ingest_ts")).alias("day"), form.alias("form")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def payload_key_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level JSON keys per topic: rows having each key, JSON nulls, and objects.

    Every object adds an entry without a name beside those of its keys, so one
    pass over the messages counts both keys and objects.
    """
    tables = [
        ("weather", "weather_messages"),
        ("air", "air_messages"),
        ("weather_summary", "weather_summaries"),
        ("air_summary", "air_summaries"),
    ]
    frames = [
        read_table(spark, base_dir, t).select(F.lit(topic).alias("topic"), "value") for topic, t in tables
    ]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    df = with_json(df, "value")
    doc = Doc(F.col("doc"), F.col("value"))
    of_keys = F.transform(
        F.map_entries(doc.fields()),
        lambda e: F.struct(e["key"].alias("key_name"), F.is_variant_null(e["value"]).alias("is_null")),
    )
    of_object = F.array(F.struct(F.lit(None).cast("string").alias("key_name"), F.lit(False).alias("is_null")))
    entries = df.where(doc.is_object()).select("topic", F.explode(F.concat(of_object, of_keys)).alias("entry"))
    counted = entries.groupBy("topic", "entry.key_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("entry.is_null").alias("nulls")
    )
    objects = F.max(F.when(F.col("key_name").isNull(), F.col("rows"))).over(Window.partitionBy("topic"))
    return counted.withColumn("objects", objects).where(F.col("key_name").isNotNull())


def ingest_lag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and UTC day, delay from the provider's observation time to ingestion."""
    df = _decoded_raw(spark, base_dir)
    doc = Doc(F.col("doc"), F.col("value"))
    dt = F.when(F.col("topic") == WEATHER_TOPIC, doc.integral("$.dt")).otherwise(doc.integral("$.list[0].dt"))
    lag = F.when(
        doc.is_object() & dt.isNotNull(),
        F.try_subtract(F.unix_micros("ingest_ts"), F.try_multiply(dt, F.lit(1_000_000))) / F.lit(1_000_000.0),
    )
    rows = df.select("topic", utc_date(F.col("ingest_ts")).alias("day"), lag.alias("lag"))
    return rows.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("lag").alias("with_lag"),
        F.avg("lag").alias("mean_lag"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
    )


def _malformed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed raw messages of both topics, judged by the parsers' rules."""
    frames = []
    for topic, table, malformed in (
        (WEATHER_TOPIC, "weather_messages", parse.weather_malformed),
        (AIR_TOPIC, "air_messages", parse.air_malformed),
    ):
        msgs = with_json(read_table(spark, base_dir, table), "value")
        bad = malformed(Doc(F.col("doc"), F.col("value")))
        frames.append(
            msgs.where(bad).select(
                F.lit(topic).alias("topic"),
                "seq",
                "ingest_ts",
                parse.snippet(F.col("value")).alias("snippet"),
                F.length("value").alias("length"),
            )
        )
    return frames[0].unionByName(frames[1])


def parse_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every malformed raw message with a 100-character snippet, written to
    the quarantine folder by topic; good rows are not touched."""
    path = output_path(spark, base_dir, "quarantine", "raw")
    sink.overwrite(_malformed_rows(spark, base_dir), path, partition_by=["topic"])
    return sink.read_back(spark, path).select("topic", "seq", "ingest_ts", "snippet", "length")


# Physical ranges per column, inclusive: (low, high); None leaves a side open.
WEATHER_RANGES = {
    "temperature": (-90.0, 60.0),
    "feels_like_temp": (-90.0, 60.0),
    "humidity": (0.0, 100.0),
    "pressure": (870.0, 1085.0),
    "visibility": (0.0, 10000.0),
    "lat": (-90.0, 90.0),
    "lon": (-180.0, 180.0),
}
AIR_RANGES = {
    **{p: (0.0, None) for p in ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")},
    "aqi": (1.0, 5.0),
    "lat": (-90.0, 90.0),
    "lon": (-180.0, 180.0),
}


def _range_breaks(rows: DataFrame, topic: str, ranges: dict) -> DataFrame:
    checks = []
    for col, (lo, hi) in ranges.items():
        v = F.col(col).cast("double")
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (v < F.lit(lo))
        if hi is not None:
            bad = bad | (v > F.lit(hi))
        checks.append(F.when(bad, F.struct(F.lit(col).alias("rule"), v.alias("value"))))
    broken = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return rows.where(F.col("parse_error").isNull()).select(
        F.lit(topic).alias("topic"), "seq", F.explode(broken).alias("b")
    ).select("topic", "seq", "b.rule", "b.value")


def reading_range_validation(
    spark: SparkSession,
    base_dir: str,
    weather_ranges: dict | None = None,
    air_ranges: dict | None = None,
) -> DataFrame:
    """Parsed readings outside physical ranges, one row per broken rule,
    written to a quarantine table."""
    w = parse.weather_rows(read_table(spark, base_dir, "weather_messages"))
    a = parse.air_rows(read_table(spark, base_dir, "air_messages"))
    flagged = _range_breaks(w, WEATHER_TOPIC, weather_ranges or WEATHER_RANGES).unionByName(
        _range_breaks(a, AIR_TOPIC, air_ranges or AIR_RANGES)
    )
    path = output_path(spark, base_dir, "quarantine", "out_of_range")
    sink.overwrite(flagged, path, partition_by=["topic"])
    return sink.read_back(spark, path).select("topic", "seq", "rule", "value")


def city_stratified_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Exactly ceil(fraction * m) raw air messages of each key with m rows,
    chosen by a seeded hash; written as a table for review."""
    msgs = read_table(spark, base_dir, "air_messages")
    picked = sample.stratified_sample(msgs, "key", "seq", fraction, seed)
    path = output_path(spark, base_dir, "samples", f"air_by_key_f{fraction}_s{seed}")
    sink.overwrite(picked.select("seq", "key", "value", "ingest_ts"), path)
    return sink.read_back(spark, path)


_SQL_UTC_DAY = "CAST(make_timestamp((epoch_us(ingest_ts) // 86400000000) * 86400000000) AS DATE)"
_SQL_BOTH_RAW = (
    "SELECT 'weather' AS topic, * FROM weather_messages UNION ALL SELECT 'air' AS topic, * FROM air_messages"
)

# Top-10 keys per raw topic with their share, in DuckDB SQL.
KEY_SKEW_SQL = f"""
WITH c AS (SELECT topic, key, count(*) AS rows FROM ({_SQL_BOTH_RAW}) GROUP BY topic, key),
r AS (SELECT topic, key, rows, rows / sum(rows) OVER (PARTITION BY topic) AS share,
             row_number() OVER (PARTITION BY topic ORDER BY rows DESC, key) AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, key, rows, share FROM r WHERE rank <= 10
"""

# Keys holding at least 1% of their raw topic, with exact counts, in DuckDB SQL.
HEAVY_HITTERS_SQL = f"""
WITH c AS (SELECT topic, key, count(*) AS est_rows FROM ({_SQL_BOTH_RAW}) GROUP BY topic, key)
SELECT topic, key, est_rows FROM c
WHERE est_rows >= 0.01 * (SELECT count(*) FROM ({_SQL_BOTH_RAW}) t WHERE t.topic = c.topic)
"""

# Distinct keys per raw topic and UTC day, in DuckDB SQL.
DISTINCT_KEYS_SQL = f"""
SELECT topic, {_SQL_UTC_DAY} AS day, count(DISTINCT key) AS distinct_keys
FROM ({_SQL_BOTH_RAW}) GROUP BY 1, 2
"""

# One row per distinct raw message with its copy count, in DuckDB SQL.
REDELIVERIES_SQL = f"""
SELECT topic, min(seq) AS seq, key, ingest_ts, CAST(count(*) AS INTEGER) AS copies
FROM ({_SQL_BOTH_RAW}) GROUP BY topic, key, value, ingest_ts
"""

# Raw messages arriving after their window closed under a 10-minute delay, in DuckDB SQL.
LATE_ARRIVALS_SQL = f"""
WITH m AS (
  SELECT topic, seq, key, ingest_ts, epoch_us(ingest_ts) AS us,
         max(epoch_us(ingest_ts)) OVER (PARTITION BY topic ORDER BY seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
  FROM ({_SQL_BOTH_RAW}))
SELECT topic, seq, key, ingest_ts, make_timestamp(us - us % 120000000) AS window_start,
       (prior_us - us) / 1000000.0 AS behind_seconds
FROM m WHERE prior_us >= us - us % 120000000 + 120000000 + 600000000
"""


# Late rows by topic, quarter of the topic and watermark delay, in DuckDB SQL.
LATE_REPORT_SQL = f"""
WITH m AS (
  SELECT topic, (row_number() OVER w - 1) * 4 // count(*) OVER (PARTITION BY topic) + 1 AS run,
         max(epoch_us(ingest_ts)) OVER (PARTITION BY topic ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - (epoch_us(ingest_ts) // 120000000 + 1) * 120000000 AS over
  FROM ({_SQL_BOTH_RAW}) WINDOW w AS (PARTITION BY topic ORDER BY seq))
SELECT topic, CAST(run AS INTEGER) AS run, delay_minutes, count(*) AS rows,
       count(*) FILTER (WHERE over >= delay_minutes * CAST(60000000 AS BIGINT)) AS late_rows
FROM m, (SELECT unnest([0, 5, 10, 30, 120]) AS delay_minutes) GROUP BY ALL
"""


def _sql_quarantine() -> str:
    from aerolens.plans.air import AIR_ROWS_SQL
    from aerolens.plans.weather import WEATHER_ROWS_SQL

    pick = "seq, ingest_ts, parse_error AS snippet"
    return f"""
WITH bad AS (
  SELECT 'weather' AS topic, {pick} FROM ({WEATHER_ROWS_SQL}) WHERE parse_error IS NOT NULL
  UNION ALL SELECT 'air' AS topic, {pick} FROM ({AIR_ROWS_SQL}) WHERE parse_error IS NOT NULL),
len AS (SELECT 'weather' AS topic, seq, length(value) AS length FROM weather_messages
        UNION ALL SELECT 'air' AS topic, seq, length(value) AS length FROM air_messages)
SELECT bad.topic, bad.seq, bad.ingest_ts, bad.snippet, CAST(len.length AS INTEGER) AS length
FROM bad JOIN len ON bad.topic = len.topic AND bad.seq = len.seq
"""


# Malformed raw messages of both topics with snippet and length, in DuckDB SQL.
QUARANTINE_SQL = _sql_quarantine()

_SQL_OBJECT = "CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END"

# How raw messages spell created_at, per topic, UTC day and form, in DuckDB SQL.
CREATED_AT_FORMS_SQL = f"""
WITH k AS (
  SELECT topic, {_SQL_UTC_DAY} AS day,
         CASE WHEN {_SQL_OBJECT} THEN json_type(value, '$.created_at') END AS kind,
         CASE WHEN {_SQL_OBJECT} THEN json_extract_string(value, '$.created_at') END AS txt,
         {_SQL_OBJECT} AS obj
  FROM ({_SQL_BOTH_RAW}))
SELECT topic, day,
  CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'NULL' THEN 'null' WHEN kind <> 'VARCHAR' THEN 'not_text'
       WHEN txt = '' THEN 'empty'
       WHEN regexp_full_match(txt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            AND TRY_STRPTIME(txt, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'padded'
       WHEN TRY_STRPTIME(txt, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'unpadded' ELSE 'other' END AS form,
  count(*) AS rows
FROM k WHERE obj GROUP BY 1, 2, 3
"""

# Delay from observation time to ingestion per topic and day, in DuckDB SQL.
INGEST_LAG_SQL = f"""
WITH d AS (
  SELECT topic, {_SQL_UTC_DAY} AS day, ingest_ts,
         CASE WHEN {_SQL_OBJECT} THEN
           CASE WHEN topic = 'weather' THEN json_type(value, '$.dt') ELSE json_type(value, '$.list[0].dt') END END AS kind,
         CASE WHEN {_SQL_OBJECT} THEN
           CASE WHEN topic = 'weather' THEN json_extract_string(value, '$.dt')
                ELSE json_extract_string(value, '$.list[0].dt') END END AS txt
  FROM ({_SQL_BOTH_RAW})),
l AS (
  SELECT topic, day,
         CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(txt AS DOUBLE) = floor(CAST(txt AS DOUBLE))
              THEN (epoch_us(ingest_ts) - CAST(CAST(txt AS DOUBLE) AS BIGINT) * 1000000) / 1000000.0 END AS lag
  FROM d)
SELECT topic, day, count(*) AS rows, count(lag) AS with_lag, avg(lag) AS mean_lag, min(lag) AS min_lag,
       max(lag) AS max_lag
FROM l GROUP BY topic, day
"""

# Top-level keys per topic: rows having each, JSON nulls and objects, in DuckDB SQL.
KEY_CENSUS_SQL = """
WITH t AS (
  SELECT 'weather' AS topic, value FROM weather_messages UNION ALL SELECT 'air', value FROM air_messages
  UNION ALL SELECT 'weather_summary', value FROM weather_summaries UNION ALL SELECT 'air_summary', value FROM air_summaries),
o AS (SELECT topic, value FROM t WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
k AS (SELECT topic, value, unnest(json_keys(value)) AS key_name FROM o),
n AS (SELECT topic, count(*) AS objects FROM o GROUP BY topic)
SELECT k.topic, key_name, count(*) AS rows,
       count(*) FILTER (WHERE json_type(json_extract(value, '$."' || key_name || '"')) = 'NULL') AS nulls,
       max(n.objects) AS objects
FROM k JOIN n USING (topic) GROUP BY k.topic, key_name
"""


def _sql_range_flags() -> str:
    from aerolens.plans.air import AIR_ROWS_SQL
    from aerolens.plans.weather import WEATHER_ROWS_SQL

    def checks(topic, rows_sql, ranges):
        parts = []
        for col, (lo, hi) in ranges.items():
            cond = " OR ".join(
                c for c in ([f"{col} < {lo!r}"] if lo is not None else []) + ([f"{col} > {hi!r}"] if hi is not None else [])
            )
            parts.append(
                f"SELECT '{topic}' AS topic, seq, '{col}' AS rule, CAST({col} AS DOUBLE) AS value "
                f"FROM ({rows_sql}) WHERE parse_error IS NULL AND ({cond})"
            )
        return " UNION ALL ".join(parts)

    return checks("weather", WEATHER_ROWS_SQL, WEATHER_RANGES) + " UNION ALL " + checks("air", AIR_ROWS_SQL, AIR_RANGES)


# Parsed readings outside physical ranges, one row per broken rule, in DuckDB SQL.
RANGE_FLAGS_SQL = _sql_range_flags()
