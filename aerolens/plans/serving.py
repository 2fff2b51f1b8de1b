"""Loading the serving tables: incremental loads of the aggregated topics,
one-shot jobs from raw messages, backfills, upserts and publishing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.config import output_path
from aerolens.functions.aqi import aqi_score
from aerolens.functions.clock import utc_date, window_start
from aerolens.functions.payload import Doc
from aerolens.operators import parse, serving, summarize
from aerolens.operators.plan import with_json
from aerolens.plans import air, weather
from aerolens.plans.collect import collect_readings_replay, replayed_topics
from aerolens.schemas import AIR_FIELDS
from aerolens.sinks import tables as sink
from aerolens.sources.tables import read_table, stream_table
from aerolens.streaming.runner import drain

WEATHER_SERVING_SCHEMA = (
    "seq bigint, country string, state string, city string, neighborhood string, "
    "temperature double, feels_like_temp double, wind_speed double, humidity int, pressure int, "
    "cloud_cover int, visibility int, lat double, lon double, created_at timestamp_ntz"
)
AIR_SERVING_SCHEMA = (
    "seq bigint, co double, no double, no2 double, o3 double, so2 double, pm2_5 double, "
    "pm10 double, nh3 double, aqi double, lat double, lon double, created_at timestamp_ntz, "
    "city string, country string"
)
QUARANTINE_SCHEMA = "seq bigint, ingest_ts timestamp, snippet string"


def _incremental_load(spark, base_dir, source, table, projector, schema, columns, append=None):
    """Append each new aggregated message to ``table`` once, across runs.

    The topic is read as a stream whose checkpoint records what was
    loaded; each micro-batch lands under its own batch partition, so a
    retried batch replaces itself instead of adding copies. Undecodable
    values go to a quarantine table the same way. Every row is written,
    including a final partial batch. ``append`` takes each batch's rows, the
    table name and the batch id as well, for a database. After a failure it can
    see a batch again, under the same id.
    """
    out = output_path(spark, base_dir, "serving", table)
    bad_out = output_path(spark, base_dir, "quarantine", source)
    checkpoint = output_path(spark, base_dir, "_checkpoints", f"load_{table}")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows, bad = projector(batch)
        sink.write_batch(rows, out, batch_id)
        sink.write_batch(bad, bad_out, batch_id)
        if append:
            append(rows.select(*columns), table, batch_id)

    drain(stream_table(spark, base_dir, source), checkpoint, load_batch)
    return sink.read_or_empty(spark, out, schema).select(*columns)


def load_weather_serving(spark: SparkSession, base_dir: str, append=None) -> DataFrame:
    """Decode aggregated weather messages and append serving rows to
    weather_aqi_data exactly once per message."""
    return _incremental_load(
        spark, base_dir, "weather_summaries", "weather_aqi_data",
        serving.weather_serving_rows, WEATHER_SERVING_SCHEMA, serving.WEATHER_SERVING_COLUMNS, append,
    )


def load_air_serving(spark: SparkSession, base_dir: str, append=None) -> DataFrame:
    """Decode aggregated air messages, score them and append rows to aqi_data
    exactly once per message."""
    return _incremental_load(
        spark, base_dir, "air_summaries", "aqi_data",
        serving.air_serving_rows, AIR_SERVING_SCHEMA, serving.AIR_SERVING_COLUMNS, append,
    )


def serving_tables_load(
    spark: SparkSession, base_dir: str, append: Callable[[DataFrame, str, int], None] | None = None
) -> DataFrame:
    """One scheduled run of both serving loads, weather first, with a report
    of what each table holds afterwards.

    The air load starts only after the weather load has succeeded.
    ``append(rows, table_name, batch_id)`` sends each batch to a database too,
    for example that of ``sinks.jdbc.appender``.
    """
    reports = []
    for load, table, source in (
        (load_weather_serving, "weather_aqi_data", "weather_summaries"),
        (load_air_serving, "aqi_data", "air_summaries"),
    ):
        stored = load(spark, base_dir, append).select("seq", F.lit(1).alias("stored"))
        bad = sink.read_or_empty(spark, output_path(spark, base_dir, "quarantine", source), QUARANTINE_SCHEMA)
        reports.append(
            stored.unionByName(bad.select("seq", F.lit(0).alias("stored"))).agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("stored") == 1).alias("loaded"),
                F.count_if(F.col("stored") == 0).alias("quarantined"),
                F.max("seq").alias("last_seq"),
            )
        )
    return reports[0].unionByName(reports[1])


def serving_table_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded aqi_data rows against the windows recomputed from raw
    messages, per city and local day.

    Rows of both sides that agree in every aqi_data column are counted
    together; of each such set, as many as the smaller side has are paired.
    The rest are surplus (loaded only) or missing (recomputed only).
    """
    loaded = load_air_serving(spark, base_dir).select(*AIR_FIELDS, F.lit(1).alias("l"), F.lit(0).alias("r"))
    again = scored_windows(spark, base_dir).select(*AIR_FIELDS, F.lit(0).alias("l"), F.lit(1).alias("r"))
    same = loaded.unionByName(again).groupBy(*AIR_FIELDS).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    scored = F.col("aqi").isNotNull()

    def mean(side: str) -> Column:
        return F.try_divide(F.sum(F.col("aqi") * F.col(side)), F.sum(F.when(scored, F.col(side))))

    return same.groupBy("city", F.to_date("created_at").alias("day")).agg(
        F.sum("l").alias("loaded"),
        F.sum("r").alias("recomputed"),
        F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))).alias("surplus"),
        mean("l").alias("loaded_aqi"),
        mean("r").alias("recomputed_aqi"),
    )


def air_serving_dedup_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load aggregated air messages into aqi_data, storing redelivered copies once.

    A message's identity is the SHA-256 of its exact value bytes; of equal
    messages the one with the smallest seq is stored.
    """
    out = output_path(spark, base_dir, "serving", "aqi_data_by_message")
    bad_out = output_path(spark, base_dir, "quarantine", "air_summaries_by_message")
    checkpoint = output_path(spark, base_dir, "_checkpoints", "load_aqi_data_by_message")
    identity = ", message_id string, batch bigint"

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows, bad = serving.air_serving_rows(batch.withColumn("message_id", F.sha2("value", 256)), ["message_id"])
        sink.add_distinct(spark, rows, out, "message_id", "seq", batch_id, AIR_SERVING_SCHEMA + identity)
        sink.add_distinct(spark, bad, bad_out, "message_id", "seq", batch_id, QUARANTINE_SCHEMA + identity)

    drain(stream_table(spark, base_dir, "air_summaries"), checkpoint, load_batch)
    return sink.read_or_empty(spark, out, AIR_SERVING_SCHEMA + identity).select(*serving.AIR_SERVING_COLUMNS)


def _write_quarantine(spark, base_dir, name: str, malformed: Callable[[Doc], Column]) -> None:
    """Store the malformed messages of a raw topic by day. This is a scan of
    its own that reads only what the test needs, so that the summary's scan
    streams straight into its aggregation."""
    messages = with_json(read_table(spark, base_dir, name), "value")
    bad = messages.where(malformed(Doc(F.col("doc"), F.col("value")))).select(
        "seq", "ingest_ts", parse.snippet(F.col("value")).alias("snippet"), utc_date(F.col("ingest_ts")).alias("day")
    )
    sink.replace_partitions(bad, output_path(spark, base_dir, "quarantine", name), ["day"])


def weather_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw weather messages to weather_aqi_data windows in one batch job.

    A rerun replaces the windows it computes again and keeps those whose
    messages have left the topic.
    """
    rows = parse.weather_rows(read_table(spark, base_dir, "weather_messages"))
    _write_quarantine(spark, base_dir, "weather_messages", parse.weather_malformed)
    windows = serving.weather_window_serving(summarize.weather_summary(rows))
    return merge_windows(spark, windows, output_path(spark, base_dir, "serving", "weather_aqi_data_windows"))


def merge_windows(spark: SparkSession, windows: DataFrame, path: str) -> DataFrame:
    """Store ``windows`` in the serving table at ``path``, which is partitioned
    by their UTC day: each replaces the stored one of its city and start, and
    all others stay. Returns the whole table."""
    by_day = windows.withColumn("day", utc_date(F.col("window_start")))
    sink.upsert(spark, by_day, path, ["city", "window_start"], "day", by_day.schema)
    return sink.read_or_empty(spark, path, by_day.schema).drop("day")


def _air_window_rows(rows: DataFrame) -> DataFrame:
    return serving.air_window_serving(summarize.air_summary(rows))


def air_quality_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw air messages to scored aqi_data windows in one batch job.

    Malformed messages are quarantined with their snippet and still count
    in the windows as sentinels. A rerun replaces the windows it computes again
    and keeps those whose messages have left the topic.
    """
    _write_quarantine(spark, base_dir, "air_messages", parse.air_malformed)
    return merge_windows(spark, scored_windows(spark, base_dir), output_path(spark, base_dir, "serving", "aqi_data_windows"))


def scored_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scored windows of all air messages that the topic holds."""
    return _air_window_rows(parse.air_rows(read_table(spark, base_dir, "air_messages")))


LOOKUP_TABLES = {"weather": "weather_aqi_data", "air": "aqi_data"}


def lookups_to_serving(
    spark: SparkSession, base_dir: str, first_sweep: int | None = None, last_sweep: int | None = None
) -> DataFrame:
    """The whole flow from stored provider lookups to both serving tables.

    The sweeps asked for, all by default, are published to the raw topics. The
    windows that they reach are then summarized from everything the topics hold
    and merged into the tables, so sweeps can be loaded together or one by one,
    and again. Within a topic, messages follow one another by time, sweep and
    location. Returns all rows of both tables.
    """
    published = collect_readings_replay(spark, base_dir, first_sweep, last_sweep)
    start = window_start(F.col("ingest_ts"))
    reached = published.select(start.alias("start")).distinct()
    topics = replayed_topics(spark, base_dir).withColumn("seq", F.struct("ingest_ts", "sweep_id", "location_id"))
    messages = topics.join(reached, start == F.col("start"), "left_semi")

    def table(topic: str, windows: DataFrame) -> DataFrame:
        name = LOOKUP_TABLES[topic]
        stored = merge_windows(spark, windows, output_path(spark, base_dir, "serving", "lookups", name))
        numbers = {"temperature": "double", "humidity": "int", "wind_speed": "double", "pm2_5": "double", "aqi": "double"}
        return stored.select(
            F.lit(name).alias("table_name"), "city", "window_start", "n", "country", "lat", "lon", "created_at",
            *[F.col(c) if c in stored.columns else F.lit(None).cast(t).alias(c) for c, t in numbers.items()],
        )

    weather_rows = parse.weather_rows(messages.where(F.col("topic") == "weather"))
    air_rows = parse.air_rows(messages.where(F.col("topic") == "air"))
    return table("weather", serving.weather_window_serving(summarize.weather_summary(weather_rows))).unionByName(
        table("air", _air_window_rows(air_rows))
    )


def air_summary_backfill(
    spark: SparkSession,
    base_dir: str,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Recompute scored air windows for ingest days in [date_from, date_to)
    and overwrite only those day partitions of the serving table.

    A 2-minute window never crosses midnight, so every window of a day is
    computed from that day's messages alone; the day filter on ingest time
    reaches the Parquet scan.
    """
    msgs = read_table(spark, base_dir, "air_messages")
    day = utc_date(F.col("ingest_ts"))
    if date_from is not None:
        msgs = msgs.where(F.col("ingest_ts") >= F.lit(dt.datetime.combine(date_from, dt.time(), dt.timezone.utc)))
        msgs = msgs.where(day >= F.lit(date_from))
    if date_to is not None:
        msgs = msgs.where(F.col("ingest_ts") < F.lit(dt.datetime.combine(date_to, dt.time(), dt.timezone.utc)))
        msgs = msgs.where(day < F.lit(date_to))
    windows = _air_window_rows(parse.air_rows(msgs)).withColumn("day", utc_date(F.col("window_start")))
    path = output_path(spark, base_dir, "serving", "aqi_backfill")
    columns = ["city", "window_start", "window_end", "n", "pm2_5", "pm10", "no2", "o3", "aqi"]
    fresh = windows.select(*columns, "day").checkpoint()
    existing = (
        [r[0] for r in spark.read.parquet(path).select("day").distinct().collect()]
        if sink.table_exists(spark, path)
        else []
    )
    sink.replace_partitions(fresh, path, ["day"])
    written = {r[0] for r in fresh.select("day").distinct().collect()}
    emptied = [
        d for d in existing
        if d not in written and (date_from is None or d >= date_from) and (date_to is None or d < date_to)
    ]
    if emptied:
        sink.empty_partitions(spark, path, fresh.schema, "day", emptied)
    table = spark.read.parquet(path)
    if date_from is not None:
        table = table.where(F.col("day") >= F.lit(date_from))
    if date_to is not None:
        table = table.where(F.col("day") < F.lit(date_to))
    return table.select("day", "city", "window_start", "window_end", "n", "pm2_5", "pm10", "no2", "o3", "aqi")


WINDOW_UPSERT_COLUMNS = ["city", "window_start", "window_end", "n", "pm2_5", "pm10", "no2", "o3", "aqi", "country"]
UPSERT_SCHEMA = (
    "city string, window_start timestamp, window_end timestamp, n bigint, pm2_5 double, "
    "pm10 double, no2 double, o3 double, aqi double, country string, "
    "sum_pm2_5 double, sum_pm10 double, sum_no2 double, sum_o3 double, "
    "last_country struct<seq: bigint, country: string>, batch bigint, day date"
)


def upsert_scored_windows(spark: SparkSession, raw_stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Merge scored city windows of a raw air stream into ``table``.

    The table keeps each window's sums beside its means. A micro-batch is
    summed per window, and the sums are added to those of the windows it
    touches, in their day partitions; the stream itself keeps no state. Late
    rows restate their window instead of adding a row. Each window names the
    batch that changed it last, so a repeated batch is not added twice.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        def merge(new: DataFrame, stored: DataFrame) -> DataFrame:
            done = stored.where(F.col("batch") == batch_id).select(
                F.col("city").alias("done_city"), F.col("window_start").alias("done_start")
            )
            same = F.col("city").eqNullSafe(F.col("done_city")) & (F.col("window_start") == F.col("done_start"))
            both = new.join(done, same, "left_anti").unionByName(stored.select(new.columns))
            totals = summarize.add_air_parts(both, ["day"], F.max("batch").alias("batch"))
            windows = totals.select("*", *summarize.air_part_means(), "last_country.country")
            return windows.withColumn("aqi", aqi_score(*[F.col(p) for p in summarize.SCORED]))

        parts = summarize.air_parts(parse.air_rows(batch)).select(
            "*", F.lit(batch_id).cast("long").alias("batch"), utc_date(F.col("window_start")).alias("day")
        )
        sink.upsert(spark, parts, table, ["city", "window_start"], "day", UPSERT_SCHEMA, merge)

    drain(raw_stream, checkpoint, load_batch)
    return sink.read_or_empty(spark, table, UPSERT_SCHEMA).select(*WINDOW_UPSERT_COLUMNS)


def aqi_window_upsert(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a serving table of scored city windows current as raw air
    messages arrive, restating windows when late rows land."""
    table = output_path(spark, base_dir, "serving", "aqi_windows_current")
    checkpoint = output_path(spark, base_dir, "_checkpoints", "aqi_window_upsert")
    stream = stream_table(spark, base_dir, "air_messages", max_files_per_trigger)
    return upsert_scored_windows(spark, stream, table, checkpoint)


def summary_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode window summaries as the flat 14-key JSON messages of the two
    aggregated topics and write both topics."""
    w = weather.weather_summary(spark, base_dir)
    a = air.air_summary(spark, base_dir)
    frames = []
    for topic, summary, encode in (("weather", w, serving.encode_weather), ("air", a, serving.encode_air)):
        msgs = summary.select(
            F.lit(None).cast("string").alias("key"),
            encode(summary).alias("value"),
            "city",
            "window_start",
        )
        path = output_path(spark, base_dir, "topics", f"aggregated_{topic}")
        sink.overwrite(msgs, path)
        frames.append(spark.read.parquet(path).select(F.lit(topic).alias("topic"), "city", "window_start", "value"))
    return frames[0].unionByName(frames[1])


def _sql_scored_windows() -> str:
    from aerolens.functions import aqi as aqi_fn

    return f"""
SELECT window_start, window_end, city, n, co, no, no2, o3, so2, pm2_5, pm10, nh3,
       {aqi_fn.sql_aqi_score("pm2_5", "pm10", "no2", "o3")} AS aqi, lat, lon, created_at, country
FROM ({air.AIR_SUMMARY_SQL})
"""


# Scored air serving windows, in DuckDB SQL.
AIR_WINDOWS_SQL = _sql_scored_windows()

# Weather serving windows, in DuckDB SQL.
WEATHER_WINDOWS_SQL = f"""
SELECT window_start, window_end, city, n, country, CAST(NULL AS VARCHAR) AS state, neighbourhood AS neighborhood,
       temperature, feels_like_temp, wind_speed, humidity, pressure, cloud_cover, visibility, lat, lon, created_at
FROM ({weather.WEATHER_SUMMARY_SQL})
"""

# The whole-table backfill, in DuckDB SQL.
BACKFILL_SQL = f"""
SELECT CAST(window_start AS DATE) AS day, city, window_start, window_end, n, pm2_5, pm10, no2, o3, aqi
FROM ({AIR_WINDOWS_SQL})
"""

# The window upsert's final table, in DuckDB SQL.
WINDOW_UPSERT_SQL = f"""
SELECT city, window_start, window_end, n, pm2_5, pm10, no2, o3, aqi, country FROM ({AIR_WINDOWS_SQL})
"""

_SQL_OBJECTS = "CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END"
_SQL_NUMBER = (
    "CASE WHEN json_type(value, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN CAST(json_extract_string(value, '$.{k}') AS DOUBLE) END"
)
_SQL_SCORE_INPUT = (
    "CASE WHEN json_type(value, '$.{k}') IS NULL THEN 0.0 "
    "WHEN json_type(value, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN CAST(json_extract_string(value, '$.{k}') AS DOUBLE) END"
)


def _sql_air_serving(where: str) -> str:
    from aerolens.functions import aqi as aqi_fn

    nums = ", ".join(f"{_SQL_NUMBER.format(k=p)} AS {p}" for p in ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"))
    score = aqi_fn.sql_aqi_score(*[_SQL_SCORE_INPUT.format(k=p) for p in ("pm2_5", "pm10", "no2", "o3")])
    text = "CASE WHEN json_type(value, '$.{k}') IS NULL THEN 'Unknown' ELSE json_extract_string(value, '$.{k}') END"
    return f"""
SELECT seq, {nums}, {score} AS aqi, {_SQL_NUMBER.format(k="lat")} AS lat, {_SQL_NUMBER.format(k="lon")} AS lon,
       TRY_STRPTIME(json_extract_string(value, '$.created_at'), '%Y-%m-%d %H:%M:%S') AS created_at,
       {text.format(k="city")} AS city, {text.format(k="country")} AS country
FROM (SELECT seq, value FROM air_summaries WHERE {_SQL_OBJECTS} AND {where})
"""


# Scored serving rows of aggregated air messages, in DuckDB SQL.
AIR_SERVING_SQL = _sql_air_serving("true")

# The same with redelivered copies stored once (smallest seq), in DuckDB SQL.
AIR_SERVING_DEDUP_SQL = _sql_air_serving("seq IN (SELECT min(seq) FROM air_summaries GROUP BY value)")

_SQL_INTEGRAL = (
    "CASE WHEN json_type(value, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "AND CAST(json_extract_string(value, '$.{k}') AS DOUBLE) = floor(CAST(json_extract_string(value, '$.{k}') AS DOUBLE)) "
    "THEN TRY_CAST(CAST(json_extract_string(value, '$.{k}') AS DOUBLE) AS INTEGER) END"
)

# Weather serving rows of aggregated weather messages, in DuckDB SQL.
WEATHER_SERVING_SQL = f"""
SELECT seq, json_extract_string(value, '$.country') AS country, CAST(NULL AS VARCHAR) AS state,
       json_extract_string(value, '$.city') AS city, json_extract_string(value, '$.neighbourhood') AS neighborhood,
       {_SQL_NUMBER.format(k="temperature")} AS temperature, {_SQL_NUMBER.format(k="feels_like_temp")} AS feels_like_temp,
       {_SQL_NUMBER.format(k="wind_speed")} AS wind_speed, {_SQL_INTEGRAL.format(k="humidity")} AS humidity,
       {_SQL_INTEGRAL.format(k="pressure")} AS pressure, {_SQL_INTEGRAL.format(k="cloud_cover")} AS cloud_cover,
       {_SQL_INTEGRAL.format(k="visibility")} AS visibility, {_SQL_NUMBER.format(k="lat")} AS lat,
       {_SQL_NUMBER.format(k="lon")} AS lon,
       TRY_STRPTIME(json_extract_string(value, '$.created_at'), '%Y-%m-%d %H:%M:%S') AS created_at
FROM (SELECT seq, value FROM weather_summaries WHERE {_SQL_OBJECTS})
"""
