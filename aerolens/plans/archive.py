"""Keeping the serving table small: old scored windows move to an archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.config import output_path
from aerolens.plans.serving import AIR_WINDOWS_SQL, merge_windows, scored_windows
from aerolens.sinks import tables as sink


def serving_table_archive(spark: SparkSession, base_dir: str, keep_days: int = 3) -> DataFrame:
    """Load the scored windows of the raw air messages, move those that start
    more than ``keep_days`` days before the newest day to the archive, and
    report in which store each window is. The live table belongs to this job."""
    live = output_path(spark, base_dir, "serving", "aqi_data_archived_daily")
    loaded = merge_windows(spark, scored_windows(spark, base_dir), live)
    archive = output_path(spark, base_dir, "archive", "aqi_data_windows")
    schema = loaded.schema.add("day", "date")
    archive_days(spark, live, archive, schema, keep_days)
    stores = [
        sink.read_or_empty(spark, path, schema).select(
            "city", "window_start", "day", F.lit(store).alias("store"), "n", "aqi"
        )
        for path, store in ((live, "live"), (archive, "archive"))
    ]
    return stores[0].unionByName(stores[1])


def archive_days(spark: SparkSession, live: str, archive: str, schema, keep_days: int) -> None:
    """Move the partitions of ``live`` that lie more than ``keep_days`` days
    before the newest ``day`` of both tables to ``archive``.

    Rows leave ``live`` only once the archive has them. If a run ends in
    between, the next one archives them again, which changes nothing: a row
    replaces the archived one with its city and window. Nothing else may
    write to the old days of ``live`` meanwhile.
    """
    days = {
        path: [r.day for r in sink.read_or_empty(spark, path, schema).select("day").distinct().collect()]
        for path in (live, archive)
    }
    if not days[live]:
        return
    cutoff = max(days[live] + days[archive]) - dt.timedelta(days=keep_days)
    old = [day for day in days[live] if day < cutoff]
    if old:
        rows = spark.read.schema(schema).parquet(live).where(F.col("day").isin(old))
        sink.upsert(spark, rows, archive, ["city", "window_start"], "day", schema)
        sink.empty_partitions(spark, live, schema, "day", old)


# In which store each scored window is after archiving with three days kept, in DuckDB SQL.
ARCHIVED_WINDOWS_SQL = f"""
WITH w AS (SELECT city, window_start, CAST(window_start AS DATE) AS day, n, aqi FROM ({AIR_WINDOWS_SQL}))
SELECT city, window_start, day, CASE WHEN day < max(day) OVER () - 3 THEN 'archive' ELSE 'live' END AS store, n, aqi
FROM w
"""
