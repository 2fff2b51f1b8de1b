"""Serving streams, the side-by-side entry point and date-range backfills."""

import datetime as dt

from pyspark.sql import functions as F

from aerolens.config import output_path
from aerolens.plans import serving


def _key(r):
    return (r.city, r.window_start)


def test_backfill_replaces_only_the_range(spark, mid_dir):
    full = serving.air_summary_backfill(spark, mid_dir)
    days = sorted({r.day for r in full.select("day").distinct().collect()})
    assert len(days) >= 3
    before = {r.day: r["count"] for r in full.groupBy("day").count().collect()}
    lo, hi = days[1], days[2]
    part = serving.air_summary_backfill(spark, mid_dir, lo, hi).collect()
    assert {r.day for r in part} == {lo}
    assert len(part) == before[lo]
    path = output_path(spark, mid_dir, "serving", "aqi_backfill")
    after = {r.day: r["count"] for r in spark.read.parquet(path).groupBy("day").count().collect()}
    assert after == before


def test_backfill_empties_days_that_lost_their_windows(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from aerolens.sinks import tables as sink

    path = str(tmp_path / "t")
    rows = spark.createDataFrame(
        [("a", 1, dt.date(2025, 1, 1)), ("b", 2, dt.date(2025, 1, 2)), ("c", 3, dt.date(2025, 1, 3))],
        "city string, n int, day date",
    )
    sink.replace_partitions(rows, path, ["day"])
    sink.empty_partitions(spark, path, rows.schema, "day", [dt.date(2025, 1, 2)])
    left = sorted((r.city, r.day) for r in spark.read.parquet(path).collect())
    assert left == [("a", dt.date(2025, 1, 1)), ("c", dt.date(2025, 1, 3))]
    assert spark.read.parquet(path).where(F.col("day") == dt.date(2025, 1, 2)).count() == 0
