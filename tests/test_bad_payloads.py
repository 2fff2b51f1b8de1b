"""Payload text that is nearly JSON, and times outside every calendar. All
messages here are made up for the test."""

import datetime as dt

import pytest

from aerolens import schemas
from aerolens.plans import air, serving, topics, weather

T0 = dt.datetime(2025, 9, 4, 12, 0, tzinfo=dt.timezone.utc)
TEXTS = [
    '{"city": "Oslo", "dt": 1756987200}',
    '{"city": "Oslo"} and more',
    '{"city": "Bergen", "city": "Oslo"}',
    '{"city": "Oslo"}, {"city": "Oslo"}',
    '{"city": "Oslo"}] {',
    '{"city": "Oslo", "dt": 17569872000000000}',
    "",
    None,
]
READABLE = [1, 3, 6]


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(i, "Oslo", text, T0) for i, text in enumerate(TEXTS, start=1)]
    for table in ("weather_messages", "air_messages", "weather_summaries", "air_summaries"):
        spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def test_only_whole_objects_are_read(spark, folder):
    for job in (weather.weather_parse, air.air_parse):
        rows = job(spark, folder).collect()
        assert len(rows) == len(TEXTS)
        good = {r.seq: r.city for r in rows if r.city == "Oslo"}
        assert sorted(good) == READABLE
    for job in (serving.load_weather_serving, serving.load_air_serving):
        assert sorted(r.seq for r in job(spark, folder).collect()) == READABLE


def test_times_out_of_range_are_null(spark, folder):
    lags = topics.ingest_lag_stats(spark, folder).where("topic = 'weather'").collect()
    assert [(r.rows, r.with_lag) for r in lags] == [(len(TEXTS), 1)]
    assert [r.n for r in weather.weather_summary_event_time(spark, folder).collect()] == [1]
