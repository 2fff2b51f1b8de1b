"""Alerts, the provider feed, as-of joins, catalog versions and stored
percentiles over input that arrives in parts."""

import bisect
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from aerolens import schemas
from aerolens.operators.asof import latest_before
from aerolens.plans import feed, percentiles
from aerolens.sinks.versions import record_catalog, valid_at
from aerolens.sources import provider

T0 = dt.datetime(2025, 9, 24, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _add(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_the_feed_gives_each_answer_once(spark, tmp_path):
    tables = str(tmp_path)
    places = [(1, "Oslo", "NO", 59.9, 10.7), (2, "Oslo again", "NO", 59.9, 10.7), (3, " ", "NO", 1.0, 1.0), (4, "Nowhere", None, None, 2.0)]
    _add(spark, f"{tables}/locations.parquet", places, schemas.LOCATIONS)

    def record(*rows):
        _add(spark, f"{tables}/provider_recordings.parquet", rows, schemas.RECORDINGS)
        followed = sorted((r.location_id, r.recording_id) for r in feed.provider_feed(spark, tables).collect())
        once = spark.read.format(provider.FORMAT).load(feed.stored_feed(spark, tables))
        assert once.schema == spark.createDataFrame([], provider.ANSWERS).schema
        assert sorted((r.location_id, r.recording_id) for r in once.collect()) == followed
        return followed

    assert record((9, "air", 1.0, 1.0, at(0), 200, "{}")) == []
    first = [(1, 5), (2, 5)]
    assert record((5, "weather", 59.9, 10.7, at(1), None, None)) == first
    assert record((4, "air", 59.9, 10.7, at(2), 500, "x"), (6, "air", 59.9, 10.7, at(1), 200, "{")) == [(1, 4), (1, 5), (1, 6), (2, 4), (2, 5), (2, 6)]


@pytest.mark.parametrize("block_seconds", [60, 3600, 10**7])
def test_latest_before_equals_a_search_of_all_rows(spark, block_seconds):
    rng = random.Random(4)
    left = [(i, rng.choice(["a", "b", None]), at(rng.randrange(300))) for i in range(200)]
    right = [(i, rng.choice(["a", "b", None]), at(rng.randrange(300)), i * 1.5) for i in range(60)]
    rows = spark.createDataFrame(left, "seq long, city string, at timestamp")
    other = spark.createDataFrame(right, "seq long, city string, at timestamp, level double")
    found = latest_before(rows, other, ["city"], "at", "seq", "last", block_seconds).collect()
    want = {i: max(((t, j) for j, d, t, _ in right if d == c and t <= u), default=(None, None))[1] for i, c, u in left}
    assert {r.seq: r["last"] and r["last"].seq for r in found} == want


def test_a_catalog_keeps_its_versions(spark, tmp_path):
    path = str(tmp_path / "versions")

    def record(day, *rows):
        catalog = spark.createDataFrame([(i, name, "NO", 1.0, None) for i, name in rows], schemas.LOCATIONS)
        return record_catalog(spark, catalog, path, F.lit(at(day * 1440)))

    record(0, (1, "Christiania"), (2, None))
    record(1, (1, "Christiania"), (2, None))
    versions = record(2, (1, "Oslo"), (3, "Bergen"))
    assert versions.count() == 4
    moments = spark.createDataFrame([(day, at(day * 1440)) for day in range(4)], "day int, moment timestamp")
    names = moments.join(versions, valid_at(versions, "moment")).orderBy("day", "location_id").collect()
    assert [(r.day, r.name) for r in names] == [
        (0, "Christiania"), (0, None), (1, "Christiania"), (1, None), (2, "Oslo"), (2, None), (2, "Bergen"), (3, "Oslo"), (3, None), (3, "Bergen"),
    ]


def test_stored_percentiles_stay_near_their_rank(spark, tmp_path):
    rng, tables, levels = random.Random(2), str(tmp_path), {}

    def deliver(first_seq, days):
        rows = []
        for seq in range(first_seq, first_seq + 700):
            day, level = rng.choice(days), rng.choice([7.0, round(rng.lognormvariate(2, 1), 1)])
            levels.setdefault(day, []).append(level)
            payload = {"city": "Oslo", "list": [{"main": {"aqi": 1}, "components": {"pm2_5": level}}]}
            rows.append((seq, "Oslo", json.dumps(payload), at(day * 1440 + rng.randrange(1440))))
        _add(spark, f"{tables}/air_messages.parquet", rows, schemas.ENVELOPE)

    day = lambda n: at(n * 1440).date()
    for part, days in enumerate(([0, 1], [1, 2, 3])):
        deliver(part * 1000, days)
        ranges = [(day(a), day(b)) for a in range(4) for b in range(a, 4)]
        for r in percentiles.pm25_range_percentiles(spark, tables, ranges).collect():
            values = sorted(v for d, own in levels.items() if r.first_day <= day(d) <= r.last_day for v in own)
            assert r.n == len(values)
            for percent, found in ((50, r.p50), (90, r.p90), (99, r.p99)):
                rank, low, high = -(-r.n * percent // 100), bisect.bisect_left(values, found) + 1, bisect.bisect_right(values, found)
                assert low <= high and max(low - rank, rank - high) <= r.n // 50
