"""Archiving of serving days and the search for the nearest score."""

import datetime as dt
import math
import random

import pytest

from aerolens.plans import archive, fallback
from aerolens.sinks import tables as sink

SCHEMA = "city string, window_start timestamp, n bigint, aqi double, day date"


def _row(city, day, n=1):
    start = dt.datetime(2025, 9, day, 12, tzinfo=dt.timezone.utc)
    return (city, start, n, 10.0, start.date())


def test_archive_survives_interruption_and_takes_late_rows(spark, tmp_path, monkeypatch):
    live, old = str(tmp_path / "live"), str(tmp_path / "archive")
    schema = spark.createDataFrame([], SCHEMA).schema

    def move():
        archive.archive_days(spark, live, old, schema, 3)
        return [
            sorted((r.city or "", r.day.day, r.n) for r in sink.read_or_empty(spark, path, schema).collect())
            for path in (live, old)
        ]

    assert move() == [[], []]
    rows = [_row("Oslo", 1), _row(None, 1), _row("Oslo", 4), _row("Oslo", 5)]
    sink.replace_partitions(spark.createDataFrame(rows, schema), live, ["day"])

    def broken(*args):
        raise OSError("the cluster went away")

    with monkeypatch.context() as m:
        m.setattr(sink, "empty_partitions", broken)
        with pytest.raises(OSError):
            move()
    after = [[("Oslo", 4, 1), ("Oslo", 5, 1)], [("", 1, 1), ("Oslo", 1, 1)]]
    assert move() == after
    assert move() == after
    sink.append(spark.createDataFrame([_row("Oslo", 1, 7), _row("Bergen", 1)], schema), live, ["day"])
    assert move() == [after[0], [("", 1, 1), ("Bergen", 1, 1), ("Oslo", 1, 7)]]


def _distance(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_sources_reach_round_the_globe(spark):
    rnd = random.Random(5)
    spot = lambda: (rnd.uniform(-90, 90), rnd.uniform(-180, 180))
    near = [(1, i, *spot(), float(i)) for i in range(60)] + [(1, 90, 0.0, 180.0, 1.0), (1, 80, 0.0, 180.0, 2.0)]
    far = [(2, 5, -60.0, 10.0, 3.0)]
    holes = [(s, 1000 + i, *spot()) for i in range(40) for s in (1, 2, 3)] + [(1, 2000, 0.0, 180.0), (2, 2001, 60.0, -170.0)]
    got = {
        (r.sweep_id, r.lat, r.lon): (r.source_location_id, r.distance_km, r.aqi)
        for r in fallback.nearest_sources(
            spark.createDataFrame(holes, "sweep_id bigint, location_id bigint, lat double, lon double"),
            spark.createDataFrame(near + far, "sweep_id bigint, location_id bigint, lat double, lon double, aqi double"),
        ).collect()
    }
    assert got[1, 0.0, 180.0] == (80, 0.0, 2.0)
    assert len(got) == 82 and all(sweep != 3 for sweep, _, _ in got)
    for (sweep, lat, lon), (source, distance, aqi) in got.items():
        best = min((_distance((lat, lon), s[2:4]), s[1], s[4]) for s in near + far if s[0] == sweep)
        assert (source, aqi) == best[1:] and distance == pytest.approx(best[0], abs=1e-6)
