"""Sweep bookkeeping, range validation, archiving and provider lookups."""

import time
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from aerolens.plans import  topics
from tests import brute


def _rows(d, table):
    return pq.read_table(f"{d}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reading_range_validation(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    expected = set()
    rules = {
        "weather": (brute.weather_row, {"temperature": (-90, 60), "feels_like_temp": (-90, 60), "humidity": (0, 100),
                                        "pressure": (870, 1085), "visibility": (0, 10000), "lat": (-90, 90),
                                        "lon": (-180, 180)}),
        "air": (brute.air_row, {**{p: (0, None) for p in brute.AIR_POLLUTANTS}, "aqi": (1, 5),
                                "lat": (-90, 90), "lon": (-180, 180)}),
    }
    for topic, table in (("weather", "weather_messages"), ("air", "air_messages")):
        parser, ranges = rules[topic]
        for r in _rows(d, table):
            row = parser(r["value"])
            if row["parse_error"] is not None:
                continue
            for col, (lo, hi) in ranges.items():
                v = row[col]
                if v is None or not brute.is_num(v):
                    continue
                if (lo is not None and v < lo) or (hi is not None and v > hi):
                    expected.add((topic, r["seq"], col, float(v)))
    got = {(r.topic, r.seq, r.rule, r.value) for r in topics.reading_range_validation(spark, d).collect()}
    assert got == expected
