"""Neighbours, level shifts and runs against plain statements of their rules."""

import math

import numpy as np
import pandas as pd
import pytest

from aerolens.plans import drift


def every_cut(x, least):
    """The best segments of a series by trying all of them, shortest first."""
    n, penalty = len(x), float(np.var(x)) * math.log(len(x))

    def cost(a, b):
        return float(((x[a:b] - x[a:b].mean()) ** 2).sum())

    best = {0: [(-penalty, 0, ())]}
    for end in range(least, n + 1):
        ways = [
            (round(c + cost(begin, end) + penalty, 9), parts + 1, shifts + ((begin,) if begin else ()))
            for begin in best if end - begin >= least for c, parts, shifts in best[begin]
        ]
        if ways:
            best[end] = [min(ways)]
    return list(best[n][0][2]) if n in best else []


@pytest.mark.parametrize("seed", range(25))
def test_shifts_are_the_cheapest_cuts(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.choice([5.0, 20.0, 60.0], 6), rng.integers(3, 40, 6))
    level = (levels * np.exp(rng.normal(0, 0.3 * (seed % 3), len(levels)))).round(2)
    times = pd.date_range("2025-09-24", periods=len(level), freq="7min")
    windows = pd.DataFrame({"city": "Oslo", "window_start": times, "pm2_5": level}).sample(frac=1, random_state=seed)
    found = drift.segmenter(5)(windows)
    cuts = every_cut(np.log1p(level), 5)
    assert list(found["shift_at"]) == list(times[cuts])
    edges = [0, *cuts, len(level)]
    means = [level[a:b].mean() for a, b in zip(edges, edges[1:])]
    assert found["level_before"].tolist() == pytest.approx(means[:-1])
    assert found["level_after"].tolist() == pytest.approx(means[1:])


def test_a_level_series_or_a_short_one_has_no_shift():
    for level in ([3.0] * 100, [1.0, 90.0] * 4, [-5.0] * 30 + [0.0] * 30):
        times = pd.date_range("2025-09-24", periods=len(level), freq="2min")
        assert drift.segmenter(10)(pd.DataFrame({"city": "Oslo", "window_start": times, "pm2_5": level})).empty


def test_a_long_series_is_cut_in_good_time():
    level = np.exp(np.random.default_rng(1).normal(size=12_000)) + np.repeat([1, 50, 4], 4_000)
    times = pd.date_range("2025-01-01", periods=len(level), freq="2min")
    found = drift.segmenter(10)(pd.DataFrame({"city": "Oslo", "window_start": times, "pm2_5": level}))
    assert len(found) >= 2


def test_a_level_neighbour_is_not_followed(spark):
    rising = [1.0, 4.0, 2.0, 8.0, 5.0, 7.0, 3.0, 9.0]
    levels = {"Level": [5.0] * 8, "Leads": rising, "Follows": [6.0, *rising[:-1]]}
    blocks = spark.createDataFrame([(c, b, x) for c, xs in levels.items() for b, x in enumerate(xs)], "city string, block long, level double")
    pairs = spark.createDataFrame([("Follows", "Level"), ("Follows", "Leads"), ("Level", "Leads")], "city string, neighbour string")
    found = [tuple(r) for r in drift.closest_leads(blocks, pairs, 4, 6).collect()]
    assert found == [("Follows", "Leads", 6, pytest.approx(1.0), 7)]
