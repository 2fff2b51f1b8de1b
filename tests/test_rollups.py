"""Rollups, rankings and series jobs recomputed in Python from the window
summaries they build on."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from aerolens.plans import air, rollups, series, weather
from tests import brute


@pytest.fixture(scope="module")
def windows(spark, mid_dir):
    out = []
    for r in air.air_summary(spark, mid_dir).collect():
        d = r.asDict()
        d["score"] = brute.score(d["pm2_5"], d["pm10"], d["no2"], d["o3"])
        out.append(d)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_city_window_aqi(spark, mid_dir, windows):
    got = {(r.city, r.window_start): r.aqi for r in air.city_window_aqi(spark, mid_dir).collect()}
    assert len(got) == len(windows)
    for w in windows:
        assert _close(got[(w["city"], w["window_start"])], w["score"])


def test_band_counts_and_worst_cities(spark, mid_dir, windows):
    per_day = defaultdict(lambda: defaultdict(int))
    worst = defaultdict(dict)
    for w in windows:
        if w["city"] is None:
            continue
        s = w["score"]
        name = "unknown" if s is None else next(
            (n for b, n in [(50, "good"), (100, "moderate"), (150, "unhealthy_sensitive"),
                            (200, "unhealthy"), (300, "very_unhealthy")] if s <= b), "hazardous")
        day = w["window_start"].date()
        per_day[day][name] += 1
        if s is not None:
            worst[day][w["city"]] = max(worst[day].get(w["city"], s), s)
    got = {(r.day, r.band): (r.windows, r.share) for r in rollups.aqi_band_counts(spark, mid_dir).collect()}
    assert len(got) == sum(len(v) for v in per_day.values())
    for day, bands in per_day.items():
        total = sum(bands.values())
        for b, c in bands.items():
            assert got[(day, b)][0] == c and _close(got[(day, b)][1], c / total)
    top = {(r.day, r.rank): (r.city, r.max_aqi) for r in rollups.worst_cities_daily(spark, mid_dir).collect()}
    for day, cities in worst.items():
        ranked = sorted(cities.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (c, s) in enumerate(ranked, start=1):
            assert top[(day, i)] == (c, s)


def test_country_percentiles_nearest_rank(spark, mid_dir, windows):
    groups = defaultdict(list)
    for w in windows:
        if w["city"] is not None and w["country"] is not None and w["score"] is not None:
            groups[(w["country"], w["window_start"].date())].append(w["score"])
    got = {(r.country, r.day): (r.scores, r.p50, r.p90) for r in rollups.country_aqi_percentiles(spark, mid_dir).collect()}
    assert set(got) == set(groups)
    for k, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert got[k] == (n, xs[math.ceil(0.5 * n) - 1], xs[math.ceil(0.9 * n) - 1])


def test_rank_in_country(spark, mid_dir, windows):
    means = defaultdict(list)
    for w in windows:
        if w["city"] is not None and w["country"] is not None and w["score"] is not None:
            means[(w["window_start"].date(), w["country"], w["city"])].append(w["score"])
    got = {(r.day, r.country, r.city): (r.mean_aqi, r.rank) for r in rollups.city_rank_in_country(spark, mid_dir).collect()}
    assert set(got) == set(means)
    for (day, country, city), xs in means.items():
        m = got[(day, country, city)][0]
        assert _close(m, sum(xs) / len(xs))
        better = sum(1 for (d2, c2, _), (m2, _) in got.items() if d2 == day and c2 == country and m2 > m)
        assert got[(day, country, city)][1] == better + 1


def _by_city(windows, need_score):
    out = defaultdict(list)
    for w in windows:
        if w["city"] is None or (need_score and w["score"] is None):
            continue
        out[w["city"]].append(w)
    for v in out.values():
        v.sort(key=lambda w: w["window_start"])
    return out


STEP = dt.timedelta(minutes=2)


def test_streaks_transitions_and_moving_average(spark, mid_dir, windows):
    streaks = {}
    for city, ws in _by_city(windows, True).items():
        run = []
        for w in ws + [None]:
            if w is not None and w["score"] > 100 and (not run or w["window_start"] - run[-1]["window_start"] == STEP):
                run.append(w)
                continue
            if run:
                streaks[(city, run[0]["window_start"])] = (run[-1]["window_end"], len(run), max(x["score"] for x in run))
            run = [w] if w is not None and w["score"] > 100 else []
    got = {(r.city, r.streak_start): (r.streak_end, r.windows, r.peak_aqi)
           for r in series.exceedance_streaks(spark, mid_dir).collect()}
    assert got == streaks

    def band(s):
        return next((n for b, n in [(50, "good"), (100, "moderate"), (150, "unhealthy_sensitive"),
                                    (200, "unhealthy"), (300, "very_unhealthy")] if s <= b), "hazardous")

    trans = {}
    for city, ws in _by_city(windows, True).items():
        for a, b in zip(ws, ws[1:]):
            if band(a["score"]) != band(b["score"]):
                trans[(city, b["window_start"])] = (band(a["score"]), band(b["score"]),
                                                    (b["window_start"] - a["window_start"]) // STEP)
    got_t = {(r.city, r.window_start): (r.from_band, r.to_band, r.gap_windows)
             for r in series.aqi_band_transitions(spark, mid_dir).collect()}
    assert got_t == trans

    moving = {(r.city, r.window_start): (r.moving_aqi, r.frame_scores)
              for r in series.moving_average_aqi(spark, mid_dir).collect()}
    for city, ws in _by_city(windows, False).items():
        for i, w in enumerate(ws):
            frame = [x["score"] for x in ws[max(0, i - 4): i + 1] if x["score"] is not None]
            m, c = moving[(city, w["window_start"])]
            assert c == len(frame)
            assert _close(m, sum(frame) / len(frame) if frame else None)


def test_reading_gaps(spark, mid_dir, windows):
    expected = {}
    for city, ws in _by_city(windows, False).items():
        for a, b in zip(ws, ws[1:]):
            missing = (b["window_start"] - a["window_start"]) // STEP - 1
            if missing >= 30:
                expected[(city, a["window_start"] + STEP)] = (b["window_start"], missing)
    got = {(r.city, r.gap_start): (r.gap_end, r.missing_windows) for r in series.reading_gaps(spark, mid_dir).collect()}
    assert got == expected


def test_temperature_gap_fill(spark, mid_dir):
    ws = defaultdict(list)
    for r in weather.weather_summary(spark, mid_dir).collect():
        if r.city is not None and r.city != "Unknown":
            ws[r.city].append((r.window_start, r.temperature))
    expected = {}
    for city, pts in ws.items():
        pts.sort()
        for (s0, t0), (s1, t1) in zip(pts, pts[1:]):
            expected[(city, s0)] = (t0, False)
            g = (s1 - s0) // STEP - 1
            if 1 <= g <= 5:
                for k in range(1, g + 1):
                    expected[(city, s0 + k * STEP)] = (t0 + (t1 - t0) * k / (g + 1), True)
        expected[(city, pts[-1][0])] = (pts[-1][1], False)
    got = {(r.city, r.window_start): (r.temperature, r.filled) for r in series.temperature_gap_fill(spark, mid_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (t, f) in expected.items():
        assert got[k][1] == f and _close(got[k][0], t)


def test_a_city_without_variation_has_no_correlation(spark):
    rows = [("Calm", 2.0, pm) for pm in (1.0, 2.0, 3.0)] + [("Even", w, 7.1) for w in (1.0, 2.0, 3.0)]
    rows += [("Windy", w, 10.0 - 2 * w) for w in (1.0, 2.0, 4.0)] + [("Short", 1.0, 2.0), ("Short", 2.0, 3.0), ("Short", None, 4.0)]
    windows = spark.createDataFrame(rows, "city string, wind_speed double, pm2_5 double")
    got = {r.city: (r.pairs, r.correlation) for r in rollups.wind_pm_correlations(windows).collect()}
    assert got.pop("Windy") == (3, pytest.approx(-1.0))
    assert got == {"Calm": (3, None), "Even": (3, None), "Short": (2, None)}
