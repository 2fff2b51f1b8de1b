"""Plain-Python statements of the parsing and summary rules.

They read one record at a time with the standard library, independent of
the Spark code, and serve as the brute-force side of the comparisons.
"""

from __future__ import annotations

import json
import math
import re
import struct
from datetime import datetime, timedelta, timezone

UNKNOWN = "Unknown"
DIGITS = re.compile(r"\s*[+-]?[0-9]+\s*")
LOCAL = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def decode(value):
    try:
        return json.loads(value)
    except (ValueError, TypeError):
        return None


def is_num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def local_time(text):
    if not isinstance(text, str):
        return None
    m = LOCAL.fullmatch(text)
    if not m:
        return None
    try:
        return datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def weather_row(value):
    """Typed weather fields of one message, or the sentinel."""
    sentinel = dict(country=UNKNOWN, state=UNKNOWN, city=UNKNOWN, neighbourhood=UNKNOWN,
                    temperature=0.0, feels_like_temp=0.0, wind_speed=0.0, humidity=0,
                    pressure=0, cloud_cover=0, visibility=0, lat=0.0, lon=0.0,
                    created_at=None, parse_error=value[:100])
    rec = decode(value)
    if not isinstance(rec, dict):
        return sentinel
    for k in ("main", "wind", "clouds", "coord"):
        if k in rec and not isinstance(rec[k], dict):
            return sentinel
    main, wind, clouds, coord = (rec.get(k, {}) for k in ("main", "wind", "clouds", "coord"))
    for obj, k in ((main, "temp"), (main, "feels_like"), (wind, "speed")):
        if k in obj and not is_num(obj[k]):
            return sentinel
    ints = {}
    for name, obj, k in (("humidity", main, "humidity"), ("pressure", main, "pressure"),
                         ("cloud_cover", clouds, "all"), ("visibility", rec, "visibility")):
        if k not in obj:
            ints[name] = 0
        elif is_num(obj[k]):
            ints[name] = int(obj[k])
        elif isinstance(obj[k], str) and DIGITS.fullmatch(obj[k]):
            ints[name] = int(obj[k])
        else:
            return sentinel
    city = rec["city"] if "city" in rec else rec.get("name", UNKNOWN)
    return dict(
        country=rec.get("country", UNKNOWN), state=rec.get("state", UNKNOWN), city=city,
        neighbourhood=rec.get("neighbourhood", UNKNOWN),
        temperature=round(main.get("temp", 273.15) - 273.15, 2),
        feels_like_temp=round(main.get("feels_like", 273.15) - 273.15, 2),
        wind_speed=round(wind.get("speed", 0.0), 2),
        lat=coord.get("lat", 0.0), lon=coord.get("lon", 0.0),
        created_at=local_time(rec.get("created_at")), parse_error=None, **ints,
    )


AIR_POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]


def air_row(value):
    """Typed air fields of one message, or the sentinel."""
    sentinel = dict({p: 0.0 for p in AIR_POLLUTANTS}, aqi=0.0, lat=0.0, lon=0.0,
                    created_at=None, city=None, country=None, parse_error=value[:100])
    rec = decode(value)
    if not isinstance(rec, dict):
        return sentinel
    first = {}
    if "list" in rec:
        lst = rec["list"]
        if not isinstance(lst, list) or not lst or not isinstance(lst[0], dict):
            return sentinel
        first = lst[0]
    if "coord" in rec and not isinstance(rec["coord"], dict):
        return sentinel
    for k in ("components", "main"):
        if k in first and not isinstance(first[k], dict):
            return sentinel
    comp, main, coord = first.get("components", {}), first.get("main", {}), rec.get("coord", {})

    def num(obj, k):
        x = obj.get(k)
        return float(x) if is_num(x) else None

    out = {p: num(comp, p) for p in AIR_POLLUTANTS}
    out.update(aqi=num(main, "aqi"), lat=coord.get("lat", 0.0), lon=coord.get("lon", 0.0),
               created_at=local_time(rec.get("created_at")), city=rec.get("city", UNKNOWN),
               country=rec.get("country", UNKNOWN), parse_error=None)
    return out


def window_of(ts: datetime) -> datetime:
    micros = (ts - EPOCH) // timedelta(microseconds=1)
    return EPOCH + timedelta(microseconds=micros - micros % 120_000_000)


def mean_round2(values):
    return round(math.fsum(f32(v) for v in values) / len(values), 2)


def weather_summary(messages):
    """messages: iterable of (seq, value, ingest_ts) -> {(city, window_start): dict}."""
    groups = {}
    for seq, value, ts in messages:
        row = weather_row(value)
        groups.setdefault((row["city"], window_of(ts)), []).append((seq, row))
    out = {}
    for key, items in groups.items():
        items.sort(key=lambda t: t[0])
        rows = [r for _, r in items]
        first = rows[0]
        n = len(rows)
        times = [r["created_at"] for r in rows if r["created_at"] is not None]
        out[key] = dict(
            n=n, country=first["country"], state=first["state"], neighbourhood=first["neighbourhood"],
            temperature=mean_round2([r["temperature"] for r in rows]),
            feels_like_temp=mean_round2([r["feels_like_temp"] for r in rows]),
            wind_speed=mean_round2([r["wind_speed"] for r in rows]),
            humidity=int(sum(r["humidity"] for r in rows) / n),
            pressure=int(sum(r["pressure"] for r in rows) / n),
            cloud_cover=int(sum(r["cloud_cover"] for r in rows) / n),
            visibility=int(sum(r["visibility"] for r in rows) / n),
            lat=first["lat"], lon=first["lon"], created_at=times[-1] if times else None,
        )
    return out


def air_summary(messages):
    """messages: iterable of (seq, value, ingest_ts) -> {(city, window_start): dict}."""
    groups = {}
    for seq, value, ts in messages:
        row = air_row(value)
        groups.setdefault((row["city"], window_of(ts)), []).append((seq, row))
    out = {}
    for key, items in groups.items():
        items.sort(key=lambda t: t[0])
        rows = [r for _, r in items]
        res = {"n": len(rows)}
        for m in AIR_POLLUTANTS + ["aqi"]:
            res[m] = mean_round2([r[m] or 0.0 for r in rows])
        for attr in ("country", "lat", "lon", "created_at"):
            present = [r[attr] for r in rows if r[attr] not in (None, "", 0)]
            res[attr] = present[-1] if present else None
        out[key] = res
    return out


PM25 = [(0.0, 12.0), (12.1, 35.4), (35.5, 55.4), (55.5, 150.4), (150.5, 250.4), (250.5, 500.4)]
PM10 = [(0, 54), (55, 154), (155, 254), (255, 354), (355, 424), (425, 604)]
NO2 = [(0, 53), (54, 100), (101, 360), (361, 649), (650, 1249), (1250, 2049)]
O3 = [(0, 54), (55, 70), (71, 85), (86, 105), (106, 200)]
INDEX = [(0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500)]


def sub_index(c, bands):
    if c is None:
        return None
    for (lo, hi), (ilo, ihi) in zip(bands, INDEX):
        if lo <= c <= hi:
            return (ihi - ilo) / (hi - lo) * (c - lo) + ilo
    return None


def score(pm25, pm10, no2, o3):
    idx = [sub_index(pm25, PM25), sub_index(pm10, PM10),
           sub_index(None if no2 is None else no2 * 24.45 / 46, NO2),
           sub_index(None if o3 is None else o3 * 24.45 / 48, O3)]
    idx = [i for i in idx if i is not None]
    return max(idx) if idx else None
