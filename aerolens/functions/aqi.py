"""Air-quality index from pollutant concentrations.

Each pollutant maps to a sub-index by linear interpolation inside its
concentration band; the composite score is the largest available
sub-index. A concentration outside every band (between two bands, negative
or above the top) has no sub-index and drops out, so this score is not a
regulatory index.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Index bands shared by all pollutants: (Ilo, Ihi).
INDEX_BANDS = [(0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500)]

# Concentration bands (Clo, Chi) in the order of INDEX_BANDS.
# PM2.5 and PM10 are in µg/m³, NO2 and O3 in ppb. O3 has five bands only.
PM25_BANDS = [(0.0, 12.0), (12.1, 35.4), (35.5, 55.4), (55.5, 150.4), (150.5, 250.4), (250.5, 500.4)]
PM10_BANDS = [(0, 54), (55, 154), (155, 254), (255, 354), (355, 424), (425, 604)]
NO2_BANDS = [(0, 53), (54, 100), (101, 360), (361, 649), (650, 1249), (1250, 2049)]
O3_BANDS = [(0, 54), (55, 70), (71, 85), (86, 105), (106, 200)]

# Molecular weights (g/mol) for µg/m³ to ppb at 25 °C (molar volume 24.45 L).
MOLAR_VOLUME = 24.45
NO2_WEIGHT = 46
O3_WEIGHT = 48

# Category names by upper score bound; above the last bound is hazardous.
BAND_NAMES = [
    (50, "good"),
    (100, "moderate"),
    (150, "unhealthy_sensitive"),
    (200, "unhealthy"),
    (300, "very_unhealthy"),
]
TOP_BAND_NAME = "hazardous"
NO_BAND_NAME = "unknown"


def to_ppb(ugm3: Column, weight: int) -> Column:
    """µg/m³ to ppb as ``x * 24.45 / weight``; NULL stays NULL."""
    return ugm3 * F.lit(MOLAR_VOLUME) / F.lit(float(weight))


def sub_index(x: Column, bands) -> Column:
    """Piecewise-linear sub-index; NULL when no band holds ``x``."""
    expr = None
    for (clo, chi), (ilo, ihi) in zip(bands, INDEX_BANDS):
        clo_f, chi_f, ilo_f, ihi_f = float(clo), float(chi), float(ilo), float(ihi)
        slope = (F.lit(ihi_f) - F.lit(ilo_f)) / (F.lit(chi_f) - F.lit(clo_f))
        value = slope * (x - F.lit(clo_f)) + F.lit(ilo_f)
        cond = (x >= F.lit(clo_f)) & (x <= F.lit(chi_f))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def pm25_index(pm25: Column) -> Column:
    return sub_index(pm25, PM25_BANDS)


def pm10_index(pm10: Column) -> Column:
    return sub_index(pm10, PM10_BANDS)


def no2_index(no2_ugm3: Column) -> Column:
    return sub_index(to_ppb(no2_ugm3, NO2_WEIGHT), NO2_BANDS)


def o3_index(o3_ugm3: Column) -> Column:
    return sub_index(to_ppb(o3_ugm3, O3_WEIGHT), O3_BANDS)


def sub_indices(pm25: Column, pm10: Column, no2: Column, o3: Column) -> list[Column]:
    return [pm25_index(pm25), pm10_index(pm10), no2_index(no2), o3_index(o3)]


def aqi_score(pm25: Column, pm10: Column, no2: Column, o3: Column) -> Column:
    """Largest non-null sub-index; NULL when none exists. Zero counts."""
    return F.greatest(*sub_indices(pm25, pm10, no2, o3))


def band_name(score: Column) -> Column:
    expr = F.when(score.isNull(), F.lit(NO_BAND_NAME))
    for bound, name in BAND_NAMES:
        expr = expr.when(score <= F.lit(float(bound)), F.lit(name))
    return expr.otherwise(F.lit(TOP_BAND_NAME))


def band_number(score: Column) -> Column:
    """1 to 6 by the same bounds as ``band_name``; NULL for a NULL score."""
    expr = F.when(score.isNull(), F.lit(None).cast("int"))
    for i, (bound, _) in enumerate(BAND_NAMES, start=1):
        expr = expr.when(score <= F.lit(float(bound)), F.lit(i))
    return expr.otherwise(F.lit(len(BAND_NAMES) + 1))


DOMINANT_NAMES = ["pm2_5", "pm10", "no2", "o3"]


def dominant(indices: list[Column]) -> Column:
    """Name of the largest non-null index, ties to the earlier name."""
    top = F.greatest(*indices)
    expr = F.when(top.isNull(), F.lit(None).cast("string"))
    for name, idx in zip(DOMINANT_NAMES, indices):
        expr = expr.when(idx == top, F.lit(name))
    return expr


def sql_sub_index(x: str, bands) -> str:
    """The sub-index rule as a SQL CASE expression over ``x``, for checking
    the column expressions with another engine."""
    parts = []
    for (clo, chi), (ilo, ihi) in zip(bands, INDEX_BANDS):
        c0, c1, i0, i1 = (f"CAST({float(v)!r} AS DOUBLE)" for v in (clo, chi, ilo, ihi))
        parts.append(f"WHEN {x} >= {c0} AND {x} <= {c1} THEN ({i1} - {i0}) / ({c1} - {c0}) * ({x} - {c0}) + {i0}")
    return "CASE " + " ".join(parts) + " END"


def sql_aqi_score(pm25: str, pm10: str, no2: str, o3: str) -> str:
    """The composite score as SQL: the largest non-null sub-index."""
    idx = [
        sql_sub_index(pm25, PM25_BANDS),
        sql_sub_index(pm10, PM10_BANDS),
        sql_sub_index(f"({no2} * {MOLAR_VOLUME!r} / {float(NO2_WEIGHT)!r})", NO2_BANDS),
        sql_sub_index(f"({o3} * {MOLAR_VOLUME!r} / {float(O3_WEIGHT)!r})", O3_BANDS),
    ]
    return "GREATEST(" + ", ".join(idx) + ")"
