"""Distances on the globe and a grid for finding near places.

The grid divides space, not latitude and longitude: a place is a point on a
sphere, and its cell a cube that the sphere passes through. Cells are then
equally large everywhere, and the poles and the date line need no care.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance of two places in degrees (haversine)."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half_lat = F.sin((b - a) / 2)
    half_lon = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    h = half_lat * half_lat + F.cos(a) * F.cos(b) * half_lon * half_lon
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _chord(radius_km: float) -> float:
    """Length of the straight line between two places ``radius_km`` apart."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))


def _cube(lat: str, lon: str, edge: float) -> Column:
    phi, lam = F.radians(lat), F.radians(lon)
    point = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    return F.struct(*[F.floor(p * F.lit(EARTH_RADIUS_KM / edge)).alias(axis) for axis, p in point.items()])


def grid_cell(lat: str, lon: str, radius_km: float) -> Column:
    """The grid cell of a place. Its edge is as long as the straight line
    between two places ``radius_km`` apart, and a little more for rounding."""
    return _cube(lat, lon, max(_chord(radius_km) * 1.0001, 0.001))


def block(lat: str, lon: str, radius_km: float) -> Column:
    """A cell so small that all places in it lie within ``radius_km`` of each
    other. Below a metre, each place is a block of its own."""
    if radius_km < 0.001:
        return F.struct(F.col(lat).alias("x"), F.col(lon).alias("y"))
    return _cube(lat, lon, _chord(radius_km) * 0.9999 / math.sqrt(3))


def near_cells(lat: str, lon: str, radius_km: float) -> Column:
    """All cells that can hold a place within ``radius_km``, as an array."""
    steps = (-1, 0, 1)

    def around(cell: Column) -> Column:
        return F.array(*[
            F.struct((cell["x"] + i).alias("x"), (cell["y"] + j).alias("y"), (cell["z"] + k).alias("z"))
            for i in steps for j in steps for k in steps
        ])

    # Through an array of one cell, so that its place is worked out once.
    return F.flatten(F.transform(F.array(grid_cell(lat, lon, radius_km)), around))
