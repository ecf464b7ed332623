"""Positions on the earth and the distances between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def degrees(text: Column, part: str, limit: int) -> Column:
    """The coordinate ``part`` of a JSON position; NULL if it is no number within ``limit``."""
    value = F.get_json_object(text, f"$.{part}").try_cast("double")
    return F.when(F.abs(value) <= limit, value)


def distance_km(x: str, y: str, to_x: str | Column, to_y: str | Column) -> Column:
    """Great-circle distance between two columns of longitudes and latitudes."""
    lat, to_lat = F.radians(y), F.radians(to_y)
    half = (F.pow(F.sin((to_lat - lat) / 2), 2) + F.cos(to_lat) * F.cos(lat)
            * F.pow(F.sin(F.radians((F.col(to_x) if isinstance(to_x, str) else to_x) - F.col(x)) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def in_space(x: str, y: str) -> list[Column]:
    """A position as the three coordinates of a point in space, in earth radii."""
    lat, lon = F.radians(y), F.radians(x)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def near_order(x: str, y: str, bits: int = 26) -> Column:
    """A number by which positions sort next to their neighbours: the bits of both coordinates in turn."""
    cells = [F.floor((F.col(c) + limit) / 360 * (1 << bits)).cast("long") for c, limit in ((x, 180), (y, 90))]
    return sum((F.shiftleft(F.shiftright(cell, b).bitwiseAND(F.lit(1)), 2 * b + i) for b in range(bits) for i, cell in enumerate(cells)), F.lit(0))
