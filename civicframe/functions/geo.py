"""Coordinate parsing and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions.numbers import plain_decimal

EARTH_RADIUS_KM = 6371.0


def lat_lon(text: Column) -> tuple[Column, Column]:
    """Split ``'lat, lon'`` at its first comma into two doubles.

    Each trimmed part is a double when it is a plain decimal, else null; a
    text without a comma is all latitude and has a null longitude.
    """
    pos = F.instr(text, ",")
    lat_text = F.when(pos > 0, F.substring(text, F.lit(1), pos - 1)).otherwise(text)
    lon_text = F.when(pos > 0, F.substring(text, pos + 1, F.lit(1_000_000)))
    return plain_decimal(lat_text), plain_decimal(lon_text)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))
