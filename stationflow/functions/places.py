"""Distances between stations, and a grid that finds those nearby.

Distances are great circles on a sphere. A station is a point in space, so a distance
takes no trigonometry per pair, and poles and the date line need no care.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def located(stations: DataFrame) -> DataFrame:
    """Stations with valid coordinates."""
    return stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def point(latitude: Column, longitude: Column) -> Column:
    """The place as a point on a sphere of radius 1."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.struct(
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )


def distance_km(a: Column, b: Column) -> Column:
    """Distance of two points along the surface."""
    chord = F.sqrt(sum(((a[c] - b[c]) * (a[c] - b[c]) for c in "yz"), (a["x"] - b["x"]) * (a["x"] - b["x"])))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def _rows_and_columns(radius_km: float) -> tuple[float, int]:
    """Height in degrees of the grid's rows, about twice the radius, and their number."""
    rows = max(1, math.floor(math.pi * EARTH_RADIUS_KM / (2 * radius_km)))
    return 180 / rows, rows


def _columns(row: Column, height: float) -> Column:
    """Number of cells in a row: about as wide as high at the row's middle."""
    return F.greatest(F.lit(1), F.floor(360 / height * F.cos(F.radians((row + 0.5) * height - 90)))).cast("int")


def cell(latitude: Column, longitude: Column, radius_km: float) -> Column:
    """The grid cell of a place, for searches within ``radius_km``."""
    height, rows = _rows_and_columns(radius_km)
    row = F.least(F.floor((latitude + 90) / height), F.lit(rows - 1)).cast("int")
    n = _columns(row, height)
    return F.struct(row.alias("row"), F.pmod(F.floor((longitude + 180) / 360 * n).cast("int"), n).alias("column"))


def cells_within(latitude: Column, longitude: Column, radius_km: float) -> Column:
    """All grid cells that a circle of ``radius_km`` around a place may touch, each once."""
    height, rows = _rows_and_columns(radius_km)
    reach = min(180.0, math.degrees(radius_km / EARTH_RADIUS_KM) * 1.000001)
    # Half the circle's width in degrees of longitude; around a pole it has all of them.
    ratio = math.sin(math.radians(min(reach, 90))) / F.cos(F.radians(latitude))
    half = F.when(F.abs(latitude) + reach >= 90, 180.0).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * 1.000001)
    row_of = lambda lat: F.least(F.greatest(F.floor((lat + 90) / height), F.lit(0)), F.lit(rows - 1)).cast("int")

    def in_row(row: Column) -> Column:
        n = _columns(row, height)
        first = F.floor((longitude + 180 - half) / 360 * n).cast("int")
        last = F.least(F.floor((longitude + 180 + half) / 360 * n).cast("int"), first + n - 1)
        return F.transform(F.sequence(first, last), lambda c: F.struct(row.alias("row"), F.pmod(c, n).alias("column")))

    return F.flatten(F.transform(F.sequence(row_of(latitude - reach), row_of(latitude + reach)), in_row))
