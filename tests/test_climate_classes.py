"""Climate classes of well-known kinds of climate, and of random ones."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest

from stationflow import jobs
from stationflow.operators.climate_classes import koppen_climate_classes
from tests.conftest import sf_dir

CLASSES = {"Af", "Am", "Aw", "BWh", "BWk", "BSh", "BSk", "ET", "EF"}
CLASSES |= {"C" + a + b for a, b in product("swf", "abc")} | {"D" + a + b for a, b in product("swf", "abcd")}

# Rounded monthly temperatures and precipitation, January to December, made up after the
# typical shape of each class.
YEARS = {
    "Cfb": ([4, 5, 7, 10, 13, 16, 18, 18, 15, 12, 7, 5], [55, 41, 42, 44, 49, 45, 45, 50, 49, 69, 59, 55]),
    "Csa": ([8, 9, 11, 14, 18, 23, 26, 26, 22, 17, 13, 9], [67, 73, 58, 81, 53, 34, 19, 37, 73, 113, 115, 81]),
    "Cwa": ([5, 8, 12, 17, 22, 27, 29, 28, 24, 18, 12, 7], [5, 9, 20, 40, 70, 150, 200, 160, 90, 40, 15, 5]),
    "Af": ([26, 27, 27, 28, 28, 28, 28, 28, 28, 28, 27, 26], [230, 110, 170, 150, 170, 130, 150, 150, 160, 160, 250, 330]),
    "Aw": ([24, 25, 27, 29, 29, 28, 27, 27, 27, 27, 26, 24], [5, 5, 10, 40, 150, 300, 350, 320, 250, 120, 20, 5]),
    "BWh": ([14, 16, 18, 22, 26, 28, 29, 29, 27, 24, 19, 15], [5, 4, 4, 1, 1, 0, 0, 0, 0, 1, 3, 6]),
    "BSk": ([-3, 0, 5, 9, 14, 20, 24, 23, 18, 11, 3, -2], [10, 10, 25, 35, 50, 40, 45, 40, 25, 20, 15, 10]),
    "Dfb": ([-7, -6, -1, 7, 13, 17, 19, 17, 11, 5, -1, -5], [52, 41, 35, 37, 49, 80, 85, 82, 68, 71, 55, 52]),
    "Dwd": ([-45, -40, -25, -8, 5, 14, 16, 12, 3, -14, -35, -44], [4, 3, 3, 6, 15, 40, 50, 40, 20, 9, 7, 5]),
    "ET": ([-20, -20, -18, -10, -2, 3, 6, 5, 1, -6, -12, -17], [20, 20, 20, 15, 15, 20, 30, 35, 30, 25, 25, 20]),
    "EF": ([-25, -40, -50, -60, -60, -60, -62, -62, -60, -50, -38, -26], [5] * 12),
}


def test_typical_years_in_both_hemispheres(spark):
    rows = []
    for name, (temps, rains) in YEARS.items():
        for south in (0, 6):
            rows += [(f"{name}{south}", 1 + (m + south) % 12, float(temps[m]), float(rains[m])) for m in range(12)]
    rows += [("gap", m, 10.0, 50.0) for m in range(1, 12)] + [("null", m, None if m == 3 else 9.0, 5.0) for m in range(1, 13)]
    found = koppen_climate_classes(spark.createDataFrame(rows, "station_id string, month int, temp double, rain double"))
    assert {r.station_id: r.climate_class for r in found.collect()} == {f"{n}{s}": n for n in YEARS for s in (0, 6)}


def test_every_year_has_one_of_thirty_classes(spark):
    rng, rows = random.Random(7), []
    for i in range(3000):
        mean, swing, rain, turn = rng.uniform(-45, 30), rng.uniform(0, 35), rng.choice([5, 30, 80, 250]), rng.random() * 12
        rows += [(str(i), m, mean + swing * math.cos((m - 7) * math.pi / 6), rain * (1.02 + math.cos((m - turn) * math.pi / 6)) ** 2) for m in range(1, 13)]
    found = koppen_climate_classes(spark.createDataFrame(rows, "station_id string, month int, temp double, rain double")).collect()
    assert len(CLASSES) == 30 and len(found) == 3000
    assert {r.climate_class for r in found} <= CLASSES and len({r.climate_class for r in found}) > 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stations_with_full_normals(spark, folder):
    found = jobs.koppen_climate_classes(spark, sf_dir(folder))
    assert found.columns == ["station_id", "climate_class", "mean_temp_c", "annual_precip_mm"]
    rows = found.collect()
    assert len({r.station_id for r in rows}) == len(rows) > 0 and {r.climate_class for r in rows} <= CLASSES
