"""Drought index, probability functions, and the search for stations nearby."""

from __future__ import annotations

import math
import random
from statistics import NormalDist, mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.functions.distributions import gamma_probability
from stationflow.functions.places import distance_km, point
from stationflow.operators import climate_sql
from stationflow.operators.climate import drought_index
from stationflow.operators.neighbours import fill_temperature_gaps, station_pairs, storm_events
from stationflow.operators.network import operating_years
from tests.conftest import assert_same_rows, duck, sf_dir


def test_gamma_probability_of_whole_shapes():
    # For a whole shape n it is the chance of n or more events of a Poisson variable.
    for n in (1, 2, 5, 30, 90):
        for x in (0.0, 1e-9, 0.3, n - 0.5, float(n), n + 2.0, 3.0 * n):
            want = 1 - sum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(n)) if x else 0
            assert gamma_probability(np.array([x]), np.array([float(n)]))[0] == pytest.approx(want, abs=1e-12)


def test_gamma_probability_is_smooth_and_monotone():
    for shape in (0.05, 0.7, 3.3, 250.0, 40_000.0):
        x = np.linspace(0, 3 * shape + 3, 2000)
        p = gamma_probability(x, np.full(len(x), shape))
        assert p[0] == 0 and p[-1] > 0.9 and (np.diff(p) > -1e-12).all()


def test_drought_index_against_single_series(spark):
    """Recomputes the index of every series from the readings, one at a time."""
    path = sf_dir("sf0.1")
    found = jobs.drought_index(spark, path)
    assert found.columns == ["station_id", "year", "month", "precip_mm_day", "spi"]
    series: dict = {}
    for r in found.collect():
        series.setdefault((r.station_id, r.month), []).append((r.precip_mm_day, r.spi))
    assert len(series) > 50
    for values in series.values():
        assert len(values) >= 20
        rain = [x for x, _ in values if x > 0]
        a = math.log(mean(rain)) - mean(map(math.log, rain))
        shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
        dry = 1 - len(rain) / len(values)
        for x, spi in values:
            p = dry + (1 - dry) * gamma_probability(np.array([x * shape / mean(rain)]), np.array([shape]))[0]
            want = 3 if p >= 1 else -3 if p <= 0 else max(-3, min(3, NormalDist().inv_cdf(p)))
            assert spi == pytest.approx(want, abs=1e-6)
        ordered = sorted(values)
        assert all(a[1] <= b[1] + 1e-12 for a, b in zip(ordered, ordered[1:]))


def test_drought_needs_three_months_and_different_amounts(spark):
    columns = "station_id string, date date, year int, month int, precip_mm double"
    rows = [("A", None, y, m, float(y % 7)) for y in range(1950, 1975) for m in (1, 2, 3, 5)]
    rows += [("B", None, y, m, 2.5) for y in range(1950, 1975) for m in (1, 2, 3)]
    table = spark.createDataFrame(rows, columns).withColumn("date", F.make_date("year", "month", F.lit(1)))
    found = drought_index(table).collect()
    assert {(r.station_id, r.month) for r in found} == {("A", 3)}
    assert len(found) == 25
    assert drought_index(table.where("false")).count() == 0


@pytest.mark.parametrize("radius_km", [30.0, 500.0, 4000.0, 25000.0])
def test_nearby_stations_equal_all_pairs(spark, radius_km):
    rng = random.Random(3)
    places = [(f"S{i}", rng.choice([rng.uniform(-90, 90), 89.9, -89.95, 60.0]), rng.choice([rng.uniform(-180, 180), 179.95, -179.95])) for i in range(150)]
    places += [("N1", 90.0, 0.0), ("N2", 90.0, 120.0), ("E", 10.0, 180.0), ("W", 10.0, -180.0), ("bad", 91.0, 0.0), ("none", None, 3.0)]
    table = spark.createDataFrame(places, "station_id string, latitude double, longitude double")
    found = [(r.station_id, r.other) for r in station_pairs(table, radius_km).collect()]

    def distance(a, b):
        (la, oa), (lb, ob) = [(math.radians(x[1]), math.radians(x[2])) for x in (a, b)]
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    valid = places[:-2]
    want = {(a[0], b[0]) for a in valid for b in valid if a[0] != b[0] and distance(a, b) <= radius_km}
    assert len(found) == len(set(found)) and set(found) == want


def test_distance_of_a_quarter_turn(spark):
    at = lambda lat, lon: point(F.lit(float(lat)), F.lit(float(lon)))
    quarter, none = spark.range(1).select(distance_km(at(0, 0), at(0, 90)), distance_km(at(7, 8), at(7, 8))).first()
    assert quarter == pytest.approx(6371 * math.pi / 2) and none == 0


def test_gap_is_filled_by_near_stations(spark):
    rows = [(s, d, "TMAX", 1, t) for s, t0 in (("A", 10.0), ("B", 20.0), ("C", 5.0)) for d, t in
            (("2000-01-01", t0), ("2000-01-02", t0 + 4), ("2000-01-03", t0 + 2))]
    rows = [r for r in rows if r[:2] != ("A", "2000-01-02")]
    readings = spark.createDataFrame(rows, "station_id string, day string, element string, month int, temp_c double")
    readings = readings.withColumn("date", F.to_date("day")).drop("day")
    stations = spark.createDataFrame([("A", 50.0, 179.99), ("B", 50.0, -179.99), ("C", 10.0, 0.0)], "station_id string, latitude double, longitude double")
    found = fill_temperature_gaps(readings, stations).collect()
    # A's usual value is 11; only B is near, 2 degrees above its own usual 22.
    assert [(r.station_id, str(r.date), round(r.estimated_c, 9), r.neighbours) for r in found] == [("A", "2000-01-02", 13.0, 1)]


def test_operating_periods_merge(spark):
    rows = [("A", "2000-01-01", "2000-06-30"), ("A", "2000-07-01", "2001-02-01"), ("A", "2000-03-01", "2000-03-05"),
            ("A", "2019-12-30", None), ("B", None, "2000-01-01"), ("B", "2005-01-02", "2005-01-01"), ("C", "2030-01-01", None), ("D", "2019-12-31", "2040-01-01")]
    periods = spark.createDataFrame(rows, "station_id string, a string, b string").select("station_id", F.to_date("a").alias("opened_on"), F.to_date("b").alias("closed_on"))
    found = {(r.station_id, r.year, str(r.first), str(r["last"])) for r in operating_years(periods, "2019-12-31").collect()}
    assert found == {("A", 2000, "2000-01-01", "2000-12-31"), ("A", 2001, "2001-01-01", "2001-02-01"),
                     ("A", 2019, "2019-12-30", "2019-12-31"), ("D", 2019, "2019-12-31", "2019-12-31")}


def test_climate_laws(spark):
    path = sf_dir("sf0.01")
    assert jobs.climate_indices(spark, path).where("dry_spell_days = 0 and wet_spell_days = 0").isEmpty()
    assert jobs.operating_period_coverage(spark, path).where("missing_percentage not between 0 and 100").isEmpty()
    wide = jobs.rain_return_levels(spark, sf_dir("sf0.1")).groupBy("station_id").pivot("return_years").agg(F.first("amount_mm"))
    assert wide.where("`2` > `5` or `5` > `10` or `50` > `100`").isEmpty()


@pytest.mark.parametrize("name", ["rain_return_levels", "station_series_breaks", "storm_events"])
def test_long_records_match_reference(spark, name):
    """These need more years than the smallest tables have."""
    path = sf_dir("sf0.1")
    found = getattr(jobs, name)(spark, path)
    assert found.count() > 0
    assert_same_rows(found, duck(path), getattr(climate_sql, f"{name.upper()}_SQL"))


def test_stored_reports_answer_without_readings(spark, scratch):
    path = sf_dir("sf0.001")
    with pytest.raises(FileNotFoundError):
        jobs.stored_scope_reports(spark, path, build=False, warehouse=scratch).count()
    built = jobs.stored_scope_reports(spark, path, warehouse=scratch)
    later = jobs.stored_scope_reports(spark, path, build=False, warehouse=scratch)
    assert sorted(map(str, built.collect())) == sorted(map(str, later.collect()))
    assert not [f for f in later.inputFiles() if "observations" in f]
    short = jobs.stored_scope_reports(spark, path, start_year=2010, end_year=2015, build=False, warehouse=scratch)
    assert not short.where("section = 'trends_monthly'").isEmpty()


def test_storms_join_along_a_path(spark):
    """A storm that crosses the date line, one station a day, and one that stays apart."""
    stations = [(f"S{i:02}", 0.0, (170.0 + i + 180) % 360 - 180) for i in range(40)] + [("far", 60.0, 0.0)]
    places = spark.createDataFrame(stations, "station_id string, latitude double, longitude double")
    rain = [(f"S{i:02}", i, 70.0 + i) for i in range(40)] + [("S00", 2, 500.0), ("far", 1, 80.0), ("far", 3, 69.9), ("S39", 100, 71.0)]
    days = spark.createDataFrame(rain, "station_id string, day int, precip_mm double").select(
        "station_id", "precip_mm", F.date_add(F.lit("2000-01-01").cast("date"), F.col("day")).alias("date")
    )
    found = sorted((str(r.first_day), r.first_station, str(r.last_day), r.stations, r.station_days, r.max_mm) for r in storm_events(days, places).collect())
    assert found == [
        ("2000-01-01", "S00", "2000-02-09", 40, 41, 500.0),
        ("2000-01-02", "far", "2000-01-02", 1, 1, 80.0),
        ("2000-04-10", "S39", "2000-04-10", 1, 1, 71.0),
    ]
