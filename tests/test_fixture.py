"""Known answers on the small hand-made fixture, including the cases where the
measures are unusual on purpose (means of means, whole-year coverage
denominator, single-day events, uncleaned sentinels)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.operators import profile as P
from stationflow.operators import tables as T
from stationflow.plans import queries as Q
from stationflow.plans.bundle import Tables
from stationflow.schema import Scope
from stationflow.sources.observations import parse_observations
from stationflow.sources.stations import select_stations
from tests.fixtures import raw_frame, raw_rows, station_frame

US1, US2, FR3 = "USC00000001", "USC00000002", "FRC00000003"


@pytest.fixture(scope="module")
def obs(spark):
    return parse_observations(raw_frame(spark)).persist()


@pytest.fixture(scope="module")
def tables(obs):
    return Tables.derive(obs)


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def approx(x):
    return pytest.approx(x, abs=5e-5)


def test_monthly_aggregates(tables):
    m = _rows(tables.monthly, "station_id", "year", "month")
    jan = m[(US1, 2000, 1)]
    assert jan["avg_tmin"] == approx(-0.25)
    assert jan["avg_tmax"] == approx(30.0667)
    assert jan["avg_temp"] == approx(14.9083)
    assert (jan["min_temp"], jan["max_temp"]) == (approx(-5.5), approx(30.1))
    assert (jan["total_precip"], jan["max_precip"]) == (approx(139.9), approx(70.0))
    assert (jan["avg_snow_depth"], jan["max_snow_depth"]) == (approx(0.95), approx(1.0))
    assert [jan[c] for c in ("missing_tmin", "missing_tmax", "missing_precip", "missing_snow")] == [29, 28, 29, 29]
    feb = m[(US1, 2000, 2)]
    assert feb["avg_tmax"] == approx(10.0) and feb["avg_tmin"] is None
    assert [feb[c] for c in ("missing_tmin", "missing_tmax", "missing_precip", "missing_snow")] == [29, 28, 29, 29]
    mar = m[(US1, 2000, 3)]  # only TAVG: a row of nulls, the whole month missing
    assert mar["avg_tmax"] is None and mar["missing_tmax"] == 31
    fr = m[(FR3, 1900, 2)]  # 1900 is not a leap year
    assert fr["avg_tmin"] == approx(-90.1) and fr["missing_tmin"] == 27
    assert m[(US2, 2000, 1)]["max_temp"] == approx(999.9)
    assert len(m) == 7


def test_yearly_and_coverage(tables):
    y = _rows(tables.yearly, "station_id", "year")
    assert y[(US1, 2000)]["avg_tmax"] == approx(20.0333)
    assert y[(US1, 2000)]["avg_temp"] == approx(9.8917)
    assert y[(FR3, 2000)]["total_precip"] == approx(0.0)
    c = _rows(tables.coverage, "station_id", "year")
    assert c[(US1, 2000)]["days_in_year"] == 366 and c[(US1, 2000)]["missing_percentage"] == 24.18
    assert c[(FR3, 1900)]["days_in_year"] == 365 and c[(FR3, 1900)]["missing_percentage"] == 7.6
    assert c[(US1, 2001)]["missing_percentage"] == 8.42


def test_distribution_bins(tables):
    d = _rows(tables.distribution.where(F.col("station_id") == US1), "year", "variable", "bin_min")
    assert d[(2000, "avg_tmin", -1)]["bin_max"] == 0
    assert d[(2000, "total_precip", 135)]["count"] == 1
    # The counts of a variable add up to its non-null monthly values.
    tmax = tables.distribution.where((F.col("station_id") == US1) & (F.col("variable") == "avg_tmax"))
    assert tmax.agg(F.sum("count")).first()[0] == 3


def test_extreme_events_on_thresholds(tables):
    ev = sorted((r.station_id, str(r.date), r.event_type, r.value) for r in tables.events.collect())
    assert ev == [
        (FR3, "1900-02-01", "coldwave", -90.1),
        (US1, "2000-01-02", "coldwave", -5.5),
        (US1, "2000-01-02", "heatwave", 30.1),
        (US1, "2000-01-02", "heavy_precip", 70.0),
        (US1, "2000-01-02", "heavy_snow", 10.0),
        (US1, "2000-01-03", "heatwave", 30.1),
        (US1, "2001-07-01", "heatwave", 35.0),
        (US2, "2000-01-01", "heatwave", 999.9),
    ]
    counts = _rows(tables.event_counts, "station_id", "year")[(US1, 2000)]
    assert [counts[c] for c in ("heatwave_count", "coldwave_count", "heavy_precip_count", "snowfall_count")] == [2, 1, 1, 1]


def test_yearly_summary_ties_and_snow_units(tables):
    s = _rows(tables.yearly_summary, "station_id", "year", "event_type")
    assert s[(US1, 2000, "heatwave")]["date"] == dt.date(2000, 1, 2)
    assert s[(US1, 2000, "heavy_snow")]["value"] == approx(1.0)
    mm = _rows(T.extreme_events_yearly_summary(tables.events, snow_unit="mm"), "station_id", "year", "event_type")
    assert mm[(US1, 2000, "heavy_snow")]["value"] == approx(10.0)


def test_overview_coverage_and_records(tables):
    cov = Q.overview_coverage(tables.coverage, Scope("US", 2000, 2000)).first()
    assert cov["missing_percentage"] == approx(16.29) and cov["coverage"] == approx(83.71)
    rec = _rows(Q.overview_record_days(tables.yearly_summary, Scope("US", 2000, 2001)), "event_type")
    assert rec[("heatwave",)]["value"] == approx(999.9)  # the sentinel wins, uncleaned


def test_station_map_keeps_stations_without_metadata(spark, tables):
    stations = select_stations(station_frame(spark))
    rows = _rows(Q.station_map(tables.yearly, stations, Scope("US", 2000, 2001)), "station_id")
    assert set(rows) == {(US1,), (US2,)}
    assert rows[(US2,)]["name"] is None and rows[(US1,)]["name"] == "NORTH FIELD, UPPER"


def test_seasonal_summary_nulls_do_not_raise(tables):
    clim = Q.monthly_climatology(tables.monthly, Scope("US", 2000, 2001))
    rows = _rows(Q.seasonal_summary(clim), "season")
    assert rows[("spring",)]["avg_temp"] is None and rows[("spring",)]["total_precip"] is None
    assert ("autumn",) not in rows


def test_histogram_relabels_and_merges(tables):
    rows = _rows(Q.statistics_histogram(tables.distribution, Scope("US", 2000, 2001)), "variable", "start")
    assert {k[1] for k in rows if k[0] == "max_temp"} == {10, 30, 35, 999}
    assert all(rows[k]["count"] == 1 for k in rows if k[0] == "max_temp")
    assert not any(k[0] == "avg_temp" for k in rows)


def test_most_recent_hides_earlier_events_of_later_stations(tables):
    rows = _rows(Q.event_most_recent(tables.recent, Scope("US", 2000, 2000)), "event_type")
    assert rows[("heatwave",)]["date"] == dt.date(2000, 1, 1)  # US1's latest is in 2001
    assert rows[("heavy_snow",)]["value"] == approx(1.0)
    in_range = _rows(Q.event_latest_in_range(tables.events, Scope("US", 2000, 2000)), "event_type")
    assert in_range[("heatwave",)]["date"] == dt.date(2000, 1, 3)


def test_empty_scope_gives_one_row(tables):
    row = Q.coverage_summary(tables.coverage, Scope("ZZ", 2000, 2001)).first()
    assert (row["total_missing_days"], row["missing_percentage"], row["stations_count"]) == (None, None, 0)
    assert Q.overview_climate(tables.yearly, Scope("US", 2001, 2000)).count() == 1


def test_profile_counts(obs):
    base = P.profile_base(obs)
    d = P.profile_dataset(base).first()
    assert (d.total_records, d.total_stations, d.total_countries) == (16, 3, 2)
    assert (d.first_year, d.last_year, d.missing_values, d.missing_pct) == (1900, 2001, 1, 6.25)
    t = P.profile_temperature_validity(base).first()
    assert (t.temp_records, t.sentinel_9999, t.out_of_range, t.null_values) == (10, 1, 2, 1)
    p = P.profile_precipitation_validity(base).first()
    assert (p.prcp_records, p.null_values, p.rainy_days) == (3, 0, 2)


def test_bad_text_and_repeats(spark):
    # Made-up malformed rows: a non-integer value, an impossible date, and a
    # reading delivered twice.
    extra = raw_rows("USC00000001,20010230,TMAX,250,,,S,\nUSC00000001,20010702,TMAX,abc,,,S,")
    twice = raw_rows("USC00000001,20010701,TMAX,350,,,S,")
    rows = raw_rows() + extra + twice
    obs = parse_observations(raw_frame(spark, rows))
    assert obs.count() == len(rows)
    bad = obs.where(F.col("date").isNull())
    assert bad.count() == 1 and bad.first()["year"] is None
    assert obs.where(F.col("value").isNull()).count() == 2
    monthly = _rows(T.monthly_aggregates(obs), "station_id", "year", "month")
    assert (US1, None, None) in monthly and monthly[(US1, None, None)]["missing_tmax"] is None
    # 31 days, three TMAX readings counted (one repeated, one without a value).
    assert monthly[(US1, 2001, 7)]["missing_tmax"] == 29
