"""Reports: the nested shapes, and that every section equals the flat query it
is built from."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from stationflow.plans import queries as Q
from stationflow.plans import reports as R
from stationflow.plans.bundle import Dataset
from stationflow.schema import Scope
from tests.conftest import sf_dir

SCOPE = Scope("US", 1990, 2019)


@pytest.fixture(scope="module")
def ds(spark):
    return Dataset(spark, sf_dir("sf0.01"))


@pytest.fixture(scope="module")
def tables(ds):
    return ds.tables()


def test_seasons_report_shape_and_values(tables):
    row = R.seasons_report(tables, SCOPE)
    assert row.schema.simpleString() == (
        "struct<seasonal_summary:map<string,struct<avg_temp:double,temp_range:struct<min:double,max:double>,"
        "total_precip:double,avg_snow_depth:double>>,monthly_data:array<struct<month:int,avg_tmin:double,"
        "avg_tmax:double,avg_temp:double,total_precip:double,avg_snow_depth:double,season:string>>>"
    )
    r = row.first()
    flat = {x.season: x for x in Q.seasonal_summary(Q.monthly_climatology(tables.monthly, SCOPE)).collect()}
    assert set(r.seasonal_summary) == set(flat)
    for season, v in r.seasonal_summary.items():
        assert v.temp_range["min"] == pytest.approx(flat[season].temp_min)
    assert [m.month for m in r.monthly_data] == sorted(m.month for m in r.monthly_data)
    empty = R.seasons_report(tables, Scope("ZZ", 1990, 2019)).first()
    assert empty.seasonal_summary == {} and empty.monthly_data == []


def test_coverage_report_matches_flat_queries(tables):
    report, per_station = R.coverage_report(tables, SCOPE)
    assert report.schema.simpleString() == (
        "struct<coverage_summary:struct<total_missing_days:bigint,missing_percentage:double,stations_count:bigint>,"
        "coverage_per_year:array<struct<year:int,missing_temp:bigint,missing_precip:bigint,missing_snow:bigint>>>"
    )
    r = report.first()
    s = Q.coverage_summary(tables.coverage, SCOPE).first()
    assert r.coverage_summary.total_missing_days == s.total_missing_days
    years = r.coverage_per_year
    assert sum(y.missing_temp + y.missing_precip + y.missing_snow for y in years) == s.total_missing_days
    assert per_station.count() == s.stations_count


def test_extreme_events_report_matches_flat_queries(tables):
    report = R.extreme_events_report(tables, SCOPE)
    assert [f.name for f in report.schema.fields] == ["heatwave", "coldwave", "heavy_precipitation", "heavy_snowfall"]
    assert report.schema["heatwave"].dataType.simpleString() == (
        "struct<total_count:bigint,yearly_counts:array<struct<year:int,count:bigint>>,"
        "most_recent:struct<date:string,value:double>>"
    )
    r = report.first()
    totals = Q.event_totals(tables.event_counts, SCOPE).first()
    assert r.heatwave.total_count == totals.heatwave_total
    assert r.heavy_snowfall.total_count == totals.snowfall_total
    assert sum(y["count"] for y in r.coldwave.yearly_counts) == totals.coldwave_total
    recent = {x.event_type: x for x in Q.event_most_recent(tables.recent, SCOPE).collect()}
    assert r.heavy_snowfall.most_recent.date == recent["heavy_snow"].date.isoformat()


def test_comparison_report_and_swap(tables):
    r = R.comparison_report(tables, "US", "CA", 1990, 2019).first()
    d = Q.compare_difference(Q.compare_summary(tables.yearly, tables.event_counts, "US", "CA", 1990, 2019)).first()
    assert r.difference.extreme_events == d.extreme_events
    swapped = Q.compare_difference(Q.compare_summary(tables.yearly, tables.event_counts, "CA", "US", 1990, 2019)).first()
    assert swapped.avg_temp == pytest.approx(-d.avg_temp)
    assert swapped.extreme_events == -d.extreme_events
    assert len(r.data_point.max_temp_A) > 0


def test_compare_summary_always_two_sides(tables):
    rows = {x.side: x for x in Q.compare_summary(tables.yearly, tables.event_counts, "US", "ZZ").collect()}
    assert set(rows) == {"A", "B"} and rows["B"].avg_temp is None and rows["B"].extreme_events is None
    overlap = {x.side: x for x in Q.compare_summary(tables.yearly, tables.event_counts, "US", "U").collect()}
    assert overlap["A"].extreme_events == overlap["B"].extreme_events


def test_compare_series_grain_switch(tables):
    monthly = Q.compare_series(tables.monthly, tables.yearly, "US", "CA", 1986, 2001)
    yearly = Q.compare_series(tables.monthly, tables.yearly, "US", "CA", 1985, 2001)
    assert all(len(r.timestamp) == 7 for r in monthly.collect())
    assert all(len(r.timestamp) == 4 for r in yearly.collect())


def test_statistics_and_overview_reports(tables):
    s = R.statistics_report(tables, SCOPE).first()
    ind = Q.stat_indicators(tables.monthly, SCOPE).first()
    assert s.stat_indicators.range.range_temp_max.end == pytest.approx(ind.max_tmax)
    hist = Q.statistics_histogram(tables.distribution, SCOPE)
    assert len(s.data_points.max_temp) == hist.where(F.col("variable") == "max_temp").count()
    o = R.overview_report(tables, SCOPE).first()
    cov = Q.overview_coverage(tables.coverage, SCOPE).first()
    assert o.coverage == pytest.approx(cov.coverage)
    t = R.trends_report(tables, Scope("US", 1996, 2000)).first()
    assert len(t.data_points.temperature) == Q.trends_monthly(tables.monthly, Scope("US", 1996, 2000)).count()


def test_map_report_json_keeps_nulls(ds, tables):
    rows = R.map_report_json(tables, ds.stations(), SCOPE).collect()
    records = [json.loads(r.json) for r in rows]
    assert records and all(list(rec) == list(R.MAP_FIELDS) for rec in records)
