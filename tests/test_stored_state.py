"""Stored tables outlive the application that wrote them, and a crash while
committing."""

from __future__ import annotations

import pytest

from stationflow import jobs
from stationflow.plans.bundle import Dataset
from tests.conftest import sf_dir
from tests.test_plans import plan


@pytest.fixture
def new_application(spark, scratch):
    """What a new application does: set the same checkpoint folder again, below which
    Spark makes a new folder of its own."""
    context = spark.sparkContext
    before = context.getCheckpointDir()
    start = lambda: context.setCheckpointDir(scratch)
    start()
    yield start
    context._jsc.sc().setCheckpointDir(before)


def test_tables_merges_and_streams_resume_in_a_new_application(spark, new_application):
    path = sf_dir("sf0.001")
    built = jobs.yearly_aggregates(spark, path).count()
    merged = sorted(map(tuple, jobs.upsert_observations(spark, path).select("station_id", "date", "element", "value").collect()))
    streamed = jobs.stream_extreme_events(spark, path).count()
    store = Dataset(spark, path).store()
    new_application()
    assert Dataset(spark, path).store().root == store.root
    assert Dataset(spark, path).store().read("yearly_aggregates").count() == built
    again = jobs.upsert_observations(spark, path).select("station_id", "date", "element", "value").collect()
    assert sorted(map(tuple, again)) == merged
    assert jobs.stream_extreme_events(spark, path).count() == streamed


def test_year_range_reaches_the_scan(spark):
    text = plan(jobs.trends_monthly(spark, sf_dir("sf0.01"), "US", 1996, 2000))
    assert "GreaterThanOrEqual(date,19960101)" in text and "LessThanOrEqual(date,20001231)" in text


def test_coverage_report_stores_its_stations(spark, scratch):
    path = sf_dir("sf0.01")
    jobs.coverage_report(spark, path, warehouse=scratch)
    stored = Dataset(spark, path, scratch).store("reports").read("coverage_per_station")
    single = jobs.coverage_per_station(spark, path)
    assert sorted(map(tuple, stored.select(single.columns).collect())) == sorted(map(tuple, single.collect()))
