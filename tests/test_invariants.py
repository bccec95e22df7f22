"""Laws that tie the tables and queries together, checked at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationflow.operators import profile as P
from stationflow.plans import queries as Q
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


def test_event_counts_add_up_to_events(tables):
    counts = tables.event_counts.agg(
        F.sum(F.col("heatwave_count") + F.col("coldwave_count") + F.col("heavy_precip_count") + F.col("snowfall_count"))
    ).first()[0]
    assert counts == tables.events.count()


def test_distribution_counts_equal_non_null_months(tables):
    per_var = {r.variable: r[1] for r in tables.distribution.groupBy("variable").agg(F.sum("count")).collect()}
    for name, n in per_var.items():
        assert n == tables.monthly.where(F.col(name).isNotNull()).count()


def test_overview_count_equals_event_totals(tables):
    total = Q.overview_event_count(tables.event_counts, SCOPE).first()[0]
    t = Q.event_totals(tables.event_counts, SCOPE).first()
    assert total == t.heatwave_total + t.coldwave_total + t.heavy_precip_total + t.snowfall_total


def test_missing_days_agree(tables):
    s = Q.coverage_summary(tables.coverage, SCOPE).first().total_missing_days
    per_station = Q.coverage_per_station(tables.coverage, SCOPE).agg(F.sum("missing_days")).first()[0]
    per_year = Q.coverage_per_year(tables.coverage, SCOPE).agg(
        F.sum(F.col("missing_temp") + F.col("missing_precip") + F.col("missing_snow"))
    ).first()[0]
    assert s == per_station == per_year


def test_temperature_records_equal_element_counts(ds):
    base = P.profile_base(ds.observations())
    temp = P.profile_temperature_validity(base).first().temp_records
    elements = {r.element: r.records for r in P.profile_elements(base, 100).collect()}
    assert temp == elements.get("TMAX", 0) + elements.get("TMIN", 0)


def test_monthly_anomalies_sum_to_zero(spark, ds):
    from stationflow.operators.analytics import monthly_temperature_anomalies

    sums = monthly_temperature_anomalies(ds.tables().monthly).groupBy("station_id", "month").agg(F.sum("anomaly").alias("s"))
    assert sums.where(F.abs("s") > 1e-6).count() == 0


def test_active_periods_never_touch(ds):
    from pyspark.sql import Window

    from stationflow.operators.analytics import station_active_periods

    p = station_active_periods(ds.observations())
    w = Window.partitionBy("station_id").orderBy("period_start")
    gaps = p.withColumn("prev_end", F.lag("period_end").over(w)).where(F.col("prev_end").isNotNull())
    assert gaps.where(F.datediff("period_start", "prev_end") < 2).count() == 0
