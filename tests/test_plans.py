"""Physical plans: partial aggregation before the one shuffle of the monthly
build, no shuffle for events, one scan for the histogram table, pushed scope
filters on stored tables, a broadcast station join, and no Python evaluation."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from stationflow import jobs
from stationflow.operators import tables as T
from stationflow.plans import queries as Q
from stationflow.plans.build import store_table
from stationflow.plans.bundle import Dataset
from stationflow.schema import Scope
from tests.conftest import sf_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def tree(df) -> str:
    """The operator tree of the formatted plan, without the node details."""
    return plan(df).split("\n\n")[0]


@pytest.fixture(scope="module")
def ds(spark):
    return Dataset(spark, sf_dir("sf0.01"))


def test_monthly_build_shuffles_partial_aggregates_once(ds):
    df = T.monthly_aggregates(ds.observations())
    assert tree(df).count("Exchange") == 1
    assert tree(df).count("HashAggregate") == 2
    assert "partial_avg" in plan(df)


def test_events_do_not_shuffle(ds):
    assert "Exchange" not in tree(T.extreme_events(ds.observations()))


def test_first_row_per_group_limits_before_shuffle(ds):
    tables = ds.tables()
    for df in (tables.yearly_summary, tables.recent):
        p = tree(df)
        assert p.count("WindowGroupLimit") == 2  # a partial limit below the exchange, a final one above
        assert p.index("Exchange") < p.rindex("WindowGroupLimit")


def test_distribution_scans_readings_once(ds):
    p = tree(T.monthly_value_distribution(T.monthly_aggregates(ds.observations())))
    assert p.count("Scan parquet") == 1


def test_scope_filter_reaches_stored_table(spark, ds, scratch):
    stored = store_table(Dataset(spark, ds.data_dir, scratch).store(), "monthly_aggregates", ds.tables().monthly)
    p = plan(Q.trends_monthly(stored, Scope("US", 1996, 2000)))
    assert "StringStartsWith(station_id,US)" in p
    assert "GreaterThanOrEqual(year,1996)" in p


def test_station_join_is_broadcast(ds):
    p = plan(Q.station_map(ds.tables().yearly, ds.stations(), Scope("US", 1990, 2019)))
    assert "BroadcastHashJoin" in p


# Spark has no gamma distribution, so this one ends in a vectorised Python function.
WITH_PYTHON = {"station_climate_clusters", "drought_index"}

READ_ONLY_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and "warehouse" not in inspect.signature(fn).parameters and name not in WITH_PYTHON
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, name):
    p = plan(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert "EvalPython" not in p and "PythonUDF" not in p and "FlatMapGroupsInPandas" not in p


def test_day_wide_layout_shuffles_once(spark):
    assert tree(jobs.station_day_wide(spark, sf_dir("sf0.001"))).count("Exchange") == 1
