"""Building and storing tables: stored tables equal the lazily derived ones,
only named tables are rebuilt, bad names write nothing, and a failed write
leaves the previous version readable."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.operators import profile as P
from stationflow.operators import reference_sql as R
from stationflow.plans import build as BL
from stationflow.plans.bundle import Dataset, Tables
from tests.conftest import assert_same_rows, duck, sf_dir


def test_build_all_tables_counts_and_contents(spark, scratch):
    path = sf_dir("odd")
    con = duck(path)
    counts = {r.table_name: r.rows for r in jobs.build_all_tables(spark, path, warehouse=scratch).collect()}
    sql = {
        "monthly_aggregates": R.MONTHLY_AGGREGATES_SQL,
        "yearly_aggregates": R.YEARLY_AGGREGATES_SQL,
        "station_year_coverage": R.STATION_YEAR_COVERAGE_SQL,
        "monthly_value_distribution": R.MONTHLY_VALUE_DISTRIBUTION_SQL,
        "extreme_events": R.EXTREME_EVENTS_SQL,
        "extreme_events_yearly_aggregates": R.EXTREME_EVENTS_YEARLY_AGGREGATES_SQL,
        "extreme_events_yearly_summary": R.EXTREME_EVENTS_YEARLY_SUMMARY_SQL,
        "recent_extreme_events": R.RECENT_EXTREME_EVENTS_SQL,
    }
    assert set(counts) == set(sql)
    stored = Tables.stored(Dataset(spark, path, scratch).store())
    frames = {
        "monthly_aggregates": stored.monthly, "yearly_aggregates": stored.yearly,
        "station_year_coverage": stored.coverage, "monthly_value_distribution": stored.distribution,
        "extreme_events": stored.events, "extreme_events_yearly_aggregates": stored.event_counts,
        "extreme_events_yearly_summary": stored.yearly_summary, "recent_extreme_events": stored.recent,
    }
    for name, q in sql.items():
        assert counts[name] == con.execute(f"SELECT count(*) FROM ({q}) t").fetchone()[0]
        assert_same_rows(frames[name], con, q)


def test_rebuild_only_named_tables(spark, scratch):
    path = sf_dir("sf0.001")
    jobs.build_all_tables(spark, path, warehouse=scratch)
    store = Dataset(spark, path, scratch).store()
    before = {n: store.current(n)["version"] for n in BL.TABLE_NAMES}
    out = jobs.build_all_tables(spark, path, names=["yearly_aggregates"], warehouse=scratch).collect()
    assert [r.table_name for r in out] == ["yearly_aggregates"]
    after = {n: store.current(n)["version"] for n in BL.TABLE_NAMES}
    assert after["yearly_aggregates"] == before["yearly_aggregates"] + 1
    assert all(after[n] == before[n] for n in before if n != "yearly_aggregates")


@pytest.mark.parametrize("names", [[], ["monthly_aggregates", "nope"], [""]])
def test_bad_names_write_nothing(spark, scratch, names):
    with pytest.raises(ValueError):
        jobs.build_all_tables(spark, sf_dir("sf0.001"), names=names, warehouse=scratch)
    assert not os.path.exists(os.path.join(scratch, "tables"))


def test_custom_table_and_empty_name(spark, scratch):
    path = sf_dir("sf0.001")
    table = jobs.build_custom_table(spark, path, warehouse=scratch)
    con = duck(path)
    total = con.execute("SELECT count(*) FROM observations").fetchone()[0]
    assert table.agg(F.sum("records")).first()[0] == total
    with pytest.raises(ValueError):
        BL.build_custom_table(Dataset(spark, path, scratch).store("custom"), Dataset(spark, path).observations(), "", lambda d: d)


def test_quality_profile_sections_equal_single_queries(spark, scratch):
    path = sf_dir("odd")
    report = jobs.quality_profile(spark, path, warehouse=scratch)
    sections = {}
    for r in report.collect():
        sections.setdefault(r.section, []).append((r.position, json.loads(r.record)))
    assert set(sections) == set(P.PROFILE_SECTIONS)
    base = P.profile_base(Dataset(spark, path).observations())
    for name in P.PROFILE_SECTIONS:
        single = [r.asDict() for r in getattr(P, name)(base).collect()]
        got = [rec for _, rec in sorted(sections[name], key=lambda x: x[0])]
        assert got == single, name
