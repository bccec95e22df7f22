"""Every query that has a DuckDB statement of its result is compared with it on
the sf0.01 tables and on the small table with odd rows (nulls, repeated rows,
repeated keys, bad text)."""

from __future__ import annotations

import pytest

from stationflow import jobs
from stationflow.operators import climate_sql
from stationflow.operators import reference_sql as operator_sql
from stationflow.plans import reference_sql as query_sql
from tests.conftest import assert_same_rows, duck, sf_dir

# Queries whose result is returned in a defined order.
ORDERED = {
    "trends_monthly", "trends_yearly", "monthly_climatology", "coverage_per_year", "event_yearly_counts",
    "profile_top_stations", "profile_top_countries", "profile_elements", "profile_temperature_stations",
    "profile_precipitation_stations", "profile_first_years", "profile_last_years", "profile_recent_quality",
}

# Jobs that write a table take a warehouse folder.
WRITES = {
    "load_observations", "monthly_aggregates", "yearly_aggregates", "station_year_coverage",
    "monthly_value_distribution", "extreme_events", "extreme_events_yearly_aggregates",
    "extreme_events_yearly_summary", "recent_extreme_events", "monthly_aggregates_corrected",
    "quarantine_observations", "stored_scope_reports",
}


def _cases():
    out = []
    for module in (operator_sql, climate_sql, query_sql):
        for const in sorted(dir(module)):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                out.append((name, getattr(module, const)))
    return out


CASES = _cases()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scratch, name, sql, folder):
    path = sf_dir(folder)
    job = getattr(jobs, name)
    kwargs = {"warehouse": scratch} if name in WRITES else {}
    result = job(spark, path, **kwargs)
    assert_same_rows(result, duck(path), sql, ordered=name in ORDERED)
