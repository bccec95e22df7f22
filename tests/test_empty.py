"""Jobs on tables without any rows."""

from __future__ import annotations

import pytest

from stationflow import jobs
from tests.conftest import sf_dir

STORED = ("load_observations", "upsert_observations", "refresh_monthly_aggregates", "quarantine_observations", "build_all_tables")
DERIVED = (
    "station_climate_clusters", "climate_indices", "drought_index", "rain_return_levels", "precipitation_percentile_days",
    "snow_season_lengths", "global_temperature_index", "fill_temperature_gaps", "station_series_breaks",
    "station_network_changes", "operating_period_coverage", "profile_recent_quality", "storm_events", "koppen_climate_classes",
)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in ("observations", "stations", "station_periods"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", STORED)
def test_stored_tables_can_be_read(spark, empty, scratch, name):
    found = getattr(jobs, name)(spark, empty, warehouse=scratch)
    assert found.columns and found.count() == (8 if name == "build_all_tables" else 0)
    again = getattr(jobs, name)(spark, empty, warehouse=scratch)
    assert again.schema.names == found.schema.names


@pytest.mark.parametrize("name", DERIVED)
def test_derived_results_are_empty(spark, empty, name):
    assert getattr(jobs, name)(spark, empty).count() == 0
