"""Large tables are computed, moved and sorted no more often than needed."""

from __future__ import annotations

from stationflow import jobs
from stationflow.operators import tables as T
from stationflow.operators.cleaning import valid_temperatures
from stationflow.operators.neighbours import fill_temperature_gaps
from stationflow.plans.bundle import Dataset
from stationflow.schema import RAW_SCHEMA
from stationflow.sources.observations import read_delivery_folder
from stationflow.streaming import update
from tests.conftest import sf_dir
from tests.test_plans import plan, tree


def test_deliveries_are_merged_in_one_shuffle(spark):
    rows = spark.createDataFrame([], RAW_SCHEMA)
    merged = update._merge(rows, rows.selectExpr("*", "1L AS position"))
    assert tree(merged).count("Exchange") <= 1


def test_corrected_months_move_only_what_decides_the_value(spark):
    text = plan(T.monthly_aggregates(jobs._corrected(Dataset(spark, sf_dir("sf0.001")))))
    assert "REPARTITION_BY_COL" in text and "obs_time" not in text


def test_usual_temperatures_need_no_sorting(spark):
    ds = Dataset(spark, sf_dir("sf0.001"))
    text = tree(fill_temperature_gaps(valid_temperatures(ds.observations()), ds.stations()))
    assert text.count("Window") == 1


def test_names_of_delivered_files_need_no_regular_expressions(spark, tmp_path):
    (tmp_path / "2000.csv" / "a.csv").mkdir(parents=True)
    (tmp_path / "2000.csv" / "a.csv" / "part-0.csv").write_text("FRC00000003,20010101,PRCP,,,,,\n")
    rows = read_delivery_folder(spark, str(tmp_path))
    assert [r.source_file for r in rows.collect()] == ["2000.csv"]
    text = plan(rows)
    assert "regexp" not in text and text.count("UrlCodec") == text.count("CASE WHEN Contains")


def test_valid_and_quarantined_rows_are_separate_sets(spark, scratch):
    path = sf_dir("sf0.001")
    quarantined = jobs.quarantine_observations(spark, path, warehouse=scratch).count()
    store = Dataset(spark, path, scratch).store("clean")
    assert store.read_extra("judged_observations", "quarantined").count() == quarantined > 0
    assert store.read("judged_observations").count() + quarantined == Dataset(spark, path).raw().count()
