"""Sources and sinks: delivered CSV read by position, station metadata read by
column name whatever the order, and table store round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stationflow.schema import RAW_CSV_COLUMNS
from stationflow.sources.observations import parse_observations, read_delivered_csv, read_delivery_folder
from stationflow.sources.stations import read_stations
from tests.fixtures import READINGS, STATION_ROWS, raw_frame


def test_delivered_csv_round_trip(spark, scratch):
    folder = os.path.join(scratch, "delivered")
    os.makedirs(folder)
    # Made-up delivery with one malformed line: too few fields.
    with open(os.path.join(folder, "20000101.csv"), "w") as f:
        f.write(READINGS + "\nUSC00000009,2000\n")
    raw = read_delivered_csv(spark, folder)
    assert raw.count() == len(READINGS.splitlines()) + 1
    assert raw.where(F.col("source_file").endswith("20000101.csv")).count() == raw.count()
    short = raw.where(F.col("station_id") == "USC00000009").first()
    assert short["date"] == "2000" and short["element"] is None
    expected = raw_frame(spark).select(*RAW_CSV_COLUMNS)
    got = raw.where(F.col("station_id") != "USC00000009").select(*RAW_CSV_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    typed = parse_observations(raw)
    assert typed.where(F.col("date").isNull()).count() == 1


def test_stations_by_column_name(spark, scratch):
    path = os.path.join(scratch, "stations.csv")
    with open(path, "w") as f:
        f.write("name,elevation,wmo_id,longitude,id,latitude\n")
        for sid, lat, lon, elev, _state, name in STATION_ROWS:
            f.write(f'"{name}",{elev},,{lon},{sid},{lat}\n')
    st = read_stations(spark, path)
    assert st.columns == ["station_id", "name", "latitude", "longitude", "elevation"]
    rows = {r.station_id: r for r in st.collect()}
    assert rows["USC00000001"].name == "NORTH FIELD, UPPER" and rows["USC00000001"].longitude == -74.25


def test_delivery_folder_by_position(spark, tmp_path):
    (tmp_path / "by_year" / "2000.csv").mkdir(parents=True)
    (tmp_path / "daily").mkdir()
    # Made-up readings with quotes, a comma and a line break in their flags.
    (tmp_path / "by_year" / "2000.csv" / "part-0.csv").write_text('USC00000001,20000101,TMAX,12,"a,""b",,S,\n', newline="")
    (tmp_path / "by_year" / "2000.csv" / "part-1.csv").write_text('USC00000001,20000102,TMAX, 13,"x\ny","", \\,0700\nUSC00000001,bad\n', newline="")
    (tmp_path / "daily" / "2001 01+.csv").write_text("FRC00000003,20010101,PRCP,,,,,\n")
    (tmp_path / "daily" / "notes.txt").write_text("no readings\n")
    rows = {tuple(r)[:9] for r in read_delivery_folder(spark, str(tmp_path)).collect()}
    assert rows == {
        ("USC00000001", "20000101", "TMAX", "12", 'a,"b', None, "S", None, "by_year/2000.csv"),
        ("USC00000001", "20000102", "TMAX", " 13", "x\ny", None, " \\", "0700", "by_year/2000.csv"),
        ("USC00000001", "bad", None, None, None, None, None, None, "by_year/2000.csv"),
        ("FRC00000003", "20010101", "PRCP", None, None, None, None, None, "daily/2001 01+.csv"),
    }
