"""A small hand-made set of readings and stations with known answers.

The readings are invented for the tests; they sit on the event thresholds, span
a leap day and a century year, and include a sentinel, a null value, a flagged
row and a station without metadata.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stationflow.schema import RAW_SCHEMA

READINGS = """\
USC00000001,20000101,TMAX,300,,,S,0700
USC00000001,20000102,TMAX,301,,,S,0700
USC00000001,20000103,TMAX,301,,,S,
USC00000001,20000101,TMIN,50,,,S,
USC00000001,20000102,TMIN,-55,,,S,
USC00000001,20000101,PRCP,699,,,S,
USC00000001,20000102,PRCP,700,,,S,
USC00000001,20000101,SNWD,9,,,S,
USC00000001,20000102,SNWD,10,,,S,
USC00000001,20000229,TMAX,100,,,S,
USC00000001,20000301,TAVG,80,,,S,
USC00000001,20010701,TMAX,350,,,S,
USC00000002,20000101,TMAX,9999,,X,S,
USC00000002,20000101,TMIN,,,,S,
FRC00000003,19000201,TMIN,-901,,,S,
FRC00000003,20000715,PRCP,0,T,,S,"""

LOADED_AT = dt.datetime(2019, 6, 1, 12, 0, 0)


def _field(text: str):
    return text if text != "" else None


def raw_rows(lines: str = READINGS, source_file: str = "by_year/2000.csv", loaded_at: dt.datetime = LOADED_AT) -> list[tuple]:
    out = []
    for i, line in enumerate(lines.splitlines()):
        fields = [_field(f) for f in line.split(",")]
        fields += [None] * (8 - len(fields))
        out.append(tuple(fields[:8]) + (source_file, loaded_at + dt.timedelta(seconds=i)))
    return out


def raw_frame(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else raw_rows(), RAW_SCHEMA)


STATION_ROWS = [
    ("USC00000001", 40.5, -74.25, 10.5, "NY", "NORTH FIELD, UPPER"),
    ("FRC00000003", 48.75, 2.25, 75.0, None, "RIVER BEND"),
    ("CAC00000004", 45.5, -73.5, 30.0, "QC", "LAKE SHORE"),
]


def station_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        STATION_ROWS, "id string, latitude double, longitude double, elevation double, state string, name string"
    )
