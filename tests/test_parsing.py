"""Parsing of value and date text, including text that must not parse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationflow.functions.parsing import parse_date_text, parse_int_text

VALUES = {
    "23": 23, " 23": 23, "+7": 7, "-0": 0, "\t7\t": 7, " -5 ": -5, "00012": 12,
    "2147483647": 2147483647, "-2147483648": -2147483648,
    "2147483648": None, "12.5": None, "12.0": None, "7e0": None, "NaN": None, "abc": None,
    "٣٤": None, "１２": None, "12\n": None, "\n12": None, "\x0b12": None, "+": None,
    "1 2": None, "-+3": None, "1,000": None, "": None, None: None,
}

DATES = {
    "20190101": dt.date(2019, 1, 1), "17630916": dt.date(1763, 9, 16), "20000229": dt.date(2000, 2, 29),
    "00010101": dt.date(1, 1, 1), "19000229": None, "20190230": None, "2019-02-03": None, "2000229": None,
    "00000000": None, "00000101": None, "2015/07/04": None, "2019011\t": None, "+2019010": None,
    "2019 011": None, "2019.011": None, "20191301": None, "２０１９０１０１": None,
}


def test_value_text(spark):
    df = spark.createDataFrame([(k,) for k in VALUES], "v string")
    got = {r.v: r.p for r in df.select("v", parse_int_text("v").alias("p")).collect()}
    assert got == VALUES


def test_date_text(spark):
    df = spark.createDataFrame([(k,) for k in DATES], "v string")
    got = {r.v: r.p for r in df.select("v", parse_date_text(F.col("v")).alias("p")).collect()}
    assert got == DATES
