"""Gregorian calendar helpers and the northern-hemisphere season labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_in_month(year: Column, month: Column) -> Column:
    """Days in a calendar month; null when year or month is null."""
    return F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))


def days_in_year(year: Column) -> Column:
    """366 in Gregorian leap years (divisible by 4; centuries only when divisible
    by 400), else 365. A null year counts as 365."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return F.when(leap, F.lit(366)).otherwise(F.lit(365)).cast("int")


def season(month: Column) -> Column:
    """Northern-hemisphere season of a month number, the same for every country:
    Winter 12, 1, 2; Spring 3-5; Summer 6-8; Autumn 9-11."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.between(3, 5), F.lit("Spring"))
        .when(month.between(6, 8), F.lit("Summer"))
        .when(month.between(9, 11), F.lit("Autumn"))
    )
