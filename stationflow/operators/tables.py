"""Builders of the eight stored aggregate tables.

``monthly_aggregates`` and ``extreme_events`` read typed observations; the other
six derive from those two, so a full build scans the raw readings once per base
table. Builders do not clean: sentinels, flagged rows and repeated rows all
count, exactly as delivered (``valid_temperatures`` and friends exist for callers
who want clean input first).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.calendar import days_in_month, days_in_year
from stationflow.functions.rounding import round_half_away
from stationflow.schema import (
    COLDWAVE,
    DEFAULT_BIN_WIDTHS,
    DEFAULT_THRESHOLDS,
    HEATWAVE,
    HEAVY_PRECIP,
    HEAVY_SNOW,
    PRCP,
    SNWD,
    TABLE_COLUMNS,
    TMAX,
    TMIN,
    Thresholds,
)


def _of(element: str) -> Column:
    """The reading's value when its element is exactly ``element``, else null."""
    return F.when(F.col("element") == element, F.col("value"))


def monthly_aggregates(obs: DataFrame) -> DataFrame:
    """Per station and calendar month: temperature, precipitation and snow-depth
    aggregates, and missing-day counts.

    Every (station, year, month) with any row gets a row, whatever its elements;
    invalid dates form one group with null year and month. Measures aggregate the
    raw integers and divide by 10 afterwards. ``avg_temp`` is the midpoint of the
    raw TMIN and TMAX means. ``missing_x`` is the days of the month minus the
    non-null readings of that element; repeated readings can make it negative.

    One aggregation: Spark combines partial aggregates map-side, so only one row
    per (task, station-month) crosses the shuffle, never the raw readings.
    """
    agg = obs.groupBy("station_id", "year", "month").agg(
        F.avg(_of(TMIN)).alias("_avg_tmin"),
        F.min(_of(TMIN)).alias("_min_tmin"),
        F.count(_of(TMIN)).alias("_n_tmin"),
        F.avg(_of(TMAX)).alias("_avg_tmax"),
        F.max(_of(TMAX)).alias("_max_tmax"),
        F.count(_of(TMAX)).alias("_n_tmax"),
        F.sum(_of(PRCP)).alias("_sum_prcp"),
        F.max(_of(PRCP)).alias("_max_prcp"),
        F.count(_of(PRCP)).alias("_n_prcp"),
        F.avg(_of(SNWD)).alias("_avg_snwd"),
        F.max(_of(SNWD)).alias("_max_snwd"),
        F.count(_of(SNWD)).alias("_n_snwd"),
    )
    days = days_in_month(F.col("year"), F.col("month")).cast("long")
    return agg.select(
        "station_id",
        "year",
        "month",
        (F.col("_avg_tmin") / 10.0).alias("avg_tmin"),
        (F.col("_avg_tmax") / 10.0).alias("avg_tmax"),
        ((F.col("_avg_tmin") + F.col("_avg_tmax")) / 20.0).alias("avg_temp"),
        (F.col("_min_tmin") / 10.0).alias("min_temp"),
        (F.col("_max_tmax") / 10.0).alias("max_temp"),
        (F.col("_sum_prcp") / 10.0).alias("total_precip"),
        (F.col("_max_prcp") / 10.0).alias("max_precip"),
        (F.col("_avg_snwd") / 10.0).alias("avg_snow_depth"),
        (F.col("_max_snwd") / 10.0).alias("max_snow_depth"),
        (days - F.col("_n_tmin")).alias("missing_tmin"),
        (days - F.col("_n_tmax")).alias("missing_tmax"),
        (days - F.col("_n_prcp")).alias("missing_precip"),
        (days - F.col("_n_snwd")).alias("missing_snow"),
    )


def yearly_aggregates(monthly: DataFrame) -> DataFrame:
    """Per station and year, from the monthly table: unweighted means of the
    monthly means, extremes, and summed precipitation. ``avg_temp`` is the
    midpoint of the yearly TMIN and TMAX means. Never computed from daily rows:
    a mean of monthly means differs from a mean of days."""
    agg = monthly.groupBy("station_id", "year").agg(
        F.avg("avg_tmin").alias("avg_tmin"),
        F.avg("avg_tmax").alias("avg_tmax"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.sum("total_precip").alias("total_precip"),
        F.max("max_precip").alias("max_precip"),
        F.avg("avg_snow_depth").alias("avg_snow_depth"),
        F.max("max_snow_depth").alias("max_snow_depth"),
    )
    return agg.withColumn("avg_temp", (F.col("avg_tmin") + F.col("avg_tmax")) / 2.0).select(
        *TABLE_COLUMNS["yearly_aggregates"]
    )


def station_year_coverage(monthly: DataFrame) -> DataFrame:
    """Per station and year: missing element-days summed from the monthly table,
    the Gregorian length of the year, and the missing share of all element-days
    of the year in percent (2 places, half away from zero).

    A month without any reading adds no missing days, yet the denominator is the
    whole year, so a station with one reading in a year shows about 8% missing.
    That is the measure as defined, kept on purpose.
    """
    agg = monthly.groupBy("station_id", "year").agg(
        F.sum("missing_tmin").alias("missing_tmin"),
        F.sum("missing_tmax").alias("missing_tmax"),
        F.sum("missing_precip").alias("missing_precip"),
        F.sum("missing_snow").alias("missing_snow"),
    )
    days = days_in_year(F.col("year"))
    total = F.col("missing_tmin") + F.col("missing_tmax") + F.col("missing_precip") + F.col("missing_snow")
    return agg.select(
        "station_id",
        "year",
        "missing_tmin",
        "missing_tmax",
        "missing_precip",
        "missing_snow",
        days.alias("days_in_year"),
        round_half_away(total * 100, days * 4, 2).alias("missing_percentage"),
    )


def monthly_value_distribution(
    monthly: DataFrame, bin_widths: Mapping[str, int] = DEFAULT_BIN_WIDTHS
) -> DataFrame:
    """Per station and year, how many months fall in each fixed-width bin of the
    monthly measures named in ``bin_widths``. Bins are half-open
    ``[bin_min, bin_min + width)``; null values and empty bins are omitted.

    One scan: the measures are unpivoted into (variable, value, width) rows and
    counted by a single aggregation.
    """
    names = list(bin_widths)
    long = monthly.select(
        "station_id",
        "year",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("variable"),
                        F.col(n).cast("double").alias("v"),
                        F.lit(int(bin_widths[n])).alias("w"),
                    )
                    for n in names
                ]
            )
        ).alias("m"),
    ).where(F.col("m.v").isNotNull())
    binned = long.select(
        "station_id",
        "year",
        F.col("m.variable").alias("variable"),
        (F.floor(F.col("m.v") / F.col("m.w")) * F.col("m.w")).cast("long").alias("bin_min"),
        F.col("m.w").cast("long").alias("w"),
    )
    return (
        binned.groupBy("station_id", "year", "variable", "bin_min", "w")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "station_id", "year", "variable", "bin_min",
            (F.col("bin_min") + F.col("w")).alias("bin_max"), "count",
        )
    )


def extreme_events(
    obs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Every daily reading that crosses a fixed threshold, one row per qualifying
    row (repeats included), tested on the raw value: heatwave (TMAX above),
    coldwave (TMIN below), heavy_precip and heavy_snow (PRCP, SNWD at least).
    ``value`` is raw / 10, except heavy_snow, which stays in millimetres.
    Sentinels such as 9999 qualify; null values never do. ``extra_columns`` of
    the readings (such as ``loaded_at``) are carried along.

    A narrow projection and filter: no shuffle.
    """
    el, v = F.col("element"), F.col("value")
    event_type = (
        F.when((el == TMAX) & (v > thresholds.heat_tmax_above), F.lit(HEATWAVE))
        .when((el == TMIN) & (v < thresholds.cold_tmin_below), F.lit(COLDWAVE))
        .when((el == PRCP) & (v >= thresholds.precip_at_least), F.lit(HEAVY_PRECIP))
        .when((el == SNWD) & (v >= thresholds.snow_depth_at_least), F.lit(HEAVY_SNOW))
    )
    value = F.when(el == SNWD, v.cast("double")).otherwise(v / 10.0)
    return (
        obs.where(el.isin(TMAX, TMIN, PRCP, SNWD) & v.isNotNull())
        .select("station_id", "date", event_type.alias("event_type"), value.alias("value"), *extra_columns)
        .where(F.col("event_type").isNotNull())
    )


def extreme_events_yearly_aggregates(events: DataFrame) -> DataFrame:
    """Per station and year with at least one event: a count for each event type
    (``snowfall_count`` counts heavy_snow). Absent types count 0."""
    et = F.col("event_type")
    return events.groupBy("station_id", F.year("date").alias("year")).agg(
        F.count(F.when(et == HEATWAVE, 1)).alias("heatwave_count"),
        F.count(F.when(et == COLDWAVE, 1)).alias("coldwave_count"),
        F.count(F.when(et == HEAVY_PRECIP, 1)).alias("heavy_precip_count"),
        F.count(F.when(et == HEAVY_SNOW, 1)).alias("snowfall_count"),
    )


def report_value(snow_unit: str) -> Column:
    """Event value in report units: heavy snow depth in centimetres (``cm``) or
    left in millimetres (``mm``)."""
    if snow_unit not in ("cm", "mm"):
        raise ValueError(f"snow_unit must be 'cm' or 'mm', got {snow_unit!r}")
    if snow_unit == "mm":
        return F.col("value")
    return F.when(F.col("event_type") == HEAVY_SNOW, F.col("value") / 10.0).otherwise(F.col("value"))


def severity(event_type: Column, value: Column) -> Column:
    """Ascending sort key that puts the most severe event first: the lowest value
    of a coldwave, the highest value of any other type."""
    return F.when(event_type == COLDWAVE, value).otherwise(-value)


def extreme_events_yearly_summary(events: DataFrame, snow_unit: str = "cm") -> DataFrame:
    """The most severe event per station, year and event type, with its date.
    Ties go to the earliest date (an undated event last).

    ``row_number() == 1`` over the group lets Spark run a partial per-group
    limit before the shuffle, so at most one row per task and group moves.
    """
    ranked = events.withColumn("year", F.year("date"))
    w = Window.partitionBy("station_id", "year", "event_type").orderBy(
        severity(F.col("event_type"), F.col("value")).asc(), F.col("date").asc_nulls_last()
    )
    return (
        ranked.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("station_id", "year", "event_type", report_value(snow_unit).alias("value"), "date")
    )


def recent_extreme_events(events: DataFrame, snow_unit: str = "cm") -> DataFrame:
    """Each station's most recent event of each type over all time: the latest
    date, a dated event beating an undated one, ties to the highest value."""
    w = Window.partitionBy("station_id", "event_type").orderBy(
        F.col("date").desc_nulls_last(), F.col("value").desc()
    )
    return (
        events.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "station_id",
            F.year("date").alias("year"),
            "event_type",
            report_value(snow_unit).alias("value"),
            "date",
        )
    )
