"""Station-level analytics: reporting periods, heat spells, anomalies, trends and
the wide daily layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.parsing import parse_date_text, parse_int_text
from stationflow.schema import PRCP, SNWD, TMAX, TMIN


def _runs(days: DataFrame, key: str = "station_id", day: str = "date") -> DataFrame:
    """Consecutive-day runs of distinct (key, day) rows: each day minus its rank
    within the key is constant along a run of consecutive days."""
    w = Window.partitionBy(key).orderBy(day)
    return days.withColumn("_run", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))


def station_active_periods(obs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days on which a station has at least one row
    (any element, null values included): ``period_start``, ``period_end`` and
    ``days``. Runs of one station never touch or overlap.

    Readings first collapse to distinct station-days, which are bounded by the
    calendar (about 94,000 per station over 1763-2019), so the per-station
    window never holds more than that, however many readings a station has.
    """
    days = obs.where(F.col("date").isNotNull()).select("station_id", "date").distinct()
    return (
        _runs(days)
        .groupBy("station_id", "_run")
        .agg(F.min("date").alias("period_start"), F.max("date").alias("period_end"))
        .select(
            "station_id", "period_start", "period_end",
            (F.datediff("period_end", "period_start") + 1).cast("int").alias("days"),
        )
    )


def heatwave_spells(valid_temps: DataFrame, min_days: int = 3, above: int = 300) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose greatest valid TMAX
    exceeds ``above`` (tenths of degC) at one station, with the run's peak in
    degC. A day without a valid TMAX reading breaks a run."""
    hot_days = (
        valid_temps.where((F.col("element") == TMAX) & F.col("date").isNotNull())
        .groupBy("station_id", "date")
        .agg(F.max("value").alias("tmax"))
        .where(F.col("tmax") > above)
    )
    return (
        _runs(hot_days)
        .groupBy("station_id", "_run")
        .agg(
            F.min("date").alias("spell_start"),
            F.max("date").alias("spell_end"),
            F.count(F.lit(1)).cast("int").alias("days"),
            (F.max("tmax") / 10.0).alias("peak_tmax"),
        )
        .where(F.col("days") >= min_days)
        .select("station_id", "spell_start", "spell_end", "days", "peak_tmax")
    )


def daily_temperature_anomalies(
    valid_temps: DataFrame, sigmas: float = 4.0, min_rows: int = 30
) -> DataFrame:
    """Readings more than ``sigmas`` sample standard deviations from the mean of
    their (station, element, calendar month) group, for groups of at least
    ``min_rows`` rows with positive spread. Repeated rows count and repeat.

    Group statistics come from a partial aggregation and join back on the group
    key; adaptive execution splits a skewed group's partition in that join.
    """
    rows = valid_temps.where(F.col("month").isNotNull())
    key = ["station_id", "element", "month"]
    stats = (
        rows.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("temp_c").alias("mean_c"),
            F.stddev_samp("temp_c").alias("std_c"),
        )
        .where((F.col("_n") >= min_rows) & (F.col("std_c") > 0))
    )
    z = (F.col("temp_c") - F.col("mean_c")) / F.col("std_c")
    return (
        rows.join(stats, key, "inner")
        .where(F.abs(F.col("temp_c") - F.col("mean_c")) > F.lit(sigmas) * F.col("std_c"))
        .select("station_id", "date", "element", "temp_c", "mean_c", "std_c", z.alias("z"))
    )


def station_warming_trends(yearly: DataFrame, min_years: int = 10) -> DataFrame:
    """Least-squares slope of yearly ``avg_temp`` against year (degC per year) for
    stations with at least ``min_years`` usable years."""
    rows = yearly.where(F.col("year").isNotNull() & F.col("avg_temp").isNotNull())
    return (
        rows.groupBy("station_id")
        .agg(
            F.regr_slope(F.col("avg_temp"), F.col("year").cast("double")).alias("slope_per_year"),
            F.count(F.lit(1)).alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.avg("avg_temp").alias("mean_temp"),
        )
        .where(F.col("n_years") >= min_years)
    )


def monthly_temperature_anomalies(monthly: DataFrame) -> DataFrame:
    """Each station-month's ``avg_tmax`` against the station's mean for that
    calendar month over all its years. A (station, month) group holds at most one
    row per year, so the window is small."""
    rows = monthly.where(F.col("year").isNotNull() & F.col("avg_tmax").isNotNull())
    baseline = F.avg("avg_tmax").over(Window.partitionBy("station_id", "month"))
    return rows.select(
        "station_id", "year", "month", "avg_tmax", baseline.alias("baseline")
    ).withColumn("anomaly", F.col("avg_tmax") - F.col("baseline"))


def station_day_wide(deduplicated_raw: DataFrame) -> DataFrame:
    """One row per station and day with TMAX, TMIN (degC), PRCP (mm) and snow
    depth (mm) side by side, from raw readings already reduced to one per
    station, date text and element. Days whose date text does not parse are
    left out; sentinels are not cleaned.

    Grouping is on the date text (one text per valid day), so a layout
    partitioned by station and date text serves this aggregation without
    another shuffle; the date is parsed once per output row.
    """
    rows = deduplicated_raw.where(
        parse_date_text("date").isNotNull() & F.col("element").isin(TMAX, TMIN, PRCP, SNWD)
    )

    def of(el: str):
        return F.max(F.when(F.col("element") == el, parse_int_text("value")))

    return rows.groupBy("station_id", "date").agg(
        (of(TMAX) / 10.0).alias("tmax_c"),
        (of(TMIN) / 10.0).alias("tmin_c"),
        (of(PRCP) / 10.0).alias("prcp_mm"),
        of(SNWD).cast("double").alias("snwd_mm"),
    ).select("station_id", parse_date_text("date").alias("date"), "tmax_c", "tmin_c", "prcp_mm", "snwd_mm")
