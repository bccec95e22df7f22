"""Climate indices of single stations, and of the whole world, from daily readings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.distributions import gamma_normal_quantile
from stationflow.functions.parsing import parse_date_text, parse_int_text
from stationflow.functions.places import located
from stationflow.operators.cleaning import precipitation_is_valid, temperature_is_valid
from stationflow.schema import PRCP, TMAX, TMIN


def valid_days(deduplicated_raw: DataFrame) -> DataFrame:
    """One row per station and day with any valid reading of TMAX, TMIN or PRCP: their
    values side by side, as whole tenths, and the ``year``. Takes raw readings reduced
    to one per station, date text and element; grouping by the same text lets a layout
    by station and date text serve both steps."""
    el, v = F.col("element"), parse_int_text("value")

    def of(element: str, valid: Column) -> Column:
        return F.max(F.when((el == element) & valid, v))

    days = (
        deduplicated_raw.where(el.isin(TMAX, TMIN, PRCP) & parse_date_text("date").isNotNull())
        .groupBy("station_id", "date")
        .agg(
            of(TMAX, temperature_is_valid(v)).alias("tmax"),
            of(TMIN, temperature_is_valid(v)).alias("tmin"),
            of(PRCP, precipitation_is_valid(v)).alias("prcp"),
        )
        .where(F.coalesce("tmax", "tmin", "prcp").isNotNull())
    )
    return days.withColumn("date", parse_date_text("date")).withColumn("year", F.year("date"))


def climate_indices(days: DataFrame) -> DataFrame:
    """Yearly indices of each station, from ``valid_days``: days with frost, ice, summer
    heat and tropical nights, wet days (1 mm and more), the heaviest rain of one and of
    five days (mm), and the longest dry and wet spells.

    Five days and spells are consecutive calendar days of one year; a day without a
    precipitation reading breaks them. An index is null if the year has no reading of
    its element. All come from one pass over a station's year in order of days.
    """
    year = Window.partitionBy("station_id", "year").orderBy("day")
    wet, day = F.col("prcp") >= 10, F.col("day")
    follows = (F.lag("day").over(year) == day - 1) & (F.lag("wet").over(year) == F.col("wet"))
    five = year.rangeBetween(-4, 0)
    runs = (
        days.withColumn("day", F.unix_date("date"))
        .withColumn("wet", wet)
        .withColumn("begins", F.when(~F.coalesce(follows, F.lit(False)), day))
        .withColumn("spell", day - F.max("begins").over(year) + 1)
        .withColumn("five_days", F.when(F.count("prcp").over(five) == 5, F.sum("prcp").over(five)))
    )

    def number(element: str, condition: Column) -> Column:
        return F.sum(F.when(F.col(element).isNotNull(), condition.cast("long")))

    def longest(condition: Column) -> Column:
        return F.coalesce(F.max(F.when(condition, F.col("spell"))), F.when(F.count("prcp") > 0, F.lit(0))).cast("long")

    return runs.groupBy("station_id", "year").agg(
        number("tmin", F.col("tmin") < 0).alias("frost_days"),
        number("tmax", F.col("tmax") < 0).alias("ice_days"),
        number("tmax", F.col("tmax") > 250).alias("summer_days"),
        number("tmin", F.col("tmin") > 200).alias("tropical_nights"),
        number("prcp", wet).alias("wet_days"),
        (F.max("prcp") / 10.0).alias("rx1day_mm"),
        (F.max("five_days") / 10.0).alias("rx5day_mm"),
        longest(~F.col("wet")).alias("dry_spell_days"),
        longest(F.col("wet")).alias("wet_spell_days"),
    )


def drought_index(valid_precipitation: DataFrame, min_years: int = 20) -> DataFrame:
    """Standardized precipitation index over three months, within [-3, 3]: how unusual
    the precipitation of a month and the two before it is for that station and season.

    Takes one valid reading per station and day. Each month's mean daily amount counts
    alike, and all three months need a reading. The amounts of one calendar month over
    all years are a series; those of at least ``min_years`` values, two of them positive
    and different, get a gamma distribution (with an extra weight for dry ones), and each
    amount the normal quantile of its probability there. Series are at most as long as
    the years on record, so a station's windows stay small after one shuffle.
    """
    monthly = valid_precipitation.where(F.col("date").isNotNull()).groupBy("station_id", "year", "month").agg(
        F.avg("precip_mm").alias("mean")
    )
    three = Window.partitionBy("station_id").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-2, 0)
    amounts = monthly.select(
        "station_id", "year", "month", F.avg("mean").over(three).alias("precip_mm_day"), F.count("mean").over(three).alias("months")
    ).where("months = 3")
    series, x = Window.partitionBy("station_id", "month"), F.col("precip_mm_day")
    rain = F.when(x > 0, x)
    fitted = amounts.select(
        "station_id", "year", "month", "precip_mm_day",
        F.count("*").over(series).alias("years"),
        F.avg((x == 0).cast("double")).over(series).alias("dry"),
        F.avg(rain).over(series).alias("rain"),
        (F.log(F.avg(rain).over(series)) - F.avg(F.log(rain)).over(series)).alias("spread"),
        # Sums of the same numbers in another order differ in their last digits.
        (F.max(rain).over(series) - F.min(rain).over(series) > 1e-9 * F.max(rain).over(series)).alias("varies"),
    ).where((F.col("years") >= min_years) & F.col("varies") & (F.col("spread") > 0))
    a = F.col("spread")
    shape = (1 + F.sqrt(1 + 4 * a / 3)) / (4 * a)
    return fitted.select(
        "station_id", "year", "month", "precip_mm_day",
        gamma_normal_quantile(x * shape / F.col("rain"), shape, F.col("dry")).alias("spi"),
    )


def rain_return_levels(
    valid_precipitation: DataFrame, return_years: Sequence[int] = (2, 5, 10, 25, 50, 100), min_days: int = 300, min_years: int = 10
) -> DataFrame:
    """The daily precipitation to expect once in so many years at each station: a Gumbel
    distribution fitted by moments to the greatest amount of each year with readings on
    at least ``min_days`` days, where there are at least ``min_years`` such years.
    Takes one valid reading per station and day."""
    yearly = (
        valid_precipitation.where(F.col("date").isNotNull())
        .groupBy("station_id", "year")
        .agg(F.max("precip_mm").alias("most"), F.count("*").alias("days"))
        .where(F.col("days") >= min_days)
    )
    fitted = yearly.groupBy("station_id").agg(
        F.avg("most").alias("mean"), F.stddev_samp("most").alias("spread"), F.count("*").alias("years")
    ).where(F.col("years") >= min_years)
    scale = F.col("spread") * math.sqrt(6) / math.pi
    levels = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(-math.log(-math.log(1 - 1 / t))).alias("factor")) for t in return_years])
    return fitted.select("station_id", "years", "mean", scale.alias("scale"), F.inline(levels)).select(
        "station_id",
        F.col("t").alias("return_years"),
        (F.col("mean") + F.col("scale") * (F.col("factor") - 0.5772156649)).alias("amount_mm"),
        "years",
    )


def precipitation_percentile_days(valid_precipitation: DataFrame) -> DataFrame:
    """Days with more precipitation than the 95th percentile of their station and
    calendar month, dry days included. Takes one valid reading per station and day.

    The percentile lies between two neighbouring amounts and is compared in whole
    twentieths of tenths, so a day that equals it never gets in by rounding. A group
    has at most 31 days for each year on record.
    """
    group = Window.partitionBy("station_id", "month")
    place = 19 * (F.count("*").over(group) - 1)
    numbered = valid_precipitation.where(F.col("date").isNotNull()).select(
        "station_id", "date", "month", "value", "precip_mm",
        (F.row_number().over(group.orderBy("value")) - 1).alias("at"),
        F.floor(place / 20).alias("below"),
        (place % 20).alias("part"),
    )

    def amount(at: Column) -> Column:
        return F.max(F.when(F.col("at") == at, F.col("value"))).over(group)

    low, part = amount(F.col("below")), F.col("part")
    high = F.coalesce(amount(F.col("below") + 1), low)
    return (
        numbered.withColumn("limit", low * (20 - part) + high * part)
        .where(F.col("value") * 20 > F.col("limit"))
        .select("station_id", "date", "month", "precip_mm", (F.col("limit") / 200.0).alias("p95_mm"))
    )


def snow_season_lengths(station_days: DataFrame, threshold_mm: int = 10) -> DataFrame:
    """Per station and winter (July to June, named by the year in which it begins): the
    first and last day with at least ``threshold_mm`` of snow on the ground, the days
    from one to the other, and how many of them had snow. Takes ``station_day_wide``."""
    winter = F.year(F.add_months("date", -6))
    return (
        station_days.where(F.col("snwd_mm") >= threshold_mm)
        .groupBy("station_id", winter.alias("winter"))
        .agg(
            F.min("date").alias("first_snow_day"),
            F.max("date").alias("last_snow_day"),
            (F.datediff(F.max("date"), F.min("date")) + 1).alias("season_days"),
            F.count("*").alias("snow_days"),
        )
    )


def monthly_departures(valid_temperatures: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Each station-month's temperature (the mean of its mean TMAX and mean TMIN, both
    needed) minus the station's normal for that calendar month, over all years or an
    inclusive range of them. Months without a normal are left out."""
    of = lambda element: F.avg(F.when(F.col("element") == element, F.col("temp_c")))
    monthly = (
        valid_temperatures.where(F.col("date").isNotNull())
        .groupBy("station_id", "year", "month")
        .agg(((of(TMAX) + of(TMIN)) / 2).alias("temp"))
        .where("temp is not null")
    )
    counted = F.col("temp") if years is None else F.when(F.col("year").between(*years), F.col("temp"))
    normal = F.avg(counted).over(Window.partitionBy("station_id", "month"))
    return monthly.withColumn("departure", F.col("temp") - normal).where("departure is not null").drop("temp")


def global_temperature_index(
    valid_temperatures: DataFrame, stations: DataFrame, years: tuple[int, int] = (1991, 2020)
) -> DataFrame:
    """Mean departure of each month's temperature from its normal of ``years``, over the
    whole world. Stations count for their cell of 5 x 5 degrees, and cells for their
    area, so dense networks don't outweigh empty lands. Stations without valid
    coordinates are left out. Takes one valid reading per station, element and day."""
    # The north pole belongs to the cells below it, and 180 degrees east is 180 west.
    row = F.least(F.floor(F.col("latitude") / 5), F.lit(17))
    column = F.pmod(F.floor(F.col("longitude") / 5) + 36, F.lit(72))
    places = located(stations).select("station_id", row.alias("row"), column.alias("column"))
    cells = (
        monthly_departures(valid_temperatures, years)
        .join(places, "station_id")
        .groupBy("year", "month", "row", "column")
        .agg(F.avg("departure").alias("departure"), F.count("*").alias("stations"))
    )
    area = F.cos(F.radians(F.col("row") * 5 + 2.5))
    return cells.groupBy("year", "month").agg(
        F.round(F.sum(F.col("departure") * area) / F.sum(area), 6).alias("anomaly_c"),
        F.count("*").alias("cells"),
        F.sum("stations").alias("stations"),
    )
