"""How the network of stations changes, and how well each station keeps to its
operating periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.rounding import round_half_away
from stationflow.schema import PRCP, SNWD, TMAX, TMIN


def station_network_changes(obs: DataFrame) -> DataFrame:
    """Per country and year: stations with any reading in the year (``reporting``),
    those of them that had none the year before (``started``), and those that had
    some the year before but none now (``stopped``).

    A station is silent only when a whole calendar year has no reading. The year
    after the last one with data is left out, so the end of the data isn't a stop.
    Readings collapse to station-years before they are shuffled; from then on a
    station has at most one row per year.
    """
    years = obs.where(F.col("year").isNotNull()).groupBy("country_code", "station_id", "year").agg(F.lit(1).alias("one"))
    own = Window.partitionBy("country_code", "station_id").orderBy("year")
    before, after = F.lag("year").over(own), F.lead("year").over(own)
    changes = years.select(
        "country_code", "year",
        (~F.coalesce(before == F.col("year") - 1, F.lit(False))).cast("long").alias("started"),
        (~F.coalesce(after == F.col("year") + 1, F.lit(False))).cast("long").alias("stops"),
    )
    counts = changes.select(
        "country_code",
        F.inline(F.array(
            F.struct("year", F.lit(1).cast("long").alias("reporting"), "started", F.lit(0).cast("long").alias("stopped")),
            F.struct((F.col("year") + 1).alias("year"), F.lit(0).cast("long").alias("reporting"),
                     F.lit(0).cast("long").alias("started"), F.col("stops").alias("stopped")),
        )),
    ).groupBy("country_code", "year").agg(*[F.sum(c).alias(c) for c in ("reporting", "started", "stopped")])
    last = counts.where("reporting > 0").agg(F.max("year").alias("last"))
    # One row, so this join copies a single number.
    return (
        counts.where("reporting > 0 or stopped > 0")
        .join(F.broadcast(last), F.col("year") <= F.col("last"))
        .select("country_code", "year", "reporting", "started", "stopped")
    )


def operating_years(periods: DataFrame, last_day: str) -> DataFrame:
    """The operating periods of each station, merged where they overlap or touch and
    cut at the turn of the year: ``station_id``, ``year``, ``first``, ``last``.

    A period without a first day, or closed before it opened, doesn't count; one
    without a last day is open until ``last_day``, and none goes beyond that.
    """
    end = F.to_date(F.lit(last_day))
    valid = periods.select(
        "station_id", F.col("opened_on").alias("first"), F.coalesce("closed_on", end).alias("closed")
    ).where("first <= closed").withColumn("last", F.least("closed", end)).where("first <= last")
    order = Window.partitionBy("station_id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > F.date_add(reached, 1), F.lit(True))
    merged = (
        valid.withColumn("begins", begins.cast("int"))
        .withColumn("run", F.sum("begins").over(order))
        .groupBy("station_id", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return merged.withColumn("year", F.explode(F.sequence(F.year("first"), F.year("last")))).select(
        "station_id", "year",
        F.greatest("first", F.make_date("year", F.lit(1), F.lit(1))).alias("first"),
        F.least("last", F.make_date("year", F.lit(12), F.lit(31))).alias("last"),
    )


def operating_period_coverage(obs: DataFrame, periods: DataFrame, last_day: str = "2019-12-31") -> DataFrame:
    """Coverage of each station and year in which it was meant to report.

    Every operating day should bring a reading of TMAX, TMIN, PRCP and SNWD. A
    silent year has a row too, with 100 % missing. Readings outside the periods,
    without a value, or delivered again change nothing.

    Readings meet the periods by station and year, so a range test only ever sees the
    periods of one year, and a station with many readings is spread over its years.
    """
    years = operating_years(periods, last_day)
    received = (
        obs.where(F.col("element").isin(TMAX, TMIN, PRCP, SNWD) & F.col("value").isNotNull() & F.col("date").isNotNull())
        .select("station_id", "year", "date", "element")
        .distinct()
        .join(years, ["station_id", "year"])
        .where(F.col("date").between(F.col("first"), F.col("last")))
        .groupBy("station_id", "year")
        .agg(F.count("*").alias("received"))
    )
    expected = years.groupBy("station_id", "year").agg(
        F.sum(F.datediff("last", "first") + 1).alias("operating_days")
    )
    wanted, got = 4 * F.col("operating_days"), F.coalesce("received", F.lit(0))
    return expected.join(received, ["station_id", "year"], "left").select(
        "station_id", "year", "operating_days",
        wanted.alias("expected_readings"),
        got.alias("received_readings"),
        round_half_away(100 * (wanted - got), wanted, 2).alias("missing_percentage"),
    )
