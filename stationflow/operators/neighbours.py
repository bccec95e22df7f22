"""Operators that compare a station with those around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.places import cell, cells_within, distance_km, located, point
from stationflow.operators.climate import monthly_departures


def _places(stations: DataFrame, radius_km: float) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return located(stations).select(
        "station_id", point(lat, lon).alias("point"), cell(lat, lon, radius_km).alias("cell"),
        cells_within(lat, lon, radius_km).alias("cells"),
    )


def station_pairs(stations: DataFrame, radius_km: float) -> DataFrame:
    """Every two stations at most ``radius_km`` apart, in both directions:
    ``station_id``, ``other`` and ``distance_km``.

    Stations meet only in cells of a grid that both can reach, whose size follows the
    radius, so the work grows with the pairs found and not with all pairs.
    """
    places = _places(stations, radius_km)
    others = places.select(
        F.col("station_id").alias("other"), F.col("point").alias("other_point"), F.explode("cells").alias("cell")
    )
    return (
        places.select("station_id", "point", "cell")
        .join(others, "cell")
        .where(F.col("station_id") != F.col("other"))
        .select("station_id", "other", distance_km(F.col("point"), F.col("other_point")).alias("distance_km"))
        .where(F.col("distance_km") <= radius_km)
    )


def fill_temperature_gaps(valid_temperatures: DataFrame, stations: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Estimated temperatures for the days on which a station has no reading of TMAX or
    TMIN, between its first and last one.

    The estimate is the station's usual value for the calendar month plus the mean
    departure of the other stations within ``radius_km`` from theirs on that day, where
    near ones weigh more (1 / distance squared, at least 1 km). Days without such a
    neighbour, or in a month that the station has never reported, have no estimate.
    Takes one valid reading per station, element and day.

    Gaps and readings of one day meet by grid cell, and their products are summed up
    where they meet, so no list of neighbours is ever shuffled. However many readings
    there are, a cell and day have one per station.
    """
    places = _places(stations, radius_km)
    readings = (
        valid_temperatures.where(F.col("date").isNotNull())
        .join(places.select("station_id"), "station_id", "left_semi")
        .select("station_id", "element", "date", "month", "temp_c")
    )
    month = ["station_id", "element", "month"]
    usual = readings.groupBy(*month).agg(F.avg("temp_c").alias("usual"))
    series = Window.partitionBy("station_id", "element").orderBy("date")
    gaps = (
        readings.select("station_id", "element", "date", F.lead("date").over(series).alias("next"))
        .where(F.datediff("next", "date") > 1)
        .select("station_id", "element", F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next", 1))).alias("date"))
        .withColumn("month", F.month("date"))
        .join(usual, month)
        .join(places.select("station_id", "point", "cell"), "station_id")
    )
    nearby = readings.join(usual, month).join(places.select("station_id", "point", "cells"), "station_id").select(
        F.col("station_id").alias("other"), F.col("point").alias("other_point"), "element", "date",
        (F.col("temp_c") - F.col("usual")).alias("departure"), F.explode("cells").alias("cell"),
    )
    distance = distance_km(F.col("point"), F.col("other_point"))
    weight = 1 / F.pow(F.greatest("distance", F.lit(1.0)), F.lit(2.0))
    return (
        gaps.join(nearby, ["element", "date", "cell"])
        .withColumn("distance", distance)
        .where(F.col("distance") <= radius_km)
        .groupBy("station_id", "date", "element", "usual")
        .agg((F.sum(F.col("departure") * weight) / F.sum(weight)).alias("departure"), F.count("*").alias("neighbours"))
        .select("station_id", "date", "element", (F.col("usual") + F.col("departure")).alias("estimated_c"), "neighbours")
    )


def station_series_breaks(
    valid_temperatures: DataFrame, stations: DataFrame, radius_km: float = 500.0, min_months: int = 60
) -> DataFrame:
    """The likeliest break in each station's monthly temperatures, as a move or a new
    instrument leaves it, by the standard normal homogeneity test.

    The series tested is the station's departure from its own normal minus the mean
    departure of the other stations within ``radius_km`` in the same month; climate
    moves both, a break only one. ``break_month`` is the first month after the break
    (the earliest of equally likely ones), ``shift_c`` the change of the mean there.
    Stations with fewer than ``min_months`` comparable months, or without any
    difference, have no row.
    """
    places = located(stations).select("station_id")
    departures = monthly_departures(valid_temperatures).join(places, "station_id", "left_semi")
    around = (
        station_pairs(stations, radius_km)
        .join(departures.withColumnRenamed("station_id", "other"), "other")
        .groupBy("station_id", "year", "month")
        .agg(F.avg("departure").alias("around"))
    )
    own = Window.partitionBy("station_id")
    order = own.orderBy("year", "month")
    d = F.col("difference")
    series = (
        departures.join(around, ["station_id", "year", "month"])
        .select("station_id", F.make_date("year", "month", F.lit(1)).alias("next_month"), "year", "month",
                (F.col("departure") - F.col("around")).alias("difference"))
        .select(
            "station_id", "next_month", "difference",
            F.count("*").over(own).alias("n"), F.avg(d).over(own).alias("mean"), F.stddev_samp(d).over(own).alias("spread"),
            (F.row_number().over(order) - 1).alias("k"),
            F.sum(d).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
            F.sum(d).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("after"),
        )
        .where((F.col("n") >= min_months) & (F.col("spread") > 1e-9) & (F.col("k") > 0))
    )
    k, rest = F.col("k"), F.col("n") - F.col("k")
    z_before = (F.col("before") / k - F.col("mean")) / F.col("spread")
    z_after = (F.col("after") / rest - F.col("mean")) / F.col("spread")
    best = series.groupBy("station_id", "n").agg(
        F.min(F.struct(
            (-(k * z_before * z_before + rest * z_after * z_after)).alias("rank"),
            "next_month",
            (F.col("after") / rest - F.col("before") / k).alias("shift"),
        )).alias("best")
    )
    return best.select(
        "station_id", F.col("best.next_month").alias("break_month"), (-F.col("best.rank")).alias("statistic"),
        F.col("best.shift").alias("shift_c"), F.col("n").alias("months"),
    )


def _earliest_reachable(links: DataFrame) -> DataFrame:
    """For each ``node`` the least one that links lead to. ``links`` has both directions
    of every link, and one from each node to itself. Every round, a node takes the least
    label around it and then that label's own, so far ends meet in few rounds."""
    links = links.checkpoint()
    labels = links.groupBy("node").agg(F.min("other").alias("first")).checkpoint()
    while True:
        around = (
            links.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("first").alias("near"))
        )
        ahead = labels.select(F.col("node").alias("near"), F.col("first").alias("next"))
        lower = around.join(ahead, "near").select("node", "next").join(labels, "node").checkpoint()
        labels = lower.select("node", F.col("next").alias("first"))
        if lower.where(F.col("next") != F.col("first")).isEmpty():
            return labels


def storm_events(
    valid_precipitation: DataFrame, stations: DataFrame, radius_km: float = 250.0, threshold_mm: float = 70.0
) -> DataFrame:
    """Storms: heavy-rain days of stations, joined where they are at most a day and
    ``radius_km`` apart, directly or by way of others.

    Per storm: its first and last day, the least station id hit on the first day, the
    stations hit, their heavy days, and the greatest daily amount. Takes one valid
    reading per station and day; stations without valid coordinates are left out.
    """
    places = located(stations).select("station_id")
    heavy = (
        valid_precipitation.where(F.col("date").isNotNull() & (F.col("precip_mm") >= threshold_mm))
        .join(places, "station_id", "left_semi")
        .select(F.struct("date", "station_id").alias("node"), "station_id", "date", "precip_mm")
        .checkpoint()
    )
    near = station_pairs(stations, radius_km).select("station_id", "other").union(
        places.select("station_id", F.col("station_id").alias("other"))
    )
    days = F.explode(F.sequence(F.date_sub("date", 1), F.date_add("date", 1))).alias("day")
    links = (
        heavy.select("node", "station_id", days)
        .join(near, "station_id")
        .join(heavy.select(F.col("station_id").alias("other"), F.col("date").alias("day"), F.col("node").alias("to")), ["other", "day"])
        .select("node", F.col("to").alias("other"))
    )
    return (
        heavy.join(_earliest_reachable(links), "node")
        .groupBy("first")
        .agg(
            F.max("date").alias("last_day"), F.count_distinct("station_id").alias("stations"),
            F.count("*").alias("station_days"), F.max("precip_mm").alias("max_mm"),
        )
        .select(F.col("first.date").alias("first_day"), F.col("first.station_id").alias("first_station"),
                "last_day", "stations", "station_days", "max_mm")
    )
