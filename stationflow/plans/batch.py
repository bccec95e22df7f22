"""Many scopes at once: the request log answered in bulk, and country-year
overviews precomputed for every country and year.

Answering each logged scope with its own query would rescan the tables once per
scope. Instead each table row is expanded into the station-id prefixes it
belongs to (an id of n characters has n + 1 prefixes, ``""`` included), only
prefixes some scope asks for are kept, and rows are reduced to partial sums and
counts per (prefix, year[, month]). A scope's answer is then a join on its
prefix plus a year-range filter over at most one row per year (or month) of the
calendar, combined per scope. The work grows with the tables and the number of
scopes, never with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.plans.queries import month_stamp, year_stamp
from stationflow.schema import MONTHLY_GRAIN_MAX_MONTHS

_SCOPE = ("country_prefix", "start_year", "end_year")


def prefix_lengths(prefixes: DataFrame) -> list[int]:
    """The distinct lengths of the requested prefixes: a handful of integers,
    so each table row is expanded only into prefixes of those lengths."""
    return sorted(r[0] for r in prefixes.select(F.length("country_prefix")).distinct().collect())


def _expand_prefixes(rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Rows tagged with each prefix of their station id that appears in
    ``prefixes`` (one column ``country_prefix``). Only prefix lengths some
    scope asks for are generated; a prefix longer than the id matches nothing."""
    lengths = prefix_lengths(prefixes)
    if not lengths:
        return rows.withColumn("country_prefix", F.lit(None).cast("string")).where(F.lit(False))
    n = F.length("station_id")
    candidates = F.array(*[F.when(n >= k, F.substring(F.col("station_id"), 1, k)) for k in lengths])
    expanded = rows.withColumn("country_prefix", F.explode(F.filter(candidates, lambda p: p.isNotNull())))
    return expanded.join(prefixes, "country_prefix", "left_semi")


def _sum_count(c: str) -> list[Column]:
    return [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]


def _mean(c: str) -> Column:
    return F.sum(f"_s_{c}") / F.when(F.sum(f"_n_{c}") > 0, F.sum(f"_n_{c}"))


def _total(c: str) -> Column:
    return F.when(F.sum(f"_n_{c}") > 0, F.sum(f"_s_{c}"))


def _in_range(partials: DataFrame, scopes: DataFrame) -> DataFrame:
    return partials.join(scopes, "country_prefix", "inner").where(
        F.col("year").between(F.col("start_year"), F.col("end_year"))
    )


def batch_request_overviews(scopes: DataFrame, yearly: DataFrame, event_counts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Overview figures for every scope in ``scopes`` (``country_prefix``,
    ``start_year``, ``end_year``, ``requests``): the climate means and total,
    the event count and the coverage, as the single-scope overview queries give
    them. Reversed or empty scopes give nulls."""
    keys = scopes.select(*_SCOPE)
    prefixes = keys.select("country_prefix").distinct()
    y = (
        _expand_prefixes(yearly.where(F.col("year").isNotNull()), prefixes)
        .groupBy("country_prefix", "year")
        .agg(*_sum_count("avg_tmin"), *_sum_count("avg_tmax"), *_sum_count("avg_snow_depth"), *_sum_count("total_precip"))
    )
    climate = _in_range(y, keys).groupBy(*_SCOPE).agg(
        _mean("avg_tmin").alias("avg_min_temp"),
        _mean("avg_tmax").alias("avg_max_temp"),
        _mean("avg_snow_depth").alias("avg_snow_depth"),
        _total("total_precip").alias("total_precipitation"),
    )
    all_events = F.col("heatwave_count") + F.col("coldwave_count") + F.col("heavy_precip_count") + F.col("snowfall_count")
    e = (
        _expand_prefixes(event_counts.where(F.col("year").isNotNull()), prefixes)
        .groupBy("country_prefix", "year")
        .agg(F.sum(all_events).alias("_events"))
    )
    events = _in_range(e, keys).groupBy(*_SCOPE).agg(F.sum("_events").alias("extreme_events_count"))
    c = (
        _expand_prefixes(coverage.where(F.col("year").isNotNull()), prefixes)
        .groupBy("country_prefix", "year")
        .agg(*_sum_count("missing_percentage"))
    )
    cover = _in_range(c, keys).groupBy(*_SCOPE).agg(_mean("missing_percentage").alias("missing_percentage"))
    return (
        scopes.join(climate, list(_SCOPE), "left")
        .join(events, list(_SCOPE), "left")
        .join(cover, list(_SCOPE), "left")
        .select(
            *_SCOPE, "requests", "avg_min_temp", "avg_max_temp", "avg_snow_depth", "total_precipitation",
            "extreme_events_count", "missing_percentage",
            (100.0 - F.col("missing_percentage")).alias("coverage"),
        )
    )


def batch_request_trends(scopes: DataFrame, monthly: DataFrame, yearly: DataFrame) -> DataFrame:
    """The trend series of every scope, tagged with it, in one long table: the
    yearly series for spans over 200 months, else the monthly one. Scopes that
    match no data give no rows."""
    keys = scopes.select(*_SCOPE)
    span_months = (F.col("end_year") - F.col("start_year") + 1) * 12
    yearly_scopes = keys.where(span_months > MONTHLY_GRAIN_MAX_MONTHS)
    monthly_scopes = keys.where(span_months <= MONTHLY_GRAIN_MAX_MONTHS)
    measures = ("avg_tmin", "avg_tmax", "total_precip", "avg_snow_depth")

    def partials(table: DataFrame, wanted: DataFrame, grain: list[str]) -> DataFrame:
        prefixes = wanted.select("country_prefix").distinct()
        return (
            _expand_prefixes(table.where(F.col("year").isNotNull()), prefixes)
            .groupBy("country_prefix", *grain)
            .agg(*[x for m in measures for x in _sum_count(m)])
        )

    def series(table: DataFrame, wanted: DataFrame, grain: list[str], stamp: Column) -> DataFrame:
        return (
            _in_range(partials(table, wanted, grain), wanted)
            .groupBy(*_SCOPE, *grain)
            .agg(
                _mean("avg_tmin").alias("avg_tmin"),
                _mean("avg_tmax").alias("avg_tmax"),
                _total("total_precip").alias("total_precip"),
                _mean("avg_snow_depth").alias("avg_snow_depth"),
            )
            .select(*_SCOPE, stamp.alias("timestamp"), *measures)
        )

    by_year = series(yearly, yearly_scopes, ["year"], year_stamp(F.col("year")))
    by_month = series(monthly, monthly_scopes, ["year", "month"], month_stamp(F.col("year"), F.col("month")))
    return by_year.unionByName(by_month)


def country_year_overview(yearly: DataFrame, event_counts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Overview figures for every country and year that has a yearly row, equal
    to the single-scope overview of that country and year: climate means and
    total, event count (null without events) and mean missing percentage."""
    def cc(df: DataFrame) -> DataFrame:
        return df.where(F.col("year").isNotNull()).withColumn("country_code", F.substring("station_id", 1, 2))

    climate = cc(yearly).groupBy("country_code", "year").agg(
        F.avg("avg_tmin").alias("avg_min_temp"),
        F.avg("avg_tmax").alias("avg_max_temp"),
        F.avg("avg_snow_depth").alias("avg_snow_depth"),
        F.sum("total_precip").alias("total_precipitation"),
    )
    all_events = F.col("heatwave_count") + F.col("coldwave_count") + F.col("heavy_precip_count") + F.col("snowfall_count")
    events = cc(event_counts).groupBy("country_code", "year").agg(F.sum(all_events).alias("extreme_events_count"))
    cover = cc(coverage).groupBy("country_code", "year").agg(F.avg("missing_percentage").alias("missing_percentage"))
    return (
        climate.join(events, ["country_code", "year"], "left")
        .join(cover, ["country_code", "year"], "left")
        .select(
            "country_code", "year", "avg_min_temp", "avg_max_temp", "avg_snow_depth",
            "total_precipitation", "extreme_events_count", "missing_percentage",
        )
    )


def extreme_events_by_country_year(events: DataFrame) -> DataFrame:
    """Per country, year and event type: events (repeats included), distinct
    stations, and the most severe value (lowest for coldwave, highest otherwise,
    heavy snow in mm). Reduced per station first, so the station count needs
    no distinct expansion of the events."""
    per_station = (
        events.where(F.col("date").isNotNull())
        .groupBy(F.substring("station_id", 1, 2).alias("country_code"), F.year("date").alias("year"), "event_type", "station_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    )
    return per_station.groupBy("country_code", "year", "event_type").agg(
        F.sum("n").alias("events"),
        F.count(F.lit(1)).alias("stations"),
        F.when(F.col("event_type") == "coldwave", F.min("lo")).otherwise(F.max("hi")).alias("peak_value"),
    )
