"""All reports of a scope as one long table of figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.plans import queries as Q
from stationflow.plans.bundle import Tables
from stationflow.schema import Scope

# What tells the rows of each section apart. Sections not named here have one row.
SECTION_KEYS = {
    "overview_record_days": ("event_type",),
    "station_map": ("station_id",),
    "monthly_climatology": ("month",),
    "seasonal_summary": ("season",),
    "statistics_histogram": ("variable", "start"),
    "coverage_per_station": ("station_id",),
    "coverage_per_year": ("year",),
    "event_yearly_counts": ("year",),
    "event_most_recent": ("event_type",),
    "compare_summary": ("side",),
    "compare_series": ("side", "timestamp"),
    "trends_yearly": ("timestamp",),
    "trends_monthly": ("timestamp",),
}


def figures(section: str, rows: DataFrame) -> DataFrame:
    """A section's rows as one row per figure: its key values as ``item``, the name
    of the column as ``measure``, and the number, nulls included. A date column is
    repeated for each figure of its row."""
    keys = SECTION_KEYS.get(section, ())
    numbers = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    return rows.select(
        F.lit(section).alias("section"),
        F.concat_ws("|", *[F.col(c).cast("string") for c in keys]).alias("item"),
        (F.col("date") if "date" in rows.columns else F.lit(None).cast("date")).alias("date"),
        F.inline(measures),
    ).select("section", "item", "measure", "value", "date")


def scope_figures(tables: Tables, stations: DataFrame, scope: Scope, other_prefix: str) -> DataFrame:
    """Every report of ``scope``, and its comparison with the stations of
    ``other_prefix`` over the same years, as ``section``, ``item``, ``measure``,
    ``value`` and ``date``.

    Each section reads one small table with the scope in its scan, so with stored
    tables no raw reading is touched. The seasons and the difference of the
    comparison are computed from the section that they summarise.
    """
    sides = scope.prefix, other_prefix, scope.start_year, scope.end_year
    climatology = Q.monthly_climatology(tables.monthly, scope)
    comparison = Q.compare_summary(tables.yearly, tables.event_counts, *sides)
    sections = {
        "overview_climate": Q.overview_climate(tables.yearly, scope),
        "overview_event_count": Q.overview_event_count(tables.event_counts, scope),
        "overview_coverage": Q.overview_coverage(tables.coverage, scope),
        "overview_record_days": Q.overview_record_days(tables.yearly_summary, scope),
        "station_map": Q.station_map(tables.yearly, stations, scope),
        "monthly_climatology": climatology,
        "seasonal_summary": Q.seasonal_summary(climatology),
        "stat_indicators": Q.stat_indicators(tables.monthly, scope),
        "statistics_histogram": Q.statistics_histogram(tables.distribution, scope),
        "coverage_summary": Q.coverage_summary(tables.coverage, scope),
        "coverage_per_station": Q.coverage_per_station(tables.coverage, scope),
        "coverage_per_year": Q.coverage_per_year(tables.coverage, scope),
        "event_yearly_counts": Q.event_yearly_counts(tables.event_counts, scope),
        "event_totals": Q.event_totals(tables.event_counts, scope),
        "event_most_recent": Q.event_most_recent(tables.recent, scope),
        "compare_summary": comparison,
        "compare_difference": Q.compare_difference(comparison),
        "compare_series": Q.compare_series(tables.monthly, tables.yearly, *sides),
        "trends_yearly" if scope.yearly_grain() else "trends_monthly": Q.trends(tables.monthly, tables.yearly, scope),
    }
    return reduce(DataFrame.unionByName, [figures(name, rows) for name, rows in sections.items()])
