"""The eight scoped reports, as nested one-row DataFrames.

Each report is one Spark job: its sections are one-row aggregates stacked with
``unionByName`` and folded into a single row by one aggregation, instead of
one action per section. Lists are bounded by the calendar (years, months, bins);
a list that grows with the number of stations (the map's stations, coverage per
station) is returned as its own DataFrame, never folded into one array.
Dates are written as ``yyyy-MM-dd`` text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.plans import queries as Q
from stationflow.plans.bundle import Tables
from stationflow.schema import COLDWAVE, DEFAULT_SCOPE, HEATWAVE, HEAVY_PRECIP, HEAVY_SNOW, Scope


def fold_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """One row holding the columns of several one-row frames with distinct
    column names. Each column is non-null in at most one stacked row, so taking
    the first non-null value per column is deterministic."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    names = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def _iso(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def _record_of(event_type: str) -> Column:
    """Value and date of the record row of one event type, or nulls."""
    return F.max(F.when(F.col("event_type") == event_type, F.struct("value", "date")))


# -- overview ------------------------------------------------------------------

def overview_report(tables: Tables, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Climate, records, event count and coverage of a scope in one row. A
    missing record day has null fields; ``coverage`` is 100 minus the mean
    missing percentage."""
    climate = Q.overview_climate(tables.yearly, scope)
    count = Q.overview_event_count(tables.event_counts, scope)
    coverage = Q.overview_coverage(tables.coverage, scope).select(F.col("coverage").alias("coverage"))
    records = Q.overview_record_days(tables.yearly_summary, scope).agg(
        _record_of(COLDWAVE).alias("_cold"),
        _record_of(HEATWAVE).alias("_hot"),
        _record_of(HEAVY_PRECIP).alias("_wet"),
        _record_of(HEAVY_SNOW).alias("_snow"),
    )
    row = fold_rows([climate, count, coverage, records])

    def day(c: str, field: str) -> Column:
        return F.struct(F.col(f"{c}.value").alias(field), _iso(F.col(f"{c}.date")).alias("date"))

    return row.select(
        F.struct("avg_min_temp", "avg_max_temp").alias("temperature"),
        "total_precipitation",
        "avg_snow_depth",
        F.struct(
            day("_cold", "temperature").alias("coldest_day"),
            day("_hot", "temperature").alias("hottest_day"),
            day("_wet", "amount").alias("heaviest_day"),
            day("_snow", "depth").alias("largest_snowfall"),
        ).alias("extreme_events"),
        "extreme_events_count",
        "coverage",
    )


# -- map -----------------------------------------------------------------------

MAP_FIELDS = (
    "station_id", "name", "latitude", "longitude", "elevation",
    "avg_tmin", "avg_tmax", "avg_temp", "total_precip", "avg_snow_depth",
)


def map_report(tables: Tables, stations: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """One record per station of the scope, in the documented field order."""
    return Q.station_map(tables.yearly, stations, scope).select(*MAP_FIELDS)


def map_report_json(tables: Tables, stations: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The map records as JSON text, null fields written rather than dropped."""
    rows = map_report(tables, stations, scope)
    return rows.select(F.to_json(F.struct(*MAP_FIELDS), {"ignoreNullFields": "false"}).alias("json"))


# -- trends --------------------------------------------------------------------

def trends_report(tables: Tables, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The scope's series at the grain its span calls for, as three lists sorted
    by timestamp under ``data_points``."""
    series = Q.trends(tables.monthly, tables.yearly, scope)

    def points(*fields: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("timestamp", *fields)))

    return series.agg(
        F.struct(
            points("avg_tmin", "avg_tmax").alias("temperature"),
            points("total_precip").alias("precipitation"),
            points("avg_snow_depth").alias("snow_depth"),
        ).alias("data_points")
    )


# -- seasons -------------------------------------------------------------------

def seasons_report(tables: Tables, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Season summary as a map from lower-case season and the twelve-month
    climatology list, ascending by month. An empty scope gives an empty map and
    an empty list."""
    climatology = Q.monthly_climatology(tables.monthly, scope)
    summary = Q.seasonal_summary(climatology).agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("season"),
                    F.struct(
                        "avg_temp",
                        F.struct(F.col("temp_min").alias("min"), F.col("temp_max").alias("max")).alias("temp_range"),
                        "total_precip",
                        "avg_snow_depth",
                    ),
                )
            )
        ).alias("seasonal_summary")
    )
    monthly = climatology.agg(
        F.sort_array(
            F.collect_list(
                F.struct("month", "avg_tmin", "avg_tmax", "avg_temp", "total_precip", "avg_snow_depth", "season")
            )
        ).alias("monthly_data")
    )
    return fold_rows([summary, monthly])


# -- statistics ----------------------------------------------------------------

_STAT_NAMES = {"tmin": "temp_min", "tmax": "temp_max", "precip": "precip", "snow": "snow"}
_HISTOGRAM_ORDER = ("max_temp", "min_temp", "precipitation", "snow_depth")


def statistics_report(tables: Tables, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Twenty indicators regrouped by kind (mean, std, skewness, range with
    ``start`` and ``end``) and one histogram list per variable, sorted by bin."""
    ind = Q.stat_indicators(tables.monthly, scope)
    hist = Q.statistics_histogram(tables.distribution, scope).agg(
        *[
            F.sort_array(
                F.collect_list(F.when(F.col("variable") == v, F.struct("start", "end", "count")))
            ).alias(f"_h_{v}")
            for v in _HISTOGRAM_ORDER
        ]
    )
    row = fold_rows([ind, hist])
    n = _STAT_NAMES
    return row.select(
        F.struct(
            F.struct(*[F.col(f"mean_{k}").alias(f"mean_{v}") for k, v in n.items()]).alias("mean"),
            F.struct(*[F.col(f"std_{k}").alias(f"std_{v}") for k, v in n.items()]).alias("std"),
            F.struct(*[F.col(f"skew_{k}").alias(f"skew_{v}") for k, v in n.items()]).alias("skewness"),
            F.struct(
                *[
                    F.struct(F.col(f"min_{k}").alias("start"), F.col(f"max_{k}").alias("end")).alias(f"range_{v}")
                    for k, v in n.items()
                ]
            ).alias("range"),
        ).alias("stat_indicators"),
        F.struct(*[F.col(f"_h_{v}").alias(v) for v in _HISTOGRAM_ORDER]).alias("data_points"),
    )


# -- coverage ------------------------------------------------------------------

def coverage_report(tables: Tables, scope: Scope = DEFAULT_SCOPE) -> tuple[DataFrame, DataFrame]:
    """The coverage summary and the per-year list in one row, and beside it the
    per-station rows as their own DataFrame (they grow with the network)."""
    summary = Q.coverage_summary(tables.coverage, scope).select(
        F.struct("total_missing_days", "missing_percentage", "stations_count").alias("coverage_summary")
    )
    per_year = Q.coverage_per_year(tables.coverage, scope).agg(
        F.sort_array(F.collect_list(F.struct("year", "missing_temp", "missing_precip", "missing_snow"))).alias(
            "coverage_per_year"
        )
    )
    return fold_rows([summary, per_year]), Q.coverage_per_station(tables.coverage, scope)


# -- extreme events ------------------------------------------------------------

# Report section, event type, and its column in the yearly count table.
EVENT_SECTIONS = (
    ("heatwave", HEATWAVE, "heatwave_count", "heatwave_total"),
    ("coldwave", COLDWAVE, "coldwave_count", "coldwave_total"),
    ("heavy_precipitation", HEAVY_PRECIP, "heavy_precip_count", "heavy_precip_total"),
    ("heavy_snowfall", HEAVY_SNOW, "snowfall_count", "snowfall_total"),
)


def extreme_events_report(tables: Tables, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per event type: its total, its count per year with events (zeros
    included, ascending) and its most recent event, fields null when none."""
    totals = Q.event_totals(tables.event_counts, scope)
    yearly = Q.event_yearly_counts(tables.event_counts, scope).agg(
        *[
            F.sort_array(F.collect_list(F.struct(F.col("year"), F.col(col).alias("count")))).alias(f"_y_{sec}")
            for sec, _, col, _ in EVENT_SECTIONS
        ]
    )
    recent = Q.event_most_recent(tables.recent, scope).agg(
        *[
            F.max(F.when(F.col("event_type") == et, F.struct(_iso(F.col("date")).alias("date"), "value"))).alias(
                f"_r_{sec}"
            )
            for sec, et, _, _ in EVENT_SECTIONS
        ]
    )
    row = fold_rows([totals, yearly, recent])
    return row.select(
        *[
            F.struct(
                F.col(total).alias("total_count"),
                F.col(f"_y_{sec}").alias("yearly_counts"),
                F.struct(F.col(f"_r_{sec}.date").alias("date"), F.col(f"_r_{sec}.value").alias("value")).alias(
                    "most_recent"
                ),
            ).alias(sec)
            for sec, _, _, total in EVENT_SECTIONS
        ]
    )


# -- comparisons ---------------------------------------------------------------

def comparison_report(
    tables: Tables,
    prefix_a: str = "US",
    prefix_b: str = "CA",
    start_year: int = 1990,
    end_year: int = 2019,
) -> DataFrame:
    """Both sides' summaries with temperature ranges, their difference, and six
    series lists ``{max_temp,min_temp,total_precip}_{A,B}`` of
    ``{timestamp, <measure>}``, each sorted by timestamp."""
    summary = Q.compare_summary(tables.yearly, tables.event_counts, prefix_a, prefix_b, start_year, end_year)
    diff = Q.compare_difference(summary)
    sides = summary.agg(
        *[
            F.max(
                F.when(
                    F.col("side") == s,
                    F.struct(
                        "avg_temp",
                        F.struct(F.col("min_temp").alias("start"), F.col("max_temp").alias("end")).alias("temp_range"),
                        "total_precip",
                        "extreme_events",
                    ),
                )
            ).alias(f"country_{s}_summary")
            for s in ("A", "B")
        ]
    )
    difference = diff.select(F.struct("avg_temp", "total_precip", "extreme_events").alias("difference"))
    series = Q.compare_series(tables.monthly, tables.yearly, prefix_a, prefix_b, start_year, end_year)
    lists = series.agg(
        *[
            F.sort_array(
                F.collect_list(F.when(F.col("side") == s, F.struct("timestamp", F.col(m).alias(m))))
            ).alias(f"{m}_{s}")
            for m in ("max_temp", "min_temp", "total_precip")
            for s in ("A", "B")
        ]
    )
    row = fold_rows([sides, difference, lists])
    return row.select(
        "country_A_summary",
        "country_B_summary",
        "difference",
        F.struct(*[f"{m}_{s}" for m in ("max_temp", "min_temp", "total_precip") for s in ("A", "B")]).alias(
            "data_point"
        ),
    )
