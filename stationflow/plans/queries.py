"""Scoped analytical queries over the stored tables.

Each query takes the table it reads and a ``Scope`` (station-id prefix and
inclusive years) and returns a flat DataFrame. Queries that answer with one row
still return one row, of nulls, on an empty scope. The scope filter sits on bare
columns so Catalyst pushes it into the Parquet scan of a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import season
from stationflow.functions.scope import in_scope, prefix_match
from stationflow.operators.tables import report_value, severity
from stationflow.schema import DEFAULT_SCOPE, HISTOGRAM_VARIABLE_NAMES, Scope

_EVENT_COUNTS = ("heatwave_count", "coldwave_count", "heavy_precip_count", "snowfall_count")


def _all_events() -> Column:
    return sum((F.col(c) for c in _EVENT_COUNTS[1:]), F.col(_EVENT_COUNTS[0]))


def filter_scope(obs: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Parsed readings of the scope's stations and years; null years are dropped."""
    return obs.where(in_scope(scope))


# -- overview ---------------------------------------------------------------------

def overview_climate(yearly: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Means over station-years of the yearly TMIN, TMAX and snow-depth means, and
    precipitation summed over station-years (so it grows with the network)."""
    return yearly.where(in_scope(scope)).agg(
        F.avg("avg_tmin").alias("avg_min_temp"),
        F.avg("avg_tmax").alias("avg_max_temp"),
        F.avg("avg_snow_depth").alias("avg_snow_depth"),
        F.sum("total_precip").alias("total_precipitation"),
    )


def overview_event_count(event_counts: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Number of extreme events of all four types in the scope; null when no
    station-year is in scope."""
    return event_counts.where(in_scope(scope)).agg(F.sum(_all_events()).alias("extreme_events_count"))


def overview_coverage(coverage: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Mean missing percentage of the scope's station-years and its complement."""
    return (
        coverage.where(in_scope(scope))
        .agg(F.avg("missing_percentage").alias("missing_percentage"))
        .withColumn("coverage", 100.0 - F.col("missing_percentage"))
    )


def overview_record_days(yearly_summary: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Hottest, coldest, wettest and deepest-snow day among threshold-crossing
    events in scope: one row per event type present. Ties go to the earliest
    date, then the least station id. Sentinel readings can win.

    Grouped by event type with a struct minimum, so each task reduces its rows
    to one candidate per type before the shuffle: no type's rows meet in one task.
    """
    best = (
        yearly_summary.where(in_scope(scope))
        .groupBy("event_type")
        .agg(
            F.min(
                F.struct(
                    severity(F.col("event_type"), F.col("value")).alias("k"),
                    F.col("date").alias("date"),
                    F.col("station_id").alias("station_id"),
                    F.col("value").alias("value"),
                )
            ).alias("best")
        )
    )
    return best.select("event_type", F.col("best.value").alias("value"), F.col("best.date").alias("date"))


# -- map ----------------------------------------------------------------------------

def station_map(yearly: DataFrame, stations: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per station with in-scope rows: means of its yearly TMIN, TMAX and snow
    depth, summed precipitation, and its name and coordinates. A station without
    metadata stays, with nulls there.

    The station table is small and bounded by the number of stations on Earth;
    the planner broadcasts it when its size is under the broadcast threshold and
    falls back to a sort-merge join otherwise. It is filtered by the same prefix.
    """
    per_station = (
        yearly.where(in_scope(scope))
        .groupBy("station_id")
        .agg(
            F.avg("avg_tmin").alias("avg_tmin"),
            F.avg("avg_tmax").alias("avg_tmax"),
            F.sum("total_precip").alias("total_precip"),
            F.avg("avg_snow_depth").alias("avg_snow_depth"),
        )
    )
    meta = stations.where(prefix_match(scope.prefix)).select(
        "station_id", "name", "latitude", "longitude", "elevation"
    )
    return per_station.join(meta, "station_id", "left").select(
        "station_id", "avg_tmin", "avg_tmax", "total_precip", "avg_snow_depth",
        "name", "latitude", "longitude", "elevation",
        ((F.col("avg_tmin") + F.col("avg_tmax")) / 2.0).alias("avg_temp"),
    )


# -- trends -------------------------------------------------------------------------

def _series_measures() -> list[Column]:
    return [
        F.avg("avg_tmin").alias("avg_tmin"),
        F.avg("avg_tmax").alias("avg_tmax"),
        F.sum("total_precip").alias("total_precip"),
        F.avg("avg_snow_depth").alias("avg_snow_depth"),
    ]


def month_stamp(year: Column, month: Column) -> Column:
    """'YYYY-MM', zero-padded."""
    return F.format_string("%04d-%02d", year, month)


def year_stamp(year: Column) -> Column:
    """'YYYY'."""
    return F.format_string("%04d", year)


def trends_monthly(monthly: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per calendar month present, ascending: mean station-month TMIN, TMAX and
    snow depth, and summed precipitation. Gaps are not filled."""
    return (
        monthly.where(in_scope(scope))
        .groupBy("year", "month")
        .agg(*_series_measures())
        .orderBy("year", "month")
        .select(month_stamp(F.col("year"), F.col("month")).alias("timestamp"),
                "avg_tmin", "avg_tmax", "total_precip", "avg_snow_depth")
    )


def trends_yearly(yearly: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The same measures per year present, ascending, from the yearly table."""
    return (
        yearly.where(in_scope(scope))
        .groupBy("year")
        .agg(*_series_measures())
        .orderBy("year")
        .select(year_stamp(F.col("year")).alias("timestamp"),
                "avg_tmin", "avg_tmax", "total_precip", "avg_snow_depth")
    )


def trends(monthly: DataFrame, yearly: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly series for spans of up to 200 months, yearly beyond. The choice
    follows the requested span, not the data."""
    return trends_yearly(yearly, scope) if scope.yearly_grain() else trends_monthly(monthly, scope)


# -- seasons -----------------------------------------------------------------------

def monthly_climatology(monthly: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per month number across stations and years, ascending, labelled with its
    northern-hemisphere season (for every country)."""
    return (
        monthly.where(in_scope(scope))
        .groupBy("month")
        .agg(*_series_measures())
        .orderBy("month")
        .select(
            "month",
            season(F.col("month")).alias("season"),
            "avg_tmin",
            "avg_tmax",
            ((F.col("avg_tmin") + F.col("avg_tmax")) / 2.0).alias("avg_temp"),
            "total_precip",
            "avg_snow_depth",
        )
    )


def seasonal_summary(climatology: DataFrame) -> DataFrame:
    """Per season with at least one month, from the monthly climatology: mean
    ``avg_temp``, least ``avg_tmin``, greatest ``avg_tmax``, and the mean (not
    the sum) of monthly precipitation totals. Nulls are skipped."""
    return climatology.groupBy(F.lower("season").alias("season")).agg(
        F.avg("avg_temp").alias("avg_temp"),
        F.min("avg_tmin").alias("temp_min"),
        F.max("avg_tmax").alias("temp_max"),
        F.avg("total_precip").alias("total_precip"),
        F.avg("avg_snow_depth").alias("avg_snow_depth"),
    )


# -- statistics ------------------------------------------------------------------------

STAT_MEASURES = {
    "tmin": "avg_tmin",
    "tmax": "avg_tmax",
    "precip": "total_precip",
    "snow": "avg_snow_depth",
}


def stat_indicators(monthly: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Twenty statistics of the scope's station-months, one row: mean, sample
    standard deviation, population skewness, minimum and maximum of monthly
    TMIN, TMAX, precipitation and snow depth."""
    aggs = []
    for short, column in STAT_MEASURES.items():
        c = F.col(column)
        aggs += [
            F.avg(c).alias(f"mean_{short}"),
            F.stddev_samp(c).alias(f"std_{short}"),
            F.skewness(c).alias(f"skew_{short}"),
            F.min(c).alias(f"min_{short}"),
            F.max(c).alias(f"max_{short}"),
        ]
    return monthly.where(in_scope(scope)).agg(*aggs)


def statistics_histogram(distribution: DataFrame, scope: Scope = DEFAULT_SCOPE, merge: bool = True) -> DataFrame:
    """Histograms of monthly maximum and minimum temperature, precipitation and
    snow depth over the scope. With ``merge`` the counts of a bin are summed over
    stations and years, one row per (variable, start); without it the stored
    per-station-year rows come back relabelled."""
    mapping = F.create_map(*[F.lit(x) for kv in HISTOGRAM_VARIABLE_NAMES.items() for x in kv])
    rows = distribution.where(in_scope(scope) & F.col("variable").isin(*HISTOGRAM_VARIABLE_NAMES)).select(
        "station_id", "year",
        mapping[F.col("variable")].alias("variable"),
        F.col("bin_min").alias("start"), F.col("bin_max").alias("end"), "count",
    )
    if not merge:
        return rows
    return rows.groupBy("variable", "start", "end").agg(F.sum("count").alias("count"))


# -- coverage ------------------------------------------------------------------------

def _missing_total() -> Column:
    return F.col("missing_tmin") + F.col("missing_tmax") + F.col("missing_precip") + F.col("missing_snow")


def coverage_summary(coverage: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Total missing element-days, mean missing percentage and number of stations."""
    return coverage.where(in_scope(scope)).agg(
        F.sum(_missing_total()).alias("total_missing_days"),
        F.avg("missing_percentage").alias("missing_percentage"),
        F.count_distinct("station_id").alias("stations_count"),
    )


def coverage_per_station(coverage: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per station in scope: coverage percentage (100 minus its mean missing
    percentage), missing element-days, and its first and last year in scope."""
    return (
        coverage.where(in_scope(scope))
        .groupBy("station_id")
        .agg(
            (100.0 - F.avg("missing_percentage")).alias("coverage_percentage"),
            F.sum(_missing_total()).alias("missing_days"),
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
        )
    )


def coverage_per_year(coverage: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Missing element-days per year, ascending: temperature (TMIN plus TMAX),
    precipitation and snow depth."""
    return (
        coverage.where(in_scope(scope))
        .groupBy("year")
        .agg(
            F.sum(F.col("missing_tmin") + F.col("missing_tmax")).alias("missing_temp"),
            F.sum("missing_precip").alias("missing_precip"),
            F.sum("missing_snow").alias("missing_snow"),
        )
        .orderBy("year")
    )


# -- extreme events -----------------------------------------------------------------------

def event_yearly_counts(event_counts: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per year with events in scope, ascending: the sum of each event count."""
    return (
        event_counts.where(in_scope(scope))
        .groupBy("year")
        .agg(*[F.sum(c).alias(c) for c in _EVENT_COUNTS])
        .orderBy("year")
    )


def event_totals(event_counts: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Total events of each type in scope; nulls when no row is in scope."""
    return event_counts.where(in_scope(scope)).agg(
        F.sum("heatwave_count").alias("heatwave_total"),
        F.sum("coldwave_count").alias("coldwave_total"),
        F.sum("heavy_precip_count").alias("heavy_precip_total"),
        F.sum("snowfall_count").alias("snowfall_total"),
    )


def _latest_per_type(rows: DataFrame) -> DataFrame:
    """Per event type, the row with the latest date; ties to the least station id,
    then the highest value. A struct minimum reduces map-side."""
    best = rows.groupBy("event_type").agg(
        F.min(
            F.struct(
                (-F.unix_date("date")).alias("k"),
                F.col("station_id").alias("station_id"),
                (-F.col("value")).alias("neg_value"),
                F.col("date").alias("date"),
                F.col("value").alias("value"),
            )
        ).alias("best")
    )
    return best.select(
        "event_type",
        F.col("best.date").alias("date"),
        F.col("best.value").alias("value"),
        F.col("best.station_id").alias("station_id"),
    )


def event_most_recent(recent: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Latest event of each type in scope, from each station's all-time latest
    events. A station whose latest event of a type falls after the range
    contributes nothing for that type, even if it had one inside the range; use
    ``event_latest_in_range`` for the latest event dated within the range."""
    return _latest_per_type(recent.where(in_scope(scope))).select("event_type", "date", "value")


def event_latest_in_range(events: DataFrame, scope: Scope = DEFAULT_SCOPE, snow_unit: str = "cm") -> DataFrame:
    """Latest event of each type among events dated within the scope's years;
    ties to the least station id, then the highest value. Heavy snow in cm."""
    in_range = prefix_match(scope.prefix) & F.year("date").between(scope.start_year, scope.end_year)
    rows = events.where(in_range).select(
        "station_id", "date", "event_type", report_value(snow_unit).alias("value")
    )
    return _latest_per_type(rows).select("event_type", "date", "value", "station_id")


# -- comparisons ----------------------------------------------------------------------

def _side_flags(prefix_a: str, prefix_b: str) -> tuple[Column, Column]:
    return prefix_match(prefix_a), prefix_match(prefix_b)


def compare_summary(
    yearly: DataFrame,
    event_counts: DataFrame,
    prefix_a: str = "US",
    prefix_b: str = "CA",
    start_year: int = 1990,
    end_year: int = 2019,
) -> DataFrame:
    """Two rows, side 'A' and 'B', even when a side is empty: mean ``avg_temp``,
    least ``min_temp``, greatest ``max_temp``, summed precipitation and the sum
    of the side's event counts. Prefixes may overlap; a row then counts on both
    sides.

    Each table is read once with conditional aggregates per side (a global
    aggregate, combined map-side), and the one-row results are unpivoted.
    """
    years = F.col("year").between(start_year, end_year)
    is_a, is_b = _side_flags(prefix_a, prefix_b)
    climate = yearly.where(years & (is_a | is_b)).select(
        "station_id", "avg_temp", "min_temp", "max_temp", "total_precip",
        F.lit(None).cast("long").alias("events"),
    )
    events = event_counts.where(years & (is_a | is_b)).select(
        "station_id",
        *[F.lit(None).cast("double").alias(c) for c in ("avg_temp", "min_temp", "max_temp", "total_precip")],
        _all_events().alias("events"),
    )
    rows = climate.unionByName(events)
    one_row = rows.agg(
        *[
            agg(F.when(flag, F.col(src))).alias(f"{out}_{side}")
            for side, flag in (("A", is_a), ("B", is_b))
            for out, agg, src in (
                ("avg_temp", F.avg, "avg_temp"),
                ("min_temp", F.min, "min_temp"),
                ("max_temp", F.max, "max_temp"),
                ("total_precip", F.sum, "total_precip"),
                ("extreme_events", F.sum, "events"),
            )
        ]
    )
    sides = [
        F.struct(
            F.lit(side).alias("side"),
            *[F.col(f"{c}_{side}").alias(c) for c in ("avg_temp", "min_temp", "max_temp", "total_precip", "extreme_events")],
        )
        for side in ("A", "B")
    ]
    return one_row.select(F.inline(F.array(*sides)))


def compare_difference(summary: DataFrame) -> DataFrame:
    """Side A minus side B of a comparison summary; null where either is null."""
    cols = ("avg_temp", "total_precip", "extreme_events")
    side = F.col("side")
    return summary.agg(
        *[(F.max(F.when(side == "A", F.col(c))) - F.max(F.when(side == "B", F.col(c)))).alias(c) for c in cols]
    )


def compare_series(
    monthly: DataFrame,
    yearly: DataFrame,
    prefix_a: str = "US",
    prefix_b: str = "CA",
    start_year: int = 1990,
    end_year: int = 2019,
) -> DataFrame:
    """One series per side of greatest ``max_temp``, least ``min_temp`` and summed
    precipitation, at monthly grain for spans up to 200 months and yearly beyond
    (judged on the request). Sides are not aligned; a row whose station matches
    both prefixes counts on both."""
    scope = Scope(prefix_a, start_year, end_year)
    yearly_grain = scope.yearly_grain()
    table = yearly if yearly_grain else monthly
    is_a, is_b = _side_flags(prefix_a, prefix_b)
    rows = table.where(F.col("year").between(start_year, end_year) & (is_a | is_b))
    tagged = rows.withColumn(
        "side",
        F.explode(F.filter(F.array(F.when(is_a, F.lit("A")), F.when(is_b, F.lit("B"))), lambda s: s.isNotNull())),
    )
    keys = ["side", "year"] if yearly_grain else ["side", "year", "month"]
    stamp = year_stamp(F.col("year")) if yearly_grain else month_stamp(F.col("year"), F.col("month"))
    return (
        tagged.groupBy(*keys)
        .agg(
            F.max("max_temp").alias("max_temp"),
            F.min("min_temp").alias("min_temp"),
            F.sum("total_precip").alias("total_precip"),
        )
        .orderBy(*keys)
        .select("side", stamp.alias("timestamp"), "max_temp", "min_temp", "total_precip")
    )

