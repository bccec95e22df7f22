"""Schemas, element codes, event types and default parameters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eight positional text columns of a delivered observations file.
RAW_CSV_COLUMNS = ("station_id", "date", "element", "value", "mflag", "qflag", "sflag", "obs_time")

RAW_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_CSV_COLUMNS])

# Landed raw readings: the eight text columns plus where and when each row arrived.
RAW_SCHEMA = T.StructType(
    list(RAW_CSV_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# Column order of typed (parsed) observations.
PARSED_COLUMNS = (
    "station_id", "date", "element", "value", "mflag", "qflag", "sflag", "obs_time",
    "year", "month", "country_code", "source_file", "loaded_at",
)

# Interpreted element codes. Temperatures and precipitation are in tenths
# (0.1 degC, 0.1 mm); snow depth is in whole millimetres.
TMAX = "TMAX"
TMIN = "TMIN"
PRCP = "PRCP"
SNWD = "SNWD"

# Event types of the extreme-events table.
HEATWAVE = "heatwave"
COLDWAVE = "coldwave"
HEAVY_PRECIP = "heavy_precip"
HEAVY_SNOW = "heavy_snow"
EVENT_TYPES = (HEATWAVE, COLDWAVE, HEAVY_PRECIP, HEAVY_SNOW)

# Temperature sentinel and plausible raw range (tenths of degC), inclusive.
TEMP_SENTINEL = 9999
TEMP_MIN_VALID = -900
TEMP_MAX_VALID = 600


@dataclass(frozen=True)
class Thresholds:
    """Raw-unit thresholds that make a daily reading an extreme event.

    A heatwave is TMAX above 30.0 degC, a coldwave TMIN below 5.0 degC, heavy
    precipitation at least 70.0 mm and heavy snow a snow depth of at least 10 mm.
    A single day is one event; there is no run length.
    """

    heat_tmax_above: int = 300
    cold_tmin_below: int = 50
    precip_at_least: int = 700
    snow_depth_at_least: int = 10


DEFAULT_THRESHOLDS = Thresholds()

# Histogram bin widths of the monthly value distribution table.
DEFAULT_BIN_WIDTHS = {
    "avg_tmin": 1,
    "avg_tmax": 1,
    "avg_temp": 1,
    "total_precip": 5,
    "avg_snow_depth": 5,
}

# Report names of the histogram variables; avg_temp is stored but not reported.
HISTOGRAM_VARIABLE_NAMES = {
    "avg_tmax": "max_temp",
    "avg_tmin": "min_temp",
    "total_precip": "precipitation",
    "avg_snow_depth": "snow_depth",
}

# Longest requested span, in months, still answered at monthly grain.
MONTHLY_GRAIN_MAX_MONTHS = 200


@dataclass(frozen=True)
class Scope:
    """A report scope: stations whose id starts with ``prefix``, years in
    ``[start_year, end_year]`` inclusive.

    The prefix is case-sensitive and of any length; ``""`` matches every station.
    A reversed range is simply an empty scope.
    """

    prefix: str = "US"
    start_year: int = 1990
    end_year: int = 2019

    def months(self) -> int:
        return (self.end_year - self.start_year + 1) * 12

    def yearly_grain(self) -> bool:
        """True when the requested span is long enough to report per year."""
        return self.months() > MONTHLY_GRAIN_MAX_MONTHS


DEFAULT_SCOPE = Scope()


STATION_COLUMNS = ("station_id", "name", "latitude", "longitude", "elevation")

# Output columns of the stored tables, in order.
TABLE_COLUMNS = {
    "monthly_aggregates": (
        "station_id", "year", "month", "avg_tmin", "avg_tmax", "avg_temp", "min_temp",
        "max_temp", "total_precip", "max_precip", "avg_snow_depth", "max_snow_depth",
        "missing_tmin", "missing_tmax", "missing_precip", "missing_snow",
    ),
    "yearly_aggregates": (
        "station_id", "year", "avg_tmin", "avg_tmax", "avg_temp", "min_temp", "max_temp",
        "total_precip", "max_precip", "avg_snow_depth", "max_snow_depth",
    ),
    "station_year_coverage": (
        "station_id", "year", "missing_tmin", "missing_tmax", "missing_precip",
        "missing_snow", "days_in_year", "missing_percentage",
    ),
    "monthly_value_distribution": ("station_id", "year", "variable", "bin_min", "bin_max", "count"),
    "extreme_events": ("station_id", "date", "event_type", "value"),
    "extreme_events_yearly_aggregates": (
        "station_id", "year", "heatwave_count", "coldwave_count", "heavy_precip_count",
        "snowfall_count",
    ),
    "extreme_events_yearly_summary": ("station_id", "year", "event_type", "value", "date"),
    "recent_extreme_events": ("station_id", "year", "event_type", "value", "date"),
}

TABLE_NAMES = tuple(TABLE_COLUMNS)
