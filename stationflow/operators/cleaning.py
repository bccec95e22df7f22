"""Validity filters, quarantine and deduplication of readings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.parsing import date_text_is_bad, int_text_is_bad, parse_int_text
from stationflow.schema import (
    PRCP,
    RAW_COLUMNS,
    TEMP_MAX_VALID,
    TEMP_MIN_VALID,
    TEMP_SENTINEL,
    TMAX,
    TMIN,
)

_TYPED = ("station_id", "date", "element", "value", "year", "month", "country_code")


def temperature_is_valid(v: Column) -> Column:
    """Whether a TMAX or TMIN value is neither missing nor the 9999 sentinel and lies
    in [-90.0, 60.0] degC."""
    return v.isNotNull() & (v != TEMP_SENTINEL) & v.between(TEMP_MIN_VALID, TEMP_MAX_VALID)


def precipitation_is_valid(v: Column) -> Column:
    """Whether a PRCP value is neither missing, 9999 nor negative."""
    return v.isNotNull() & (v != TEMP_SENTINEL) & (v >= 0)


def valid_temperatures(obs: DataFrame) -> DataFrame:
    """TMAX and TMIN readings (element matched exactly) with a non-null value that
    is not the 9999 sentinel and lies in [-90.0, 60.0] degC, with ``temp_c``.
    Quality flags are not consulted; repeated rows stay."""
    v = F.col("value")
    valid = F.col("element").isin(TMAX, TMIN) & temperature_is_valid(v)
    return obs.where(valid).select(*_TYPED, (v / 10.0).alias("temp_c"))


def valid_precipitation(obs: DataFrame) -> DataFrame:
    """PRCP readings with a non-null value that is not 9999 and not negative,
    with ``precip_mm``. There is no upper bound."""
    v = F.col("value")
    valid = (F.col("element") == PRCP) & precipitation_is_valid(v)
    return obs.where(valid).select(*_TYPED, (v / 10.0).alias("precip_mm"))


# Quarantine rules in the order they are tested; the first that matches names
# the row's reason.
QUARANTINE_REASONS = ("bad_date", "bad_value", "sentinel", "out_of_range", "flagged")


def quarantine_reason(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: the first rule each breaks, or null when valid.

    bad_date: the date text does not parse; bad_value: non-null value text that
    does not parse; sentinel: a TMAX/TMIN value of 9999 or -9999; out_of_range:
    a TMAX/TMIN value below -900 or above 600, or a negative PRCP value;
    flagged: a quality flag is set. A null value alone is not a reason.
    """
    v = parse_int_text("value")
    el = F.col("element")
    temp = el.isin(TMAX, TMIN)
    reason = (
        F.when(date_text_is_bad("date"), F.lit("bad_date"))
        .when(int_text_is_bad("value"), F.lit("bad_value"))
        .when(temp & v.isin(TEMP_SENTINEL, -TEMP_SENTINEL), F.lit("sentinel"))
        .when(
            (temp & ((v < TEMP_MIN_VALID) | (v > TEMP_MAX_VALID))) | ((el == PRCP) & (v < 0)),
            F.lit("out_of_range"),
        )
        .when(F.col("qflag").isNotNull(), F.lit("flagged"))
    )
    # As the element of an array, the reason is worked out once. A filter on it would
    # otherwise repeat all rules, in code too long for the JVM to compile.
    return raw.select(*RAW_COLUMNS, F.explode(F.array(reason)).alias("reason"))


# Order that decides which delivery of a (station, day, element) wins: the latest
# arrival, then the greatest of these texts, null lowest.
DELIVERY_ORDER = ("loaded_at", "source_file", "value", "qflag", "mflag", "sflag", "obs_time")
READING_KEY = ("station_id", "date", "element")


def station_month() -> Column:
    """A number for the station and month of a raw reading, from their texts. Sorting by
    it first is faster than by texts alone, of which many begin alike."""
    return F.xxhash64("station_id", F.substring("date", 1, 6))


def by_station_month(raw: DataFrame) -> DataFrame:
    """Raw readings with those of a station and month together. All deliveries of a
    reading are then in one place, and so is all that a monthly aggregate sums up, which
    hence leaves one row per station and month however many partitions there are. Even a
    station with a very long record is spread over many."""
    return raw.repartition(station_month())


def deduplicate_observations(raw: DataFrame, columns: Iterable[str] = RAW_COLUMNS) -> DataFrame:
    """One raw row per (station_id, date, element), compared as stored text: the
    newest delivery, so corrections replace earlier values and repeated loads
    collapse. Remaining ties go to the greatest (source_file, value, qflag,
    mflag, sflag, obs_time), null lowest. Idempotent.

    A struct maximum whose fields follow the delivery order: Spark compares
    structs field by field with nulls lowest. Of the fields only those up to the last
    one in ``columns`` are read, as those after it decide nothing that is returned.
    Readings laid out ``by_station_month`` are not shuffled again.
    """
    columns = list(columns)
    order = DELIVERY_ORDER[:max((DELIVERY_ORDER.index(c) + 1 for c in columns if c in DELIVERY_ORDER), default=1)]
    latest = raw.groupBy(station_month().alias("_month"), *READING_KEY).agg(F.max(F.struct(*order)).alias("_d"))
    return latest.select(*[F.col(c) if c in READING_KEY else F.col(f"_d.{c}").alias(c) for c in columns])
