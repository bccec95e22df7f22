"""Data-quality profile of the raw readings.

Every section derives from one pre-aggregate at (station, year, element) grain,
``profile_base``: counts, nulls, validity counters and value sums. It has far
fewer rows than the readings (one per station, year and element), so the eleven
sections cost one scan of the readings and one shuffle of partial counts, and
distinct counts of stations never need to expand the raw rows.

'Missing' here means a null parsed value. Percentages are rounded half away
from zero from integer counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.rounding import round_half_away
from stationflow.schema import PRCP, TEMP_MAX_VALID, TEMP_MIN_VALID, TEMP_SENTINEL, TMAX, TMIN


def profile_base(obs: DataFrame) -> DataFrame:
    """Counts per (station_id, year, element) from typed readings."""
    v, el = F.col("value"), F.col("element")
    temp = el.isin(TMAX, TMIN)
    valid_temp = temp & v.isNotNull() & (v != TEMP_SENTINEL) & v.between(TEMP_MIN_VALID, TEMP_MAX_VALID)
    valid_prcp = (el == PRCP) & v.isNotNull() & (v != TEMP_SENTINEL) & (v >= 0)
    return obs.groupBy("station_id", "year", "element").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(F.when(v == TEMP_SENTINEL, 1)).alias("eq_9999"),
        F.count(F.when((v < TEMP_MIN_VALID) | (v > TEMP_MAX_VALID), 1)).alias("out_of_range"),
        F.count(F.when(v > 0, 1)).alias("positive"),
        F.count(F.when(valid_temp, 1)).alias("valid_temp"),
        F.sum(F.when(valid_temp, v.cast("long"))).alias("valid_temp_sum"),
        F.count(F.when(valid_prcp, 1)).alias("valid_prcp"),
        F.sum(F.when(valid_prcp, v.cast("long"))).alias("valid_prcp_sum"),
        F.max(F.when(valid_prcp, v)).alias("valid_prcp_max"),
    )


def _cc(c: str = "station_id"):
    return F.substring(F.col(c), 1, 2)


def profile_dataset(base: DataFrame) -> DataFrame:
    """One row: total readings, distinct stations and countries, first and last
    year, null values and their share (2 places; null on no input)."""
    per_station = base.groupBy("station_id").agg(
        F.sum("records").alias("records"),
        F.sum("nulls").alias("nulls"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    totals = per_station.agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("total_records"),
        F.count(F.lit(1)).alias("total_stations"),
        F.count_distinct(_cc()).alias("total_countries"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("missing_values"),
    )
    return totals.withColumn(
        "missing_pct", round_half_away(F.col("missing_values") * 100, F.col("total_records"), 2)
    )


def profile_top_stations(base: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stations with most readings (ties by id): distinct years, first and
    last year, and the share of null values (1 place)."""
    per_station = base.groupBy("station_id").agg(
        F.sum("records").alias("records"),
        F.count_distinct("year").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("nulls").alias("nulls"),
    )
    return (
        per_station.orderBy(F.col("records").desc(), F.col("station_id").asc())
        .limit(n)
        .select(
            "station_id", _cc().alias("country_code"), "records", "years", "first_year", "last_year",
            round_half_away(F.col("nulls") * 100, F.col("records"), 1).alias("missing_pct"),
        )
    )


def profile_top_countries(base: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` countries with most stations (ties by code), with readings."""
    per_station = base.groupBy("station_id").agg(F.sum("records").alias("records"))
    return (
        per_station.groupBy(_cc().alias("country_code"))
        .agg(F.count(F.lit(1)).alias("stations"), F.sum("records").alias("records"))
        .orderBy(F.col("stations").desc(), F.col("country_code").asc())
        .limit(n)
    )


def profile_elements(base: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most frequent element codes exactly as stored (ties by code),
    with readings and distinct stations."""
    per_station = base.groupBy("element", "station_id").agg(F.sum("records").alias("records"))
    return (
        per_station.groupBy("element")
        .agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("stations"))
        .orderBy(F.col("records").desc(), F.col("element").asc())
        .limit(n)
    )


def profile_temperature_validity(base: DataFrame) -> DataFrame:
    """One row over TMAX/TMIN: readings, 9999 sentinels, values outside
    [-900, 600] (sentinels included) and nulls; zeros on no input."""
    t = base.where(F.col("element").isin(TMAX, TMIN))
    return t.agg(
        *[
            F.coalesce(F.sum(src), F.lit(0)).cast("long").alias(out)
            for out, src in (
                ("temp_records", "records"),
                ("sentinel_9999", "eq_9999"),
                ("out_of_range", "out_of_range"),
                ("null_values", "nulls"),
            )
        ]
    )


def profile_temperature_stations(base: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stations with most valid temperature readings: per element the
    count (null when none) and mean in degC (1 place). A station lacking either
    element has a null total and sorts after all others; ties by id."""
    per_station = base.groupBy("station_id").agg(
        *[
            expr
            for el in (TMAX, TMIN)
            for expr in (
                F.sum(F.when(F.col("element") == el, F.col("valid_temp"))).alias(f"{el}_n"),
                F.sum(F.when(F.col("element") == el, F.col("valid_temp_sum"))).alias(f"{el}_s"),
            )
        ]
    )
    out = per_station.select(
        "station_id",
        _cc().alias("country_code"),
        *[
            expr
            for el in (TMAX, TMIN)
            for expr in (
                F.when(F.col(f"{el}_n") > 0, F.col(f"{el}_n")).alias(f"{el}_count"),
                round_half_away(F.col(f"{el}_s"), F.col(f"{el}_n") * 10, 1).alias(f"{el}_avg"),
            )
        ],
    ).where(F.col("TMAX_count").isNotNull() | F.col("TMIN_count").isNotNull())
    return (
        out.orderBy(
            (F.col("TMAX_count") + F.col("TMIN_count")).desc_nulls_last(), F.col("station_id").asc()
        )
        .limit(n)
        .select("station_id", "country_code", "TMAX_count", "TMAX_avg", "TMIN_count", "TMIN_avg")
    )


def profile_precipitation_validity(base: DataFrame) -> DataFrame:
    """One row over uncleaned PRCP: readings, nulls and rainy days (value > 0)."""
    p = base.where(F.col("element") == PRCP)
    return p.agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("prcp_records"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("null_values"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("long").alias("rainy_days"),
    )


def profile_precipitation_stations(base: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stations with most valid precipitation readings (not the
    wettest): mean and largest daily amount in mm, 1 place; ties by id."""
    p = base.where((F.col("element") == PRCP) & (F.col("valid_prcp") > 0))
    per_station = p.groupBy("station_id").agg(
        F.sum("valid_prcp").alias("records"),
        F.sum("valid_prcp_sum").alias("s"),
        F.max("valid_prcp_max").alias("m"),
    )
    return (
        per_station.orderBy(F.col("records").desc(), F.col("station_id").asc())
        .limit(n)
        .select(
            "station_id", _cc().alias("country_code"), "records",
            round_half_away(F.col("s"), F.col("records") * 10, 1).alias("avg_mm"),
            (F.col("m") / 10.0).alias("max_mm"),
        )
    )


def _per_year(base: DataFrame) -> DataFrame:
    per_station = base.groupBy("year", "station_id").agg(
        F.sum("records").alias("records"), F.sum("nulls").alias("nulls")
    )
    return per_station.groupBy("year").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("stations"),
        F.sum("nulls").alias("nulls"),
    )


def profile_first_years(base: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest years ascending (invalid dates, a null year, first),
    with readings and stations per year."""
    return _per_year(base).orderBy(F.col("year").asc_nulls_first()).limit(n).select("year", "records", "stations")


def profile_last_years(base: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest years descending (a null year last)."""
    return _per_year(base).orderBy(F.col("year").desc_nulls_last()).limit(n).select("year", "records", "stations")


def profile_recent_quality(base: DataFrame, since: int = 2015, n: int = 20) -> DataFrame:
    """Per year from ``since`` on (no upper bound), latest first, at most ``n``
    rows: readings, stations and the share of null values (2 places)."""
    return (
        _per_year(base.where(F.col("year") >= since))
        .orderBy(F.col("year").desc())
        .limit(n)
        .select(
            "year", "records", "stations",
            round_half_away(F.col("nulls") * 100, F.col("records"), 2).alias("missing_pct"),
        )
    )


PROFILE_SECTIONS = (
    "profile_dataset",
    "profile_top_stations",
    "profile_top_countries",
    "profile_elements",
    "profile_temperature_validity",
    "profile_temperature_stations",
    "profile_precipitation_validity",
    "profile_precipitation_stations",
    "profile_first_years",
    "profile_last_years",
    "profile_recent_quality",
)


def quality_profile(base: DataFrame, since: int = 2015) -> DataFrame:
    """All eleven sections as one long report: ``section``, ``position`` (row order
    within the section, from 1) and ``record``, the row as JSON with null fields
    written. ``base`` should be materialised (checkpointed or stored) first so the
    sections share one scan of the readings."""
    sections = {
        "profile_dataset": (profile_dataset(base), []),
        "profile_top_stations": (profile_top_stations(base), [F.col("records").desc(), F.col("station_id")]),
        "profile_top_countries": (profile_top_countries(base), [F.col("stations").desc(), F.col("country_code")]),
        "profile_elements": (profile_elements(base), [F.col("records").desc(), F.col("element")]),
        "profile_temperature_validity": (profile_temperature_validity(base), []),
        "profile_temperature_stations": (
            profile_temperature_stations(base),
            [(F.col("TMAX_count") + F.col("TMIN_count")).desc_nulls_last(), F.col("station_id")],
        ),
        "profile_precipitation_validity": (profile_precipitation_validity(base), []),
        "profile_precipitation_stations": (
            profile_precipitation_stations(base), [F.col("records").desc(), F.col("station_id")]
        ),
        "profile_first_years": (profile_first_years(base), [F.col("year").asc_nulls_first()]),
        "profile_last_years": (profile_last_years(base), [F.col("year").desc_nulls_last()]),
        "profile_recent_quality": (profile_recent_quality(base, since), [F.col("year").desc()]),
    }
    from pyspark.sql import Window

    parts = []
    for name, (df, order) in sections.items():
        record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
        w = Window.orderBy(*order) if order else Window.orderBy(F.lit(1))
        parts.append(
            df.select(
                F.lit(name).alias("section"),
                F.row_number().over(w).alias("position"),
                record.alias("record"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
