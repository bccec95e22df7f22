"""Approximate counts and quantiles, each in one pass over the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.schema import TMAX


def approx_stations_per_country_year(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country and year: exact readings and an estimate of distinct reporting
    stations from a HyperLogLog++ sketch with relative standard deviation
    ``rsd`` (never below 1). Sketches merge map-side, so no station list is
    shuffled."""
    rows = obs.where(F.col("year").isNotNull())
    return rows.groupBy(F.substring("station_id", 1, 2).alias("country_code"), "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.greatest(F.approx_count_distinct("station_id", rsd), F.lit(1)).cast("long").alias("stations"),
    )


def approx_temperature_quantiles(
    valid_temps: DataFrame, quantiles: tuple[float, float, float] = (0.05, 0.5, 0.95), accuracy: int = 10000
) -> DataFrame:
    """Per country and calendar month: the number of valid TMAX readings and the
    approximate 5th, 50th and 95th percentiles of ``temp_c``. Each is a value of
    the group whose rank is within ``1 / accuracy`` of the readings of the exact
    rank (Greenwald-Khanna summaries, merged across tasks)."""
    rows = valid_temps.where((F.col("element") == TMAX) & F.col("month").isNotNull())
    q = F.percentile_approx("temp_c", list(quantiles), accuracy)
    return (
        rows.groupBy(F.substring("station_id", 1, 2).alias("country_code"), "month")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "country_code", "month", "readings",
            F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
        )
    )


def approx_top_stations(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stations with most readings, found in one pass.

    Counting per station with map-side partial aggregation is already a single
    scan whose shuffle carries one row per task and station, so the counts are
    exact, which satisfies any error bound on the estimate. Ties by station id.
    """
    return (
        raw.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("records").desc(), F.col("station_id").asc())
        .limit(n)
    )
