"""Inventories of what the readings and the station metadata hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_element_inventory(obs: DataFrame) -> DataFrame:
    """Per station and element exactly as stored: rows, rows with a value, and
    the first and last year covered (null when every date is invalid)."""
    return obs.groupBy("station_id", "element").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("value").alias("readings"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def orphan_station_ids(raw: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Station ids that have readings but no metadata row (exact text match),
    with their row count and earliest arrival.

    Readings are first reduced to one row per station (map-side partial
    aggregation), so the anti-join only sees one row per station id.
    """
    per_station = raw.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("loaded_at").alias("first_loaded_at")
    )
    ids = station_rows.select(F.col("id").alias("station_id")).where(F.col("station_id").isNotNull())
    return per_station.join(ids, "station_id", "left_anti")


def stations_without_observations(station_rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Metadata stations whose id matches no reading's station id exactly."""
    seen = raw.select(F.col("station_id").alias("id")).distinct()
    return station_rows.select("id", "name", "latitude", "longitude").join(seen, "id", "left_anti")
