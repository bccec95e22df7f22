"""Station metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def select_stations(raw: DataFrame) -> DataFrame:
    """The five fields the reports use, picked by column name: ``station_id``
    (the ``id`` column), ``name`` exactly as stored, and the coordinates. Any other
    columns are ignored, whatever their order."""
    return raw.select(
        F.col("id").cast("string").alias("station_id"),
        F.col("name").cast("string").alias("name"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("elevation").try_cast("double").alias("elevation"),
    )


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Station metadata from Parquet (or a CSV file with a header when the path
    ends in ``.csv``), reduced to the five report fields."""
    if path.endswith(".csv"):
        raw = spark.read.option("header", "true").csv(path)
    else:
        raw = spark.read.parquet(path)
    return select_stations(raw)

