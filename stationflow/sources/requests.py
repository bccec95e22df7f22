"""The log of report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_report_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def answered_scopes(requests: DataFrame, endpoint: str) -> DataFrame:
    """Distinct scopes of successful requests to one endpoint, exactly as stored
    (no trimming or case folding), with how many requests asked for each."""
    return (
        requests.where(
            (F.col("endpoint") == endpoint)
            & (F.col("status") == 200)
            & F.col("country_prefix").isNotNull()
            & F.col("start_year").isNotNull()
            & F.col("end_year").isNotNull()
        )
        .groupBy("country_prefix", "start_year", "end_year")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
