"""Streaming reads of landed raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.schema import RAW_SCHEMA


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def observation_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings as a stream from a landing folder of Parquet files, oldest
    file first. A single landed file is watched through its folder with a file
    name filter. The fixed raw schema is given, so nothing is inferred."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = path.rstrip("/")
    if _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
