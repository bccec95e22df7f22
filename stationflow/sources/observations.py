"""Reading and typing raw daily readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.parsing import country_code, parse_date_text, parse_int_text
from stationflow.schema import PARSED_COLUMNS, RAW_CSV_SCHEMA, RAW_SCHEMA


def read_raw_observations(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw readings as ten text-typed columns (``loaded_at`` a timestamp).

    ``path`` is a Parquet file or folder of landed rows. Columns are taken by
    name and cast to the fixed raw schema, so no inference runs.
    """
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_delivered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered headerless CSV files read by position with the fixed eight-column
    text schema. Malformed lines never fail the read: missing fields are null.
    ``source_file`` is the file the row came from and ``loaded_at`` its
    modification time, both from the file metadata Spark exposes."""
    df = (
        spark.read.schema(RAW_CSV_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.select(
        *RAW_CSV_SCHEMA.fieldNames(),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the headerless CSV files anywhere below ``folder``, as raw readings.

    Fields are taken by position. Quoted ones may hold commas, doubled quotes and line
    breaks; every text stays as it is, and an empty field, quoted or not, is null.
    ``source_file`` is the file's path below the folder. A delivered file may itself be
    a folder of parts, as Spark and others write them (``by_year/1999.csv/part-0.csv``
    is of ``by_year/1999.csv``). ``loaded_at`` is when the file was last changed. A
    folder without files gives no rows.

    As a line break may lie within a field, a file or part is read by one task.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    rows = (
        spark.read.schema(RAW_CSV_SCHEMA)
        .options(header=False, multiLine=True, lineSep="\n", quote='"', escape='"', maxCharsPerColumn=-1,
                 recursiveFileLookup=True, pathGlobFilter="*.csv", mode="PERMISSIVE")
        .csv(folder)
    )
    # Each row works out its file's name, so that has to be cheap: no regular expressions,
    # and only paths with encoded characters are decoded. They are encoded as in a URL,
    # where a plus sign would stand for a blank.
    path = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    file = F.when(F.contains(path, F.lit("%")), decoded).otherwise(path)
    below = F.substring_index(file, f"{root.rstrip('/')}/", -1)
    length = F.locate(".csv/", F.concat(below, F.lit("/"))) + 3
    return rows.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_CSV_SCHEMA.fieldNames()],
        F.substring(below, F.lit(1), length).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def parse_readings(raw: DataFrame) -> DataFrame:
    """Only what a reading says, typed as by ``parse_observations``, for raw readings that
    have no more than their station, date, element and value."""
    return raw.select(
        "station_id", parse_date_text("date").alias("date"), "element", parse_int_text("value").alias("value")
    ).select(
        "station_id", "date", "element", "value", F.year("date").alias("year"), F.month("date").alias("month"),
        country_code("station_id").alias("country_code"),
    )


def parse_observations(raw: DataFrame) -> DataFrame:
    """Typed readings: ``value`` as int, ``date`` as date, plus ``year``, ``month``
    and ``country_code``. Drops no rows; bad text becomes null. Station, element
    and flag texts are kept exactly as read."""
    date = parse_date_text("date")
    typed = raw.select(
        "station_id",
        date.alias("date"),
        "element",
        parse_int_text("value").alias("value"),
        "mflag",
        "qflag",
        "sflag",
        "obs_time",
        "source_file",
        "loaded_at",
    )
    return typed.select(
        *[
            F.year("date").alias("year") if c == "year"
            else F.month("date").alias("month") if c == "month"
            else country_code("station_id").alias("country_code") if c == "country_code"
            else F.col(c)
            for c in PARSED_COLUMNS
        ]
    )

