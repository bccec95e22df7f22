"""Merging delivered files into stored tables, file by file in arrival order.

Files (``source_file``) are applied in order of their earliest ``loaded_at``,
all that are pending in one commit, or in commits of ``files_per_commit`` files.
Each commit writes the next version of the target table together with the
cumulative list of applied files, so a stopped run resumes at the first unapplied
file and a file already applied is never applied again. Because the newest
delivery of a reading wins whatever the order files are merged in, a commit of
several files equals applying them one by one. A first load of many files is
therefore one pass over them, and a day's delivery is one small commit.

The stored tables are partitioned by year (the year of the reading's date;
invalid dates form the null partition). A commit reads and rewrites only the
year partitions its files touch; the others stay where they are and the new
version points at them. A day's delivery therefore costs the readings of that
year, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.parsing import parse_date_text
from stationflow.operators.cleaning import READING_KEY, by_station_month, deduplicate_observations
from stationflow.operators.tables import monthly_aggregates
from stationflow.schema import RAW_COLUMNS, TABLE_COLUMNS
from stationflow.sources.observations import parse_observations, parse_readings
from stationflow.sources.store import TableStore

_MONTH_KEY = ("station_id", "year", "month")
_YEAR_PART = "year_part"


def pending_files(raw: DataFrame, applied: DataFrame | None) -> list[str]:
    """Delivered files not yet applied, oldest first arrival first (ties by name).
    The list of file names is delivery metadata, one entry per file."""
    files = raw.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded_at"))
    if applied is not None:
        files = files.join(applied, "source_file", "left_anti")
    ordered = files.orderBy("first_loaded_at", "source_file").select("source_file")
    return [r.source_file for r in ordered.toLocalIterator()]


def _chunks(items: list[str], size: int | None, exists: bool) -> list[list[str]]:
    """The files of each commit. Without any files, a table that doesn't exist yet
    still gets one, so it can be read."""
    if not items:
        return [] if exists else [[]]
    size = size or len(items)
    return [items[i:i + size] for i in range(0, len(items), size)]


def _with_files(applied: DataFrame | None, files: DataFrame) -> DataFrame:
    """The list of applied files: one name per file, so one part holds it."""
    return (files if applied is None else applied.unionByName(files)).coalesce(1)


def _file_list(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "source_file string")


def _rows_of(raw: DataFrame, names: list[str]) -> DataFrame:
    """Rows of the named files: an ``IN`` filter on the scan, pushed to Parquet."""
    return raw.where(F.col("source_file").isin(*names)).select(*RAW_COLUMNS)


def reading_year() -> Column:
    """Partition of a raw reading: the year of its parsed date, null if invalid.
    All deliveries of one (station, date, element) share it."""
    return F.year(parse_date_text("date"))


def _years(df: DataFrame, column: str) -> list:
    """Distinct partition values present: at most one per calendar year."""
    return [r[0] for r in df.select(column).distinct().collect()]


def _merge_readings(store: TableStore, name: str, key: str, incoming: DataFrame, version) -> list:
    """Merge ``incoming`` raw rows into the year partitions of the readings set
    ``key`` they touch; returns the years touched. A table without a version yet has
    nothing to merge with, so its years aren't looked for."""
    years = []
    if store.exists(name):
        years = _years(incoming.select(reading_year().alias(_YEAR_PART)), _YEAR_PART)
        current = store.read_extra(name, key, years) if key else store.read(name, partitions=years)
        incoming = current.select(*RAW_COLUMNS).unionByName(incoming)
    merged = deduplicate_observations(by_station_month(incoming)).withColumn(_YEAR_PART, reading_year())
    version.write_partitions(merged, _YEAR_PART, key)
    return years


def upsert_observations(spark: SparkSession, raw: DataFrame, store: TableStore, name: str = "readings",
                        files_per_commit: int | None = None, max_commits: int | None = None) -> DataFrame:
    """Merge delivered files into the clean readings table ``name``, keyed by
    (station_id, date, element) as text, the newest delivery winning. Returns
    the stored table. ``max_commits`` stops early (to resume later)."""
    applied = store.read_extra(name, "applied")
    todo = pending_files(raw, applied)
    for i, chunk in enumerate(_chunks(todo, files_per_commit, store.exists(name))):
        if max_commits is not None and i >= max_commits:
            break
        files = _file_list(spark, chunk)
        version = store.begin(name)
        _merge_readings(store, name, "", _rows_of(raw, chunk), version)
        version.write_extra("applied", _with_files(applied, files))
        version.commit({"files": len(chunk)})
        applied = store.read_extra(name, "applied")
    return store.read(name).select(*RAW_COLUMNS)


def _match_months(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on (station, year, month), a null year and month (the
    invalid-date group) matching itself."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in _MONTH_KEY])
    cond = [df[c].eqNullSafe(k[f"_k_{c}"]) for c in _MONTH_KEY]
    return df.join(k, cond, how)


def refresh_monthly_aggregates(spark: SparkSession, raw: DataFrame, store: TableStore,
                               name: str = "monthly_aggregates_corrected", files_per_commit: int | None = None,
                               max_commits: int | None = None) -> DataFrame:
    """Keep the corrected monthly table ``name`` current as files arrive.

    Each commit merges the files' rows into the corrected readings kept beside
    the table (only the year partitions they touch), recomputes only the
    station-months those rows touch from the corrected readings, keeps every
    other row, and commits readings, table and applied-file list as one
    version. Returns the stored monthly table.
    """
    columns = TABLE_COLUMNS["monthly_aggregates"]
    applied = store.read_extra(name, "applied")
    todo = pending_files(raw, applied)
    for i, chunk in enumerate(_chunks(todo, files_per_commit, store.exists(name))):
        if max_commits is not None and i >= max_commits:
            break
        files = _file_list(spark, chunk)
        incoming = _rows_of(raw, chunk)
        version = store.begin(name)
        years = _merge_readings(store, name, "readings", incoming, version)
        merged = parse_readings(version.read_written("readings").select(*READING_KEY, "value"))
        if not store.exists(name):
            table = monthly_aggregates(merged).select(*columns)
        else:
            touched = parse_observations(incoming).select(*_MONTH_KEY).distinct()
            table = monthly_aggregates(_match_months(merged, touched, "left_semi")).select(*columns)
            kept = _match_months(store.read(name, columns, partitions=years), touched, "left_anti").select(*columns)
            table = kept.unionByName(table)
        version.write_partitions(table, "year")
        version.write_extra("applied", _with_files(applied, files))
        version.commit({"files": len(chunk)})
        applied = store.read_extra(name, "applied")
    return store.read(name, columns)
