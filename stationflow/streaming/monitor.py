"""Per-file ingest monitoring as delivered files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.parsing import date_text_is_bad, int_text_is_bad
from stationflow.sources.store import TableStore
from stationflow.streaming.sinks import merge_into_store, partition_values


def file_station_partials(raw: DataFrame) -> DataFrame:
    """Counts per (source_file, station_id): rows, null values, unparsable values
    and dates, and the arrival window."""
    return raw.groupBy("source_file", "station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(int_text_is_bad("value"), 1)).alias("bad_values"),
        F.count(F.when(date_text_is_bad("date"), 1)).alias("bad_dates"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


FILE_BUCKETS = 64


def file_bucket():
    """Storage bucket of a delivered file's rows: a hash of its name, so a batch
    of new files rewrites only their buckets."""
    return F.pmod(F.xxhash64("source_file"), F.lit(FILE_BUCKETS)).cast("int")


def _combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("source_file", "station_id", "bucket").agg(
        F.sum("rows").alias("rows"),
        F.sum("null_values").alias("null_values"),
        F.sum("bad_values").alias("bad_values"),
        F.sum("bad_dates").alias("bad_dates"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def stream_ingest_monitor(raw_stream: DataFrame, store: TableStore, name: str, checkpoint: str, wait: bool = True):
    """Keep per-(file, station) counts in table ``name`` as files stream in. The
    station grain lets a file delivered twice still count distinct stations
    correctly; ``ingest_report`` rolls it up per file."""

    def write_batch(batch, batch_id, version):
        partial = file_station_partials(batch).withColumn("bucket", file_bucket())
        buckets = partition_values(partial, "bucket")
        if store.exists(name):
            # Only the buckets of this batch's files are read and rewritten.
            partial = _combine(store.read(name, partitions=buckets).unionByName(partial))
        version.write_partitions(partial, "bucket")

    return merge_into_store(raw_stream, store, name, write_batch, checkpoint, wait=wait)


def ingest_report(state: DataFrame) -> DataFrame:
    """One row per delivered file: rows, distinct stations, null, unparsable
    values and dates, and the first and last arrival."""
    return state.groupBy("source_file").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("stations"),
        F.sum("null_values").cast("long").alias("null_values"),
        F.sum("bad_values").cast("long").alias("bad_values"),
        F.sum("bad_dates").cast("long").alias("bad_dates"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
