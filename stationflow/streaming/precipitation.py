"""Daily precipitation totals from the live feed, with a lateness bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.schema import PRCP
from stationflow.sources.observations import parse_observations
from stationflow.sources.store import TableStore
from stationflow.streaming.sinks import merge_into_store, partition_values

SECONDS_PER_DAY = 86400

# Stored state: partial sums per station and day, partitioned by year.
_STATE = ("station_id", "date", "value_sum", "values", "readings", "year")


def on_time(max_late_days: int = 30) -> Column:
    """True when a reading arrived before 00:00 UTC of its day plus
    ``max_late_days + 1`` days, i.e. at most ``max_late_days`` days late.
    Computed from epoch seconds, so it does not depend on the session time zone."""
    deadline = (F.unix_date("date").cast("long") + (max_late_days + 1)) * SECONDS_PER_DAY
    return F.unix_seconds("loaded_at") < deadline


def daily_partials(parsed: DataFrame, since: str, max_late_days: int) -> tuple[DataFrame, DataFrame]:
    """Per (station, day) partial sums of on-time PRCP readings dated ``since``
    or later, and the count of late readings dropped."""
    rows = parsed.where((F.col("element") == PRCP) & (F.col("date") >= F.lit(since).cast("date")))
    kept = rows.where(on_time(max_late_days))
    partial = kept.groupBy("station_id", "date").agg(
        F.sum("value").cast("long").alias("value_sum"),
        F.count("value").alias("values"),
        F.count(F.lit(1)).alias("readings"),
    )
    dropped = rows.where(~on_time(max_late_days)).agg(F.count(F.lit(1)).alias("dropped"))
    return partial, dropped


def stream_daily_precipitation(raw_stream: DataFrame, store: TableStore, name: str, checkpoint: str,
                               since: str = "2019-01-01", max_late_days: int = 30, wait: bool = True):
    """Keep daily precipitation totals per station in table ``name`` as readings
    stream in. Event time is the reading's day; a reading more than
    ``max_late_days`` late (judged by its own arrival time) is dropped and
    counted in the side table ``<name>`` extra ``dropped`` (one row per
    micro-batch). Each micro-batch adds its partial sums to the stored ones, so
    the totals do not depend on how readings were split into batches; only the
    year partitions a batch touches are rewritten."""

    def write_batch(batch, batch_id, version):
        partial, dropped = daily_partials(parse_observations(batch), since, max_late_days)
        partial = partial.withColumn("year", F.year("date"))
        years = partition_values(partial, "year")
        if store.exists(name):
            # Only the years this batch touches are read, combined and rewritten.
            current = store.read(name, _STATE, partitions=years)
            partial = (
                current.unionByName(partial.select(*_STATE))
                .groupBy("station_id", "date", "year")
                .agg(F.sum("value_sum").alias("value_sum"), F.sum("values").alias("values"),
                     F.sum("readings").alias("readings"))
            )
        version.write_partitions(partial.select(*_STATE), "year")
        drops = dropped.select(F.lit(batch_id).cast("long").alias("batch_id"), "dropped")
        previous_drops = store.read_extra(name, "dropped")
        version.write_extra("dropped", drops if previous_drops is None else previous_drops.unionByName(drops))

    return merge_into_store(raw_stream, store, name, write_batch, checkpoint, wait=wait)


def daily_totals(state: DataFrame) -> DataFrame:
    """Report form of the stored partial sums: total in mm (null when no reading
    had a value) and the number of on-time readings."""
    return state.select(
        "station_id",
        "date",
        F.when(F.col("values") > 0, F.col("value_sum") / 10.0).alias("total_precip"),
        F.col("readings").cast("long").alias("readings"),
    )
