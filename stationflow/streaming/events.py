"""Extreme events from the stream of delivered readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.tables import extreme_events, report_value
from stationflow.sources.observations import parse_observations
from stationflow.sources.store import TableStore
from stationflow.streaming.sinks import merge_into_store


def stream_extreme_events(raw_stream: DataFrame, sink: str, checkpoint: str, wait: bool = True):
    """Append every extreme event, with the ``loaded_at`` of the reading that
    raised it, to a Parquet table at ``sink`` as readings arrive.

    The file sink commits each micro-batch in its own log, and readers of
    ``sink`` see only committed batches, so after a restart from
    ``checkpoint`` no event is lost or written twice. Stateless: no shuffle.
    """
    events = extreme_events(parse_observations(raw_stream), extra_columns=("loaded_at",))
    query = (
        events.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def latest_event_state(raw_stream: DataFrame) -> DataFrame:
    """A streaming aggregation keeping, per station and event type, the latest
    event seen so far in Spark's state store: a dated event beats an undated
    one, a later date an earlier one, and on equal dates the higher value."""
    events = extreme_events(parse_observations(raw_stream))
    return events.groupBy("station_id", "event_type").agg(
        F.max(F.struct(F.col("date").isNotNull().alias("dated"), "date", "value")).alias("latest")
    )


def stream_recent_extreme_events(raw_stream: DataFrame, store: TableStore, name: str, checkpoint: str,
                                 snow_unit: str = "cm", wait: bool = True):
    """Maintain each station's latest event of each type in table ``name`` while
    readings stream in. Spark's state store keeps the per-key latest event across
    micro-batches (restored from ``checkpoint`` on restart); each batch's updated
    keys replace their rows in the stored table."""
    state = latest_event_state(raw_stream)

    def write_batch(batch, batch_id, version):
        updated = batch.select(
            "station_id",
            F.year("latest.date").alias("year"),
            "event_type",
            F.col("latest.value").alias("value"),
            F.col("latest.date").alias("date"),
        ).select("station_id", "year", "event_type", report_value(snow_unit).alias("value"), "date")
        if store.exists(name):
            # Updated keys replace their stored rows; the batch is read once.
            current = store.read(name).withColumn("_new", F.lit(False))
            both = current.unionByName(updated.withColumn("_new", F.lit(True)))
            newest = Window.partitionBy("station_id", "event_type").orderBy(F.col("_new").desc())
            updated = both.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_new", "_rn")
        version.write_data(updated)

    return merge_into_store(state, store, name, write_batch, checkpoint, output_mode="update", wait=wait)
