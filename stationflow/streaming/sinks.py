"""Exactly-once table updates from stream micro-batches.

``merge_into_store`` runs a stream with ``foreachBatch``: each micro-batch is
merged into a stored table and written as its next version, committed together
with the batch id. A batch whose id is already committed (replayed after a
restart) is skipped, so every batch counts once. The merge function writes the
version's sets itself, so a partitioned table rewrites only the partitions a
batch touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stationflow.sources.store import TableStore, Version

# write_batch(batch rows, batch id, version being written) -> None
WriteBatch = Callable[[DataFrame, int, Version], None]


def merge_into_store(stream: DataFrame, store: TableStore, name: str, write_batch: WriteBatch, checkpoint: str,
                     output_mode: str = "append", wait: bool = True):
    """Start ``stream`` with a sink that merges each micro-batch into table
    ``name``; processes all data available now and, with ``wait``, returns once
    it is done."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.meta(name).get("batch_id", -1):
            return
        version = store.begin(name)
        write_batch(batch, batch_id, version)
        version.commit({"batch_id": batch_id})

    query = (
        stream.writeStream.foreachBatch(apply)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in a batch (a short list)."""
    return [r[0] for r in df.select(column).distinct().collect()]
