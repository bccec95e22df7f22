"""A scheduled run over newly delivered files: bad rows aside, good ones merged, and a
report of what each file did.

All pending files are applied in one pass. What each of them would have done on its own
follows from the order in which the deliveries of a reading arrived, so the report
doesn't depend on how files are spread over runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators.cleaning import DELIVERY_ORDER, READING_KEY, by_station_month, quarantine_reason, station_month
from stationflow.schema import RAW_COLUMNS
from stationflow.sources.store import TableStore
from stationflow.streaming.incremental import pending_files, reading_year

REPORT = ("source_file", "position", "rows", "quarantined", "added", "changed", "stored")


def _merge(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The newest delivery of each reading, with ``set_by``: the positions, in order, of the
    files that brought the reading or replaced it by a newer delivery. ``current`` holds
    the readings stored before, one per key; they have position 0.

    Only deliveries newer than all before them set anything, and the last of these stays.
    """
    rows = by_station_month(current.withColumn("position", F.lit(0).cast("long")).unionByName(incoming))
    deliveries = Window.partitionBy("month", *READING_KEY).orderBy("position", "delivery")
    earlier = deliveries.rowsBetween(Window.unboundedPreceding, -1)
    every = deliveries.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        rows.select("*", station_month().alias("month"), F.struct(*DELIVERY_ORDER).alias("delivery"))
        .withColumn("before", F.max("delivery").over(earlier))
        .where(F.col("before").isNull() | (F.col("delivery") > F.col("before")))
        .withColumn("next", F.lead("position").over(deliveries))
        .withColumn("set_by", F.collect_list("position").over(every))
        .where(F.col("next").isNull())
        .select(*RAW_COLUMNS, F.array_distinct("set_by").alias("set_by"))
    )


def _effects(merged: DataFrame) -> DataFrame:
    """Per file position: readings that it was the first to bring (``added``), and
    stored ones that it replaced by a newer delivery (``changed``)."""
    return (
        merged.select(F.posexplode("set_by").alias("earlier", "position"))
        .where("position > 0")
        .groupBy("position")
        .agg(F.count_if(F.col("earlier") == 0).alias("added"), F.count_if(F.col("earlier") > 0).alias("changed"))
    )


def apply_deliveries(spark: SparkSession, raw: DataFrame, store: TableStore, name: str, max_files: int | None = None) -> DataFrame:
    """Merge the files that have not been applied yet, in order of their first arrival,
    at most ``max_files`` of them, and return the report on all files applied so far.

    Rows that break a rule never reach the clean readings, so a bad re-delivery replaces
    nothing; with their reason they are added to the side set ``quarantined``. Readings,
    quarantined rows and report are committed as one version: after a stop, a run either
    finds all that a file did or nothing. Only the years that the files touch are read
    and written.
    """
    report = store.read_extra(name, "report")
    files = pending_files(raw, report)[:max_files]
    if files or report is None:
        last = report.agg(F.max("position"), F.max("stored")).first() if report is not None else (None, None)
        done, stored = last[0] or 0, last[1] or 0
        order = spark.createDataFrame([(f, done + i) for i, f in enumerate(files, 1)], "source_file string, position long")
        delivered = raw.where(F.col("source_file").isin(*files))
        judged = quarantine_reason(delivered)

        version = store.begin(name)
        bad = judged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason", F.lit(done).alias("run"))
        version.write_partitions(bad, "run", "quarantined")

        good = judged.where(F.col("reason").isNull()).select(*RAW_COLUMNS)
        if store.exists(name):
            years = [r[0] for r in good.select(reading_year()).distinct().collect()]  # one per calendar year
            current = store.read(name, RAW_COLUMNS, years)
        else:
            current = spark.createDataFrame([], good.schema)
        # The list of files is short; sent to every task, it leaves the readings where they are.
        merged = _merge(current, good.join(F.broadcast(order), "source_file"))
        version.write_partitions(merged.withColumn("year_part", reading_year()), "year_part")

        rows = delivered.groupBy("source_file").agg(F.count("*").alias("rows"))
        quarantined = version.read_written("quarantined").groupBy("source_file").agg(F.count("*").alias("quarantined"))
        # One row per file, so their running total fits in one task.
        total = F.sum("added").over(Window.orderBy("position")) + stored
        new = (
            order.join(rows, "source_file").join(quarantined, "source_file", "left")
            .join(_effects(version.read_written()), "position", "left").na.fill(0, ["quarantined", "added", "changed"])
            .withColumn("stored", total).select(*REPORT)
        )
        version.write_extra("report", (new if report is None else report.unionByName(new)).coalesce(1))
        version.commit({"files": len(files)})
    return store.read_extra(name, "report").select(*REPORT)
