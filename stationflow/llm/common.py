"""Helpers that the training-data operators share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space in the sense of all operators here: blank, tab, \n, \v, \f, \r.
BLANKS = " \t\n\x0b\x0c\r"
#: A maximal run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data (``spark.checkpoint.dir``).
    Only a local session may go without the setting; it gets a temporary folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="stationflow-checkpoints-"))
    return context.getCheckpointDir()


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, so later steps neither
    repeat its work nor depend on the executors that did it.

    A written table is used and not ``checkpoint()``, as its size is then known to
    the planner, which also needn't carry along what it had concluded about the
    rows. In loops these conclusions pile up until planning takes most of the time.
    """
    folder = f"{shared_folder(df.sparkSession)}/kept-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked id: the smallest id it reaches.

    ``links`` has columns ``a`` and ``b`` in any order and number. Returns
    ``id`` and ``component``, one row per id that occurs. Each round, every id
    takes the smallest label among its neighbours and then that label's own
    label, so the number of rounds grows with the logarithm of a component's
    width. Both sides of each join come from storage, so adaptive execution can
    split an id with very many links.
    """
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = keep(links.where("a <> b").distinct().select(ends.alias("link")).select("link.*").distinct())
    labels = keep(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        lowered = keep(
            labels.join(near, "id").select(
                "id", F.least("component", "near").alias("component"), F.col("component").alias("before")
            )
        )
        above = lowered.select(F.col("id").alias("component"), F.col("component").alias("above"))
        labels = keep(
            lowered.join(above, "component").select("id", F.col("above").alias("component"), "before")
        )
        if labels.where("component <> before").isEmpty():
            return labels.select("id", "component")
        labels = labels.select("id", "component")
