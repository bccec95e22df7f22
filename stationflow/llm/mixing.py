"""Mixing of sources to target weights by systematic sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.common import WORD


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """How many words the mix shall take from each source.

    ``sizes`` has one row per source: ``source`` and its number of words,
    ``source_size``. Sources in order of their names' code points, the null
    source last, get ``weights`` in turn, repeating, and share the sum of all
    sizes by weight. No target exceeds ``most_copies`` times its source's size;
    what lies above is shared again by weight until no target does. Adds
    ``target``.

    The table of sources goes through one task; it has a row per source, not per
    document.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    table = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    table = table.withColumn("most", F.col("source_size") * float(most_copies))

    # Sources reach their limit in the order of limit by weight. Below a source
    # in this order all are at their limit; the level is what one unit of weight
    # gets if the source itself and all later ones are not.
    full_first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = full_first.rowsBetween(Window.unboundedPreceding, -1)
    later = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = full_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(later))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    table = table.withColumn("level", F.max(fits).over(everything))
    return table.select(
        "source", "source_size", F.least(F.col("most"), F.col("level") * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3, seed: int = 11
) -> DataFrame:
    """How often the mix takes each document.

    Every document of a source is expected equally often: target by size of its
    source. The expected copies are summed up along the source, one random
    offset is added, and a document is taken once for every whole number that
    the sum passes within it. Documents lie in order of size class, so that long
    and short ones are taken in proportion. Each class is dealt into blocks, more
    of them the more documents there are; only the blocks' totals are summed up
    along a source, so no task gets a whole source, however large.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns its rows with
    ``size`` (words of the text; null text: 0), ``source_size``, ``target`` and
    ``copies``; these replace columns of the same names. A source without words
    is taken never. The same rows and seed give the same result.
    """
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    blocks = max(1, math.isqrt(docs.count()) // 32)
    rows = docs.select(
        *names,
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_name"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).alias("_block"),
    ).withColumn("_block", F.floor(4 * F.log2(F.col("size") + 1)) * blocks + F.col("_block"))
    sums = rows.groupBy("_name", "_block", "source").agg(F.count("*").alias("_rows"), F.sum("size").alias("_words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, most_copies)
    before = Window.partitionBy("_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        sums.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select("_name", "_block", "_before", "source_size", "target")
    )
    inside = Window.partitionBy("_name", "_block").orderBy("size", F.xxhash64("doc_id"), "doc_id")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("_name", F.lit(seed)), F.lit(65536)) / 65536
    rows = rows.join(sums, ["_name", "_block"]).withColumn("_place", F.col("_before") + F.row_number().over(inside))
    copies = F.floor(F.col("_place") * rate + offset) - F.floor((F.col("_place") - 1) * rate + offset)
    return rows.select(*names, "size", "source_size", "target", copies.alias("copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: the rows of ``docs``, each as often as
    :func:`mix_sources` takes it."""
    taken = mix_sources(docs, **options).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
