"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import BLANKS, keep, lower_ascii


class LineRuns:
    """Counts of documents per line hash, in levelled sorted runs.

    Every batch adds one run of (``line``, ``documents``), dealt and sorted by
    hash. When a level holds ``fan_out`` runs they are merged into one run of the
    next level, so a hash is rewritten once per level and not once per batch.
    Lines that merged runs already show to be common are dropped from a new
    batch by a merge anti-join, as nothing more need be known about them.
    """

    def __init__(self, common_from: int, fan_out: int = 2):
        self.common_from = common_from
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = [[]]

    @staticmethod
    def _sorted(run: DataFrame) -> DataFrame:
        return keep(run.repartition("line").sortWithinPartitions("line"))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        union = runs[0]
        for run in runs[1:]:
            union = union.union(run)
        return union.groupBy("line").agg(F.sum("documents").alias("documents"))

    def add(self, batch: DataFrame) -> None:
        """Add the counts of one batch, at most one row per line."""
        for level in self.levels[1:]:
            for run in level:
                common = run.where(F.col("documents") >= self.common_from)
                batch = batch.join(common, "line", "left_anti")
        self.levels[0].append(self._sorted(batch))
        height = 0
        while len(self.levels[height]) >= self.fan_out:
            merged = self._sorted(self._merged(self.levels[height]))
            self.levels[height] = []
            height += 1
            if height == len(self.levels):
                self.levels.append([])
            self.levels[height].append(merged)

    def common(self) -> DataFrame:
        """Lines that at least ``common_from`` documents hold. ``documents`` may
        leave out documents added after a line became common."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("documents") >= self.common_from)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keys(text: Column) -> Column:
    """Per line the hash of its key, null where the key is empty."""

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(BLANKS))
        return F.when(bare != "", F.xxhash64(bare))

    return F.transform(_lines(lower_ascii(text)), key)


def drop_common_lines(
    docs: DataFrame, common_from: int = 10, batches: int = 4, keep_first: bool = False
) -> DataFrame:
    """Drop the lines that at least ``common_from`` documents share.

    Texts are split at \\n (a null text is one empty line). Two lines are the
    same if they are equal once white space at both ends is gone and A-Z is in
    lower case; empty lines are never dropped. A document counts once for a line
    that it repeats, and common lines go from every document, the first
    included. With ``keep_first`` each stays in the document with the smallest
    ``doc_id`` of those that hold it, so no text is lost with all its copies (rows
    without an id come last; rows of equal id and length count as one document
    here). Lines are told apart by 64-bit hashes: among n different lines,
    c of them common, about n * c / 2**64 others would be lost by chance.

    The documents are read once for the hashes of their lines, which are added
    to :class:`LineRuns` in ``batches`` parts. Lines so common that they could
    crowd a task are at most 4096, by their share of all lines, and are looked up
    by broadcast; the rest by a shuffle of hashes. Texts are shuffled once, by
    document.

    ``docs`` has ``doc_id`` and ``text``. Returns its rows with the shortened
    ``text`` and with ``n_lines`` (before) and ``n_dropped``, which replace
    columns of the same names.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    docs = docs.select(*names, F.xxhash64("doc_id", F.octet_length("text")).alias("_doc"))
    hashes = keep(
        docs.select("_doc", "doc_id", F.array_distinct(F.array_compact(_keys(F.col("text")))).alias("lines")).where(
            F.size("lines") > 0
        )
    )
    runs = LineRuns(common_from)
    counts = keep(
        hashes.select(F.pmod("_doc", F.lit(batches)).alias("batch"), F.explode("lines").alias("line"))
        .groupBy("batch", "line")
        .agg(F.count("*").alias("documents"))
    )
    for batch in range(batches):
        runs.add(counts.where(F.col("batch") == batch).select("line", "documents"))
    common = keep(runs.common().select("line"))

    total = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = counts.groupBy("line").agg(F.sum("documents").alias("documents")).where(F.col("documents") > total / 4096)
    often = common.join(F.broadcast(frequent), "line", "left_semi").select("line", F.lit(True).alias("often"))
    found = keep(
        hashes.select("_doc", "doc_id", F.explode("lines").alias("line")).join(F.broadcast(often), "line", "left")
    )
    held = (
        found.where("often").select("_doc", "doc_id", "line")
        .union(found.where("often is null").join(common, "line", "left_semi").select("_doc", "doc_id", "line"))
    )
    if keep_first:
        held = keep(held)
        first = held.groupBy("line").agg(F.coalesce(F.min_by("_doc", "doc_id"), F.min("_doc")).alias("_doc"))
        drop = (
            held.select("_doc", "line", F.lit(False).alias("first"))
            .union(first.select("_doc", "line", F.lit(True)))
            .groupBy("_doc")
            .agg(
                F.array_except(
                    F.collect_set(F.when(~F.col("first"), F.col("line"))), F.collect_set(F.when(F.col("first"), F.col("line")))
                ).alias("_drop")
            )
        )
    else:
        drop = held.groupBy("_doc").agg(F.collect_set("line").alias("_drop"))

    lines = _lines(F.col("text"))
    marked = F.transform(_keys(F.col("text")), lambda key: F.coalesce(F.array_contains("_drop", key), F.lit(False)))
    dropped = F.when(F.col("_drop").isNull(), F.lit(0)).otherwise(F.size(F.filter("_marked", lambda x: x)))
    left = F.filter(lines, lambda _, i: ~F.get("_marked", i))
    return (
        docs.join(drop, "_doc", "left")
        .withColumn("_marked", F.when(F.col("_drop").isNotNull(), marked))
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", dropped.cast("long"))
        .withColumn("text", F.when(F.col("n_dropped") > 0, F.array_join(left, "\n")).otherwise(F.col("text")))
        .select(*names, "n_lines", "n_dropped")
    )
