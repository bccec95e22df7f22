"""Embeddings as blocks: rows that each hold some thousands of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block, unless a caller asks for another size; with 1024 components of
#: 8 bytes that is 32 MB.
BLOCK = 4096
BLOCKS = "block long, ids binary, copies binary, vectors binary, width int"


def sound_vectors(rows: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and has only finite components, as ``id``,
    ``vector`` (array of doubles) and ``copies`` (1)."""
    huge = F.lit(float("inf"))
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == huge))
    return rows.where(F.col(column).isNotNull() & F.col(id_column).isNotNull() & ~odd & (F.size(column) > 0)).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(column).cast("array<double>").alias("vector"),
        F.lit(1).cast("long").alias("copies"),
    )


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def same_width(vectors: DataFrame, width: int) -> DataFrame:
    """Vectors shorter than ``width`` filled up with zeros."""
    zeros = F.array_repeat(F.lit(0.0), width)
    full = F.when(F.size("vector") < width, F.slice(F.concat("vector", zeros), 1, width)).otherwise(F.col("vector"))
    return vectors.withColumn("vector", full)


def extent(vectors: DataFrame) -> tuple[int, int]:
    """How many vectors there are, and the length of the longest (0 without any)."""
    number, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return number, width or 0


def in_order(vectors: DataFrame, number: int, *columns: str, size: int = BLOCK, once: bool = False) -> DataFrame:
    """Sort ``number`` vectors for ``to_blocks`` of that size; with ``once``, repeated
    rows come once. Each partition fills several blocks, so few stay small, however many
    partitions the session's shuffles have."""
    partitions = 1 + number // (4 * size)
    spread = vectors.repartitionByRange(partitions, *columns)
    if once:  # equal rows are in one partition already, so this shuffles nothing
        spread = spread.dropDuplicates([*columns, "vector"])
    return spread.sortWithinPartitions(*columns).coalesce(partitions)


def unpack(vectors: bytes, width: int) -> np.ndarray:
    return np.frombuffer(vectors, dtype=np.float64).reshape(-1, width)


def to_blocks(vectors: DataFrame, size: int = BLOCK) -> DataFrame:
    """Gather ``id``, ``vector`` and ``copies`` into blocks of ``size``, in the order of the
    rows. A block never spans two partitions. Numbers are stored as 8 bytes each."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, rows = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            points = np.vstack([matrix(chunk) for chunk in table["vector"].chunks])
            values = [number, *(table[c].to_numpy().astype(np.int64).tobytes() for c in ("id", "copies"))]
            values += [points.tobytes(), points.shape[1]]
            types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int32()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, types)], ["block", "ids", "copies", "vectors", "width"]
            )

        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, size - rows))
                batch = batch.slice(size - rows)
                rows += held[-1].num_rows
                if rows == size:
                    yield block()
                    number, held, rows = number + 1, [], 0
        if rows:
            yield block()

    return vectors.select("id", "vector", "copies").mapInArrow(gather, BLOCKS)
