"""Near-duplicate embeddings by cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import connected_components, keep
from stationflow.llm.vectors import extent, in_order, matrix, same_width, sound_vectors, to_blocks, unpack

#: Intervals up to this length are compared as a whole.
INTERVAL = 256
#: Size of a block at most. A task holds two.
BLOCK_BYTES = 32 << 20


def near_intervals(a: np.ndarray, b: np.ndarray, reach: float, same: bool) -> Iterator[tuple[slice, slice]]:
    """Pairs of intervals of two ordered sequences that can hold points within
    ``reach``.

    Sequences are halved again and again; two parts whose boxes lie farther apart
    are skipped. With ``same``, both are one sequence and each pair comes once.
    """
    boxes: dict[tuple[bool, int, int], tuple[np.ndarray, np.ndarray]] = {}

    def box(first: bool, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        key = first or same, start, end
        if key not in boxes:
            part = (a if key[0] else b)[start:end]
            boxes[key] = part.min(axis=0), part.max(axis=0)
        return boxes[key]

    open_ = [(0, len(a), 0, len(b))]
    while open_:
        i, j, k, m = open_.pop()
        (low, high), (other_low, other_high) = box(True, i, j), box(False, k, m)
        gap = np.maximum(0, np.maximum(low - other_high, other_low - high))
        if gap @ gap > reach * reach:
            continue
        half, other_half = (i + j) // 2, (k + m) // 2
        if max(j - i, m - k) <= INTERVAL:
            yield slice(i, j), slice(k, m)
        elif same and i == k:
            open_ += [(i, half, i, half), (i, half, half, j), (half, j, half, j)]
        elif j - i >= m - k:
            open_ += [(i, half, k, m), (half, j, k, m)]
        else:
            open_ += [(i, j, k, other_half), (i, j, other_half, m)]


def connecting_pairs(near: np.ndarray) -> list[tuple[int, int]]:
    """Of the true cells (row, column) of a matrix, few that connect the same rows
    and columns as all do."""
    pairs, open_rows = [], near.any(axis=1)
    while open_rows.any():
        rows = np.array([open_rows.argmax()])
        open_rows[rows] = False
        reached = np.zeros(near.shape[1], dtype=bool)
        while len(rows):
            columns = np.flatnonzero(near[rows].any(axis=0) & ~reached)
            if not len(columns):
                break
            pairs += zip(rows[near[np.ix_(rows, columns)].argmax(axis=0)].tolist(), columns.tolist())
            reached[columns] = True
            rows = np.flatnonzero(near[:, columns].any(axis=1) & open_rows)
            pairs += zip(rows.tolist(), columns[near[np.ix_(rows, columns)].argmax(axis=1)].tolist())
            open_rows[rows] = False
    return pairs


def join_blocks(
    a: np.ndarray, b: np.ndarray, a_copies: np.ndarray, b_copies: np.ndarray, axes: np.ndarray, cosine: float, same: bool
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Compare two ordered blocks of unit vectors, or with ``same`` one with itself.
    Returns how many partners each vector of ``a`` and of ``b`` has in the other,
    and connecting pairs of positions."""
    a_links, b_links, pairs = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64), []
    for x, y in near_intervals(a @ axes, b @ axes, reach_of(cosine), same):
        near = a[x] @ b[y].T >= cosine
        if same and x == y:
            np.fill_diagonal(near, False)
        if near.any():
            a_links[x] += near @ b_copies[y]
            if not (same and x == y):
                b_links[y] += near.T @ a_copies[x]
            pairs += [(x.start + i, y.start + j) for i, j in connecting_pairs(near)]
    return a_links, b_links, pairs


def reach_of(cosine: float) -> float:
    """The distance of unit vectors of that similarity, with room for rounding."""
    return math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6


def block_size(number: int, width: int, tasks: int) -> int:
    """Vectors per block, so that pairs of blocks keep all ``tasks`` busy. Larger blocks
    are sent to fewer partners, but none takes more than ``BLOCK_BYTES``."""
    enough = math.ceil(number / math.ceil(math.sqrt(2 * tasks)))
    return max(1, min(BLOCK_BYTES // (8 * width), max(INTERVAL, enough)))


def _near_blocks(blocks: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """Pairs of blocks (``a`` up to ``b``) that may hold vectors within ``reach``: their
    cells on the first axis meet and their boxes on all axes are near."""

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [unpack(v.as_py(), len(axes)) @ axes for v in batch.column(1)]
            low, high = [p.min(axis=0) for p in points], [p.max(axis=0) for p in points]
            kind = pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(low, kind), pa.array(high, kind)], ["block", "low", "high"]
            )

    found = keep(
        blocks.select("block", "vectors").mapInArrow(boxes, "block long, low array<double>, high array<double>")
    )
    cell = lambda bound: F.floor(F.get(bound, F.lit(0)) / reach)
    one = found.select("*", F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    two = found.select(
        F.col("block").alias("b"), F.col("low").alias("b_low"), F.col("high").alias("b_high"),
        F.explode(F.sequence(cell("low") - 1, cell("high") + 1)).alias("cell"),
    )
    apart = lambda i: F.greatest(
        F.lit(0.0), F.get("low", i) - F.get("b_high", i), F.get("b_low", i) - F.get("high", i)
    )
    gaps = F.transform(F.sequence(F.lit(0), F.size("low") - 1), apart)
    return (
        one.join(two, "cell")
        .where("block <= b")
        .where(F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x * x) <= reach * reach)
        .select(F.col("block").alias("a"), "b")
        .distinct()
    )


def similar_vectors(
    rows: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", column: str = "embedding", leading: int = 8
) -> DataFrame:
    """Group vectors by cosine similarity, in double precision.

    Vectors are sorted by the cells of a grid on their ``leading`` principal
    dimensions, as wide as the distance that ``cosine`` allows between unit
    vectors. The sequence is cut into blocks; blocks that lie too far apart are
    never compared, and within two blocks intervals are halved and skipped
    likewise. Equal vectors are compared once and counted as often as they occur,
    and of the links within two blocks only as many are passed on as connect the
    same vectors, so results stay linear in the rows for groups of any size.

    Returns for every row the id, ``n_links`` (other vectors of at least that
    similarity), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether that is the row's own). Vectors that are null, zero or hold
    null or non-finite components link with nothing. Shorter vectors count as
    filled up with zeros. Repeated rows come back as often as they are there, and each
    links with the others; an id with several vectors has the most links and the
    smallest component of them.
    """
    sound = sound_vectors(rows, id_column, column).where(F.exists("vector", lambda x: x != 0))
    width = max(1, extent(sound)[1])
    sound = same_width(sound, width)
    texts = sound.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    def directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(0))
            # Keeps the squares of tiny and huge components in range.
            points = points / np.abs(points).max(axis=1, keepdims=True)
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(points), pa.list_(pa.float64())), *batch.columns[1:]], batch.schema.names
            )

    unit = keep(texts.mapInArrow(directions, "vector array<double>, id long, copies long"))
    number = unit.count()
    axes = np.eye(width)[:, :leading]
    if number > 1:
        points = unit.select(array_to_vector("vector").alias("point"))
        axes = PCA(k=min(leading, width), inputCol="point", outputCol="main").fit(points).pc.toArray()

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.floor(matrix(batch.column(0)) @ axes / reach_of(cosine)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(cell), pa.list_(pa.int32()))], [*batch.schema.names, "cell"]
            )

    placed = unit.select("vector", "id", "copies").mapInArrow(
        cells, "vector array<double>, id long, copies long, cell array<int>"
    )
    size = block_size(number, width, rows.sparkSession.sparkContext.defaultParallelism)
    blocks = keep(to_blocks(in_order(placed, number, "cell", "id", size=size), size))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                same = row["block"] == row["b"]
                ids, b_ids, copies, b_copies = (
                    np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "b_ids", "copies", "b_copies")
                )
                a, b = unpack(row["vectors"], width), unpack(row["b_vectors"], width)
                links, b_links, pairs = join_blocks(a, b, copies, b_copies, axes, cosine, same)
                one, two = np.flatnonzero(links), np.flatnonzero(b_links)
                i, j = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([ids[one], b_ids[two], ids[i]])),
                        pa.array(np.concatenate([ids[one], b_ids[two], b_ids[j]])),
                        pa.array(np.concatenate([links[one], b_links[two], np.zeros(len(i), dtype=np.int64)])),
                    ],
                    ["a", "b", "links"],
                )

    other = blocks.select("block", *[F.col(c).alias(f"b_{c}") for c in ("ids", "copies", "vectors")])
    found = keep(
        _near_blocks(blocks, axes, reach_of(cosine))
        .withColumnRenamed("a", "block")
        .join(blocks.drop("width"), "block")
        .join(other.withColumnRenamed("block", "b"), "b")
        .mapInArrow(compare, "a long, b long, links long")
    )
    partners = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = (
        unit.select("id", "copies")
        .join(partners, "id", "left")
        .join(connected_components(found.select("a", "b")), "id", "left")
        .select(
            F.col("id").alias("first"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    members = sound.join(texts.select("vector", F.col("id").alias("first")), "vector").select("id", "first")
    by_id = members.join(classes, "first").groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    own = F.col("own")
    return (
        rows.select(F.col(id_column).alias("own"))
        .join(keep(by_id), own == F.col("id"), "left")
        .select(
            own.alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", own).alias("component_id"),
            F.coalesce(F.col("component_id") == own, F.lit(True)).alias("kept"),
        )
    )
