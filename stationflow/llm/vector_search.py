"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.common import keep
from stationflow.llm.vectors import extent, in_order, matrix, same_width, sound_vectors, to_blocks, unpack

#: Nodes with up to so many points are not divided.
LEAF = 64
#: A node has at most so many children.
FANOUT = 16
#: Points compared with a group of queries before its worst kth score is looked at again.
STEP = 1024
#: Vectors whose spread decides which vectors share a block. Any give the same matches.
SAMPLE = 1024
INDEXED = "block long, ids binary, vectors binary, nodes binary, radii binary"


class CoverTree:
    """Points in the order of their tree. Node i covers the points from ``start[i]`` to
    ``end[i]``, all within ``radii[i]`` of its center, which is the first of them. Its
    ``fanout[i]`` children begin with node ``child[i]``."""

    def __init__(self, points: np.ndarray, nodes: np.ndarray, radii: np.ndarray):
        self.points, self.nodes, self.radii = points, nodes, radii
        self.start, self.end, self.child, self.fanout = nodes.T
        self.centers = points[self.start]
        self.lengths = np.linalg.norm(self.centers, axis=1)

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """The children of all these nodes."""
        return np.concatenate([np.arange(self.child[n], self.child[n] + self.fanout[n]) for n in nodes])


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index points: returns their order in the tree, the nodes (start, end, first
    child, number of children) and the radii.

    The next center of a node is always the point farthest from those it has, so
    centers lie at least as far apart as the radius that their children then need.
    Radii shrink from level to level by as much as the points allow, so evenly
    spread points get levels too.
    """
    order, nodes, radii = np.arange(len(points)), [[0, len(points), 0, 0]], []
    for node in nodes:  # grows while it is walked through
        start, end = node[:2]
        rows = order[start:end]
        own = points[rows]
        nearest, owner, centers = np.linalg.norm(own - own[0], axis=1), np.zeros(len(rows), dtype=int), [0]
        radii.append(nearest.max())
        if len(rows) <= LEAF or not radii[-1]:
            continue
        while len(centers) < FANOUT and nearest.max() > 0:
            far = int(nearest.argmax())
            distance = np.linalg.norm(own - own[far], axis=1)
            closer = distance < nearest
            nearest, owner = np.where(closer, distance, nearest), np.where(closer, len(centers), owner)
            centers.append(far)
        follows = np.ones(len(rows), dtype=bool)
        follows[centers] = False
        order[start:end] = rows[np.lexsort((follows, owner))]
        ends = start + np.cumsum(np.bincount(owner))
        node[2:] = len(nodes), len(centers)
        nodes += [[int(a), int(b), 0, 0] for a, b in zip([start, *ends[:-1]], ends)]
    return order, np.array(nodes, dtype=np.int64), np.array(radii)


class Best:
    """The ``k`` highest scores of each query so far, ties to smaller ids. Scores below
    a query's ``least`` don't matter."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least
        self.scores = np.full((len(least), k), -np.inf)
        self.ids = np.full((len(least), k), np.iinfo(np.int64).max)

    def worst(self, rows: slice) -> np.ndarray:
        return np.maximum(self.scores[rows, -1], self.least[rows])

    def add(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of some queries (rows) with further points (columns)."""
        chosen = (scores >= self.worst(rows)[:, None]).any(axis=0)
        scores, ids = scores[:, chosen], ids[chosen]
        if scores.shape[1] > 4 * self.k:  # all that tie with the kth stay
            least = -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1]
            chosen = (scores >= least[:, None]).any(axis=0)
            scores, ids = scores[:, chosen], ids[chosen]
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(scores), len(ids)))])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)


def highest_products(center: np.ndarray, radius: float, centers: np.ndarray, radii: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """No point within ``radius`` of ``center`` has a higher product with one within
    ``radii`` of ``centers``: for centers q and p with radii r and s, none exceeds
    qp + r|p| + s|q| + rs. There is room for rounding."""
    own = np.linalg.norm(center)
    return centers @ center + radius * lengths + radii * (own + radius) + 1e-9 * (1 + (own + radius) * (lengths + radii))


def search(
    queries: CoverTree, query_ids: np.ndarray, data: CoverTree, data_ids: np.ndarray, best: Best
) -> int:
    """Dual-tree search: walk down the tree of queries together with the nodes of the
    data that can still matter to them. A node is left out once none of its points can
    reach the worst kth score of the group of queries. Returns how many products of a
    query and a point were formed."""
    formed = 0
    open_ = [(0, np.array([0]))]
    while open_:
        group, near = open_.pop()
        rows = slice(queries.start[group], queries.end[group])
        center, radius = queries.centers[group], queries.radii[group]
        leaf = not queries.fanout[group]

        def promising(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            most = highest_products(center, radius, data.centers[nodes], data.radii[nodes], data.lengths[nodes])
            likely = most >= best.worst(rows).min()
            return nodes[likely], most[likely]

        near, most = promising(near)
        while len(near):
            wide = (data.fanout[near] > 0) & (leaf | (data.radii[near] >= radius))
            if not wide.any():
                break
            near, most = promising(np.concatenate([near[~wide], data.below(near[wide])]))
        if not leaf:
            open_ += [(child, near) for child in queries.below([group])]
            continue
        near = near[np.argsort(-most, kind="stable")]
        while len(near):
            sizes = np.cumsum(data.end[near] - data.start[near])
            taken = 1 + int(np.searchsorted(sizes, STEP))
            points = np.concatenate([np.arange(data.start[n], data.end[n]) for n in near[:taken]])
            scores = queries.points[rows] @ data.points[points].T
            scores[query_ids[rows, None] == data_ids[points]] = -np.inf
            best.add(rows, scores, data_ids[points])
            formed += scores.size
            near = promising(near[taken:])[0]
    return formed


def _indexed(blocks: DataFrame) -> DataFrame:
    """Blocks of vectors, each in the order of its own tree and stored with it."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points, ids = unpack(row["vectors"], row["width"]), np.frombuffer(row["ids"], dtype=np.int64)
                order, nodes, radii = cover_tree(points)
                parts = [x.tobytes() for x in (ids[order], points[order], nodes, radii)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]]), *(pa.array([x], pa.binary()) for x in parts)],
                    ["block", "ids", "vectors", "nodes", "radii"],
                )

    return keep(blocks.mapInArrow(index, INDEXED))


def _tree(row: dict, width: int, prefix: str = "") -> tuple[CoverTree, np.ndarray]:
    nodes = np.frombuffer(row[f"{prefix}nodes"], dtype=np.int64).reshape(-1, 4)
    tree = CoverTree(unpack(row[f"{prefix}vectors"], width), nodes, np.frombuffer(row[f"{prefix}radii"]))
    return tree, np.frombuffer(row[f"{prefix}ids"], dtype=np.int64)


def _near_first(vectors: DataFrame, number: int) -> DataFrame:
    """Blocks of vectors that lie close together: each vector goes with the nearest of
    the centers that a tree over a sample has, and repeated rows come once."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    points = np.array(sample.tolist())
    order, nodes, _ = cover_tree(points)
    centers = points[order][np.unique(nodes[:, 0])]
    squares = (centers**2).sum(axis=1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = (squares - 2 * matrix(batch.column(1)) @ centers.T).argmin(axis=1) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], [*batch.schema.names, "cell"])

    placed = vectors.select("id", "vector", "copies").mapInArrow(
        place, "id long, vector array<double>, copies long, cell int"
    )
    return to_blocks(in_order(placed, number, "cell", "id", once=True))


def top_matches(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner products.

    Both tables have an integer id and an array of whole numbers (products are
    exact while they stay below 2**53). A query's own id is no match for it; ties
    go to the smaller id. Vectors that are null or hold null or non-finite
    components take no part, and a query among them has no result. Rows that
    repeat count once. An id with several vectors is a match with each of them; as
    a query it asks with the largest, as arrays compare.

    Vectors that lie close together are gathered into blocks, and each block is
    indexed once. Every block of queries first searches the block that promises
    most. The scores found there rule out other blocks as a whole; the rest are
    searched likewise, and the few results per query are merged.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    data, asked = sound_vectors(vectors, id_column, column), sound_vectors(queries, id_column, column)
    asked = asked.groupBy("id").agg(F.max("vector").alias("vector"), F.count("*").alias("copies"))
    (number, width), (asked_number, asked_width) = extent(data), extent(asked)
    if not number or not asked_number:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, asked_width)
    data = _indexed(_near_first(same_width(data, width), number))
    asked = _indexed(_near_first(same_width(asked, width), asked_number))
    asked = asked.select(*[F.col(c).alias(f"asked_{c}") for c in asked.columns])

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centers = [np.frombuffer(v.as_py()[: 8 * width]) for v in batch.column(1)]
            radii = [np.frombuffer(r.as_py()[:8])[0] for r in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(centers, pa.list_(pa.float64())), pa.array(radii, pa.float64())],
                ["block", "center", "radius"],
            )

    shape = "block long, center array<double>, radius double"
    ours = data.select("block", "vectors", "radii").mapInArrow(outline, shape)
    theirs = asked.select("asked_block", "asked_vectors", "asked_radii").mapInArrow(outline, shape)

    outlines = theirs.selectExpr("block as asked_block", "center", "radius").join(
        ours.selectExpr("block", "center as other", "radius as other_radius"), how="cross"
    )
    product = lambda x, y: F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda s, z: s + z)
    reach, other_reach = (F.sqrt(product(c, c)) + F.col(r) for c, r in (("center", "radius"), ("other", "other_radius")))
    # As in highest_products: qp + r|p| + s|q| + rs is qp - |q||p| + (|q| + r)(|p| + s).
    most = product("center", "other") - (reach - F.col("radius")) * (other_reach - F.col("other_radius"))
    most += reach * other_reach * (1 + 1e-9) + 1e-9
    pairs = keep(outlines.select("asked_block", "block", most.alias("most")))
    first = keep(pairs.groupBy("asked_block").agg(F.max_by("block", "most").alias("block")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (asking, query_ids), (tree, ids) = _tree(row, width, "asked_"), _tree(row, width)
                known = {x["query_id"]: x["score"] for x in row["known"] or ()}
                best = Best(np.array([known.get(q, -np.inf) for q in query_ids.tolist()]), k)
                search(asking, query_ids, tree, ids, best)
                found = best.scores > -np.inf
                own, number = np.repeat(query_ids, found.sum(axis=1)), int(found.sum())
                columns = np.full(number, row["asked_block"]), own, best.ids[found], best.scores[found].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, columns)), ["asked_block", "query_id", "vec_id", "score"]
                )

    def searched(chosen: DataFrame) -> DataFrame:
        return chosen.join(asked, "asked_block").join(data, "block").mapInArrow(
            find, "asked_block long, query_id long, vec_id long, score long"
        )

    unknown = F.lit(None).cast("array<struct<query_id: long, score: long>>")
    found = keep(searched(first.withColumn("known", unknown)))
    kth = found.groupBy("asked_block", "query_id").agg(F.min("score").alias("score"), F.count("*").alias("number"))
    known = (
        kth.where(F.col("number") >= k)
        .groupBy("asked_block")
        .agg(F.collect_list(F.struct("query_id", "score")).alias("known"), F.min("score").alias("least"))
    )
    sizes = asked.select("asked_block", (F.octet_length("asked_ids") / 8).alias("queries"))
    others = (
        pairs.join(first, ["asked_block", "block"], "left_anti")
        .join(known.join(sizes, "asked_block"), "asked_block", "left")
        .where(F.coalesce((F.size("known") < F.col("queries")) | (F.col("most") >= F.col("least")), F.lit(True)))
        .select("asked_block", "block", "known")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        found.union(searched(others))
        .withColumn("rank", place)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
