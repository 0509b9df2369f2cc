"""Approximate nearest neighbours by largest inner product, with vantage-point trees.

Vectors are dealt to shards of bounded size by a hash of their id, and each
shard gets one vantage-point tree, built once.  The inner product is no metric,
so each vector gets one more component that gives all vectors the same length;
with 0 there in the query, the nearest vector by distance then has the largest
inner product.  A subtree is skipped when the triangle inequality puts it
farther away than the neighbours found so far.  The bound is multiplied by
``relax``: 1 gives exact search, larger values skip more.

The queries are a given set of rows.  They come in blocks, and each block meets
each shard once; a query keeps its best from every shard, and the best of those
are its answer.  Neither the queries nor the vectors are ever in one task.

Defined cases: vectors that are null, zero, or hold null or non-finite
components take no part; of rows with the same id, the least vector counts;
vectors are only compared with those of the same dimension; ties go to the
smaller id; a query with fewer candidates gets them all; an empty table gives
no rows; other columns are ignored.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearfee.sources.tables import read_table

NEIGHBOURS = 20
RELAX = 1.1

# Vectors in a shard and queries in a block, about: a few megabytes each.
SHARD_ROWS = 16_384
BLOCK_ROWS = 2_048
LEAF_ROWS = 256

# Room for rounding when distances are compared.
SLACK = 1e-9


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


class Tree:
    """Vantage-point tree over the rows of a matrix."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        # Node: rows (leaf), or centre, radius range inside, outside, and both subtrees.
        self.nodes: list[tuple] = []
        self.root = self.grow(np.arange(len(points)))

    def grow(self, rows: np.ndarray) -> int:
        if len(rows) > LEAF_ROWS:
            # The row farthest from the first one tells the others apart best.
            start = np.linalg.norm(self.points[rows] - self.points[rows[0]], axis=1)
            centre = rows[start.argmax()]
            distance = np.linalg.norm(self.points[rows] - self.points[centre], axis=1)
            near = distance <= np.median(distance)
            if near.any() and not near.all():
                ranges = [(distance[side].min(), distance[side].max()) for side in (near, ~near)]
                children = [self.grow(rows[near]), self.grow(rows[~near])]
                self.nodes.append((centre, ranges, children))
                return len(self.nodes) - 1
        self.nodes.append((rows,))
        return len(self.nodes) - 1


class Search:
    """Searches one tree for a block of queries at once."""

    def __init__(self, tree: Tree, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray,
                 query_ids: np.ndarray, k: int, relax: float) -> None:
        self.tree, self.ids, self.vectors, self.k, self.relax = tree, ids, vectors, k, relax
        self.queries, self.query_ids = queries, query_ids
        self.flat = np.hstack([queries, np.zeros((len(queries), 1))])
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1)
        # Squared distance = lengths - 2 * inner product.
        self.lengths = (queries ** 2).sum(axis=1) + (tree.points[0] ** 2).sum()

    def reach(self, rows: np.ndarray) -> np.ndarray:
        """Distance of each query's worst neighbour so far."""
        return np.sqrt(np.maximum(self.lengths[rows] - 2 * self.scores[rows, -1], 0))

    def visit(self, number: int, active: np.ndarray) -> None:
        """Search a subtree for the queries ``active``."""
        node = self.tree.nodes[number]
        if len(node) == 1:
            self.compare(node[0], active)
            return
        centre, ranges, children = node
        away = np.linalg.norm(self.flat[active] - self.tree.points[centre], axis=1)
        bounds = [np.maximum(np.maximum(low - away, away - high), 0) for low, high in ranges]
        first = bounds[0] <= bounds[1]
        # Each query enters its nearer side first, the other one if still needed.
        for side, mask in ((0, first), (1, ~first), (1, first), (0, ~first)):
            needed = mask & (bounds[side] * self.relax <= self.reach(active) + SLACK)
            if needed.any():
                self.visit(children[side], active[needed])

    def compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        """Take the better ones of a leaf's rows into the neighbours found."""
        queries, ids = self.queries[active], self.ids[rows]
        # Summed in the order of the components, so equal vectors score the same.
        scores = np.zeros((len(active), len(rows)))
        for mine, theirs in zip(queries.T, self.vectors[rows].T):
            scores += mine[:, None] * theirs
        scores[self.query_ids[active][:, None] == ids] = -np.inf
        both = np.hstack([self.scores[active], scores])
        all_ids = np.hstack([self.found[active], np.broadcast_to(ids, scores.shape)])
        best = np.lexsort((all_ids, -both), axis=1)[:, :self.k]
        self.scores[active] = np.take_along_axis(both, best, axis=1)
        self.found[active] = np.take_along_axis(all_ids, best, axis=1)


def pack(**arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def pack_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """A group of vectors as one row with their ids and matrix."""
    rows = rows.sort_values("id")
    matrix = np.stack(rows["vector"].to_numpy()).astype(float)
    return pd.DataFrame({"dimension": rows["dimension"].iloc[:1], "part": rows["part"].iloc[:1],
                         "packed": [pack(ids=rows["id"].to_numpy(), matrix=matrix)]})


def search_parts(k: int, relax: float, longest: dict[int, float]):
    """Searches each row's shard for its blocks of queries."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        built: tuple[int, int] | None = None
        for batch in batches:
            for row in batch.itertuples():
                if built != (row.dimension, row.part):
                    shard = np.load(io.BytesIO(row.packed))
                    ids, vectors = shard["ids"], shard["matrix"]
                    rest = longest[row.dimension] - (vectors ** 2).sum(axis=1)
                    tree = Tree(np.hstack([vectors, np.sqrt(np.maximum(rest, 0))[:, None]]))
                    built = row.dimension, row.part
                block = np.load(io.BytesIO(row.queries))
                search = Search(tree, ids, vectors, block["matrix"], block["ids"], k, relax)
                search.visit(tree.root, np.arange(len(block["ids"])))
                query, place = np.nonzero(np.isfinite(search.scores))
                yield pd.DataFrame({"query_id": block["ids"][query],
                                    "vec_id": search.found[query, place],
                                    "score": search.scores[query, place]})
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS,
                    relax: float = RELAX, key: str = "vec_id", vector: str = "embedding",
                    shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``is_query`` selects:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``is_query`` is a condition on ``id``, the row's id.
    """
    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(usable(F.col("vector")) & F.col("id").isNotNull())
            .groupBy("id").agg(F.min("vector").alias("vector"))
            .withColumn("dimension", F.size("vector")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # One row per dimension.
    facts = rows.groupBy("dimension").agg(
        F.count("*").alias("n"), F.count_if(is_query).alias("queries"), F.max(square).alias("longest")
    ).collect()
    if not facts:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    shards = -(-max(f.n for f in facts) // shard_rows)
    blocks = max(-(-max(f.queries for f in facts) // block_rows), 1)
    longest = {f.dimension: f.longest for f in facts}
    packed = "dimension int, part int, packed binary"

    def parts(chosen: DataFrame, count: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        return chosen.withColumn("part", part).groupBy("dimension", "part").applyInPandas(
            pack_rows, packed)

    asked = parts(rows.where(is_query), blocks).select(
        "dimension", F.col("part").alias("block"), F.col("packed").alias("queries"))
    # Each shard meets each block of queries once.
    pairs = (parts(rows, shards)
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .join(asked, ["dimension", "block"])
             .repartition(shards * blocks, "dimension", "part", "block"))
    found = pairs.mapInPandas(search_parts(k, relax, longest),
                              "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding of a corpus folder."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("id") % 20 == 0)
