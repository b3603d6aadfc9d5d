"""Exact search for the vectors with the greatest inner product.

Vectors are dealt into shards and queries into blocks. For each pair of the two a task
builds a ball tree over the shard and walks it for every query, always opening the node
with the greatest possible product and stopping when that is below the query's current
k-th score. Each block searches one shard first; its k-th scores are then the starting
bound in all other shards, so most of their nodes are never opened.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Vectors in a shard, queries in a block, and vectors in a leaf of the tree, about.
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 8192, 2048, 64
#: Components are counted in units of 1 / SCALE.
SCALE = 1024
TOP = 10


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, ``vector`` (each component as floor(SCALE * x)) and ``row``, a number of its own.

    Vectors that are null or hold null or non-finite components are left out, as are
    rows without an id. Rows that repeat an id all stay. The result is stored, so that rows
    keep their numbers.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return (embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", vector.alias("vector"), F.monotonically_increasing_id().alias("row")).checkpoint())


class BallTree:
    """Nested balls around halves of a set of vectors, down to small leaves."""

    def __init__(self, vectors: np.ndarray):
        self.centers, self.radii, self.children, self.rows = [], [], [], []
        self._add(vectors.astype(np.float64), np.arange(len(vectors)))
        self.centers, self.radii = np.array(self.centers), np.array(self.radii)

    def _add(self, vectors: np.ndarray, rows: np.ndarray) -> int:
        node, own = len(self.rows), vectors[rows]
        center = own.mean(0)
        away = np.linalg.norm(own - center, axis=1)
        self.centers.append(center)
        self.radii.append(away.max())
        self.children.append(())
        self.rows.append(rows)
        if len(rows) > LEAF_ROWS and away.max() > 0:
            # split at the median along the line between two far points
            one = own[away.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            order = np.argsort(own @ (other - one), kind="stable")
            half = len(rows) // 2
            self.children[node] = (self._add(vectors, rows[order[:half]]),
                                   self._add(vectors, rows[order[half:]]))
        return node

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Greatest product that any vector in a node may have with each query."""
        norms = np.linalg.norm(queries, axis=1)[:, None]
        bound = queries @ self.centers.T + norms * self.radii
        return bound + 1e-9 * (np.abs(bound) + norms * np.linalg.norm(self.centers, axis=1)) + 1e-6


def search(tree: BallTree, ids: np.ndarray, vectors: np.ndarray, own: int | None,
           query: np.ndarray, bounds: np.ndarray, floor: float, k: int) -> list[tuple[int, int]]:
    """The k best (score, vec_id) of a shard for a query, or fewer if they can't reach ``floor``.

    ``own`` is the query's own index in the shard, if it has one. Equal scores go to the
    smaller id.
    """
    best: list[tuple[int, int]] = []  # heap of (score, -vec_id), worst first
    queue = [(-bounds[0], 0)]
    while queue:
        bound, node = heapq.heappop(queue)
        if -bound < floor:
            break
        if tree.children[node]:
            for child in tree.children[node]:
                if bounds[child] >= floor:
                    heapq.heappush(queue, (-bounds[child], child))
            continue
        rows = tree.rows[node]
        scores = vectors[rows] @ query
        fit = np.flatnonzero(scores >= floor)
        for score, vec_id, at in zip(scores[fit].tolist(), ids[rows[fit]].tolist(), rows[fit].tolist()):
            if at == own:
                continue
            if len(best) < k:
                heapq.heappush(best, (int(score), -vec_id))
            else:
                heapq.heappushpop(best, (int(score), -vec_id))
        if len(best) == k:
            floor = max(floor, best[0][0])
    return [(score, -vec_id) for score, vec_id in best]


def search_shard(k: int):
    """A function that searches one shard for one block of queries."""
    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, int]] = []
        if shard.num_rows and block.num_rows:
            ids = shard.column("vec_id").to_numpy()
            vectors = np.array(shard.column("vector").to_pylist(), np.int64).reshape(len(ids), -1)
            queries = np.array(block.column("query").to_pylist(), np.int64).reshape(block.num_rows, -1)
            size = lambda x: float(np.abs(x).max(initial=0))
            # doubles are exact, and much faster, while products stay below 2**53
            if size(vectors) * size(queries) * max(1, vectors.shape[1]) < 2 ** 53:
                vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
            tree = BallTree(vectors)
            bounds = tree.upper_bounds(queries.astype(np.float64))
            floors = block.column("floor").to_pylist()
            place = {row: i for i, row in enumerate(shard.column("row").to_pylist())}
            for i, (query, query_id) in enumerate(zip(*(block.column(c).to_pylist() for c in ("asker", "query_id")))):
                floor = -np.inf if floors[i] is None else floors[i]
                out += [(query, query_id, v, s) for s, v in
                        search(tree, ids, vectors, place.get(query), queries[i], bounds[i], floor, k)]
        columns = zip(*out) if out else [[]] * 4
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                    ["asker", "query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` candidates with the greatest inner product for each query.

    Both have vec_id, an integer ``vector`` and ``row``, by which a query passes over itself.
    Each row of ``queries`` is a query of its own, also where rows repeat an id. Vectors of
    another dimension are no candidates. Returns query_id, rank from 1, vec_id and score;
    ties go to the smaller vec_id.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    dims = F.size("vector").alias("dims")
    deal = lambda n, salt: F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shard_rows = vectors.select("vec_id", "vector", "row", dims, deal(shards, 1).alias("shard"))
    block_rows = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("row").alias("asker"),
                                dims, deal(blocks, 2).alias("block"))
    first = F.col("block") % shards
    key = ["dims", "shard", "block"]

    def found(candidates: DataFrame, asked: DataFrame) -> DataFrame:
        return (candidates.groupBy(*key).cogroup(asked.groupBy(*key))
                .applyInArrow(search_shard(k), "asker long, query_id long, vec_id long, score long"))

    grid = shard_rows.withColumn("block", every(blocks))
    opening = found(grid.filter(F.col("shard") == first),
                    block_rows.withColumn("shard", first.cast("int"))
                    .withColumn("floor", F.lit(None).cast("long"))).checkpoint()
    floors = (opening.groupBy("asker")
              .agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("n"))
              .select("asker", F.when(F.col("n") >= k, F.col("floor")).alias("floor")))
    others = found(grid.filter(F.col("shard") != first),
                   block_rows.join(floors, "asker", "left").withColumn("shard", every(shards))
                   .filter(F.col("shard") != first))
    order = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    return (opening.union(others).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def top_products_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches for every hundredth vector among all others."""
    vectors = integer_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return top_products(vectors, vectors.filter("vec_id % 100 = 0"))
