"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards of bounded size, queries into blocks. A ball tree
over each shard bounds the inner product of a query with everything in a node
by ``query . centre + |query| * radius``. A block of queries searches a shard
best node first, and leaves out every node that no query's current k-th score
admits. The k-th scores found in a first, pilot shard are shared with the
searches of all others, which therefore return few rows.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard, queries of a block, and vectors of a tree's leaf, about.
SHARD_ROWS = 8192
BLOCK_ROWS = 8192
LEAF_ROWS = 256


class BallTree:
    """Nodes of a shard's vectors: centre, radius, and children or the rows of a leaf."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.nodes: list[tuple[np.ndarray, float, tuple[int, int] | None, np.ndarray]] = []
        self._grow(np.arange(len(vectors)))

    def _grow(self, rows: np.ndarray) -> int:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        away = np.sqrt(((points - centre) ** 2).sum(axis=1))
        number = len(self.nodes)
        self.nodes.append((centre, float(away.max()), None, rows))
        if len(rows) > LEAF_ROWS and away.max() > 0:
            # split between the point farthest from the centre and the one farthest from that
            first = points[away.argmax()]
            second = points[((points - first) ** 2).sum(axis=1).argmax()]
            order = np.argsort(points @ (second - first), kind="stable")
            half = len(rows) // 2
            children = self._grow(rows[order[:half]]), self._grow(rows[order[half:]])
            self.nodes[number] = (centre, float(away.max()), children, rows[:0])
        return number

    def search(self, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
        """The k best rows of each query with at least its ``floor``: query number, id and score.

        ``own`` is the id that a query must not return; ties go to smaller ids.
        """
        norms = np.sqrt((queries**2).sum(axis=1))
        best_scores = np.full((len(queries), k), -np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)

        def bound(node: int, of: np.ndarray) -> np.ndarray:
            centre, radius, _, _ = self.nodes[node]
            value = queries[of] @ centre + norms[of] * radius
            return value + 1e-9 * (1 + np.abs(value))

        everyone = np.arange(len(queries))
        bounds = bound(0, everyone)
        queue = [(-bounds.max(initial=-np.inf), 0, everyone, bounds)]
        while queue:
            _, node, of, bounds = heapq.heappop(queue)
            admitted = bounds >= np.maximum(floor[of], best_scores[of, -1])
            of = of[admitted]
            if not len(of):
                continue
            _, _, children, rows = self.nodes[node]
            if children:
                for child in children:
                    bounds = bound(child, of)
                    heapq.heappush(queue, (-bounds.max(), child, of, bounds))
                continue
            for part in np.array_split(of, math.ceil(len(of) / 1024)):
                scores = queries[part] @ self.vectors[rows].T
                scores[own[part][:, None] == ids[rows][None, :]] = -np.inf
                scores[scores < floor[part][:, None]] = -np.inf
                all_scores = np.concatenate([best_scores[part], scores], axis=1)
                all_ids = np.concatenate([best_ids[part], np.broadcast_to(ids[rows], scores.shape)], axis=1)
                order = np.lexsort([all_ids, -all_scores], axis=1)[:, :k]
                best_scores[part] = np.take_along_axis(all_scores, order, 1)
                best_ids[part] = np.take_along_axis(all_ids, order, 1)
        query, rank = np.nonzero(best_scores > -np.inf)
        return query, best_ids[query, rank], best_scores[query, rank]


def _search(k: int):
    def run(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        # beyond k + 1 equal vectors, only the smallest ids can be in a result
        shard = shard.sort_values("vec_id")
        vectors = np.stack(shard["vector"].to_numpy()).astype(float)
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        kept = (pd.Series(same.ravel()).groupby(same.ravel()).cumcount() <= k).to_numpy()
        ids = shard["vec_id"].to_numpy()[kept]
        tree = BallTree(vectors[kept])
        queries = np.stack(block["vector"].to_numpy()).astype(float)
        own = block["query_id"].to_numpy()
        query, found, scores = tree.search(ids, queries, own, block["floor"].to_numpy(float), k)
        return pd.DataFrame({"query_id": own[query], "vec_id": found, "score": scores})

    return run


def finite(vectors: DataFrame, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Rows with an id and a vector of numbers only: ``vec_id`` and ``vector``, as doubles."""
    whole = F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf"))
    )
    rows = vectors.where(F.col(id).isNotNull() & whole & (F.size(vector) > 0))
    return rows.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have an id and a vector; vectors that are null, empty or hold a
    null or non-finite number take no part. Only vectors as long as the query are compared with it. A query's own id is no result. Rows
    that repeat an id and vector count once. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    """
    candidates = finite(vectors, id, vector).distinct().checkpoint()
    asked = finite(queries, id, vector).withColumnRenamed("vec_id", "query_id").distinct().checkpoint()
    shards = max(1, math.ceil(candidates.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / BLOCK_ROWS))
    candidates = candidates.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    result = "query_id long, vec_id long, score double"

    def search(shard_rows: DataFrame, block_rows: DataFrame) -> DataFrame:
        keys = ["shard", "block", F.size("vector").alias("length")]
        left = shard_rows.withColumn("block", every_block).groupBy(*keys)
        return left.cogroup(block_rows.groupBy(*keys)).applyInPandas(_search(k), result)

    nothing = F.lit(float("-inf"))
    pilot = search(candidates.where("shard = 0"), asked.withColumns({"shard": F.lit(0), "floor": nothing})).checkpoint()
    if shards > 1:
        floors = pilot.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        known = asked.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", nothing))
        known = known.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1))))
        pilot = pilot.unionByName(search(candidates.where("shard > 0"), known))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pilot.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
