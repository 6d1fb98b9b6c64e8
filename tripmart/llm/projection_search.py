"""Nearest neighbours by inner product, found through low-dimensional projections.

Vectors are projected onto a few random directions drawn from a 2-stable
(normal) distribution, and each batch of projected vectors is arranged in a
kd-tree. A query takes up the leaves of a tree in the order of their distance
in the projection and verifies their vectors exactly. A squared projected
distance is the true one times a chi-square variable. So the search can stop
as soon as a vector nearer than the worst neighbour found so far would, with
the wanted probability, have been projected nearer than the next leaf.

A further coordinate gives all vectors of a batch the same length. The nearest
ones are then those with the largest inner product.

Every task searches its own vectors for all queries of a block, which is sent
to the executors; the table is read once for every QUERY_ROWS queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import written
from tripmart.llm.vectors import matrix

DIRECTIONS = 8  # of the projection; an even number
LEAF_ROWS = 512
CONFIDENCE = 0.97  # least probability with which each true neighbour is verified
QUERY_ROWS = 20_000
NOISE = 1e-12  # relative difference that the order of summation can make
NO_ROW = np.iinfo(np.int64).max


def chi_square_quantile(probability: float, freedom: int) -> float:
    """The value that a chi-square variable with an even ``freedom`` stays below with ``probability``."""
    low, high = 0.0, 1000.0 * freedom
    while high - low > 1e-9 * high:
        x = (low + high) / 4
        above = math.exp(-x) * sum(x**k / math.factorial(k) for k in range(freedom // 2))
        low, high = (2 * x, high) if above > 1 - probability else (low, 2 * x)
    return high


def tree_leaves(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """The row numbers in each leaf of a kd-tree; equal points can be split too."""
    leaves, open_parts = [], [np.arange(len(points))]
    while open_parts:
        part = open_parts.pop()
        if len(part) <= leaf_rows:
            leaves.append(part)
            continue
        axis = np.ptp(points[part], axis=0).argmax()
        order = part[np.argpartition(points[part, axis], len(part) // 2)]
        open_parts += [order[:len(part) // 2], order[len(part) // 2:]]
    return leaves


class Search:
    """The best ``k`` neighbours so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.directions = np.random.default_rng(0).standard_normal((queries.shape[1] + 1, DIRECTIONS))
        self.projected = queries @ self.directions[:-1]
        self.squares = (queries * queries).sum(axis=1)
        self.found = np.full((len(ids), k), NO_ROW)
        self.scores = np.full((len(ids), k), -np.inf)
        self.reach = chi_square_quantile(CONFIDENCE, DIRECTIONS)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search one batch of candidates."""
        squares = (vectors * vectors).sum(axis=1)
        longest = squares.max()
        lift = np.sqrt(longest - squares)
        points = vectors @ self.directions[:-1] + lift[:, None] * self.directions[-1]
        leaves = tree_leaves(points)
        gaps = np.empty((len(self.ids), len(leaves)))
        for at, leaf in enumerate(leaves):
            low, high = points[leaf].min(axis=0), points[leaf].max(axis=0)
            gaps[:, at] = (np.maximum(0, np.maximum(low - self.projected, self.projected - high)) ** 2).sum(axis=1)
        order, everyone = np.argsort(gaps, axis=1), np.arange(len(self.ids))
        spare = NOISE * (self.squares + longest)
        for step in range(len(leaves)):
            leaf = order[:, step]
            distance = np.maximum(0, self.squares + longest - 2 * self.scores[:, -1])
            going = everyone[gaps[everyone, leaf] <= self.reach * (distance + spare)]
            if not len(going):
                break
            self._keep([self._verify(going[leaf[going] == at], ids[leaves[at]], vectors[leaves[at]])
                        for at in np.unique(leaf[going])])

    def _verify(self, going: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> tuple:
        """(query, id, score) of candidates that may be among the best ``k``, equal ones included."""
        scores = self.queries[going] @ vectors.T
        scores[self.ids[going][:, None] == ids] = -np.inf
        least = self.scores[going, -1]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
        noise = NOISE * (self.squares[going] + (vectors * vectors).sum(axis=1).max())
        query, row = np.nonzero((scores >= (least - noise)[:, None]) & (scores > -np.inf))
        query = going[query]
        # Summed one by one in the same order, so that equal vectors have equal scores.
        exact = [(self.queries[query[at:at + 50_000]] * vectors[row[at:at + 50_000]]).sum(axis=1)
                 for at in range(0, len(row), 50_000)]
        return query, ids[row], np.concatenate([np.empty(0), *exact])

    def _keep(self, hits: list[tuple]) -> None:
        query, ids, scores = (np.concatenate(part) for part in zip(*hits))
        changed = np.unique(query)
        query = np.concatenate([query, np.repeat(changed, self.k)])
        ids = np.concatenate([ids, self.found[changed].ravel()])
        scores = np.concatenate([scores, self.scores[changed].ravel()])
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.found[query[best], rank[best]] = ids[order][best]
        self.scores[query[best], rank[best]] = scores[order][best]


def nearest(vectors: DataFrame, width: int, queries: DataFrame, k: int = 20,
            query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    ``vectors`` and ``queries`` hold ``vec_id`` and ``vector`` (see
    ``vector_rows``). Vectors of zeros, with missing or infinite entries or
    without an id take no part. No vector with the query's own id is its
    neighbour. Of several queries with one id, the greatest vector asks;
    several candidates with one id are listed each. Ties go to the smaller id.
    """
    asked = queries.filter("vec_id is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    blocks = max(1, math.ceil(asked.count() / query_rows))
    if blocks == 1:
        return _ranked(_search(vectors, width, asked, k))
    asked = written(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "queries")
    found = [written(_search(vectors, width, asked.filter(F.col("block") == b), k), "neighbours")
             for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return _ranked(out)


def _usable(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids, values = matrix(batch, width)
    kept = ids.is_valid().to_numpy(zero_copy_only=False) & values.any(axis=1)
    return ids.filter(pa.array(kept)).to_numpy(), values[kept]


def _search(vectors: DataFrame, width: int, asked: DataFrame, k: int) -> DataFrame:
    """``query_id`` and its ``best`` neighbours of one block of queries."""
    table = asked.select("vec_id", "vector").toArrow().combine_chunks()
    parts = [_usable(batch, width) for batch in table.to_batches()] if width else []
    ids = np.concatenate([np.empty(0, np.int64), *(p[0] for p in parts)])
    block = vectors.sparkSession.sparkContext.broadcast((ids, np.concatenate([np.empty((0, width)),
                                                                              *(p[1] for p in parts)])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*block.value, k)
        for batch in batches:
            candidates = _usable(batch, width)
            if len(candidates[0]) and len(search.ids):
                search.add(*candidates)
        query, rank = np.nonzero(search.scores > -np.inf)
        ends = np.searchsorted(query, np.arange(len(search.ids) + 1)).astype(np.int32)
        yield pa.record_batch({"query_id": pa.array(search.ids, pa.int64())} | {
            name: pa.ListArray.from_arrays(pa.array(ends), pa.array(of[query, rank]))
            for name, of in (("ids", search.found), ("scores", search.scores))})

    found = vectors.mapInArrow(run, "query_id long, ids array<long>, scores array<double>")
    # Descending order of the inverted id puts the smaller of two tied ids first.
    pairs = F.transform(F.arrays_zip("ids", "scores"), lambda x: F.struct(
        x["scores"].alias("score"), F.bitwise_not(x["ids"]).alias("inverted")))
    merged = F.sort_array(F.flatten(F.collect_list(pairs)), asc=False)
    return found.groupBy("query_id").agg(F.slice(merged, 1, k).alias("best"))


def _ranked(found: DataFrame) -> DataFrame:
    rows = found.select("query_id", F.posexplode("best").alias("at", "hit"))
    return rows.select("query_id", (F.col("at") + 1).alias("rank"),
                       F.bitwise_not("hit.inverted").alias("vec_id"), "hit.score")
