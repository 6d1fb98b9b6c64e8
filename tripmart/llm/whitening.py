"""Whitening of embeddings by their leading principal components.

The number, sums and centred products of all vectors are added up in the
tasks that read them and merged in a tree; only matrices as wide as a vector
reach Spark's driver, where ``feast`` takes the components from the
covariance. Entries are first put on a grid of integers, so sums are exact
and equal for every partitioning.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.feast import largest_eigenpairs
from tripmart.llm.vectors import matrix

STEPS, OFFSET = 1024, 100_000  # an entry c lies on the grid at floor(STEPS * c) + OFFSET
SMALLEST = 1e-11  # share of all variance below which a component is rounding noise


def on_grid(values: np.ndarray) -> np.ndarray:
    return np.floor(STEPS * values).astype(np.int64) + OFFSET


@dataclass
class Whitening:
    """Mean and components of ``n`` vectors; ``axes`` holds a unit vector in each column."""

    width: int
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray  # each component's share of all variance
    identity_error: float = 0.0  # largest entry of the whitened vectors' covariance, less the identity

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.axes / np.sqrt(self.variances)


def _sum_over(vectors: DataFrame, width: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | int:
    """``of_rows`` of each batch of grid vectors, summed over the table (0 if it has no rows)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_rows(on_grid(matrix(batch, width)[1])) for batch in batches)
        yield pa.record_batch({"total": pa.array([pickle.dumps(total)], pa.binary())})

    parts = vectors.mapInArrow(run, "total binary").rdd.map(lambda row: pickle.loads(row.total))
    return parts.treeAggregate(0, np.add, np.add, 3)


def fit_whitening(vectors: DataFrame, width: int, components: int = 8) -> Whitening:
    """Up to ``components`` principal components of ``vectors`` (see ``vector_rows``).

    There are fewer if the vectors vary in fewer directions, none for a
    single vector, equal vectors or an empty table.
    """
    first = _sum_over(vectors, width, lambda x: np.append(x.sum(axis=0), len(x)))
    if not np.any(first):
        return Whitening(width, 0, np.zeros(width), np.empty((width, 0)), np.empty(0), np.empty(0))
    sums, n = first[:-1], int(first[-1])
    centre = np.round(sums / n)  # an integer, so that the products below are exact

    def products(x: np.ndarray) -> np.ndarray:
        return (x - centre).T @ (x - centre)

    rest = (sums - n * centre) / n
    covariance = _sum_over(vectors, width, products) / n - np.outer(rest, rest)
    trace = np.trace(covariance)
    variances, axes = largest_eigenpairs(covariance, components)
    real = variances > SMALLEST * trace
    model = Whitening(width, n, sums, axes[:, real], variances[real], variances[real] / (trace or 1))

    def moments(x: np.ndarray) -> np.ndarray:
        y = model.apply(x)
        return np.vstack([y.T @ y, y.sum(axis=0)])

    if real.any():
        found = _sum_over(vectors, width, moments) / n
        error = found[:-1] - np.outer(found[-1], found[-1]) - np.eye(real.sum())
        model.identity_error = float(np.abs(error).max())
    return model


def squared_deviation(x: np.ndarray, sums: np.ndarray, n: int) -> list[int]:
    """The sum over dimensions of (n * x - sums)^2 for every vector, exactly.

    Each difference is cut into a high part and 20 low bits, whose products fit in 64 bits.
    """
    high, low = np.divmod(n * x - sums, 1 << 20)
    parts = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))
    return [(a << 40) + (b << 21) + c for a, b, c in zip(*(p.tolist() for p in parts))]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``component`` (from 1), ``deviation`` and ``whitened`` of every vector.

    Repeated rows are whitened each; rows with a null id keep it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = matrix(batch, model.width)
            x, k = on_grid(values), len(model.variances)
            rows = pa.array(np.repeat(np.arange(len(x)), k))
            deviation = pa.array(squared_deviation(x, model.sums, model.n), pa.decimal128(38, 0))
            yield pa.record_batch({
                "vec_id": ids.take(rows), "component": pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                "deviation": deviation.take(rows), "whitened": pa.array(model.apply(x).ravel())})

    return vectors.mapInArrow(run, "vec_id long, component int, deviation decimal(38,0), whitened double")
