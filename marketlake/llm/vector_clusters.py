"""Vector clustering around centroids, with a vector-approximation file.

Beside each vector stands the cell of every component, a number of a few bits.
For each centroid, lookup tables give the least and greatest squared distance to
any point of a cell; their sums over all components enclose the distance to the
vector.  A centroid whose interval lies wholly above another's is out.  Only
where intervals overlap is the full vector compared.  All arithmetic is on
integers, so no rounding can change a cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.vectors import LIMIT, first_vectors, integer_vectors, packed, summed, unpacked
from marketlake.operators.keys import materialize

#: Cells of a component; two cell numbers fit in a byte.
CELLS = 16
#: Vectors, at most, that the edges of cells are taken from.
SAMPLE = 1_000
#: Vectors that are compared at once.
ROWS = 1_000


def cell_edges(sample: np.ndarray) -> np.ndarray:
    """First value of each cell and one past the last (component, ``CELLS`` + 1).

    Inner cells hold equal shares of ``sample``.  The two outer ones hold
    whatever lies beyond it; their width leaves no interval narrow, so vectors
    with such components are always compared in full.
    """
    inner = np.quantile(sample, np.linspace(0, 1, CELLS - 1), axis=0, method="lower").T
    inner[:, -1] += 1
    outer = np.full((len(inner), 1), LIMIT)
    return np.hstack((-outer, inner, outer)).astype(np.int64)


def cells_of(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The cells of all components, two in a byte."""
    found = np.zeros((len(vectors), len(edges) + len(edges) % 2), np.uint8)
    for k, steps in enumerate(edges):
        found[:, k] = np.searchsorted(steps[1:-1], vectors[:, k], "right")
    return found[:, ::2] | found[:, 1::2] << 4


def distance_tables(centroids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distances (pair of components, byte of two cells, centroid)."""
    low, high = edges[:, :-1, None], np.maximum(edges[:, :-1], edges[:, 1:] - 1)[..., None]
    at = centroids.T[:, None, :]
    tables = []
    for away in (np.maximum(np.maximum(low - at, at - high), 0), np.maximum(np.abs(low - at), np.abs(high - at))):
        square = away ** 2
        if len(square) % 2:
            square = np.concatenate((square, np.zeros_like(square[:1])))
        tables.append((square[1::2, :, None, :] + square[::2, None, :, :]).reshape(len(square) // 2, CELLS * CELLS, -1))
    return tables[0], tables[1]


def nearest_centroids(vectors: np.ndarray, cells: np.ndarray, centroids: np.ndarray,
                      tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the lowest) to each vector, and which vectors were compared in full."""
    pairs = np.arange(cells.shape[1])
    low, high = (table[pairs, cells].sum(axis=1) for table in tables)
    possible = low <= high.min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    unclear = np.flatnonzero(possible.sum(axis=1) > 1)
    rows, numbers = np.nonzero(possible[unclear])
    distances = np.full((len(unclear), len(centroids)), np.iinfo(np.int64).max)
    distances[rows, numbers] = ((vectors[unclear[rows]] - centroids[numbers]) ** 2).sum(axis=1)
    found[unclear] = distances.argmin(axis=1)
    return found, unclear


def _clustered(batches: Iterator[pa.RecordBatch], centroids: np.ndarray,
               edges: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch with its vectors and their clusters."""
    tables = distance_tables(centroids, edges)
    for whole in batches:
        for first in range(0, whole.num_rows, ROWS):
            batch = whole.slice(first, ROWS)
            vectors = unpacked(batch.column("v"), np.int32).astype(np.int64)
            yield batch, vectors, nearest_centroids(vectors, unpacked(batch.column("cells"), np.uint8), centroids, tables)[0]


def fit_centroids(vectors: DataFrame, centroids: np.ndarray, edges: np.ndarray, rounds: int) -> np.ndarray:
    """Move ``centroids`` to the mean of their vectors (``v``, ``cells``) ``rounds`` times; empty ones stay."""
    for _ in range(rounds):
        def totals(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> np.ndarray | None:
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, rows, clusters in _clustered(batches, centroids, edges):
                counts += np.bincount(clusters, minlength=len(counts))
                for k in range(len(counts)):
                    sums[k] += rows[clusters == k].sum(axis=0)
            return np.concatenate((counts, sums.ravel())) if counts.any() else None

        found = summed(vectors.select("v", "cells"), totals)
        counts, sums = found[:len(centroids), None], found[len(centroids):].reshape(centroids.shape)
        centroids = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
    return centroids


def hashed_order(vec_id: str = "vec_id", seed: int = 3) -> Column:
    """An order of ids that has nothing to do with their values."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col(vec_id).cast("string")), 256)


def clustered_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024,
                      dimensions: int = 64) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for ``vectors`` (``vec_id``, ``embedding``).

    ``distance`` is squared; the two inertias are its sums over the cluster and
    over everything.  Rows without a usable vector are left out (see
    :func:`~marketlake.llm.vectors.integer_vectors`).  Clusters start from the
    vectors that come first in :func:`hashed_order`, those without a ``vec_id``
    last; with fewer vectors there are fewer clusters.
    """
    spark = vectors.sparkSession
    numbers = integer_vectors(vectors.select("vec_id", "embedding"), scale, dimensions)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    sample = first_vectors(numbers, hashed_order(), max(clusters, SAMPLE)).reshape(-1, dimensions)
    edges = cell_edges(sample) if len(sample) else np.zeros((dimensions, CELLS + 1), np.int64)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = packed(cells_of(unpacked(batch.column("v"), np.int32), edges))
                yield pa.RecordBatch.from_arrays([*batch.columns, cells], [*batch.schema.names, "cells"])

    numbers = materialize(numbers.mapInArrow(approximate, f"vec_id {kind}, v binary, cells binary"), "approximated-vectors")
    centroids = fit_centroids(numbers, sample[:clusters], edges, rounds) if len(sample) else sample

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, found in _clustered(batches, centroids, edges):
            distances = ((rows - centroids[found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distances)],
                                             ["vec_id", "cluster", "distance"])

    assigned = materialize(numbers.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clustered-vectors")
    sums = assigned.groupBy("cluster").agg(F.sum("distance")).collect()
    total = sum(s for _, s in sums)
    about = spark.createDataFrame(
        [(k, s, total, hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()) for k, s in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
