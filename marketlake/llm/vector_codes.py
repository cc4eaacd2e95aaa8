"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted to all vectors in rounds of assigning parts to their nearest
entry and moving entries to the mean of their parts.  Nearest entries are found
with a geometric near-neighbour access tree: split points divide the entries of a
node, and for every split point and child the tree stores the range of distances
between them.  By the triangle inequality, a part whose distance to a split
point lies too far outside such a range has no nearest entry in that child.  A
child is passed over only if it is strictly worse, with a margin for rounding;
entries are compared by exact integer distances, so ties go to the lower number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.vectors import first_vectors, integer_vectors, summed, unpacked
from marketlake.operators.keys import materialize

SPLIT_POINTS = 4
#: Relative error that square roots and their sums stay within, with a wide margin.
ROUNDING = 1e-9


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and those of ``b``."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


@dataclass
class Node:
    """Split points, subtrees of the other entries, and distance ranges between them (split point x subtree)."""

    numbers: np.ndarray
    points: np.ndarray
    children: list[Node]
    nearest: np.ndarray
    farthest: np.ndarray


def build_tree(entries: np.ndarray, numbers: np.ndarray) -> Node:
    """A tree over ``entries[numbers]``; split points lie far from one another."""
    points = entries[numbers]
    chosen = [0]
    away = _squared(points, points[:1])[:, 0]
    while len(chosen) < min(SPLIT_POINTS, len(numbers)):
        away[chosen] = -1
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _squared(points, points[chosen[-1:]])[:, 0])
    chosen = np.sort(chosen)
    rest = np.setdiff1d(np.arange(len(numbers)), chosen)
    squares = _squared(points[rest], points[chosen])
    groups = [np.flatnonzero(squares.argmin(axis=1) == k) for k in range(len(chosen))] if len(rest) else []
    groups = [g for g in groups if len(g)]
    ranges = [np.sqrt(squares[g]) for g in groups]
    return Node(numbers[chosen], points[chosen], [build_tree(entries, numbers[rest[g]]) for g in groups],
                np.array([r.min(axis=0) for r in ranges]).T, np.array([r.max(axis=0) for r in ranges]).T)


def _search(node: Node, parts: np.ndarray, rows: np.ndarray, best: np.ndarray, error: np.ndarray) -> None:
    squares = _squared(parts[rows], node.points)
    at = squares.argmin(axis=1)
    least, number = squares[np.arange(len(rows)), at], node.numbers[at]
    better = (least < error[rows]) | ((least == error[rows]) & (number < best[rows]))
    best[rows[better]], error[rows[better]] = number[better], least[better]
    away = np.sqrt(squares)
    for k, child in enumerate(node.children):
        reach = np.sqrt(error[rows])[:, None]
        slack = ROUNDING * (away + reach + node.farthest[:, k])
        worse = (away - reach > node.farthest[:, k] + slack) | (away + reach < node.nearest[:, k] - slack)
        left = rows[~worse.any(axis=1)]
        if len(left):
            _search(child, parts, left, best, error)


def nearest_entries(parts: np.ndarray, tree: Node) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry to each part (ties: the lowest) and the squared distance to it."""
    best, error = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), np.iinfo(np.int64).max)
    _search(tree, parts, np.arange(len(parts)), best, error)
    return best, error


def _coded(batches: Iterator[pa.RecordBatch], trees: list[Node]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch with its parts (part, row, place), their entries and squared distances (part, row)."""
    for whole in batches:
        for first in range(0, whole.num_rows, 5_000):
            batch = whole.slice(first, 5_000)
            parts = np.stack(np.split(unpacked(batch.column("v"), np.int32).astype(np.int64), len(trees), axis=1))
            found = [nearest_entries(p, tree) for p, tree in zip(parts, trees)]
            yield batch, parts, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, place) for integer ``vectors`` (``vec_id``, ``v``).

    They start as the vectors with the smallest ids.  An entry that is nearest
    to no part stays where it is.
    """
    start = first_vectors(vectors, F.col("vec_id"), entries)
    if not len(start):
        return np.zeros((parts, 0, 0), np.int64)
    books = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        trees = [build_tree(book, np.arange(len(book))) for book in books]

        def totals(batches: Iterator[pa.RecordBatch], trees: list[Node] = trees, shape: tuple = books.shape) -> np.ndarray | None:
            sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
            for _, rows, numbers, _ in _coded(batches, trees):
                for k in range(shape[0]):
                    np.add.at(sums[k], numbers[k], rows[k])
                    counts[k] += np.bincount(numbers[k], minlength=shape[1])
            return np.concatenate((counts.ravel(), sums.ravel())) if counts.any() else None

        found = summed(vectors.select("v"), totals)
        counts, sums = found[:books[..., 0].size].reshape(books.shape[:2]), found[books[..., 0].size:].reshape(books.shape)
        books = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
    return books


def compressed_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                       dimensions: int = 64) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for ``vectors`` (``vec_id``, ``embedding``, ``label``).

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance between a vector and what its code stands for, and ``label_error``
    its sum over equal labels, nulls together.  Rows without a usable vector are
    left out (see :func:`~marketlake.llm.vectors.integer_vectors`); repeated rows
    are coded each, and a null ``vec_id`` comes last among the first entries.
    """
    numbers = materialize(integer_vectors(vectors.select("vec_id", "label", "embedding"), scale, dimensions), "integer-vectors")
    books = fit_codebooks(numbers, parts, entries, rounds)
    trees = [build_tree(book, np.arange(len(book))) for book in books if len(book)]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found, errors in _coded(batches, trees):
            texts = [row.tobytes().hex() for row in found.astype(np.uint8).T]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(texts), pa.array(errors.sum(axis=0))],
                                             ["vec_id", "label", "code", "error"])

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    coded = materialize(numbers.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "coded-vectors")
    sums = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
