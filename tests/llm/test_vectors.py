"""Vector compression and clustering against plain recomputations."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from marketlake.llm.vector_clusters import CELLS, cell_edges, cells_of, clustered_vectors, distance_tables, nearest_centroids
from marketlake.llm.vector_codes import build_tree, compressed_vectors, nearest_entries
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int, v string, cells int"


def made_up(dims: int = 64) -> list[tuple]:
    """Vectors made up for the test: close groups, exact ties, copies, outliers and unusable rows."""
    random = np.random.default_rng(1)
    centres = random.normal(0, 0.2, (6, dims))
    rows = [(centres[k % 6] + random.normal(0, 0.05, dims)).astype(np.float32).tolist() for k in range(300)]
    rows += [[0.25] * dims] * 40 + [[k * 0.125] * dims for k in range(-4, 5)] + [[100.0] + [0.0] * (dims - 1)]
    bad = [None, [], [0.1] * (dims - 1), [None] + [0.1] * (dims - 1), [math.nan] * dims, [math.inf] + [0.0] * (dims - 1)]
    return [(7 * k % 1009, r, None if k % 5 == 0 else k % 3, "x", k) for k, r in enumerate(rows + bad)]


def kept(rows: list[tuple], scale: int, dims: int = 64) -> list[tuple]:
    return [(r[0], [math.floor(scale * float(np.float32(x))) for x in r[1]], r[2]) for r in rows
            if r[1] is not None and len(r[1]) == dims and all(x is not None and math.isfinite(x) for x in r[1])]


def nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squares = np.stack([((part - e) ** 2).sum(axis=1) for e in entries], 1)
    return squares.argmin(axis=1), squares.min(axis=1)


def moved(part: np.ndarray, entries: np.ndarray, found: np.ndarray) -> np.ndarray:
    return np.array([part[found == k].sum(axis=0) // (found == k).sum() if (found == k).any() else e for k, e in enumerate(entries)])


def digest(values) -> str:
    return hashlib.sha256(",".join(map(str, np.ravel(values).tolist())).encode()).hexdigest()


def expected_codes(rows: list[tuple]) -> list[tuple]:
    rows = sorted(kept(rows, 4096))
    whole = np.array([r[1] for r in rows])
    codes, errors, books = [], 0, []
    for part in np.split(whole, 8, axis=1):
        entries = part[:16]
        for _ in range(6):
            entries = moved(part, entries, nearest(part, entries)[0])
        found, error = nearest(part, entries)
        codes.append(found)
        errors = errors + error
        books.append(entries)
    per_label: dict = {}
    for r, e in zip(rows, errors.tolist()):
        per_label[r[2]] = per_label.get(r[2], 0) + e
    return [(r[0], "".join(f"{c:02x}" for c in code), e, per_label[r[2]], digest(books))
            for r, code, e in zip(rows, np.array(codes).T, errors.tolist())]


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    rows = sorted(kept(rows, 1024), key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    whole = np.array([r[1] for r in rows])
    centroids = whole[:8]
    for _ in range(10):
        centroids = moved(whole, centroids, nearest(whole, centroids)[0])
    found, away = nearest(whole, centroids)
    return [(r[0], k, d, int(away[found == k].sum()), int(away.sum()), digest(centroids[k]))
            for r, k, d in zip(rows, found.tolist(), away.tolist())]


@pytest.mark.parametrize("job, expected", [(compressed_vectors, expected_codes), (clustered_vectors, expected_clusters)])
def test_equals_plain_recomputation(spark, job, expected):
    rows = made_up()
    assert sorted(map(tuple, job(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect())) == sorted(expected(rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, expected", [(compressed_vectors, expected_codes), (clustered_vectors, expected_clusters)])
def test_equals_plain_recomputation_on_stored_vectors(spark, job, expected, folder):
    vectors = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet")
    rows = [tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, job(vectors).collect())) == sorted(expected(rows))


@pytest.mark.parametrize("job", [compressed_vectors, clustered_vectors])
def test_few_or_no_vectors(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, [0.5] * 64, None, "", 0), (1, [0.5] * 64, None, "", 0), (None, [0.5] * 64, None, "", 0), (2, None, 1, "", 0)]
    found = job(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["vec_id"] or 0 for r in found)) == [0, 1, 1]


def test_tree_finds_lowest_nearest_entry():
    random = np.random.default_rng(2)
    for size in (1, 3, 16, 200):
        entries = random.integers(-9, 9, (size, 3))  # a small range gives many equal distances
        parts = random.integers(-12, 12, (2_000, 3))
        found, error = nearest_entries(parts, build_tree(entries, np.arange(size)))
        want, least = nearest(parts, entries)
        assert (found == want).all() and (error == least).all()


@pytest.mark.parametrize("dims", [5, 64])
def test_intervals_enclose_distances_and_spare_full_vectors(dims):
    random = np.random.default_rng(3)
    centroids = random.integers(-400, 400, (6, dims))
    vectors = centroids[random.integers(0, 6, 3_000)] + random.integers(-60, 60, (3_000, dims))
    vectors[0] = 50_000  # beyond the sample that the cells come from
    edges = cell_edges(vectors[1:500])
    assert edges.shape == (dims, CELLS + 1)
    cells, tables = cells_of(vectors, edges), distance_tables(centroids, edges)
    squares = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    low, high = (t[np.arange(cells.shape[1]), cells].sum(axis=1) for t in tables)
    assert (low <= squares).all() and (squares <= high).all()
    found, in_full = nearest_centroids(vectors, cells, centroids, tables)
    assert (found == squares.argmin(axis=1)).all()
    assert 0 in in_full and len(in_full) < 1_500
