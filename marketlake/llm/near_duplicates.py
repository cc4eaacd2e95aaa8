"""Near-duplicate documents: min-hash bands, then sequential Bayesian verification.

A document is the set of its word shingles.  Documents with equal sets are one
from the start.  The others meet through bands of their min-hash signatures.
The signatures of a candidate pair are then compared in batches: after each one,
the pair is dropped if the probability that its similarity reaches the threshold,
given the equal values so far and a uniform prior, is below the chosen miss
probability.  Pairs that survive are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.clusters import candidate_clusters, verified_links
from marketlake.llm.columns import keep_columns
from marketlake.llm.text import bands, min_hashes, mix, text_chunks, word_hashes, word_shingles
from marketlake.operators.graph import connected_components
from marketlake.operators.keys import materialize

HASHES = 100
BAND_ROWS = 5
#: Signature values compared before each decision.
BATCH = 20
MISS_PROBABILITY = 1e-6


def pruning_bounds(percent: int, miss: float = MISS_PROBABILITY, batch: int = BATCH, total: int = HASHES) -> list[tuple[int, int]]:
    """``(n, m)``: with fewer than ``m`` of ``n`` equal values, a similarity of ``percent`` has a posterior under ``miss``.

    After m of n equal values and a uniform prior, the similarity has the
    distribution Beta(m + 1, n - m + 1); its upper tail is a binomial sum.
    """
    t, steps = percent / 100, []
    for n in range(batch, total + 1, batch):
        tail, m = (1 - t) ** (n + 1), 0
        while tail < miss and m < n:
            m += 1
            tail += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        steps.append((n, m))
    return steps


def _shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_chunks(column):
        values, sizes = word_shingles(*word_hashes(data, offsets), width)
        yield from map(np.unique, np.split(values, np.cumsum(sizes)[:-1]))


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Min-hashes of each set; those of empty sets are 0."""
    found = np.zeros((len(sets), HASHES), np.uint64)
    sizes = np.array([len(s) for s in sets], np.int64)
    if sizes.any():
        found[sizes > 0] = min_hashes(np.concatenate(sets), sizes[sizes > 0], HASHES)
    return found


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1_000):
                batch = whole.slice(first, 1_000)
                sets = list(_shingle_sets(batch.column(1), width))
                keys = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
                found = bands(_signatures(sets), BAND_ROWS)
                yield pa.RecordBatch.from_arrays([
                    batch.column(2), batch.column(0).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                    pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())],
                    ["_row", "doc_id", "n_shingles", "key", "key2", "bands"])

    return docs.select("doc_id", "text", "_row").mapInArrow(
        sketch, "_row long, doc_id long, n_shingles long, key long, key2 long, bands array<int>")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for each row, written so that the numbers stay the same."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _groups(docs: DataFrame, width: int, percent: int, miss: float) -> DataFrame:
    """:func:`near_duplicate_groups` of numbered ``docs``, with ``_row``."""
    sketches = materialize(_sketches(docs, width), "sketches")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    distinct = materialize(sketches.where("n_shingles > 0").groupBy("n_shingles", "key", "key2").agg(
        F.min("_row").alias("id"), F.min(place).alias("place"), F.first("bands").alias("bands")), "distinct")

    def prepare(column: pa.Array) -> list[tuple[list[np.ndarray], np.ndarray]]:
        sets = list(_shingle_sets(column, width))
        return [(sets, _signatures(sets).astype(np.uint16))]

    links = verified_links(docs.select(F.col("_row").alias("id"), "text"), candidate_clusters(distinct),
                           prepare, percent, pruning_bounds(percent, miss))
    groups = connected_components(links, "a", "b")
    linked = distinct.drop("bands").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    first = linked.groupBy("component").agg(F.min("place").alias("first"))
    return (sketches.drop("bands").join(linked.join(first, "component").drop("id", "place", "component"),
                                        ["n_shingles", "key", "key2"], "left")
            .select("_row", "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
                    F.coalesce(F.col("_row") == F.col("first._row"), F.lit(True)).alias("kept")))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          miss: float = MISS_PROBABILITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id`` integer, ``text``).

    Two documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the
    smallest id that links lead to, null if no document there has one.  Exactly
    one row of each group is kept: one with the smallest id, or one without an id
    if there is no other.  A text with fewer words is one shingle; a null text or
    one without words is linked with nothing.
    """
    return _groups(_numbered(docs.select("doc_id", "text")), width, percent, miss).drop("_row")


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group; null texts and those without words stay."""
    def distinct(docs: DataFrame) -> DataFrame:
        docs = _numbered(docs)
        gone = _groups(docs, width, percent, MISS_PROBABILITY).where("NOT kept").select("_row")
        return docs.join(gone, "_row", "left_anti").drop("_row")

    return keep_columns(docs, distinct)
