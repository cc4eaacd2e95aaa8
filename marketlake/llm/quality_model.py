"""Quality classifier: hashed word n-grams, logistic regression, follow-the-regularised-leader.

A text becomes a sparse vector: every word and every pair of neighbouring words
is hashed to one of ``2**BITS`` places; all pairs of a word and itself share a
place, so that repetition is seen whatever the word.  Runs of letters or digits are words,
and so are runs of other visible characters, so that markup and decoration
count too.  The model is fitted on a bounded sample of labelled rows and then
scores every text as a sparse dot product, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlake.llm.text import LOWER, WHITE_SPACE, RangeHash, runs, text_chunks

BITS = 18
#: Rows with both a text and a label that the model is fitted on, at most (about).
TRAINING_ROWS = 12_000

_SAME = np.uint64(0x1234567890ABCDEF)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words and word pairs, row by row, and their number per row."""
    letters, marks = runs(_LETTER[data], offsets), runs(~_LETTER[data] & ~WHITE_SPACE[data], offsets)
    starts = np.concatenate((letters[0], marks[0]))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.concatenate((letters[1], marks[1]))[order]
    words = RangeHash(LOWER[data])(starts, ends)
    counts = letters[2] + marks[2]
    pairs = np.empty_like(words)
    pairs[:-1] = words[:-1] * np.uint64(3) + words[1:] * np.uint64(0x9E3779B97F4A7C15)
    pairs[:-1][words[:-1] == words[1:]] = _SAME
    if len(words):
        last = np.cumsum(counts)[counts > 0] - 1
        pairs[last] = words[last] * np.uint64(3)
    both = np.stack((words, pairs), 1).ravel() >> np.uint64(64 - BITS)
    return both.astype(np.int64), counts * 2


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column("text")):
            places, counts = _features(data, offsets)
            parts = [np.unique(x, return_counts=True) for x in np.split(places, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([
                batch.column("label").slice(row, end - row),
                pa.array([x[0].astype(np.int32).tobytes() for x in parts], pa.binary()),
                pa.array([x[1].astype(np.int32).tobytes() for x in parts], pa.binary())], ["label", "places", "counts"])


def fit(examples: DataFrame, max_rows: int = TRAINING_ROWS, passes: int = 3, alpha: float = 0.5,
        beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights fitted to ``examples`` (``id``, ``text``, ``label`` 0 or 1); the last weight is the bias.

    Rows without a text or label are skipped.  When there are more than
    ``max_rows`` examples, those with the smallest hashed ids are taken, about
    ``max_rows`` of them; only their sparse vectors reach the driver.
    """
    examples = examples.where("text IS NOT NULL AND label IN (0, 1)")
    total = examples.count()
    if total > max_rows:
        share = int(max_rows / total * 1_000_000)
        examples = examples.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)
    rows = (examples.select("text", F.col("label").cast("int").alias("label"))
            .mapInArrow(_vectors, "label int, places binary, counts binary").toArrow().to_pylist())
    rows.sort(key=lambda r: (r["places"], r["counts"], r["label"]))
    np.random.default_rng(7).shuffle(rows)
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        held = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, held / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for r in rows:
            at, x = _scaled(np.frombuffer(r["places"], np.int32), np.frombuffer(r["counts"], np.int32))
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - r["label"]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(np.arange(size)).astype(np.float32)


def _scaled(places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Frequencies scaled so that a text's length does not matter, and the bias."""
    x = np.sqrt(counts / max(1, counts.sum()))
    return np.append(places, 1 << BITS), np.append(x * 4, 1.0)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 of every text; null and empty texts have the bias alone.

    A column that already has the name ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for row, end, data, offsets in text_chunks(batch.column(text)):
                places, counts = _features(data, offsets)
                rows = np.repeat(np.arange(end - row), counts)
                keys, seen = np.unique((rows << BITS) | places, return_counts=True)
                x = np.sqrt(seen / np.maximum(1, counts)[keys >> BITS]) * 4
                scores[row:end] = np.bincount(keys >> BITS, x * w[keys & ((1 << BITS) - 1)], end - row)
            scores = 1 / (1 + np.exp(-np.clip(scores + w[-1], -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, into])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(into, DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """Whether a row is kept from learning: crc32 of the id's text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from the labelled documents that are not held out."""
    known = labels.where(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("label"))
    return fit(docs.select("doc_id", "text").where(~held_out()).join(known, "doc_id")
               .select(F.col("doc_id").alias("id"), "text", "label"), max_rows)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    return (score(docs.select("doc_id", "text"), fit_quality(docs, labels))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
