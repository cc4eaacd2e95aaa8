"""Integer vectors in Arrow columns, shared by the jobs that group or compress them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components stay below this, so that squared distances are exact in 64 bits.
LIMIT = 1 << 26


def packed(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a binary column."""
    data = np.ascontiguousarray(rows)
    ends = np.arange(len(data) + 1, dtype=np.int32) * np.int32(data.shape[1] * data.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def unpacked(column: pa.Array, dtype: type) -> np.ndarray:
    """The matrix that :func:`packed` made a column of; the column has at least one row."""
    _, at, data = column.buffers()
    ends = np.frombuffer(at, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(dtype).reshape(len(column), -1)


def integer_vectors(vectors: DataFrame, scale: int, dimensions: int, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``column`` replaced by ``v``: each component times ``scale``, rounded down, as 32-bit binary.

    Rows go whose vector is null, has another number of components, or holds one
    that is null, not finite, or ``LIMIT / scale`` or more away from 0.
    """
    others = [c for c in vectors.columns if c != column]
    fields = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column(column)), dimensions))
            values = batch.column(column).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            scaled = np.floor(values.reshape(-1, dimensions) * scale)
            kept = (np.abs(scaled) < LIMIT).all(axis=1)  # false where a component is null or not a number
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).filter(pa.array(kept)) for c in others), packed(scaled[kept].astype(np.int32))], [*others, "v"])

    return vectors.select(*others, column).mapInArrow(convert, f"{fields}, v binary")


def first_vectors(vectors: DataFrame, order: F.Column, count: int) -> np.ndarray:
    """The ``count`` first integer vectors by ``order``, ties by their components; fewer if there are fewer."""
    rows = vectors.select(order.alias("o"), "v").orderBy(F.asc_nulls_last("o"), "v").limit(count).collect()
    return np.array([np.frombuffer(r["v"], np.int32) for r in rows], np.int64)


def summed(vectors: DataFrame, partial: object) -> np.ndarray:
    """Add up the equally long number lists that ``partial`` yields for each task; empty without vectors.

    ``partial`` takes an iterator of record batches and returns one array of
    integers, or None if it saw no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = partial(batches)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["place", "n"])

    rows = vectors.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(rows.num_rows, np.int64)
    total[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return total
