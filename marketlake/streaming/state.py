"""State of streams: what each batch adds is written once, and merged when it is read.

A batch never rewrites what earlier ones stored.  After ``FOLD`` batches the
pieces are merged into one, so reading stays cheap and disk bounded.  Pieces are
named by batch, and a batch replayed after a restart finds its piece there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.exact import col
from marketlake.sources.store import FolderStore

#: Batches between two merges.
FOLD = 16


def batch_name(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _equal(keys: list[str], left: DataFrame, right: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class MergedTable:
    """Rows added by batches and merged by ``merge``, which can be applied to its own results."""

    def __init__(self, store: FolderStore, name: str, merge: Callable[[DataFrame], DataFrame], fold: int = FOLD):
        self.store, self.name, self.merge, self.fold = store, name, merge, fold

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch, unless they are there.  Only earlier batches, which are complete, are merged."""
        if not self.store.has_batch(self.name, batch_name(batch_id)):
            if len(self.store.segments(self.name)) >= self.fold:
                self.store.fold(self.name, self.read())
            self.store.append_once(self.name, rows, batch_name(batch_id))

    def rows(self, before: int | None = None) -> DataFrame:
        """Rows as added; with ``before``, without those of that batch."""
        return self.store.read(self.name, exclude=() if before is None else (batch_name(before),))

    def read(self) -> DataFrame:
        return self.merge(self.rows())


def latest_rows(store: FolderStore, name: str, keys: list[str]) -> MergedTable:
    """A table in which the rows that a batch adds for a key (with its number as ``_batch``) replace earlier ones."""
    newest = F.max("_batch").over(Window.partitionBy(*keys))
    return MergedTable(store, name, lambda rows: rows.withColumn("_newest", newest).where("_batch = _newest").drop("_newest"))


class AdditiveTotals:
    """Per-key totals kept exact across batches.

    ``measures`` are additive aggregates of a batch (counts, sums); a sum stays
    null until a value is added.  ``distincts`` name columns whose distinct
    values per key are counted: the pairs seen so far are stored, and only pairs
    new in a batch add to the count.
    """

    def __init__(self, store: FolderStore, name: str, keys: list[str], measures: dict[str, Column],
                 distincts: dict[str, str] | None = None):
        self.store, self.keys, self.measures, self.distincts = store, keys, measures, distincts or {}
        self.totals = MergedTable(store, name, lambda rows: rows.groupBy(*keys).agg(
            *(F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in measures),
            *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in self.distincts)))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        parts = [batch.groupBy(*self.keys).agg(*(m.alias(n) for n, m in self.measures.items()))]
        for out, column in self.distincts.items():
            pairs = batch.select(*self.keys, column).where(col(column).isNotNull()).distinct()
            seen = MergedTable(self.store, f"{self.totals.name}_{out}", DataFrame.distinct)
            if seen.exists():
                earlier = seen.rows(before=batch_id)
                pairs = pairs.join(earlier, _equal([*self.keys, column], pairs, earlier), "left_anti")
            seen.add(pairs, batch_id)
            new = self.store.read_batch(seen.name, batch_name(batch_id))
            parts.append(new.groupBy(*self.keys).agg(F.count("*").alias(out)))
        self.totals.add(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()
