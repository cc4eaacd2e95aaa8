"""Removal of repeated lines across a corpus, also where they differ a little.

A line is the set of its character shingles.  Equal lines are one from the
start.  The others meet through bands of min-hashes, wide enough to find nearly
every similar pair, and are confirmed by the exact Jaccard similarity of their
sets.  One rule holds for all lengths: unrelated lines share few shingles of
``WIDTH`` characters however long they are.  Two lines are also one if a single
character differs and they have at least 20; similarity implies that from about
40 characters on, and shorter lines that agree in one half are compared without
each character in turn.  Connected components of all links then keep one line
each: the one that comes first by ``doc_id`` and place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.clusters import likely_clusters, links_to_first, verified_links
from marketlake.llm.columns import keep_columns
from marketlake.llm.text import WHITE_SPACE, LOWER, RangeHash, bands, character_shingles, min_hashes, mix, runs, text_chunks
from marketlake.operators.graph import connected_components
from marketlake.operators.keys import materialize

#: Characters in a shingle.
WIDTH = 6
#: Lines at least this similar, in percent, are one.
PERCENT = 70
HASHES = 60
BAND_ROWS = 5
#: Ways to deal the min-hashes out to bands.  A second way finds nearly as much as as many new hashes.
DEALS = [np.arange(HASHES), np.random.default_rng(6).permutation(HASHES)]
BANDS = [f"bands{k}" for k in range(len(DEALS))]
#: Bits, of one for each min-hash, in which lines that share a band must agree to be compared.  Unrelated ones agree
#: in about half of them; with a similarity of ``PERCENT`` it is 51, and one pair in a thousand falls below.
AGREEING = 42
#: Characters of lines that are one if a single character differs; longer ones are similar anyway.
ONE_APART = (20, 40)


def _short_lengths(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Characters in each byte range that has as many as ``ONE_APART`` says, else 0."""
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    sizes = before[ends] - before[starts]
    return np.where((sizes >= ONE_APART[0]) & (sizes <= ONE_APART[1]), sizes, 0)


def _ragged(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values))


def _line_bands(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashed: RangeHash) -> tuple[list[pa.Array], pa.Array]:
    """Bands of each line for every deal, as bytes, and one bit of every min-hash."""
    hashes = min_hashes(*character_shingles(data, starts, ends, WIDTH, hashed), HASHES)
    found = [bands(hashes[:, deal], BAND_ROWS) for deal in DEALS]
    bits = ((hashes & np.uint64(1)) << np.arange(HASHES, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return [pa.Array.from_buffers(pa.binary(4 * part.shape[1]), len(part), [None, pa.py_buffer(part.tobytes())]).cast(pa.binary())
            for part in found], pa.array(bits.view(np.int64))


def _halves(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashed: RangeHash) -> pa.ListArray:
    """Hashes of both halves of each short line.  If two differ in one character, one half is equal."""
    sizes = _short_lengths(data, starts, ends)
    of, short = np.flatnonzero(sizes), sizes[sizes > 0]
    places = np.flatnonzero((data & 0xC0) != 0x80)
    middle = places[np.searchsorted(places, starts[of]) + short // 2]
    salt = short.astype(np.uint64) * np.uint64(2)
    found = np.stack((mix(hashed(starts[of], middle) + salt), mix(hashed(middle, ends[of]) + salt + np.uint64(1))), 1)
    return _ragged(found.ravel().view(np.int64), 2 * (sizes > 0))


def _without_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``band, id``: for every character of each short line (id, text), a hash of its place and the rest of the line."""
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column(1)):
            starts, ends = offsets[:-1], offsets[1:]
            sizes = _short_lengths(data, starts, ends)
            places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            number = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = number + np.repeat(np.searchsorted(places, starts), sizes)
            hashed = RangeHash(LOWER[data])
            left, right = hashed(np.repeat(starts, sizes), places[at]), hashed(places[at + 1], np.repeat(ends, sizes))
            rests = mix(mix(left + number.astype(np.uint64)) + right)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rests.view(np.int64)), batch.column(0).take(pa.array(np.repeat(np.arange(row, end), sizes)))], ["band", "id"])


def _row() -> Column:
    """Tells documents apart that share a ``doc_id`` or have none."""
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame) -> DataFrame:
    """``row, doc_id, line, key, n_lines, bits, halves`` and ``BANDS`` of every line with a visible character; lines count from 0.

    ``n_lines``, the number of such lines in the document, stands by its first one only.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_chunks(batch.column(1)):
                breaks = data == 10
                starts, ends, counts = runs(~breaks, offsets)
                rows = np.repeat(np.arange(len(counts)), counts)
                before = np.concatenate(([0], np.cumsum(breaks)))
                number = before[starts] - before[offsets[rows]]
                visible = np.concatenate(([0], np.cumsum(~WHITE_SPACE[data])))
                seen = visible[ends] > visible[starts]
                starts, ends, rows, number = starts[seen], ends[seen], rows[seen], number[seen]
                if not len(starts):
                    continue
                hashed = RangeHash(LOWER[data])
                keys, first, same = np.unique(hashed(starts, ends), return_index=True, return_inverse=True)
                first.sort()  # by place, which is faster to read
                once = np.full(len(same), -1)
                once[first] = np.arange(len(first))
                once = pa.array(once, mask=once < 0)  # bands and halves stand by one of several equal lines
                same = pa.array(same)
                opens = np.concatenate(([True], rows[1:] != rows[:-1]))
                n_lines = pa.array(np.bincount(rows)[rows], pa.int64(), mask=~opens)
                rows = pa.array(rows + row)
                found, bits = _line_bands(data, starts[first], ends[first], hashed)
                yield pa.RecordBatch.from_arrays([
                    batch.column(2).take(rows), batch.column(0).take(rows).cast(pa.int64()), pa.array(number.astype(np.int32)),
                    pa.array(keys.view(np.int64)).take(same), n_lines, bits.take(once),
                    _halves(data, starts[first], ends[first], hashed).take(once), *(part.take(once) for part in found)],
                    ["row", "doc_id", "line", "key", "n_lines", "bits", "halves", *BANDS])

    return docs.select("doc_id", "text", _row().alias("row")).mapInArrow(
        cut, "row long, doc_id long, line int, key long, n_lines long, bits long, halves array<long>, " + ", ".join(f"{c} binary" for c in BANDS))


def _line_sets(column: pa.Array) -> list[tuple[list[np.ndarray], np.ndarray]]:
    """The shingles of each line, and one bit of every min-hash."""
    sets: list[np.ndarray] = []
    bits = [np.zeros((0, HASHES), np.uint8)]
    for _, _, data, offsets in text_chunks(column):
        values, sizes = character_shingles(data, offsets[:-1], offsets[1:], WIDTH)
        for line in np.split(values, np.cumsum(sizes)[:-1]):
            line = np.sort(line)
            sets.append(line[np.concatenate(([True], line[1:] != line[:-1]))])
        bits.append((min_hashes(values, sizes, HASHES) & np.uint64(1)).astype(np.uint8))
    return [(sets, np.concatenate(bits))]


def _sharing_a_half(lines: DataFrame) -> DataFrame:
    """``id`` of the short ``lines`` (``key``, ``halves``) that share a half with a different one."""
    halves = lines.select(F.explode("halves").alias("half"), F.col("key").alias("id"))
    shared = halves.groupBy("half").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").select("half")
    return halves.join(shared, "half", "left_semi").select("id")


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``row, n_lines, removed`` of each document with a visible line; ``row`` is a hash of its id and text.

    ``removed`` has the numbers, from 0, of lines that repeat an earlier line of
    the corpus, and ``n_lines`` counts those with a visible character; others
    are never repeats.  A-Z and a-z are equal.  Rows with the same ``doc_id`` and
    text are taken for copies of one document.  Documents without a ``doc_id``
    come last.
    """
    lines = materialize(_lines(docs), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "line")
    distinct = materialize(lines.groupBy("key").agg(F.min(place).alias("place"), F.count("*").alias("n")), "distinct")

    signatures = lines.where("bits IS NOT NULL").select(F.col("key").alias("id"), "bits", *BANDS)
    clusters = likely_clusters(signatures, distinct.count() * HASHES // BAND_ROWS, HASHES - AGREEING, BANDS)
    candidates = clusters.select("id").unionByName(_sharing_a_half(lines)).distinct()
    wanted = (distinct.join(candidates, F.col("key") == F.col("id"))
              .groupBy("place.row").agg(F.collect_list(F.struct("key", "place.line")).alias("wanted")))
    texts = materialize(
        docs.select(_row().alias("row"), F.split("text", "\n").alias("lines"))
        .join(wanted.hint("shuffle_hash"), "row")
        .select("lines", F.explode("wanted").alias("w"))
        .select(F.col("w.key").alias("id"), F.get("lines", F.col("w.line")).alias("text")).where("text IS NOT NULL"), "candidates")
    one_apart = links_to_first(texts.select("id", "text").mapInArrow(_without_one, "band long, id long"))
    links = verified_links(texts, clusters, _line_sets, percent, [(HASHES, AGREEING)]).unionByName(one_apart)
    groups = connected_components(links, "a", "b")
    linked = materialize(distinct.join(groups, F.col("key") == F.col("node")).select("key", "place", "component"), "linked")
    first = linked.join(linked.groupBy("component").agg(F.min("place").alias("first")), "component").select("key", "first")
    several = (distinct.where("n > 1").join(first, "key", "left_anti").select("key", F.col("place").alias("first"))
               .unionByName(first))  # any other line is the only one of its kind
    repeats = lines.select("row", "doc_id", "line", "key").join(several, "key").where(place != F.col("first"))
    return (lines.where("n_lines IS NOT NULL").select("row", "n_lines", F.lit(None).cast("int").alias("line"))
            .unionByName(repeats.select("row", F.lit(None).cast("long").alias("n_lines"), "line"))
            .groupBy("row").agg(F.max("n_lines").alias("n_lines"), F.array_sort(F.collect_set("line")).alias("removed")))


def without_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` without repeated lines; documents of which nothing visible is left go.

    Null texts, and texts that had nothing visible before, stay as they are.
    """
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("removed", i)), "\n")

    def cut(docs: DataFrame) -> DataFrame:
        found = repeated_lines(docs, percent).where("size(removed) > 0").select(
            F.col("row").alias("_row"), "removed", (F.size("removed") == F.col("n_lines")).alias("_empty"))
        return (docs.join(found.hint("shuffle_hash"), _row() == F.col("_row"), "left").where("_empty IS NULL OR NOT _empty")
                .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest)).select(*docs.columns))

    return keep_columns(docs, cut)


def line_summary(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_removed, removed`` for every document."""
    return docs.select("doc_id", _row().alias("row")).join(repeated_lines(docs), "row", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
