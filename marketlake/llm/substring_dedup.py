"""Removal of byte strings that occur more than once, by a distributed merge sort of suffixes.

A string of ``LENGTH`` bytes is represented by its anchor: among the stretches of
``GRAM`` bytes inside it, the one with the smallest hash.  Equal strings have
their anchors at the same place, so only suffixes that begin at an anchor, one in
about fifty, have to be sorted.

1. Each task sorts its anchored suffixes and sends them in front-coded runs: of
   every suffix only what differs from the one before it.  A suffix is abbreviated
   to its first bytes, a fingerprint of its first ``GRAM`` bytes, and one of the
   whole text that the strings of this anchor cover.
2. Runs are merged by a loser tree that knows how long a prefix each contender
   shares with the last winner, and compares only behind it.  Neighbours then tell
   whether all strings of an anchor are repeated, none is, or it is not yet clear.
3. Where it is not clear (a match begins or ends there), the fingerprints of the
   single strings are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import RangeHash, text_chunks
from marketlake.session import scratch_path

LENGTH = 200
GRAM = 100
#: Bytes of an abbreviated suffix: its beginning, and two fingerprints.
_HEAD, _GROUP, _KEY = 24, 32, 40
#: Suffixes in one sorted run, about.
RUN = 200_000


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(row, anchor, first start, last start, hashes)``: the strings from first to last start share the anchor."""
    hashed, span = RangeHash(data), LENGTH - GRAM + 1
    n = len(data) - LENGTH + 1
    rows = np.repeat(np.arange(len(offsets) - 1), np.maximum(0, np.diff(offsets) - LENGTH + 1))
    if not len(rows):
        return (*(np.zeros(0, np.int64) for _ in range(4)), hashed)
    at = np.arange(len(data) - GRAM + 1)
    best = hashed(at, at + GRAM) & ~np.uint64((1 << 31) - 1) | at.astype(np.uint64)
    width = 1
    while 2 * width <= span:  # the smallest of `width` neighbours, then of twice as many
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    best = np.minimum(best[:n], best[span - width:span - width + n])
    sizes = np.maximum(0, np.diff(offsets) - LENGTH + 1)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(offsets[:-1], sizes)
    anchor = (best[starts] & np.uint64((1 << 31) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1]))))
    last = np.append(first[1:], len(starts)) - 1
    return rows[first], anchor[first], starts[first], starts[last], hashed


def shared_prefixes(keys: np.ndarray) -> np.ndarray:
    """How many leading bytes each row has in common with the row before it."""
    same = np.zeros(len(keys), np.uint8)
    same[1:] = np.cumprod(keys[1:] == keys[:-1], axis=1, dtype=np.uint8).sum(axis=1)
    return same


def merge(runs: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs: the run of each suffix in sorted order, and its prefix shared with the one before.

    A run is ``(shared prefix lengths, remaining bytes)`` of suffixes of equal length.
    """
    size = 1
    while size < len(runs):
        size *= 2
    places, keys = [0] * size, [b""] * size
    count = [len(runs[r][0]) if r < len(runs) else 0 for r in range(size)]
    read = [0] * size
    shared = [-1] * size  # with the last winner; -1 when a run is used up

    def step(r: int) -> None:
        k = places[r]
        if k == count[r]:
            shared[r] = -1
            return
        lengths, rest = runs[r]
        known = lengths[k]
        at = read[r]
        read[r] = end = at + _KEY - known
        keys[r] = keys[r][:known] + rest[at:end]
        shared[r] = known
        places[r] = k + 1

    def beats(a: int, b: int) -> bool:
        """Whether run a has the smaller suffix; the loser learns its prefix shared with the winner."""
        x, y = shared[a], shared[b]
        if x != y:
            return x > y
        if x < 0:
            return True
        p, q = keys[a], keys[b]
        while x < _KEY and p[x] == q[x]:
            x += 1
        if x == _KEY or p[x] < q[x]:
            shared[b] = x
            return True
        shared[a] = x
        return False

    for r in range(size):
        step(r)
    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if size > 1 else 0
    order, prefixes = [], []
    while shared[winner] >= 0:
        order.append(winner)
        prefixes.append(shared[winner])
        step(winner)
        node = (size + winner) >> 1
        while node:
            rival = losers[node]
            # Most contests are decided by the prefix lengths alone.
            x, y = shared[winner], shared[rival]
            if x < y or x == y and not beats(winner, rival):
                losers[node], winner = winner, rival
            node >>= 1
    return np.array(order, np.int64), np.array(prefixes, np.int64)


_RUNS = "part int, lengths binary, rest binary, places binary"
_SETTLED = pa.schema([("part", pa.int32()), ("lengths", pa.binary()), ("rest", pa.binary()), ("places", pa.binary())])


def _sorted_runs(docs: DataFrame, parts: int) -> DataFrame:
    """Front-coded runs of anchored suffixes, one row for each part; ``places`` has row key, first and last start."""
    def runs_of(keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        words = keys.view(">u8").astype(np.uint64)
        part = (words[:, _HEAD // 8] % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((*words.T[::-1], part))
        keys, places, part = keys[order], places[order], part[order]
        shared = shared_prefixes(keys)
        # From the third equal suffix of a run on, all is known here: these go anywhere, which spreads hot groups.
        settled = (shared == _KEY) & (np.concatenate(([0], shared[:-1])) == _KEY)
        rows = []
        for spot, group in enumerate(np.array_split(places[settled], max(1, settled.sum() // 2_000))):
            if len(group):
                rows.append((int(group[0, 0] + spot) % parts, b"", b"", group.tobytes()))
        keys, places, part, shared = keys[~settled], places[~settled], part[~settled], shared[~settled]
        cuts = np.searchsorted(part, np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(cuts)):
            lo, hi = cuts[p], cuts[p + 1]
            shared[lo] = 0
            rest = keys[lo:hi][np.arange(_KEY) >= shared[lo:hi, None]]
            rows.append((int(p), shared[lo:hi].tobytes(), rest.tobytes(), places[lo:hi].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _SETTLED)], schema=_SETTLED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places, held = [], [], 0
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for row, _, data, offsets in text_chunks(batch.column(1)):
                rows, anchor, first, last, hashed = anchors(data, offsets)
                if not len(rows):
                    continue
                key = np.empty((len(rows), _KEY), np.uint8)
                key[:, :_HEAD] = data[anchor[:, None] + np.arange(_HEAD)]
                key[:, _HEAD:_GROUP] = hashed(anchor, anchor + GRAM).astype(">u8").view(np.uint8).reshape(-1, 8)
                key[:, _GROUP:] = hashed(first, last + LENGTH).astype(">u8").view(np.uint8).reshape(-1, 8)
                keys.append(key)
                places.append(np.stack((ids[row + rows], first - offsets[rows], last - offsets[rows]), 1))
                held += len(rows)
                if held > RUN:
                    yield runs_of(np.concatenate(keys), np.concatenate(places))
                    keys, places, held = [], [], 0
        if held:
            yield runs_of(np.concatenate(keys), np.concatenate(places))

    return docs.mapInArrow(run, _RUNS)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row, first, last, repeated, ask`` for anchors whose stretch occurs again.

    ``repeated``: all strings from first to last start are.  ``ask``: the single
    strings have to be compared with those of other anchors.
    """
    def rows(places: np.ndarray, repeated: np.ndarray, ask: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(places[:, 0]), *(pa.array(places[:, k].astype(np.int32)) for k in (1, 2)),
             pa.array(repeated), pa.array(ask)], ["row", "first", "last", "repeated", "ask"])

    def merged(runs: list[tuple[bytes, bytes, bytes]]) -> pa.RecordBatch:
        order, shared = merge([r[:2] for r in runs])
        sizes = np.array([len(r[0]) for r in runs])
        seen = np.empty(len(order), np.int64)
        seen[np.argsort(order, kind="stable")] = np.arange(len(order))  # runs stay in order
        places = np.concatenate([np.frombuffer(r[2], np.int64).reshape(-1, 3) for r in runs])[seen]
        assert len(places) == sizes.sum()
        same = np.cumsum(shared < _KEY) - 1
        group = np.cumsum(shared < _GROUP) - 1
        first = shared < _KEY
        copies = np.bincount(same)[same]
        kinds = np.bincount(group[first], minlength=group[-1] + 1)[group]
        repeated, ask = copies > 1, (kinds > 1) & first
        found = repeated | ask
        return rows(places[found], repeated[found], ask[found])

    part, runs = None, []
    for batch in batches:
        for p, lengths, rest, places in zip(*(c.to_pylist() for c in batch.columns)):
            if not lengths:
                settled = np.frombuffer(places, np.int64).reshape(-1, 3)
                yield rows(settled, np.ones(len(settled), bool), np.zeros(len(settled), bool))
                continue
            if p != part and runs:
                yield merged(runs)
                runs = []
            part = p
            runs.append((lengths, rest, places))
    if runs:
        yield merged(runs)


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint, row and start of every string that is asked for; ``open`` if it is not known to be repeated."""
    for batch in batches:
        wanted = batch.column(2).to_pylist()
        for row, end, data, offsets in text_chunks(batch.column(1)):
            hashed = RangeHash(data)
            for k in range(row, end):
                lo = np.array([w["first"] for w in wanted[k]])
                size = np.array([w["last"] for w in wanted[k]]) - lo + 1
                starts = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(lo, size)
                known = np.repeat(np.array([w["repeated"] for w in wanted[k]]), size)
                at = starts + offsets[k - row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed(at, at + LENGTH).view(np.int64)), pa.array(np.full(len(at), batch.column(0)[k].as_py())),
                     pa.array(np.where(known, -1 - starts, starts).astype(np.int32))], ["string", "row", "start"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and starts of strings that equal a neighbour in sorted order; negative starts are witnesses only."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = [np.asarray(c) for c in batch.columns]
        if held is not None:
            now = [np.concatenate((h, c)) for h, c in zip(held, now)]
        equal = now[0][1:] == now[0][:-1]
        found = np.concatenate((equal, [False])) | np.concatenate(([False], equal))
        # The last row may still meet the first one of the next batch; if it has met one already, say so once more there.
        held = [c[-1:] for c in now]
        found &= now[2] >= 0
        yield pa.RecordBatch.from_arrays([pa.array(now[1][found]), pa.array(now[2][found])], ["row", "start"])


def _cut(batches: Iterator[pa.RecordBatch], id_name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, rest = [], []
        for text, ranges in zip(batch.column("text").cast(pa.binary()), batch.column("ranges")):
            text = text.as_py() or b""
            change = np.zeros(len(text) + 1, np.int64)
            if (found := ranges.values) is not None and len(found):
                np.add.at(change, np.asarray(found.field("first")), 1)
                np.add.at(change, np.asarray(found.field("last")) + LENGTH, -1)
            inside = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
            edge = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
            spans.append([{"start": a, "end": b} for a, b in edge.tolist()])
            rest.append(np.frombuffer(text, np.uint8)[~inside[1:-1]].tobytes() if len(edge) else text)
        yield pa.RecordBatch.from_arrays([
            batch.column(id_name), pa.array([len(t.as_py() or b"") for t in batch.column("text").cast(pa.binary())], pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(rest, pa.binary())],
            [id_name, "n_bytes", "spans", "rest"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, rest`` for every row: removed byte ranges (end exclusive) and the remaining bytes.

    A byte goes if a string of ``LENGTH`` bytes around it also starts anywhere
    else, in the same text or another; overlapping occurrences count.  Null texts
    are empty.  Repeated rows are copies of each other.
    """
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")
    path = scratch_path(spark, "anchors")
    (_sorted_runs(keyed, parts).repartition("part").sortWithinPartitions("part")
     .mapInArrow(_judge, "row long, first int, last int, repeated boolean, ask boolean").write.parquet(path))
    judged = spark.read.parquet(path)

    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text").repartition("row")
    asked = judged.where("ask").groupBy("row").agg(F.collect_set(F.struct("first", "last", "repeated")).alias("wanted"))
    singles = (texts.join(asked.hint("shuffle_hash"), "row").select("row", "text", "wanted")
               .mapInArrow(_single_strings, "string long, row long, start int")
               .repartition("string").sortWithinPartitions("string").mapInArrow(_met, "row long, start int"))
    ranges = (judged.where("repeated").select("row", "first", "last")
              .unionByName(singles.select("row", F.col("start").alias("first"), F.col("start").alias("last")))
              .groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("ranges")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(ranges.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "ranges")
            .mapInArrow(lambda batches: _cut(batches, "doc_id"),
                        f"doc_id {kind}, n_bytes long, spans array<struct<start: int, end: int>>, rest binary"))


def repeat_digest(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and spans, and a digest of what is left."""
    return cut_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("rest")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))
