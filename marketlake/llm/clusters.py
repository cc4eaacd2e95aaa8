"""Verified links between similar texts, without comparing all of them.

Texts that share a band hash are linked to the first of them, and the connected
components of these links are clusters: similar texts lie in one cluster.
Inside a cluster texts are compared pair by pair, but only while they are not
yet known to be connected.  Most clusters are small; all pairs of many such
clusters are compared at once.  A large cluster is dealt out in blocks, one task
for every two blocks, so no task holds a whole cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.graph import connected_components
from marketlake.operators.keys import materialize

#: Texts of a large cluster in one block.
BLOCK = 400
#: Texts of a cluster that is compared together with others.
FEW = 8
#: Shingles that are compared at once, about.
SHINGLES = 500_000
#: Texts of a band that all others of it are compared with by their bits; the rest are linked without.
LEADERS = 64
#: Places of texts in bands that a task holds, about.
PLACES = 500_000
#: Portions in which a task sorts its places.
PORTIONS = 16

#: For every way to compare texts: distinct sorted shingles of each text, and a signature row for each or None.
#: A text without shingles takes no part in that way.
Prepare = Callable[[pa.Array], list[tuple[list[np.ndarray], np.ndarray | None]]]


def _to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each row to the first row of its band; rows come sorted by band and id."""
    band, first = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        now, ids = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        opens = np.concatenate(([band is None or now[0] != band], now[1:] != now[:-1]))
        at = np.maximum.accumulate(np.where(opens, np.arange(len(ids)), -1))
        firsts = np.where(at >= 0, ids[at], ids[0] if first is None else first)
        band, first = now[-1], firsts[-1]
        linked = firsts != ids
        yield pa.RecordBatch.from_arrays([pa.array(firsts[linked]), pa.array(ids[linked])], ["a", "b"])


def links_to_first(items: DataFrame) -> DataFrame:
    """``a, b``: links from the smallest ``id`` of each ``band`` (both long) to the others."""
    return (items.select("band", "id").repartition("band").sortWithinPartitions("band", "id")
            .mapInArrow(_to_first, "a long, b long"))


def _hashes(column: pa.Array) -> np.ndarray:
    """The 32-bit hashes in a column of lists, or of their bytes, one after another."""
    if pa.types.is_list(column.type):
        return np.asarray(column.flatten())
    _, at, data = column.buffers()
    ends = np.frombuffer(at, np.int32)[[column.offset, column.offset + len(column)]]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[1]].view(np.int32)


def _dealt(batches: Iterator[pa.RecordBatch], tasks: int) -> Iterator[pa.RecordBatch]:
    """``task, places``: for every task, the band, id and bits of each item (id, bands, bits) in its bands, as bytes.

    Most bands hold one item, so places are many and small; together they travel faster than one by one.
    """
    def deal(held: list[np.ndarray]) -> pa.RecordBatch:
        places = np.concatenate(held)
        task = places[:, 0] % tasks
        order = np.argsort(task, kind="stable")
        task, places = task[order], places[order]
        opens = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1])))
        return pa.RecordBatch.from_arrays([
            pa.array(task[opens].astype(np.int32)), pa.array([part.tobytes() for part in np.split(places, opens[1:])], pa.binary())],
            ["task", "places"])

    held: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, bits = np.asarray(batch.column(0)), np.asarray(batch.column(2))
        hashes = _hashes(batch.column(1)).reshape(len(ids), -1)
        band = (np.arange(hashes.shape[1]) << 32) + hashes.view(np.uint32)
        held.append(np.stack((band.ravel(), np.repeat(ids, hashes.shape[1]), np.repeat(bits, hashes.shape[1])), axis=1))
        if sum(map(len, held)) >= PLACES:
            yield deal(held)
            held = []
    if held:
        yield deal(held)


def _likely_links(batches: Iterator[pa.RecordBatch], differing: int) -> Iterator[pa.RecordBatch]:
    """``a, b``: links between items of one band that differ in few bits, from the places of a task.

    Nothing is lost in a band of very many items: those after the first
    ``LEADERS`` are all linked with each other.  Only these few stay in memory.
    """
    def link(places: np.ndarray, known: int) -> tuple[np.ndarray, list[pa.RecordBatch]]:
        """Links of all but the first ``known`` places, and the places that later ones are compared with."""
        order = np.argsort(places[:, 0], kind="stable")
        band, ids, bits, label = places[order].T  # a label names an item that this one is connected with
        opens = np.flatnonzero(np.concatenate(([True], band[1:] != band[:-1])))
        sizes = np.diff(np.append(opens, len(band)))
        start = np.repeat(opens, sizes)
        rank = np.arange(len(band)) - start
        many = np.flatnonzero(np.repeat(sizes > LEADERS, sizes))  # where copies of one item would take the place of others
        many = many[np.lexsort((ids[many], band[many]))]
        copies = order[many[1:][(band[many[1:]] == band[many[:-1]]) & (ids[many[1:]] == ids[many[:-1]])]]
        if len(copies):
            return link(np.delete(places, copies, axis=0), known - int((copies < known).sum()))
        rows, found = np.flatnonzero(order >= known), []
        for k in range(LEADERS + 1):
            rows = rows[rank[rows] > k]
            if not len(rows):
                break
            leader = start[rows] + k
            near = label[rows] != label[leader]
            if k < LEADERS:
                near &= np.bitwise_count((bits[rows] ^ bits[leader]).view(np.uint64)) <= differing
            a, b = leader[near], rows[near]
            label[b] = label[a]
            found.append(pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"]))
        return np.stack((band, ids, bits, label), axis=1)[rank <= LEADERS], found

    held: list[np.ndarray] = [np.zeros((0, 4), np.int64)] * PORTIONS
    new: list[np.ndarray] = []

    def links() -> Iterator[pa.RecordBatch]:
        """Links of the new places, one portion of the bands after another; sorting all at once takes more memory and time."""
        places = np.concatenate(new)
        new.clear()
        portion = (places[:, 0] >> 16) % PORTIONS
        for k in range(PORTIONS):
            mine = places[portion == k][:, [0, 1, 2, 1]]
            held[k], found = link(np.concatenate([held[k], mine]), len(held[k]))
            yield from found

    for batch in batches:
        for part in batch.column(1):
            new.append(np.frombuffer(part.as_buffer(), np.int64).reshape(-1, 3))
            if sum(map(len, new)) >= 2 * PLACES:
                yield from links()
    if new:
        yield from links()


def likely_clusters(items: DataFrame, n_places: int, differing: int, bands: Sequence[str] = ("bands",)) -> DataFrame:
    """``id, cluster`` as in :func:`candidate_clusters`, of items that also have ``bits`` (long).

    Two items of a band hold a cluster together only if they differ in at most
    ``differing`` bits.  Otherwise chance would join unrelated items into ever
    larger clusters as the corpus grows.  An item may come several times.
    Bands may also be the bytes of such an array, which are faster to store.
    ``bands`` names columns of bands that are worked off one after another, as
    the places of all of them would take much disk at once.  ``n_places``, about
    the number of items times that of bands in a column, decides how many tasks
    share the work.
    """
    tasks = 1 + n_places // PLACES
    links = [materialize(  # which items are linked depends on their order, so links are stored
        items.select("id", column, "bits").mapInArrow(lambda batches: _dealt(batches, tasks), "task int, places binary")
        .repartitionById(tasks, "task").mapInArrow(lambda batches: _likely_links(batches, differing), "a long, b long"), "links")
        for column in bands]
    return _clusters(reduce(DataFrame.unionByName, links))


def _clusters(links: DataFrame) -> DataFrame:
    return connected_components(links, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("cluster"))


def candidate_clusters(items: DataFrame) -> DataFrame:
    """``id, cluster`` of the ``items`` (``id`` long, ``bands`` array of int) that share a band with another."""
    return _clusters(links_to_first(
        items.where("id IS NOT NULL").select(F.posexplode("bands").alias("place", "hash"), "id")
        .select((F.shiftleft(F.col("place").cast("long"), 32) + F.col("hash")).alias("band"), "id")))


def _compare(ids: np.ndarray, own: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray | None,
             percent: int, least_equal: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that connect whatever pairs of at least ``percent`` similarity connect.

    ``least_equal`` has steps ``(n, m)``: a pair goes on only if at least ``m``
    of its first ``n`` signature values are equal.
    """
    size = np.array([len(s) for s in sets])
    values = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    marked = np.zeros(values.max(initial=0) + 1, np.int32)
    sets = np.split(values, np.cumsum(size)[:-1])
    root, links = np.arange(len(sets)), []
    two_blocks = own.min() != own.max()
    for i in range(len(sets) - 1):
        near = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
        near = near[100 * np.minimum(size[near], size[i]) >= percent * np.maximum(size[near], size[i])]
        if two_blocks:  # pairs inside a block have a task of their own
            near = near[own[near] != own[i]]
        for n, m in least_equal:
            if not len(near):
                break
            near = near[(signatures[near, :n] == signatures[i, :n]).sum(axis=1) >= m]
        if not len(near):
            continue
        marked[sets[i]] = 1
        first = np.unique(root[near], return_index=True)[1]  # one link to a connected group spares its other texts
        for some in (near[first], np.delete(near, first)):
            some = some[root[some] != root[i]]
            if not len(some):
                continue
            shared = np.add.reduceat(marked[np.concatenate([sets[j] for j in some])], np.cumsum(size[some]) - size[some])
            for j in some[100 * shared >= percent * (size[some] + size[i] - shared)]:
                if root[j] != root[i]:
                    links.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
        marked[sets[i]] = 0
    return links


def _compare_few(groups: np.ndarray, own: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray | None,
                 percent: int, least_equal: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs inside groups of up to ``FEW`` neighbouring rows that are at least ``percent`` similar.

    ``groups`` has the cluster and two blocks of each row; ``least_equal`` is that of :func:`_compare`.
    """
    near = [np.flatnonzero((groups[k:] == groups[:-k]).all(axis=1)) for k in range(1, min(FEW, len(groups)))]
    a, b = np.concatenate(near), np.concatenate([first + k for k, first in enumerate(near, 1)])
    size = np.array([len(s) for s in sets])
    keep = (size[a] > 0) & (size[b] > 0) & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
    keep &= (groups[a, 1] == groups[a, 2]) | (own[a] != own[b])  # pairs inside a block have a task of their own
    a, b = a[keep], b[keep]
    for n, m in least_equal:
        keep = (signatures[a, :n] == signatures[b, :n]).sum(axis=1) >= m
        a, b = a[keep], b[keep]
    shared = np.zeros(len(a), np.int64)
    part = np.cumsum(size[a] + size[b]) // SHINGLES
    for pairs in np.split(np.arange(len(a)), np.flatnonzero(np.diff(part)) + 1) if len(a) else []:
        rows = np.stack((a[pairs], b[pairs]), axis=1).ravel()
        values = np.unique(np.concatenate([sets[row] for row in rows]), return_inverse=True)[1]
        both = np.sort(np.repeat(np.arange(len(pairs)), size[rows].reshape(-1, 2).sum(axis=1)) * (values.max() + 1) + values)
        shared[pairs] = np.bincount(both[1:][both[1:] == both[:-1]] // (values.max() + 1), minlength=len(pairs))
    keep = 100 * shared >= percent * (size[a] + size[b] - shared)
    return a[keep], b[keep]


def verified_links(texts: DataFrame, clusters: DataFrame, prepare: Prepare, percent: int,
                   least_equal: list[tuple[int, int]] | None = None, block: int = BLOCK) -> DataFrame:
    """``a, b``: links between ``texts`` (``id``, ``text``) of one cluster that are similar by their full sets."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / block).alias("blocks")).checkpoint()
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = clusters.join(sizes, "cluster").select("id", "cluster", "blocks", own.alias("own"))
    other = F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")))
    rows = (texts.join(members.hint("shuffle_hash"), "id").select("id", "text", "cluster", "own", other.alias("other"))
            .select("cluster", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "own", "id", "text")
            .repartition("cluster", "lo", "hi").sortWithinPartitions("cluster", "lo", "hi", "id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        key = None

        def links() -> Iterator[pa.RecordBatch]:
            ids, blocks, ways = zip(*held)
            ids, blocks = np.concatenate(ids), np.concatenate(blocks)
            for way in zip(*ways):
                sets, signatures = zip(*way)
                sets = [s for part in sets for s in part]
                used = np.flatnonzero([len(s) > 0 for s in sets])
                if len(used) < 2:
                    continue
                found = _compare(ids[used], blocks[used], [sets[k] for k in used],
                                 None if signatures[0] is None else np.concatenate(signatures)[used], percent, least_equal or [])
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

        for whole in batches:
            for first in range(0, whole.num_rows, 1_000):
                batch = whole.slice(first, 1_000)
                ways = prepare(batch.column(5))
                groups = np.stack([np.asarray(batch.column(k), np.int64) for k in range(3)], 1)
                cuts = np.array([0, *(np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1), batch.num_rows])
                few = np.diff(cuts) <= FEW
                few[[0, -1]] = False  # these may have begun before or go on
                rows = np.flatnonzero(np.repeat(few, np.diff(cuts)))
                for sets, signatures in ways if len(rows) else []:
                    a, b = _compare_few(groups[rows], np.asarray(batch.column(3))[rows], [sets[k] for k in rows],
                                        None if signatures is None else signatures[rows], percent, least_equal or [])
                    ids = np.asarray(batch.column(4))[rows]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a], pa.int64()), pa.array(ids[b], pa.int64())], ["a", "b"])
                for lo, hi in zip(cuts[:-1][~few], cuts[1:][~few]):
                    if key != (key := tuple(groups[lo])) and held:
                        yield from links()
                        held = []
                    held.append((np.asarray(batch.column(4))[lo:hi], np.asarray(batch.column(3))[lo:hi],
                                 [(sets[lo:hi], None if signatures is None else signatures[lo:hi]) for sets, signatures in ways]))
        if held:
            yield from links()

    return rows.mapInArrow(compare, "a long, b long")
