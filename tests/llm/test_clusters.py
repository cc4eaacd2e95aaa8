"""Links between items of one band against all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import clusters


@pytest.mark.parametrize("leaders, places", [(64, 2_000_000), (3, 2_000_000), (3, 20), (0, 7)])
def test_likely_links_connect_all_likely_pairs(monkeypatch, leaders, places):
    """Also where a band holds more items than are compared one by one, and where places come in many pieces."""
    monkeypatch.setattr(clusters, "LEADERS", leaders)
    monkeypatch.setattr(clusters, "PLACES", places)
    rng = random.Random(places + leaders)
    items = [(k, [rng.choice([1, 1, -2, 100 + k]), rng.choice([1, 300 + k])], rng.getrandbits(6)) for k in range(90)]
    batches = [pa.RecordBatch.from_arrays(
        [pa.array([i[0] for i in part]), pa.array([i[1] for i in part], pa.list_(pa.int32())), pa.array([i[2] for i in part])],
        ["id", "bands", "bits"]) for part in (items[:0], items[:50], items[50:])]
    dealt = list(clusters._dealt(iter(batches), 4))
    links = []
    for task in range(4):
        mine = [b.filter(pa.array(np.asarray(b.column(0)) == task)) for b in dealt]
        for found in clusters._likely_links(iter(mine), 1):
            links += zip(found.column(0).to_pylist(), found.column(1).to_pylist())

    root = {k: k for k, _, _ in items}
    for a, b in links:
        assert any(x == y for x, y in zip(items[a][1], items[b][1]))
        if leaders == 64:
            assert (items[a][2] ^ items[b][2]).bit_count() <= 1
        old, new = root[a], root[b]
        root = {k: new if r == old else r for k, r in root.items()}
    for (a, bands, bits), (b, others, more) in itertools.combinations(items, 2):
        if any(x == y for x, y in zip(bands, others)) and (bits ^ more).bit_count() <= 1:
            assert root[a] == root[b]


def test_few_texts_are_compared_like_many(monkeypatch):
    """Small clusters, some dealt out in two blocks, some with empty sets, against all pairs."""
    monkeypatch.setattr(clusters, "SHINGLES", 60)
    rng = np.random.default_rng(5)
    groups = np.array([(c, 0, c % 2) for c in range(60) for _ in range(1 + c % clusters.FEW)])
    own = rng.integers(0, 2, len(groups)) * groups[:, 2]
    sets = [np.flatnonzero(rng.random(12) < rng.choice([0, 0.8, 0.9])).astype(np.uint64) for _ in groups]
    bits = rng.integers(0, 2, (len(groups), 6))
    a, b = clusters._compare_few(groups, own, sets, bits, 70, [(6, 3)])
    want = {(i, j) for i, j in itertools.combinations(range(len(groups)), 2)
            if (groups[i] == groups[j]).all() and (own[i] != own[j] or not groups[i, 2]) and len(sets[i]) and len(sets[j])
            and (bits[i] == bits[j]).sum() >= 3
            and 100 * len(np.intersect1d(sets[i], sets[j])) >= 70 * len(np.union1d(sets[i], sets[j]))}
    assert set(zip(a.tolist(), b.tolist())) == want and len(want) > 20


@pytest.mark.parametrize("blocks", [1, 2])
def test_compared_texts_are_connected_as_all_similar_pairs_are(blocks):
    rng = np.random.default_rng(blocks)
    bases = [rng.integers(0, 1 << 40, 40) for _ in range(6)]
    sets = [np.unique(np.where(rng.random(40) < 0.12, rng.integers(0, 1 << 40, 40), bases[k % 6])) for k in range(90)]
    own, ids = np.arange(90) // 3 % blocks, np.arange(90) * 7
    similar = {(a, b) for a, b in itertools.combinations(range(90), 2) if (blocks == 1 or own[a] != own[b])
               and 100 * len(np.intersect1d(sets[a], sets[b])) >= 70 * len(np.union1d(sets[a], sets[b]))}
    links = {tuple(sorted((int(a) // 7, int(b) // 7))) for a, b in clusters._compare(ids, own, sets, None, 70, [])}
    root = list(range(90))
    for a, b in links:
        root = [root[b] if r == root[a] else r for r in root]
    assert links <= similar and all(root[a] == root[b] for a, b in similar)
