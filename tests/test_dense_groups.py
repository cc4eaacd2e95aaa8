"""Triangles and dense groups against plain graph searches."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, permutations

import pytest

from marketlake import jobs
from marketlake.operators import graph
from marketlake.operators.graph import core_groups, core_numbers, directed_triangles
from marketlake.sources.tables import read_shop
from tests.conftest import data_dir


def rings(links: set[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """Peel off the node with fewest links again and again; then walk among nodes at least as dense."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    left, density, k = {n: set(ns) for n, ns in near.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        density[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    found = {}
    for node, k in density.items():
        seen, todo = {node}, [node]
        while todo:
            new = {n for n in near[todo.pop()] if density[n] >= k} - seen
            seen |= new
            todo += new
        found[node] = (k, len(seen))
    return found


def made_up_links() -> set[tuple[int, int]]:
    dice = random.Random(3)
    links = {tuple(sorted(dice.sample(range(120), 2))) for _ in range(150)}
    for group in (range(0, 7), range(20, 27), range(50, 54)):
        links |= set(combinations(group, 2))
    return links | {(k, k + 1) for k in range(200, 230)} | {(300, k) for k in range(100)}


def test_dense_groups_equal_peeling(spark):
    links = made_up_links()
    df = spark.createDataFrame(sorted(links), "a long, b long")
    assert {n: (d, s) for n, d, s in core_groups(df, core_numbers(df)).collect()} == rings(links)
    assert core_groups(df.limit(0), core_numbers(df.limit(0))).collect() == []


def test_settled_nodes_are_not_looked_at_again(spark, monkeypatch):
    """A chain falls from its ends, node by node; the dense groups beside it are left alone."""
    links = {(k, k + 1) for k in range(24)} | {p for g in range(100, 200, 10) for p in combinations(range(g, g + 6), 2)}
    looked_at = []

    def written(df, name):
        rows = materialize(df, name)
        if name == "touched":
            looked_at.append(rows.count())
        return rows

    materialize = graph.materialize
    monkeypatch.setattr(graph, "materialize", written)
    cores = core_numbers(spark.createDataFrame(sorted(links), "a long, b long"))
    assert dict(cores.collect()) == {n: d for n, (d, _) in rings(links).items()}
    assert looked_at and max(looked_at) <= 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_rings_equal_peeling(spark, folder):
    reviews = read_shop(spark, data_dir(folder)).reviews.select("reviewer_id", "reviewed_id").collect()
    want = rings({tuple(sorted(r)) for r in reviews if r[0] != r[1]})
    assert {n: (d, s) for n, d, s in jobs.review_rings(spark, data_dir(folder)).collect()} == want


def test_triangles_equal_plain_search(spark):
    dice = random.Random(2)
    links = {(a, b) for a, b in ((dice.randrange(25), dice.randrange(25)) for _ in range(160))}
    got = directed_triangles(spark.createDataFrame(sorted(links), "src long, dst long")).collect()
    want = {t for t in permutations(range(25), 3) if t[0] == min(t) and {t[:2], t[1:], (t[2], t[0])} <= links}
    assert len(got) == len(want) and set(map(tuple, got)) == want and len(want) > 20
