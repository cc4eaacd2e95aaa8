"""Running values over hot keys, and payments matched to sales one pair at a time."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest

from marketlake import jobs
from marketlake.operators.timeline import running_sum, with_latest_before
from marketlake.plans.timelines import match_unassigned_payments
from marketlake.sources.store import FolderStore
from marketlake.sources.tables import Shop, read_shop
from tests.conftest import data_dir


def test_latest_change_is_carried_over_tasks(spark):
    dice = random.Random(1)
    changes = [(dice.choice([1, 1, 1, 2, 3, None]), k * 10, f"c{k}") for k in range(60)] + [(5, 0, "only")]
    rows = [(dice.choice([1, 1, 1, 2, 3, 4, 5, None]), dice.randrange(-5, 640), k) for k in range(500)]
    found = with_latest_before(spark.createDataFrame(rows, "k int, at int, n int"),
                               spark.createDataFrame(changes, "k int, at int, name string"), "k", "at").collect()
    want = {n: max(((a, c) for key, a, c in changes if key == k and k is not None and a <= at), default=(None, None)) for k, at, n in rows}
    assert {r["n"]: (r["latest"]["at"], r["latest"]["name"]) if r["latest"] else (None, None) for r in found} == want
    assert len(found) == len(rows)


def test_running_sum(spark):
    values = [(k, (k * 37) % 11 - 5) for k in range(300)]
    found = running_sum(spark.createDataFrame(values[::-1], "k int, v int"), "v", ["k"], "total").collect()
    assert [r["total"] for r in sorted(found)] == list(accumulate(v for _, v in values))


def greedy(payments: list[tuple], sales: list[tuple]) -> dict[int, int]:
    """Take the closest pair, again and again."""
    pairs = sorted((t - s, p, q) for p, a, t in payments for q, b, s in sales if a is not None and a == b and s <= t)
    found: dict[int, int] = {}
    for _, p, q in pairs:
        if p not in found and q not in found.values():
            found[p] = q
    return found


def _shop(spark, payments, sales) -> Shop:
    pay = spark.createDataFrame([(p, 10_000 + p, a, "completed", t) for p, a, t in payments], "payment_id long, purchase_id long, a int, status string, t int")
    buy = spark.createDataFrame([(q, a, "paid", t) for q, a, t in sales], "purchase_id long, a int, status string, t int")
    at = "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, t) AS created_at"
    return Shop(users=None, products=None, purchases=buy.selectExpr("purchase_id", "CAST(a AS DECIMAL(10,2)) AS amount", "status", at),
                payments=pay.selectExpr("payment_id", "purchase_id", "CAST(a AS DECIMAL(10,2)) AS amount", "status", at))


@pytest.mark.parametrize("seed", range(3))
def test_closest_pairs_are_matched_first(spark, seed):
    dice = random.Random(seed)
    spread = (12, 60, 400)[seed]  # few different times give many ties
    payments = [(k, dice.choice([5, 5, 5, 7, None]), dice.randrange(spread)) for k in dice.sample(range(900), 150)]
    sales = [(k, dice.choice([5, 5, 5, 7, None]), dice.randrange(spread)) for k in dice.sample(range(900), 150)]
    store = FolderStore(spark, jobs.scratch_path(spark, "match-test"))
    shop = _shop(spark, payments, sales)
    found = match_unassigned_payments(shop, store).collect()
    want = greedy(payments, sales)
    assert {r["payment_id"]: r["purchase_id"] for r in found} == {p: want.get(p) for p, _, _ in payments}
    assert all(r["named_purchase_id"] == 10_000 + r["payment_id"] for r in found)
    assigned, review = (spark.read.parquet(f"{store.root}/payment_matches/matched/{t}").collect() for t in ("assigned", "for_review"))
    assert {r["payment_id"]: r["purchase_id"] for r in assigned} == want
    assert {r["payment_id"] for r in review} == {p for p, _, _ in payments} - want.keys()
    assert len(match_unassigned_payments(shop, store).collect()) == len(payments)  # a rerun writes nothing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_payments_are_matched(spark, folder):
    shop = read_shop(spark, data_dir(folder))
    done = shop.payments.where("status = 'completed'").select("payment_id", "amount", "created_at", "purchase_id").distinct().collect()
    known = {r[0] for r in shop.purchases.select("purchase_id").collect()}
    named = {r["purchase_id"] for r in done}
    start = min(r["created_at"] for r in done)
    payments = [(r["payment_id"], r["amount"], r["created_at"] - start) for r in done if r["purchase_id"] not in known]
    sales = [(r[0], r[1], r[2] - start) for r in shop.purchases.where("status IN ('paid', 'shipped', 'delivered')")
             .select("purchase_id", "amount", "created_at").distinct().collect() if r[0] not in named]
    want = greedy(payments, sales)
    assert payments and {r[0]: r[3] for r in jobs.match_unassigned_payments(spark, data_dir(folder)).collect()} == {p: want.get(p) for p, _, _ in payments}
