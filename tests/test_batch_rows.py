"""Partial and mixed batches, and merged accounts, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from marketlake.operators import keys, quality
from marketlake.plans import accounts, batch_rows
from marketlake.schema import SHOP_SPECS
from marketlake.sources.store import FolderStore
from marketlake.sources.tables import Shop

NOW = dt.datetime(2026, 1, 1, 12, 0)
T0 = dt.datetime(2025, 1, 1)


def _store(spark):
    return FolderStore(spark, tempfile.mkdtemp(prefix="marketlake-store-"))


def _user(i, email, phone, name="N"):
    return (i, email, name, phone, Decimal("4.0"), T0, None)


def _product(i, seller, status="active"):
    return (i, seller, "books", "T", None, Decimal("5.00"), "good", status, T0, None, T0, None, True)


def _purchase(i, product, buyer, seller, status="paid"):
    return (i, product, buyer, seller, Decimal("5.00"), status, T0, None, None)


def _tables(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), s.schema) for n, s in SHOP_SPECS.items()}


def _seeded(spark):
    store = _store(spark)
    seed = _tables(spark, users=[_user(1, "a@x.test", "01"), _user(2, "b@x.test", "02")], products=[_product(40, 1)])
    for name in ("users", "products"):
        store.append_once(name, seed[name], "seed")
    return store


def test_partial_rows_get_ids_defaults_and_new_references(spark):
    store = _seeded(spark)
    batches = {
        "products": spark.createDataFrame(
            [(7, 1, "books", "A", "good", None), (3, 1, "toys", "B", "new", None), (3, 1, "toys", "B", "new", None)],
            "source_id long, seller_id long, category string, title string, condition string, description string"),
        "purchases": spark.createDataFrame([(5, 7, 2, 1)], "source_id long, product_id long, buyer_id long, seller_id long"),
        "payments": spark.createDataFrame([(1, 5, "card"), (2, 99, "card")], "source_id long, purchase_id long, method string"),
        "reviews": spark.createDataFrame([(9, 5, 2, 1)], "source_id long, purchase_id long, rewiewer_id long, rewiewed_id long"),
    }
    want = {("products", 3, 41, None, "active", NOW), ("products", 7, 42, None, "active", NOW),
            ("purchases", 5, 1, 42, "pending", NOW), ("payments", 1, 1, 1, "pending", NOW),
            ("payments", 2, 2, None, "pending", NOW), ("reviews", 9, 1, 1, None, NOW)}
    for _ in range(2):  # the second run is a rerun
        got = [tuple(r) for r in batch_rows.load_partial_rows(spark, batches, store, "b", now=NOW).collect()]
        assert len(got) == len(want) and set(got) == want
        counts = {n: store.read(n, s.schema).count() for n, s in SHOP_SPECS.items()}
        assert counts == {"users": 2, "products": 3, "purchases": 1, "payments": 0, "reviews": 1}
    new = store.read("products").where("product_id = 42").first()
    assert (new["price"], new["valid_from"], new["valid_to"], new["is_current"]) == (Decimal("0.00"), NOW, None, True)


def test_larger_batches_are_shared_by_more_tasks(spark, monkeypatch):
    name, used = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(name)
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 2)
    number = batch_rows.consecutive_ids
    monkeypatch.setattr(batch_rows, "consecutive_ids", lambda *a, **k: used.append(int(spark.conf.get(name))) or number(*a, **k))
    rows = [(k, 1, "books", "A", "good") for k in range(1, 2 * int(before) + 8)]
    batch = spark.createDataFrame(rows, "source_id long, seller_id long, category string, title string, condition string")
    got = batch_rows.load_partial_rows(spark, {"products": batch}, _seeded(spark), "b", now=NOW).collect()
    assert {(r.source_id, r.new_id) for r in got} == {(k, 40 + k) for k, *_ in rows}
    assert used == [1 + (len(rows) + 1) // 2] and used[0] > int(before) == int(spark.conf.get(name))


def test_given_null_is_no_default_and_blocks_what_depends_on_it(spark):
    store = _seeded(spark)
    batches = {
        "products": spark.createDataFrame(
            [(1, 1, "books", "A", "good", None)],
            "source_id long, seller_id long, category string, title string, condition string, status string"),
        "purchases": spark.createDataFrame([(1, 1, 2, 1)], "source_id long, product_id long, buyer_id long, seller_id long"),
    }
    got = {r["table_name"]: r["status"] for r in batch_rows.load_partial_rows(spark, batches, store, "b", now=NOW).collect()}
    assert got == {"products": None, "purchases": "pending"}
    assert store.read("products").count() == 1 and not store.exists("purchases")


def test_rejected_rows_take_their_dependants_with_them(spark):
    tables = _tables(
        spark,
        users=[_user(1, "a@x.test", "01"), _user(1, "a@x.test", "01"), _user(2, "b@x.test", "01  "),
               _user(3, "b@x.test", "03"), _user(4, "d@x.test", "04")],
        products=[_product(1, 1), _product(2, 2), _product(3, 4, "gone")],
        purchases=[_purchase(1, 1, 4, 1), _purchase(2, 2, 4, 1), _purchase(3, 1, 1, 1)],
        payments=[(1, 1, Decimal("5.00"), "card", "completed", T0), (2, 2, Decimal("5.00"), "card", "completed", T0)],
        reviews=[(1, 1, 4, 1, 5, None, T0), (2, 1, 4, 3, 5, None, T0)])
    store = _store(spark)
    want = {("users", 1): [], ("users", 2): ["unique"], ("users", 3): ["unique"], ("users", 4): [],
            ("products", 1): [], ("products", 2): ["foreign_key"], ("products", 3): ["domain"],
            ("purchases", 1): [], ("purchases", 2): ["foreign_key"], ("purchases", 3): ["distinct_parties"],
            ("payments", 1): [], ("payments", 2): ["foreign_key"], ("reviews", 1): [], ("reviews", 2): ["foreign_key"]}
    for _ in range(2):
        rows = batch_rows.load_valid_rows(spark, tables, store, "b").collect()
        assert len(rows) == len(want) and {(r[0], r[1]): r["reasons"] for r in rows} == want
        assert all(r["accepted"] == (not r["reasons"]) for r in rows)
        assert [store.read(n).count() for n in SHOP_SPECS] == [2, 1, 1, 1, 1]
        assert [store.read(f"{n}_quarantine").count() for n in SHOP_SPECS] == [2, 2, 2, 1, 1]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_orphans_are_found_without_sorting_the_tables(spark):
    tables = _tables(spark, users=[_user(1, "a@x.test", "01")], products=[_product(1, 1), _product(2, 7)])
    found = quality.check_foreign_key(Shop(**tables))
    assert "SortMergeJoin" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("products", "seller_id", 2, 7)]


def test_repeated_values_are_found_without_sorting_the_tables(spark):
    tables = _tables(spark, users=[_user(1, "a@x.test", "01"), _user(2, "a@x.test", "02"), _user(3, "c@x.test", "03")])
    stored = spark.createDataFrame([_user(9, "z@x.test", "03")], SHOP_SPECS["users"].schema)
    found = quality.unique_violations(tables["users"], SHOP_SPECS["users"], existing=stored).select("column_name", "row_key")
    assert "SortMergeJoin" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [("email", 1), ("email", 2), ("phone", 3)]


def test_accounts_merge_along_chains_and_references_move(spark):
    shop = Shop(**_tables(
        spark,
        users=[_user(5, "A@x.test ", "05"), _user(3, "a@x.test", "0-7"), _user(9, "c@x.test", "(07)"),
               _user(9, "c@x.test", "(07)"), _user(4, "", None), _user(6, "", None)],
        products=[_product(1, 9), _product(2, 77)],
        purchases=[_purchase(1, 1, 5, 9), _purchase(2, 1, 4, 9), _purchase(3, 1, 4, 4)],
        reviews=[(1, 1, 5, 4, 5, None, T0)]))
    store = _store(spark)
    for _ in range(2):
        got = sorted(tuple(r) for r in accounts.merge_duplicate_accounts(shop, store).collect())
        assert got == [(3, 3), (4, 4), (5, 3), (6, 6), (9, 3)]

    def written(name, *columns):
        return sorted(tuple(r) for r in spark.read.parquet(f"{store.root}/accounts/merged/{name}").select(*columns).collect())

    assert written("users", "user_id") == [(3,), (4,), (6,)]
    assert written("products", "product_id", "seller_id") == [(1, 3), (2, 77)]
    assert written("purchases", "purchase_id", "buyer_id", "seller_id") == [(1, 3, 3), (2, 4, 3), (3, 4, 4)]
    assert written("own_deals", "purchase_id") == [(1,)]
    assert written("reviews", "reviewer_id", "reviewed_id") == [(3, 4)]
