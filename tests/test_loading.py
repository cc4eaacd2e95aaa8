"""Load jobs: whole-batch validation, all-or-nothing appends and rerun safety."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.plans import loading
from marketlake.schema import SHOP_SPECS, USERS
from marketlake.sources.store import FolderStore
from marketlake.streaming import jobs as streams
from tests.conftest import data_dir
from tests.fixture_shop import fixture_shop

NOW = dt.datetime(2026, 1, 1, 12, 0)


def _store(spark):
    return FolderStore(spark, tempfile.mkdtemp(prefix="marketlake-store-"))


def _signups(spark, rows):
    # made-up signup lines for the test
    return spark.createDataFrame(rows, "line_no long, email string, name string, phone string, "
                                       "rating string, created_at string")


def test_clean_signups_are_appended_once(spark):
    store = _store(spark)
    shop = fixture_shop(spark, repeat_rows=False)
    store.append_once("users", shop.users, "seed")
    batch = _signups(spark, [(10, "a@x.test", "A", "0000000101", " 4.75 ", None),
                             (11, "b@x.test", "B", "0000000102  ", None, "2025-02-28 10:00:00"),
                             (12, "c@x.test", "C", "0000000103", "-0.5", "2024-02-29 23:59:59")])
    assert loading.load_users(spark, batch, store, now=NOW).count() == 0
    assert loading.load_users(spark, batch, store, now=NOW).count() == 0  # rerun
    users = store.read("users", USERS.schema)
    assert users.count() == 9
    new = {r["user_id"]: (r["rating"], r["created_at"]) for r in users.where("user_id > 6").collect()}
    assert new == {7: (Decimal("4.8"), NOW), 8: (Decimal("0.0"), dt.datetime(2025, 2, 28, 10)),
                   9: (Decimal("-0.5"), dt.datetime(2024, 2, 29, 23, 59, 59))}


def test_one_bad_line_blocks_the_batch(spark):
    store = _store(spark)
    store.append_once("users", fixture_shop(spark, repeat_rows=False).users, "seed")
    batch = _signups(spark, [(1, "new@x.test", "N", "0000000201", "10.0", None),
                             (2, "ana@example.test", "A2", "0000000202", "4,5", "soon"),
                             (3, "z@x.test", None, "000000020333", "", "2025-13-01 00:00:00"),
                             (4, "z@x.test", "Z", "0000000001 ", "9.94", None)])
    got = {(r["line_no"], r["rule"], r["column_name"])
           for r in loading.load_users(spark, batch, store, now=NOW).collect()}
    assert got == {(1, "type", "rating"), (2, "unique", "email"), (2, "type", "rating"),
                   (2, "type", "created_at"), (3, "not_null", "name"), (3, "length", "phone"),
                   (3, "type", "rating"), (3, "type", "created_at"), (3, "unique", "email"),
                   (4, "unique", "email"), (4, "unique", "phone")}
    assert store.read("users", USERS.schema).count() == 6


def test_quarantine_keeps_first_holder(spark):
    store = _store(spark)
    store.append_once("users", fixture_shop(spark, repeat_rows=False).users, "seed")
    batch = _signups(spark, [(5, "q@x.test", "Q", "0000000301", None, None),
                             (6, "q@x.test", "Q2", "0000000302", "3.0", None),
                             (7, "r@x.test", "R", "0000000303", "abc", None)])
    out = {r["line_no"]: r for r in loading.quarantine_user_signups(spark, batch, store, now=NOW).collect()}
    assert out[5]["accepted"] and out[5]["user_id"] == 7 and out[5]["rating"] == Decimal("0.0")
    assert not out[6]["accepted"] and out[6]["reasons"] == ["unique"] and out[6]["user_id"] is None
    assert out[7]["reasons"] == ["type"]
    loading.quarantine_user_signups(spark, batch, store, now=NOW)  # rerun appends nothing
    assert store.read("users", USERS.schema).count() == 7


def test_quarantine_goes_on_after_a_stop(spark, monkeypatch):
    store = _store(spark)
    store.append_once("users", fixture_shop(spark, repeat_rows=False).users, "seed")
    batch = _signups(spark, [(1, "s@x.test", "S", "0000000401", None, None),
                             (2, "s@x.test", "S2", "0000000402", None, None)])
    append = FolderStore.append_once

    def stop_at_quarantine(self, name, df, batch_id):
        if name == "user_signups_quarantine":
            raise RuntimeError("stopped")
        return append(self, name, df, batch_id)

    with monkeypatch.context() as patch:
        patch.setattr(FolderStore, "append_once", stop_at_quarantine)
        with pytest.raises(RuntimeError):
            loading.quarantine_user_signups(spark, batch, store, now=NOW)
    out = {r["line_no"]: r["reasons"] for r in loading.quarantine_user_signups(spark, batch, store, now=NOW).collect()}
    assert out == {1: [], 2: ["unique"]}
    assert store.read("users", USERS.schema).count() == 7
    assert [r["line_no"] for r in store.read("user_signups_quarantine").collect()] == [2]


def test_a_rerun_returns_its_own_violations(spark):
    store = _store(spark)
    shop = fixture_shop(spark, repeat_rows=False)
    bad = shop.products.withColumn("product_id", F.col("product_id") + 1000).withColumn("category", F.lit("cars"))
    parents = {"users": shop.users}
    counts = [loading.load_table(spark, "products", batch, store, parents).count()
              for batch in (shop.products, bad, shop.products, bad)]
    assert counts == [0, 8, 0, 8]
    assert store.read("products").count() == 8


def test_shop_batches_differ_by_any_table(spark):
    store = _store(spark)
    shop = fixture_shop(spark, repeat_rows=False)
    tables = {n: getattr(shop, n) for n in SHOP_SPECS}
    fewer = dict(tables, reviews=shop.reviews.where("review_id != 200"))
    for batch in (tables, fewer, tables):
        assert loading.load_shop_batch(spark, batch, store).count() == 0
    assert len(store.segments("shop")) == 2


def test_product_batch_rules(spark):
    store = _store(spark)
    shop = fixture_shop(spark, repeat_rows=False)
    bad = shop.products.withColumn(
        "category", F.when(F.col("product_id") == 10, "cars").otherwise(F.col("category"))
    ).withColumn("seller_id", F.when(F.col("product_id") == 11, 999).otherwise(F.col("seller_id")))
    got = {(r["product_id"], r["rule"], r["column_name"])
           for r in loading.load_table(spark, "products", bad, store, {"users": shop.users}).collect()}
    assert got == {(10, "domain", "category"), (11, "foreign_key", "seller_id")}
    assert not store.exists("products")
    assert loading.load_table(spark, "products", shop.products, store,
                              {"users": shop.users}).count() == 0
    assert store.read("products").count() == 8


def test_shop_batch_is_all_or_nothing(spark):
    store = _store(spark)
    shop = fixture_shop(spark, repeat_rows=False)
    tables = {"users": shop.users, "products": shop.products, "purchases": shop.purchases,
              "payments": shop.payments, "reviews": shop.reviews}
    bad = dict(tables, reviews=shop.reviews.withColumn(
        "reviewer_id", F.when(F.col("review_id") == 200, 999).otherwise(F.col("reviewer_id"))))
    got = [tuple(r) for r in loading.load_shop_batch(spark, bad, store).collect()]
    assert got == [("reviews", 200, "foreign_key", "reviewer_id")]
    assert not store.exists("shop")
    assert loading.load_shop_batch(spark, tables, store, batch_id="fixture").count() == 0
    assert store.has_batch("shop", "fixture")
    for name in SHOP_SPECS:
        assert spark.read.parquet(f"{store.root}/shop/fixture/{name}").count() == \
            tables[name].count()


def test_stream_restart_does_not_double_count(spark):
    root = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="marketlake-stream-")
    store = FolderStore(spark, f"{base}/tables")
    first = streams.stream_monthly_sales(spark, root, store, f"{base}/ck")
    before = sorted(tuple(r) for r in first.collect())
    again = streams.stream_monthly_sales(spark, root, store, f"{base}/ck")
    assert sorted(tuple(r) for r in again.collect()) == before
