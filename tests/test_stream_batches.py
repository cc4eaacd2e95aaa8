"""Streams that are stopped and started again between batches end as if they had read everything at once."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketlake.sources.store import FolderStore
from marketlake.sources.tables import read_shop, read_table
from marketlake.streaming import deadlines
from marketlake.streaming import jobs as streams
from marketlake.streaming.state import MergedTable
from tests.conftest import TABLES, assert_same_rows, data_dir, duck_rows

#: For each stream, the tables that arrive in batches, and how to run it.
STREAMS = {
    "monthly_sales": (["purchases"], streams.stream_monthly_sales, streams.STREAM_MONTHLY_SALES_SQL),
    "category_sales": (["purchases"], lambda s, r, t, c: streams.stream_category_sales(s, r, t, c, read_table(s, r, "products")),
                       streams.STREAM_CATEGORY_SALES_SQL),
    "purchase_state": (["purchase_updates"], lambda s, r, t, c: streams.stream_purchase_state(s, r, t, c, read_table(s, r, "purchases")),
                       streams.STREAM_PURCHASE_STATE_SQL),
    "awaiting_delivery": (["purchases", "purchase_updates"], streams.stream_awaiting_delivery, streams.STREAM_AWAITING_DELIVERY_SQL),
    "hourly_payments": (["payments"], streams.stream_hourly_payments, streams.STREAM_HOURLY_PAYMENTS_SQL),
    "buyer_sessions": (["purchases"], streams.stream_buyer_sessions, streams.STREAM_BUYER_SESSIONS_SQL),
    "late_updates": (["purchase_updates"], streams.stream_late_updates, streams.STREAM_LATE_UPDATES_SQL),
    "negative_review_alerts": (["reviews"], lambda s, r, t, c: streams.stream_negative_review_alerts(s, r, read_shop(s, r), f"{t.root}/alerts", c),
                               streams.STREAM_NEGATIVE_REVIEW_ALERTS_SQL),
    "unpaid_purchases": (["purchases", "payments"], deadlines.stream_unpaid_purchases, deadlines.STREAM_UNPAID_PURCHASES_SQL),
    "overdue_deliveries": (["purchase_updates"], deadlines.stream_overdue_deliveries, deadlines.STREAM_OVERDUE_DELIVERIES_SQL),
}


def batches(table: pa.Table, in_order: bool) -> list[pa.Table]:
    """Three parts; the middle one has rows that no stream counts.  Others are mixed unless ``in_order``."""
    if in_order:
        third = len(table) // 3
        return [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]
    idle = pc.greater(table["rating"], 2) if "rating" in table.column_names else pc.fill_null(
        pc.is_in(table["status"], pa.array(["cancelled", "failed", "refunded"])), False)
    places = pa.array(range(len(table)))
    middle = places.filter(idle)[:20]
    rest = places.filter(pc.invert(pc.is_in(places, middle)))
    odd = pc.equal(pc.bit_wise_and(rest, 1), 1)
    return [table.take(rest.filter(odd)), table.take(middle), table.take(rest.filter(pc.invert(odd)))]


@pytest.mark.parametrize("name", STREAMS)
def test_batches_equal_one_run(spark, name):
    streamed, run, sql = STREAMS[name]
    whole, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="marketlake-batches-")
    parts = {t: batches(pq.read_table(f"{whole}/{t}.parquet"), name == "late_updates") for t in streamed}
    for table in TABLES:
        os.mkdir(f"{root}/{table}.parquet")
        if table not in streamed:
            pq.write_table(pq.read_table(f"{whole}/{table}.parquet"), f"{root}/{table}.parquet/all.parquet")
    state = tempfile.mkdtemp(prefix="marketlake-state-")
    for k in range(3):
        for table in streamed:
            pq.write_table(parts[table][k], f"{root}/{table}.parquet/part{k}.parquet")
        rows = run(spark, root, FolderStore(spark, f"{state}/tables"), f"{state}/checkpoints").collect()
    assert_same_rows(rows, duck_rows(whole, sql))


def test_category_sales_when_listings_are_too_many_to_broadcast(spark):
    root, state = tempfile.mkdtemp(prefix="marketlake-listings-"), tempfile.mkdtemp(prefix="marketlake-state-")
    products = spark.sql("SELECT id AS product_id, if(id < 3, 'books', 'toys') AS category FROM range(5)")
    spark.sql("""SELECT id AS purchase_id, id % 4 AS product_id, 1L AS buyer_id, 2L AS seller_id, CAST(10 AS DECIMAL(10,2)) AS amount,
                 'paid' AS status, TIMESTAMP_NTZ '2025-01-01' AS created_at, CAST(NULL AS TIMESTAMP_NTZ) AS paid_at,
                 CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at FROM range(8)""").write.parquet(f"{root}/purchases.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = streams.stream_category_sales(spark, root, FolderStore(spark, f"{state}/tables"), f"{state}/checkpoints", products).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted((r["category"], r["total_sales"], r["unique_products_sold"]) for r in rows) == [("books", 6, 3), ("toys", 2, 1)]


def test_alerts_are_raised_once_and_withdrawn(spark):
    """Made-up updates: deal 1 turns out late, is reported once, and a late row then shows that it was delivered."""
    root, state = tempfile.mkdtemp(prefix="marketlake-alerts-"), tempfile.mkdtemp(prefix="marketlake-state-")
    batches = [[(1, "paid", 1)], [(9, "pending", 20)], [(8, "pending", 21)], [(1, "delivered", 9)], [(2, "paid", 2)]]
    seen = []
    for k, rows in enumerate(batches):
        (spark.createDataFrame(rows, "purchase_id long, status string, day int").selectExpr(
            "purchase_id", "status", "CAST(NULL AS TIMESTAMP_NTZ) AS paid_at", "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at",
            "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(day) AS changed_at", "TIMESTAMP_NTZ '2025-02-01' AS received_at")
         .coalesce(1).write.mode("append").parquet(f"{root}/purchase_updates.parquet"))
        store = FolderStore(spark, f"{state}/tables")
        found = deadlines.stream_overdue_deliveries(spark, root, store, f"{state}/checkpoints")
        seen.append([r["purchase_id"] for r in found.collect()])
    assert seen == [[], [1], [1], [], [2]]
    written = store.read("overdue_alerts").selectExpr("_batch", "purchase_id", "alert.late").collect()
    assert sorted(map(tuple, written)) == [(1, 1, True), (3, 1, False), (4, 2, True)]


def test_state_is_folded_and_old_folders_go(spark):
    state = tempfile.mkdtemp(prefix="marketlake-fold-")
    store = FolderStore(spark, state)
    total = MergedTable(store, "t", lambda rows: rows.selectExpr("sum(n) AS n"), fold=4)
    for k in range(20):
        for _ in range(2):  # a batch may be replayed
            total.add(spark.sql(f"SELECT {k}L AS n"), k)
    assert total.read().first()[0] == sum(range(20))
    assert len(os.listdir(f"{state}/t")) <= 12
    other = FolderStore(spark, state)  # a later run removes nothing of this one
    before = set(os.listdir(f"{state}/t"))
    other.replace("t", other.read("t"))
    other.replace("t", other.read("t"))
    assert before < set(os.listdir(f"{state}/t"))
