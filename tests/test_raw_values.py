"""Types, lengths and defaults of raw lines, the whole audit, and daily sales over two stream runs, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlake import jobs
from marketlake.operators import quality
from marketlake.plans import loading
from marketlake.schema import ALL_SCHEMAS, SHOP_SPECS
from marketlake.session import scratch_path
from marketlake.sources.store import FolderStore
from marketlake.sources.tables import read_shop
from marketlake.streaming.jobs import stream_seller_daily_sales

NOW = dt.datetime(2026, 1, 1, 12, 0)
T0 = dt.datetime(2025, 1, 1)

SIGNUPS = [
    (1, "a@x.test", "A", "0000000001   ", None, None),
    (2, "b@x.test", "B", "00000000012", " 4.25 ", "2025-02-28 10:00:00"),
    (3, "c@x.test", "ä" * 256, "3", "9.95", "2025-02-29 10:00:00"),
    (4, "d@x.test", "D", "4", "", ""),
    (5, None, None, None, "-9.94", "2025-02-28T10:00:00"),
]


def _write(spark, root: str, **rows) -> None:
    for name in (*SHOP_SPECS, "user_signups"):
        spark.createDataFrame(rows.get(name, []), ALL_SCHEMAS[name]).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_values_that_do_not_fit_are_found_in_lines_and_tables(spark):
    root = scratch_path(spark, "tables")
    payment = (8, 1, Decimal("1.00"), "m" * 21, "completed", T0)
    _write(spark, root, user_signups=SIGNUPS, payments=[payment, payment, (9, 1, None, "m" * 20 + "  ", None, T0)])
    got = sorted(tuple(r) for r in jobs.check_types(spark, root).collect())
    assert got == [("payments", 8, "method"),
                   ("user_signups", 2, "phone"), ("user_signups", 3, "created_at"), ("user_signups", 3, "name"),
                   ("user_signups", 3, "rating"), ("user_signups", 4, "created_at"), ("user_signups", 4, "rating"),
                   ("user_signups", 5, "created_at")]


def test_only_omitted_values_take_defaults(spark):
    lines = spark.createDataFrame(SIGNUPS, ALL_SCHEMAS["user_signups"])
    got = {r["line_no"]: (r["rating"], r["created_at"]) for r in loading.apply_defaults(lines, now=NOW).collect()}
    assert got == {1: (Decimal("0.0"), NOW), 2: (Decimal("4.3"), dt.datetime(2025, 2, 28, 10)), 3: (None, None),
                   4: (None, None), 5: (Decimal("-9.9"), None)}


def test_audit_reports_each_broken_rule_once(spark):
    root = scratch_path(spark, "tables")
    _write(spark, root,
           users=[(1, "a@x.test", "A", "1", Decimal("4.0"), T0, None), (2, "a@x.test", None, "2", Decimal("4.0"), T0, T0)],
           purchases=[(1, 7, 1, 1, Decimal("1.00"), "lost", T0, dt.datetime(2024, 1, 1), None)])
    got = sorted(tuple(r) for r in quality.integrity_audit(read_shop(spark, root)).collect())
    assert got == [("purchases", "distinct_parties", "buyer_id", 1), ("purchases", "domain", "status", 1),
                   ("purchases", "foreign_key", "product_id", 1), ("purchases", "time_order", "paid_at", 1),
                   ("users", "not_null", "name", 2), ("users", "unique", "email", 1), ("users", "unique", "email", 2)]


def test_daily_sales_take_new_rows_and_drop_late_ones(spark):
    root, state = scratch_path(spark, "tables"), scratch_path(spark, "state")
    store = FolderStore(spark, f"{state}/store")

    def sale(i, day, amount, status="paid"):
        return (i, 1, 2, 3, Decimal(amount), status, dt.datetime(2025, 3, day, 9), None, None)

    def run(*purchases):
        _write(spark, root, purchases=list(purchases))
        rows = stream_seller_daily_sales(spark, root, store, f"{state}/checkpoint").collect()
        return {r["day"].day: (r["sales"], r["revenue"]) for r in rows}

    assert run(sale(1, 10, "5.00"), sale(1, 10, "5.00"), sale(2, 10, "9.00", "pending")) == {10: (1, Decimal("5.00"))}
    assert run(sale(3, 10, "2.00"), sale(4, 11, "1.00"), sale(5, 4, "7.00")) == {
        10: (2, Decimal("7.00")), 11: (1, Decimal("1.00"))}
