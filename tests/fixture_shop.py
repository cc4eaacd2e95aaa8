"""A small hand-made shop whose rows exercise the edge cases of the reports.

All names, emails and phones are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from marketlake.schema import SHOP_SPECS
from marketlake.sources.tables import Shop

T0 = dt.datetime(2024, 1, 1)


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def d(text: str | None) -> Decimal | None:
    return Decimal(text) if text is not None else None


USERS = [
    (1, "ana@example.test", "Ana", "0000000001", d("4.8"), T0, None),
    (2, "bo@example.test", "Bo", "0000000002", d("4.7"), T0, None),
    (3, "cy@example.test", "Cy", "0000000003", d("5.0"), T0, None),
    (4, "di@example.test", "Di", "0000000004", d("4.9"), T0, None),
    (5, "eli@example.test", "Eli", "0000000005", d("3.0"), T0, None),
    (6, "fay@example.test", "Fay", "0000000006", d("4.0"), T0, None),
]


def _product(pid, seller, cat, title, price, cond, status):
    return (pid, seller, cat, title, None, d(price), cond, status, T0, None, T0, None, True)


PRODUCTS = [
    _product(10, 1, "coins", "coin-low", "10.00", "poor", "active"),
    _product(11, 1, "coins", "coin-mid", "30.00", "good", "active"),
    _product(12, 2, "coins", "coin-top", "80.00", "new", "sold"),
    _product(13, 2, "art", "art-low", "32.00", "fair", "active"),
    _product(14, 4, "art", "art-top", "100.01", "new", "active"),
    _product(15, 4, "toys", "toy-only", "50.00", "like_new", "active"),
    _product(16, 5, "books", "book-old", "20.00", "fair", "archived"),
    _product(17, 6, "stamps", "stamp-only", "5.00", "good", "active"),
]


def _purchase(pid, product, buyer, seller, amount, status, created, paid, delivered):
    return (pid, product, buyer, seller, d(amount), status, ts(created), ts(paid), ts(delivered))


PURCHASES = [
    _purchase(100, 13, 1, 2, "31.00", "delivered", "2023-12-31 23:59:59",
              "2024-01-01 08:00:00", "2024-01-04 08:00:00"),
    _purchase(101, 12, 1, 2, "80.00", "delivered", "2024-01-01 00:00:00",
              "2024-01-01 00:00:00", "2024-01-05 08:00:00"),
    _purchase(102, 12, 5, 2, "80.00", "delivered", "2024-01-10 08:00:00",
              "2024-01-10 09:00:00", "2024-01-15 08:00:00"),
    _purchase(103, 14, 5, 1, "90.00", "delivered", "2024-01-11 08:00:00",
              "2024-01-11 09:00:00", "2024-01-16 08:00:00"),
    _purchase(104, 10, 5, 1, "31.00", "delivered", "2024-01-12 08:00:00",
              "2024-01-12 09:00:00", "2024-01-17 08:00:00"),
    _purchase(105, 11, 5, 1, "31.00", "delivered", "2024-01-13 08:00:00",
              "2024-01-13 09:00:00", "2024-01-18 08:00:00"),
    _purchase(106, 15, 2, 4, "50.00", "paid", "2024-02-01 08:00:00", None, None),
    _purchase(107, 14, 2, 4, "100.01", "shipped", "2024-02-28 08:00:00",
              "2024-02-28 23:30:00", None),
    _purchase(108, 10, 2, 1, "10.00", "shipped", "2024-02-10 08:00:00",
              "2024-02-10 09:00:00", "2024-02-12 08:00:00"),
    _purchase(109, 11, 4, 1, "30.00", "cancelled", "2024-03-01 08:00:00", None, None),
    _purchase(110, 15, 1, 4, "50.00", "pending", "2024-03-01 09:00:00", None, None),
    _purchase(111, 10, 5, 1, "9.00", "paid", "2024-02-20 08:00:00",
              "2024-02-20 09:00:00", "2024-02-22 08:00:00"),
]

PAYMENTS = [
    (300, 100, d("31.00"), "card", "failed", ts("2024-01-01 07:00:00")),
    (301, 100, d("31.00"), "transfer", "completed", ts("2024-01-01 08:00:00")),
    (302, 109, d("29.00"), "voucher", "refunded", ts("2024-03-01 10:00:00")),
]

REVIEWS = [
    (200, 100, 1, 2, 2, "late", ts("2024-01-06 08:00:00")),
    (201, 101, 1, 2, 5, None, ts("2024-01-07 08:00:00")),
    (202, 109, 4, 4, 0, None, ts("2024-03-01 12:00:00")),
    (203, 103, 5, 1, 2, "scratched", ts("2024-01-20 08:00:00")),
    (204, 101, 1, 2, 3, "fine", ts("2024-01-08 08:00:00")),
]


def fixture_shop(spark: SparkSession, repeat_rows: bool = True) -> Shop:
    """The fixture as a Shop; users and purchases carry verbatim copies."""
    def df(name, rows):
        return spark.createDataFrame(rows, SHOP_SPECS[name].schema)

    users, purchases = USERS, PURCHASES
    if repeat_rows:
        users = users + users[:2]
        purchases = purchases + purchases[::3]
    return Shop(users=df("users", users), products=df("products", PRODUCTS),
                purchases=df("purchases", purchases), payments=df("payments", PAYMENTS),
                reviews=df("reviews", REVIEWS))
