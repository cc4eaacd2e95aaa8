"""Declarative description of the shop tables.

Each :class:`TableSpec` lists the stored columns with their Spark types and
the rules a row must satisfy: required columns, text length limits, allowed
values, timestamp ordering, primary/unique keys and foreign keys.  The
integrity checks in :mod:`marketlake.operators.quality` and the load jobs in
:mod:`marketlake.plans.loading` are driven entirely by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Allowed values of the constrained text columns, as the shop schema lists them.
PRODUCT_CATEGORIES = (
    "coins", "watches", "antiques", "vinyl_records", "models", "stamps", "art",
    "books", "toys", "sports_memorabilia", "other",
)
PRODUCT_CONDITIONS = ("new", "like_new", "good", "fair", "poor")
PRODUCT_STATUSES = ("active", "sold", "archived")
PURCHASE_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")

#: Purchase statuses that make a purchase a counted sale in every report.
COUNTED_SALE_STATUSES = ("delivered", "paid", "shipped")

MONEY = T.DecimalType(10, 2)
USER_RATING = T.DecimalType(2, 1)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    lengths: dict[str, int] = field(default_factory=dict)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    time_order: tuple[tuple[str, str], ...] = ()          # (later, earlier)
    unique: tuple[str, ...] = ()                          # besides the key
    foreign_keys: tuple[ForeignKey, ...] = ()
    distinct_parties: tuple[tuple[str, str], ...] = ()    # columns that must differ
    defaults: dict[str, object] = field(default_factory=dict)  # "now" = load time

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TS = T.TimestampNTZType()
ID = T.LongType()
TEXT = T.StringType()

USERS = TableSpec(
    name="users",
    schema=_struct(("user_id", ID), ("email", TEXT), ("name", TEXT), ("phone", TEXT),
                   ("rating", USER_RATING), ("created_at", TS), ("updated_at", TS)),
    key="user_id",
    required=("user_id", "email", "name", "phone", "rating", "created_at"),
    lengths={"email": 255, "name": 255, "phone": 10},
    time_order=(("updated_at", "created_at"),),
    unique=("email", "phone"),
    defaults={"rating": "0.0", "created_at": "now"},
)

PRODUCTS = TableSpec(
    name="products",
    schema=_struct(("product_id", ID), ("seller_id", ID), ("category", TEXT), ("title", TEXT),
                   ("description", TEXT), ("price", MONEY), ("condition", TEXT),
                   ("status", TEXT), ("created_at", TS), ("updated_at", TS),
                   ("valid_from", TS), ("valid_to", TS), ("is_current", T.BooleanType())),
    key="product_id",
    required=("product_id", "seller_id", "category", "title", "price", "condition",
              "status", "created_at", "valid_from", "is_current"),
    lengths={"category": 30, "title": 255, "condition": 10, "status": 10},
    domains={"category": PRODUCT_CATEGORIES, "condition": PRODUCT_CONDITIONS,
             "status": PRODUCT_STATUSES},
    time_order=(("updated_at", "created_at"), ("valid_to", "valid_from")),
    foreign_keys=(ForeignKey("seller_id", "users", "user_id"),),
    defaults={"price": "0.00", "status": "active", "created_at": "now",
              "valid_from": "now", "is_current": True},
)

PURCHASES = TableSpec(
    name="purchases",
    schema=_struct(("purchase_id", ID), ("product_id", ID), ("buyer_id", ID),
                   ("seller_id", ID), ("amount", MONEY), ("status", TEXT),
                   ("created_at", TS), ("paid_at", TS), ("delivered_at", TS)),
    key="purchase_id",
    required=("purchase_id", "product_id", "buyer_id", "seller_id", "amount", "status",
              "created_at"),
    lengths={"status": 10},
    domains={"status": PURCHASE_STATUSES},
    time_order=(("paid_at", "created_at"), ("delivered_at", "created_at")),
    foreign_keys=(ForeignKey("product_id", "products", "product_id"),
                  ForeignKey("buyer_id", "users", "user_id"),
                  ForeignKey("seller_id", "users", "user_id")),
    distinct_parties=(("buyer_id", "seller_id"),),
    defaults={"amount": "0.00", "status": "pending", "created_at": "now"},
)

PAYMENTS = TableSpec(
    name="payments",
    schema=_struct(("payment_id", ID), ("purchase_id", ID), ("amount", MONEY),
                   ("method", TEXT), ("status", TEXT), ("created_at", TS)),
    key="payment_id",
    required=("payment_id", "purchase_id", "amount", "method", "status", "created_at"),
    lengths={"method": 20, "status": 10},
    domains={"status": PAYMENT_STATUSES},
    foreign_keys=(ForeignKey("purchase_id", "purchases", "purchase_id"),),
    defaults={"amount": "0.00", "status": "pending", "created_at": "now"},
)

REVIEWS = TableSpec(
    name="reviews",
    schema=_struct(("review_id", ID), ("purchase_id", ID), ("reviewer_id", ID),
                   ("reviewed_id", ID), ("rating", T.ShortType()), ("comment", TEXT),
                   ("created_at", TS)),
    key="review_id",
    required=("review_id", "purchase_id", "reviewer_id", "reviewed_id", "rating",
              "created_at"),
    foreign_keys=(ForeignKey("purchase_id", "purchases", "purchase_id"),
                  ForeignKey("reviewer_id", "users", "user_id"),
                  ForeignKey("reviewed_id", "users", "user_id")),
    defaults={"rating": 0, "created_at": "now"},
)

#: The five stored tables, parents before children.
SHOP_SPECS: dict[str, TableSpec] = {
    s.name: s for s in (USERS, PRODUCTS, PURCHASES, PAYMENTS, REVIEWS)
}

#: The original misspelled names of the reviews table and its id columns, accepted on input.
REVIEW_ALIASES = {
    "rewiews": "reviews", "rewiew_id": "review_id",
    "rewiewer_id": "reviewer_id", "rewiewed_id": "reviewed_id",
}

PURCHASE_UPDATES_SCHEMA = _struct(
    ("purchase_id", ID), ("status", TEXT), ("paid_at", TS), ("delivered_at", TS),
    ("changed_at", TS), ("received_at", TS))

USER_SIGNUPS_SCHEMA = _struct(
    ("line_no", ID), ("email", TEXT), ("name", TEXT), ("phone", TEXT), ("rating", TEXT),
    ("created_at", TEXT))

ALL_SCHEMAS: dict[str, T.StructType] = {
    **{name: spec.schema for name, spec in SHOP_SPECS.items()},
    "purchase_updates": PURCHASE_UPDATES_SCHEMA,
    "user_signups": USER_SIGNUPS_SCHEMA,
    "club_purchases": SHOP_SPECS["purchases"].schema,
    "club_payments": SHOP_SPECS["payments"].schema,
}
