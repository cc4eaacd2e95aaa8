"""Merging accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.graph import connected_components
from marketlake.operators.keys import materialize
from marketlake.plans.analytics import account_contacts
from marketlake.sources.store import FolderStore
from marketlake.sources.tables import Shop

#: Columns of each table that name a user.
USER_REFERENCES = {
    "products": ("seller_id",),
    "purchases": ("buyer_id", "seller_id"),
    "reviews": ("reviewer_id", "reviewed_id"),
}


def merged_account_ids(shop: Shop) -> DataFrame:
    """``user_id, account_id``: the smallest id reachable through shared emails and phones.

    Every account is linked to the first holder of its contact, so a contact
    shared by many accounts gives one link each and never a list or pairs.
    """
    contacts = account_contacts(shop)
    first = contacts.groupBy("kind", "contact_key").agg(F.min("user_id").alias("first"))
    links = (contacts.join(first, ["kind", "contact_key"]).where("user_id > first")
             .select("first", "user_id"))
    groups = connected_components(links, "first", "user_id").withColumnRenamed("node", "user_id")
    return (shop.users.select("user_id").distinct().join(groups, "user_id", "left")
            .select("user_id", F.coalesce("component", "user_id").alias("account_id")))


def _moved(rows: DataFrame, columns: tuple[str, ...], moves: DataFrame) -> DataFrame:
    """``rows`` with the account that stays in place of every merged one."""
    for c in columns:
        to = moves.select(F.col("user_id").alias("_from"), F.col("account_id").alias("_to"))
        rows = (rows.join(to, F.col(c) == F.col("_from"), "left")
                .withColumn(c, F.coalesce("_to", c)).drop("_from", "_to"))
    return rows


def merge_duplicate_accounts(shop: Shop, store: FolderStore, batch_id: str = "merged") -> DataFrame:
    """Merge accounts that share a contact; returns ``user_id, account_id`` of every user.

    One batch of ``accounts`` receives, all together, the tables ``users`` (one
    row per account that stays), ``products``, ``purchases`` and ``reviews``
    (with moved references), ``own_deals`` (deals whose two sides became one
    account) and ``account_ids``.  A rerun returns the batch written before.
    """
    written = f"{store.root}/accounts/{batch_id}/account_ids"
    if store.has_batch("accounts", batch_id):
        return store.spark.read.parquet(written)
    ids = materialize(merged_account_ids(shop), "account-ids")
    moves = ids.where("user_id != account_id")
    tables = {name: _moved(getattr(shop, name).distinct(), columns, moves)
              for name, columns in USER_REFERENCES.items()}
    between = shop.purchases.where("buyer_id != seller_id").distinct()
    tables["own_deals"] = _moved(between, USER_REFERENCES["purchases"], moves).where("buyer_id = seller_id")
    tables["users"] = shop.users.join(moves, "user_id", "left_anti").dropDuplicates(["user_id"])
    store.append_tables("accounts", {**tables, "account_ids": ids}, batch_id)
    return store.spark.read.parquet(written)
