"""Loading batches into the shop tables.

Every load validates the *whole* batch first (row rules in one pass, key and
foreign-key rules as set-based joins), writes the violation list, and only
when that list is empty appends the batch through :class:`FolderStore`,
whose commit is a single rename keyed by the batch id.  A rerun after a stop
therefore either finds the batch committed and appends nothing, or commits
it exactly once.

Signup lines arrive as text: :func:`apply_defaults` types them and fills the
omitted rating and creation time, :func:`assign_keys` numbers them after the
largest stored user id, and :func:`signup_violations` applies the user rules.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.exact import trimmed_length
from marketlake.functions.parse import parse_rating, parse_timestamp, rating_is_number
from marketlake.operators import quality
from marketlake.operators.keys import consecutive_ids
from marketlake.schema import SHOP_SPECS, USERS
from marketlake.sources.store import FolderStore

LOAD_COLUMNS = "line_no bigint, rule string, column_name string"


def load_time(now: dt.datetime | None = None) -> F.Column:
    """The load time, read once per batch so every row gets the same value."""
    return F.lit(now or dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")


# ---------------------------------------------------------------------------
# signups: typing, defaults, keys, rules
# ---------------------------------------------------------------------------

def apply_defaults(signups: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Typed user values of raw signup lines.

    A NULL rating or creation time means the field was omitted and takes the
    default (0.0, the load time); a given but unparsable value becomes NULL.
    """
    now_col = load_time(now)
    return signups.select(
        "line_no", "email", "name", "phone",
        F.when(F.col("rating").isNull(), F.lit(Decimal("0.0")).cast("decimal(2,1)"))
         .otherwise(parse_rating("rating")).alias("rating"),
        F.when(F.col("created_at").isNull(), now_col)
         .otherwise(parse_timestamp("created_at")).alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"))


def max_user_id(users: DataFrame) -> F.Column:
    """Largest stored user id (0 for an empty table) as a scalar subquery."""
    return users.select(F.coalesce(F.max("user_id"), F.lit(0).cast("bigint"))).scalar()


def assign_keys(signups: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id`` = largest stored id + rank of ``line_no`` for every line."""
    return (consecutive_ids(signups.select("line_no"), "line_no",
                            start=max_user_id(users), key="user_id")
            .select("line_no", "user_id"))


def signup_row_violations(signups: DataFrame) -> DataFrame:
    """not_null, length and type violations of signup lines (no shuffle)."""
    checks = [
        *(quality._violation("not_null", c, F.col(c).isNull()) for c in ("email", "name", "phone")),
        *(quality._violation("length", c, trimmed_length(c) > n)
          for c, n in USERS.lengths.items()),
        quality._violation("type", "rating", F.col("rating").isNotNull()
                           & (~rating_is_number("rating") | parse_rating("rating").isNull())),
        quality._violation("type", "created_at", F.col("created_at").isNotNull()
                           & parse_timestamp("created_at").isNull()),
    ]
    return quality._explode_violations(signups, "user_signups", "line_no", checks)


def _contact_values(signups: DataFrame) -> DataFrame:
    """(line_no, column_name, value): the email, and the phone without trailing spaces."""
    return (signups.select("line_no", F.col("email").alias("value"),
                           F.lit("email").alias("column_name"))
            .unionByName(signups.select("line_no", F.rtrim("phone").alias("value"),
                                        F.lit("phone").alias("column_name")))
            .where(F.col("value").isNotNull()))


def _stored_contacts(users: DataFrame) -> DataFrame:
    return (users.select(F.col("email").alias("value"), F.lit("email").alias("column_name"))
            .unionByName(users.select(F.col("phone").alias("value"),
                                      F.lit("phone").alias("column_name")))
            .where(F.col("value").isNotNull()).distinct())


def signup_unique_violations(signups: DataFrame, users: DataFrame,
                             earlier_only: bool = False) -> DataFrame:
    """Lines whose email or phone is taken by a stored user or another line.

    With ``earlier_only`` a line fails only against lines with a smaller
    ``line_no`` (the first holder of a value is kept).
    """
    contacts = _contact_values(signups)
    taken = contacts.join(_stored_contacts(users), ["column_name", "value"], "left_semi")
    if earlier_only:
        first = (contacts.groupBy("column_name", "value")
                 .agg(F.min("line_no").alias("_first")))
        repeated = (contacts.join(first, ["column_name", "value"])
                    .where(F.col("line_no") > F.col("_first")).select(contacts.columns))
    else:
        counts = (contacts.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).select("column_name", "value"))
        repeated = contacts.join(counts, ["column_name", "value"], "left_semi")
    return (taken.unionByName(repeated)
            .select("line_no", F.lit("unique").alias("rule"), "column_name"))


def signup_violations(signups: DataFrame, users: DataFrame,
                      earlier_only: bool = False) -> DataFrame:
    rows = signup_row_violations(signups).select(
        F.col("row_key").alias("line_no"), "rule", "column_name")
    return (rows.unionByName(signup_unique_violations(signups, users, earlier_only))
            .distinct())


# ---------------------------------------------------------------------------
# validated appends
# ---------------------------------------------------------------------------

def batch_id_of(df: DataFrame, key: str) -> str:
    """A stable id of a batch from its key range and size (one small aggregate)."""
    row = df.agg(F.min(key), F.max(key), F.count(F.lit(1)),
                 F.sum(F.xxhash64(*df.columns) % 1000003)).first()
    return hashlib.sha1(repr(tuple(row)).encode()).hexdigest()[:20]


def write_list(store: FolderStore, name: str, batch: str, rows: DataFrame) -> DataFrame:
    """Store what a batch led to under its own id, in place of an earlier attempt, and read it back."""
    store.replace(f"{name}/{batch}", rows)
    return store.read(f"{name}/{batch}")


def load_users(spark: SparkSession, signups: DataFrame, store: FolderStore,
               now: dt.datetime | None = None, batch_id: str | None = None) -> DataFrame:
    """Validate a signup batch and append it to ``users`` only if it is clean.

    Returns the violations (line_no, rule, column_name) as written to the
    batch's list under ``users_load_violations``.
    """
    batch = batch_id or batch_id_of(signups, "line_no")
    if store.has_batch("users", batch):  # committed by an earlier run
        return store.read(f"users_load_violations/{batch}")
    stored = store.read("users", USERS.schema)
    violations = write_list(store, "users_load_violations", batch, signup_violations(signups, stored))
    if violations.isEmpty():
        typed = apply_defaults(signups, now)
        keyed = typed.join(assign_keys(signups, stored), "line_no")
        store.append_once("users", keyed.select(*USERS.columns), batch)
    return violations


def quarantine_user_signups(spark: SparkSession, signups: DataFrame, store: FolderStore,
                            now: dt.datetime | None = None,
                            batch_id: str | None = None) -> DataFrame:
    """Append the valid signup lines and set the others aside with their reasons.

    The outcome is written before either table, so a rerun after a stop goes on
    from it instead of checking the batch against its own rows.
    """
    batch = batch_id or batch_id_of(signups, "line_no")
    if store.has_batch("users", batch):
        outcome = store.read(f"user_signups_outcome/{batch}")
    else:
        outcome = write_list(store, "user_signups_outcome", batch,
                              signup_outcome(signups, store.read("users", USERS.schema), now))
        accepted = outcome.where("accepted").select("line_no", "user_id", "rating", "created_at")
        rows = (accepted.join(signups.select("line_no", "email", "name", "phone"), "line_no")
                .withColumn("updated_at", F.lit(None).cast("timestamp_ntz")))
        store.append_once("users", rows.select(*USERS.columns), batch)
    rejected = outcome.where("NOT accepted").select("line_no", "reasons").join(signups, "line_no")
    store.append_once("user_signups_quarantine", rejected, batch)
    return outcome


def signup_outcome(signups: DataFrame, stored: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Whether each line is accepted, the rules it breaks, and the values that an accepted one gets."""
    bad = (signup_violations(signups, stored, earlier_only=True)
           .groupBy("line_no").agg(F.array_sort(F.collect_set("rule")).alias("reasons")))
    lines = (signups.join(bad, "line_no", "left")
             .withColumn("accepted", F.col("reasons").isNull())
             .withColumn("reasons", F.coalesce("reasons", F.array().cast("array<string>"))))
    typed = apply_defaults(lines.where("accepted").drop("accepted", "reasons"), now)
    keyed = typed.join(assign_keys(typed, stored), "line_no")
    return (lines.select("line_no", "accepted", "reasons")
            .join(keyed.select("line_no", "user_id", "rating", "created_at"), "line_no", "left"))


def table_violations(batch: DataFrame, name: str, parents: dict[str, DataFrame],
                     stored: DataFrame | None = None) -> DataFrame:
    """All rule violations of one incoming table (common violation shape).

    Uniqueness covers the table id within the batch and against ``stored``
    rows; users also check email and phone.  Foreign keys are checked against
    ``parents``.
    """
    spec = SHOP_SPECS[name]
    frames = [quality.row_violations(batch, spec),
              quality.unique_violations(batch, spec, existing=stored)]
    if spec.foreign_keys:
        frames.append(quality.foreign_key_violations(batch, spec, parents))
    return quality.union_all(frames)


def load_table(spark: SparkSession, name: str, batch: DataFrame, store: FolderStore,
               parents: dict[str, DataFrame], batch_id: str | None = None) -> DataFrame:
    """Validate an incoming table against its rules and parents; append if clean.

    Returns ``(<id>, rule, column_name)`` violations, one distinct row each.
    """
    spec = SHOP_SPECS[name]
    batch_name = batch_id or batch_id_of(batch, spec.key)
    if store.has_batch(name, batch_name):  # committed by an earlier run
        return store.read(f"{name}_load_violations/{batch_name}")
    stored = store.read(name, spec.schema)
    found = (table_violations(batch, name, parents, stored)
             .select(F.col("row_key").alias(spec.key), "rule", "column_name").distinct())
    violations = write_list(store, f"{name}_load_violations", batch_name, found)
    if violations.isEmpty():
        store.append_once(name, batch.select(*spec.columns), batch_name)
    return violations


def load_shop_batch(spark: SparkSession, tables: dict[str, DataFrame], store: FolderStore,
                    batch_id: str | None = None) -> DataFrame:
    """Check all five tables (parents first) and write all of them or none.

    The five tables are committed as one versioned bundle: they are staged
    one by one and become visible together through a single rename of the
    bundle folder, so a stop leaves either nothing or the complete load.
    """
    order = list(SHOP_SPECS)
    bundle = batch_id or hashlib.sha1("".join(
        batch_id_of(tables[n], SHOP_SPECS[n].key) for n in order).encode()).hexdigest()[:20]
    if store.has_batch("shop", bundle):  # committed by an earlier run
        return store.read(f"shop_load_violations/{bundle}")
    frames = [table_violations(tables[n], n, tables) for n in order]
    found = (quality.union_all(frames)
             .select("table_name", "row_key", "rule", "column_name").distinct())
    violations = write_list(store, "shop_load_violations", bundle, found)
    if violations.isEmpty():
        store.append_tables("shop", {n: tables[n].select(*SHOP_SPECS[n].columns) for n in order}, bundle)
    return violations


# ---------------------------------------------------------------------------
# status feed merge
# ---------------------------------------------------------------------------

def status_rank(status: F.Column) -> F.Column:
    """Position of a purchase status in the order pending, paid, shipped, delivered, cancelled."""
    stages = SHOP_SPECS["purchases"].domains["status"]
    return F.array_position(F.array(*[F.lit(s) for s in stages]), status)


def valid_updates(updates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Updates with a listed status and a known purchase; copies are still there."""
    return (updates.where(F.col("status").isin(*SHOP_SPECS["purchases"].domains["status"]))
            .join(purchases.select("purchase_id"), "purchase_id", "left_semi"))


def ignored_updates(updates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Updates dropped by the merge: unknown status or unknown purchase."""
    known = purchases.select("purchase_id").distinct()
    bad_status = ~F.coalesce(
        F.col("status").isin(*SHOP_SPECS["purchases"].domains["status"]), F.lit(False))
    return (updates.where(bad_status)
            .unionByName(updates.join(known, "purchase_id", "left_anti"))
            .distinct())


def latest_updates(updates: DataFrame) -> DataFrame:
    """The winning update per purchase: latest changed_at, then received_at, then stage.

    A max over a struct is an ordinary aggregate, combined map-side, so a
    purchase with many updates never gathers them in one place.
    """
    win = F.max(F.struct("changed_at", "received_at", status_rank(F.col("status")).alias("rank"),
                         "status", "paid_at", "delivered_at")).alias("w")
    return (updates.groupBy("purchase_id").agg(win)
            .select("purchase_id", F.col("w.status").alias("u_status"),
                    F.col("w.paid_at").alias("u_paid_at"),
                    F.col("w.delivered_at").alias("u_delivered_at")))


def merge_updates(purchases: DataFrame, updates: DataFrame) -> DataFrame:
    """Purchases with the latest valid reported status and times applied."""
    base = purchases.dropDuplicates(["purchase_id"])
    win = latest_updates(updates.where(F.col("status").isin(*SHOP_SPECS["purchases"].domains["status"])))
    merged = base.join(win, "purchase_id", "left")
    return merged.select(
        "purchase_id", "product_id", "buyer_id", "seller_id", "amount",
        F.coalesce("u_status", "status").alias("status"), "created_at",
        F.coalesce("u_paid_at", "paid_at").alias("paid_at"),
        F.coalesce("u_delivered_at", "delivered_at").alias("delivered_at"))


def upsert_purchase_updates(spark: SparkSession, store: FolderStore,
                            updates: DataFrame) -> DataFrame:
    """Rewrite the stored purchases with the feed merged in, as one new version.

    Ignored updates are written to ``purchase_updates_ignored``.  Merging
    keeps the update with the greatest (changed_at, received_at, stage), so
    applying the same feed again leaves the table unchanged.
    """
    purchases = store.read("purchases", SHOP_SPECS["purchases"].schema)
    store.replace("purchase_updates_ignored", ignored_updates(updates, purchases))
    store.replace("purchases", merge_updates(purchases, updates))
    return store.read("purchases")
