"""Questions about order in time: status at a payment, payments without a deal, how long listings last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.exact import as_date, is_counted_sale
from marketlake.operators.keys import materialize
from marketlake.operators.timeline import running_sum, with_latest_before
from marketlake.plans.analytics import PURCHASE_STATUS_HISTORY_SQL, purchase_status_history
from marketlake.sources.store import FolderStore
from marketlake.sources.tables import Shop


def payment_purchase_status(shop: Shop) -> DataFrame:
    """The status each purchase was in when a payment for it was attempted, and since when.

    Both are null before the purchase's first update and for unknown purchases.
    """
    periods = purchase_status_history(shop).select("purchase_id", F.col("valid_from").alias("at"), "status")
    payments = shop.payments.select("payment_id", "purchase_id", F.col("created_at").alias("at"), "status")
    return with_latest_before(payments, periods, "purchase_id", "at", "period").select(
        "payment_id", "purchase_id", F.col("status").alias("payment_status"),
        F.col("period.status").alias("purchase_status"), F.col("period.at").alias("status_since"))


PAYMENT_PURCHASE_STATUS_SQL = f"""
WITH history AS ({PURCHASE_STATUS_HISTORY_SQL})
SELECT y.payment_id, y.purchase_id, y.status AS payment_status, h.status AS purchase_status, h.valid_from AS status_since
FROM payments y LEFT JOIN history h ON y.purchase_id = h.purchase_id AND y.created_at >= h.valid_from
                                       AND (h.valid_to IS NULL OR y.created_at < h.valid_to)
"""


def matched_payments(shop: Shop) -> DataFrame:
    """``payment_id, amount, named_purchase_id, purchase_id`` of completed payments that name no known purchase.

    ``purchase_id`` is an unpaid sale of the same amount, made no later than the
    payment.  Pairs closest in time go first, then smaller ids, and each sale
    is used once.  That is how brackets pair up: along time a sale opens one and
    a payment closes the last still open, which lies at the same depth.
    """
    completed = shop.payments.where("status = 'completed'")
    known = shop.purchases.select("purchase_id")
    free = completed.join(known, "purchase_id", "left_anti").dropDuplicates(["payment_id"])
    unpaid = (shop.purchases.where(is_counted_sale() & F.col("amount").isNotNull())
              .join(completed.select("purchase_id"), "purchase_id", "left_anti").dropDuplicates(["purchase_id"]))
    events = (unpaid.select("amount", "created_at", F.lit(1).alias("step"), (-F.col("purchase_id")).alias("turn"), "purchase_id")
              .unionByName(free.select("amount", "created_at", F.lit(-1).alias("step"), F.col("payment_id").alias("turn"),
                                       "payment_id", F.col("purchase_id").alias("named_purchase_id")), allowMissingColumns=True)
              .withColumn("closes", F.col("step") < 0))
    order = ["amount", "created_at", "closes", "turn"]
    deep = materialize(running_sum(events, "step", order, "depth").withColumns({
        "bracket": F.when(F.col("amount").isNotNull(), F.struct("amount", (F.col("depth") + F.col("closes").cast("int")).alias("depth"))),
        "place": F.struct("created_at", "closes", "turn")}), "payment-brackets")
    payments = deep.where("closes").select("bracket", "place", "payment_id", "amount", "named_purchase_id")
    sales = deep.where("NOT closes").select("bracket", "place", "purchase_id")
    return with_latest_before(payments, sales, "bracket", "place", "sale").select(
        "payment_id", "amount", "named_purchase_id", F.col("sale.purchase_id").alias("purchase_id"))


def match_unassigned_payments(shop: Shop, store: FolderStore, batch_id: str = "matched") -> DataFrame:
    """Write :func:`matched_payments` and return them.

    One batch of ``payment_matches`` receives, both together, ``assigned``
    (whole payments, now with the sale's ``purchase_id``) and ``for_review``
    (those left over, as they were), beside ``matches``, which is returned.  A
    rerun returns the batch written before.
    """
    written = f"{store.root}/payment_matches/{batch_id}/matches"
    if not store.has_batch("payment_matches", batch_id):
        matches = materialize(matched_payments(shop), "payment-matches")
        found = matches.select("payment_id", F.col("purchase_id").alias("sale"))
        payments = shop.payments.dropDuplicates(["payment_id"]).join(found, "payment_id")
        assigned = payments.where("sale IS NOT NULL").withColumn("purchase_id", F.col("sale")).select(*shop.payments.columns)
        store.append_tables("payment_matches", {
            "assigned": assigned, "for_review": payments.where("sale IS NULL").drop("sale"), "matches": matches}, batch_id)
    return store.spark.read.parquet(written)


def listing_survival(shop: Shop, as_of: dt.date | str | None = None) -> DataFrame:
    """Per category and number of days on which a listing sold, the share still unsold after so many days.

    A listing not sold before ``as_of`` counts as at risk up to that day and
    never as sold (the product-limit estimate).
    """
    today = as_date(as_of)
    sold = (shop.purchases.where(is_counted_sale() & (F.col("created_at") < today)).groupBy("product_id")
            .agg(F.min("created_at").alias("sold_at")))
    listings = (shop.products.where(F.col("created_at") < today).select("product_id", "category", "created_at")
                .join(sold, "product_id", "left").where("sold_at IS NULL OR sold_at >= created_at"))
    days = F.datediff(F.coalesce(F.to_date("sold_at"), today), F.to_date("created_at"))
    per_day = listings.groupBy("category", days.alias("days")).agg(
        F.count("*").alias("listings"), F.count("sold_at").alias("sold"))
    by_days = Window.partitionBy("category").orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("listings").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    lasting = F.product(1 - F.col("sold") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.withColumn("unsold_share", lasting).where("sold > 0").select(
        "category", "days", "at_risk", "sold", "unsold_share")


LISTING_SURVIVAL_SQL = """
WITH sales AS (SELECT product_id, min(created_at) AS sold_at FROM purchases
               WHERE status IN ('delivered', 'paid', 'shipped') AND created_at < DATE '2026-01-01' GROUP BY ALL),
listings AS (SELECT category, sold_at IS NOT NULL AS is_sold,
                    date_diff('day', CAST(created_at AS DATE), coalesce(CAST(sold_at AS DATE), DATE '2026-01-01')) AS days
             FROM products LEFT JOIN sales USING (product_id)
             WHERE created_at < DATE '2026-01-01' AND (sold_at IS NULL OR sold_at >= created_at)),
steps AS (SELECT DISTINCT category, days FROM listings WHERE is_sold),
counts AS (SELECT s.category, s.days, count(*) AS at_risk, count(*) FILTER (WHERE is_sold AND l.days = s.days) AS sold
           FROM steps s JOIN listings l ON s.category IS NOT DISTINCT FROM l.category AND l.days >= s.days GROUP BY ALL)
SELECT category, CAST(days AS INTEGER) AS days, at_risk, sold,
       product(1 - sold / at_risk) OVER (PARTITION BY category ORDER BY days) AS unsold_share FROM counts
"""
