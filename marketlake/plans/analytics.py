"""Marketplace analytics beyond the ten reports.

Same conventions as :mod:`marketlake.plans.reports`: verbatim copies of a
``users``/``purchases`` row count once, counted sales are delivered, paid or
shipped purchases, money is summed exactly and means are rounded half away
from zero.  Big inputs are filtered and projected before the first shuffle
and reduced with ordinary (map-side combined) aggregates before any join, so
hot sellers and products cost one partial row per task rather than one row
per purchase.  Every function has a DuckDB restatement (``*_SQL``).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.exact import (
    days_since, exact_mean, exact_rating_mean, exact_sum, exact_sum_or_zero, is_counted_sale,
    mean_of, month_label, percent_of, share,
)
from marketlake.operators.ranking import group_medians
from marketlake.plans.loading import status_rank, valid_updates
from marketlake.plans.oracle_sql import COUNTED, avg2, mean2, percent2
from marketlake.schema import PURCHASE_STATUSES
from marketlake.sources.tables import Shop


def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _counted(shop: Shop, *cols: str) -> DataFrame:
    wanted = ["purchase_id", *[c for c in cols if c != "purchase_id"]]
    return shop.purchases_once(shop.purchases.where(is_counted_sale()).select(*wanted))


def _purchases(shop: Shop, *cols: str) -> DataFrame:
    wanted = ["purchase_id", *[c for c in cols if c != "purchase_id"]]
    return shop.purchases_once(shop.purchases.select(*wanted))


def _unicode_trim_lower(c: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


# -- purchases vs listings ---------------------------------------------------

def overpaid_purchases(shop: Shop) -> DataFrame:
    """Counted sales paid above the listing price, with the markup percentage."""
    sales = _counted(shop, "product_id", "seller_id", "amount")
    products = shop.products.select("product_id", F.col("price").alias("listed_price"))
    return (sales.join(products, "product_id")
            .where(F.col("amount") > F.col("listed_price"))
            .select("purchase_id", "product_id", "seller_id", "listed_price", "amount",
                    percent_of(F.col("amount") - F.col("listed_price"),
                               F.col("listed_price")).alias("markup_percent")))


OVERPAID_PURCHASES_SQL = f"""
WITH pu AS (SELECT DISTINCT * FROM purchases WHERE status IN {COUNTED})
SELECT pu.purchase_id, pu.product_id, pu.seller_id, p.price AS listed_price, pu.amount,
       {percent2('pu.amount - p.price', 'p.price')} AS markup_percent
FROM pu JOIN products p ON pu.product_id = p.product_id
WHERE pu.amount > p.price
"""


def seller_mismatch_purchases(shop: Shop) -> DataFrame:
    """Purchases whose recorded seller is not the listing's seller."""
    deals = _purchases(shop, "product_id", "seller_id", "status")
    products = shop.products.select("product_id", F.col("seller_id").alias("product_seller_id"))
    return (deals.join(products, "product_id")
            .where(F.col("seller_id") != F.col("product_seller_id"))
            .select("purchase_id", "product_id", F.col("seller_id").alias("purchase_seller_id"),
                    "product_seller_id", "status"))


SELLER_MISMATCH_PURCHASES_SQL = """
WITH pu AS (SELECT DISTINCT * FROM purchases)
SELECT pu.purchase_id, pu.product_id, pu.seller_id AS purchase_seller_id,
       p.seller_id AS product_seller_id, pu.status
FROM pu JOIN products p ON pu.product_id = p.product_id
WHERE pu.seller_id <> p.seller_id
"""


def resold_products(shop: Shop) -> DataFrame:
    """Listings with at least two counted sales."""
    per_product = (_counted(shop, "product_id", "buyer_id", "created_at")
                   .groupBy("product_id")
                   .agg(F.count("purchase_id").alias("sales"),
                        F.countDistinct("buyer_id").alias("buyers"),
                        F.min("created_at").alias("first_sale_at"),
                        F.max("created_at").alias("last_sale_at"))
                   .where(F.col("sales") >= 2))
    return (shop.products.select("product_id", "title", "status").join(per_product, "product_id")
            .select("product_id", "title", "status", "sales", "buyers", "first_sale_at",
                    "last_sale_at"))


RESOLD_PRODUCTS_SQL = f"""
WITH pu AS (SELECT DISTINCT * FROM purchases WHERE status IN {COUNTED})
SELECT p.product_id, p.title, p.status, count(*) AS sales, count(DISTINCT pu.buyer_id) AS buyers,
       min(pu.created_at) AS first_sale_at, max(pu.created_at) AS last_sale_at
FROM pu JOIN products p ON pu.product_id = p.product_id
GROUP BY p.product_id, p.title, p.status HAVING count(*) >= 2
"""


# -- payments ----------------------------------------------------------------

def _payments_per_purchase(shop: Shop) -> DataFrame:
    p = shop.payments
    completed = F.col("status") == "completed"
    return (p.groupBy("purchase_id")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max(F.coalesce(completed, F.lit(False))).alias("has_completed"),
                 F.sum(F.when(completed, F.col("amount"))).alias("completed_sum"),
                 F.min("created_at").alias("first_payment_at")))


def purchases_without_payment(shop: Shop) -> DataFrame:
    """Paid, shipped or delivered deals with no completed payment."""
    deals = _counted(shop, "status", "amount", "paid_at")
    return (deals.join(_payments_per_purchase(shop), "purchase_id", "left")
            .where(~F.coalesce("has_completed", F.lit(False)))
            .select("purchase_id", "status", "amount", "paid_at",
                    F.coalesce("attempts", _zero()).alias("attempts")))


PURCHASES_WITHOUT_PAYMENT_SQL = f"""
WITH pu AS (SELECT DISTINCT * FROM purchases WHERE status IN {COUNTED})
SELECT pu.purchase_id, pu.status, pu.amount, pu.paid_at,
       (SELECT count(*) FROM payments y WHERE y.purchase_id = pu.purchase_id) AS attempts
FROM pu
WHERE NOT EXISTS (SELECT 1 FROM payments y
                  WHERE y.purchase_id = pu.purchase_id AND y.status = 'completed')
"""


def payment_reconciliation(shop: Shop) -> DataFrame:
    """Counted sales matched with their payment attempts."""
    deals = _counted(shop, "amount", "created_at")
    zero = F.lit(Decimal("0.00")).cast("decimal(20,2)")
    completed_total = F.coalesce(F.col("completed_sum").cast("decimal(20,2)"), zero)
    return (deals.join(_payments_per_purchase(shop), "purchase_id", "left")
            .select("purchase_id", "amount", F.coalesce("attempts", _zero()).alias("attempts"),
                    completed_total.alias("completed_total"),
                    (completed_total - F.col("amount")).cast("decimal(21,2)").alias("difference"),
                    "first_payment_at",
                    F.coalesce(F.col("first_payment_at") < F.col("created_at"),
                               F.lit(False)).alias("paid_before_created")))


PAYMENT_RECONCILIATION_SQL = f"""
WITH pu AS (SELECT DISTINCT * FROM purchases WHERE status IN {COUNTED}),
y AS (SELECT purchase_id, count(*) AS attempts,
             sum(CASE WHEN status = 'completed' THEN amount END) AS completed_sum,
             min(created_at) AS first_payment_at
      FROM payments GROUP BY purchase_id)
SELECT pu.purchase_id, pu.amount, coalesce(y.attempts, 0) AS attempts,
       CAST(coalesce(y.completed_sum, 0) AS DECIMAL(20,2)) AS completed_total,
       CAST(coalesce(y.completed_sum, 0) - pu.amount AS DECIMAL(21,2)) AS difference,
       y.first_payment_at,
       coalesce(y.first_payment_at < pu.created_at, false) AS paid_before_created
FROM pu LEFT JOIN y ON pu.purchase_id = y.purchase_id
"""


def payment_method_summary(shop: Shop) -> DataFrame:
    """Payment attempts per method, ignoring case and surrounding white space."""
    status = F.col("status")
    return (shop.payments.groupBy(_unicode_trim_lower("method").alias("method_key"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(status == "completed", 1)).alias("completed"),
                 F.count(F.when(status == "failed", 1)).alias("failed"),
                 F.count(F.when(status == "refunded", 1)).alias("refunded"),
                 exact_sum_or_zero(F.when(status == "completed", F.col("amount")))
                 .alias("completed_amount"),
                 F.countDistinct("purchase_id").alias("purchases")))


PAYMENT_METHOD_SUMMARY_SQL = """
SELECT lower(trim(method, ' ' || chr(9) || chr(10) || chr(13))) AS method_key,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'refunded') AS refunded,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(20,2))
         AS completed_amount,
       count(DISTINCT purchase_id) AS purchases
FROM payments GROUP BY 1
"""


def payment_status_by_month(shop: Shop) -> DataFrame:
    """Payment attempts and amounts per calendar month and status as stored."""
    return (shop.payments.groupBy(month_label("created_at").alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("attempts"), exact_sum("amount").alias("amount_total"),
                 F.countDistinct("purchase_id").alias("purchases")))


PAYMENT_STATUS_BY_MONTH_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, status, count(*) AS attempts,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount_total,
       count(DISTINCT purchase_id) AS purchases
FROM payments GROUP BY 1, 2
"""


def failed_payment_recovery(shop: Shop) -> DataFrame:
    """For purchases with a failed attempt: did a later attempt complete, and when."""
    p = shop.payments
    failed = (p.where(F.col("status") == "failed").groupBy("purchase_id")
              .agg(F.count(F.lit(1)).alias("failed_attempts"),
                   F.min("created_at").alias("first_failed_at")))
    recovered = (p.where(F.col("status") == "completed").select("purchase_id", "created_at")
                 .join(failed.select("purchase_id", "first_failed_at"), "purchase_id")
                 .where(F.col("created_at") >= F.col("first_failed_at"))
                 .groupBy("purchase_id").agg(F.min("created_at").alias("recovered_at")))
    return (failed.join(recovered, "purchase_id", "left")
            .select("purchase_id", "failed_attempts", "first_failed_at",
                    F.col("recovered_at").isNotNull().alias("recovered"), "recovered_at",
                    F.timestamp_diff("MINUTE", F.col("first_failed_at"), F.col("recovered_at"))
                    .cast("bigint").alias("minutes_to_recover")))


FAILED_PAYMENT_RECOVERY_SQL = """
WITH f AS (SELECT purchase_id, count(*) AS failed_attempts, min(created_at) AS first_failed_at
           FROM payments WHERE status = 'failed' GROUP BY purchase_id),
r AS (SELECT f.purchase_id, min(y.created_at) AS recovered_at
      FROM f JOIN payments y ON y.purchase_id = f.purchase_id
      WHERE y.status = 'completed' AND y.created_at >= f.first_failed_at
      GROUP BY f.purchase_id)
SELECT f.purchase_id, f.failed_attempts, f.first_failed_at, r.recovered_at IS NOT NULL AS recovered,
       r.recovered_at,
       CAST(floor((epoch_us(r.recovered_at) - epoch_us(f.first_failed_at)) / 60000000) AS BIGINT)
         AS minutes_to_recover
FROM f LEFT JOIN r ON f.purchase_id = r.purchase_id
"""


# -- sellers and buyers ------------------------------------------------------

def seller_scorecard(shop: Shop) -> DataFrame:
    """Sales, revenue, buyers, cancellations and reviews received per seller."""
    counted = is_counted_sale()
    deals = (_purchases(shop, "seller_id", "buyer_id", "amount", "status")
             .groupBy("seller_id")
             .agg(F.count(F.when(counted, 1)).alias("sales"),
                  exact_sum_or_zero(F.when(counted, F.col("amount"))).alias("revenue"),
                  F.countDistinct(F.when(counted, F.col("buyer_id"))).alias("buyers"),
                  F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled")))
    received = (shop.reviews.groupBy(F.col("reviewed_id").alias("seller_id"))
                .agg(F.count(F.lit(1)).alias("reviews_received"),
                     exact_rating_mean("rating").alias("avg_rating_received"),
                     F.count(F.when(F.col("rating") <= 2, 1)).alias("negative_reviews")))
    return (deals.join(received, "seller_id", "left")
            .select("seller_id", "sales", "revenue", "buyers", "cancelled",
                    F.coalesce("reviews_received", _zero()).alias("reviews_received"),
                    "avg_rating_received",
                    F.coalesce("negative_reviews", _zero()).alias("negative_reviews")))


SELLER_SCORECARD_SQL = f"""
WITH pu AS (SELECT DISTINCT * FROM purchases),
s AS (SELECT seller_id,
             count(*) FILTER (WHERE status IN {COUNTED}) AS sales,
             CAST(coalesce(sum(amount) FILTER (WHERE status IN {COUNTED}), 0) AS DECIMAL(20,2))
               AS revenue,
             count(DISTINCT buyer_id) FILTER (WHERE status IN {COUNTED}) AS buyers,
             count(*) FILTER (WHERE status = 'cancelled') AS cancelled
      FROM pu GROUP BY seller_id),
r AS (SELECT reviewed_id, count(*) AS n, {avg2('rating')} AS mean,
             count(*) FILTER (WHERE rating <= 2) AS neg
      FROM reviews GROUP BY reviewed_id)
SELECT s.seller_id, s.sales, s.revenue, s.buyers, s.cancelled, coalesce(r.n, 0) AS reviews_received,
       r.mean AS avg_rating_received, coalesce(r.neg, 0) AS negative_reviews
FROM s LEFT JOIN r ON s.seller_id = r.reviewed_id
"""


def buyer_summary(shop: Shop) -> DataFrame:
    """Purchases, counted sales, spend, sellers and first/last purchase per buyer."""
    counted = is_counted_sale()
    return (_purchases(shop, "buyer_id", "seller_id", "amount", "status", "created_at")
            .groupBy("buyer_id")
            .agg(F.count("purchase_id").alias("purchases"),
                 F.count(F.when(counted, 1)).alias("counted"),
                 exact_sum_or_zero(F.when(counted, F.col("amount"))).alias("spend"),
                 F.countDistinct("seller_id").alias("sellers"),
                 F.min("created_at").alias("first_purchase_at"),
                 F.max("created_at").alias("last_purchase_at")))


BUYER_SUMMARY_SQL = f"""
WITH pu AS (SELECT DISTINCT * FROM purchases)
SELECT buyer_id, count(*) AS purchases, count(*) FILTER (WHERE status IN {COUNTED}) AS counted,
       CAST(coalesce(sum(amount) FILTER (WHERE status IN {COUNTED}), 0) AS DECIMAL(20,2)) AS spend,
       count(DISTINCT seller_id) AS sellers, min(created_at) AS first_purchase_at,
       max(created_at) AS last_purchase_at
FROM pu GROUP BY buyer_id
"""


def cancellation_rate_by_seller(shop: Shop) -> DataFrame:
    """Share of each seller's purchases that were cancelled."""
    return (_purchases(shop, "seller_id", "status").groupBy("seller_id")
            .agg(F.count("purchase_id").alias("purchases"),
                 F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"))
            .withColumn("cancel_rate", share(F.col("cancelled"), F.col("purchases"))))


CANCELLATION_RATE_BY_SELLER_SQL = """
WITH pu AS (SELECT DISTINCT * FROM purchases)
SELECT seller_id, count(*) AS purchases, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_rate
FROM pu GROUP BY seller_id
"""


def repeat_buyer_seller_pairs(shop: Shop, min_deals: int = 3) -> DataFrame:
    """Buyer-seller pairs with at least ``min_deals`` counted sales."""
    return (_counted(shop, "buyer_id", "seller_id", "amount", "created_at")
            .groupBy("buyer_id", "seller_id")
            .agg(F.count("purchase_id").alias("deals"), exact_sum("amount").alias("total_amount"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
            .where(F.col("deals") >= min_deals))


REPEAT_BUYER_SELLER_PAIRS_SQL = f"""
WITH pu AS (SELECT DISTINCT * FROM purchases WHERE status IN {COUNTED})
SELECT buyer_id, seller_id, count(*) AS deals, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM pu GROUP BY buyer_id, seller_id HAVING count(*) >= 3
"""


def user_rating_drift(shop: Shop) -> DataFrame:
    """Stored user rating against the mean rating of reviews received (1 to 5)."""
    received = (shop.reviews.where(F.col("rating").between(1, 5))
                .groupBy(F.col("reviewed_id").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("reviews_received"),
                     exact_rating_mean("rating").alias("review_mean")))
    return (shop.users_once("user_id", "rating").join(received, "user_id")
            .select("user_id", F.col("rating").alias("stored_rating"), "reviews_received",
                    "review_mean",
                    (F.col("rating") - F.col("review_mean")).cast("decimal(18,2)").alias("drift")))


USER_RATING_DRIFT_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, rating FROM users),
r AS (SELECT reviewed_id, count(*) AS n, {avg2('rating')} AS mean
      FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY reviewed_id)
SELECT u.user_id, u.rating AS stored_rating, r.n AS reviews_received, r.mean AS review_mean,
       CAST(u.rating - r.mean AS DECIMAL(18,2)) AS drift
FROM u JOIN r ON u.user_id = r.reviewed_id
"""


def users_without_activity(shop: Shop) -> DataFrame:
    """Accounts that never listed, bought, sold, reviewed or were reviewed."""
    ids = (shop.products.select(F.col("seller_id").alias("user_id"))
           .unionByName(shop.purchases.select(F.col("buyer_id").alias("user_id")))
           .unionByName(shop.purchases.select(F.col("seller_id").alias("user_id")))
           .unionByName(shop.reviews.select(F.col("reviewer_id").alias("user_id")))
           .unionByName(shop.reviews.select(F.col("reviewed_id").alias("user_id")))
           .where(F.col("user_id").isNotNull()).distinct())
    return shop.users_once("user_id", "created_at").join(ids, "user_id", "left_anti")


USERS_WITHOUT_ACTIVITY_SQL = """
SELECT DISTINCT user_id, created_at FROM users u
WHERE user_id NOT IN (SELECT seller_id FROM products WHERE seller_id IS NOT NULL
                      UNION SELECT buyer_id FROM purchases WHERE buyer_id IS NOT NULL
                      UNION SELECT seller_id FROM purchases WHERE seller_id IS NOT NULL
                      UNION SELECT reviewer_id FROM reviews WHERE reviewer_id IS NOT NULL
                      UNION SELECT reviewed_id FROM reviews WHERE reviewed_id IS NOT NULL)
"""


# -- reviews -----------------------------------------------------------------

def suspicious_reviews(shop: Shop) -> DataFrame:
    """Self-reviews, reviews by outsiders, of undelivered deals, or repeated per deal.

    The join with purchases partitions the reviews by purchase_id, which also
    satisfies the window over (purchase_id, reviewer_id): one shuffle in all.
    """
    deals = _purchases(shop, "buyer_id", "seller_id", "status")
    reviews = shop.reviews.select("review_id", "purchase_id", "reviewer_id", "reviewed_id")
    same = Window.partitionBy("purchase_id", "reviewer_id")
    flagged = (reviews.join(deals, "purchase_id")
               .select("review_id", "purchase_id",
                       (F.col("reviewer_id") == F.col("reviewed_id")).alias("self_review"),
                       ((F.col("reviewer_id") != F.col("buyer_id"))
                        & (F.col("reviewer_id") != F.col("seller_id"))).alias("outsider"),
                       (~F.coalesce(F.col("status") == "delivered", F.lit(False))).alias("undelivered"),
                       (F.count(F.lit(1)).over(same) > 1).alias("repeated")))
    return flagged.where(F.col("self_review") | F.col("outsider") | F.col("undelivered")
                         | F.col("repeated"))


SUSPICIOUS_REVIEWS_SQL = """
WITH pu AS (SELECT DISTINCT * FROM purchases),
f AS (SELECT r.review_id, r.purchase_id, r.reviewer_id = r.reviewed_id AS self_review,
             r.reviewer_id <> pu.buyer_id AND r.reviewer_id <> pu.seller_id AS outsider,
             coalesce(pu.status <> 'delivered', true) AS undelivered,
             (SELECT count(*) FROM reviews r2 WHERE r2.purchase_id = r.purchase_id
                AND r2.reviewer_id = r.reviewer_id) > 1 AS repeated
      FROM reviews r JOIN pu ON r.purchase_id = pu.purchase_id)
SELECT * FROM f WHERE self_review OR outsider OR undelivered OR repeated
"""


def mutual_review_pairs(shop: Shop) -> DataFrame:
    """Pairs of users who reviewed each other, with counts and means both ways."""
    directed = (shop.reviews.where(F.col("reviewer_id") != F.col("reviewed_id"))
                .groupBy("reviewer_id", "reviewed_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col("rating").cast("decimal(20,0)")).alias("s")))
    a_to_b = F.col("reviewer_id") < F.col("reviewed_id")
    pairs = (directed.select(F.least("reviewer_id", "reviewed_id").alias("user_a"),
                             F.greatest("reviewer_id", "reviewed_id").alias("user_b"),
                             F.when(a_to_b, F.col("n")).alias("ab_n"),
                             F.when(a_to_b, F.col("s")).alias("ab_s"),
                             F.when(~a_to_b, F.col("n")).alias("ba_n"),
                             F.when(~a_to_b, F.col("s")).alias("ba_s"))
             .groupBy("user_a", "user_b")
             .agg(F.sum("ab_n").alias("a_to_b"), F.sum("ab_s").alias("ab_s"),
                  F.sum("ba_n").alias("b_to_a"), F.sum("ba_s").alias("ba_s"))
             .where(F.col("a_to_b").isNotNull() & F.col("b_to_a").isNotNull()))
    return pairs.select("user_a", "user_b", "a_to_b", "b_to_a",
                        mean_of(F.col("ab_s").cast("decimal(20,0)"), "a_to_b").alias("a_to_b_mean"),
                        mean_of(F.col("ba_s").cast("decimal(20,0)"), "b_to_a").alias("b_to_a_mean"))


MUTUAL_REVIEW_PAIRS_SQL = f"""
WITH d AS (SELECT reviewer_id AS x, reviewed_id AS y, count(*) AS n, sum(rating) AS s
           FROM reviews WHERE reviewer_id <> reviewed_id GROUP BY 1, 2)
SELECT ab.x AS user_a, ab.y AS user_b, ab.n AS a_to_b, ba.n AS b_to_a,
       {mean2('ab.s', 'ab.n')} AS a_to_b_mean, {mean2('ba.s', 'ba.n')} AS b_to_a_mean
FROM d ab JOIN d ba ON ab.x = ba.y AND ab.y = ba.x
WHERE ab.x < ab.y
"""


def review_rating_by_category(shop: Shop) -> DataFrame:
    """Reviews, mean rating, negative and zero ratings per product category."""
    reviews = shop.reviews.select("purchase_id", "rating")
    deals = _purchases(shop, "product_id")
    products = shop.products.select("product_id", "category")
    return (reviews.join(deals, "purchase_id").join(products, "product_id")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 exact_rating_mean("rating").alias("avg_rating"),
                 F.count(F.when(F.col("rating") <= 2, 1)).alias("negative"),
                 F.count(F.when(F.col("rating") == 0, 1)).alias("zero_ratings")))


REVIEW_RATING_BY_CATEGORY_SQL = f"""
WITH pu AS (SELECT DISTINCT purchase_id, product_id FROM purchases)
SELECT p.category, count(*) AS reviews, {avg2('r.rating')} AS avg_rating,
       count(*) FILTER (WHERE r.rating <= 2) AS negative,
       count(*) FILTER (WHERE r.rating = 0) AS zero_ratings
FROM reviews r JOIN pu ON r.purchase_id = pu.purchase_id JOIN products p ON pu.product_id = p.product_id
GROUP BY p.category
"""


def review_coverage_by_month(shop: Shop) -> DataFrame:
    """Share of delivered deals per month reviewed by their own buyer."""
    delivered = shop.purchases_once(
        shop.purchases.where(F.col("status") == "delivered")
        .select("purchase_id", "buyer_id", "created_at"))
    by_buyer = (shop.reviews.select("purchase_id", F.col("reviewer_id").alias("buyer_id"))
                .distinct().withColumn("_reviewed", F.lit(1)))
    return (delivered.join(by_buyer, ["purchase_id", "buyer_id"], "left")
            .groupBy(month_label("created_at").alias("month"))
            .agg(F.count("purchase_id").alias("delivered"),
                 F.count("_reviewed").alias("reviewed"))
            .withColumn("coverage", share(F.col("reviewed"), F.col("delivered"))))


REVIEW_COVERAGE_BY_MONTH_SQL = """
WITH pu AS (SELECT DISTINCT * FROM purchases WHERE status = 'delivered')
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS delivered,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM reviews r WHERE r.purchase_id = pu.purchase_id
                                        AND r.reviewer_id = pu.buyer_id)) AS reviewed,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM reviews r WHERE r.purchase_id = pu.purchase_id
                                        AND r.reviewer_id = pu.buyer_id)) / count(*) AS coverage
FROM pu GROUP BY 1
"""


# -- listings ----------------------------------------------------------------

def price_band_histogram(shop: Shop) -> DataFrame:
    """Active listings per category in decimal price bands (0, 10, 100, ...)."""
    price = F.col("price")
    digits = F.length(F.floor(price).cast("string"))
    band = F.when(price < 10, F.lit(0)).otherwise(F.pow(F.lit(10), digits - 1))
    return (shop.products.where(F.col("status") == "active")
            .groupBy("category", band.cast("decimal(12,2)").alias("band_low"))
            .agg(F.count(F.lit(1)).alias("products"), exact_sum("price").alias("band_total")))


PRICE_BAND_HISTOGRAM_SQL = """
SELECT category,
       CAST(CASE WHEN price < 10 THEN 0
                 ELSE 10 ^ (length(CAST(CAST(floor(price) AS BIGINT) AS VARCHAR)) - 1) END
            AS DECIMAL(12,2)) AS band_low,
       count(*) AS products, CAST(sum(price) AS DECIMAL(20,2)) AS band_total
FROM products WHERE status = 'active' GROUP BY 1, 2
"""


def product_snapshot_as_of(shop: Shop, as_of: dt.datetime | str = "2025-06-30 00:00:00") -> DataFrame:
    """Listings whose validity interval contains ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    t = F.lit(as_of).cast("timestamp_ntz")
    return (shop.products
            .where((F.col("valid_from") <= t)
                   & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
            .select("product_id", "seller_id", "category", "price", "status", "is_current"))


PRODUCT_SNAPSHOT_AS_OF_SQL = """
SELECT product_id, seller_id, category, price, status, is_current FROM products
WHERE valid_from <= TIMESTAMP '2025-06-30 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-06-30 00:00:00')
"""


def category_price_stats(shop: Shop) -> DataFrame:
    """Count, min, exact median, max and mean of listing prices per category and status."""
    products = shop.products.select("category", "status", "price")
    stats = (products.groupBy("category", "status")
             .agg(F.count(F.lit(1)).alias("listings"), F.min("price").alias("min_price"),
                  F.max("price").alias("max_price"), exact_mean("price").alias("mean_price")))
    medians = (group_medians(products, ["category", "status"], "price", "median_price")
               .withColumnsRenamed({"category": "m_category", "status": "m_status"}))
    on = (F.col("category").eqNullSafe(F.col("m_category"))
          & F.col("status").eqNullSafe(F.col("m_status")))
    return (stats.join(medians, on, "left")
            .select("category", "status", "listings", "min_price", "median_price",
                    "max_price", "mean_price"))


CATEGORY_PRICE_STATS_SQL = f"""
SELECT category, status, count(*) AS listings, min(price) AS min_price,
       median(CAST(price AS DOUBLE)) AS median_price, max(price) AS max_price,
       {avg2('price')} AS mean_price
FROM products GROUP BY 1, 2
"""


def stale_listings(shop: Shop, as_of: dt.date | str | None = None, min_days: int = 180) -> DataFrame:
    """Active listings at least ``min_days`` old that never had a counted sale."""
    sold = shop.purchases.where(is_counted_sale()).select("product_id").distinct()
    return (shop.products.where(F.col("status") == "active")
            .join(sold, "product_id", "left_anti")
            .withColumn("days_listed", days_since("created_at", as_of))
            .where(F.col("days_listed") >= min_days)
            .select("product_id", "seller_id", "category", "price", "days_listed"))


STALE_LISTINGS_SQL = f"""
SELECT product_id, seller_id, category, price,
       CAST(DATE '2026-01-01' - CAST(created_at AS DATE) AS INTEGER) AS days_listed
FROM products p
WHERE status = 'active' AND DATE '2026-01-01' - CAST(created_at AS DATE) >= 180
  AND NOT EXISTS (SELECT 1 FROM purchases pu WHERE pu.product_id = p.product_id
                  AND pu.status IN {COUNTED})
"""


def stale_pending_purchases(shop: Shop, as_of: dt.date | str | None = None,
                            min_days: int = 7) -> DataFrame:
    """Purchases pending for at least ``min_days`` days, oldest first."""
    pending = shop.purchases_once(
        shop.purchases.where(F.col("status") == "pending")
        .select("purchase_id", "buyer_id", "seller_id", "amount", "created_at"))
    return (pending.withColumn("days_pending", days_since("created_at", as_of))
            .where(F.col("days_pending") >= min_days)
            .orderBy("created_at", "purchase_id"))


STALE_PENDING_PURCHASES_SQL = """
SELECT DISTINCT purchase_id, buyer_id, seller_id, amount, created_at,
       CAST(DATE '2026-01-01' - CAST(created_at AS DATE) AS INTEGER) AS days_pending
FROM purchases
WHERE status = 'pending' AND DATE '2026-01-01' - CAST(created_at AS DATE) >= 7
"""


def account_contacts(shop: Shop) -> DataFrame:
    """``kind, contact_key, user_id``: each account's normalised email and phone, unless empty."""
    users = shop.users.select("user_id", "email", "phone")
    return (users.select(F.lit("email").alias("kind"),
                         _unicode_trim_lower("email").alias("contact_key"), "user_id")
            .unionByName(users.select(F.lit("phone").alias("kind"),
                                      F.regexp_replace("phone", "[^0-9]", "").alias("contact_key"),
                                      "user_id"))
            .where(F.col("contact_key").isNotNull() & (F.col("contact_key") != ""))
            .distinct())


def duplicate_user_contacts(shop: Shop) -> DataFrame:
    """Distinct accounts sharing a normalised email or phone."""
    return (account_contacts(shop).groupBy("kind", "contact_key")
            .agg(F.count("user_id").alias("accounts"),
                 F.array_sort(F.collect_list("user_id")).alias("user_ids"))
            .where(F.col("accounts") >= 2))


DUPLICATE_USER_CONTACTS_SQL = """
WITH k AS (SELECT DISTINCT 'email' AS kind, lower(trim(email)) AS contact_key, user_id FROM users
           UNION
           SELECT DISTINCT 'phone', regexp_replace(phone, '[^0-9]', '', 'g'), user_id FROM users)
SELECT kind, contact_key, count(*) AS accounts, list_sort(list(user_id)) AS user_ids
FROM k WHERE contact_key IS NOT NULL AND contact_key <> ''
GROUP BY 1, 2 HAVING count(*) >= 2
"""


# -- time series -------------------------------------------------------------

def purchase_status_by_month(shop: Shop) -> DataFrame:
    """Purchases and amounts per creation month and status as stored."""
    return (_purchases(shop, "status", "amount", "created_at")
            .groupBy(month_label("created_at").alias("month"), "status")
            .agg(F.count("purchase_id").alias("purchases"), exact_sum("amount").alias("amount_total")))


PURCHASE_STATUS_BY_MONTH_SQL = """
WITH pu AS (SELECT DISTINCT * FROM purchases)
SELECT strftime(created_at, '%Y-%m') AS month, status, count(*) AS purchases,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount_total
FROM pu GROUP BY 1, 2
"""


def buyer_cohort_retention(shop: Shop) -> DataFrame:
    """Buyers per first-purchase month and how many buy again in later months."""
    month_no = F.year("created_at") * 12 + F.month("created_at") - 1
    active = _counted(shop, "buyer_id", "created_at").select(
        "buyer_id", month_no.alias("m")).distinct()
    first = active.groupBy("buyer_id").agg(F.min("m").alias("c"))
    per_cell = (active.join(first, "buyer_id")
                .groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("months_after"))
                .agg(F.count(F.lit(1)).alias("buyers")))
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    label = F.format_string("%04d-%02d", (F.col("c") / 12).cast("int"), F.col("c") % 12 + 1)
    return (per_cell.join(sizes, "c")
            .select(label.alias("cohort_month"), "months_after", "buyers", "cohort_size"))


BUYER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT buyer_id, year(created_at) * 12 + month(created_at) - 1 AS m
           FROM purchases WHERE status IN {COUNTED}),
f AS (SELECT buyer_id, min(m) AS c FROM a GROUP BY buyer_id),
s AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c)
SELECT printf('%04d-%02d', f.c // 12, f.c % 12 + 1) AS cohort_month,
       CAST(a.m - f.c AS INTEGER) AS months_after, count(*) AS buyers, s.cohort_size
FROM a JOIN f ON a.buyer_id = f.buyer_id JOIN s ON f.c = s.c
GROUP BY f.c, a.m - f.c, s.cohort_size
"""


def daily_revenue_running_total(shop: Shop) -> DataFrame:
    """Daily counted-sale revenue, running total and trailing seven-day sum.

    The windows run over the per-day table, one row per calendar day, whose
    size is bounded by the date range rather than by the purchase volume.
    """
    daily = (_counted(shop, "amount", "created_at")
             .groupBy(F.to_date("created_at").alias("day"))
             .agg(exact_sum_or_zero("amount").alias("revenue")))
    by_day = Window.orderBy("day")
    return daily.select(
        "day", "revenue",
        F.sum("revenue").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(22,2)").alias("running_revenue"),
        F.sum("revenue").over(Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0))
        .cast("decimal(22,2)").alias("revenue_7d"))


DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH d AS (SELECT CAST(created_at AS DATE) AS day, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue
           FROM (SELECT DISTINCT * FROM purchases WHERE status IN {COUNTED}) GROUP BY 1)
SELECT day, revenue,
       CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(22,2)) AS running_revenue,
       CAST(sum(revenue) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
            AS DECIMAL(22,2)) AS revenue_7d
FROM d
"""


def seller_sales_concentration(shop: Shop) -> DataFrame:
    """Per month: sellers, the top seller and its share, and the sum of squared shares.

    Two aggregations and no join: the month totals, the top seller (a max over
    (revenue, -seller_id)) and the sum of squared revenues come out of one
    pass over the per-(month, seller) revenues.
    """
    per_seller = (_counted(shop, "seller_id", "amount", "created_at")
                  .groupBy(month_label("created_at").alias("month"), "seller_id")
                  .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("r")))
    r = F.col("r").cast("double")
    per_month = (per_seller.groupBy("month")
                 .agg(F.count("seller_id").alias("sellers"), F.sum("r").alias("total"),
                      F.sum(r * r).alias("sq"),
                      F.max(F.struct(F.col("r"), (-F.col("seller_id")).alias("neg"))).alias("top"))
                 .where(F.col("total") > 0))
    total = F.col("total").cast("double")
    return per_month.select(
        "month", "sellers", (-F.col("top.neg")).alias("top_seller_id"),
        (F.col("top.r").cast("double") / total).alias("top_share"),
        (F.col("sq") / (total * total)).alias("hhi"))


SELLER_SALES_CONCENTRATION_SQL = f"""
WITH s AS (SELECT strftime(created_at, '%Y-%m') AS month, seller_id, coalesce(sum(amount), 0) AS r
           FROM (SELECT DISTINCT * FROM purchases WHERE status IN {COUNTED})
           GROUP BY 1, 2),
m AS (SELECT month, count(*) AS sellers, sum(r) AS total FROM s GROUP BY 1),
t AS (SELECT month, arg_min(seller_id, (-r, seller_id)) AS top_seller_id, max(r) AS top_r
      FROM s GROUP BY 1)
SELECT m.month, m.sellers, t.top_seller_id, CAST(t.top_r AS DOUBLE) / CAST(m.total AS DOUBLE) AS top_share,
       (SELECT sum((CAST(s.r AS DOUBLE) / CAST(m.total AS DOUBLE)) ^ 2) FROM s WHERE s.month = m.month) AS hhi
FROM m JOIN t ON m.month = t.month WHERE m.total > 0
"""


def _ranked(df: DataFrame, group: str, k: int) -> DataFrame:
    """Rows with rank (1 + strictly greater revenues in the group) at most k.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so only the leading candidates of each group travel.
    """
    w = Window.partitionBy(group).orderBy(F.col("revenue").desc())
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def seller_rank_in_category(shop: Shop, k: int = 3) -> DataFrame:
    """Top-k sellers by counted-sale revenue within each product category."""
    per_product_seller = (_counted(shop, "product_id", "seller_id", "amount")
                          .groupBy("product_id", "seller_id").agg(F.sum("amount").alias("s")))
    revenue = (per_product_seller.join(shop.products.select("product_id", "category"), "product_id")
               .groupBy("category", "seller_id")
               .agg(F.coalesce(F.sum("s"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))
    return (_ranked(revenue, "category", k)
            .select("category", "seller_id", "revenue", F.col("rank").cast("int")))


SELLER_RANK_IN_CATEGORY_SQL = f"""
WITH r AS (SELECT p.category, pu.seller_id, CAST(coalesce(sum(pu.amount), 0) AS DECIMAL(20,2)) AS revenue
           FROM (SELECT DISTINCT * FROM purchases WHERE status IN {COUNTED}) pu
           JOIN products p ON pu.product_id = p.product_id GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
SELECT * FROM k WHERE rank <= 3
"""


def top_sellers_per_month(shop: Shop, k: int = 5) -> DataFrame:
    """Top-k sellers by counted-sale revenue in each month."""
    revenue = (_counted(shop, "seller_id", "amount", "created_at")
               .groupBy(month_label("created_at").alias("month"), "seller_id")
               .agg(F.count("purchase_id").alias("sales"),
                    exact_sum_or_zero("amount").alias("revenue")))
    return (_ranked(revenue, "month", k)
            .select("month", "seller_id", "sales", "revenue", F.col("rank").cast("int")))


TOP_SELLERS_PER_MONTH_SQL = f"""
WITH r AS (SELECT strftime(created_at, '%Y-%m') AS month, seller_id, count(*) AS sales,
                  CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue
           FROM (SELECT DISTINCT * FROM purchases WHERE status IN {COUNTED}) GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
SELECT * FROM k WHERE rank <= 5
"""


def monthly_category_rollup(shop: Shop) -> DataFrame:
    """Counted sales and revenue by (month, category), per month and in total.

    The purchases are aggregated once to (month, category); the subtotal and
    total levels are rolled up from that small table.
    """
    per_product = (_counted(shop, "product_id", "amount", "created_at")
                   .groupBy(month_label("created_at").alias("month"), "product_id")
                   .agg(F.count("purchase_id").alias("n"), F.sum("amount").alias("s")))
    base = (per_product.join(shop.products.select("product_id", "category"), "product_id")
            .groupBy("month", "category")
            .agg(F.sum("n").alias("sales"), F.sum("s").alias("revenue")))
    level = (F.when(F.grouping_id() == 0, 0).when(F.grouping_id() == 1, 1).otherwise(2))
    return (base.rollup("month", "category")
            .agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"),
                 level.alias("level"))
            .select(F.col("level").cast("int"), "month", "category",
                    F.col("sales").cast("bigint"), F.col("revenue").cast("decimal(20,2)")))


MONTHLY_CATEGORY_ROLLUP_SQL = f"""
WITH s AS (SELECT strftime(pu.created_at, '%Y-%m') AS month, p.category, pu.amount
           FROM (SELECT DISTINCT * FROM purchases WHERE status IN {COUNTED}) pu
           JOIN products p ON pu.product_id = p.product_id)
SELECT 0 AS level, month, category, count(*) AS sales, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM s GROUP BY month, category
UNION ALL
SELECT 1, month, NULL, count(*), CAST(sum(amount) AS DECIMAL(20,2)) FROM s GROUP BY month
UNION ALL
SELECT 2, NULL, NULL, count(*), CAST(sum(amount) AS DECIMAL(20,2)) FROM s
"""


def repeat_purchase_rate_by_category(shop: Shop) -> DataFrame:
    """Buyers per category and how many bought in it at least twice."""
    per_product_buyer = (_counted(shop, "product_id", "buyer_id")
                         .groupBy("product_id", "buyer_id").agg(F.count("purchase_id").alias("n")))
    per_buyer = (per_product_buyer.join(shop.products.select("product_id", "category"), "product_id")
                 .groupBy("category", "buyer_id").agg(F.sum("n").alias("n")))
    return (per_buyer.groupBy("category")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_rate", share(F.col("repeat_buyers"), F.col("buyers"))))


REPEAT_PURCHASE_RATE_BY_CATEGORY_SQL = f"""
WITH b AS (SELECT p.category, pu.buyer_id, count(*) AS n
           FROM (SELECT DISTINCT * FROM purchases WHERE status IN {COUNTED}) pu
           JOIN products p ON pu.product_id = p.product_id GROUP BY 1, 2)
SELECT category, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM b GROUP BY 1
"""


def delivery_lead_time(shop: Shop) -> DataFrame:
    """Days from payment to delivery per category: count, mean, exact median, max."""
    deals = shop.purchases_once(
        shop.purchases.where((F.col("status") == "delivered") & F.col("paid_at").isNotNull()
                             & F.col("delivered_at").isNotNull()
                             & (F.col("delivered_at") >= F.col("paid_at")))
        .select("purchase_id", "product_id", "paid_at", "delivered_at"))
    days = (F.timestamp_diff("MICROSECOND", F.col("paid_at"), F.col("delivered_at"))
            .cast("double") / 86_400_000_000.0)
    lead = (deals.join(shop.products.select("product_id", "category"), "product_id")
            .select("category", days.alias("days")))
    stats = (lead.groupBy("category")
             .agg(F.count(F.lit(1)).alias("deliveries"), F.avg("days").alias("mean_days"),
                  F.max("days").alias("max_days")))
    medians = (group_medians(lead, ["category"], "days", "median_days")
               .withColumnRenamed("category", "m_category"))
    return (stats.join(medians, F.col("category").eqNullSafe(F.col("m_category")), "left")
            .select("category", "deliveries", "mean_days", "median_days", "max_days"))


DELIVERY_LEAD_TIME_SQL = """
WITH d AS (SELECT p.category,
                  (epoch_us(pu.delivered_at) - epoch_us(pu.paid_at)) / 86400000000.0 AS days
           FROM (SELECT DISTINCT * FROM purchases WHERE status = 'delivered' AND paid_at IS NOT NULL
                   AND delivered_at IS NOT NULL AND delivered_at >= paid_at) pu
           JOIN products p ON pu.product_id = p.product_id)
SELECT category, count(*) AS deliveries, avg(days) AS mean_days, median(days) AS median_days,
       max(days) AS max_days
FROM d GROUP BY 1
"""


def purchase_lifecycle_times(shop: Shop) -> DataFrame:
    """Hours between the first reported paid, shipped and delivered changes."""
    known = shop.purchases.select("purchase_id").distinct()
    updates = (shop.purchase_updates.where(F.col("status").isin(*PURCHASE_STATUSES))
               .select("purchase_id", "status", "changed_at")
               .join(known, "purchase_id", "left_semi"))

    def first(s: str) -> F.Column:
        return F.min(F.when(F.col("status") == s, F.col("changed_at"))).alias(f"t_{s}")

    stages = (updates.groupBy("purchase_id")
              .agg(first("paid"), first("shipped"), first("delivered"),
                   F.max(F.col("status") == "cancelled").alias("cancelled")))
    created = _purchases(shop, "created_at")

    def hours(a: str, b: str) -> F.Column:
        return F.timestamp_diff("MICROSECOND", F.col(a), F.col(b)).cast("double") / 3_600_000_000.0

    return (stages.join(created, "purchase_id")
            .select("purchase_id", hours("created_at", "t_paid").alias("hours_to_paid"),
                    hours("t_paid", "t_shipped").alias("hours_paid_to_shipped"),
                    hours("t_shipped", "t_delivered").alias("hours_shipped_to_delivered"),
                    "cancelled"))


PURCHASE_LIFECYCLE_TIMES_SQL = """
WITH pu AS (SELECT DISTINCT purchase_id, created_at FROM purchases),
u AS (SELECT DISTINCT purchase_id, status, changed_at FROM purchase_updates
      WHERE status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')),
s AS (SELECT purchase_id, min(changed_at) FILTER (WHERE status = 'paid') AS t_paid,
             min(changed_at) FILTER (WHERE status = 'shipped') AS t_shipped,
             min(changed_at) FILTER (WHERE status = 'delivered') AS t_delivered,
             bool_or(status = 'cancelled') AS cancelled
      FROM u GROUP BY purchase_id)
SELECT s.purchase_id,
       (epoch_us(s.t_paid) - epoch_us(pu.created_at)) / 3600000000.0 AS hours_to_paid,
       (epoch_us(s.t_shipped) - epoch_us(s.t_paid)) / 3600000000.0 AS hours_paid_to_shipped,
       (epoch_us(s.t_delivered) - epoch_us(s.t_shipped)) / 3600000000.0 AS hours_shipped_to_delivered,
       s.cancelled
FROM s JOIN pu ON s.purchase_id = pu.purchase_id
"""


def purchase_funnel_conversion(shop: Shop) -> DataFrame:
    """Per creation month, the share of purchases that reached paid, shipped and delivered.

    A purchase has reached a stage when its stored status or any reported one is
    that stage or a later one.  Both tables are reduced to one row per purchase first.
    """
    stages = ("paid", "shipped", "delivered")
    stage = F.coalesce(F.array_position(F.array(*map(F.lit, stages)), F.col("status")), F.lit(0))
    stored = (shop.purchases.groupBy("purchase_id", month_label("created_at").alias("month"))
              .agg(F.max(stage).alias("stored")))
    reported = shop.purchase_updates.groupBy("purchase_id").agg(F.max(stage).alias("reported"))
    reached = F.greatest("stored", "reported")
    return (stored.join(reported, "purchase_id", "left").groupBy("month")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 *(F.avg((reached >= n).cast("double")).alias(f"{s}_share") for n, s in enumerate(stages, 1))))


PURCHASE_FUNNEL_CONVERSION_SQL = """
WITH seen AS (SELECT purchase_id, status FROM purchases UNION ALL SELECT purchase_id, status FROM purchase_updates),
reached AS (SELECT purchase_id, bool_or(coalesce(status IN ('paid', 'shipped', 'delivered'), false)) AS paid,
                   bool_or(coalesce(status IN ('shipped', 'delivered'), false)) AS shipped,
                   bool_or(coalesce(status = 'delivered', false)) AS delivered
            FROM seen GROUP BY 1)
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS purchases, avg(paid::INT) AS paid_share,
       avg(shipped::INT) AS shipped_share, avg(delivered::INT) AS delivered_share
FROM (SELECT DISTINCT purchase_id, created_at FROM purchases) JOIN reached USING (purchase_id) GROUP BY 1
"""


def purchase_status_history(shop: Shop) -> DataFrame:
    """One row per purchase and period in a status, from the status feed.

    Of updates with equal changed_at the one received last counts, then the later
    stage.  Successive updates with one status form one period.
    """
    latest = F.max(F.struct("received_at", status_rank(F.col("status")).alias("stage"), "status"))["status"]
    changes = (valid_updates(shop.purchase_updates, shop.purchases)
               .groupBy("purchase_id", "changed_at").agg(latest.alias("status")))
    feed = Window.partitionBy("purchase_id").orderBy("changed_at")
    starts = (changes.withColumn("earlier", F.lag("status").over(feed))
              .where("earlier IS NULL OR earlier != status"))
    ends = F.lead("changed_at").over(feed)
    return starts.select("purchase_id", "status", F.col("changed_at").alias("valid_from"), ends.alias("valid_to"),
                         ends.isNull().alias("is_current"))


PURCHASE_STATUS_HISTORY_SQL = """
WITH valid AS (SELECT *, list_position(['pending', 'paid', 'shipped', 'delivered', 'cancelled'], status) AS stage
               FROM purchase_updates WHERE purchase_id IN (SELECT purchase_id FROM purchases)),
final AS (SELECT * FROM valid WHERE stage > 0
          QUALIFY row_number() OVER (PARTITION BY purchase_id, changed_at ORDER BY received_at DESC, stage DESC) = 1),
starts AS (SELECT * FROM final
           QUALIFY lag(status) OVER (PARTITION BY purchase_id ORDER BY changed_at) IS DISTINCT FROM status)
SELECT purchase_id, status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY purchase_id ORDER BY changed_at) AS valid_to, valid_to IS NULL AS is_current
FROM starts
"""
