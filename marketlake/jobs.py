"""One runnable job per query: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the tables as ``<name>.parquet``.  Each job
reads what it needs, runs the library function with the documented default
parameters and returns the result DataFrame without collecting it.  Dates
that would otherwise default to "today" are pinned (``AS_OF_DATE``) so runs
are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import quality
from marketlake.plans import accounts, analytics, batch_rows, estimates, loading, models, networks, publish, recommend, reports, timelines
from marketlake.schema import SHOP_SPECS
from marketlake.session import scratch_path
from marketlake.sources.store import FolderStore
from marketlake.sources.tables import read_shop, read_table, table_path
from marketlake.streaming import deadlines
from marketlake.streaming import jobs as streams

#: The fixed "today" used by jobs whose result depends on the current date.
AS_OF_DATE = "2026-01-01"

#: The fixed load time used for defaults, so that reruns give equal rows.
LOAD_TIME = dt.datetime(2026, 1, 1)


# The ten reports -----------------------------------------------------------

def above_category_average(spark: SparkSession, root: str) -> DataFrame:
    return reports.above_category_average(read_shop(spark, root))


def two_sided_users(spark: SparkSession, root: str) -> DataFrame:
    return reports.two_sided_users(read_shop(spark, root))


def top_delivered_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_delivered_sales(read_shop(spark, root))


def seller_inventory(spark: SparkSession, root: str) -> DataFrame:
    return reports.seller_inventory(read_shop(spark, root))


def awaiting_delivery(spark: SparkSession, root: str) -> DataFrame:
    return reports.awaiting_delivery(read_shop(spark, root), as_of=AS_OF_DATE)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_sales(read_shop(spark, root))


def top_rated_user_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_rated_user_activity(read_shop(spark, root))


def discounted_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.discounted_sales(read_shop(spark, root))


def negative_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reports.negative_reviews(read_shop(spark, root))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales(read_shop(spark, root))


# Integrity checks ----------------------------------------------------------

def _signups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_signups")


def check_types(spark: SparkSession, root: str) -> DataFrame:
    shop = read_shop(spark, root)
    signups = loading.signup_row_violations(_signups(spark, root)).where(
        F.col("rule").isin("length", "type"))
    return (quality.union_all([signups, quality.stored_length_violations(shop)])
            .select("table_name", "row_key", "column_name").distinct())


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(read_shop(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(read_shop(spark, root))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domain(read_shop(spark, root))


def check_time_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_time_order(read_shop(spark, root))


def check_distinct_parties(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_distinct_parties(read_shop(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_key(read_shop(spark, root))


def shop_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write the violation table and per-rule totals; the shop tables stay untouched."""
    store = FolderStore(spark, scratch_path(spark, "shop-integrity-audit"))
    violations = quality.integrity_audit(read_shop(spark, root))
    store.replace("violations", violations)
    written = store.read("violations")
    store.replace("violation_counts",
                  written.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations")))
    return written


# Loads ---------------------------------------------------------------------

def _store(spark: SparkSession, root: str, name: str, *bases: str) -> FolderStore:
    return FolderStore(spark, scratch_path(spark, name),
                       bases={b: table_path(root, b) for b in bases})


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    return loading.assign_keys(_signups(spark, root), read_table(spark, root, "users"))


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    return loading.apply_defaults(_signups(spark, root), now=LOAD_TIME)


def load_users(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "load-users", "users")
    return loading.load_users(spark, _signups(spark, root), store, now=LOAD_TIME)


def quarantine_user_signups(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "quarantine-user-signups", "users")
    return loading.quarantine_user_signups(spark, _signups(spark, root), store, now=LOAD_TIME)


def _load(spark: SparkSession, root: str, name: str, parents: tuple[str, ...]) -> DataFrame:
    store = _store(spark, root, f"load-{name}")
    return loading.load_table(spark, name, read_table(spark, root, name), store,
                              {p: read_table(spark, root, p) for p in parents})


def load_products(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "products", ("users",))


def load_purchases(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "purchases", ("users", "products"))


def load_payments(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "payments", ("purchases",))


def load_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "reviews", ("purchases", "users"))


def load_shop_batch(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "load-shop-batch")
    tables = {n: read_table(spark, root, n) for n in SHOP_SPECS}
    return loading.load_shop_batch(spark, tables, store)


def load_valid_shop_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load the valid rows of the five tables into an empty store and set the others aside."""
    store = _store(spark, root, "load-valid-shop-rows")
    return batch_rows.load_valid_rows(spark, {n: read_table(spark, root, n) for n in SHOP_SPECS}, store, "batch")


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts that share an email or phone and move what refers to them."""
    return accounts.merge_duplicate_accounts(read_shop(spark, root), _store(spark, root, "merge-duplicate-accounts"))


def upsert_purchase_updates(spark: SparkSession, root: str) -> DataFrame:
    """Merge the status feed into a store whose purchases start as the given table."""
    store = _store(spark, root, "upsert-purchase-updates", "purchases")
    return loading.upsert_purchase_updates(spark, store,
                                           read_table(spark, root, "purchase_updates"))


def publish_report_tables(spark: SparkSession, root: str) -> DataFrame:
    store = FolderStore(spark, scratch_path(spark, "published-reports"))
    return publish.publish_report_tables(read_shop(spark, root), store, as_of=AS_OF_DATE)


# Analytics -----------------------------------------------------------------

def overpaid_purchases(spark: SparkSession, root: str) -> DataFrame:
    return analytics.overpaid_purchases(read_shop(spark, root))


def seller_mismatch_purchases(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_mismatch_purchases(read_shop(spark, root))


def resold_products(spark: SparkSession, root: str) -> DataFrame:
    return analytics.resold_products(read_shop(spark, root))


def purchases_without_payment(spark: SparkSession, root: str) -> DataFrame:
    return analytics.purchases_without_payment(read_shop(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_reconciliation(read_shop(spark, root))


def payment_method_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_method_summary(read_shop(spark, root))


def payment_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_status_by_month(read_shop(spark, root))


def failed_payment_recovery(spark: SparkSession, root: str) -> DataFrame:
    return analytics.failed_payment_recovery(read_shop(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_scorecard(read_shop(spark, root))


def buyer_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.buyer_summary(read_shop(spark, root))


def cancellation_rate_by_seller(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cancellation_rate_by_seller(read_shop(spark, root))


def repeat_buyer_seller_pairs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_buyer_seller_pairs(read_shop(spark, root))


def user_rating_drift(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_rating_drift(read_shop(spark, root))


def users_without_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.users_without_activity(read_shop(spark, root))


def suspicious_reviews(spark: SparkSession, root: str) -> DataFrame:
    return analytics.suspicious_reviews(read_shop(spark, root))


def mutual_review_pairs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.mutual_review_pairs(read_shop(spark, root))


def review_rating_by_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.review_rating_by_category(read_shop(spark, root))


def review_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.review_coverage_by_month(read_shop(spark, root))


def price_band_histogram(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_band_histogram(read_shop(spark, root))


def product_snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_snapshot_as_of(read_shop(spark, root))


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_price_stats(read_shop(spark, root))


def stale_listings(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stale_listings(read_shop(spark, root), as_of=AS_OF_DATE)


def stale_pending_purchases(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stale_pending_purchases(read_shop(spark, root), as_of=AS_OF_DATE)


def duplicate_user_contacts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duplicate_user_contacts(read_shop(spark, root))


def purchase_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.purchase_status_by_month(read_shop(spark, root))


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.buyer_cohort_retention(read_shop(spark, root))


def daily_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_revenue_running_total(read_shop(spark, root))


def seller_sales_concentration(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_sales_concentration(read_shop(spark, root))


def seller_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_rank_in_category(read_shop(spark, root))


def top_sellers_per_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_sellers_per_month(read_shop(spark, root))


def monthly_category_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_category_rollup(read_shop(spark, root))


def repeat_purchase_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_purchase_rate_by_category(read_shop(spark, root))


def delivery_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return analytics.delivery_lead_time(read_shop(spark, root))


def purchase_lifecycle_times(spark: SparkSession, root: str) -> DataFrame:
    return analytics.purchase_lifecycle_times(read_shop(spark, root))


def purchase_funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return analytics.purchase_funnel_conversion(read_shop(spark, root))


def purchase_status_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.purchase_status_history(read_shop(spark, root))


def payment_purchase_status(spark: SparkSession, root: str) -> DataFrame:
    return timelines.payment_purchase_status(read_shop(spark, root))


def match_unassigned_payments(spark: SparkSession, root: str) -> DataFrame:
    store = FolderStore(spark, scratch_path(spark, "payment-matches"))
    return timelines.match_unassigned_payments(read_shop(spark, root), store)


def listing_survival(spark: SparkSession, root: str) -> DataFrame:
    return timelines.listing_survival(read_shop(spark, root), as_of=AS_OF_DATE)


# Graphs, estimates, samples --------------------------------------------------

def trade_network_components(spark: SparkSession, root: str) -> DataFrame:
    return networks.trade_network_components(read_shop(spark, root))


def trading_circles(spark: SparkSession, root: str) -> DataFrame:
    return networks.trading_circles(read_shop(spark, root))


def review_rings(spark: SparkSession, root: str) -> DataFrame:
    return networks.review_rings(read_shop(spark, root))


def seller_reputation_rank(spark: SparkSession, root: str) -> DataFrame:
    return networks.seller_reputation_rank(read_shop(spark, root))


def approx_monthly_unique_buyers(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_monthly_unique_buyers(read_shop(spark, root))


def approx_category_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_category_price_quantiles(read_shop(spark, root))


def approx_heavy_sellers(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_heavy_sellers(read_shop(spark, root))


def stratified_purchase_sample(spark: SparkSession, root: str) -> DataFrame:
    return estimates.stratified_purchase_sample(read_shop(spark, root))


def similar_listing_pairs(spark: SparkSession, root: str) -> DataFrame:
    return estimates.similar_listing_pairs(read_shop(spark, root))


# Streams -------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[FolderStore, str]:
    base = scratch_path(spark, name)
    return FolderStore(spark, f"{base}/tables"), f"{base}/checkpoints"


def stream_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_dirs(spark, "stream-monthly-sales")
    return streams.stream_monthly_sales(spark, root, store, ckpt)


def stream_category_sales(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_dirs(spark, "stream-category-sales")
    return streams.stream_category_sales(spark, root, store, ckpt,
                                         read_table(spark, root, "products"))


def stream_purchase_state(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_dirs(spark, "stream-purchase-state")
    return streams.stream_purchase_state(spark, root, store, ckpt,
                                         read_table(spark, root, "purchases"))


def stream_late_updates(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_dirs(spark, "stream-late-updates")
    return streams.stream_late_updates(spark, root, store, ckpt)


def stream_awaiting_delivery(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_dirs(spark, "stream-awaiting-delivery")
    return streams.stream_awaiting_delivery(spark, root, store, ckpt)


def stream_hourly_payments(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_dirs(spark, "stream-hourly-payments")
    return streams.stream_hourly_payments(spark, root, store, ckpt)


def stream_buyer_sessions(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_dirs(spark, "stream-buyer-sessions")
    return streams.stream_buyer_sessions(spark, root, store, ckpt)


def stream_negative_review_alerts(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_dirs(spark, "stream-negative-review-alerts")
    return streams.stream_negative_review_alerts(spark, root, read_shop(spark, root),
                                                 f"{store.root}/alerts", ckpt)


def stream_seller_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_dirs(spark, "stream-seller-daily-sales")
    return streams.stream_seller_daily_sales(spark, root, store, ckpt)


def stream_unpaid_purchases(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_dirs(spark, "stream-unpaid-purchases")
    return deadlines.stream_unpaid_purchases(spark, root, store, ckpt)


def stream_overdue_deliveries(spark: SparkSession, root: str) -> DataFrame:
    store, ckpt = _stream_dirs(spark, "stream-overdue-deliveries")
    return deadlines.stream_overdue_deliveries(spark, root, store, ckpt)


# Models --------------------------------------------------------------------

def negative_review_model(spark: SparkSession, root: str) -> DataFrame:
    return models.negative_review_model(read_shop(spark, root))


def listing_price_model(spark: SparkSession, root: str) -> DataFrame:
    return models.listing_price_model(read_shop(spark, root))


def delivery_delay_model(spark: SparkSession, root: str) -> DataFrame:
    return models.delivery_delay_model(read_shop(spark, root))


def buyer_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.buyer_segments(read_shop(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations from all deals, those of the shop and of the collectors' club."""
    deals = [read_table(spark, root, name).select("buyer_id", "product_id") for name in ("purchases", "club_purchases")]
    return recommend.recommended_listings(deals[0].unionByName(deals[1]), read_table(spark, root, "products"))


def payment_failure_model(spark: SparkSession, root: str) -> DataFrame:
    return models.payment_failure_model(read_shop(spark, root))
