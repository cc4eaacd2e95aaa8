"""Models: held-out accuracy and what their features may know."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import models
from marketlake.sources.tables import read_shop


def test_delivery_features_know_earlier_months_only(spark):
    deals = spark.sql("""
        SELECT id AS purchase_id, 1L AS product_id, 7L AS seller_id, 'delivered' AS status, at AS created_at, at AS paid_at,
               at + make_interval(0, 0, 0, CAST(id AS INT)) AS delivered_at
        FROM VALUES (1L, TIMESTAMP_NTZ '2025-01-05'), (3L, TIMESTAMP_NTZ '2025-01-06'), (9L, TIMESTAMP_NTZ '2025-03-01') t(id, at)""")
    products = spark.sql("SELECT 1L AS product_id, 'art' AS category")
    shop = models.Shop(users=None, products=products, purchases=deals)
    got = {r["purchase_id"]: (round(r["seller_deliveries"], 3), r["seller_mean_days"], r["days"])
           for r in models.delivery_features(shop).collect()}
    overall = 13 / 3
    assert got == {1: (0.0, overall, 1.0), 3: (0.0, overall, 3.0), 9: (1.099, 2.0, 9.0)}


def test_delivery_predictions_cover_open_deals(spark, sf001):
    got = jobs.delivery_delay_model(spark, sf001)
    purchases = read_shop(spark, sf001).purchases
    still_open = purchases.where("status = 'paid' OR status = 'shipped' AND delivered_at IS NULL")
    assert got.count() == still_open.select("purchase_id").distinct().count()
    assert got.where("predicted_days IS NULL OR predicted_days < 0").isEmpty()


def test_payment_failures_are_ranked_better_than_by_chance(spark, sf001):
    scored = jobs.payment_failure_model(spark, sf001).withColumn("label", F.col("label").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored) > 0.55
