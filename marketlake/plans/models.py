"""Predictive jobs trained with Spark ML.

Features are assembled with DataFrame joins and built-in transformers
(tokenising, feature hashing, one-hot encoding), and the estimators are
Spark's distributed ones, so training scales with the cluster.  Hashing keeps
the text feature width fixed however large the vocabulary grows.  Held-out
rows are chosen by id (``id % 5 == 0``) so splits are reproducible and
independent of partitioning.  Prepared rows are written once, since fitting
reads them many times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    FeatureHasher, HashingTF, IDF, OneHotEncoder, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.exact import is_counted_sale
from marketlake.operators.keys import materialize
from marketlake.schema import PRODUCT_CATEGORIES
from marketlake.sources.tables import Shop


def _held_out(id_col: str) -> F.Column:
    return F.col(id_col) % 5 == 0


def _categorical(cols: list[str]) -> list:
    """Index and one-hot encode text columns; unseen or NULL values get their own slot."""
    return [StringIndexer(inputCols=[f"{c}_text" for c in cols], outputCols=[f"{c}_idx" for c in cols],
                          handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols],
                          handleInvalid="keep")]


def _text(col: str, features: int) -> list:
    return [RegexTokenizer(inputCol=f"{col}_text", outputCol=f"{col}_words", pattern=r"(?U)\W+",
                           toLowercase=True),
            HashingTF(inputCol=f"{col}_words", outputCol=f"{col}_tf", numFeatures=features),
            IDF(inputCol=f"{col}_tf", outputCol=f"{col}_vec")]


def _as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({f"{c}_text": F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols})


def _as_category(df: DataFrame, cols: list[str]) -> DataFrame:
    """Category labels for indexing; NULL and empty values become labels of their own."""
    return df.withColumns({f"{c}_text": F.concat(F.lit("v:"), F.coalesce(F.col(c).cast("string"),
                                                                      F.lit("(null)")))
                           for c in cols})


def negative_review_model(shop: Shop) -> DataFrame:
    """Score held-out reviews by how likely they are negative (rating <= 2).

    Features: the comment's words, the deal (amount, status, days from
    purchase to review) and the listing (category, condition, price).  The
    rating itself is never a feature.
    """
    reviews = (shop.reviews.where(F.col("rating").between(0, 5))
               .select("review_id", "purchase_id", "comment", "created_at",
                       (F.col("rating") <= 2).cast("int").alias("label")))
    deals = shop.purchases_once(shop.purchases.select(
        "purchase_id", "product_id", "amount", "status", F.col("created_at").alias("bought_at")))
    products = shop.products.select("product_id", "category", "condition", "price")
    data = (reviews.join(deals, "purchase_id", "left").join(products, "product_id", "left")
            .withColumns({
                "amount_d": F.coalesce(F.col("amount").cast("double"), F.lit(0.0)),
                "price_d": F.log1p(F.greatest(F.coalesce(F.col("price").cast("double"), F.lit(0.0)),
                                              F.lit(0.0))),
                "days_to_review": F.coalesce(F.datediff("created_at", "bought_at").cast("double"),
                                             F.lit(0.0)),
                "overpaid": F.coalesce((F.col("amount") > F.col("price")).cast("double"), F.lit(0.0)),
                "no_comment": F.col("comment").isNull().cast("double")}))
    data = materialize(_as_category(_as_text(data, ["comment"]), ["status", "category", "condition"]),
                       "review-features")
    stages = [*_text("comment", 1 << 14), *_categorical(["status", "category", "condition"]),
              VectorAssembler(inputCols=["comment_vec", "status_vec", "category_vec",
                                         "condition_vec", "amount_d", "price_d", "days_to_review",
                                         "overpaid", "no_comment"], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                                 elasticNetParam=0.0, maxIter=100)]
    model = Pipeline(stages=stages).fit(data.where(~_held_out("review_id")))
    scored = model.transform(data.where(_held_out("review_id")))
    return scored.select("review_id", F.col("label").cast("int"),
                         vector_to_array("probability")[1].alias("score"))


def listing_price_model(shop: Shop) -> DataFrame:
    """Suggest prices for held-out listings from category, condition, title and description.

    A regularised linear model of log price over hashed title and description
    words and one-hot category and condition; the prediction is exp of the
    fitted log price, so it is always positive.
    """
    data = (shop.products.where(F.col("price") > 0)
            .select("product_id", "price", "category", "condition", "title", "description",
                    F.log(F.col("price").cast("double")).alias("log_price")))
    data = materialize(_as_category(_as_text(data, ["title", "description"]), ["category", "condition"]),
                       "listing-features")
    stages = [*_text("title", 1 << 15), *_text("description", 1 << 15),
              *_categorical(["category", "condition"]),
              VectorAssembler(inputCols=["title_vec", "description_vec", "category_vec",
                                         "condition_vec"], outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="log_price", regParam=0.05,
                               elasticNetParam=0.0, maxIter=100)]
    model = Pipeline(stages=stages).fit(data.where(~_held_out("product_id")))
    return (model.transform(data.where(_held_out("product_id")))
            .select("product_id", "price", F.exp("prediction").alias("predicted")))


def delivery_features(shop: Shop) -> DataFrame:
    """Deals with ``days`` from payment to delivery (null unless delivered) and what was known when they were paid.

    ``seller_deliveries`` and ``seller_mean_days`` cover the seller's deliveries
    up to the month before the payment, so no row sees its own delay.  They are
    joined by seller and month, which spreads a busy seller over many keys.
    """
    deals = shop.purchases_once(shop.purchases.select(
        "purchase_id", "product_id", "seller_id", "status", "created_at", "paid_at", "delivered_at"))
    days = F.timestamp_diff("MICROSECOND", F.col("paid_at"), F.col("delivered_at")) / 86_400_000_000.0
    delivered = (F.col("status") == "delivered") & (F.col("delivered_at") >= F.col("paid_at"))
    deals = deals.withColumns({"days": F.when(delivered, days),
                               "month": F.trunc(F.coalesce("paid_at", "created_at"), "month")})
    done = deals.where("days IS NOT NULL").select("seller_id", F.trunc("delivered_at", "month").alias("month"), "days")
    months = (done.unionByName(deals.select("seller_id", "month", F.lit(None).cast("double").alias("days")))
              .groupBy("seller_id", "month").agg(F.count("days").alias("n"), F.sum("days").alias("total")))
    before = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    history = materialize(months.select(
        "seller_id", "month", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"),
        F.sum("total").over(before).alias("total")), "seller-history")
    overall = done.agg(F.coalesce(F.avg("days"), F.lit(0.0))).scalar()
    return (deals.join(history, ["seller_id", "month"], "left")
            .join(shop.products.select("product_id", "category"), "product_id", "left")
            .select("purchase_id", "seller_id", "category", "status", "delivered_at", "days",
                    F.log1p(F.coalesce("n", F.lit(0)).cast("double")).alias("seller_deliveries"),
                    F.coalesce(F.col("total") / F.nullif("n", F.lit(0)), overall).alias("seller_mean_days")))


def delivery_delay_model(shop: Shop) -> DataFrame:
    """Predicted days from payment to delivery for open paid or shipped deals.

    Trained on delivered deals; features are the category and the seller's
    earlier deliveries (their number and mean delay).
    """
    data = materialize(_as_category(delivery_features(shop), ["category"]), "delivery-features")
    stages = [*_categorical(["category"]),
              VectorAssembler(inputCols=["category_vec", "seller_deliveries", "seller_mean_days"],
                              outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="days", regParam=0.1)]
    model = Pipeline(stages=stages).fit(data.where("days IS NOT NULL"))
    open_deals = data.where((F.col("status") == "paid")
                            | ((F.col("status") == "shipped") & F.col("delivered_at").isNull()))
    return (model.transform(open_deals)
            .select("purchase_id", "seller_id", "category",
                    F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days")))


def buyer_segments(shop: Shop, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster buyers by frequency, spend, mean deal size and category mix (k-means).

    Category shares cover the listed categories; anything else counts as
    ``other``.  Features are standardised before clustering.
    """
    sales = shop.purchases_once(shop.purchases.where(is_counted_sale())
                                .select("purchase_id", "buyer_id", "product_id", "amount"))
    known = F.when(F.col("category").isin(*PRODUCT_CATEGORIES), F.col("category")).otherwise("other")
    lines = sales.join(shop.products.select("product_id", "category"), "product_id", "left") \
                 .withColumn("cat", known)
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    per_buyer = lines.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("deals"), F.sum(amount).alias("spend"),
        *[F.avg((F.col("cat") == c).cast("double")).alias(f"share_{c}") for c in PRODUCT_CATEGORIES])
    per_buyer = per_buyer.withColumns({
        "log_deals": F.log1p("deals"), "log_spend": F.log1p("spend"),
        "log_mean": F.log1p(F.col("spend") / F.col("deals"))})
    cols = ["log_deals", "log_spend", "log_mean", *[f"share_{c}" for c in PRODUCT_CATEGORIES]]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)])
    model = pipeline.fit(per_buyer)
    return model.transform(per_buyer).select(
        "buyer_id", F.col("segment").cast("int"), "deals",
        F.col("spend").cast("decimal(20,2)").alias("spend"),
        (F.col("spend") / F.col("deals")).alias("mean_deal"))


def payment_failure_model(shop: Shop) -> DataFrame:
    """Score held-out payment attempts by their risk of failing.

    Features are what is known at the attempt: its method (free text, hashed to
    a fixed width), amount, hour and weekday, whether the amount differs from the
    deal's, how long ago the deal was made, and whether an attempt came before.
    """
    pays = shop.payments.select(
        "payment_id", "purchase_id", "amount", "method", "created_at",
        F.coalesce(F.col("status") == "failed", F.lit(False)).cast("int").alias("label"))
    deals = shop.purchases_once(shop.purchases.select(
        "purchase_id", F.col("amount").alias("deal_amount"), F.col("created_at").alias("deal_at")))
    hours = F.timestamp_diff("SECOND", F.col("deal_at"), F.col("created_at")) / 3600.0
    first = shop.payments.groupBy("purchase_id").agg(F.min("created_at").alias("first_at"))
    data = materialize(pays.join(deals, "purchase_id", "left").join(first, "purchase_id", "left").select(
        "payment_id", "label",
        F.coalesce((F.col("first_at") < F.col("created_at")).cast("double"), F.lit(0.0)).alias("retry"),
        F.coalesce(F.lower(F.regexp_replace("method", r"(?U)^\s+|\s+$", "")), F.lit("")).alias("method_key"),
        F.dayofweek("created_at").cast("string").alias("weekday"), F.hour("created_at").cast("string").alias("hour"),
        F.log1p(F.greatest(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.coalesce((F.col("amount") != F.col("deal_amount")).cast("double"), F.lit(1.0)).alias("mismatch"),
        F.coalesce((hours < 0).cast("double"), F.lit(0.0)).alias("before_deal"),
        F.log1p(F.greatest(F.coalesce(hours, F.lit(0.0)), F.lit(0.0))).alias("log_hours")), "payment-features")
    stages = [FeatureHasher(inputCols=["method_key", "weekday", "hour"], outputCol="hashed", numFeatures=1 << 10),
              VectorAssembler(inputCols=["hashed", "log_amount", "mismatch", "before_deal", "log_hours",
                                         "retry"],
                              outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001)]
    model = Pipeline(stages=stages).fit(data.where(~_held_out("payment_id")))
    return (model.transform(data.where(_held_out("payment_id")))
            .select("payment_id", "label", vector_to_array("probability")[1].alias("score")))
