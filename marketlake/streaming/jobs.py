"""Structured Streaming jobs over the shop tables.

Sources are the table folders read with ``readStream`` (new files are new
micro-batches).  Two kinds of job:

* **Native streaming operators** where Spark's semantics match the job:
  de-duplication state, stream-static joins, event-time windows with
  watermarks, and a file sink whose checkpoint gives exactly-once output.
* **``foreachBatch`` with state tables** where the result must stay exact for
  arbitrarily late rows or needs distinct counts (which streaming aggregation
  does not offer).  Each micro-batch adds what it found to the tables of
  :mod:`marketlake.streaming.state` and rewrites nothing; every write is keyed by
  the batch id, so a batch replayed after a restart changes nothing twice.

All state lives in a :class:`~marketlake.sources.store.FolderStore` and the
stream checkpoints under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.exact import (
    exact_sum, exact_sum_or_zero, is_counted_sale, mean_of, month_label,
)
from marketlake.operators.keys import materialize
from marketlake.operators.ranking import prior_max
from marketlake.plans import loading, reports
from marketlake.schema import ALL_SCHEMAS, PURCHASE_STATUSES
from marketlake.sources.store import FolderStore
from marketlake.sources.tables import Shop, table_path
from marketlake.streaming.state import AdditiveTotals, MergedTable, batch_name, latest_rows


# ---------------------------------------------------------------------------
# plumbing
# ---------------------------------------------------------------------------

def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as an append-only stream; a single-file table is read via its folder."""
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(ALL_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_to_end(stream: DataFrame, checkpoint: str,
               handler: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append", sink_path: str | None = None) -> None:
    """Process everything available, then stop (``availableNow`` trigger)."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if handler is not None:
        def handle(batch: DataFrame, batch_id: int) -> None:
            batch.persist()  # handlers read it several times
            handler(batch, batch_id)
            batch.unpersist()

        query = writer.foreachBatch(handle).start()
    else:
        query = writer.format("parquet").option("path", sink_path).start()
    query.awaitTermination()


# ---------------------------------------------------------------------------
# monthly and category sales
# ---------------------------------------------------------------------------

def _sale_measures() -> dict[str, Column]:
    return {"orders": F.count("purchase_id"), "revenue": exact_sum("amount"), "amount_n": F.count("amount")}


def stream_monthly_sales(spark: SparkSession, root: str, store: FolderStore,
                         checkpoint: str) -> DataFrame:
    """Monthly sales kept current as purchases stream in, late rows included."""
    counted = (read_stream(spark, root, "purchases").where(is_counted_sale())
               .select("purchase_id", "created_at", "amount", "buyer_id", "seller_id")
               .dropDuplicates(["purchase_id"]))
    totals = AdditiveTotals(store, "monthly_sales_totals", ["month"], _sale_measures(),
                            {"unique_buyers": "buyer_id", "active_sellers": "seller_id"})

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals.add(batch.withColumn("month", month_label("created_at")), batch_id)
        store.replace("monthly_sales", _monthly_view(totals.read()))

    run_to_end(counted, f"{checkpoint}/monthly_sales", handle)
    return store.read("monthly_sales")


def _monthly_view(t: DataFrame) -> DataFrame:
    return (t.select("month", F.col("orders").cast("bigint").alias("total_orders"),
                     F.col("revenue").cast("decimal(20,2)").alias("revenue"),
                     mean_of(F.col("revenue").cast("decimal(20,2)"), "amount_n").alias("avg_order_value"),
                     F.col("unique_buyers").cast("bigint"), F.col("active_sellers").cast("bigint"))
            .orderBy(F.col("month").desc()))


def stream_category_sales(spark: SparkSession, root: str, store: FolderStore, checkpoint: str,
                          products: DataFrame) -> DataFrame:
    """Category sales kept current as purchases stream in (categories from static listings).

    Categories are looked up batch by batch: Spark cannot keep a batch for several
    readers if it comes out of a sort-merge join with the listings.
    """
    counted = (read_stream(spark, root, "purchases").where(is_counted_sale())
               .select("purchase_id", "product_id", "amount")
               .dropDuplicates(["purchase_id"]))
    categories = products.select("product_id", "category")
    totals = AdditiveTotals(store, "category_sales_totals", ["category"], _sale_measures(),
                            {"unique_products_sold": "product_id"})

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals.add(batch.join(categories, "product_id"), batch_id)
        t = totals.read()
        store.replace("category_sales", t.select(
            "category", F.col("orders").cast("bigint").alias("total_sales"),
            F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
            mean_of(F.col("revenue").cast("decimal(20,2)"), "amount_n").alias("avg_sale_price"),
            F.col("unique_products_sold").cast("bigint")))

    run_to_end(counted, f"{checkpoint}/category_sales", handle)
    return store.read("category_sales")


# ---------------------------------------------------------------------------
# purchase state from the status feed
# ---------------------------------------------------------------------------

def _batch_winners(updates: DataFrame) -> DataFrame:
    """(purchase_id, w): the greatest update of each purchase, comparable across batches."""
    key = F.struct("changed_at", "received_at",
                   loading.status_rank(F.col("status")).alias("rank"),
                   "status", "paid_at", "delivered_at")
    return updates.groupBy("purchase_id").agg(F.max(key).alias("w"))


def _winners(store: FolderStore, name: str) -> MergedTable:
    return MergedTable(store, name, lambda rows: rows.groupBy("purchase_id").agg(F.max("w").alias("w")))


def _apply_winners(purchases: DataFrame, winners: DataFrame) -> DataFrame:
    return (purchases.dropDuplicates(["purchase_id"]).join(winners, "purchase_id", "left")
            .select("purchase_id", "product_id", "buyer_id", "seller_id", "amount",
                    F.coalesce("w.status", "status").alias("status"), "created_at",
                    F.coalesce("w.paid_at", "paid_at").alias("paid_at"),
                    F.coalesce("w.delivered_at", "delivered_at").alias("delivered_at")))


def stream_purchase_state(spark: SparkSession, root: str, store: FolderStore, checkpoint: str,
                          purchases: DataFrame) -> DataFrame:
    """Apply the status feed as a stream; an older update never overwrites a newer one."""
    updates = read_stream(spark, root, "purchase_updates").dropDuplicates()
    known = purchases.select("purchase_id").distinct()
    winners = _winners(store, "purchase_winners")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid_status = F.coalesce(F.col("status").isin(*PURCHASE_STATUSES), F.lit(False))
        valid = batch.where(valid_status).join(known, "purchase_id", "left_semi")
        ignored = batch.where(~valid_status).unionByName(
            batch.join(known, "purchase_id", "left_anti")).distinct()
        store.append_once("purchase_updates_ignored", ignored, batch_name(batch_id))
        winners.add(_batch_winners(valid), batch_id)

    run_to_end(updates, f"{checkpoint}/purchase_state", handle)
    state = (_apply_winners(purchases, winners.read()) if winners.exists()
             else purchases.dropDuplicates(["purchase_id"]))
    store.replace("purchase_state", state)
    return store.read("purchase_state")


def stream_awaiting_delivery(spark: SparkSession, root: str, store: FolderStore,
                             checkpoint: str) -> DataFrame:
    """Live per-seller backlog of paid but undelivered deals from both streams."""
    cols = ["purchase_id", "product_id", "buyer_id", "seller_id", "amount", "status",
            "created_at", "paid_at", "delivered_at", "changed_at", "received_at"]
    none = {c: F.lit(None).cast(t) for c, t in (("product_id", "bigint"), ("buyer_id", "bigint"),
                                                 ("seller_id", "bigint"), ("amount", "decimal(10,2)"),
                                                 ("created_at", "timestamp_ntz"),
                                                 ("changed_at", "timestamp_ntz"),
                                                 ("received_at", "timestamp_ntz"))}
    purchases = read_stream(spark, root, "purchases").select(
        *[F.col(c) if c in ALL_SCHEMAS["purchases"].names else none[c].alias(c) for c in cols],
        F.lit("purchase").alias("kind"))
    updates = read_stream(spark, root, "purchase_updates").select(
        *[F.col(c) if c in ALL_SCHEMAS["purchase_updates"].names else none[c].alias(c)
          for c in cols], F.lit("update").alias("kind"))
    both = purchases.unionByName(updates).dropDuplicates()

    winners = _winners(store, "backlog_winners")
    backlog = latest_rows(store, "awaiting_by_seller", ["seller_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        bought = batch.where(F.col("kind") == "purchase").select(*ALL_SCHEMAS["purchases"].names)
        store.append_once("backlog_purchases", bought, batch_name(batch_id))
        updates = batch.where((F.col("kind") == "update") & F.col("status").isin(*PURCHASE_STATUSES))
        winners.add(_batch_winners(updates), batch_id)
        purchases = store.read("backlog_purchases", ALL_SCHEMAS["purchases"])
        touched = materialize(purchases.join(batch.select("purchase_id").distinct(), "purchase_id", "left_semi")
                              .select("seller_id").distinct(), "touched-sellers")
        state = _apply_winners(purchases.join(touched, "seller_id", "left_semi"), winners.read())
        # A seller with nothing left to deliver keeps a row without a count, which replaces the earlier one.
        backlog.add(touched.join(_backlog(state), "seller_id", "left").withColumn("_batch", F.lit(batch_id)), batch_id)

    run_to_end(both, f"{checkpoint}/awaiting_delivery", handle)
    return backlog.read().where("waiting > 0").drop("_batch")


def _backlog(state: DataFrame) -> DataFrame:
    s = F.col("status")
    waiting = state.where((s == "paid") | ((s == "shipped") & F.col("delivered_at").isNull()))
    return (waiting.groupBy("seller_id")
            .agg(F.countDistinct("purchase_id").alias("waiting"),
                 F.min("paid_at").alias("oldest_paid_at"),
                 exact_sum("amount").alias("amount_waiting")))


# ---------------------------------------------------------------------------
# lateness, windows, sessions, alerts
# ---------------------------------------------------------------------------

def _received_clock(batch: DataFrame, earlier: Row | None) -> DataFrame:
    """``last, up_to_last, before_last``: last received_at, largest changed_at up to it and before it."""
    rows = batch.select("received_at", "changed_at")
    if earlier and earlier["last"]:
        kept = [(earlier["last"], earlier["up_to_last"])]
        if earlier["before_last"]:  # any time before the last will do
            kept.append((earlier["last"] - dt.timedelta(microseconds=1), earlier["before_last"]))
        rows = rows.unionByName(batch.sparkSession.createDataFrame(kept, rows.schema))
    per_time = rows.groupBy("received_at").agg(F.max("changed_at").alias("m"))
    last = per_time.agg(F.max("received_at")).first()[0]
    return per_time.agg(F.max("received_at").alias("last"), F.max("m").alias("up_to_last"),
                        F.max(F.when(F.col("received_at") < F.lit(last).cast("timestamp_ntz"), F.col("m"))).alias("before_last"))


def stream_late_updates(spark: SparkSession, root: str, store: FolderStore,
                        checkpoint: str) -> DataFrame:
    """Per day of changed_at: updates on time and later than a one-day watermark.

    An update's watermark is the largest changed_at among updates received
    strictly before it, minus one day.  A one-row state table carries the last
    received_at of earlier micro-batches, the largest changed_at up to it, and
    the largest before it, which holds for rows received at that same time.
    """
    updates = read_stream(spark, root, "purchase_updates").dropDuplicates()
    totals = AdditiveTotals(store, "late_updates_totals", ["day"], {
        "on_time": F.count(F.when(~F.col("late"), 1)), "late": F.count(F.when(F.col("late"), 1))})

    def handle(batch: DataFrame, batch_id: int) -> None:
        clock = store.read("late_updates_clock").first() if store.exists("late_updates_clock") else None
        seen = prior_max(batch, "received_at", "changed_at", "seen_max")
        if clock and clock["last"]:
            carried = F.when(F.col("received_at") > F.lit(clock["last"]), F.lit(clock["up_to_last"])).otherwise(
                F.lit(clock["before_last"]).cast("timestamp_ntz"))
            seen = seen.withColumn("seen_max", F.greatest("seen_max", carried))
        marked = seen.withColumn(
            "late", F.coalesce(F.col("changed_at") < F.col("seen_max") - F.expr("INTERVAL 1 DAY"),
                               F.lit(False)))
        store.append_once("late_updates", marked.where("late").drop("late", "seen_max"),
                          batch_name(batch_id))
        totals.add(marked.withColumn("day", F.to_date("changed_at")), batch_id)
        store.replace("late_updates_clock", _received_clock(batch, clock))

    run_to_end(updates, f"{checkpoint}/late_updates", handle)
    return totals.read().select("day", F.col("on_time").cast("bigint"),
                                F.col("late").cast("bigint"))


def stream_hourly_payments(spark: SparkSession, root: str, store: FolderStore,
                           checkpoint: str) -> DataFrame:
    """Completed payments per hourly event-time window, nothing dropped for lateness."""
    completed = (read_stream(spark, root, "payments").dropDuplicates(["payment_id"])
                 .where(F.col("status") == "completed")
                 .groupBy(F.window("created_at", "1 hour").alias("w"))
                 .agg(F.count(F.lit(1)).alias("completed"), exact_sum("amount").alias("amount"))
                 .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "completed", "amount"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.replace("hourly_payments", batch)

    run_to_end(completed, f"{checkpoint}/hourly_payments", handle, output_mode="complete")
    return store.read("hourly_payments")


SESSION_GAP = "30 minutes"


def buyer_sessions(purchases: DataFrame) -> DataFrame:
    """Sessions of each buyer: a gap of 30 minutes or more starts a new one."""
    w = Window.partitionBy("buyer_id").orderBy("created_at", "purchase_id")
    prev = F.lag("created_at").over(w)
    starts = purchases.withColumn(
        "_new", F.when(prev.isNull() | (F.col("created_at") >= prev + F.expr(
            f"INTERVAL {SESSION_GAP}")), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("buyer_id", "_session")
            .agg(F.min("created_at").alias("session_start"),
                 (F.max("created_at") + F.expr(f"INTERVAL {SESSION_GAP}")).alias("session_end"),
                 F.count(F.lit(1)).alias("purchases"), exact_sum("amount").alias("amount"))
            .drop("_session"))


def stream_buyer_sessions(spark: SparkSession, root: str, store: FolderStore,
                          checkpoint: str) -> DataFrame:
    """Buyer sessions kept current; a late purchase can extend or merge sessions.

    Each batch's purchases are appended, and only the sessions of buyers seen
    in the batch are computed again; they replace the earlier ones of these buyers.
    """
    rows = (read_stream(spark, root, "purchases")
            .select("purchase_id", "buyer_id", "created_at", "amount")
            .dropDuplicates(["purchase_id"]))
    schema = "purchase_id bigint, buyer_id bigint, created_at timestamp_ntz, amount decimal(10,2)"

    sessions = latest_rows(store, "buyer_sessions", ["buyer_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append_once("session_purchases", batch, batch_name(batch_id))
        touched = batch.select("buyer_id").distinct()
        history = store.read("session_purchases", spark.createDataFrame([], schema).schema)
        fresh = buyer_sessions(history.join(touched, "buyer_id", "left_semi"))
        sessions.add(fresh.withColumn("_batch", F.lit(batch_id)), batch_id)

    run_to_end(rows, f"{checkpoint}/buyer_sessions", handle)
    return sessions.read().drop("_batch")


def stream_negative_review_alerts(spark: SparkSession, root: str, shop: Shop, sink: str,
                                  checkpoint: str, max_rating: int = 2) -> DataFrame:
    """Alerts for low-rated reviews, appended once each to a Parquet sink."""
    reviews = read_stream(spark, root, "reviews").where(F.col("rating") <= max_rating)
    once = Shop(users=materialize(shop.users_once("user_id", "name"), "users-once"), products=shop.products,
                purchases=materialize(shop.purchases_once(shop.purchases.select("purchase_id", "product_id")),
                                      "purchases-once"), reviews=reviews)
    alerts = reports.review_lines(once, max_rating)
    run_to_end(alerts, f"{checkpoint}/negative_review_alerts", sink_path=sink)
    return spark.read.schema(alerts.schema).parquet(sink)


def stream_seller_daily_sales(spark: SparkSession, root: str, store: FolderStore,
                              checkpoint: str, watermark: str = "2 days") -> DataFrame:
    """Counted sales per seller and day; rows later than the watermark are dropped."""
    # watermarks need a zoned timestamp; the session clock is UTC, so the wall time is kept
    daily = (read_stream(spark, root, "purchases").where(is_counted_sale())
             .withColumn("event_time", F.col("created_at").cast("timestamp"))
             .withWatermark("event_time", watermark)
             .dropDuplicatesWithinWatermark(["purchase_id"])
             .groupBy("seller_id", F.window("event_time", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("sales"), exact_sum_or_zero("amount").alias("revenue"))
             .select("seller_id", F.to_date(F.col("w.start").cast("timestamp_ntz")).alias("day"),
                     "sales", "revenue"))

    sales = latest_rows(store, "seller_daily_sales", ["seller_id", "day"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        sales.add(batch.withColumn("_batch", F.lit(batch_id)), batch_id)

    run_to_end(daily, f"{checkpoint}/seller_daily_sales", handle, output_mode="update")
    return sales.read().drop("_batch")


# DuckDB restatements of the final state after the whole input is consumed ----

STREAM_MONTHLY_SALES_SQL = reports.MONTHLY_SALES_SQL
STREAM_CATEGORY_SALES_SQL = reports.CATEGORY_SALES_SQL

STREAM_PURCHASE_STATE_SQL = """
WITH pu AS (SELECT DISTINCT * FROM purchases),
u AS (SELECT DISTINCT * FROM purchase_updates
      WHERE status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
        AND purchase_id IN (SELECT purchase_id FROM pu)),
w AS (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY changed_at DESC, received_at DESC,
        list_position(['pending', 'paid', 'shipped', 'delivered', 'cancelled'], status) DESC,
        paid_at DESC NULLS LAST, delivered_at DESC NULLS LAST) AS rn FROM u)
SELECT pu.purchase_id, pu.product_id, pu.buyer_id, pu.seller_id, pu.amount,
       coalesce(w.status, pu.status) AS status, pu.created_at,
       coalesce(w.paid_at, pu.paid_at) AS paid_at, coalesce(w.delivered_at, pu.delivered_at) AS delivered_at
FROM pu LEFT JOIN w ON pu.purchase_id = w.purchase_id AND w.rn = 1
"""

STREAM_AWAITING_DELIVERY_SQL = f"""
WITH s AS ({STREAM_PURCHASE_STATE_SQL})
SELECT seller_id, count(DISTINCT purchase_id) AS waiting, min(paid_at) AS oldest_paid_at,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount_waiting
FROM s WHERE status = 'paid' OR (status = 'shipped' AND delivered_at IS NULL)
GROUP BY seller_id
"""

STREAM_LATE_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM purchase_updates),
m AS (SELECT received_at, max(changed_at) AS mc FROM u GROUP BY received_at),
p AS (SELECT received_at, max(mc) OVER (ORDER BY received_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m)
SELECT CAST(u.changed_at AS DATE) AS day,
       count(*) FILTER (WHERE NOT coalesce(u.changed_at < p.prior - INTERVAL 1 DAY, false)) AS on_time,
       count(*) FILTER (WHERE u.changed_at < p.prior - INTERVAL 1 DAY) AS late
FROM u JOIN p ON u.received_at = p.received_at GROUP BY 1
"""

STREAM_HOURLY_PAYMENTS_SQL = """
SELECT date_trunc('hour', created_at) AS window_start,
       date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS completed, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM (SELECT DISTINCT * FROM payments) WHERE status = 'completed' GROUP BY 1
"""

STREAM_BUYER_SESSIONS_SQL = """
WITH pu AS (SELECT DISTINCT purchase_id, buyer_id, created_at, amount FROM purchases),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                      OR created_at >= lag(created_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM pu WINDOW w AS (PARTITION BY buyer_id ORDER BY created_at, purchase_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY buyer_id ORDER BY created_at, purchase_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT buyer_id, min(created_at) AS session_start, max(created_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS purchases, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM s GROUP BY buyer_id, sid
"""

STREAM_NEGATIVE_REVIEW_ALERTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM users), pu AS (SELECT DISTINCT * FROM purchases)
SELECT r.review_id, r.rating, r.comment, a.name AS reviewer, b.name AS reviewed_user,
       p.title AS product_name, r.created_at
FROM reviews r JOIN u a ON r.reviewer_id = a.user_id JOIN u b ON r.reviewed_id = b.user_id
     JOIN pu ON r.purchase_id = pu.purchase_id JOIN products p ON pu.product_id = p.product_id
WHERE r.rating <= 2
"""
