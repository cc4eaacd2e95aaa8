"""Alerts for deals on which something did not happen in time.

Time is that of the streams themselves: the latest time seen in any row.  An
alert is raised once its deadline has passed, also if the deal gets no new row.
A row that arrives late can show that all was well, which withdraws the alert;
nothing is dropped for lateness, so the alerts do not depend on batches or order.

A batch looks only at deals that it has rows for and at those whose deadline it
has moved past, and writes only alerts that it raises, changes or withdraws.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.keys import materialize
from marketlake.sources.store import FolderStore
from marketlake.streaming.jobs import read_stream, run_to_end
from marketlake.streaming.state import MergedTable, batch_name, latest_rows


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("purchase_id").agg(F.min("opened_at").alias("opened_at"), F.min("closed_at").alias("closed_at"),
                                           F.max("about").alias("about"))


def deadline_alerts(events: DataFrame, store: FolderStore, name: str, checkpoint: str, wait: dt.timedelta) -> DataFrame:
    """``purchase_id, opened_at, due_at, closed_at, about`` of deals not closed within ``wait`` of being opened.

    ``events`` is a stream of ``purchase_id``, ``seen_at`` (moves time on),
    ``opened_at``, ``closed_at`` and ``about`` (details), the last three null where
    a row does not tell.  The earliest times count.  All changes of alerts are
    kept in the table ``<name>_alerts``, numbered by batch.
    """
    facts = MergedTable(store, f"{name}_facts", _merged)
    alerts = latest_rows(store, f"{name}_alerts", ["purchase_id"])
    clock = MergedTable(store, f"{name}_clock", lambda rows: rows.agg(F.max("now").alias("now")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("opened_at IS NOT NULL OR closed_at IS NOT NULL")
        earlier = clock.rows(before=batch_id).agg(F.max("now")).first()[0] if clock.exists() else None
        facts.add(_merged(new), batch_id)
        clock.add(batch.agg(F.max("seen_at").alias("now")), batch_id)
        now = clock.read().first()[0]
        passed = F.col("opened_at") <= F.lit(now - wait if now else None).cast("timestamp_ntz")
        if earlier:
            passed &= F.col("opened_at") > F.lit(earlier - wait)
        concerned = facts.rows().where(passed).select("purchase_id").unionByName(new.select("purchase_id")).distinct()
        state = facts.merge(facts.rows().join(concerned, "purchase_id", "left_semi")).withColumn("due_at", F.col("opened_at") + F.lit(wait))
        late = F.coalesce((F.col("due_at") <= F.lit(now).cast("timestamp_ntz"))
                          & (F.col("closed_at").isNull() | (F.col("closed_at") > F.col("due_at"))), F.lit(False))
        state = state.select("purchase_id", F.struct("opened_at", "due_at", "closed_at", "about", late.alias("late")).alias("alert"))
        if alerts.exists():
            known = alerts.merge(alerts.rows(before=batch_id)).select("purchase_id", F.col("alert").alias("known"))
            changed = state.join(known, "purchase_id", "left").where(
                "known IS NULL AND alert.late OR known IS NOT NULL AND known != alert AND (known.late OR alert.late)").drop("known")
        else:
            changed = state.where("alert.late")
        alerts.add(changed.withColumn("_batch", F.lit(batch_id)), batch_id)

    run_to_end(events, f"{checkpoint}/{name}", handle)
    return alerts.read().where("alert.late").select("purchase_id", "alert.*").drop("late")


def stream_unpaid_purchases(spark: SparkSession, root: str, store: FolderStore, checkpoint: str) -> DataFrame:
    """Purchases without a completed payment within 24 hours, from the streams of purchases and payments."""
    nothing = F.lit(None).cast("timestamp_ntz")
    purchases = read_stream(spark, root, "purchases").select(
        "purchase_id", F.col("created_at").alias("seen_at"), F.col("created_at").alias("opened_at"), nothing.alias("closed_at"),
        F.struct("buyer_id", "amount").alias("about"))
    payments = read_stream(spark, root, "payments").select(
        "purchase_id", F.col("created_at").alias("seen_at"), nothing.alias("opened_at"),
        F.when(F.col("status") == "completed", F.col("created_at")).alias("closed_at"),
        F.lit(None).cast(purchases.schema["about"].dataType).alias("about"))
    found = deadline_alerts(purchases.unionByName(payments), store, "unpaid", checkpoint, dt.timedelta(hours=24))
    return found.select("purchase_id", "about.buyer_id", "about.amount", "due_at")


def stream_overdue_deliveries(spark: SparkSession, root: str, store: FolderStore, checkpoint: str, max_days: int = 14) -> DataFrame:
    """Paid purchases neither delivered nor cancelled within ``max_days``, from the stream of status updates."""
    at, status = F.col("changed_at"), F.col("status")
    updates = read_stream(spark, root, "purchase_updates").select(
        # an alert is due once time has passed the deadline, not when it reaches it
        "purchase_id", (at - F.expr("INTERVAL 0.000001 SECOND")).alias("seen_at"), F.when(status == "paid", at).alias("opened_at"),
        F.when(status.isin("delivered", "cancelled"), at).alias("closed_at"), F.lit(None).cast("int").alias("about"))
    found = deadline_alerts(updates, store, "overdue", checkpoint, dt.timedelta(days=max_days))
    return found.select("purchase_id", F.col("opened_at").alias("paid_at"), "due_at", "closed_at")


# DuckDB restatements of the final state after the whole input is consumed ----

STREAM_UNPAID_PURCHASES_SQL = """
WITH pu AS (SELECT DISTINCT purchase_id, buyer_id, amount, created_at, created_at + INTERVAL 24 HOUR AS due_at FROM purchases)
SELECT purchase_id, buyer_id, amount, due_at FROM pu
WHERE due_at <= (SELECT max(created_at) FROM (SELECT created_at FROM purchases UNION ALL SELECT created_at FROM payments))
  AND NOT EXISTS (SELECT 1 FROM payments y WHERE y.purchase_id = pu.purchase_id AND y.status = 'completed' AND y.created_at <= due_at)
"""

STREAM_OVERDUE_DELIVERIES_SQL = """
WITH times AS (SELECT purchase_id, min(changed_at) FILTER (WHERE status = 'paid') AS paid_at,
                      min(changed_at) FILTER (WHERE status IN ('delivered', 'cancelled')) AS closed_at
               FROM purchase_updates GROUP BY purchase_id),
deals AS (SELECT *, paid_at + INTERVAL 336 HOUR AS due_at FROM times)
SELECT purchase_id, paid_at, due_at, closed_at FROM deals
WHERE paid_at IS NOT NULL AND (closed_at IS NULL OR closed_at > due_at) AND due_at < (SELECT max(changed_at) FROM purchase_updates)
"""
