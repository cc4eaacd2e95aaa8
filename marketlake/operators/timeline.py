"""Running values along sorted rows, without one task per key.

Rows are range-partitioned by key and place, so a key that holds a large share of
them spreads over many tasks.  Each task runs along its own rows, and a table with
one row per task carries on what earlier tasks ended with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.keys import materialize


def _in_order(df: DataFrame, *order: str) -> DataFrame:
    """``df`` sorted over all tasks and written, with the number of each row's task as ``_part``."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                       .withColumn("_part", F.spark_partition_id()), "in-order")


def _earlier(order: str = "_part") -> Window:
    return Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def running_sum(df: DataFrame, value: str, order: list[str], name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows up to each one in ``order``, which has no ties."""
    rows = _in_order(df, *order)
    before = (rows.groupBy("_part").agg(F.sum(value).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(_earlier()), F.lit(0)).alias("_before")))
    so_far = F.sum(value).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("_so_far", so_far).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.col("_so_far")).drop("_part", "_so_far", "_before"))


def with_latest_before(rows: DataFrame, changes: DataFrame, key: str, at: str, name: str = "latest") -> DataFrame:
    """``rows`` with the last of ``changes`` that has the same ``key`` and an ``at`` no later, as the struct ``name``.

    It is null where there is none, also for a null ``key``.  One sorted pass
    over both tables finds it; no pairs are formed.  Of changes with equal ``key``
    and ``at`` any one may be taken.
    """
    change, row = F.struct(*changes.columns), F.struct(*rows.columns)
    both = (changes.where(F.col(key).isNotNull() & F.col(at).isNotNull())
            .select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(0).alias("_kind"), change.alias("_change"))
            .unionByName(rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), row.alias("_row")),
                         allowMissingColumns=True))
    parts = _in_order(both, "_key", "_at", "_kind")
    last = F.max(F.when(F.col("_kind") == 0, F.struct("_key", "_at", "_change")))
    carried = parts.groupBy("_part").agg(last.alias("_end")).select("_part", F.max("_end").over(_earlier()).alias("_carried"))
    own = F.last("_change", ignorenulls=True).over(
        Window.partitionBy("_part", "_key").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0))
    carried_on = F.when(F.col("_carried._key") == F.col("_key"), F.col("_carried._change"))
    return (parts.withColumn("_own", own).where("_kind = 1").join(F.broadcast(carried), "_part")
            .select("_row.*", F.coalesce("_own", carried_on).alias(name)))
