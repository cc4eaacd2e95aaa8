"""Exact order statistics per group without gathering a group in one task.

``percentile``/``median`` aggregates and ``Window.partitionBy(g).orderBy(v)``
both hand a whole group to a single task, which breaks down when one group
(a category, a hot seller) holds a large share of the rows.  Here the rows
are range-partitioned on ``(group, value)``, ties at random, so a large group spreads over
many tasks, each row gets its position inside its sorted partition, and a
small table of per-(group, partition) counts turns positions into exact
global ranks.  Only the rows at the requested ranks are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.keys import _POSITION_BITS, materialize


def group_medians(df: DataFrame, keys: list[str], value: str, name: str = "median",
                  partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (NULL values ignored), as double.

    For an even count it is the mean of the two middle values.  NULL keys form
    their own groups.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    # the random last part spreads equal values of a group over tasks
    ordered = [*[F.col(k).asc_nulls_first() for k in keys], F.col("_v"), F.col("_tie")]
    sorted_rows = materialize(
        data.withColumn("_tie", F.rand(5)).repartitionByRange(n, *ordered).sortWithinPartitions(*ordered)
        .drop("_tie")
        .withColumn("_mid", F.monotonically_increasing_id()), "group-medians")
    sorted_rows = (sorted_rows.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
                   .withColumn("_pos", F.col("_mid") - F.shiftleft("_part", _POSITION_BITS)))
    blocks = (sorted_rows.groupBy(*keys, "_part")
              .agg(F.count(F.lit(1)).alias("_c"), F.min("_pos").alias("_first")))
    in_group = Window.partitionBy(*keys)
    blocks = (blocks
              .withColumn("_before", F.coalesce(F.sum("_c").over(
                  in_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .withColumn("_n", F.sum("_c").over(in_group)))
    # ranks (1-based) of the lower and upper middle values of each group
    targets = (blocks
               .withColumn("_rank", F.explode(F.array(
                   F.floor((F.col("_n") + 1) / 2), F.floor((F.col("_n") + 2) / 2))))
               .where((F.col("_rank") > F.col("_before"))
                      & (F.col("_rank") <= F.col("_before") + F.col("_c")))
               .select(*keys, "_part",
                       (F.col("_first") + F.col("_rank") - F.col("_before") - 1)
                       .cast("bigint").alias("_pos"), "_rank")
               .dropDuplicates([*keys, "_rank"]))
    renamed = {k: f"_t{i}" for i, k in enumerate(keys)}
    targets = targets.select(
        *[F.col(k).alias(v) for k, v in renamed.items()],
        F.col("_part").alias("_tpart"), F.col("_pos").alias("_tpos"), "_rank")
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()],
                  (F.col("_part") == F.col("_tpart")) & (F.col("_pos") == F.col("_tpos")))
    picked = sorted_rows.join(targets, cond).select(*keys, "_rank", "_v")
    return (picked.groupBy(*keys)
            .agg(F.avg(F.col("_v").cast("double")).alias(name)))


def prior_max(df: DataFrame, order_col: str, value_col: str, name: str = "prior_max",
              partitions: int | None = None) -> DataFrame:
    """Add ``name`` = max of ``value_col`` over rows with a strictly smaller ``order_col``.

    A running maximum in a global order, computed without a single-partition
    window: the maxima per distinct ``order_col`` are range-partitioned, each
    partition is scanned on its own, and the maximum of all earlier partitions
    (one row per partition) is folded in.  NULL when no earlier row exists.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_key = materialize(
        df.where(F.col(order_col).isNotNull()).groupBy(F.col(order_col).alias("_key")).agg(F.max(value_col).alias("_m"))
        .repartitionByRange(n, "_key").withColumn("_part", F.spark_partition_id()), "prior-max")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    carried = (per_key.groupBy("_part").agg(F.max("_m").alias("_pm"))
               .select("_part", F.max("_pm").over(before.orderBy("_part")).alias("_carry")))
    running = (per_key.join(F.broadcast(carried), "_part")
               .select("_key", F.greatest("_carry", F.max("_m").over(before.partitionBy("_part").orderBy("_key"))).alias(name)))
    return df.join(running, F.col(order_col) == F.col("_key"), "left").drop("_key")
