"""Consecutive surrogate keys in input order, without a single-partition window.

A global ``row_number()`` window pulls every row into one task.  Instead the
rows are range-partitioned and sorted on the ordering column, each row gets
its partition index and position, and the (tiny) per-partition counts give
each partition its starting offset.  The tagged rows are written to the
shared checkpoint folder first, so recomputation after a lost executor
cannot renumber them.  The offsets table has one row per partition, a bound
fixed by ``partitions``, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import scratch_path

#: Whether Spark removes the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bytes of rows that Spark hands to Python at once.  Without this limit it counts rows only, and 10,000 texts may be large.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
#: Rows of a large table that one task sorts or groups, about.
ROWS_PER_TASK = 100_000
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low bits


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change settings for the jobs that run inside."""
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def enough_partitions(spark: SparkSession, rows: int) -> dict[str, str]:
    """The setting with which a shuffle of ``rows`` gives no task many more than ``ROWS_PER_TASK``; never fewer partitions than now."""
    name = "spark.sql.shuffle.partitions"
    return {name: str(max(int(spark.conf.get(name)), 1 + rows // ROWS_PER_TASK))}


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Its shuffle files go as soon as it is written.  They would stay until Spark's
    driver next collects garbage, and fill the disk in jobs of many steps.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with session_settings(spark, dict([(FREE_SHUFFLES, "true"), BATCH_BYTES])):
        df.write.parquet(path)
    return spark.read.parquet(path)


def consecutive_ids(df: DataFrame, order_by: str, start: int | F.Column = 0,
                    key: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``key`` = ``start`` + rank of ``order_by`` (1 for the smallest).

    ``order_by`` must be unique.  Arithmetic is ANSI, so a key beyond the
    64-bit range fails the job instead of wrapping.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(
        df.repartitionByRange(n, order_by).sortWithinPartitions(order_by)
        .withColumn("_mid", F.monotonically_increasing_id()),
        "consecutive-ids")
    tagged = (tagged.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
              .withColumn("_pos", F.col("_mid") - F.shiftleft("_part", _POSITION_BITS)))
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset",
                           F.sum("_n").over(Window.orderBy("_part").rowsBetween(
                               Window.unboundedPreceding, -1)))
               .select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    start_col = start if isinstance(start, F.Column) else F.lit(start).cast("bigint")
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(key, start_col + F.col("_offset") + F.col("_pos") + F.lit(1))
            .drop("_mid", "_part", "_pos", "_offset"))
