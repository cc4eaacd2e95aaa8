"""Steps written to the shared folder."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import functions as F

from marketlake.operators.keys import materialize


def test_a_written_step_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    before = shuffles()
    written = materialize(spark.range(1000).repartition(5, "id"), "step")
    for _ in range(50):
        if not shuffles() - before:
            break
        time.sleep(0.1)
    else:
        raise AssertionError("shuffle files are still there")
    assert written.count() == 1000


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    found = [row.size for row in materialize(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 5_000_000
