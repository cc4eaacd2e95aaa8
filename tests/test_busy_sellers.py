"""A seller with a large share of all deals must not end up in one task."""

from __future__ import annotations

import pytest

from marketlake import jobs
from marketlake.sources.tables import Shop

SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.mark.parametrize("name", ["discounted_sales", "awaiting_delivery"])
def test_joins_on_the_seller_are_split(spark, sf001, name):
    before = {key: spark.conf.get(key, None) for key in SMALL}
    try:
        for key, value in SMALL.items():
            spark.conf.set(key, value)
        report = getattr(jobs, name)(spark, sf001)
        report.collect()
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    splits = [line for line in plan.split("Initial Plan")[0].splitlines() if "SortMergeJoin(skew=true)" in line]
    assert any("seller_id" in line for line in splits)
