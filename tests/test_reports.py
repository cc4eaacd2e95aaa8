"""The ten reports on the edge-case fixture: values, order and types."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from tests.fixture_shop import fixture_shop


@pytest.fixture(scope="module")
def shop(spark):
    return fixture_shop(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


D = Decimal


def t(text):
    return dt.datetime.fromisoformat(text)


def test_mean_rounds_once(spark):
    """5,000 amounts of 0.01 among 10,001 have an exact mean just under 0.005."""
    from marketlake.functions.exact import exact_mean
    df = spark.range(10001).selectExpr(
        "CAST(CASE WHEN id < 5000 THEN 0.01 ELSE 0.00 END AS DECIMAL(10,2)) AS amount")
    assert df.agg(exact_mean("amount")).first()[0] == D("0.00")
