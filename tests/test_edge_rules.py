"""Hand-made cases of rules that small rounding or ordering slips would break."""

from __future__ import annotations

import datetime as dt

from marketlake.functions.parse import parse_timestamp
from marketlake.operators.ranking import prior_max
from marketlake.session import scratch_path
from marketlake.sources.store import FolderStore
from marketlake.streaming.jobs import _received_clock


def test_times_must_be_real_and_whole_texts(spark):
    texts = ["2025-12-14 08:30:59", "2025-12-14 08:30:60", "2025-12-14 08:60:00", "2025-12-14 08:30:00\n", "2025-02-30 08:30:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False, False, False]


def test_batches_appended_after_a_replacement_are_read(spark):
    store = FolderStore(spark, scratch_path(spark, "store"))
    store.append_once("t", spark.range(3), "first")
    store.replace("t", store.read("t"))
    store.append_once("t", spark.range(3, 5), "second")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    assert store.read("t", exclude=("second",)).count() == 3


def test_prior_max_counts_strictly_earlier_rows(spark):
    rows = spark.createDataFrame([(1, 5), (2, 9), (2, 7), (3, 1), (9, 0), (None, 4)], "at int, v int")
    got = {(r["at"], r["v"], r["m"]) for r in prior_max(rows, "at", "v", "m", partitions=3).collect()}
    assert got == {(1, 5, None), (2, 9, 5), (2, 7, 5), (3, 1, 9), (9, 0, 9), (None, 4, None)}


def test_clock_keeps_apart_rows_received_at_the_last_time(spark):
    def day(n):
        return dt.datetime(2025, 1, n)

    def clock(rows, earlier):
        batch = spark.createDataFrame(rows, "received_at timestamp_ntz, changed_at timestamp_ntz")
        return _received_clock(batch, earlier).first()

    first = clock([(day(5), day(3)), (day(6), day(4))], None)
    assert tuple(first) == (day(6), day(4), day(3))
    same = clock([(day(6), day(5))], first)
    assert tuple(same) == (day(6), day(5), day(3))
    assert tuple(clock([(day(8), day(1))], same)) == (day(8), day(5), day(5))
    assert tuple(clock([], same)) == tuple(same)
    assert tuple(clock([], None)) == (None, None, None)
