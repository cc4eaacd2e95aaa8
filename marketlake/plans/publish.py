"""Publishing the ten reports as tables for readers.

All reports are planned over the same :class:`Shop`, whose file listings
are resolved once, so they read one snapshot of the inputs.  Each result is
committed as a new version of its own table, which readers switch to in one
step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.quality import union_all
from marketlake.plans import reports
from marketlake.sources.store import FolderStore
from marketlake.sources.tables import Shop


def publish_report_tables(shop: Shop, store: FolderStore,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """Write every report under its name; returns (report_name, row_count)."""
    counts = []
    for name, report in reports.REPORTS.items():
        df = report(shop, as_of=as_of) if name == "awaiting_delivery" else report(shop)
        store.replace(name, df)
        counts.append(store.read(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report_name"), "row_count"))
    return union_all(counts)
