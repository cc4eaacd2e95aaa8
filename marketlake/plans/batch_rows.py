"""Loading batches that are incomplete or only partly valid.

* :func:`load_partial_rows` completes rows given without ids and some other
  columns, and appends each table whose completed rows break no rule.
* :func:`load_valid_rows` loads the rows that break no rule and sets the others
  aside, with all rows that depend on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import quality
from marketlake.operators.keys import consecutive_ids, enough_partitions, session_settings
from marketlake.plans.loading import load_table, load_time, signup_unique_violations, write_list
from marketlake.schema import SHOP_SPECS, USERS, TableSpec
from marketlake.sources.store import FolderStore
from marketlake.sources.tables import with_review_names

#: The reference of each table that names a row of the same batch.
BATCH_PARENTS = {"purchases": ("product_id", "products"), "payments": ("purchase_id", "purchases"),
                 "reviews": ("purchase_id", "purchases")}


def _completed(batch: DataFrame, spec: TableSpec, stored: DataFrame, parents: DataFrame | None,
               now: dt.datetime | None) -> DataFrame:
    """``source_id``, ``parent_id`` and all columns of the table, for each row of the batch once.

    A column that the batch lacks takes its default; a given null stays null.
    ``parents`` has the ``source_id`` and ``new_id`` of the rows that the batch
    may refer to; a reference to no such row becomes null.
    """
    largest = stored.select(F.coalesce(F.max(spec.key), F.lit(0).cast("bigint"))).scalar()
    rows = consecutive_ids(batch.dropDuplicates(["source_id"]), "source_id", start=largest, key=spec.key)
    reference = BATCH_PARENTS[spec.name][0] if parents is not None else None
    if reference in rows.columns:
        named = parents.select(F.col("source_id").alias("_named"), F.col("new_id").alias("parent_id"))
        rows = (rows.join(named, F.col(reference) == F.col("_named"), "left")
                .withColumn(reference, F.col("parent_id")))
    else:
        rows = rows.withColumn("parent_id", F.lit(None).cast("bigint"))

    def value(name: str, kind) -> F.Column:
        if name in rows.columns:
            return F.col(name).cast(kind).alias(name)
        default = spec.defaults.get(name)
        return (load_time(now) if default == "now" else F.lit(default)).cast(kind).alias(name)

    return rows.select("source_id", "parent_id", *(value(f.name, f.dataType) for f in spec.schema))


def load_partial_rows(spark: SparkSession, batches: dict[str, DataFrame], store: FolderStore, batch_id: str,
                      now: dt.datetime | None = None) -> DataFrame:
    """Append products, purchases, payments and reviews given without ids and some other columns.

    Each batch has a unique ``source_id``, which gives the input order and is
    what purchases name as ``product_id``, and payments and reviews as
    ``purchase_id``; references to users are stored ids.  Reviews may use the
    original schema's column names.  A table is appended only when none of its
    completed rows breaks a rule; rows that refer to a table left out break
    one.  Returns ``table_name, source_id, new_id, parent_id, status,
    created_at`` of every row, appended or not; a rerun appends nothing twice
    and returns the same ids.
    """
    ids: dict[str, DataFrame] = {}
    shown = []
    for name, spec in SHOP_SPECS.items():
        if name not in batches:
            continue
        kept = f"{name}_completed"
        if store.has_batch(name, batch_id):
            rows = store.read(f"{kept}/{batch_id}")
        else:
            parent = BATCH_PARENTS.get(name, (None, None))[1]
            stored = store.read(name, spec.schema)
            with session_settings(spark, enough_partitions(spark, batches[name].count() + stored.count())):
                rows = write_list(store, kept, batch_id, _completed(
                    with_review_names(batches[name]), spec, stored, ids.get(parent), now))
                load_table(spark, name, rows.select(*spec.columns), store,
                           {fk.parent: store.read(fk.parent, SHOP_SPECS[fk.parent].schema) for fk in spec.foreign_keys},
                           batch_id)
        ids[name] = rows.select("source_id", F.col(spec.key).alias("new_id"))
        status = F.col("status") if "status" in spec.columns else F.lit(None).cast("string")
        shown.append(rows.select(F.lit(name).alias("table_name"), "source_id", F.col(spec.key).alias("new_id"),
                                 "parent_id", status.alias("status"), "created_at"))
    return quality.union_all(shown)


def load_valid_rows(spark: SparkSession, tables: dict[str, DataFrame], store: FolderStore,
                    batch_id: str) -> DataFrame:
    """Load the valid rows of a five-table batch into an empty store; quarantine the others.

    A reference counts only if the row that it names is accepted, so whatever
    depends on a rejected row is rejected too.  Of users with an equal email or
    phone, only the one with the smallest id can be accepted.  Returns
    ``table_name, row_key, accepted, reasons``; rejected rows are written with
    their reasons to ``<table>_quarantine``.  A rerun writes no row twice.
    """
    accepted: dict[str, DataFrame] = {}
    shown = []
    for name, spec in SHOP_SPECS.items():
        rows, quarantine = tables[name].select(*spec.columns), f"{name}_quarantine"
        if not (store.has_batch(name, batch_id) and store.has_batch(quarantine, batch_id)):
            broken = write_list(store, f"{name}_reasons", batch_id, _broken_rules(rows, spec, accepted))
            is_broken = F.col(spec.key) == F.col("row_key")
            store.append_once(name, rows.join(broken, is_broken, "left_anti").distinct(), batch_id)
            store.append_once(quarantine, rows.join(broken, is_broken).drop("row_key").distinct(), batch_id)
        accepted[name] = store.read_batch(name, batch_id)
        for table, reasons in ((accepted[name], F.array().cast("array<string>")),
                               (store.read_batch(quarantine, batch_id), F.col("reasons"))):
            shown.append(table.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"),
                                      F.lit(table is accepted[name]).alias("accepted"), reasons.alias("reasons")))
    return quality.union_all(shown)


def _broken_rules(rows: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame]) -> DataFrame:
    """``row_key, reasons`` of the rows that break a rule; references count only to ``accepted`` rows."""
    broken = [quality.row_violations(rows, spec).select("row_key", "rule")]
    if spec.name == "users":
        holders = rows.withColumnRenamed(spec.key, "line_no")
        nobody = rows.sparkSession.createDataFrame([], USERS.schema)
        broken.append(signup_unique_violations(holders, nobody, earlier_only=True)
                      .select(F.col("line_no").alias("row_key"), "rule"))
    if spec.foreign_keys:
        broken.append(quality.foreign_key_violations(rows, spec, accepted).select("row_key", "rule"))
    return quality.union_all(broken).groupBy("row_key").agg(F.array_sort(F.collect_set("rule")).alias("reasons"))
