"""Integrity rules of the shop schema, checked over whole tables.

A database enforces these row by row while inserting; here each rule is a
set-based Spark job that returns the violating rows, so a whole batch (or a
whole stored table) is checked at once and every violation is reported.

All finders return the common violation shape

    table_name string, rule string, column_name string, row_key bigint, value string

which the job-specific outputs project.  Row rules (``not_null``, ``length``,
``domain``, ``time_order``, ``distinct_parties``) are evaluated in one
narrow pass per table with no shuffle.  Key rules shuffle only keys:
``unique`` counts values, and ``foreign_key`` groups child values and parent
keys together (combined map-side, so a hot parent key costs one row per task).
Only the values that break a rule, mostly few, are joined back to their rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import trimmed_length
from marketlake.operators.keys import materialize
from marketlake.schema import SHOP_SPECS, TableSpec

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_key", "value")


def _violation(rule: str, column: str, when: Column, value: Column | None = None) -> Column:
    value = F.lit(None).cast("string") if value is None else value.cast("string")
    return F.when(when, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                                 value.alias("value")))


def _explode_violations(df: DataFrame, table: str, key: str, checks: list[Column]) -> DataFrame:
    if not checks:
        return empty_violations(df.sparkSession)
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (df.select(F.col(key).cast("bigint").alias("row_key"), F.explode(found).alias("v"))
            .select(F.lit(table).alias("table_name"), "v.rule", "v.column_name", "row_key",
                    "v.value"))


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "table_name string, rule string, column_name string, row_key bigint, value string")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- row rules ---------------------------------------------------------------

def not_null_checks(spec: TableSpec, columns: tuple[str, ...] | None = None) -> list[Column]:
    cols = spec.required if columns is None else columns
    return [_violation("not_null", c, F.col(c).isNull()) for c in cols]


def length_checks(spec: TableSpec, lengths: dict[str, int] | None = None) -> list[Column]:
    limits = spec.lengths if lengths is None else lengths
    return [_violation("length", c, trimmed_length(c) > n, F.col(c)) for c, n in limits.items()]


def domain_checks(spec: TableSpec) -> list[Column]:
    return [_violation("domain", c, F.col(c).isNotNull() & ~F.col(c).isin(*values), F.col(c))
            for c, values in spec.domains.items()]


def time_order_checks(spec: TableSpec) -> list[Column]:
    # a NULL comparison passes, as a CHECK constraint does
    return [_violation("time_order", later, F.coalesce(F.col(later) < F.col(earlier), F.lit(False)))
            for later, earlier in spec.time_order]


def distinct_parties_checks(spec: TableSpec) -> list[Column]:
    return [_violation("distinct_parties", a, F.coalesce(F.col(a) == F.col(b), F.lit(False)),
                       F.col(a))
            for a, b in spec.distinct_parties]


ROW_RULES = {
    "not_null": not_null_checks,
    "length": length_checks,
    "domain": domain_checks,
    "time_order": time_order_checks,
    "distinct_parties": distinct_parties_checks,
}


def row_violations(df: DataFrame, spec: TableSpec,
                   rules: tuple[str, ...] = tuple(ROW_RULES)) -> DataFrame:
    """All row-rule violations of one table in a single pass."""
    checks = [c for rule in rules for c in ROW_RULES[rule](spec)]
    return _explode_violations(df, spec.name, spec.key, checks)


# -- key rules ---------------------------------------------------------------

def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` carried by more than one row, with counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def clashing_values(df: DataFrame, column: str, existing: DataFrame | None = None) -> DataFrame:
    """Non-NULL values of ``column`` on several rows of ``df``, or on one and also in ``existing``."""
    rows = df.select(column, F.lit(1).alias("_given"))
    if existing is not None:
        rows = rows.unionByName(existing.select(column, F.lit(0).alias("_given")))
    return (rows.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.sum("_given").alias("_given"), F.count(F.lit(1)).alias("_all"))
            .where("_given > 1 OR _given = 1 AND _all > 1").select(column))


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` with no equal ``parent_key``."""
    both = child.select(column, F.lit(False).alias("_known")).union(parent.select(parent_key, F.lit(True)))
    return (both.where(F.col(column).isNotNull()).groupBy(column).agg(F.max("_known").alias("_known"))
            .where(~F.col("_known")).select(column))


def _rows_holding(df: DataFrame, spec: TableSpec, rule: str, values: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``df`` that hold one of the ``values`` of a column, as violations of ``rule``.

    The values are written first.  Spark then knows how many there are, and
    does not sort the whole table to find the rows of a few.
    """
    if not values:
        return empty_violations(df.sparkSession)
    written = materialize(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), values.values()), "broken-values")
    frames = []
    for c in values:
        rows = df.select(F.col(spec.key).alias("_key"), F.col(c).alias("_value")).join(
            written.select(F.col(c).alias("_value")).where(F.col("_value").isNotNull()), "_value", "left_semi")
        frames.append(rows.select(F.lit(spec.name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(c).alias("column_name"),
                                  F.col("_key").cast("bigint").alias("row_key"), F.col("_value").cast("string").alias("value")))
    return union_all(frames)


def unique_violations(df: DataFrame, spec: TableSpec, columns: tuple[str, ...] | None = None,
                      existing: DataFrame | None = None) -> DataFrame:
    """Rows whose value in a unique column repeats, in the table or in ``existing``."""
    cols = (spec.key, *spec.unique) if columns is None else columns
    return _rows_holding(df, spec, "unique", {c: clashing_values(df, c, existing) for c in cols})


def foreign_key_violations(child: DataFrame, spec: TableSpec,
                           parents: dict[str, DataFrame]) -> DataFrame:
    return _rows_holding(child, spec, "foreign_key", {
        fk.column: orphan_values(child, fk.column, parents[fk.parent], fk.parent_key) for fk in spec.foreign_keys})


# -- finders shaped for the check jobs --------------------------------------------

def _shop_tables(shop) -> dict[str, DataFrame]:
    return {"users": shop.users, "products": shop.products, "purchases": shop.purchases,
            "payments": shop.payments, "reviews": shop.reviews}


def check_not_null(shop) -> DataFrame:
    tables = _shop_tables(shop)
    frames = [row_violations(tables[n], s, ("not_null",)) for n, s in SHOP_SPECS.items()]
    return union_all(frames).select("table_name", "row_key", "column_name").distinct()


def check_domain(shop) -> DataFrame:
    tables = _shop_tables(shop)
    frames = [row_violations(tables[n], s, ("domain",)) for n, s in SHOP_SPECS.items()
              if s.domains]
    return union_all(frames).select("table_name", "row_key", "column_name", "value").distinct()


def check_time_order(shop) -> DataFrame:
    tables = _shop_tables(shop)
    frames = [row_violations(tables[n], s, ("time_order",)) for n, s in SHOP_SPECS.items()
              if s.time_order]
    return union_all(frames).select("table_name", "row_key", "column_name").distinct()


def check_distinct_parties(shop) -> DataFrame:
    p = shop.purchases
    return (p.where(F.col("buyer_id") == F.col("seller_id"))
            .select("purchase_id", "buyer_id").distinct())


def check_foreign_key(shop) -> DataFrame:
    tables = _shop_tables(shop)
    frames = [foreign_key_violations(tables[n], s, tables) for n, s in SHOP_SPECS.items()
              if s.foreign_keys]
    return (union_all(frames)
            .select(F.col("table_name").alias("child_table"),
                    F.col("column_name").alias("child_column"), "row_key",
                    F.col("value").cast("bigint").alias("value"))
            .distinct())


def check_unique(shop) -> DataFrame:
    """Repeated values of the five ids, user email and user phone, with counts."""
    tables = _shop_tables(shop)
    frames = []
    for name, spec in SHOP_SPECS.items():
        for c in (spec.key, *spec.unique):
            frames.append(repeated_values(tables[name], c).select(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"), "occurrences"))
    return union_all(frames)


def stored_length_violations(shop) -> DataFrame:
    tables = _shop_tables(shop)
    frames = [row_violations(tables[n], s, ("length",)) for n, s in SHOP_SPECS.items()
              if s.lengths]
    return union_all(frames)


def shop_violations(shop) -> DataFrame:
    """Every rule violation in the five stored tables (common violation shape)."""
    tables = _shop_tables(shop)
    frames = []
    for name, spec in SHOP_SPECS.items():
        df = tables[name]
        frames.append(row_violations(df, spec))
        frames.append(unique_violations(df, spec))
        if spec.foreign_keys:
            frames.append(foreign_key_violations(df, spec, tables))
    return union_all(frames)


def integrity_audit(shop) -> DataFrame:
    """One row per (table_name, rule, column_name, row_key) violation."""
    return (shop_violations(shop)
            .select("table_name", "rule", "column_name", "row_key").distinct())


# -- DuckDB restatements, generated from the same specs ---------------------

def _sql_union(parts: list[str]) -> str:
    return "\nUNION\n".join(parts)


CHECK_NOT_NULL_SQL = _sql_union([
    f"SELECT DISTINCT '{s.name}' AS table_name, {s.key} AS row_key, '{c}' AS column_name "
    f"FROM {s.name} WHERE {c} IS NULL"
    for s in SHOP_SPECS.values() for c in s.required])

CHECK_DOMAIN_SQL = _sql_union([
    f"SELECT DISTINCT '{s.name}' AS table_name, {s.key} AS row_key, '{c}' AS column_name, "
    f"{c} AS value FROM {s.name} WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"({', '.join(repr(v) for v in values)})"
    for s in SHOP_SPECS.values() for c, values in s.domains.items()])

CHECK_TIME_ORDER_SQL = _sql_union([
    f"SELECT DISTINCT '{s.name}' AS table_name, {s.key} AS row_key, '{later}' AS column_name "
    f"FROM {s.name} WHERE {later} < {earlier}"
    for s in SHOP_SPECS.values() for later, earlier in s.time_order])

CHECK_DISTINCT_PARTIES_SQL = (
    "SELECT DISTINCT purchase_id, buyer_id FROM purchases WHERE buyer_id = seller_id")

CHECK_FOREIGN_KEY_SQL = _sql_union([
    f"SELECT DISTINCT '{s.name}' AS child_table, '{fk.column}' AS child_column, "
    f"c.{s.key} AS row_key, c.{fk.column} AS value FROM {s.name} c "
    f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = c.{fk.column})"
    for s in SHOP_SPECS.values() for fk in s.foreign_keys])

CHECK_UNIQUE_SQL = _sql_union([
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*) AS occurrences FROM {s.name} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for s in SHOP_SPECS.values() for c in (s.key, *s.unique)])
