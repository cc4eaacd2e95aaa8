"""The shop tables as DataFrames.

Tables are Parquet folders or files named after the table under a root path.
Reads use the declared schemas, so nothing is inferred and a missing column is
an error at planning time rather than a surprise in a report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlake.schema import ALL_SCHEMAS, REVIEW_ALIASES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    name = REVIEW_ALIASES.get(name, name)
    schema = ALL_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def with_review_names(df: DataFrame) -> DataFrame:
    """Accept the misspelled review columns of the original schema."""
    renames = {old: new for old, new in REVIEW_ALIASES.items() if old in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


@dataclass(frozen=True)
class Shop:
    """The five stored tables (plus the status feed) of one snapshot.

    ``users`` and ``purchases`` may hold verbatim copies of a row; the helpers
    :meth:`users_once` and :meth:`purchases_once` drop them.  Copies share
    their key, so de-duplicating on the key alone is exact and keeps the
    output hash-partitioned by that key for later joins.
    """

    users: DataFrame
    products: DataFrame
    purchases: DataFrame
    payments: DataFrame | None = None
    reviews: DataFrame | None = None
    purchase_updates: DataFrame | None = None

    def users_once(self, *cols: str) -> DataFrame:
        df = self.users.select(*cols) if cols else self.users
        return df.dropDuplicates(["user_id"])

    def purchases_once(self, df: DataFrame | None = None) -> DataFrame:
        return (self.purchases if df is None else df).dropDuplicates(["purchase_id"])


def read_shop(spark: SparkSession, root: str) -> Shop:
    """Read the shop tables found under ``root``."""
    def opt(name: str) -> DataFrame | None:
        try:
            return read_table(spark, root, name)
        except AnalysisException as error:  # the optional tables may be absent
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    return Shop(
        users=read_table(spark, root, "users"),
        products=read_table(spark, root, "products"),
        purchases=read_table(spark, root, "purchases"),
        payments=opt("payments"),
        reviews=opt("reviews"),
        purchase_updates=opt("purchase_updates"),
    )
