"""Exact decimal arithmetic, calendar helpers and predicates.

Spark's ``avg`` of a decimal keeps only a few extra digits and ``avg`` of an
integer is a double, so rounding it can round twice.  The helpers here divide
the exact decimal sum by the count (20 fractional digits) and round once,
half away from zero, as the shop reports require.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schema import COUNTED_SALE_STATUSES

MEAN_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(20,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column) -> Column:
    """Sum of a money column as decimal(20,2); NULL when every value is NULL."""
    return F.sum(col(c)).cast(SUM_TYPE)


def exact_sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(exact_sum(c), F.lit(Decimal("0.00")).cast(SUM_TYPE))


def round_half_up(c: str | Column, scale: int = 2, to: str = MEAN_TYPE) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals) and cast."""
    return F.round(col(c), scale).cast(to)


def mean_of(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """Exact ``total / count`` rounded once; NULL when count is 0.

    ``total`` should be at most decimal(20,2) (the sum of a money column):
    dividing it by a decimal(19,0) count keeps 20 fractional digits.
    """
    quotient = F.try_divide(col(total), col(count).cast("decimal(19,0)"))
    return round_half_up(quotient, scale)


def exact_mean(c: str | Column, scale: int = 2, value_type: str = "decimal(10,2)") -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half away from zero.

    Pass ``value_type="decimal(6,0)"`` for small integers such as ratings.
    """
    value = col(c).cast(value_type)
    return mean_of(F.sum(value), F.count(value), scale)


def exact_rating_mean(c: str | Column = "rating", scale: int = 2) -> Column:
    """Exact mean of a smallint rating column."""
    return exact_mean(c, scale, "decimal(6,0)")


def percent_of(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` computed exactly, rounded to 2 decimals, NULL for 0."""
    return round_half_up(F.try_divide(part * F.lit(Decimal(100)), whole))


def month_label(ts: str | Column) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(col(ts), "yyyy-MM")


def as_date(value: dt.date | str | None) -> Column:
    """A date literal, or today's date when ``value`` is None."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_since(ts: str | Column, as_of: dt.date | str | None) -> Column:
    """Whole calendar days from the date of ``ts`` to ``as_of`` (int)."""
    return F.datediff(as_date(as_of), F.to_date(col(ts)))


def is_counted_sale(status: str | Column = "status") -> Column:
    """A purchase counts as a sale when delivered, paid or shipped (exact match)."""
    return col(status).isin(*COUNTED_SALE_STATUSES)


def share(part: Column, whole: Column) -> Column:
    """Ratio as a double; NULL when the whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def trimmed_length(c: str | Column) -> Column:
    """Characters after dropping trailing spaces, as length limits count them."""
    return F.length(F.rtrim(col(c)))
