"""Parsing raw text fields of a signup batch into typed values.

The rules are strict and zone-free: a rating is a plain decimal number (an
optional sign, digits and at most one point) with surrounding spaces removed,
rounded half away from zero to one decimal and rejected when that reaches 10
in magnitude; a time must look exactly like ``yyyy-MM-dd HH:mm:ss`` and name a
real calendar moment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-5][0-9]):([0-5][0-9])\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_is_number(text: str | Column) -> Column:
    return F.trim(_c(text)).rlike(DECIMAL_TEXT)


def parse_rating(text: str | Column) -> Column:
    """decimal(2,1) value of a rating text, or NULL when it does not parse or fit.

    Rounding to one decimal depends only on the first two fractional digits, so
    the text is cut after them before the exact decimal cast; long fractions
    cannot then be rounded twice.
    """
    trimmed = F.trim(_c(text))
    head = F.regexp_extract(trimmed, r"^([+-]?[0-9]*([.][0-9]{0,2})?)", 1)
    value = F.round(head.try_cast("decimal(38,2)"), 1)
    return (F.when(trimmed.rlike(DECIMAL_TEXT) & (F.abs(value) < 10), value)
            .cast("decimal(2,1)"))


def parse_timestamp(text: str | Column) -> Column:
    """timestamp_ntz of a ``yyyy-MM-dd HH:mm:ss`` text, NULL when malformed or unreal."""
    t = _c(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TIMESTAMP_TEXT, i).cast("int")

    return F.when(
        t.rlike(TIMESTAMP_TEXT),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                 part(6).cast("decimal(8,6)")))
