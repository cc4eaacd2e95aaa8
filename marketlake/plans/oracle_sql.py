"""Building blocks for the DuckDB SQL that restates each query independently.

DuckDB turns decimal division into a double, so exact means and percentages
are computed in integer hundredths and rounded half away from zero by hand.
These helpers only produce SQL text; the queries that use them live next to
the Spark code they check.
"""

from __future__ import annotations

COUNTED = "('delivered', 'paid', 'shipped')"


def round_ratio(num: str, den: str) -> str:
    """``num / den`` for integers, rounded half away from zero (NULL if den = 0)."""
    return (f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) "
            f"// nullif(2 * abs({den}), 0)))")


def cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def hundredths(int_expr: str) -> str:
    """An integer count of hundredths as DECIMAL(18,2)."""
    return f"CAST(CAST({int_expr} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))"


def mean2(total: str, count: str) -> str:
    """Exact mean ``total / count`` rounded to 2 decimals, as DECIMAL(18,2)."""
    return hundredths(round_ratio(cents(total), f"CAST({count} AS HUGEINT)"))


def avg2(col: str) -> str:
    """Aggregate: exact mean of a decimal or integer column, as DECIMAL(18,2)."""
    return mean2(f"sum({col})", f"count({col})")


def percent2(part: str, whole: str) -> str:
    """``part * 100 / whole`` for money values, rounded to 2 decimals."""
    return hundredths(round_ratio(f"{cents(part)} * 10000", cents(whole)))
