"""Rounding, ratios and printing of money figures.

Money stays decimal end to end, so sums do not depend on partition order.
Rounding is half-to-even (``bround``) as in the printed report; Spark's
``round`` rounds half up and is never used for figures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum0(col: Column | str) -> Column:
    """Sum that skips nulls and gives 0 for an empty or all-null group."""
    return F.coalesce(F.sum(col), F.lit(0))


def round_even(x: Column, digits: int, precision: int = 18) -> Column:
    """Half-to-even rounding to ``digits`` places, as DECIMAL(precision, digits)."""
    return F.bround(x, digits).cast(f"decimal({precision},{digits})")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the divisor is 0 or NULL (ANSI-safe)."""
    return F.try_divide(num, F.when(den != 0, den))


def pct_deviation(actual: Column, base: Column) -> Column:
    """(actual - base) x 100 / base, half-even to 2 decimals; NULL for a 0 or NULL base."""
    return round_even(safe_ratio((actual - base) * 100, base), 2)


def plain_number(x: Column, missing: str = "n/a") -> Column:
    """Plain digits with '.' and '-' only; a decimal never prints in E-notation."""
    return F.coalesce(x.cast("string"), F.lit(missing))


def html_escape(text: Column) -> Column:
    """Escape &, < and > for HTML parse mode ('&' first)."""
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")),
                               F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))
