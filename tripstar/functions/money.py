"""Exact sums of two-decimal amounts.

Adding doubles depends on the order of addition, which a distributed sum does
not fix.  Amounts are summed as decimals of cents, exact and order-free, and
returned as double.  Amounts of 10^26 or more, infinite ones and NaN have no exact
cents; they are left out of a sum like NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(28,2)"


def cents(c: str | Column) -> Column:
    """The sum of two-decimal amounts as a decimal, for sums that are added up again."""
    return F.sum((F.col(c) if isinstance(c, str) else c).try_cast(CENTS))


def exact_sum(c: str | Column) -> Column:
    """Sum of two-decimal amounts, exact to the cent, as double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.try_cast(CENTS)).cast("double")


def exact_avg(c: str | Column) -> Column:
    """Exact cent sum, as double, divided by the count of non-NULL values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.try_cast(CENTS)).cast("double") / F.count(col)
