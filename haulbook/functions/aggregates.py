"""Aggregate expressions with exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_round2(col: Column) -> Column:
    """Mean of a decimal column ignoring NULLs, rounded to 2 places half away from zero."""
    total = F.sum(col)
    n = F.count(col).cast("decimal(20,0)")
    return F.round(F.try_divide(total, n), 2).cast("decimal(38,2)")


def percent_round2(part: Column, whole: Column) -> Column:
    """100 x part / whole rounded to 2 places; NULL when whole is 0."""
    num = part.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(num, whole.cast("decimal(20,0)")), 2).cast("decimal(38,2)")
