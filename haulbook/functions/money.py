"""Decimal helpers: exact money arithmetic and half-away-from-zero rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dollars_from_cents(cents: Column) -> Column:
    """Integer cents to dollars as an exact decimal."""
    return cents.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)")


def round2(value: Column, precision: int = 38) -> Column:
    """Round to 2 places half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(value, 2).cast(f"decimal({precision},2)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Guarded division: NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)
