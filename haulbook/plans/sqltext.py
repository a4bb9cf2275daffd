"""Fragments for the DuckDB statements that restate each job's result.

DuckDB divides decimals into doubles, so rounded ratios and means are
restated in integer arithmetic: ``rounded_quotient`` is a/b rounded half away
from zero for integers a and b > 0.
"""

from __future__ import annotations


def rounded_quotient(a: str, b: str) -> str:
    return (
        f"(CASE WHEN ({a}) >= 0 THEN (2 * ({a}) + ({b})) // (2 * ({b})) "
        f"ELSE -((2 * (-({a})) + ({b})) // (2 * ({b}))) END)"
    )


def cents_to_decimal(cents: str, precision: int = 38) -> str:
    return f"(CAST({cents} AS DECIMAL({precision},0)) * CAST(0.01 AS DECIMAL(3,2)))"


def mean2(cents_sum: str, count: str) -> str:
    """Mean of money values given their sum in integer cents, to 2 places."""
    return (
        f"(CASE WHEN ({count}) = 0 THEN NULL ELSE "
        f"CAST({cents_to_decimal(rounded_quotient(cents_sum, count))} AS DECIMAL(38,2)) END)"
    )


def percent2(part: str, whole: str) -> str:
    """100 x part / whole to 2 places, for integer counts."""
    return (
        f"(CASE WHEN ({whole}) = 0 THEN NULL ELSE "
        f"CAST({cents_to_decimal(rounded_quotient(f'10000 * ({part})', whole))} AS DECIMAL(38,2)) END)"
    )
