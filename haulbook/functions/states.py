"""Job-state predicates.

The marketplace uses several different notions of an "active" job; each has
its own predicate here so that none is silently shared.  All of them treat a
NULL state as not matching (the result is false, never NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _not_in(col: Column, values: tuple[str, ...]) -> Column:
    return col.isNotNull() & ~col.isin(*values)


def live_job(mover_state: str = "mover_state", user_state: str = "user_state") -> Column:
    """Booking that pins a rate card: not declined, not cancelled by the customer."""
    return _not_in(F.col(mover_state), ("declined",)) & _not_in(
        F.col(user_state), ("reserved_cancelled", "cancelled")
    )


def coupon_job(mover_state: str = "mover_state", user_state: str = "user_state") -> Column:
    """Booking whose coupon applies: not declined, not cancelled."""
    return _not_in(F.col(mover_state), ("declined",)) & _not_in(F.col(user_state), ("cancelled",))


def capacity_job(mover_state: str = "mover_state", user_state: str = "user_state") -> Column:
    """Booking that uses up a mover's calendar capacity."""
    return F.col(mover_state).isin("new", "accepted", "pending") & _not_in(
        F.col(user_state), ("cancelled",)
    )


def audited_job(mover_state: str = "mover_state", user_state: str = "user_state") -> Column:
    """Booking counted by the status audit."""
    return _not_in(
        F.col(mover_state), ("declined", "cancelled_pending", "cancelled_acknowledged", "new")
    ) & _not_in(F.col(user_state), ("reserved_cancelled", "reserved", "cancelled"))


def payable_job(mover_state: str = "mover_state", user_state: str = "user_state") -> Column:
    """Booking counted by the payables report."""
    return _not_in(
        F.col(mover_state), ("declined", "cancelled_pending", "cancelled_acknowledged")
    ) & _not_in(F.col(user_state), ("reserved", "reserved_cancelled"))


def is_true(col: Column) -> Column:
    """True only for true; NULL counts as false."""
    return F.coalesce(col, F.lit(False))
