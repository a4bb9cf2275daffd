"""Move-time slots: the afternoon slot is asked for by an upper-case ``PM``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def requested_slot(move_time: Column) -> Column:
    """``pm`` when the time contains upper-case PM, else ``am`` (NULL included)."""
    return F.when(F.coalesce(move_time.contains("PM"), F.lit(False)), F.lit("pm")).otherwise(
        F.lit("am")
    )


def occupied_slot(move_time: Column) -> Column:
    """Slot a booking occupies: like ``requested_slot``, but NULL for a NULL time."""
    return F.when(move_time.isNull(), F.lit(None).cast("string")).otherwise(
        requested_slot(move_time)
    )


def weekday_sunday0(day: Column) -> Column:
    """Weekday number with Sunday 0 to Saturday 6."""
    return F.dayofweek(day) - 1
