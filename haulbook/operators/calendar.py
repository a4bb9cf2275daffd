"""Rate-card calendars: a dated override, else the weekday default, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.slots import weekday_sunday0

TERMS = (
    "balancing_rate_primary",
    "balancing_rate_secondary",
    "capacity_primary",
    "capacity_secondary",
)


def calendar_terms(
    requests: DataFrame,
    calendar: DataFrame,
    chart_col: str,
    date_col: str,
    prefix: str = "",
    broadcast: bool = False,
) -> DataFrame:
    """Attach the four calendar terms of ``chart_col`` on ``date_col`` to each request row.

    The dated row is the chart's lowest-id row for that day; the weekday row
    the lowest-id row for that weekday (Sunday 0).  Each term is the dated
    value when present and not NULL, else the weekday value.  Each calendar
    side is first reduced to one row per key with a partial aggregation, so
    the two left joins cannot multiply requests.  ``broadcast`` ships the
    reduced calendar to every task (for a calendar of proven size), so the
    request side is not shuffled.
    """
    body = F.struct("id", *TERMS)
    dated = (
        calendar.filter(F.col("day").isNotNull())
        .groupBy(F.col("price_chart_id").alias("_dc"), F.col("day").alias("_dd"))
        .agg(F.min(body).alias("_dated"))
    )
    weekly = (
        calendar.filter(F.col("weekday").isNotNull())
        .groupBy(F.col("price_chart_id").alias("_wc"), F.col("weekday").alias("_wd"))
        .agg(F.min(body).alias("_weekly"))
    )
    if broadcast:
        dated, weekly = F.broadcast(dated), F.broadcast(weekly)
    joined = (
        requests.withColumn("_req_wd", weekday_sunday0(F.col(date_col)))
        .join(
            dated,
            (F.col(chart_col) == F.col("_dc")) & (F.col(date_col) == F.col("_dd")),
            "left",
        )
        .join(
            weekly,
            (F.col(chart_col) == F.col("_wc")) & (F.col("_req_wd") == F.col("_wd")),
            "left",
        )
    )
    terms = [
        F.coalesce(F.col(f"_dated.{t}"), F.col(f"_weekly.{t}")).alias(prefix + t) for t in TERMS
    ]
    keep = [c for c in requests.columns]
    return joined.select(*keep, *terms)
