"""Broadcast a join side only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a small dimension that may be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Rows a task takes when each of them becomes hundreds.
ROWS_PER_TASK = 5000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows, else leave it to Spark.

    Meant for dimension tables (movers, rate cards, their locations and
    calendars), which grow with the number of movers, not with plans.  The
    bound is measured with one small counting job that stops after
    ``max_rows + 1`` rows.  Beyond the bound the join stays a shuffle join,
    where adaptive execution splits skewed keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_dimension(df: DataFrame, tables, *names: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a frame with at most one row per row of the named dimension tables.

    The bound is proven by measuring the source tables once (``tables.rows``)
    rather than counting every frame derived from them.
    """
    if all(tables.rows(n) <= max_rows for n in names):
        return F.broadcast(df)
    return df


def dealt_out(df: DataFrame, rows: int, key: str) -> DataFrame:
    """Deal about ``rows`` rows to many even partitions, before a join turns each row into hundreds.

    Adaptive execution sizes partitions by what goes into that join, which
    would leave its output to a few tasks.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK), key)
