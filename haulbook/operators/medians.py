"""Exact medians of groups of any size.

Spark's own median keeps all distinct values of a group in one task.  Here the
values are first counted in buckets; only the buckets that hold the middle are
looked at again, and there equal values are counted before they are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_median(values: DataFrame, keys: list[str], value: str, bucket: int) -> DataFrame:
    """``keys`` and ``median`` (double) of the whole-number column ``value``; NULL values are ignored.

    The median of an even number of values is the mean of the middle two.
    ``bucket`` is the width of a bucket.  NULL keys form groups like any other.
    """
    known = values.filter(F.col(value).isNotNull()).select(
        F.struct(*keys).alias("group"), F.col(value).alias("value"), F.floor(F.col(value) / bucket).alias("bucket")
    )

    def middle(counts: DataFrame, order: str) -> DataFrame:
        """Rows whose values include one of the ranks ``low`` and ``high``, counted from 0."""
        until = Window.partitionBy("group").orderBy(order)
        placed = counts.withColumn("before", F.coalesce("skipped", F.lit(0)) + F.sum("n").over(until) - F.col("n"))
        return placed.filter((F.col("before") <= F.col("high")) & (F.col("before") + F.col("n") > F.col("low")))

    whole = F.sum("n").over(Window.partitionBy("group"))
    counts = known.groupBy("group", "bucket").agg(F.count(F.lit(1)).alias("n")).withColumns(
        {"skipped": F.lit(0), "low": F.floor((whole - 1) / 2), "high": F.floor(whole / 2)}
    )
    # At most two buckets a group hold the middle; what lies before the first is skipped.
    buckets = middle(counts, "bucket").withColumn("skipped", F.min("before").over(Window.partitionBy("group")))
    near = known.join(buckets.select("group", "bucket", "skipped", "low", "high"), ["group", "bucket"])
    ranked = middle(near.groupBy("group", "skipped", "low", "high", "value").agg(F.count(F.lit(1)).alias("n")), "value")
    return ranked.groupBy("group").agg(((F.min("value") + F.max("value")) / 2).alias("median")).select("group.*", "median")
