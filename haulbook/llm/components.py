"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that every linked id can reach: columns id and component.

    `links` holds pairs of long ids in its first two columns, in any direction
    and any number.  Ids linked with nothing but themselves don't appear.

    Alternates two steps until nothing changes: every id links its larger
    neighbours to its smallest one, then its smaller neighbours too.  Each step
    keeps the components and the number of rows, and their paths shrink to
    stars within a few rounds.  Minima are pre-aggregated, so an id with very
    many neighbours is no burden on one task.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    pairs = links.filter(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("near")).distinct()
    pairs, before = staged(pairs, "links"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "near").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select("id", F.col("near").alias("component")).union(
                pairs.select("near", F.col("near").alias("component")).distinct()
            )
        before = state
        both = pairs.union(pairs.select("near", "id"))
        least = both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("least"))
        larger = (
            both.filter(F.col("near") > F.col("id")).join(least, "id")
            .select(F.col("near").alias("id"), F.col("least").alias("near")).distinct()
        )
        least = larger.groupBy("id").agg(F.min("near").alias("least"))
        ends = F.explode(F.array("id", "near"))
        smaller = (
            larger.join(least, "id").select("least", ends.alias("end")).filter(F.col("end") != F.col("least"))
            .select(F.col("end").alias("id"), F.col("least").alias("near")).distinct()
        )
        pairs = staged(smaller, "links")
