"""Versioned rate cards: the current version of each mover's chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_charts(charts: DataFrame) -> DataFrame:
    """The newest chart row of every mover (latest ``created_at``, ties to higher id).

    One aggregation keyed by mover; ``max_by`` keeps the whole row, so no
    self-join back to the chart table is needed.
    """
    cols = charts.columns
    newest = charts.groupBy("mover_id").agg(
        F.max_by(F.struct(*cols), F.struct("created_at", "id")).alias("c")
    )
    return newest.select("c.*")
