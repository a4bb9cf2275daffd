"""Distributed row numbering and ordered top-k.

``global_row_number`` numbers rows in a total order without a window that has
no partition (which would pull every row into one task): rows are range
partitioned on the order, numbered within each partition, and shifted by the
sizes of the partitions before them.  Only one row per partition reaches the
small offset table.  The numbered partitions are written once, since a second
evaluation could draw other partition bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.session import shared_work_dir


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "rank_no", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    path = shared_work_dir(spark, "row-numbers")
    local.write.parquet(path)
    local = spark.read.schema(local.schema).parquet(path)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` is planned as a distributed partial top-k; only the
    k survivors are numbered, so the final window holds at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
