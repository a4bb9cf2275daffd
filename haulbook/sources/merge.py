"""Table write-backs: upserts by key and column corrections, written as new snapshots.

Parquet tables cannot be updated in place, so every write-back reads the
current snapshot and writes the merged table to a new folder.  Nothing is
overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.session import shared_work_dir
from haulbook.sources import schemas
from haulbook.sources.tables import read_table

JOB_COLUMNS = schemas.columns("jobs")


def with_read_order(df: DataFrame, batch_no: int) -> DataFrame:
    """Tag rows with (batch, position read) so the row read last can win ties."""
    return df.withColumn("_batch", F.lit(batch_no)).withColumn(
        "_pos", F.monotonically_increasing_id()
    )


def latest_version(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """One row per key: the latest ``version`` (NULL oldest), ties to the row read last.

    ``max_by`` over a (has version, version, batch, position) order is one
    partial aggregation, so a key repeated many times is reduced map-side.
    """
    cols = [c for c in df.columns if not c.startswith("_")]
    order = F.struct(
        F.col(version).isNotNull(), F.col(version), F.col("_batch"), F.col("_pos")
    )
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def merge_job_updates(target: DataFrame | None, updates: DataFrame, out_path: str) -> DataFrame:
    """Upsert ``updates`` into ``target`` by job id and write the merged snapshot."""
    staged = with_read_order(updates.select(*JOB_COLUMNS), 1)
    if target is not None:
        staged = with_read_order(target.select(*JOB_COLUMNS), 0).unionByName(staged)
    merged = latest_version(staged)
    merged.write.parquet(out_path)
    return updates.sparkSession.read.schema(schemas.schema("jobs")).parquet(out_path)


def run_merge_job_updates(spark: SparkSession, root: str) -> DataFrame:
    out = shared_work_dir(spark, "merge_job_updates")
    return merge_job_updates(None, read_table(spark, root, "jobs"), f"{out}/jobs")


MERGE_JOB_UPDATES_SQL = f"""
SELECT {', '.join(JOB_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM jobs) x
WHERE rn = 1
"""


def write_snapshot(df: DataFrame, out_path: str) -> DataFrame:
    """Write a corrected table as a new snapshot and return it as written."""
    df.write.parquet(out_path)
    return df.sparkSession.read.schema(df.schema).parquet(out_path)
