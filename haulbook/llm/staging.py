"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.session import shared_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once into the session's shared checkpoint folder and read it back.

    Several later steps then read the files instead of repeating the work
    before them, also after executors were lost.
    """
    path = shared_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
