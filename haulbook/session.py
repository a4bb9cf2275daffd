"""Spark session and shared-folder helpers.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``; nothing here invents a machine-local
folder.  Callers that build their own session (tests, local runs) may pass a
checkpoint folder, which is applied only when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression costs several
    # JVM round trips per call; the large matching and pricing plans are built
    # noticeably faster without it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "haulbook",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder for one run of a job.

    Raises when the session names no checkpoint folder: on a cluster that
    folder is the shared storage every executor can reach.
    """
    base = configured_checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return f"{base.rstrip('/')}/haulbook/{name}/{uuid.uuid4().hex}"


def compile_long_plans(spark: SparkSession) -> None:
    """Let the JVM compile plans with many columns and rules; holds for the session from now on.

    Spark turns a chain of joins and filters into one Java method.  The JVM
    only ever interprets methods of more than 8,000 bytes, which is several
    times slower than the same steps one by one, so longer ones are not used.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
