"""Session helpers shared by the command-line jobs and streaming queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zoneless times are formatted in UTC, and
# adaptive execution re-plans joins and splits skewed partitions at run time.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(app_name: str, master: str | None = None) -> SparkSession:
    """Session for a command-line job; cluster settings come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the job settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data, which every executor can reach.

    It is ``spark.checkpoint.dir`` or, where that is unset, a folder in the
    warehouse; never a machine-local one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate").rstrip("/")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder.

    Used where one result feeds several branches of a plan, and to cut a long
    lineage: a lost executor does not send the job back to the beginning. Spark
    removes the files once nothing refers to them, given
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder in the shared one."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
