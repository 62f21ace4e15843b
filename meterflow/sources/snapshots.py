"""Versioned snapshot folders on any Hadoop file system.

A job that updates a table without MERGE reads the last complete version and
writes the next one beside it (``<root>/version=<n>``), never overwriting
what it read. A version counts as complete once its ``_SUCCESS`` marker
exists, which the Hadoop output committer writes only after every file has
been committed; re-running a version overwrites it from the same input, so a
retried micro-batch gives the same result.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def latest_before(spark: SparkSession, root: str, version: int) -> int | None:
    """The newest complete version below ``version``, or None."""
    earlier = [v for v in complete_versions(spark, root) if v < version]
    return earlier[-1] if earlier else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))


class RecentVersions:
    """Writes the versions of one table and keeps the latest ``keep`` of those it wrote.

    Versions of earlier runs stay: only folders that this object made are removed.
    """

    def __init__(self, root: str, keep: int) -> None:
        if keep < 2:
            raise ValueError("a retried batch reads the version before its own, so two must stay")
        self.root, self.keep, self._own = root.rstrip("/"), keep, []

    def write(self, df: DataFrame, version: int) -> None:
        spark, path = df.sparkSession, version_path(self.root, version)
        mine = version in self._own or not exists(spark, path)
        write_version(df, self.root, version)
        if mine:
            self._own = [*(v for v in self._own if v != version), version]
        while len(self._own) > self.keep:
            fs, old, _ = _fs(spark, version_path(self.root, self._own.pop(0)))
            fs.delete(old, True)
