"""Streaming directory upserts from raw write requests.

    python -m meterflow.streaming.directory_writes --source DIR --directory SNAPSHOT \
        --snapshots DIR --quarantine DIR --checkpoint DIR

Each micro-batch parses its bodies (rejects go to ``<quarantine>/version=<batch>``),
reads the newest complete snapshot older than the batch (or the starting
directory), applies its valid writes in seq order and writes snapshot
``version=<batch>``. A snapshot also keeps each name's last applied seq, so a
write delivered again in a later batch is recognised and skipped. A retried
batch recomputes the same snapshot from the same inputs; the snapshot it read
is not touched; a running stream removes the oldest ones it wrote itself.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators import directory as dr
from meterflow.operators.ordering import RangeBuckets, global_positions
from meterflow.session import build_session
from meterflow.sources import snapshots
from meterflow.sources.directory import read_directory

#: Snapshots that a running stream keeps of those it wrote, for readers that have just opened one.
KEPT_SNAPSHOTS = 10
WRITE_SCHEMA = "seq bigint, received_at timestamp_ntz, body string"


def _state(spark: SparkSession, snapshots_root: str, initial: str, batch_id: int) -> DataFrame:
    prev = snapshots.latest_before(spark, snapshots_root, batch_id)
    if prev is not None:
        return snapshots.read_version(spark, snapshots_root, prev)
    return read_directory(spark, initial).withColumn("last_seq", F.lit(None).cast("bigint"))


def apply_write_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, initial: str, snapshots_root: str, quarantine_root: str,
    written: snapshots.RecentVersions | None = None,
) -> None:
    written = written or snapshots.RecentVersions(snapshots_root, KEPT_SNAPSHOTS)
    state = _state(spark, snapshots_root, initial, batch_id)
    parsed = dr.parse_writes(batch).persist()
    try:
        rejects = parsed.where(F.col("reason").isNotNull()).select("seq", "received_at", "body", "reason")
        snapshots.write_version(rejects, quarantine_root, batch_id)
        valid = parsed.where(F.col("reason").isNull())
        merged = merge_writes(state, dr.latest_writes(valid)).persist()
        try:
            written.write(number_new_names(merged, dr.write_buckets(valid)), batch_id)
        finally:
            merged.unpersist()
    finally:
        parsed.unpersist()


def merge_writes(state: DataFrame, latest: DataFrame) -> DataFrame:
    """The state with each name's latest write applied, from one join; new names have no ``id`` yet.

    A write at or before the name's last applied ``seq`` was delivered again and changes nothing.
    """
    written = latest.select("name", F.col("country_code").alias("_code"), F.col("last_seq").alias("_seq"), "first_seq")
    newer = F.col("_seq").isNotNull() & (F.col("last_seq").isNull() | (F.col("_seq") > F.col("last_seq")))
    return state.join(written, "name", "full_outer").select(
        "id",
        "name",
        F.when(newer, F.col("_code")).otherwise(F.col("country_code")).alias("country_code"),
        F.greatest("last_seq", "_seq").alias("last_seq"),
        "first_seq",
    )


def number_new_names(merged: DataFrame, buckets: RangeBuckets) -> DataFrame:
    """Give names without an ``id`` the next ones, in order of their first write."""
    columns = ["id", "name", "country_code", "last_seq"]
    largest = F.coalesce(merged.select(F.max("id")).scalar(), F.lit(0))
    new = global_positions(merged.where(F.col("id").isNull()), buckets.bucket(F.col("first_seq")), [F.col("first_seq")])
    numbered = new.withColumn("id", (largest + F.col("position")).cast("bigint"))
    return merged.where(F.col("id").isNotNull()).select(*columns).unionByName(numbered.select(*columns))


def start_directory_writes(
    spark: SparkSession,
    source: str,
    initial: str,
    snapshots_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(WRITE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writes = reader.parquet(source)
    written = snapshots.RecentVersions(snapshots_root, KEPT_SNAPSHOTS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_write_batch(spark, batch, batch_id, initial, snapshots_root, quarantine_root, written)

    writer = writes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_directory(spark: SparkSession, snapshots_root: str, initial: str) -> DataFrame:
    """The newest complete snapshot as ``id, name, country_code``."""
    versions = snapshots.complete_versions(spark, snapshots_root)
    if not versions:
        return read_directory(spark, initial)
    return snapshots.read_version(spark, snapshots_root, versions[-1]).select("id", "name", "country_code")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Apply a stream of directory writes in micro-batches.")
    ap.add_argument("--source", required=True, help="folder receiving Parquet files of raw writes")
    ap.add_argument("--directory", required=True, help="starting directory snapshot")
    ap.add_argument("--snapshots", required=True)
    ap.add_argument("--quarantine", required=True)
    ap.add_argument("--checkpoint", required=True)
    args = ap.parse_args(argv)
    spark = build_session("directory-writes-stream")
    start_directory_writes(spark, args.source, args.directory, args.snapshots, args.quarantine, args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
