"""The keys that make up most of each day's lookups, kept up to date as requests arrive.

    python -m meterflow.streaming.frequent_keys --source DIR --out DIR --state DIR --checkpoint DIR

After each micro-batch ``<out>/version=<batch>`` holds the present list. The state is a summary of
bounded size a day. It is written per batch from the one before, so a retried batch counts its requests once.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators.frequent import COUNTERS, SHARE, SUMMARY_SCHEMA, add_requests, frequent_keys
from meterflow.session import build_session
from meterflow.sources import snapshots
from meterflow.streaming.lookups import KEPT_STATES, REQUEST_SCHEMA


def start_frequent_keys(
    spark: SparkSession,
    source: str,
    out_dir: str,
    state_dir: str,
    checkpoint: str,
    share: float = SHARE,
    counters: int = COUNTERS,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the request files in ``source``; a restart with the same folders goes on where the last run stopped."""
    if share * (counters + 1) <= 1:
        raise ValueError("the share is too small for this number of counters")
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    states = snapshots.RecentVersions(state_dir, KEPT_STATES)
    lists = snapshots.RecentVersions(out_dir, KEPT_STATES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = snapshots.latest_before(session, state_dir, batch_id)
        summary = session.createDataFrame([], SUMMARY_SCHEMA) if before is None else snapshots.read_version(session, state_dir, before)
        states.write(add_requests(summary, batch.select("ts", "city"), counters), batch_id)
        lists.write(frequent_keys(snapshots.read_version(session, state_dir, batch_id), share), batch_id)

    writer = reader.parquet(source).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_frequent_keys(spark: SparkSession, out_dir: str) -> DataFrame:
    """The list after the newest complete batch."""
    versions = snapshots.complete_versions(spark, out_dir)
    if not versions:
        return frequent_keys(spark.createDataFrame([], SUMMARY_SCHEMA))
    return snapshots.read_version(spark, out_dir, versions[-1])


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Keep each day's most frequent lookup keys.")
    for name in ("--source", "--out", "--state", "--checkpoint"):
        ap.add_argument(name, required=True)
    ap.add_argument("--share", type=float, default=SHARE)
    args = ap.parse_args(argv)
    start_frequent_keys(build_session("frequent-keys"), args.source, args.out, args.state, args.checkpoint, args.share).awaitTermination()


if __name__ == "__main__":
    main()
