"""Batch job: keep landed usage records in a lasting archive by event day.

    python -m meterflow.plans.usage_archive_job --landing DIR --archive DIR --quarantine DIR

Every run loads the files it has not seen before. It counts their deliveries
per record and appends the result as ``records/version=<n>/event_date=<day>``.
The list of its files, written last, makes the load count: a run that stops
earlier is repeated under the same number, and a run without new files adds
nothing. Readers add up a record's deliveries over the loads, so nothing that
was archived is ever rewritten. One job at a time may load into an archive.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType

from meterflow.operators.revenue import ACCEPTED, with_status
from meterflow.session import build_session
from meterflow.sources import snapshots
from meterflow.sources.schemas import USAGE_FIELD_NAMES, USAGE_SCHEMA
from meterflow.sources.usage import read_usage_csv

ARCHIVE_SCHEMA = (
    StructType(list(USAGE_SCHEMA.fields))
    .add("event_time", TimestampNTZType())
    .add("event_date", DateType())
    .add("first_ingest", TimestampNTZType())
    .add("deliveries", LongType())
)
RECORD_KEY = [*USAGE_FIELD_NAMES, "event_time", "event_date"]


def load_archive(spark: SparkSession, landed: DataFrame, archive: str, quarantine: str) -> bool:
    """Add the files of ``landed`` that the archive lacks; False if there are none.

    ``landed`` holds usage records with ``ingest_ts`` and ``source_file``; a
    file is complete when it is first seen. Every row that can't be archived
    goes to the quarantine with its reason.
    """
    records, files = (f"{archive.rstrip('/')}/{part}" for part in ("records", "files"))
    loads = snapshots.complete_versions(spark, files)
    if loads:
        known = spark.read.parquet(*[snapshots.version_path(files, n) for n in loads])
        landed = landed.join(known, "source_file", "left_anti")
    if landed.isEmpty():
        return False

    load = loads[-1] + 1 if loads else 0
    rows = with_status(landed)
    rejected = rows.where(F.col("_status") != ACCEPTED).drop("event_time").withColumnRenamed("_status", "reason")
    snapshots.write_version(rejected, quarantine, load)
    deliveries = (
        rows.where(F.col("_status") == ACCEPTED)
        .withColumn("event_date", F.to_date("event_time"))
        .groupBy(*RECORD_KEY)
        .agg(F.min(F.col("ingest_ts").cast("timestamp_ntz")).alias("first_ingest"), F.count(F.lit(1)).alias("deliveries"))
    )
    # Few files a day, while a large day is still split over several tasks.
    by_day = deliveries.hint("rebalance", F.col("event_date"))
    by_day.write.mode("overwrite").partitionBy("event_date").parquet(snapshots.version_path(records, load))
    snapshots.write_version(landed.select("source_file").distinct(), files, load)
    return True


def read_archive(spark: SparkSession, archive: str, day: date | None = None) -> DataFrame:
    """One row per record, of all days or of one, whose files alone are then read."""
    root = archive.rstrip("/")
    loads = snapshots.complete_versions(spark, f"{root}/files")
    if not loads:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    paths = [snapshots.version_path(f"{root}/records", n) for n in loads]
    rows = spark.read.schema(ARCHIVE_SCHEMA).option("basePath", f"{root}/records").parquet(*paths)
    if day is not None:
        rows = rows.where(F.col("event_date") == F.lit(day))
    return rows.groupBy(*RECORD_KEY).agg(F.min("first_ingest").alias("first_ingest"), F.sum("deliveries").alias("deliveries"))


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--landing", required=True, help="folder of landed usage CSV files")
    ap.add_argument("--archive", required=True)
    ap.add_argument("--quarantine", required=True, help="folder receiving the rows that can't be archived")
    args = ap.parse_args(argv)
    spark = build_session("usage-archive")
    landed = read_usage_csv(spark, args.landing, with_file=True).withColumn("ingest_ts", F.col("_metadata.file_modification_time"))
    load_archive(spark, landed, args.archive, args.quarantine)


if __name__ == "__main__":
    main()
