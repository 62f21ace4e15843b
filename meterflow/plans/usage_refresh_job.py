"""Batch job: add newly landed usage files to the stored reports, day by day.

    python -m meterflow.plans.usage_refresh_job --landing DIR --pay-types CSV --store DIR --quarantine DIR

The files that landed on one day are one batch. A batch reads the stored
figures of the event days it touches, adds its own and writes these days anew
under its number (``figures`` and ``reports``, ``version=<n>/.../event_day=<day>``);
the other days stay as they are. The index, written last, names the version that
holds each day, so readers see all four reports of a batch or none. It also lists
the batch's files: a run that stops earlier repeats the batch under the same number,
and no file counts twice. One job at a time may add to a store.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.money import round_money
from meterflow.operators import revenue as rv
from meterflow.plans.usage_reports_job import read_pay_types
from meterflow.session import build_session, settle
from meterflow.sources import snapshots
from meterflow.sources.usage import checked_pay_types, read_usage_csv

GROUP = ["window_start", rv.PAY_TYPE_COLUMN]
_INDEX = "event_day date, held_in bigint, source_file string, batch_day date"


def _index(spark: SparkSession, store: str) -> tuple[int, dict[date, int]]:
    """The number of the next batch, and the version that holds each event day."""
    done = snapshots.complete_versions(spark, f"{store}/index")
    if not done:
        return 0, {}
    days = snapshots.read_version(spark, f"{store}/index", done[-1]).where("event_day is not null")
    return done[-1] + 1, {r["event_day"]: r["held_in"] for r in days.collect()}


def _read_days(spark: SparkSession, root: str, held: dict[date, int]) -> DataFrame:
    return spark.read.parquet(*(f"{snapshots.version_path(root, version)}/event_day={day}" for day, version in held.items()))


def add_batch(spark: SparkSession, batch: DataFrame, batch_day: date, pay_types: DataFrame, store: str, quarantine: str) -> None:
    """Add one day's landed records to the stored figures and publish the reports of the event days they touch."""
    number, held = _index(spark, store)
    snapshots.write_version(rv.rejected_rows(batch), quarantine, number)
    fresh = settle(rv.window_stats(rv.enrich(batch, pay_types)).withColumn("stored", F.lit(False)))
    touched = [r[0] for r in fresh.select(F.to_date("window_start")).distinct().collect()]
    old = {day: held[day] for day in touched if day in held}
    rows = fresh
    if old:
        stored = _read_days(spark, f"{store}/figures", old)
        rows = rows.unionByName(stored.select(*[c for c in fresh.columns if c != "stored"], F.lit(True).alias("stored")))
    if touched:
        before = lambda name: F.max(F.when(F.col("stored"), F.col(name)))  # one stored row a group at most
        figures = rows.groupBy(*GROUP).agg(
            F.sum("Record_Count").alias("Record_Count"),
            F.sum("revenue_sum").alias("revenue_sum"),
            F.max("max_revenue").alias("max_revenue"),
            F.min("min_revenue").alias("min_revenue"),
            F.coalesce(before("Record_Count"), F.lit(0)).alias("previous_count"),
            before("revenue_sum").alias("previous_sum"),
            (~F.every("stored")).alias("restated"),
        )
        figures = figures.withColumns({"batch_day": F.lit(batch_day), "event_day": F.to_date("window_start")})
        _write_days(figures, f"{store}/figures", number)
        reports = rv.combined_reports(_read_days(spark, f"{store}/figures", dict.fromkeys(touched, number)))
        _write_days(reports.withColumn("event_day", F.to_date(F.right("period", F.lit(10)), "yyyy/MM/dd")), f"{store}/reports", number)
    days = [(day, version, None, None) for day, version in (held | dict.fromkeys(touched, number)).items()]
    files = batch.select(F.lit(None).alias("event_day"), F.lit(None).alias("held_in"), "source_file", F.lit(batch_day).alias("batch_day")).distinct()
    snapshots.write_version(spark.createDataFrame(days, _INDEX).unionByName(files).coalesce(1), f"{store}/index", number)


def _write_days(rows: DataFrame, root: str, number: int) -> None:
    by_day = rows.hint("rebalance", F.col("event_day"))
    by_day.write.mode("overwrite").partitionBy("event_day").parquet(snapshots.version_path(root, number))


def refresh_reports(spark: SparkSession, landed: DataFrame, pay_types: DataFrame, store: str, quarantine: str) -> int:
    """Add the files of ``landed`` that the store lacks, one batch per day of ``ingest_ts``; returns the number of batches.

    A file is complete when it is first seen.
    """
    store = store.rstrip("/")
    landed = landed.withColumn("batch_day", F.to_date(F.col("ingest_ts").cast("timestamp_ntz")))
    loads = snapshots.complete_versions(spark, f"{store}/index")
    if loads:
        known = spark.read.parquet(*(snapshots.version_path(f"{store}/index", n) for n in loads))
        known = known.where("source_file is not null").select("source_file", "batch_day").distinct()
        landed = landed.join(known, ["source_file", "batch_day"], "left_anti")
    days = sorted(r[0] for r in landed.select("batch_day").distinct().collect())
    for day in days:
        add_batch(spark, landed.where(F.col("batch_day") == F.lit(day)).drop("batch_day"), day, pay_types, store, quarantine)
    return len(days)


def current_reports(spark: SparkSession, store: str) -> DataFrame:
    """The four reports after the latest batch, as one table like ``combined_reports``."""
    _, held = _index(spark, store.rstrip("/"))
    if not held:
        raise FileNotFoundError(f"no reports in {store} yet")
    return _read_days(spark, f"{store.rstrip('/')}/reports", held)


def restated_figures(spark: SparkSession, store: str) -> DataFrame:
    """Every figure that a batch added or changed, with what it was before."""
    root = store.rstrip("/")
    count, _ = _index(spark, root)
    # A batch without an accepted record has no figures.
    paths = [path for n in range(count) if snapshots.exists(spark, path := snapshots.version_path(f"{root}/figures", n))]
    return spark.read.option("basePath", f"{root}/figures").parquet(*paths).where("restated").select(
        "batch_day", *GROUP, "Record_Count",
        *(round_money(F.col(name)).alias(alias) for name, alias in
          (("revenue_sum", "revenue"), ("max_revenue", "max_revenue"), ("min_revenue", "min_revenue"))),
        "previous_count", round_money(F.col("previous_sum")).alias("previous_revenue"),
    )


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--landing", required=True, help="folder of landed usage CSV files")
    ap.add_argument("--pay-types", required=True)
    ap.add_argument("--store", required=True)
    ap.add_argument("--quarantine", required=True, help="folder receiving the records that can't be reported")
    args = ap.parse_args(argv)
    spark = build_session("usage-refresh")
    landed = read_usage_csv(spark, args.landing, with_file=True).withColumn("ingest_ts", F.col("_metadata.file_modification_time"))
    refresh_reports(spark, landed, checked_pay_types(read_pay_types(spark, args.pay_types)), args.store, args.quarantine)


if __name__ == "__main__":
    main()
