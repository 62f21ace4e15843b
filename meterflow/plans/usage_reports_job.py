"""Batch job: the four revenue reports over every landed usage file.

    python -m meterflow.plans.usage_reports_job --landing DIR --pay-types PATH --out DIR \
        [--quarantine DIR] [--strict]

Records are read once with the declared schema; the 15-minute aggregate is
computed once, kept for the four writes and released afterwards. In lenient
mode (the default) rejected records go to the quarantine; ``--strict`` stops
on the first malformed time or non-finite amount.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import revenue as rv
from meterflow.session import build_session
from meterflow.sources.reports import write_quarantine, write_reports
from meterflow.sources.usage import checked_pay_types, read_pay_types_csv, read_usage_csv


def read_pay_types(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return read_pay_types_csv(spark, path)


def run_backfill(
    spark: SparkSession,
    landing: str,
    pay_types_path: str,
    out_dir: str,
    quarantine: str | None = None,
    lenient: bool = True,
) -> None:
    if lenient and not quarantine:
        raise ValueError("lenient mode needs a quarantine, or rejected records would be lost")
    usage = read_usage_csv(spark, landing, with_file=True)
    pay_types = checked_pay_types(read_pay_types(spark, pay_types_path))
    stats = rv.window_stats(rv.enrich(usage, pay_types, lenient=lenient)).persist()
    try:
        write_reports(rv.reports_from_stats(stats), out_dir)
    finally:
        stats.unpersist()
    if lenient:
        write_quarantine(rv.rejected_rows(usage), quarantine)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--landing", required=True, help="folder of landed usage CSV files")
    ap.add_argument("--pay-types", required=True, help="pay-type dimension (CSV with header, or .parquet)")
    ap.add_argument("--out", required=True, help="folder receiving report1_daily .. report4_full")
    ap.add_argument("--quarantine", help="folder receiving rejected records")
    ap.add_argument("--strict", action="store_true", help="fail on malformed records instead of rejecting them")
    args = ap.parse_args(argv)
    spark = build_session("usage-reports-backfill")
    run_backfill(spark, args.landing, args.pay_types, args.out, args.quarantine, lenient=not args.strict)


if __name__ == "__main__":
    main()
