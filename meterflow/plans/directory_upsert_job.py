"""Batch job: apply raw directory write requests to a directory snapshot.

    python -m meterflow.plans.directory_upsert_job --writes PATH --directory SNAPSHOT \
        --out NEW_SNAPSHOT [--rejects DIR]

Bodies are validated (rejects go to ``--rejects`` with their reason), valid
writes are applied in seq order (exact-name match keeps the id and takes the
new code, new names get the next ids in order of first write) and the result
is written as a new snapshot; the snapshot read is never overwritten.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import directory as dr
from meterflow.session import build_session, settle
from meterflow.sources.directory import read_directory, write_directory
from meterflow.sources.reports import write_quarantine


def run_upsert(spark: SparkSession, writes_path: str, directory_path: str, out_path: str, rejects_path: str) -> DataFrame:
    """Write the new snapshot and the rejects; returns the valid writes."""
    writes = spark.read.parquet(writes_path)
    parsed = settle(dr.parse_writes(writes))
    write_quarantine(parsed.where(F.col("reason").isNotNull()).select("seq", "received_at", "body", "reason"), rejects_path)
    valid = parsed.where(F.col("reason").isNull()).select("seq", "received_at", "name", "country_code")
    directory = read_directory(spark, directory_path)
    new = dr.upsert(directory, dr.latest_writes(valid), dr.write_buckets(writes))
    write_directory(new, out_path, read_from=directory_path)
    return valid


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--writes", required=True, help="Parquet of raw writes: seq, received_at, body")
    ap.add_argument("--directory", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--rejects", required=True, help="folder receiving bodies that fail validation")
    args = ap.parse_args(argv)
    run_upsert(build_session("directory-upsert"), args.writes, args.directory, args.out, args.rejects)


if __name__ == "__main__":
    main()
