"""Batch job: load the bulk city file into the directory.

    python -m meterflow.plans.city_import_job --import-file CSV --directory SNAPSHOT --out NEW_SNAPSHOT

Lines are read by header name in file order; lines missing a city or code
are skipped, the rest are trimmed and applied in order (the last line of a
name wins, new names get the next ids). The new snapshot is written beside
the one read, never over it. The tally of written, skipped and failed lines
is returned and printed.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import directory as dr
from meterflow.operators.ordering import range_buckets
from meterflow.session import build_session
from meterflow.sources.directory import read_directory, write_directory
from meterflow.sources.imports import read_import_csv


def run_import(spark: SparkSession, import_file: str, directory_path: str, out_path: str, multi_line: bool = False) -> Row:
    lines = read_import_csv(spark, import_file, multi_line=multi_line).withColumnRenamed("row_number", "line_no")
    directory = read_directory(spark, directory_path)
    writes = dr.import_as_writes(dr.clean_import(lines))
    buckets = range_buckets(lines.select(F.col("line_no").alias("seq")), "seq")
    new = dr.upsert(directory, dr.latest_writes(writes), buckets)
    write_directory(new, out_path, read_from=directory_path)
    return dr.import_summary(lines).first()


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--import-file", required=True)
    ap.add_argument("--directory", required=True, help="current directory snapshot (absent: start empty)")
    ap.add_argument("--out", required=True, help="where the new snapshot is written")
    ap.add_argument("--multi-line", action="store_true", help="accept line breaks in quoted cells (the file is then one split)")
    args = ap.parse_args(argv)
    spark = build_session("city-import")
    tally = run_import(spark, args.import_file, args.directory, args.out, args.multi_line)
    print(json.dumps(tally.asDict()))


if __name__ == "__main__":
    main()
