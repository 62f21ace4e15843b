"""Batch job: replay directory writes and lookups together, as the service answered them.

    python -m meterflow.plans.service_replay_job --requests PATH --writes PATH --directory SNAPSHOT --out DIR

Writes ``<out>/answers`` (one row per resolved lookup, with the code it was
served and the one the directory held), ``<out>/not_found``, ``<out>/rejects``
(write bodies that fail validation, with the reason) and ``<out>/directory``,
the snapshot after the last write.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from meterflow.operators.replay import replay_answers, resolve_then
from meterflow.plans.directory_upsert_job import run_upsert
from meterflow.session import build_session, settle
from meterflow.sources.directory import read_directory


def run_replay(spark: SparkSession, requests_path: str, writes_path: str, directory_path: str, out_dir: str) -> None:
    out = out_dir.rstrip("/")
    valid = run_upsert(spark, writes_path, directory_path, f"{out}/directory", f"{out}/rejects")
    requests = spark.read.parquet(requests_path)
    resolved = settle(resolve_then(requests, read_directory(spark, directory_path), read_directory(spark, f"{out}/directory"), valid))
    resolved.where("not found").select("seq", "ts", "city").write.mode("overwrite").parquet(f"{out}/not_found")
    replay_answers(requests, resolved).write.mode("overwrite").parquet(f"{out}/answers")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--requests", required=True, help="Parquet of lookups: seq, ts, city, latency_ms")
    ap.add_argument("--writes", required=True, help="Parquet of raw writes: seq, received_at, body")
    ap.add_argument("--directory", required=True, help="the snapshot before the first write")
    ap.add_argument("--out", required=True)
    args = ap.parse_args(argv)
    run_replay(build_session("service-replay"), args.requests, args.writes, args.directory, args.out)


if __name__ == "__main__":
    main()
