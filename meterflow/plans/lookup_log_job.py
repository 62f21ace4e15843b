"""Batch job: resolve a request log, label cache hits and publish telemetry.

    python -m meterflow.plans.lookup_log_job --requests PATH --directory PATH --out DIR [--kafka-servers HOSTS --topic T]

Writes ``<out>/log`` (one row per resolved request with its label, response
time and running hit percentage), ``<out>/not_found`` (unresolved requests)
and the telemetry messages, either to a Kafka topic or as JSON text lines
under ``<out>/telemetry``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterflow.operators import access as ac
from meterflow.operators import lookup as lk
from meterflow.session import build_session, settle
from meterflow.sources.telemetry import write_telemetry


def run_lookup_log(
    spark: SparkSession,
    requests_path: str,
    directory_path: str,
    out_dir: str,
    kafka_servers: str | None = None,
    topic: str | None = None,
) -> None:
    requests = spark.read.parquet(requests_path)
    directory = spark.read.parquet(directory_path)
    out = out_dir.rstrip("/")
    resolved = settle(lk.resolve(requests, directory))
    resolved.where("matches = 0").select("seq", "ts", "city").write.mode("overwrite").parquet(f"{out}/not_found")
    tl = ac.timeline(requests, directory, resolved_all=resolved)
    log = ac.lookup_log(tl)
    log.write.mode("overwrite").parquet(f"{out}/log")
    written = spark.read.parquet(f"{out}/log")
    value = ac.telemetry_value(F.col("response_time_ms"), F.col("cache_status"), F.col("cache_hit_percentage"))
    write_telemetry(written.select(F.col("seq").cast("string").alias("key"), value.alias("value")), f"{out}/telemetry", kafka_servers, topic)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--requests", required=True)
    ap.add_argument("--directory", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--kafka-servers")
    ap.add_argument("--topic")
    args = ap.parse_args(argv)
    run_lookup_log(build_session("lookup-log"), args.requests, args.directory, args.out, args.kafka_servers, args.topic)


if __name__ == "__main__":
    main()
