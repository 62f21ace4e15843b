"""Batch job: read the telemetry topic, keep each message once, parse it and
quarantine malformed ones.

    python -m meterflow.plans.telemetry_job --topic-path PATH --out DIR
    python -m meterflow.plans.telemetry_job --kafka-servers HOSTS --topic T --out DIR

Writes ``<out>/messages`` (parsed, de-duplicated messages) and
``<out>/quarantine`` (with the reason each message was set aside). The Kafka
form needs the spark-sql-kafka connector on the classpath.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import telemetry as tm
from meterflow.session import build_session, settle


def read_topic(spark: SparkSession, path: str | None = None, kafka_servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Topic records as ``topic, partition, offset, timestamp, value``."""
    if kafka_servers and topic:
        raw = (
            spark.read.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("subscribe", topic)
            .option("startingOffsets", "earliest").load()
        )
        return raw.select(
            "topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
            F.col("value").cast("string").alias("value"),
        )
    return spark.read.parquet(path)


def run_telemetry(spark: SparkSession, topic: DataFrame, out_dir: str) -> None:
    out = out_dir.rstrip("/")
    classified = settle(tm.classify_messages(topic))
    classified.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "timestamp", "response_time_ms", "cache_status", "cache_hit_percentage"
    ).write.mode("overwrite").parquet(f"{out}/messages")
    classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "reason"
    ).write.mode("overwrite").parquet(f"{out}/quarantine")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--topic-path")
    ap.add_argument("--kafka-servers")
    ap.add_argument("--topic")
    ap.add_argument("--out", required=True)
    args = ap.parse_args(argv)
    spark = build_session("telemetry")
    run_telemetry(spark, read_topic(spark, args.topic_path, args.kafka_servers, args.topic), args.out)


if __name__ == "__main__":
    main()
