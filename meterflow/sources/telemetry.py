"""Telemetry sink: a Kafka topic when servers are given, else JSON text lines.

The Kafka connector package (spark-sql-kafka) must be on the classpath for
the topic form; the text form needs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_telemetry(messages: DataFrame, folder: str, kafka_servers: str | None = None, topic: str | None = None) -> None:
    """``messages`` has a string ``value`` (and optionally ``key``) per message."""
    if kafka_servers and topic:
        messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
    else:
        messages.select("value").write.mode("overwrite").text(folder)


def write_telemetry_batch(messages: DataFrame, folder: str, batch_id: int, kafka_servers: str | None = None, topic: str | None = None) -> None:
    """One micro-batch of messages; a retried batch replaces its own folder."""
    if kafka_servers and topic:
        write_telemetry(messages, folder, kafka_servers, topic)
    else:
        messages.select("value").write.mode("overwrite").text(f"{folder.rstrip('/')}/batch={batch_id}")
