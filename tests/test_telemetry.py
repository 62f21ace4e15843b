"""Telemetry topic parsing on made-up messages and on the sample topic."""

import os

from pyspark.sql import functions as F

from meterflow.operators import telemetry as tm
from meterflow.plans import telemetry as pt

# Made-up topic records for the test: valid, duplicated, malformed and mistyped values.
MESSAGES = [
    ("t", 0, 1, '{"response_time_ms": 4.5, "cache_status": "Hit", "cache_hit_percentage": 50}'),
    ("t", 0, 1, '{"response_time_ms": 4.5, "cache_status": "Hit", "cache_hit_percentage": 50}'),
    ("t", 0, 2, '{"response_time_ms": 1e2, "cache_status": "Miss", "cache_hit_percentage": 0.0, "x": 1}'),
    ("t", 1, 2, '{"response_time_ms": "4", "cache_status": "Miss", "cache_hit_percentage": 1}'),
    ("t", 1, 3, '{"response_time_ms": 4, "cache_status": "hit", "cache_hit_percentage": 1}'),
    ("t", 1, 4, '{"response_time_ms": 4, "cache_status": "Hit"'),
    ("t", 1, 5, None),
    ("t", 1, 6, '{"response_time_ms": null, "cache_status": "Hit", "cache_hit_percentage": 1}'),
    ("t", 1, 7, '[1, 2]'),
]


def test_parse_and_quarantine(spark):
    df = spark.createDataFrame(MESSAGES, "topic string, partition int, offset long, value string").withColumn(
        "timestamp", F.lit("2026-02-01 00:00:00").cast("timestamp_ntz")
    )
    ok = {(r.partition, r.offset): (r.response_time_ms, r.cache_status, r.cache_hit_percentage) for r in tm.parse_telemetry(df).collect()}
    assert ok == {(0, 1): (4.5, "Hit", 50.0), (0, 2): (100.0, "Miss", 0.0)}
    bad = {(r.partition, r.offset) for r in tm.telemetry_quarantine(df).collect()}
    assert bad == {(1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (1, 7)}


def test_parse_and_quarantine_partition_the_topic(spark, sf001):
    ok = pt.telemetry_parse(spark, sf001).select("topic", "partition", "offset")
    bad = pt.telemetry_quarantine(spark, sf001).select("topic", "partition", "offset")
    raw = spark.read.parquet(os.path.join(sf001, "cache_telemetry.parquet")).select("topic", "partition", "offset").distinct()
    both = ok.unionByName(bad)
    assert both.count() == raw.count() and both.exceptAll(raw).count() == 0


def test_latency_quantiles_have_the_right_ranks(spark, sf001):
    values = {}
    for row in pt.telemetry_parse(spark, sf001).collect():
        values.setdefault(row.cache_status, []).append(row.response_time_ms)
    found = {row.cache_status: row for row in pt.telemetry_latency_quantiles(spark, sf001).collect()}
    assert found.keys() == values.keys()
    for status, row in found.items():
        held, n = sorted(values[status]), len(values[status])
        assert row.messages == n
        for share, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = [rank for rank, value in enumerate(held, start=1) if value == estimate]
            assert any(abs(rank - share * n) <= 0.01 * n + 1 for rank in ranks), (status, share)
