"""Telemetry-topic views over a data folder (table ``cache_telemetry``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import telemetry as tm
from meterflow.plans.tables import read_table


def telemetry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.parse_telemetry(read_table(spark, data_dir, "cache_telemetry"))


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.telemetry_quarantine(read_table(spark, data_dir, "cache_telemetry"))


def telemetry_status_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.status_by_window(tm.parse_telemetry(read_table(spark, data_dir, "cache_telemetry")))


def telemetry_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.telemetry_latency_quantiles(tm.parse_telemetry(read_table(spark, data_dir, "cache_telemetry")))
