"""The lookup telemetry topic: de-duplication, parsing and summaries.

Messages are identified by (topic, partition, offset); the topic delivers
at least once, so repeated deliveries are identical rows kept once. A valid
message is a JSON object whose ``cache_status`` is the string ``Hit`` or
``Miss`` and whose ``response_time_ms`` and ``cache_hit_percentage`` are JSON
numbers; anything else goes to a quarantine with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.strict_json import is_one_value, json_members
from meterflow.operators.access import latency_quantiles

QUARTER = "15 minutes"
# Variant types a JSON number parses to.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
STATUSES = ("Hit", "Miss")
MEMBERS = ("response_time_ms", "cache_status", "cache_hit_percentage")


def classify_messages(topic: DataFrame) -> DataFrame:
    """Distinct messages with parsed members and ``reason`` (null when valid)."""
    distinct = topic.dropDuplicates(["topic", "partition", "offset"])
    v = F.col("_v")
    rt_t, st_t, pct_t = (F.schema_of_variant(v[member]) for member in MEMBERS)
    status = F.try_variant_get(v["cache_status"], "$", "string")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(v.isNull(), F.when(is_one_value(F.col("value")), "not a JSON object").otherwise("not valid JSON"))
        .when(~F.coalesce(st_t == "STRING", F.lit(False)) | ~status.isin(*STATUSES), F.lit("bad cache_status"))
        .when(~F.coalesce(rt_t.rlike(_NUMBER_TYPE), F.lit(False)), F.lit("bad response_time_ms"))
        .when(~F.coalesce(pct_t.rlike(_NUMBER_TYPE), F.lit(False)), F.lit("bad cache_hit_percentage"))
    )
    return distinct.withColumn("_v", json_members(F.col("value"), *MEMBERS)).select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "value",
        F.try_variant_get(v["response_time_ms"], "$", "double").alias("response_time_ms"),
        status.alias("cache_status"),
        F.try_variant_get(v["cache_hit_percentage"], "$", "double").alias("cache_hit_percentage"),
        reason.alias("reason"),
    )


def parse_telemetry(topic: DataFrame) -> DataFrame:
    return classify_messages(topic).where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "timestamp", "response_time_ms", "cache_status", "cache_hit_percentage"
    )


def telemetry_quarantine(topic: DataFrame) -> DataFrame:
    return classify_messages(topic).where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "reason"
    )


def status_by_window(messages: DataFrame) -> DataFrame:
    return messages.groupBy(F.window("timestamp", QUARTER).start.alias("window_start")).agg(
        F.count_if(F.col("cache_status") == "Hit").cast("bigint").alias("hits"),
        F.count_if(F.col("cache_status") == "Miss").cast("bigint").alias("misses"),
        F.avg("response_time_ms").alias("mean_response_ms"),
        F.max("response_time_ms").alias("max_response_ms"),
    )


def telemetry_latency_quantiles(messages: DataFrame) -> DataFrame:
    return latency_quantiles(messages, "cache_status", "response_time_ms", "messages")
