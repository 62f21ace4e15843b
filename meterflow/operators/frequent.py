"""Frequent lookup keys of each day from a summary of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.text import cache_key

#: Counters kept a day. With n of them a count is short by at most one (n + 1)th of the day's requests.
#: Below 1,000, Spark drops surplus keys in each task before it shuffles them.
COUNTERS = 999
SHARE = 0.01
SUMMARY_SCHEMA = "day date, total_requests bigint, missing bigint, counters array<struct<cache_key:string,requests:bigint>>"


def add_requests(summary: DataFrame, requests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The summary after further ``requests`` (``ts``, ``city``): one row a day.

    Counts of the new requests are added to the stored ones. If more than ``counters`` keys remain, the count of the
    next one is taken from all, and those at zero go. Each such step takes as much from ``counters`` other
    keys, so ``missing``, the sum of the steps, stays below ``total_requests / (counters + 1)``. A true count
    lies between the stored one and that plus ``missing``. Summaries don't depend on the number of different keys.
    """
    fresh = requests.groupBy(F.to_date("ts").alias("day"), cache_key(F.col("city")).alias("cache_key")).agg(F.count(F.lit(1)).alias("requests"))
    stored = summary.select("day", F.inline("counters"))
    by_count = Window.partitionBy("day").orderBy(F.desc("requests"), "cache_key")
    ranked = (
        stored.unionByName(fresh)
        .groupBy("day", "cache_key")
        .agg(F.sum("requests").alias("requests"))
        .withColumn("rank", F.row_number().over(by_count))
        .where(F.col("rank") <= counters + 1)
        .groupBy("day")
        .agg(
            F.collect_list(F.struct("cache_key", "requests")).alias("top"),
            F.coalesce(F.max(F.when(F.col("rank") > counters, F.col("requests"))), F.lit(0)).alias("step"),
        )
    )
    totals = (
        summary.select("day", "total_requests", "missing")
        .unionByName(requests.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("total_requests"), F.lit(0).cast("bigint").alias("missing")))
        .groupBy("day")
        .agg(F.sum("total_requests").alias("total_requests"), F.sum("missing").alias("missing"))
    )
    less = F.transform("top", lambda c: F.struct(c["cache_key"].alias("cache_key"), (c["requests"] - F.col("step")).alias("requests")))
    kept = F.coalesce(F.filter(less, lambda c: c["requests"] > 0), F.array().cast("array<struct<cache_key:string,requests:bigint>>"))
    return totals.join(ranked, "day", "left").select(
        "day", "total_requests", (F.col("missing") + F.coalesce("step", F.lit(0))).alias("missing"), kept.alias("counters")
    )


def frequent_keys(summary: DataFrame, share: float = SHARE) -> DataFrame:
    """Every key that may have ``share`` of a day's requests, with its estimated count and the day's exact total."""
    return (
        summary.select("day", "total_requests", "missing", F.inline("counters"))
        .where(F.col("requests") + F.col("missing") >= share * F.col("total_requests"))
        .select("day", "cache_key", (F.col("requests") + F.floor(F.col("missing") / 2)).alias("requests"), "total_requests")
    )
