"""Lookup resolution and request-log analytics over a data folder.

Tables: ``lookup_requests`` (the request log), ``cities`` (the directory),
``cache_entries`` (a snapshot of the hot-key cache).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import access as ac
from meterflow.operators import lookup as lk
from meterflow.operators.cache import CachePolicy
from meterflow.plans.tables import read_table
from meterflow.session import settle


def _log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "lookup_requests"), read_table(spark, data_dir, "cities")


def _timeline(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    requests, cities = _log(spark, data_dir)
    return ac.timeline(requests, cities, **kw)


def lookup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.lookup_exact(*_log(spark, data_dir))


def lookup_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.lookup_pattern(*_log(spark, data_dir))


def lookup_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.lookup_resolve(*_log(spark, data_dir))


def lookup_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.lookup_unresolved(*_log(spark, data_dir))


def lookup_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, cities = _log(spark, data_dir)
    return lk.lookup_tiered(requests, cities, read_table(spark, data_dir, "cache_entries"))


def stale_cache_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, cities = _log(spark, data_dir)
    return lk.stale_cache_answers(requests, cities, read_table(spark, data_dir, "cache_entries"))


def cache_hit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.cache_hit_labels(_timeline(spark, data_dir))


def ttl_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.ttl_repeats(*_log(spark, data_dir))


def reuse_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.reuse_distance(_timeline(spark, data_dir, all_repeats=True))


def hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.hit_summary(_timeline(spark, data_dir))


def running_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.running_hit_rate(_timeline(spark, data_dir))


def telemetry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.telemetry_events(_timeline(spark, data_dir))


def city_lookup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.lookup_log(_timeline(spark, data_dir))


def cache_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.cache_policy_sweep(_timeline(spark, data_dir, policy=CachePolicy(max(ac.SWEEP_TTL_SECONDS), max(ac.SWEEP_CAPACITIES))))


def hit_rate_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.hit_rate_by_window(_timeline(spark, data_dir))


def key_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.key_hit_rates(_timeline(spark, data_dir))


def lookup_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, cities = _log(spark, data_dir)
    resolved_all = settle(
        lk.resolve(requests, cities).select("seq", "ts", "city", "cache_key", "matches", "country_code", "latency_ms")
    )
    return ac.lookup_daily_outcomes(resolved_all, ac.timeline(requests, cities, resolved_all=resolved_all))


def top_requested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.top_requested_keys(*_log(spark, data_dir))


def distinct_keys_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.distinct_keys_daily(*_log(spark, data_dir))


def key_working_set_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.key_working_set_approx(*_log(spark, data_dir))


def request_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.request_latency_quantiles(_timeline(spark, data_dir))


def hot_keys_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.hot_keys_at_time(*_log(spark, data_dir))


def hot_keys_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.hot_keys_hourly(*_log(spark, data_dir))


def cache_evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.cache_evictions(_timeline(spark, data_dir, evictions=True, policy=CachePolicy()))


def hot_keys_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.hot_keys_daily_peak(*_log(spark, data_dir))
