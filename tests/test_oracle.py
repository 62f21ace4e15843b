"""Each job against the DuckDB SQL that states its result."""

import os

import pytest

from meterflow.plans import directory as pd_
from meterflow.plans import directory_sql as ds
from meterflow.plans import lookups as pl
from meterflow.plans import lookups_sql as ls
from meterflow.plans import revenue as pr
from meterflow.plans import revenue_sql as rs
from meterflow.plans import telemetry as pt
from meterflow.plans import telemetry_sql as ts
from tests.compare import diff, duck, duck_rows, spark_rows

CASES = {
    "window_count_revenue": (pr.window_count_revenue, rs.WINDOW_COUNT_REVENUE_SQL),
    "window_revenue": (pr.window_revenue, rs.WINDOW_REVENUE_SQL),
    "window_minmax": (pr.window_minmax, rs.WINDOW_MINMAX_SQL),
    "daily_revenue": (pr.daily_revenue, rs.DAILY_REVENUE_SQL),
    "usage_reports": (pr.usage_reports, rs.USAGE_REPORTS_SQL),
    "usage_enriched": (pr.usage_enriched, rs.USAGE_ENRICHED_SQL),
    "usage_rejected_rows": (pr.usage_rejected_rows, rs.USAGE_REJECTED_ROWS_SQL),
    "unlabelled_pay_codes": (pr.unlabelled_pay_codes, rs.UNLABELLED_PAY_CODES_SQL),
    "redelivered_records": (pr.redelivered_records, rs.REDELIVERED_RECORDS_SQL),
    "late_arrival_profile": (pr.late_arrival_profile, rs.LATE_ARRIVAL_PROFILE_SQL),
    "late_drop_counts": (pr.late_drop_counts, rs.LATE_DROP_COUNTS_SQL),
    "subscriber_charges_daily": (pr.subscriber_charges_daily, rs.SUBSCRIBER_CHARGES_DAILY_SQL),
    "daily_revenue_reconciliation": (pr.daily_revenue_reconciliation, rs.DAILY_REVENUE_RECONCILIATION_SQL),
    "traffic_gaps": (pr.traffic_gaps, rs.TRAFFIC_GAPS_SQL),
    "sender_peak_reach": (pr.sender_peak_reach, rs.SENDER_PEAK_REACH_SQL),
    "import_clean": (pd_.import_clean, ds.IMPORT_CLEAN_SQL),
    "import_skipped": (pd_.import_skipped, ds.IMPORT_SKIPPED_SQL),
    "import_summary": (pd_.import_summary, ds.IMPORT_SUMMARY_SQL),
    "import_conflicts": (pd_.import_conflicts, ds.IMPORT_CONFLICTS_SQL),
    "city_import_load": (pd_.city_import_load, ds.CITY_IMPORT_LOAD_SQL),
    "write_validation": (pd_.write_validation, ds.WRITE_VALIDATION_SQL),
    "latest_writes": (pd_.latest_writes, ds.LATEST_WRITES_SQL),
    "directory_upsert": (pd_.directory_upsert, ds.DIRECTORY_UPSERT_SQL),
    "upsert_responses": (pd_.upsert_responses, ds.UPSERT_RESPONSES_SQL),
    "directory_changes": (pd_.directory_changes, ds.DIRECTORY_CHANGES_SQL),
    "directory_history": (pd_.directory_history, ds.DIRECTORY_HISTORY_SQL),
    "directory_case_collisions": (pd_.directory_case_collisions, ds.DIRECTORY_CASE_COLLISIONS_SQL),
    "lookup_exact": (pl.lookup_exact, ls.LOOKUP_EXACT_SQL),
    "lookup_pattern": (pl.lookup_pattern, ls.LOOKUP_PATTERN_SQL),
    "lookup_resolve": (pl.lookup_resolve, ls.LOOKUP_RESOLVE_SQL),
    "lookup_unresolved": (pl.lookup_unresolved, ls.LOOKUP_UNRESOLVED_SQL),
    "lookup_tiered": (pl.lookup_tiered, ls.LOOKUP_TIERED_SQL),
    "stale_cache_answers": (pl.stale_cache_answers, ls.STALE_CACHE_ANSWERS_SQL),
    "cache_hit_labels": (pl.cache_hit_labels, ls.CACHE_HIT_LABELS_SQL),
    "ttl_repeats": (pl.ttl_repeats, ls.TTL_REPEATS_SQL),
    "reuse_distance": (pl.reuse_distance, ls.REUSE_DISTANCE_SQL),
    "hit_summary": (pl.hit_summary, ls.HIT_SUMMARY_SQL),
    "running_hit_rate": (pl.running_hit_rate, ls.RUNNING_HIT_RATE_SQL),
    "city_lookup_log": (pl.city_lookup_log, ls.CITY_LOOKUP_LOG_SQL),
    "cache_policy_sweep": (pl.cache_policy_sweep, ls.CACHE_POLICY_SWEEP_SQL),
    "hit_rate_by_window": (pl.hit_rate_by_window, ls.HIT_RATE_BY_WINDOW_SQL),
    "key_hit_rates": (pl.key_hit_rates, ls.KEY_HIT_RATES_SQL),
    "lookup_daily_outcomes": (pl.lookup_daily_outcomes, ls.LOOKUP_DAILY_OUTCOMES_SQL),
    "top_requested_keys": (pl.top_requested_keys, ls.TOP_REQUESTED_KEYS_SQL),
    "distinct_keys_daily": (pl.distinct_keys_daily, ls.DISTINCT_KEYS_DAILY_SQL),
    "hot_keys_at_time": (pl.hot_keys_at_time, ls.HOT_KEYS_AT_TIME_SQL),
    "hot_keys_daily_peak": (pl.hot_keys_daily_peak, ls.HOT_KEYS_DAILY_PEAK_SQL),
    "hot_keys_hourly": (pl.hot_keys_hourly, ls.HOT_KEYS_HOURLY_SQL),
    "cache_evictions": (pl.cache_evictions, ls.CACHE_EVICTIONS_SQL),
    "telemetry_parse": (pt.telemetry_parse, ts.TELEMETRY_PARSE_SQL),
    "telemetry_status_by_window": (pt.telemetry_status_by_window, ts.TELEMETRY_STATUS_BY_WINDOW_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    df = job(spark, path)
    expected = con.execute(sql)
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in expected.description]
    got, want = spark_rows(df), duck_rows(con, sql)
    only_spark, only_sql = diff(got, want)
    assert len(got) == len(want) and not only_spark and not only_sql, (len(got), len(want), only_spark, only_sql)
