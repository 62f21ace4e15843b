"""Revenue reports and usage data-quality views over a data folder.

Tables: ``sms_usage`` (typed billing records with their landing columns) and
``pay_types`` (the pay-type dimension).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import revenue as rv
from meterflow.operators import traffic as tr
from meterflow.operators import usage_quality as uq
from meterflow.plans.tables import read_table
from meterflow.sources.usage import checked_pay_types


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    usage = read_table(spark, data_dir, "sms_usage")
    pay_types = checked_pay_types(read_table(spark, data_dir, "pay_types"))
    return usage, pay_types


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    usage, pay_types = _inputs(spark, data_dir)
    return rv.window_stats(rv.enrich(usage, pay_types))


def window_count_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """report4_full: record count and revenue per 15-minute window and label."""
    return rv.count_report(window_stats(spark, data_dir))


def window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """report2_revenue: revenue per 15-minute window and label."""
    return rv.revenue_report(window_stats(spark, data_dir))


def window_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """report3_minmax: largest and smallest single-record revenue per window and label."""
    return rv.minmax_report(window_stats(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """report1_daily: revenue per calendar day over all pay types."""
    usage, pay_types = _inputs(spark, data_dir)
    return rv.daily_revenue(rv.enrich(usage, pay_types))


def usage_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    usage, pay_types = _inputs(spark, data_dir)
    return rv.usage_enriched(usage, pay_types)


def usage_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.rejected_rows(read_table(spark, data_dir, "sms_usage"))


def pay_type_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked dimension; raises when a code is null or repeated."""
    return checked_pay_types(read_table(spark, data_dir, "pay_types"))


def unlabelled_pay_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    usage, pay_types = _inputs(spark, data_dir)
    return rv.unlabelled_pay_codes(usage, pay_types)


def usage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four reports in one long table, from one aggregate of the records."""
    return rv.combined_reports(window_stats(spark, data_dir))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return uq.redelivered_records(read_table(spark, data_dir, "sms_usage"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return uq.late_arrival_profile(read_table(spark, data_dir, "sms_usage"))


def late_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a watermarked stream would drop per hour under several lateness limits, to choose one."""
    return uq.late_drop_counts(read_table(spark, data_dir, "sms_usage"))


def subscriber_charges_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and charges per calling party and day, for billing and for finding bulk senders."""
    return rv.subscriber_charges_daily(read_table(spark, data_dir, "sms_usage"))


def daily_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why a day's reported revenue moved: late records and re-sent ones."""
    return rv.daily_reconciliation(read_table(spark, data_dir, "sms_usage"))


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per 15 minutes and pay type beside the usual number, to catch outages and missing files."""
    return tr.traffic_gaps(window_stats(spark, data_dir))


def sender_peak_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calling party and day, the most messages and recipients within an hour, to find spam and fraud."""
    return tr.sender_peak_reach(read_table(spark, data_dir, "sms_usage"))
