"""Windowed revenue reports over usage (SMS billing) records.

Flow: classify each record (accepted, rejected, or dropped for a missing
time), convert its charge to toman exactly, attach the pay-type label with a
broadcast join, then aggregate per 15-minute window and label. The three
15-minute reports are projections of one aggregate, and the daily report is
the roll-up of its unrounded sums, so a backfill or a micro-batch shuffles
the records once.

Semantics kept from the service being replaced:

* windows are tumbling ``[start, end)`` on the zoneless event time;
* unknown and null pay codes share one null label;
* null amounts count in ``Record_Count`` but not in sums; an all-null group
  has null revenue; repeated records count every time;
* money is summed as decimals and rounded half up to 2 places at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.money import LARGEST_AMOUNT, minor_to_toman, round_money
from meterflow.functions.timefmt import format_day, format_quarter, parse_record_time
from meterflow.sources.schemas import USAGE_FIELD_NAMES

QUARTER = "15 minutes"

ACCEPTED = "ok"
BAD_TIME = "bad_time"
BAD_AMOUNT = "bad_amount"
NO_TIME = "no_time"

REPORT_NAMES = ("report1_daily", "report2_revenue", "report3_minmax", "report4_full")
PAY_TYPE_COLUMN = "Pay_type"
# Header the report CSV files carry for the pay-type column.
PAY_TYPE_HEADER = "Pay type"


def _beyond_money(amount: Column) -> Column:
    return F.isnan(amount) | (F.abs(amount) > LARGEST_AMOUNT)


def with_status(usage: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``_status``: ok, bad_time, bad_amount or no_time.

    A null or empty ``RECORD_DATE`` is dropped silently (no_time), as a
    window drops a null time; any other text that is not an exact, real
    ``yyyy/MM/dd HH:mm:ss`` is a bad time; a NaN or infinite amount, or one
    too large for any sum, is a bad amount. Null amounts are accepted.
    """
    rd = F.col("RECORD_DATE")
    event_time = parse_record_time(rd)
    status = (
        F.when(rd.isNull() | (rd == ""), F.lit(NO_TIME))
        .when(event_time.isNull(), F.lit(BAD_TIME))
        .when(_beyond_money(F.col("DEBIT_AMOUNT_42")), F.lit(BAD_AMOUNT))
        .otherwise(F.lit(ACCEPTED))
    )
    return usage.withColumn("event_time", event_time).withColumn("_status", status)


def accepted_usage(usage: DataFrame, lenient: bool = True) -> DataFrame:
    """Accepted records with ``event_time``.

    With ``lenient=False`` a malformed time or non-finite amount fails the job
    (the task raises), which is how the original stream behaved.
    """
    df = with_status(usage)
    if not lenient:
        df = df.withColumn(
            "_status",
            F.when(
                F.col("_status").isin(BAD_TIME, BAD_AMOUNT),
                F.raise_error(
                    F.concat(
                        F.lit("rejected usage record: "),
                        F.col("_status"),
                        F.lit(" RECORD_DATE="),
                        F.coalesce(F.col("RECORD_DATE"), F.lit("null")),
                    )
                ),
            ).otherwise(F.col("_status")),
        )
    return df.where(F.col("_status") == ACCEPTED).drop("_status")


def rejected_rows(usage: DataFrame) -> DataFrame:
    """Quarantine: records with a malformed time or a non-finite amount."""
    df = with_status(usage).where(F.col("_status").isin(BAD_TIME, BAD_AMOUNT))
    return df.select(
        "CDR_ID_1",
        "RECORD_DATE",
        "PAYTYPE_515",
        "DEBIT_AMOUNT_42",
        "source_file",
        F.col("_status").alias("reason"),
    )


def label_pay_types(accepted: DataFrame, pay_types: DataFrame) -> DataFrame:
    """Attach ``pay_type_label`` (null for unknown and null codes).

    ``pay_types`` must be the output of ``checked_pay_types``: unique codes,
    broadcast when small, so the join never multiplies or shuffles records.
    """
    dim = pay_types.select(F.col("PayType").alias("_code"), F.col("value").alias("pay_type_label"))
    return accepted.join(dim, accepted["PAYTYPE_515"] == dim["_code"], "left").drop("_code")


def enrich(usage: DataFrame, pay_types: DataFrame, lenient: bool = True) -> DataFrame:
    """Accepted records with event time, toman revenue and pay-type label."""
    df = label_pay_types(accepted_usage(usage, lenient), pay_types)
    return df.withColumn("revenue_toman", minor_to_toman(F.col("DEBIT_AMOUNT_42")))


def usage_enriched(usage: DataFrame, pay_types: DataFrame) -> DataFrame:
    """Projection of :func:`enrich` with the columns downstream consumers use."""
    return enrich(usage, pay_types).select(
        "CDR_ID_1",
        "CDR_SUB_ID_2",
        "event_time",
        "PAYTYPE_515",
        "pay_type_label",
        "DEBIT_AMOUNT_42",
        "revenue_toman",
        "CALLINGPARTYIMSI_494",
        F.col("ingest_ts").cast("timestamp_ntz").alias("ingest_ts"),
    )


def window_stats(enriched: DataFrame, duration: str = QUARTER) -> DataFrame:
    """Unrounded per-window, per-label aggregate every 15-minute report reads.

    Columns: window_start, Pay_type, Record_Count, revenue_sum, max_revenue,
    min_revenue (decimals). Spark plans it as a partial aggregate before the
    shuffle, so only one row per window and label per task crosses the network.
    """
    return (
        enriched.groupBy(F.window("event_time", duration).alias("w"), F.col("pay_type_label").alias(PAY_TYPE_COLUMN))
        .agg(
            F.count(F.lit(1)).alias("Record_Count"),
            F.sum("revenue_toman").alias("revenue_sum"),
            F.max("revenue_toman").alias("max_revenue"),
            F.min("revenue_toman").alias("min_revenue"),
        )
        .select(F.col("w.start").alias("window_start"), PAY_TYPE_COLUMN, "Record_Count", "revenue_sum", "max_revenue", "min_revenue")
    )


def daily_from_windows(stats: DataFrame) -> DataFrame:
    """Daily totals as the roll-up of unrounded 15-minute sums (report1_daily)."""
    return (
        stats.groupBy(F.to_date("window_start").alias("day"))
        .agg(F.sum("revenue_sum").alias("revenue_sum"))
        .select(format_day(F.col("day")).alias("Date"), round_money(F.col("revenue_sum")).alias("Daily_Revenue_Toman"))
    )


def daily_revenue(enriched: DataFrame) -> DataFrame:
    """Daily revenue over all pay types straight from the records (report1_daily)."""
    return (
        enriched.groupBy(F.to_date("event_time").alias("day"))
        .agg(F.sum("revenue_toman").alias("revenue_sum"))
        .select(format_day(F.col("day")).alias("Date"), round_money(F.col("revenue_sum")).alias("Daily_Revenue_Toman"))
    )


def _quarter_label() -> Column:
    return format_quarter(F.col("window_start")).alias("RECORD_DATE")


def revenue_report(stats: DataFrame) -> DataFrame:
    """report2_revenue: revenue per 15-minute window and label."""
    return stats.select(_quarter_label(), PAY_TYPE_COLUMN, round_money(F.col("revenue_sum")).alias("revenue"))


def minmax_report(stats: DataFrame) -> DataFrame:
    """report3_minmax: largest and smallest single-record revenue."""
    return stats.select(
        _quarter_label(),
        PAY_TYPE_COLUMN,
        round_money(F.col("max_revenue")).alias("max_revenue"),
        round_money(F.col("min_revenue")).alias("min_revenue"),
    )


def count_report(stats: DataFrame) -> DataFrame:
    """report4_full: record count and revenue."""
    return stats.select(
        _quarter_label(),
        PAY_TYPE_COLUMN,
        F.col("Record_Count").cast("bigint").alias("Record_Count"),
        round_money(F.col("revenue_sum")).alias("revenue"),
    )


def reports_from_stats(stats: DataFrame) -> dict[str, DataFrame]:
    """The four reports, each a projection of the same aggregate."""
    return {
        "report1_daily": daily_from_windows(stats),
        "report2_revenue": revenue_report(stats),
        "report3_minmax": minmax_report(stats),
        "report4_full": count_report(stats),
    }


def combined_reports(stats: DataFrame) -> DataFrame:
    """All four reports as one long table keyed by (report, period, Pay_type).

    Each row of the window aggregate gives one row to every report, and the
    rows that share a report's key are added up. Only the daily report has
    several rows a key, so the records are scanned and aggregated once.
    """
    no_money = F.lit(None).cast(stats.schema["revenue_sum"].dataType)

    def row(report: str, period: Column, pay_type=None, count=None, revenue=no_money, largest=no_money, smallest=no_money) -> Column:
        return F.struct(
            F.lit(report).alias("report"),
            period.alias("period"),
            (F.lit(None).cast("string") if pay_type is None else pay_type).alias(PAY_TYPE_COLUMN),
            (F.lit(None).cast("bigint") if count is None else count).alias("Record_Count"),
            revenue.alias("revenue"),
            largest.alias("max_revenue"),
            smallest.alias("min_revenue"),
        )

    label, revenue = F.col(PAY_TYPE_COLUMN), F.col("revenue_sum")
    quarter = format_quarter(F.col("window_start"))
    rows = F.array(
        row("report1_daily", format_day(F.to_date("window_start")), revenue=revenue),
        row("report2_revenue", quarter, label, revenue=revenue),
        row("report3_minmax", quarter, label, largest=F.col("max_revenue"), smallest=F.col("min_revenue")),
        row("report4_full", quarter, label, F.col("Record_Count"), revenue),
    )
    return (
        stats.select(F.inline(rows))
        .groupBy("report", "period", PAY_TYPE_COLUMN)
        .agg(
            F.sum("Record_Count").alias("Record_Count"),
            round_money(F.sum("revenue")).alias("revenue"),
            round_money(F.max("max_revenue")).alias("max_revenue"),
            round_money(F.min("min_revenue")).alias("min_revenue"),
        )
    )


def subscriber_charges_daily(usage: DataFrame) -> DataFrame:
    """Messages and charges per calling party and event day; a null party is a group of its own.

    A bulk sender's records are summed in every task before the shuffle.
    """
    return (
        accepted_usage(usage)
        .groupBy(F.to_date("event_time").alias("event_day"), "CALLINGPARTYIMSI_494")
        .agg(
            F.count(F.lit(1)).alias("records"),
            round_money(F.sum(minor_to_toman(F.col("DEBIT_AMOUNT_42")))).alias("revenue"),
        )
    )


def daily_reconciliation(usage: DataFrame) -> DataFrame:
    """Each day's revenue as reported, as known at its closing midnight, and with re-sent records counted once.

    Rows equal in all record columns are deliveries of one record. They are
    counted per record first, so that the three sums need no second scan.
    """
    day = F.to_date("event_time")
    in_time = F.col("ingest_ts").cast("timestamp_ntz") < F.date_add(day, 1).cast("timestamp_ntz")
    records = (
        accepted_usage(usage)
        .groupBy(*USAGE_FIELD_NAMES, day.alias("_day"))
        .agg(F.count(F.lit(1)).alias("_all"), F.count_if(in_time).alias("_in_time"))
    )
    charge = minor_to_toman(F.col("DEBIT_AMOUNT_42"))

    def total(copies: Column) -> Column:
        return round_money(F.sum(F.when(copies > 0, charge * copies.cast("decimal(12,0)"))))

    return records.groupBy("_day").agg(
        total(F.col("_all")).alias("revenue"),
        total(F.col("_in_time")).alias("revenue_at_close"),
        round_money(F.sum(charge)).alias("revenue_once"),
    ).select(format_day(F.col("_day")).alias("Date"), "revenue", "revenue_at_close", "revenue_once")


def unlabelled_pay_codes(usage: DataFrame, pay_types: DataFrame) -> DataFrame:
    """Revenue of the unlabelled group broken down by raw pay code (null included)."""
    accepted = accepted_usage(usage)
    dim = pay_types.select(F.col("PayType").alias("PAYTYPE_515"))
    unlabelled = accepted.join(dim, "PAYTYPE_515", "left_anti")
    return unlabelled.groupBy("PAYTYPE_515").agg(
        F.count(F.lit(1)).alias("rows"),
        round_money(F.sum(minor_to_toman(F.col("DEBIT_AMOUNT_42")))).alias("revenue"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
