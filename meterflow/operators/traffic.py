"""Traffic watch: silent or thin 15-minute windows, and senders that reach unusually many people at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.cache import micros
from meterflow.operators.revenue import PAY_TYPE_COLUMN, accepted_usage
from meterflow.session import settle

USUAL_DAYS = 7
SPAN_SECONDS = 3600
DAY_SECONDS = 86_400


def traffic_gaps(stats: DataFrame, days: int = USUAL_DAYS) -> DataFrame:
    """Each window's record count beside the median at that time of day on the ``days`` days before.

    ``stats`` has one row per window and label (``window_start``, ``Pay_type``, ``Record_Count``). Every count
    is sent to its own window and to those it is compared with, so windows without records appear too, and the
    records themselves are read and counted once. Days before the first record don't count as silent.
    """
    stats = settle(stats.select("window_start", PAY_TYPE_COLUMN, "Record_Count"))
    bounds = stats.agg(F.to_date(F.min("window_start")).alias("first_day"), F.max("window_start").alias("last_window"))
    later = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("later")
    sent = stats.select("*", later).withColumn("window_start", F.col("window_start") + F.make_dt_interval(F.col("later")))
    now = F.col("later") == 0
    compared = sent.groupBy("window_start", PAY_TYPE_COLUMN).agg(
        F.sum(F.when(now, F.col("Record_Count")).otherwise(0)).alias("Record_Count"),
        F.sort_array(F.collect_list(F.when(~now, F.col("Record_Count")))).alias("_counts"),
    )
    known_days = F.least(F.lit(days), F.date_diff(F.to_date("window_start"), F.col("first_day")))
    silent = F.array_repeat(F.lit(0).cast("bigint"), known_days - F.size("_counts"))
    return (
        compared.join(F.broadcast(bounds), F.col("window_start") <= F.col("last_window"))
        .withColumn("_counts", F.concat(silent, F.col("_counts")))
        .select("window_start", PAY_TYPE_COLUMN, "Record_Count", _middle(F.col("_counts")).alias("usual_count"))
    )


def _middle(ordered: Column) -> Column:
    """The median of a sorted array; null if it is empty."""
    size = F.size(ordered)
    low, high = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
    return F.when(size > 0, (F.get(ordered, low) + F.get(ordered, high)) / 2)


def sender_peak_reach(usage: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Per calling party and day, the most records and the most different recipients within any span.

    Records count from their second until the span has passed; a recipient counts until the span after their
    last message has passed. Such starts and ends are summed per second before they are added up in order. A
    party's day is therefore at most two rows a second, however many messages a bulk sender sends. What
    is still open at midnight is carried into the next day, so spans cross midnight. ``span_seconds`` is a day at most.
    """
    if not 0 < span_seconds <= DAY_SECONDS:
        raise ValueError("the span must last between one second and a day")
    party = "CALLINGPARTYIMSI_494"
    messages = (
        accepted_usage(usage)
        .where(F.col(party).isNotNull())
        .select(party, F.col("CALLEDPARTYIMSI_495").alias("recipient"), micros(F.col("event_time")).alias("us"))
        .groupBy(party, "recipient", F.floor(F.col("us") / 1_000_000).alias("second"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_recipient = Window.partitionBy(party, "recipient").orderBy("second")
    messages = messages.withColumn("following", F.lead("second").over(by_recipient))
    passed = F.col("second") + span_seconds
    one = F.col("recipient").isNotNull().cast("bigint")
    edges = F.concat(
        _edges(F.col("second"), passed, F.col("n"), F.lit(0)),
        _edges(F.col("second"), F.least(passed, F.coalesce("following", passed)), F.lit(0), one),
    )
    per_second = (
        messages.select(party, F.inline(edges))
        .groupBy(party, "day", "second")
        .agg(F.sum("records").alias("records"), F.sum("recipients").alias("recipients"), F.max("sent").alias("sent"))
    )
    so_far = Window.partitionBy(party, "day").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_second.select(party, "day", "sent", F.sum("records").over(so_far).alias("records"), F.sum("recipients").over(so_far).alias("recipients"))
        .where("sent")
        .groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("event_day"), party)
        .agg(F.max("records").alias("peak_records"), F.max("recipients").alias("peak_recipients"))
    )


def _edges(start: Column, end: Column, records: Column, recipients: Column) -> Column:
    """What changes at the start and end of a stretch of seconds and, if it crosses midnight, there."""
    day = lambda second: F.floor(second / DAY_SECONDS)

    def edge(second: Column, sign: int, sent: bool) -> Column:
        return F.struct(
            day(second).alias("day"), second.cast("bigint").alias("second"), (records * sign).cast("bigint").alias("records"),
            (recipients * sign).cast("bigint").alias("recipients"), F.lit(sent).alias("sent"),
        )

    whole = F.array(edge(start, 1, True), edge(end, -1, False))
    midnight = F.array(edge(day(end) * DAY_SECONDS, 1, False))
    return F.when(day(end) > day(start), F.concat(whole, midnight)).otherwise(whole)
