"""Thresholds that take a given amount from each group, found from histograms instead of a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.support import small
from meterflow.session import settle

#: Keys are whole numbers from 0 to 2**63 - 1; each histogram splits a range of them 4096 ways.
KEY_BITS = 63
LEVEL_BITS = 12


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each group, the key below which the rows' amounts sum closest to the group's budget.

    ``rows``: ``group``, ``key``, ``amount``. ``budgets``: ``group``, ``budget``. Returns ``group``
    and ``cut``: take the rows with ``key < cut``. Amounts are summed by range of keys; only the range
    that holds the budget is split further, until it is a single key. Rows with equal keys are taken
    or left together. A group whose amounts never exceed its budget has the largest cut; a group
    without rows has none. Groups may be null.
    """
    found = None
    open_ = budgets
    for shift in range(KEY_BITS - LEVEL_BITS, -LEVEL_BITS, -LEVEL_BITS):
        bucket = F.shiftright("key", max(shift, 0))
        sums = rows.groupBy("group", bucket.alias("bucket")).agg(
            F.sum("amount").alias("amount"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        in_order = Window.partitionBy("group").orderBy("bucket")
        level = (
            sums.withColumnRenamed("group", "g")
            .join(small(open_), F.col("g").eqNullSafe(F.col("group")))
            .withColumn("before", F.sum("amount").over(in_order) - F.col("amount"))
            .withColumn("last", F.lead("bucket").over(in_order).isNull())
            .where((F.col("before") <= F.col("budget")) & ((F.col("before") + F.col("amount") > F.col("budget")) | F.col("last")))
            .withColumn("rest", F.col("budget") - F.col("before"))
        )
        level = settle(level.select("group", "bucket", "amount", "rest", "low", "high"))
        whole = F.col("rest") >= F.col("amount")
        single = F.col("low") == F.col("high")
        cut = F.when(whole | (F.col("rest") * 2 > F.col("amount")), F.col("high") + 1).otherwise(F.col("low"))
        done = level.where(whole | single).select("group", cut.alias("cut"))
        found = done if found is None else found.unionByName(done)
        split = level.where(~(whole | single))
        if split.isEmpty():
            break
        edge = split.select(F.col("group").alias("g"), F.col("bucket").alias("b"))
        rows = settle(
            rows.join(small(edge), F.col("group").eqNullSafe(F.col("g")) & (bucket == F.col("b"))).select("group", "key", "amount")
        )
        open_ = split.select("group", F.col("rest").alias("budget"))
    return found
