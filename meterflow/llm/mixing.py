"""Mixing sources to target weights: how often each document is taken, decided by a hash threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.support import WORD, small
from meterflow.llm.thresholds import thresholds
from meterflow.session import settle


def word_count(text: str = "text") -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """How many words to take of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code-point order, null
    last, get the ``weights`` in turn and share ``share`` times all words by them. A source stops at
    ``most`` times its size; the others share what it leaves, by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit([float(w) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    total = F.sum("source_size").over(Window.partitionBy()) * min(share, most)
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everyone = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumns({"weight": weight, "total": total, "most": F.col("source_size") * float(most)})
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
        .withColumn("level", F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(everyone))
        .select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add to each document its ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``.

    ``copies`` says how often the mix takes the document. Every document is taken as many whole times
    as the target allows; what is left goes to the documents whose hash lies under the source's
    threshold. So no document is taken more than ``most`` times (rounded up), reruns agree, and no
    source is sorted or gathered. A larger target keeps all documents of a smaller one.

    Null texts and texts without words have size 0. Null sources form one source. Rows with equal
    ``key`` and text are taken or left together. An empty table stays empty. Input columns with the
    names of added ones are replaced.
    """
    position = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col("text")), 1)
    rows = settle(docs.select(F.col("source").alias("group"), position.alias("key"), word_count().alias("amount")))
    sizes = rows.groupBy(F.col("group").alias("source")).agg(F.sum("amount").alias("source_size"))
    plan = settle(
        weighted_targets(sizes, weights, share, most)
        .withColumn("times", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("times") * F.col("source_size"))
    )
    cuts = thresholds(rows, plan.select(F.col("source").alias("group"), F.col("rest").alias("budget")))
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("group")), "left").withColumn(
        "cut", F.when(F.col("rest") > 0, F.coalesce("cut", F.lit(0))).otherwise(F.lit(0))
    )
    plan = settle(plan.select(F.struct("source", "source_size", "target", "times", "cut").alias("_plan")))
    taken = F.col("_plan.times") + (position < F.col("_plan.cut")).cast("long")
    return (
        docs.join(small(plan), F.col("source").eqNullSafe(F.col("_plan.source")), "left")
        .withColumns({"copies": taken, "size": word_count(), "source_size": F.col("_plan.source_size"), "target": F.col("_plan.target")})
        .drop("_plan")
    )
