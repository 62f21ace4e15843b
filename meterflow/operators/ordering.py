"""Global order without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. Instead rows
are split into buckets that are contiguous ranges of the order column, each
bucket is numbered by its own partitioned window, and a prefix sum over the
small table of bucket totals (one row per bucket) gives each bucket its
offset. The offsets table is broadcast back; it has one row per bucket, at
most ``MAX_BUCKETS``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1_000_000
# Upper bound on buckets, so the offsets table stays small enough to broadcast.
MAX_BUCKETS = 20_000


@dataclass(frozen=True)
class RangeBuckets:
    """Ranges of a whole-number order column that hold about as many rows each.

    ``starts`` are the ranges' first values, in order, without the first range's.
    """

    starts: tuple[int, ...]
    count: int

    def bucket(self, col: Column) -> Column:
        """The number of ``starts`` not above ``col``, by binary search."""
        n = len(self.starts)
        if not n:
            return F.lit(0).cast("long")
        # Parsed from one literal: the plan stays short however many ranges there are.
        starts = F.split(F.lit(",".join(map(str, self.starts))), ",").cast("array<bigint>")
        steps = F.lit([1 << b for b in reversed(range(n.bit_length()))]).cast("array<int>")
        found = F.aggregate(
            steps, F.lit(0), lambda at, step: F.when((at + step <= n) & (F.get(starts, at + step - 1) <= col), at + step).otherwise(at)
        )
        return found.cast("long")


def range_buckets(
    df: DataFrame, col: str, target_rows: int = DEFAULT_BUCKET_ROWS, min_buckets: int = 1, min_rows: int = 1
) -> RangeBuckets:
    """Bucket ranges of ``col`` holding about ``target_rows`` rows each.

    The ranges are cut at quantiles, so gaps and outliers in ``col`` don't
    matter; rows with equal values share a bucket. ``min_buckets`` asks for at
    least that many buckets (to occupy every core) as long as each keeps
    ``min_rows`` rows. Only the quantiles are brought to the driver.
    """
    n = df.agg(F.count(col)).first()[0]
    wanted = max(math.ceil(n / max(1, target_rows)), min(min_buckets, n // max(1, min_rows)))
    buckets = min(MAX_BUCKETS, wanted)
    if buckets < 2:
        return RangeBuckets((), n)
    shares = F.split(F.lit(",".join(str(i / buckets) for i in range(1, buckets))), ",").cast("array<double>")
    cuts = df.agg(F.percentile_approx(F.col(col).cast("long"), shares, F.lit(max(10_000, 10 * buckets)))).first()[0]
    return RangeBuckets(tuple(sorted({c + 1 for c in cuts})), n)


def exclusive_prefix(totals: DataFrame, order_cols: list[str], sum_cols: list[str]) -> DataFrame:
    """Add ``<col>_before`` = sum of ``col`` over all earlier rows of a small table."""
    w = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = totals
    for c in sum_cols:
        out = out.withColumn(f"{c}_before", F.coalesce(F.sum(c).over(w), F.lit(0)).cast("long"))
    return out


def global_positions(
    df: DataFrame,
    bucket: Column,
    order: list[Column],
    out: str = "position",
    bucket_order: list[str] | None = None,
) -> DataFrame:
    """1-based position of each row in ``order``.

    ``bucket`` must be constant over contiguous runs of that order (a range
    bucket of the order column, or a file split). ``bucket_order`` names the
    bucket columns in their own order when ``bucket`` is a struct of several.
    """
    b = "_bucket"
    keyed = df.withColumn(b, bucket)
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy(b).orderBy(*order)))
    totals = keyed.groupBy(b).agg(F.count(F.lit(1)).alias("_n"))
    offsets = exclusive_prefix(totals, [f"{b}.{c}" for c in bucket_order] if bucket_order else [b], ["_n"])
    return (
        local.join(F.broadcast(offsets.select(b, "_n_before")), b)
        .withColumn(out, (F.col("_n_before") + F.col("_local")).cast("long"))
        .drop(b, "_local", "_n_before")
    )
