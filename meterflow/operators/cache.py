"""Least-recently-used cache behaviour derived from a lookup log.

The lookup service kept a small LRU cache (10 keys, 600-second sliding
expiry). This module reconstructs, for every resolved request taken in
``seq`` order, what that cache did:

* ``prev_seq`` / ``age_us``: the previous resolved request of the same key;
* ``distinct_between``: how many other keys were resolved since then (the
  reuse distance, which decides LRU eviction);
* ``hit``: code non-empty, age below the TTL and distance below the capacity;
* ``evicted_at`` / ``expires_at``: when the entry stored by this request left
  the cache, pushed out by capacity or expired by the TTL.

The log is cut into chunks of contiguous ``seq`` ranges (about ``target_rows``
each). What happened before a chunk matters only through the last use of each
key, since any earlier use of the key counts for nothing; what comes after it
only through each key's first use. So each chunk gets one row per key from
either side, found by aggregating per chunk and key and then joining the few
rows left with a small broadcast table of chunk bounds. Hit labels and
evictions need just the ``capacity`` keys nearest to the chunk: a key that
others have pushed further back is not in the cache. Each chunk is then solved
by one ``applyInPandas`` task with vectorised numpy: there is no partitioning
by key, so a key holding a third of all requests is spread over every chunk
like any other key.

Distances are exact. The count of distinct keys in ``(p, i)`` equals the
number of positions ``j`` in that range whose previous same-key position lies
before ``p``; with prefix counts ``F(x, t) = #{j <= x : prev_j < t}`` it is
``F(i - 1, p) - (p + 1)``. ``F`` is answered for all queries at once by a
merge-sort tree over positions (one sorted level per power of two), so a
chunk of ``m`` rows costs ``O(m log^2 m)`` whatever the request mix.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators import cache_kernel
from meterflow.operators.cache_kernel import solve_chunk
from meterflow.operators.ordering import RangeBuckets, exclusive_prefix, range_buckets
from meterflow.session import settle

# The per-chunk kernel runs in Python workers; shipping its module by value
# means executors need numpy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(cache_kernel)

DEFAULT_TTL_SECONDS = 600
DEFAULT_CAPACITY = 10
DEFAULT_CHUNK_ROWS = 50_000
# Chunks smaller than this spend more on neighbouring keys and task start-up than they save.
MIN_CHUNK_ROWS = 5_000
US = 1_000_000

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

TIMELINE_SCHEMA = (
    "chunk long, seq long, ts_us long, city string, cache_key string, country_code string, latency_ms double, "
    "prev_seq long, age_us long, distinct_between long, hit boolean, "
    "evicted_at_us long, expires_at_us long, local_requests long, local_hits long"
)


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zoneless timestamp (no time-zone shift)."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)


def from_micros(us: Column) -> Column:
    """Zoneless timestamp from microseconds since the epoch."""
    return F.timestamp_add("MICROSECOND", us, F.expr(_EPOCH))


@dataclass(frozen=True)
class CachePolicy:
    """Cache parameters: entries live ``ttl_seconds`` after their last use and
    at most ``capacity`` keys are held."""

    ttl_seconds: int = DEFAULT_TTL_SECONDS
    capacity: int = DEFAULT_CAPACITY

    @property
    def ttl_us(self) -> int:
        return int(self.ttl_seconds) * US


# ---------------------------------------------------------------------------
# Spark plan


def _uses_outside(rows: DataFrame, bounds: DataFrame, reach_us: int, keys: int | None, after: bool) -> DataFrame:
    """The last use of each key before every chunk, or the first one ``after`` it.

    Uses more than ``reach_us`` away are left out, and all but the ``keys`` keys
    nearest to the chunk if that is given. ``rows`` are reduced to one use per
    chunk and key before they are copied to other chunks. ``bounds`` has one row
    per chunk and, spread over the time buckets it can reach, is broadcast.
    """
    pick, order = (F.min, F.asc("seq")) if after else (F.max, F.desc("seq"))

    def nearest(uses: DataFrame) -> DataFrame:
        # Times never decrease with seq, so both extremes belong to one request.
        uses = uses.groupBy("chunk", "cache_key").agg(pick("seq").alias("seq"), pick("ts_us").alias("ts_us"))
        if keys is None:
            return uses
        place = F.row_number().over(Window.partitionBy("chunk").orderBy(order))
        return uses.withColumn("_place", place).where(F.col("_place") <= keys).drop("_place")

    width = F.lit(max(reach_us, 1))
    edge = F.col("edge_us")
    first, last = (edge, edge + reach_us) if after else (edge - reach_us, edge)
    edges = bounds.select(
        F.col("chunk").alias("_to"), F.col("s1" if after else "s0").alias("edge_seq"), F.col("t1" if after else "t0").alias("edge_us")
    ).withColumn("span", F.explode(F.sequence(F.floor(first / width), F.floor(last / width))))
    if after:
        outside = (F.col("seq") > F.col("edge_seq")) & (F.col("ts_us") < edge + reach_us)
    else:
        outside = (F.col("seq") < F.col("edge_seq")) & (F.col("ts_us") >= edge - reach_us)
    copies = nearest(rows).withColumn("span", F.floor(F.col("ts_us") / width)).join(F.broadcast(edges), "span").where(outside)
    return nearest(copies.select(F.col("_to").alias("chunk"), "cache_key", "seq", "ts_us")).withColumn("_core", F.lit(False))


def chunk_bounds(log: DataFrame, buckets: RangeBuckets) -> DataFrame:
    """Seq and time range of every chunk, from the raw log (two columns, no join).

    Resolved requests are a subset of the log, so these ranges contain theirs;
    a wider range only looks further for neighbouring keys, never less far.
    """
    return (
        log.select(F.col("seq").cast("long").alias("seq"), micros(F.col("ts")).alias("ts_us"))
        .withColumn("chunk", buckets.bucket(F.col("seq")))
        .groupBy("chunk")
        .agg(F.min("seq").alias("s0"), F.max("seq").alias("s1"), F.min("ts_us").alias("t0"), F.max("ts_us").alias("t1"))
    )


def cache_timeline(
    resolved: DataFrame,
    buckets: RangeBuckets,
    policy: CachePolicy = CachePolicy(),
    all_repeats: bool = False,
    evictions: bool = False,
    earlier: DataFrame | None = None,
    log: DataFrame | None = None,
) -> DataFrame:
    """Per resolved request: repeat, distance, label and removal times.

    ``resolved`` needs ``seq, ts, city, cache_key, country_code, latency_ms``;
    ``buckets`` are range buckets of ``seq`` (see ``range_buckets``) that set
    the chunks. A repeat is a request less than the TTL after the key's last
    use. ``prev_seq``, ``age_us`` and ``distinct_between`` are given for repeats
    with fewer than ``capacity`` other keys in between or, with ``all_repeats``,
    for all; each chunk then learns of every key used in the TTL before it.
    ``earlier`` optionally holds requests that precede all of ``resolved``
    (the tail of a stream); they inform the result but are not returned.
    ``log`` is the raw request log ``resolved`` came from (``seq, ts``); when
    given, chunk bounds are taken from it rather than from ``resolved``, so
    the resolution join is not evaluated again for them.

    Output columns: chunk, seq, ts, city, cache_key, country_code, latency_ms,
    prev_seq, age_us, distinct_between, hit, evicted_at, expires_at,
    local_requests, local_hits (the last two count within the chunk, in seq
    order; see :func:`running_totals`).
    """
    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("seq").cast("long").alias("seq"),
            micros(F.col("ts")).alias("ts_us"),
            "city",
            "cache_key",
            "country_code",
            F.col("latency_ms").cast("double").alias("latency_ms"),
        )

    core = shape(resolved).withColumn("chunk", buckets.bucket(F.col("seq"))).withColumn("_core", F.lit(True))
    pool = core if earlier is None else core.unionByName(
        shape(earlier).withColumn("chunk", F.lit(-1).cast("long")).withColumn("_core", F.lit(False))
    )
    bounds = chunk_bounds(log if log is not None else resolved, buckets)
    ttl_us, cap = policy.ttl_us, policy.capacity
    rows = core.unionByName(
        _uses_outside(pool, bounds, ttl_us, None if all_repeats else cap, after=False), allowMissingColumns=True
    )
    if evictions:  # one more key than the capacity, since the entry's own key may be among them
        rows = rows.unionByName(_uses_outside(core, bounds, ttl_us, cap + 1, after=True), allowMissingColumns=True)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        return solve_chunk(pdf, ttl_us, cap, all_repeats, evictions)

    out = rows.groupBy("chunk").applyInPandas(solve, TIMELINE_SCHEMA)
    return out.select(
        "chunk",
        "seq",
        from_micros(F.col("ts_us")).alias("ts"),
        "city",
        "cache_key",
        "country_code",
        "latency_ms",
        "prev_seq",
        "age_us",
        "distinct_between",
        "hit",
        from_micros(F.col("evicted_at_us")).alias("evicted_at"),
        from_micros(F.col("expires_at_us")).alias("expires_at"),
        "local_requests",
        "local_hits",
    )


def chunk_buckets(requests: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> RangeBuckets:
    """Chunks of ``seq`` for :func:`cache_timeline`: about ``chunk_rows`` rows
    each, and at least two per core while chunks keep ``MIN_CHUNK_ROWS`` rows."""
    cores = requests.sparkSession.sparkContext.defaultParallelism
    return range_buckets(requests, "seq", chunk_rows, min_buckets=2 * cores, min_rows=min(MIN_CHUNK_ROWS, chunk_rows))


def previous_uses(resolved: DataFrame, buckets: RangeBuckets) -> DataFrame:
    """Each request (``seq, ts, cache_key``) with ``prev_seq`` and ``age_us`` of its key's last earlier use.

    Both are null for a key's first request. Requests are compared within
    ranges of ``seq``, and the ranges linked by one row per key and range, so a
    key of any frequency is spread over tasks and any time span is covered.
    """
    rows = resolved.select(F.col("seq").cast("long").alias("seq"), "ts", "cache_key", micros(F.col("ts")).alias("ts_us")).withColumn(
        "chunk", buckets.bucket(F.col("seq"))
    )
    within = Window.partitionBy("chunk", "cache_key").orderBy("seq")
    across = Window.partitionBy("cache_key").orderBy("chunk")
    last = rows.groupBy("chunk", "cache_key").agg(F.max("seq").alias("seq"), F.max("ts_us").alias("ts_us"))
    carried = last.select("chunk", "cache_key", F.lag("seq").over(across).alias("_seq"), F.lag("ts_us").over(across).alias("_us"))
    return (
        rows.withColumns({"_near_seq": F.lag("seq").over(within), "_near_us": F.lag("ts_us").over(within)})
        .join(carried, ["chunk", "cache_key"])
        .select(
            "seq", "ts", "cache_key",
            F.coalesce("_near_seq", "_seq").alias("prev_seq"),
            (F.col("ts_us") - F.coalesce("_near_us", "_us")).alias("age_us"),
        )
    )


def running_totals(timeline: DataFrame, stage: bool = True) -> DataFrame:
    """Add ``total_requests`` and ``total_hits`` up to and including each request.

    Within a chunk the counts come from the chunk's own cumulative sums; the
    chunk offsets are a prefix sum over the small table of chunk totals. The
    timeline feeds both, so it is written once rather than solved twice
    (pass ``stage=False`` for a timeline that is already persisted).
    """
    if stage:
        timeline = settle(timeline)
    totals = timeline.groupBy("chunk").agg(
        F.max("local_requests").alias("req"), F.max("local_hits").alias("hits")
    )
    offsets = exclusive_prefix(totals, ["chunk"], ["req", "hits"]).select("chunk", "req_before", "hits_before")
    return (
        timeline.join(F.broadcast(offsets), "chunk")
        .withColumn("total_requests", F.col("req_before") + F.col("local_requests"))
        .withColumn("total_hits", F.col("hits_before") + F.col("local_hits"))
        .drop("req_before", "hits_before")
    )


def status(hit: Column) -> Column:
    return F.when(hit, F.lit("Hit")).otherwise(F.lit("Miss"))


def policy_hit(timeline: DataFrame, policy: CachePolicy) -> Column:
    """Hit under another policy, from a timeline of one with no smaller TTL or capacity."""
    return (
        F.coalesce(F.length("country_code"), F.lit(0)) > 0
    ) & (F.col("age_us") < policy.ttl_us) & (F.col("distinct_between") < policy.capacity)
