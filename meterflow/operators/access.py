"""Request-log analytics: cache labels, hit rates, hot keys and key counts.

Resolution follows :mod:`meterflow.operators.lookup`; only resolved requests
take a cache slot, count towards hit rates or emit telemetry. Cache facts
come from :func:`meterflow.operators.cache.cache_timeline`, computed over the
whole log before any grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.rounding import percentage_half_even, round_half_even
from meterflow.operators.cache import (
    DEFAULT_CHUNK_ROWS,
    CachePolicy,
    cache_timeline,
    chunk_buckets,
    from_micros,
    micros,
    policy_hit,
    previous_uses,
    running_totals,
    status,
)
from meterflow.operators.lookup import resolve, resolved_requests
from meterflow.operators.ordering import exclusive_prefix, range_buckets
from meterflow.session import settle

QUARTER = "15 minutes"
HOT_SET_SIZE = 10
TOP_KEYS = 20

# TTL and capacity combinations of the what-if sweep.
SWEEP_TTL_SECONDS = (300, 600, 1800, 3600)
SWEEP_CAPACITIES = (5, 10, 50, 100)


def timeline(
    requests: DataFrame,
    directory: DataFrame,
    policy: CachePolicy = CachePolicy(),
    evictions: bool = False,
    all_repeats: bool = False,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    resolved_all: DataFrame | None = None,
) -> DataFrame:
    """Cache timeline of the resolved requests of a log (see ``cache_timeline``).

    Chunks and their bounds come from the raw log, which needs no lookup
    join; the resolved requests, read by two branches of the timeline plan,
    are written once as a table under the shared checkpoint folder.
    ``resolved_all`` may pass a resolution of the log made (and staged)
    earlier, so a caller that also needs unresolved requests resolves once.
    """
    buckets = chunk_buckets(requests, chunk_rows)
    cols = ["seq", "ts", "city", "cache_key", "country_code", "latency_ms"]
    if resolved_all is not None:
        resolved = resolved_all.where(F.col("matches") > 0).select(*cols)
    else:
        resolved = settle(resolved_requests(requests, directory).select(*cols))
    return cache_timeline(
        resolved, buckets, policy, all_repeats=all_repeats, evictions=evictions, log=requests.select("seq", "ts")
    )


def cache_hit_labels(tl: DataFrame) -> DataFrame:
    return tl.select("seq", "cache_key", "country_code", status(F.col("hit")).alias("cache_status"))


def ttl_repeats(
    requests: DataFrame, directory: DataFrame, policy: CachePolicy = CachePolicy(), chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Resolved requests whose key was last resolved less than the TTL earlier."""
    uses = previous_uses(settle(resolved_requests(requests, directory).select("seq", "ts", "cache_key")), chunk_buckets(requests, chunk_rows))
    return uses.where(F.col("age_us") < policy.ttl_us).select("seq", "cache_key", "prev_seq", "age_us")


def hot_keys_daily_peak(
    requests: DataFrame, directory: DataFrame, policy: CachePolicy = CachePolicy(), chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """The largest number of live keys at any request of each day, whatever the cache's capacity.

    A key comes to life with a request that is no repeat and dies one TTL after
    its last use. The number of live keys is the running sum of these changes,
    added up within ranges of time and carried from range to range. Between
    changes it never grows, so only those and each day's first request count.
    """
    resolved = settle(resolved_requests(requests, directory).select("seq", "ts", "cache_key"))
    uses = settle(previous_uses(resolved, chunk_buckets(requests, chunk_rows)).select("seq", "cache_key", "age_us", micros(F.col("ts")).alias("us")))
    born = uses.where(F.coalesce(F.col("age_us") >= policy.ttl_us, F.lit(True)))
    no_request = F.lit(None).cast("long").alias("seq")  # sorts before the requests of the same time
    last = uses.groupBy("cache_key").agg(F.max("us").alias("us"))
    changes = settle(
        born.select("us", "seq", F.lit(1).alias("change"))
        .union(born.where("age_us is not null").select(F.col("us") - F.col("age_us") + policy.ttl_us, no_request, F.lit(-1)))
        .union(last.select(F.col("us") + policy.ttl_us, no_request, F.lit(-1)))
        .union(requests.groupBy(F.to_date("ts")).agg(F.min(micros(F.col("ts"))).alias("us"), F.min("seq").alias("seq")).select("us", "seq", F.lit(0)))
    )
    changes = changes.withColumn("part", range_buckets(changes, "us", chunk_rows).bucket(F.col("us")))
    so_far = Window.partitionBy("part").orderBy("us", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = (
        changes.withColumn("live", F.sum("change").over(so_far))
        .where("change >= 0")
        .groupBy("part", F.to_date(from_micros(F.col("us"))).alias("day"))
        .agg(F.max("live").alias("live"))
    )
    before = exclusive_prefix(changes.groupBy("part").agg(F.sum("change").alias("change")), ["part"], ["change"])
    return (
        peaks.join(F.broadcast(before.select("part", "change_before")), "part")
        .groupBy("day")
        .agg(F.max(F.col("live") + F.col("change_before")).alias("peak_keys"))
    )


def reuse_distance(tl: DataFrame, policy: CachePolicy = CachePolicy()) -> DataFrame:
    return tl.where(F.col("age_us") < policy.ttl_us).select(
        "seq", "cache_key", "prev_seq", F.col("distinct_between").alias("distinct_keys_between")
    )


def hit_summary(tl: DataFrame) -> DataFrame:
    return tl.agg(
        F.count(F.lit(1)).alias("total_requests"), F.count_if("hit").cast("bigint").alias("total_hits")
    ).select("total_requests", "total_hits", percentage_half_even(F.col("total_hits"), F.col("total_requests")).alias("hit_percentage"))


def running_hit_rate(tl: DataFrame) -> DataFrame:
    return running_totals(tl).select(
        "seq",
        status(F.col("hit")).alias("cache_status"),
        "total_requests",
        "total_hits",
        percentage_half_even(F.col("total_hits"), F.col("total_requests")).alias("cache_hit_percentage"),
    )


def telemetry_value(response_time_ms, cache_status, cache_hit_percentage):
    """The JSON message: exactly these three members, nulls written as null."""
    return F.to_json(
        F.struct(
            response_time_ms.alias("response_time_ms"),
            cache_status.alias("cache_status"),
            cache_hit_percentage.alias("cache_hit_percentage"),
        ),
        {"ignoreNullFields": "false"},
    )


def lookup_log(tl: DataFrame) -> DataFrame:
    """Per resolved request: label, response time and running hit percentage."""
    return running_totals(tl).select(
        "seq",
        "ts",
        "city",
        "country_code",
        status(F.col("hit")).alias("cache_status"),
        round_half_even(F.col("latency_ms")).alias("response_time_ms"),
        percentage_half_even(F.col("total_hits"), F.col("total_requests")).alias("cache_hit_percentage"),
    )


def telemetry_events(tl: DataFrame) -> DataFrame:
    log = lookup_log(tl)
    return log.select(
        "seq",
        "response_time_ms",
        "cache_status",
        "cache_hit_percentage",
        telemetry_value(F.col("response_time_ms"), F.col("cache_status"), F.col("cache_hit_percentage")).alias("value"),
    )


def cache_policy_sweep(tl: DataFrame, ttls=SWEEP_TTL_SECONDS, capacities=SWEEP_CAPACITIES) -> DataFrame:
    """Hits under every (ttl, capacity) pair, from the timeline of a policy with the largest of both."""
    combos = [(t, c) for t in ttls for c in capacities]
    aggs = [F.count(F.lit(1)).alias("requests")]
    for t, c in combos:
        aggs.append(F.count_if(policy_hit(tl, CachePolicy(t, c))).cast("bigint").alias(f"h_{t}_{c}"))
    wide = tl.agg(*aggs)
    stack = ", ".join(f"{t}, {c}, h_{t}_{c}" for t, c in combos)
    long = wide.selectExpr("requests", f"stack({len(combos)}, {stack}) as (ttl_seconds, capacity, hits)")
    return long.select(
        F.col("ttl_seconds").cast("int"),
        F.col("capacity").cast("int"),
        "requests",
        "hits",
        percentage_half_even(F.col("hits"), F.col("requests")).alias("hit_percentage"),
    )


def hit_rate_by_window(tl: DataFrame) -> DataFrame:
    return (
        tl.groupBy(F.window("ts", QUARTER).start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if("hit").cast("bigint").alias("hits"),
            F.count_if(~F.col("hit")).cast("bigint").alias("misses"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )
        .select(
            "window_start", "requests", "hits", "misses",
            percentage_half_even(F.col("hits"), F.col("requests")).alias("hit_percentage"),
            "mean_latency_ms",
        )
    )


def key_hit_rates(tl: DataFrame) -> DataFrame:
    return tl.groupBy("cache_key").agg(
        F.min("country_code").alias("country_code"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if("hit").cast("bigint").alias("hits"),
    ).select(
        "cache_key", "country_code", "requests", "hits",
        percentage_half_even(F.col("hits"), F.col("requests")).alias("hit_percentage"),
    )


def lookup_daily_outcomes(resolved_all: DataFrame, tl: DataFrame) -> DataFrame:
    """Requests, resolved, not found and hits per calendar day of request time.

    ``resolved_all`` is every request with its match count (see ``resolve``).
    """
    counts = resolved_all.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("matches") > 0).cast("bigint").alias("resolved"),
        F.count_if(F.col("matches") == 0).cast("bigint").alias("unresolved"),
    )
    hits = tl.groupBy(F.to_date("ts").alias("day")).agg(F.count_if("hit").cast("bigint").alias("hits"))
    return counts.join(hits, "day", "left").select(
        "day", "requests", "resolved", "unresolved",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        percentage_half_even(F.coalesce("hits", F.lit(0)), F.col("resolved")).alias("hit_percentage"),
    )


def top_requested_keys(requests: DataFrame, directory: DataFrame, n: int = TOP_KEYS) -> DataFrame:
    """The ``n`` most requested case-folded keys; a per-task top-n precedes the merge."""
    per_key = resolve(requests, directory).groupBy("cache_key").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("matches") > 0).cast("bigint").alias("resolved")
    )
    top = per_key.orderBy(F.desc("requests"), F.asc("cache_key")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("cache_key"))).cast("int").alias("rank"),
        "cache_key", "requests", "resolved",
    )


def distinct_keys_daily(requests: DataFrame, directory: DataFrame) -> DataFrame:
    resolved = resolve(requests, directory)
    return resolved.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("cache_key").alias("distinct_keys"),
        F.count_distinct(F.when(F.col("matches") > 0, F.col("cache_key"))).alias("distinct_resolved_keys"),
    )


def key_working_set_approx(requests: DataFrame, directory: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct keys per hour with a DataSketches HLL sketch.

    The sketch is exact while an hour holds few keys (it keeps a list of
    hashed coupons) and has about 0.8% relative error at ``lg_config_k=14``
    beyond that. Partial sketches are merged across tasks, so a hot hour costs
    one small sketch per task.
    """
    return (
        resolved_requests(requests, directory)
        .groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("cache_key", lg_config_k).alias("_sketch"))
        .select("hour_start", "requests", F.hll_sketch_estimate("_sketch").alias("distinct_keys"))
    )


def latency_quantiles(df: DataFrame, group: str, value: str, count_name: str, accuracy: int = 10_000) -> DataFrame:
    """p50, p95 and p99 per group (Greenwald-Khanna sketch, rank error <= n/accuracy)."""
    q = F.percentile_approx(value, [0.5, 0.95, 0.99], accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
        .select(group, count_name, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


def request_latency_quantiles(tl: DataFrame) -> DataFrame:
    return latency_quantiles(tl.withColumn("cache_status", status(F.col("hit"))), "cache_status", "latency_ms", "requests")


def _last_use(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    return rows.groupBy(*group_cols).agg(
        F.max_by(F.struct("seq", "ts", "country_code"), "seq").alias("_last")
    ).select(*group_cols, F.col("_last.seq").alias("last_seq"), F.col("_last.ts").alias("last_seen"), F.col("_last.country_code").alias("country_code"))


def hot_keys_at_time(requests: DataFrame, directory: DataFrame, policy: CachePolicy = CachePolicy(), n: int = HOT_SET_SIZE) -> DataFrame:
    """The ``n`` most recently used unexpired keys at the last request time."""
    at = requests.select(F.max("ts")).scalar()
    resolved = resolved_requests(requests, directory)
    live = resolved.where((F.col("ts") <= at) & (F.col("ts") > at - F.expr(f"INTERVAL {policy.ttl_seconds} SECONDS")))
    last = _last_use(live, ["cache_key"])
    top = last.orderBy(F.desc("last_seq")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("last_seq"))).cast("int").alias("rank"),
        "cache_key", "country_code", "last_seq", "last_seen",
    )


def hot_keys_hourly(requests: DataFrame, directory: DataFrame, policy: CachePolicy = CachePolicy(), n: int = HOT_SET_SIZE) -> DataFrame:
    """Cache content at the end of every hour: up to ``n`` live keys per hour.

    A request counts for each hour that ends while its entry lives; requests
    that see no hour end are filtered before grouping; the per-hour top-n is a window limit,
    which Spark evaluates partially before its shuffle.
    """
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz")
    ttl = F.expr(f"INTERVAL {policy.ttl_seconds} SECONDS")
    hours = F.sequence(hour, F.greatest(hour, F.col("ts") + ttl - F.expr("INTERVAL 1 HOUR")), F.expr("INTERVAL 1 HOUR"))
    resolved = resolved_requests(requests, directory).withColumn("hour_start", F.explode(hours))
    end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    live = resolved.where(F.col("ts") > end - ttl)
    last = _last_use(live, ["hour_start", "cache_key"])
    w = Window.partitionBy("hour_start").orderBy(F.desc("last_seq"))
    return (
        last.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("hour_start", "rank", "cache_key", "country_code", "last_seen")
    )


def cache_evictions(tl: DataFrame) -> DataFrame:
    """Removals per hour: capacity evictions and TTL expirations.

    An entry is either evicted or expires (or is renewed), never both, so one
    pass over the timeline classifies every removal.
    """
    removed_at = F.coalesce("evicted_at", "expires_at")
    removals = tl.where(removed_at.isNotNull()).select(
        F.date_trunc("hour", removed_at).cast("timestamp_ntz").alias("hour_start"),
        F.col("evicted_at").isNotNull().alias("_evict"),
    )
    return removals.groupBy("hour_start").agg(
        F.count_if("_evict").cast("bigint").alias("evictions"), F.count_if(~F.col("_evict")).cast("bigint").alias("expirations")
    )
