"""What the lookup service answered while its directory changed.

Writes and lookups are taken together in time order. A lookup is matched
against the directory of its moment, but a key still in the cache is answered
with the code it was served last, however old, since writes never reach the
cache.

New names get rising ids in the order they appear, and no name ever goes. So the
lowest id that matches a request, once there, stays its winner for good: one
match against the final directory finds it, and what is left is the winner's code
at the time, if it existed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators import lookup as lk
from meterflow.operators.cache import DEFAULT_CHUNK_ROWS, CachePolicy, cache_timeline, chunk_buckets, micros, status
from meterflow.operators.ordering import range_buckets
from meterflow.session import settle

#: Writes in a slot of time; a name's writes of one slot are kept in an array.
SLOT_WRITES = 1_000


def codes_in_force(requests: DataFrame, directory: DataFrame, writes: DataFrame) -> DataFrame:
    """Add ``found`` and ``directory_code``, the code that row ``id`` had at ``ts``.

    ``directory`` holds the rows from the start, ``writes`` (``id, seq, received_at, country_code``) what
    became of them; a write counts from its own moment on. Time is cut into slots with few writes each. The
    code at a slot's start comes from one row per id and slot, so neither a name with very many requests
    nor one with very many writes ends up in one task. ``found`` is false for a row that did not exist yet,
    and for a null ``id``.
    """
    slots = range_buckets(writes.select(micros(F.col("received_at")).alias("at")), "at", SLOT_WRITES)
    requests = requests.withColumn("_slot", slots.bucket(micros(F.col("ts"))))
    change = F.struct("received_at", "seq", F.struct("country_code").alias("row"))
    changes = writes.groupBy("id", slots.bucket(micros(F.col("received_at"))).alias("_slot")).agg(F.collect_list(change).alias("_changes"))
    stored = directory.select("id", F.struct("country_code").alias("_stored"))
    earlier = Window.partitionBy("id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    known = (
        requests.select("id", "_slot").where("id is not null").distinct()
        .join(changes, ["id", "_slot"], "full")
        .withColumn("_before", F.last(F.array_max("_changes")["row"], ignorenulls=True).over(earlier))
        .join(stored, "id", "left")
        .select("id", "_slot", F.coalesce("_before", "_stored").alias("_before"), "_changes")
    )
    latest = F.array_max(F.filter("_changes", lambda c: c["received_at"] <= F.col("ts")))["row"]
    return (
        requests.join(known, ["id", "_slot"], "left")
        .withColumn("_now", F.coalesce(latest, "_before"))
        .withColumns({"found": F.col("_now").isNotNull(), "directory_code": F.col("_now.country_code")})
        .drop("_slot", "_before", "_changes", "_now")
    )


def resolve_then(requests: DataFrame, directory: DataFrame, final: DataFrame, valid: DataFrame) -> DataFrame:
    """Every request with ``cache_key``, ``found`` and the ``directory_code`` of its moment.

    ``final`` is ``directory`` after all ``valid`` writes.
    """
    won = settle(lk.resolve(requests, final).select("seq", "ts", "city", "latency_ms", "cache_key", "id"))
    writes = valid.join(final.select("name", "id"), "name").select("id", "seq", "received_at", "country_code")
    return codes_in_force(won, directory, writes)


def served_codes(timeline: DataFrame) -> DataFrame:
    """Add ``served`` and ``cached`` to a cache timeline, whose ``country_code`` is what the directory held.

    Requests of a key that each found it in the cache form a chain. Its first non-empty code is served to
    all that come after it; until there is one, each is answered by the directory. Chains are followed
    within the timeline's chunks and linked by one row per key and chunk.
    """
    here = ["cache_key", "chunk"]
    code = F.when(F.length("country_code") > 0, F.col("country_code"))
    breaks = F.col("prev_seq").isNull().cast("long")
    rows = timeline.withColumn("_chain", F.sum(breaks).over(Window.partitionBy(*here).orderBy("seq")))

    chains = rows.groupBy(*here, "_chain").agg(F.min_by(code, F.when(code.isNotNull(), F.col("seq"))).alias("_code"))
    ends = chains.groupBy(*here).agg(F.max("_chain").alias("_breaks"), F.max_by(F.struct("_code"), "_chain").alias("_end"))
    by_chunk = Window.partitionBy("cache_key").orderBy("chunk")
    # A chain that runs through several chunks: the number of breaks so far is the same in all of them.
    ends = ends.withColumn("_link", F.sum("_breaks").over(by_chunk))
    running = Window.partitionBy("cache_key", "_link").orderBy("chunk")
    ends = ends.withColumn("_held", F.first("_end._code", ignorenulls=True).over(running))
    carried = ends.select(*here, F.lag("_held").over(by_chunk).alias("_carried"))

    before = Window.partitionBy(*here, "_chain").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.when(F.col("_chain") == 0, F.col("_carried")), F.first(code, ignorenulls=True).over(before))
    return (
        rows.join(carried, here)
        .withColumn("_held", held)
        .withColumns({"cached": F.col("_held").isNotNull(), "served": F.coalesce("_held", "country_code")})
        .drop("_chain", "_carried", "_held")
    )


def replay_answers(requests: DataFrame, resolved: DataFrame, policy: CachePolicy = CachePolicy(), chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The answer each resolved lookup got: ``seq, ts, city, cache_key, country_code, cache_status, directory_code``.

    ``resolved`` comes from :func:`resolve_then`; requests that were not found take no part.
    """
    rows = resolved.where("found").withColumnRenamed("directory_code", "country_code")
    answered = served_codes(settle(cache_timeline(rows, chunk_buckets(requests, chunk_rows), policy, log=requests)))
    return answered.select(
        "seq", "ts", "city", "cache_key", F.col("served").alias("country_code"), status(F.col("cached")).alias("cache_status"),
        F.col("country_code").alias("directory_code"),
    )
