"""Resolve lookup requests against the directory.

Matching ignores letter case (both sides lower-cased with Spark's full
Unicode mapping) and nothing is trimmed. A request holding ``%``, ``_`` or a
backslash is a whole-name pattern; any other request needs equality. Of
several matching rows the lowest id wins.

Plan shape:

* The directory is aggregated once per lower-cased name (match count and
  winning row) before any join, so requests join one row per key. A key that
  draws a third of all requests is a skewed join partition, which adaptive
  execution splits (``spark.sql.adaptive.skewJoin.enabled``).
* Patterns are de-duplicated first and each gets one equi-join key: the
  longest literal run, whole if names begin or end with it (see ``END_SIZE``) and
  else nearly whole (see ``ANCHOR_SIZES``), or, for a pattern made only of ``%``
  and ``_``, the name length it needs (answered from a small table of name
  lengths). Names only enter the join under keys of the kinds and lengths that
  some pattern has. So a pattern meets few names that it does not match, however
  many names share an ending.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.patterns import ESCAPE, is_pattern, like_pattern, literal_runs
from meterflow.functions.text import cache_key
from meterflow.session import settle

# A run that names begin or end with is a join key itself, or this many of its characters if it is longer.
END_SIZE = 64
# Lengths of the join keys taken from runs inside names, where every position gives a key; a run gives the longest that fits.
ANCHOR_SIZES = (1, 2, 3, 4, 5, 6, 7, 8, 12, 16, 24, 32)
# Up to this many distinct patterns are sent to every task, so that names need no shuffle to meet them.
PATTERN_BROADCAST_ROWS = 100_000
_WINNER = "_winner"


@dataclass(frozen=True)
class DirectoryIndex:
    """The directory as lookups join it, built once per directory.

    ``keys``: one row per lower-cased name (match count, lowest-id row). A stream over a fixed
    directory builds this once (see :func:`staged_index`) instead of once per micro-batch.
    """

    keys: DataFrame


def index_directory(directory: DataFrame) -> DirectoryIndex:
    return DirectoryIndex(directory_keys(directory))


def staged_index(directory: DataFrame) -> DirectoryIndex:
    """:func:`index_directory` written once under the shared checkpoint folder."""
    return DirectoryIndex(settle(directory_keys(directory)))


def _winner_struct() -> Column:
    return F.struct(F.col("id"), F.col("name"), F.col("country_code"))


def directory_keys(directory: DataFrame) -> DataFrame:
    """One row per lower-cased name: ``lname, matches, _winner`` (lowest-id row)."""
    names = directory.select("id", "name", "country_code", F.lower("name").alias("lname")).where(F.col("lname").isNotNull())
    return names.groupBy("lname").agg(
        F.count(F.lit(1)).alias("matches"), F.min(_winner_struct()).alias(_WINNER)
    )


def _pattern_table(requests: DataFrame) -> DataFrame:
    """Distinct lower-cased pattern requests with their LIKE form and anchors."""
    pats = requests.where(is_pattern(F.col("city"))).select(F.lower("city").alias("lpat")).distinct()
    like = like_pattern(F.col("lpat"))
    return (
        pats.withColumn("like", like)
        .withColumn("runs", literal_runs(F.col("like")))
        .withColumn("pre", F.get("runs", F.lit(0)))
        .withColumn("suf", F.get("runs", F.size("runs") - 1))
        .withColumn("shape_only", F.col("like").isNotNull() & ~F.col("like").rlike(r"[^%_]"))
    )


def _anchor(pats: DataFrame) -> DataFrame:
    """One join key per pattern, from the longest of its literal runs.

    ``p``/``s``: the characters every match begins or ends with; ``g``: characters
    that every match contains; ``L``: a pattern of ``_`` only, matching names of
    exactly that length; ``G``: only ``_`` and ``%``, matching names at least that long.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(F.length(run).alias("size"), run.alias("text"))))
    sizes = F.lit(list(ANCHOR_SIZES)).cast("array<int>")
    kind = (
        F.when(F.col("shape_only") & ~F.col("like").contains("%"), F.lit("L"))
        .when(F.col("shape_only"), F.lit("G"))
        .when(F.length("pre") == F.col("longest.size"), F.lit("p"))
        .when(F.length("suf") == F.col("longest.size"), F.lit("s"))
        .when(F.col("like").isNotNull(), F.lit("g"))
    )
    size = (
        F.when(F.col("a_kind").isin("p", "s"), F.least("longest.size", F.lit(END_SIZE)))
        .when(F.col("a_kind") == "g", F.array_max(F.filter(sizes, lambda n: n <= F.col("longest.size"))))
        .otherwise(F.length(F.regexp_replace("like", "%", "")))
    )
    key = (
        F.when(F.col("a_kind") == "p", F.substring("pre", F.lit(1), F.col("a_k")))
        .when(F.col("a_kind") == "s", F.substring("suf", -F.col("a_k"), F.col("a_k")))
        .when(F.col("a_kind") == "g", F.substring("longest.text", F.lit(1), F.col("a_k")))
        .otherwise(F.lit(""))
    )
    return pats.withColumn("longest", longest).withColumn("a_kind", kind).withColumn("a_k", size).withColumn("a_key", key)


def _name_side(keys: DataFrame, wanted: list[tuple[str, int]]) -> DataFrame:
    """Every name under each key of a ``wanted`` kind and length that it can be
    met by (one name per row, checked with LIKE after the join), plus per-length
    summaries for the ``L`` and ``G`` keys (a count and the lowest-id row, no check needed).

    All of it comes from ``keys``, without filters of its own: Spark then finds
    the same shuffle in each part of a lookup's plan and reads the directory once.
    """
    size = F.length("lname")

    def entry(kind: str, length: Column | int, text: Column) -> Column:
        length = length if isinstance(length, Column) else F.lit(length)
        return F.struct(F.lit(kind).alias("a_kind"), length.alias("a_k"), text.alias("a_key"))

    def entries(kind: str, k: int) -> Column:
        if kind == "g":
            starts = F.sequence(F.lit(1), F.greatest(size - k + 1, F.lit(1)))
            texts = F.array_distinct(F.transform(starts, lambda i: F.substring("lname", i, F.lit(k))))
        else:
            texts = F.array(F.substring("lname", 1 if kind == "p" else -k, k))
        return F.transform(F.filter(texts, lambda text: F.length(text) == k), lambda text: entry(kind, k, text))

    lengths = keys.groupBy(size.alias("_len")).agg(F.sum("matches").alias("_n"), F.min(_WINNER).alias("_w"))
    shapes = F.concat(
        F.array(entry("L", F.col("_len"), F.lit(""))),
        F.transform(F.sequence(F.lit(0), F.col("_len")), lambda least: entry("G", least, F.lit(""))),
    )
    by_length = (
        lengths.select(F.explode_outer(shapes).alias("a"), "_n", "_w")
        .groupBy("a.a_kind", "a.a_k", "a.a_key")
        .agg(F.sum("_n").alias("_n"), F.min("_w").alias("_w"))
        .withColumn("lname", F.lit(None).cast("string"))
    )
    literal = [entries(kind, k) for kind, k in wanted if kind in "psg"]
    if not literal:
        return by_length
    anchors = keys.select(F.explode_outer(F.concat(*literal)).alias("a"), "lname", F.col("matches").alias("_n"), F.col(_WINNER).alias("_w"))
    return anchors.select("a.*", "lname", "_n", "_w").unionByName(by_length)


def pattern_candidates(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs of a distinct pattern and a name (or length summary) that share a join key.

    The patterns are written once, which tells what keys the names need. The
    names, whose number under all keys Spark can't foresee, are never broadcast.
    """
    pats = settle(_anchor(_pattern_table(requests)).where(F.col("like").isNotNull()).select("lpat", "like", "a_kind", "a_k", "a_key"))
    sizes = pats.groupBy("a_kind", "a_k").count().where("a_kind in ('p', 's', 'g')").collect()
    few = pats.count() <= PATTERN_BROADCAST_ROWS
    names = _name_side(keys, sorted((row["a_kind"], row["a_k"]) for row in sizes))
    return names.join(pats.hint("broadcast" if few else "merge"), ["a_kind", "a_k", "a_key"])


def pattern_matches(requests: DataFrame, directory: DataFrame, index: DirectoryIndex | None = None) -> DataFrame:
    """Per distinct lower-cased pattern with at least one match: ``lpat, matches, _winner``.

    All patterns take one equi-join against :func:`_name_side`.
    """
    idx = index or index_directory(directory)
    matched = F.expr(f"like(lname, like, '{ESCAPE}{ESCAPE}')")
    return (
        pattern_candidates(requests, idx.keys)
        .where(F.col("lname").isNull() | matched)
        .groupBy("lpat")
        .agg(F.sum("_n").cast("bigint").alias("matches"), F.min("_w").alias(_WINNER))
    )


def resolve(requests: DataFrame, directory: DataFrame, index: DirectoryIndex | None = None) -> DataFrame:
    """Every request with ``cache_key, matches, id, name, country_code`` of the winner.

    Request columns are kept; unmatched requests have ``matches = 0`` and null
    winner columns. ``index`` reuses directory-side tables built earlier.
    """
    idx = index or index_directory(directory)
    plain_keys = idx.keys.select(
        F.lit(False).alias("_is_pattern"), F.col("lname").alias("_key"), "matches", _WINNER
    )
    pattern_keys = pattern_matches(requests, directory, idx).select(
        F.lit(True).alias("_is_pattern"), F.col("lpat").alias("_key"), "matches", _WINNER
    )
    keys = plain_keys.unionByName(pattern_keys)
    req = requests.withColumn("_is_pattern", is_pattern(F.col("city"))).withColumn("_key", F.lower("city"))
    joined = req.join(keys, ["_is_pattern", "_key"], "left")
    return joined.select(
        *requests.columns,
        cache_key(F.col("city")).alias("cache_key"),
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.col(f"{_WINNER}.id").alias("id"),
        F.col(f"{_WINNER}.name").alias("name"),
        F.col(f"{_WINNER}.country_code").alias("country_code"),
        "_is_pattern",
    )


def lookup_resolve(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """``seq, ts, city, cache_key, matches, id, country_code`` for every request."""
    return resolve(requests, directory).select("seq", "ts", "city", "cache_key", "matches", "id", "country_code")


def lookup_exact(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Plain requests that match, with the winning row."""
    plain = requests.where(~is_pattern(F.col("city")))
    # With the hash as a second key the aggregated names are shuffled for the join, and only between two
    # shuffles does Spark split the partition of a name that very many requests share.
    keys = directory_keys(directory).withColumn("_hash", F.xxhash64("lname"))
    city = F.lower(plain["city"])
    joined = plain.join(keys, (F.xxhash64(city) == keys["_hash"]) & (city == keys["lname"]), "inner")
    return joined.select(
        "seq", "city", F.col(f"{_WINNER}.id").alias("id"), F.col(f"{_WINNER}.name").alias("name"),
        F.col(f"{_WINNER}.country_code").alias("country_code"),
    )


def lookup_pattern(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Pattern requests that match at least one name, with the winning row."""
    pats = requests.where(is_pattern(F.col("city")))
    found = pattern_matches(pats, directory).where(F.col("matches") > 0)
    joined = pats.join(found, F.lower(pats["city"]) == found["lpat"], "inner")
    return joined.select(
        "seq", "city", F.col(f"{_WINNER}.id").alias("id"), F.col(f"{_WINNER}.name").alias("name"),
        F.col(f"{_WINNER}.country_code").alias("country_code"),
    )


def resolved_requests(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Requests with at least one match (the ones the cache and counters see)."""
    return resolve(requests, directory).where(F.col("matches") > 0)


def lookup_unresolved(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Requests that match no directory row (the not-found case)."""
    return resolve(requests, directory).where(F.col("matches") == 0).select("seq", "ts", "city")


def _cached_answers(requests: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Requests the cache snapshot answers: a live, non-empty entry for their key."""
    entries = cache_entries.select(
        F.col("cache_key").alias("_ck"), F.col("country_code").alias("cached_code"), F.col("expires_at").alias("_exp")
    )
    keyed = requests.withColumn("_ck", cache_key(F.col("city")))
    cond = (keyed["_ck"] == entries["_ck"]) & (F.col("_exp") > F.col("ts")) & (F.length(entries["cached_code"]) > 0)
    return keyed.join(entries, cond, "left").drop(entries["_ck"]).drop("_exp")


def lookup_tiered(requests: DataFrame, directory: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Answer from the cache snapshot when it holds a live non-empty code, else the directory."""
    answered = _cached_answers(requests, cache_entries)
    resolved = resolve(answered, directory)
    hit = F.col("cached_code").isNotNull()
    return resolved.where(hit | (F.col("matches") > 0)).select(
        "seq",
        "city",
        F.when(hit, F.col("cached_code")).otherwise(F.col("country_code")).alias("country_code"),
        F.when(hit, F.lit("Hit")).otherwise(F.lit("Miss")).alias("cache_status"),
    )


def stale_cache_answers(requests: DataFrame, directory: DataFrame, cache_entries: DataFrame) -> DataFrame:
    """Cached answers whose code differs from what the directory answers now."""
    answered = _cached_answers(requests, cache_entries).where(F.col("cached_code").isNotNull())
    resolved = resolve(answered, directory)
    return resolved.where(~F.col("cached_code").eqNullSafe(F.col("country_code"))).select(
        "seq", "city", "cache_key", "cached_code", F.col("country_code").alias("directory_code")
    )
