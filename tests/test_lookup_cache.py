"""Lookups, the cache timeline and request-log analytics on hand-built logs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from meterflow.operators import access as ac
from meterflow.operators import lookup as lk
from meterflow.operators.cache import CachePolicy, cache_timeline, chunk_buckets
from meterflow.operators.lookup import resolved_requests
from meterflow.operators.ordering import range_buckets
from tests.cache_model import model_timeline

DIRECTORY = [(1, "Paris", "FR"), (2, "Lyon", "FR"), (3, "paris", "US"), (4, "Oslo", "NO"), (5, "", "XX")]
T0 = dt.datetime(2024, 3, 1)
# (seq, second, request text)
REQUESTS = [
    (1, 0, "Paris"), (2, 10, "PARIS"), (3, 20, "Atlantis"), (4, 30, "Lyon"), (5, 40, "Oslo"),
    (6, 50, "paris"), (7, 600, "Oslo"), (8, 1100, "Oslo"), (9, 1700, "Oslo"),
]


def directory(spark):
    return spark.createDataFrame(DIRECTORY, "id long, name string, country_code string")


def requests(spark, rows=REQUESTS):
    data = [(s, T0 + dt.timedelta(seconds=sec), c, 1.0 + s / 1000) for s, sec, c in rows]
    return spark.createDataFrame(data, "seq long, ts timestamp_ntz, city string, latency_ms double")


def test_lookup_walkthrough_with_capacity_two(spark):
    req, d = requests(spark), directory(spark)
    policy = CachePolicy(600, 2)
    tl = cache_timeline(resolved_requests(req, d), range_buckets(req, "seq", 3), policy)
    log = {r.seq: (r.country_code, r.cache_status, r.cache_hit_percentage) for r in ac.lookup_log(tl).collect()}
    assert log == {
        1: ("FR", "Miss", 0.0), 2: ("FR", "Hit", 50.0), 4: ("FR", "Miss", 33.33), 5: ("NO", "Miss", 25.0),
        6: ("FR", "Miss", 20.0), 7: ("NO", "Hit", 33.33), 8: ("NO", "Hit", 42.86), 9: ("NO", "Miss", 37.5),
    }
    unresolved = [r.seq for r in lk.lookup_unresolved(req, d).collect()]
    assert unresolved == [3]


def test_patterns_and_escapes(spark):
    rows = [
        (1, 0, "l_on"), (2, 1, "%"), (3, 2, "P\\aris"), (4, 3, "pari\\"), (5, 4, "%s"), (6, 5, "_"), (7, 6, "o%o"),
        (8, 7, "%ar%"), (9, 8, "%ari%"), (10, 9, "%slo%"), (11, 10, "_ari_"), (12, 11, "%\\%ar%"), (13, 12, "_%_"),
    ]
    res = {r.seq: (r.matches, r.id) for r in lk.lookup_resolve(requests(spark, rows), directory(spark)).collect()}
    assert res == {
        1: (1, 2), 2: (5, 1), 3: (2, 1), 4: (0, None), 5: (2, 1), 6: (0, None), 7: (1, 4), 8: (2, 1),
        9: (2, 1), 10: (1, 4), 11: (2, 1), 12: (0, None), 13: (4, 1),
    }


def test_tiered_lookup(spark):
    req = requests(spark, [(1, 0, "Oslo"), (2, 5, "oslo"), (3, 9, "Atlantis")])
    for cached, expect in (("SE", {1: ("SE", "Hit"), 2: ("SE", "Hit")}), ("", {1: ("NO", "Miss"), 2: ("NO", "Miss")})):
        entries = spark.createDataFrame(
            [("city:oslo", cached, T0, T0 + dt.timedelta(seconds=600))],
            "cache_key string, country_code string, last_access timestamp_ntz, expires_at timestamp_ntz",
        )
        got = {r.seq: (r.country_code, r.cache_status) for r in lk.lookup_tiered(req, directory(spark), entries).collect()}
        assert got == expect


def test_hit_percentage_rounds_half_even(spark):
    # Made-up log where exactly one of 32 resolved requests is a hit: the others come after the entry expired.
    rows = [(i, i * 1000, "Oslo") for i in range(1, 32)] + [(32, 31_005, "Oslo")]
    req = requests(spark, rows)
    tl = cache_timeline(resolved_requests(req, directory(spark)), range_buckets(req, "seq", 8), CachePolicy(600, 10))
    assert tl.agg(F.count_if("hit")).first()[0] == 1
    assert ac.hit_summary(tl).first().hit_percentage == 3.12


def _random_log(seed, n=400):
    rnd = random.Random(seed)
    names = [f"K{i}" for i in range(30)]
    ts = 0
    rows = []
    for s in range(n):
        ts += rnd.choice([0, 1, 3, 20, 45, 120, 400, 900])
        key = names[0] if rnd.random() < 0.33 else rnd.choice(names)
        rows.append((10 * s + 7, ts, key))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chunked_timeline_matches_model(spark, seed):
    """Tiny chunks, so that most keys were last used in another one, against the literal rule model."""
    rows = _random_log(seed)
    names = sorted({k for _, _, k in rows})
    d = spark.createDataFrame([(i + 1, n, "" if i == 3 else "C") for i, n in enumerate(names)], "id long, name string, country_code string")
    req = requests(spark, rows)
    policy = CachePolicy(300, 4)
    tl = cache_timeline(resolved_requests(req, d), range_buckets(req, "seq", 25), policy, all_repeats=True, evictions=True)
    code = {n: ("" if i == 3 else "C") for i, n in enumerate(names)}
    model = model_timeline([(s, sec * 1_000_000, "city:" + k.lower(), code[k]) for s, sec, k in rows], policy.ttl_us, policy.capacity)
    got = {r.seq: r for r in tl.collect()}
    assert set(got) == set(model)
    for seq, f in model.items():
        g = got[seq]
        assert g.hit == f["hit"], seq
        if f["age_us"] is not None and f["age_us"] < policy.ttl_us:
            assert (g.prev_seq, g.age_us, g.distinct_between) == (f["prev_seq"], f["age_us"], f["dist"]), seq
        ev = None if g.evicted_at is None else int((g.evicted_at - T0).total_seconds() * 1_000_000)
        ex = None if g.expires_at is None else int((g.expires_at - T0).total_seconds() * 1_000_000)
        assert (ev, ex) == (f["evicted_at"], f["expires_at"]), seq
    totals = {r.seq: (r.total_requests, r.total_hits) for r in ac.running_hit_rate(tl).collect()}
    running_hits = 0
    for rank, seq in enumerate(sorted(model), start=1):
        running_hits += model[seq]["hit"]
        assert totals[seq] == (rank, running_hits)
    # Without far repeats, chunks know only the nearest keys; labels and removals stay the same.
    same = ["seq", "hit", "evicted_at", "expires_at"]
    near = cache_timeline(resolved_requests(req, d), range_buckets(req, "seq", 25), policy, evictions=True)
    assert sorted(near.select(*same).collect()) == sorted(tl.select(*same).collect())


def test_chunking_does_not_change_results(spark, sf001):
    req = spark.read.parquet(f"{sf001}/lookup_requests.parquet")
    d = spark.read.parquet(f"{sf001}/cities.parquet")
    cols = ["seq", "prev_seq", "age_us", "distinct_between", "hit", "evicted_at", "expires_at"]
    one = ac.timeline(req, d, evictions=True, chunk_rows=10**9).select(*cols)
    many = ac.timeline(req, d, evictions=True, chunk_rows=700).select(*cols)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    r1 = ac.running_hit_rate(ac.timeline(req, d, chunk_rows=10**9))
    r2 = ac.running_hit_rate(ac.timeline(req, d, chunk_rows=700))
    assert r1.exceptAll(r2).count() == 0


def test_approximate_views_within_their_bounds(spark, sf001):
    req = spark.read.parquet(f"{sf001}/lookup_requests.parquet")
    d = spark.read.parquet(f"{sf001}/cities.parquet")
    approx = {r.hour_start: r.distinct_keys for r in ac.key_working_set_approx(req, d).collect()}
    exact = {
        r.hour_start: r.n
        for r in resolved_requests(req, d)
        .groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count_distinct("cache_key").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)

    tl = ac.timeline(req, d)
    q = {r.cache_status: r for r in ac.request_latency_quantiles(tl).collect()}
    for status_, row in q.items():
        values = sorted(
            r.latency_ms for r in tl.where(F.col("latency_ms").isNotNull()).where(F.col("hit") == (status_ == "Hit")).collect()
        )
        n = len(values)
        assert row.requests == n
        for p, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks), (status_, p)


def test_chunks_do_not_grow_with_the_log(spark):
    """What one task holds in memory stays the same, however long the log."""
    log = spark.range(0, 2_000_000, 1, 8).withColumnRenamed("id", "seq")
    sizes = log.groupBy(chunk_buckets(log).bucket(F.col("seq"))).count()
    assert sizes.agg(F.max("count")).first()[0] < 60_000
