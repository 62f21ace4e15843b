"""The replay of writes and lookups against the service's rules, followed one request at a time."""

import json
import os
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterflow.operators import replay
from meterflow.operators.cache import CachePolicy
from meterflow.operators.directory import latest_writes, upsert, valid_writes, write_buckets
from meterflow.plans.service_replay_job import main

START = datetime(2026, 2, 1)


def pattern(city):
    """The request as a regular expression, or None if it can match nothing."""
    out, i = "", 0
    while i < len(city):
        if city[i] == "\\":
            i += 1
            if i == len(city):
                return None
            out += re.escape(city[i])
        else:
            out += {"%": ".*", "_": "."}.get(city[i], re.escape(city[i]))
        i += 1
    return re.compile(out, re.DOTALL)


def serve(cities, writes, requests, ttl, capacity):
    """Answers by ``seq``: the cache key, the code served, Hit or Miss, and the directory's code; None if not found."""
    rows = {name: [i, code] for i, name, code in cities}
    by_key = {}
    for name, row in rows.items():
        by_key.setdefault(name.lower(), []).append(row)
    writes = sorted(writes)
    cache, answers, done = {}, {}, 0
    for seq, ts, city in sorted(requests):
        while done < len(writes) and writes[done][1] <= ts:
            _, _, name, code = writes[done]
            if name in rows:
                rows[name][1] = code
            else:
                rows[name] = [max((i for i, _ in rows.values()), default=0) + 1, code]
                by_key.setdefault(name.lower(), []).append(rows[name])
            done += 1
        if re.search(r"[%_\\]", city):
            wanted = pattern(city.lower())
            found = [row for key, same in by_key.items() if wanted and wanted.fullmatch(key) for row in same]
        else:
            found = by_key.get(city.lower(), [])
        if not found:
            answers[seq] = None
            continue
        key, held = "city:" + city.lower(), min(found)[1]
        last = cache.pop(key, None)  # keys in order of their last use
        fresh = last and ts - last[0] < timedelta(seconds=ttl) and last[1] and len([k for k in cache if cache[k][2] > last[2]]) < capacity
        code = last[1] if fresh else held
        cache[key] = (ts, code, len(answers))
        answers[seq] = (key, code, "Hit" if fresh else "Miss", held)
    return answers


def replayed(spark, cities, writes, requests, policy, chunk_rows):
    bodies = [(seq, at, json.dumps({"name": name, "country_code": code})) for seq, at, name, code in writes]
    writes = valid_writes(spark.createDataFrame(bodies, "seq long, received_at timestamp_ntz, body string"))
    directory = spark.createDataFrame(cities, "id long, name string, country_code string")
    requests = spark.createDataFrame(requests, "seq long, ts timestamp_ntz, city string").withColumn("latency_ms", F.lit(1.0))
    final = upsert(directory, latest_writes(writes), write_buckets(writes))
    resolved = replay.resolve_then(requests, directory, final, writes)
    got = {r.seq: None for r in resolved.where("not found").collect()}
    answers = replay.replay_answers(requests, resolved, policy, chunk_rows)
    return got | {r.seq: (r.cache_key, r.country_code, r.cache_status, r.directory_code) for r in answers.collect()}


@pytest.mark.parametrize("chunk_rows, slot_writes", [(250_000, 1_000), (20, 5)])
def test_random_histories(spark, monkeypatch, chunk_rows, slot_writes):
    """Few names, many writes, empty codes, equal times, patterns and names that appear late, all made up."""
    monkeypatch.setattr(replay, "SLOT_WRITES", slot_writes)
    rnd = random.Random(slot_writes)
    names = ["Oslo", "oslo", "Os%lo", "Rome", "rome ", "Bern", "Lima", "", "Kyiv", "A_b"]
    cities = [(i * 3 + 1, name, rnd.choice(["", "AA", "BB"])) for i, name in enumerate(names[:5])]
    clock = lambda: START + timedelta(seconds=rnd.randrange(400) * 5)
    writes = [(i, at, rnd.choice(names), rnd.choice(["", "", "CC", "DD", "EE"])) for i, at in enumerate(sorted(clock() for _ in range(120)))]
    asked = ["OSLO", "oslo", "rome", "ROME ", "bern", "lima", "", "kyiv", "os%", "_ima", "os\\%lo", "%", "none", "x\\", "a\\_B", "____"]
    requests = [(i * 2, at, rnd.choice(asked[: rnd.choice([3, 16])])) for i, at in enumerate(sorted(clock() for _ in range(600)))]
    got = replayed(spark, cities, writes, requests, CachePolicy(60, 3), chunk_rows)
    want = serve(cities, writes, requests, 60, 3)
    assert got == want
    served = [a for a in want.values() if a]
    assert sum(a[2] == "Hit" and a[1] != a[3] for a in served) > 10 and None in want.values()


def test_job_on_tables(spark, sf001, tmp_path):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    paths = [part for name, table in (("--requests", "lookup_requests"), ("--writes", "city_writes"), ("--directory", "cities"))
             for part in (name, os.path.join(sf001, f"{table}.parquet"))]
    main([*paths, "--out", str(tmp_path / "out")])
    writes = [tuple(r) for r in valid_writes(read("city_writes")).select("seq", "received_at", "name", "country_code").collect()]
    requests = [tuple(r) for r in read("lookup_requests").select("seq", "ts", "city").collect()]
    want = serve([tuple(r) for r in read("cities").select("id", "name", "country_code").collect()], writes, requests, 600, 10)
    out = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    got = {r.seq: (r.cache_key, r.country_code, r.cache_status, r.directory_code) for r in out("answers").collect()}
    assert got == {seq: answer for seq, answer in want.items() if answer}
    assert {r.seq for r in out("not_found").collect()} == {seq for seq, answer in want.items() if not answer}
    assert out("rejects").count() > 0 and out("directory").count() > read("cities").count()
