"""Frequent lookup keys from bounded summaries, against exact counts."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from meterflow.operators.frequent import SUMMARY_SCHEMA, add_requests, frequent_keys
from meterflow.streaming.frequent_keys import read_frequent_keys, start_frequent_keys
from meterflow.streaming.lookups import REQUEST_SCHEMA


def check(rows, exact, totals, share, error):
    """Every key at the share is there, none is far below it, and counts are within the error."""
    found = {(r.day, r.cache_key): r for r in rows}
    assert len(found) == len(rows) and {day for day, _ in found} <= set(totals)
    for (day, key), n in exact.items():
        assert n < share * totals[day] or (day, key) in found
    for (day, key), r in found.items():
        assert r.total_requests == totals[day]
        assert exact[day, key] >= (share - error) * totals[day] and abs(r.requests - exact[day, key]) <= error * totals[day]


def test_any_cut_keeps_the_bounds(spark):
    rnd = random.Random(5)
    start = datetime(2024, 3, 1, 12)
    rows = [(start + timedelta(hours=rnd.choice([0, 24])), rnd.choice(["Oslo", "OSLO", "Lund", "Lund ", f"town {rnd.randrange(900)}"])) for _ in range(4000)]
    rows += [(start + timedelta(days=5), f"once {i}") for i in range(50)]  # all counters of this day fall to zero
    exact = Counter((ts.date(), "city:" + city.lower()) for ts, city in rows)
    totals = Counter(ts.date() for ts, _ in rows)
    df = lambda part: spark.createDataFrame(part, "ts timestamp_ntz, city string")
    for parts in ([rows], [rows[:7], rows[7:3000], [], rows[3000:]]):
        summary = spark.createDataFrame([], SUMMARY_SCHEMA)
        for part in parts:
            after = add_requests(summary, df(part), counters=19).collect()
            summary = spark.createDataFrame(after, SUMMARY_SCHEMA)
            assert all(len(r.counters) <= 19 and 20 * r.missing <= r.total_requests for r in after)
        assert {r.day: r.total_requests for r in after} == totals
        check(frequent_keys(summary, share=0.1).collect(), exact, totals, 0.1, 1 / 20)


def test_stream_over_a_restart(spark, data_root, tmp_path):
    requests = spark.read.parquet(os.path.join(data_root, "sf0.001", "lookup_requests.parquet"))
    source, out, state, checkpoint = (str(tmp_path / name) for name in ("source", "out", "state", "checkpoint"))
    assert read_frequent_keys(spark, out).count() == 0
    for part in ("seq % 3 = 0", "seq % 3 > 0"):
        requests.where(part).select(*(c.split()[0] for c in REQUEST_SCHEMA.split(", "))).coalesce(2).write.mode("append").parquet(source)
        start_frequent_keys(spark, source, out, state, checkpoint, available_now=True, max_files_per_trigger=1).awaitTermination()
    rows = requests.select("ts", "city").collect()
    exact = Counter((r.ts.date(), "city:" + r.city.lower()) for r in rows)
    check(read_frequent_keys(spark, out).collect(), exact, Counter(r.ts.date() for r in rows), 0.01, 0.001)


def test_share_needs_enough_counters(spark):
    with pytest.raises(ValueError):
        start_frequent_keys(spark, "source", "out", "state", "checkpoint", share=0.01, counters=50)
