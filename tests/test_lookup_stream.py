"""The lookup stream carries its cache state over batches and restarts, wherever the driver's clock is set."""

import json
import time
from datetime import datetime, timedelta

import pytest

from meterflow.sources import snapshots
from meterflow.streaming import lookups as sl


@pytest.fixture()
def new_york(spark, monkeypatch):
    """Python and the JVM of the driver both run on New York time."""
    zones = spark._jvm.java.util.TimeZone
    before = zones.getDefault()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    zones.setDefault(zones.getTimeZone("America/New_York"))
    yield
    zones.setDefault(before)
    monkeypatch.undo()
    time.tzset()


def test_state_survives_restarts_west_of_utc(spark, tmp_path, new_york):
    directory = spark.createDataFrame([(1, "Oslo", "NO"), (2, "Lund", "SE")], "id bigint, name string, country_code string")
    start = datetime(2024, 3, 1)
    source, out, state = (str(tmp_path / name) for name in ("source", "out", "state"))
    # Seconds after the start; the last request comes exactly one time to live after the key's use.
    batches = [[(1, 0, "Oslo")], [(2, 300, "OSLO"), (3, 301, "nowhere")], [(4, 899, "oslo"), (5, 1499, "oslo")]]
    for batch in batches:
        rows = [(seq, start + timedelta(seconds=after), city, 12.5) for seq, after, city in batch]
        spark.createDataFrame(rows, sl.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        sl.start_lookup_stream(
            spark, source, directory, out, state, str(tmp_path / "checkpoint"), available_now=True
        ).awaitTermination()

    events = sl.read_output(spark, out, "events").orderBy("seq").collect()
    assert [(e["seq"], e["cache_status"], e["cache_hit_percentage"]) for e in events] == [
        (1, "Miss", 0.0), (2, "Hit", 50.0), (4, "Hit", 66.67), (5, "Miss", 50.0),
    ]
    assert list(json.loads(events[1]["value"]).items()) == [
        ("response_time_ms", 12.5), ("cache_status", "Hit"), ("cache_hit_percentage", 50.0),
    ]
    assert [r["seq"] for r in sl.read_output(spark, out, "not_found").collect()] == [3]
    assert sl.read_totals(spark, state).first().asDict() == {"requests": 4, "hits": 2}


def test_repeats_over_restarts_while_old_keys_expire(spark, tmp_path):
    """Made-up requests in six batches, the stream restarted before each; keys fall silent one after another."""
    start, names = datetime(2024, 3, 1), [f"n{i}" for i in range(30)]
    directory = spark.createDataFrame([(i, name, "") for i, name in enumerate(names)], "id bigint, name string, country_code string")
    source, out, state = (str(tmp_path / name) for name in ("source", "out", "state"))
    rows = [(i, start + timedelta(seconds=i * 7), names[(i * i + i // 9) % max(1, 30 - i // 20)].upper(), 1.0) for i in range(600)]
    for first in range(0, 600, 100):
        spark.createDataFrame(rows[first : first + 100], sl.REQUEST_SCHEMA).repartition(3).write.mode("append").parquet(source)
        sl.start_lookup_stream(
            spark, source, directory, out, state, str(tmp_path / "checkpoint"), available_now=True, task="repeats"
        ).awaitTermination()
    last, want = {}, set()
    for seq, ts, city, _ in rows:
        before = last.get(city)
        if before and ts - before[1] < timedelta(seconds=600):
            want.add((seq, f"city:{city.lower()}", before[0], (ts - before[1]) // timedelta(microseconds=1)))
        last[city] = seq, ts
    got = sl.read_output(spark, out, "repeats").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    live = spark.read.parquet(f"{state}/tail/version=5").collect()
    assert {r.city for r in live} == {c for c, (_, ts) in last.items() if rows[-1][1] - ts < timedelta(seconds=600)} != set(last)


def test_a_stream_keeps_few_of_its_states(spark, tmp_path):
    root, df = str(tmp_path / "tail"), spark.range(1)
    snapshots.write_version(df, root, 0)
    recent = snapshots.RecentVersions(root, 2)
    for version in (0, 1, 2, 2, 3):
        recent.write(df, version)
    assert snapshots.complete_versions(spark, root) == [0, 2, 3]
