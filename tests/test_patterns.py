"""Wildcard lookups on random names and patterns against a direct Python
translation of the matching rules."""

import datetime as dt
import random
import re

from meterflow.operators import lookup as lk

ALPHABET = ["a", "b", "c", "A", "é", " ", "%", "_", "\\", "x"]


def rule_matches(pattern: str, name: str) -> bool:
    """Whole-name match, both sides lower-cased; % any run, _ one character,
    backslash makes the next character literal; a trailing lone backslash
    matches nothing."""
    p, n = pattern.lower(), name.lower()
    out, i = [], 0
    while i < len(p):
        ch = p[i]
        if ch == "\\":
            if i + 1 == len(p):
                return False
            out.append(re.escape(p[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch("".join(out), n, flags=re.S) is not None


def test_random_patterns(spark):
    rnd = random.Random(7)
    names = sorted({"".join(rnd.choice(ALPHABET[:6] + ["x", "%", "_"]) for _ in range(rnd.randint(1, 7))) for _ in range(120)})
    patterns = set()
    while len(patterns) < 300:
        text = "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 6)))
        if re.search(r"[%_\\]", text):
            patterns.add(text)
    patterns = sorted(patterns)
    directory = spark.createDataFrame([(i + 1, n, f"C{i}") for i, n in enumerate(names)], "id long, name string, country_code string")
    t0 = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame(
        [(i + 1, t0, p, 1.0) for i, p in enumerate(patterns)], "seq long, ts timestamp_ntz, city string, latency_ms double"
    )
    got = {r.city: (r.matches, r.id) for r in lk.lookup_resolve(requests, directory).collect()}
    for p in patterns:
        ids = [i + 1 for i, n in enumerate(names) if rule_matches(p, n)]
        assert got[p] == (len(ids), min(ids) if ids else None), p


def test_very_long_patterns(spark):
    """Long literals, escapes and backslashes resolve like short ones."""
    n = 20_000
    names = ["a" * n, "%" * n, "\\" * (n // 2), "xay"]
    directory = spark.createDataFrame([(i + 1, name, "C") for i, name in enumerate(names)], "id long, name string, country_code string")
    asked = ["a" * n + "%", "\\%" * n, "\\" * n, "%a%y", "%" + "a" * (n - 1) + "_", "\\" * (n + 1)]
    requests = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), text, 1.0) for i, text in enumerate(asked)], "seq long, ts timestamp_ntz, city string, latency_ms double"
    )
    found = lk.lookup_resolve(requests, directory)
    assert [r.id for r in found.orderBy("seq").collect()] == [1, 2, 3, 4, 1, None]


def test_patterns_never_meet_every_name(spark):
    directory = spark.createDataFrame([(1, "abc", "C")], "id long, name string, country_code string")
    requests = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "%b%", 1.0)], "seq long, ts timestamp_ntz, city string, latency_ms double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lk.lookup_resolve(requests, directory)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_names_with_a_common_ending_are_told_apart(spark):
    """Patterns meet the names they match, not all that end in the same word."""
    towns = [f"{a}{b}{c}o town" for a in "bcdfghklmn" for b in "aeiou" for c in "bcdfghklmn"]
    directory = spark.createDataFrame([(i, name, "C") for i, name in enumerate(towns)], "id long, name string, country_code string")
    asked = ["_" + name[1:] for name in towns[:50]] + [name[:4] + "%" for name in towns[:50]]
    requests = spark.createDataFrame([(i, text) for i, text in enumerate(asked)], "seq long, city string")
    assert lk.pattern_candidates(requests, lk.directory_keys(directory)).count() <= 50 * 10 + 50


def test_patterns_meet_names_by_their_whole_ends(spark):
    """Names that differ only ahead of a long common ending, or behind a long common beginning, are told apart too."""
    heads = [f"{a}{b}{c}" for a in "bcdfghklmn" for b in "aeiou" for c in "bcdfghklmn"]
    names = [f"x{head} new towns" for head in heads] + [f"new towns {head}x" for head in heads]
    directory = spark.createDataFrame([(i, name, "C") for i, name in enumerate(names)], "id long, name string, country_code string")
    asked = [f"_{head} new towns" for head in heads] + [f"new towns {head}_" for head in heads]
    requests = spark.createDataFrame([(i, text) for i, text in enumerate(asked)], "seq long, city string")
    assert lk.pattern_candidates(requests, lk.directory_keys(directory)).count() == len(names)


def test_many_patterns_are_shuffled(spark, monkeypatch):
    """Without a broadcast of the patterns the matches are the same."""
    monkeypatch.setattr(lk, "PATTERN_BROADCAST_ROWS", 1)
    test_random_patterns(spark)


def test_directory_is_read_once(spark, sf001):
    requests, directory = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("lookup_requests", "cities"))
    found = lk.lookup_resolve(requests, directory)
    found.collect()  # adaptive execution settles on the final plan
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "country_code" in line for line in final.splitlines()) == 1, final
