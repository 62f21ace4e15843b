"""Word hashing, thresholds, SimHash groups and source mixing against direct Python versions."""

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from meterflow.llm.mixing import mix_sources, weighted_targets
from meterflow.llm.simhash import near_duplicates, near_links, simhash
from meterflow.llm.thresholds import thresholds
from meterflow.llm.words import split_words

TEXTS = [None, "", "  \n", "one", "One  TWO", "a b c d", "É é a\x0bB\x0cc", "x" * 100_000, "same text here", "same text here", "w " * 50_000]


def docs(spark, texts, **more):
    rows = [(i, t, "clash", 1, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = "".join(f", {name} string" for name in more)
    return spark.createDataFrame(rows, f"doc_id long, text string, size string, node int{kinds}")


def plain_words(text):
    return [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in (9, 10, 11, 12, 13)}).split(" ") if w]


def test_words_match_a_plain_split():
    words = split_words(pa.array(TEXTS))
    raw = words.data.tobytes()
    for i, text in enumerate(TEXTS):
        got = [raw[words.starts[j] : words.ends[j]].decode() for j in range(words.first[i], words.first[i + 1])]
        assert got == plain_words(text)
    by_word = {}
    for start, end, h in zip(words.starts, words.ends, words.hashes()):
        assert by_word.setdefault(raw[start:end], h) == h
    assert len(set(by_word.values())) == len(by_word)


def plain_simhash(text):
    words = plain_words(text)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints(spark):
    texts = [*TEXTS, "a\x1fb c\x01d \x0ee f"]  # the last is made up: control characters that belong to words
    got = [r[0] % 2**64 for r in docs(spark, texts).orderBy("doc_id").select(simhash("text")).collect()]
    assert got == [plain_simhash(t) for t in texts]


def test_links_connect_all_near_fingerprints(spark):
    rnd = random.Random(4)
    prints = {rnd.getrandbits(64) for _ in range(40)}
    for p in list(prints):  # neighbours at 1 to 5 bits, all bits of a change in one byte now and then
        for bits in range(1, 6):
            places = rnd.sample(range(8) if bits == 3 else range(64), bits)
            prints.add(p ^ sum(1 << b for b in places))
    signed = [int(x) for x in np.array(sorted(prints), np.uint64).view(np.int64)]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for distance in (0, 2, 3):
        roots = {p: p for p in signed}

        def find(x, roots=roots):
            while roots[x] != x:
                x = roots[x]
            return x

        for a, b in [(r.a, r.b) for r in near_links(df, distance).collect()]:
            assert ((a ^ b) & (2**64 - 1)).bit_count() <= distance
            roots[find(a)] = find(b)
        for a in signed:
            for b in signed:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                    assert find(a) == find(b)


def test_groups_with_odd_rows(spark):
    found = near_duplicates(docs(spark, TEXTS)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 8, 10]
    assert near_duplicates(docs(spark, [])).count() == 0


def test_thresholds_meet_budgets(spark):
    rnd = random.Random(1)
    rows = [(g, rnd.getrandbits(63), rnd.randint(0, 9)) for g in ("a", "b", None) for _ in range(500)] + [("tie", 5, 1)] * 10
    df = spark.createDataFrame(rows, "group string, key long, amount long")
    budgets = {"a": 100.0, "b": 1e9, None: 0.0, "tie": 7.0}
    cuts = {r.group: r.cut for r in thresholds(df, spark.createDataFrame(list(budgets.items()), "group string, budget double")).collect()}
    taken = {g: sum(n for group, key, n in rows if group == g and key < cuts[g]) for g in budgets}
    assert abs(taken["a"] - 100) <= 5 and taken["b"] == sum(n for g, _, n in rows if g == "b") and taken[None] == 0 and taken["tie"] == 10


def test_targets_share_the_excess(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 100, None: 0}
    df = weighted_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.5, 2.0)
    got = {r.source: r.target for r in df.collect()}
    weights, left, want = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, 1.5 * sum(sizes.values()), {}
    while left > 1e-9:  # share, stop at twice the size, share the excess again
        open_ = [s for s in sizes if want.get(s, 0) < 2 * sizes[s]]
        total = sum(weights[s] for s in open_)
        shares = {s: min(left * weights[s] / total, 2 * sizes[s] - want.get(s, 0)) for s in open_}
        want = {s: want.get(s, 0) + shares.get(s, 0) for s in sizes}
        left -= sum(shares.values())
    assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes)


def test_mix_takes_the_target(spark):
    rnd = random.Random(2)
    texts = ["w " * rnd.randint(0, 40) for _ in range(600)] + [None]
    sources = [rnd.choice(["a", "b", "b", "b", None]) for _ in texts]
    df = docs(spark, texts, source=sources)
    mixed = mix_sources(df).cache()
    for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 40
    assert mixed.agg(F.max("copies")).first()[0] <= 2 and mixed.count() == len(texts)
    assert mixed.exceptAll(mix_sources(df)).count() == 0
    assert mix_sources(df.limit(0)).count() == 0
