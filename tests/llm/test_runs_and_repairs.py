"""Periodic runs, repaired conversations and groups of similar texts against brute force."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import conversations, jaccard
from meterflow.llm.conversations import plan_repairs, repair
from meterflow.llm.jaccard import similar_groups
from meterflow.llm.repetition import collapse_runs, find_runs

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_runs(words, least, times):
    found = []
    for period in range(1, len(words) // times + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)]
        for equal, places in itertools.groupby(range(len(same)), key=lambda i: same[i]):
            places = list(places)
            start, end = places[0], places[-1] + 1 + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, period))
            if equal and end - start >= max(least, times * period) and not smaller:
                found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating(rnd):
    words = []
    for _ in range(rnd.randint(0, 4)):
        part = [rnd.randrange(rnd.choice([1, 2, 3, 50])) for _ in range(rnd.randint(1, 20))]
        words += (part * rnd.randint(1, 6))[: rnd.randint(1, 90)]
    return words


@pytest.mark.parametrize("least, times", [(24, 3), (2, 3), (6, 4)])
def test_runs_are_all_found_once(least, times):
    rnd = random.Random(least)
    texts = [repeating(rnd) for _ in range(150)]
    first = np.cumsum([0, *map(len, texts)])
    names = np.array([w for words in texts for w in words], np.uint64)
    got = list(zip(*(column.tolist() for column in find_runs(names, first, least, times))))
    assert got == [(d, *run) for d, words in enumerate(texts) for run in plain_runs(words, least, times)]


def test_collapsed_texts(spark):
    rnd = random.Random(1)
    texts = [None, "", " \n", "Ab ab " * 12, "ab\tab\x0b" * 12, "é " * 30 + "end", "x" * 100_000, "w1 w2 " * 30_000]
    texts += [" ".join(map(str, repeating(rnd))) for _ in range(40)] * 2
    df = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, runs string, period int")
    for row in collapse_runs(df).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = plain_runs(words, 24, 3) if len(words) < 1000 else [(0, len(words), 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs and row.period == 7
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_runs(df.limit(0)).count() == 0


def cheapest_edits(turns):
    """The least (cost, letters) of all edits with up to two inserted turns in a row, each tried."""
    best = None
    for inserted in itertools.product(range(3), repeat=len(turns) + 1):
        for edits in itertools.product("DKR", repeat=len(turns)):
            if any(edit != "D" and fault in ("blank", "duplicate") for edit, (_, fault) in zip(edits, turns)):
                continue
            audit = "I" * inserted[0] + "".join(edit + "I" * n for edit, n in zip(edits, inserted[1:]))
            cost = 3 * sum(inserted) + sum({"D": 4, "K": 0, "R": 3}[e] + 3 * (e != "D" and fault is not None) for e, (_, fault) in zip(edits, turns))
            rows = iter(turns)
            roles = [{"I": "ua", "R": "ua", "K": initial, "D": ""}[e] for e in audit for initial in [next(rows)[0] if e != "I" else ""]]
            fits = any(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in itertools.product(*filter(None, roles)))
            if fits and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_edits_are_the_cheapest(monkeypatch):
    rnd = random.Random(7)
    faults = [None, None, None, "truncated", "blank", "duplicate"]
    for size in [0, 1, 2, 3] * 25:
        turns = [(rnd.choice("suauao"), rnd.choice(faults)) for _ in range(size)]
        results = []
        for block in (1, 500):
            monkeypatch.setattr(conversations, "BLOCK", block)
            plan = conversations._Plan()
            for initial, fault in turns:
                plan.add(None, initial, fault)
            results.append((plan.result()["cost"], plan.result()["audit"]))
        assert results == [cheapest_edits(turns)] * 2


def test_repaired_turns(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Rules."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 4, "assistant", "cut off"), (1, 5, "user", "Why? \n"),
        (2, 0, "assistant", "Hello."), (2, None, None, None), (None, 3, "user", "Alone."), (3, 1, "", " "), (4, 0, "user", "Q?"), (4, 1, "assistant", "A."),
    ]
    df = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    plans = plan_repairs(df).cache()
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (1, 0, 1, 1, 1, 10, "KKDKKI"),
        2: (0, 1, 0, 0, 1, 7, "DIK"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 0, "KK"),
    }
    turns = {}
    for r in repair(df, plans).orderBy("conv_id", "step").collect():
        turns.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    assert turns == {
        1: [(0, "system", "Rules."), (1, "user", "Hi!"), (4, "assistant", "cut off"), (5, "user", "Why? \n"), (None, "assistant", "")],
        2: [(None, "user", ""), (0, "assistant", "Hello.")],
        None: [(3, "user", "Alone."), (None, "assistant", "")],
        4: [(0, "user", "Q?"), (1, "assistant", "A.")],
    }
    assert plan_repairs(df.limit(0)).count() == 0 and repair(df.limit(0), plans.limit(0)).count() == 0


def plain_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for b, right in enumerate(sets):
        for a, left in enumerate(sets[:b]):
            if right and root[a] != root[b] and 100 * len(left & right) >= 80 * len(left | right):
                least, other = sorted((root[a], root[b]))
                root = [least if r == other else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def edited(rnd, texts):
    words = rnd.choice(texts).split()
    for _ in range(rnd.randint(0, 3)):
        if words:
            words[rnd.randrange(len(words))] = rnd.choice("abcdefgh")
    return " ".join(words[: rnd.choice([None, -1])])


@pytest.mark.parametrize("block, common", [(4096, 16), (5, 2)])
def test_similar_groups(spark, monkeypatch, block, common):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    monkeypatch.setattr(jaccard, "COMMON", common)
    rnd = random.Random(block)
    texts = ["one two", "ONE  two\n", "one two three", "w " * 40_000]
    for _ in range(250):
        template = " ".join(f"t{i}" for i in range(rnd.choice([20, 60])))
        fresh = " ".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.choice([1, 5, 6, 9, 30, 100])))
        texts.append(rnd.choice([edited(rnd, texts), edited(rnd, texts), f"{template} {rnd.random()}", fresh]))
    texts += [None, "", " \n", None]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n int, id int")
    got = sorted(tuple(r) for r in similar_groups(df).collect())
    want = plain_groups(texts)
    assert Counter(c for _, c in want).most_common(1)[0][1] > 5
    assert got == [(i, *group) for i, group in enumerate(want)]


def test_similar_groups_with_repeated_and_missing_keys(spark):
    long = " ".join(map(str, range(50)))
    rows = [(7, long), (7, long), (None, long + " x"), (None, "other words"), (3, "all different here"), (3, long + " y")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(tuple(r) for r in similar_groups(df).collect())
    assert got == Counter([(7, 46, 3), (7, 46, 3), (None, 47, 3), (None, 1, None), (3, 1, 3), (3, 47, 3)])
    assert similar_groups(df.limit(0)).count() == 0


def test_texts_of_unlike_size_need_no_signatures(spark, monkeypatch):
    """A passage that a short and a long text share does not bring their signatures together."""
    compared = F.when(F.col("a_.n") + F.col("b_.n") > 0, F.raise_error(F.lit("signatures were compared")).cast("boolean"))
    monkeypatch.setattr(jaccard, "_may_be_alike", lambda percent: compared)
    rows = []
    for i in range(20):
        passage = " ".join(f"p{i}w{j}" for j in range(20))
        rows += [(2 * i, passage), (2 * i + 1, passage + " " + " ".join(f"q{i}w{j}" for j in range(40)))]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(i, i) for i in range(40)]
