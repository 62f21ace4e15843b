"""Operators that read what a text says: leaks, languages, personal data, scores, URLs, signatures and tokens."""

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterflow.llm import scoring
from meterflow.llm.decontamination import benchmark_overlaps, decontaminate
from meterflow.llm.language import identify_language, learn_languages
from meterflow.llm.pii import find_personal_data, redact
from meterflow.llm.quality import resample
from meterflow.llm.spotsigs import fingerprint, similar_texts, spot_signatures
from meterflow.llm.tokens import PATTERN, apply_edits, count_tokens, read_ranks
from meterflow.llm.urls import judge_urls

ODD = [None, "", " \n\t", "x" * 50_000, "1234 !!"]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, item string")


def words(rnd, n, vocabulary=2000):
    return [f"w{rnd.randrange(vocabulary)}" for _ in range(n)]


def test_leaks_with_changed_words(spark):
    rnd = random.Random(3)
    items = [words(rnd, n) for n in (5, 7, 8, 10, 13, 20, 40)]
    texts, want = [], set()
    for i, item in enumerate(items):
        changed = list(item)
        for place in rnd.sample(range(min(len(item), 13)), len(item[:13]) // 5 if len(item) > 7 else 0):
            changed[place] = "other"
        want |= {(len(texts), i), (len(texts) + 1, i)}
        texts += [" ".join(words(rnd, 30) + item).upper(), " ".join(changed + words(rnd, 30))]
    clean = [" ".join(words(rnd, 200)), " ".join(items[6][:8] + words(rnd, 30)), *ODD]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "w1")], "item_id long, text string")
    df = docs(spark, texts + clean)
    found = benchmark_overlaps(df, bench).collect()
    assert {(r.doc_id, r["item"]) for r in found} == want and len(found) == len(want)
    place = next(r for r in found if r.doc_id == 12)
    assert (place.start_word, place.end_word, place.matched_words, place.item_words) == (30, 70, 40, 40)
    assert sorted(r.doc_id for r in decontaminate(df, bench).collect()) == list(range(len(texts), len(texts + clean)))
    assert benchmark_overlaps(df, bench.limit(0)).count() == 0 and benchmark_overlaps(df.limit(0), bench).count() == 0


def test_leaks_of_short_items_with_a_changed_word(spark):
    items = [[f"i{n}w{k}" for k in range(n)] for n in (5, 6, 7)]
    texts = [" ".join([*lead, *item[:k], "other", *item[k + 1 :]]) for item in items for k in range(len(item)) for lead in ([], ["before"])]
    cut = [" ".join(items[0][1:]), " ".join(items[0][:-1])]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, "only three words")], "item_id long, text string")
    with pytest.warns(UserWarning, match="1 test items of fewer than 5 words"):
        found = benchmark_overlaps(docs(spark, [*texts, *cut, "i5w0 other i5w2 other i5w4"]), bench).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts + cut)))
    assert {(r.start_word, r.end_word) for r in found if r.doc_id >= len(texts)} == {(0, 4)}


def test_languages_of_mixed_texts(spark):
    rnd = random.Random(5)
    sounds = {"aa": "the ing tion ough", "bb": "sch ung keit über", "cc": "ство ния ова при"}
    say = lambda lang, n: " ".join("".join(rnd.choices(sounds[lang].split(), k=2)) for _ in range(n))
    train = spark.createDataFrame([(lang, say(lang, 50)) for lang in sounds for _ in range(20)] + [(None, "zz"), ("aa", None)], "lang string, text string")
    left, right = say("aa", 30), say("bb", 40)
    asked = docs(spark, [say("aa", 9), say("cc", 3), f"{left}. {right}", *ODD])
    got = identify_language(asked, learn_languages(train)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "cc", "bb", "und", "und", "und", got[6].lang_pred, "und"] and got[6].lang_pred in sounds
    assert [tuple(s) for s in got[2].lang_spans] == [("aa", 0, len(left)), ("bb", len(left) + 2, len(left) + 2 + len(right))]
    assert all(0 <= r.lang_score <= 1 for r in got)
    assert {r.lang_pred for r in identify_language(asked, learn_languages(train.limit(0))).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [("common", f"the thing {i}") for i in range(2000)] + [("rare", f"ství {i}") for i in range(3)]
    assert learn_languages(spark.createDataFrame(rows, "lang string, text string"), sample=20)["names"] == ["common", "rare"]


def test_personal_data_in_odd_places(spark):
    # All addresses and numbers are made up for the test.
    cases = {
        "mail a.b+c@x-y.example.org, ok": ["email:5:26"],
        "a@b.c_d@e.f": ["email:0:5", "email:5:11"],
        "é\U0001f600 10.0.0.255 and 10.0.0.256 1.2.3.4.5": ["ip:3:13", "ip:29:36"],
        "4111 1111 1111 1111 4111-1111-1111-1112": [],
        "pay 4111 1111 1111 1111.": ["card:4:23"],
        "call +1 (555) 010-9999 now +12 3": ["phone:5:22"],
        "a" * 50_000 + "1" * 50_000 + "@" + "." * 1000: [],
    }
    found = find_personal_data(docs(spark, [*cases, *ODD])).withColumn("safe", redact()).orderBy("doc_id").collect()
    listed = [[f"{s.kind}:{s.start}:{s.end}" for s in r.seed_spans] for r in found]
    assert listed == [*cases.values(), *([] for _ in ODD)]
    assert found[0].safe == "mail <email>, ok" and found[-5].safe is None


def test_contexts_reveal_unseen_identifiers(spark):
    # Made-up contact lines; one number lacks its country code.
    known = [f"{i} please call us at +1 555 010 {1000 + i} today" for i in range(12)]
    df = docs(spark, [*known, "7 please call us at 555 010 9999 today", "built 555 010 7777 bricks"])
    found = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in find_personal_data(df).collect()}
    assert found[12] == [("phone", 20)] and found[13] == [] and all(found[i] for i in range(12))


def test_found_identifiers_reveal_further_contexts(spark):
    # Made-up contact lines. Only the first phrase has exact numbers; the second shares numbers with it.
    exact = [f"{i} please call us at +1 555 010 {1000 + i} today" for i in range(12)]
    shared = [f"{i} {phrase} 555 020 {2000 + i} today" for i in range(12) for phrase in ("please call us at", "ring the office")]
    df = docs(spark, [*exact, *shared, "9 ring the office 555 030 3000 today", "9 built the wall 555 020 2001 bricks"])
    found = [[(s.kind, s.start) for s in r.spans] for r in find_personal_data(df).orderBy("doc_id").collect()]
    assert all(len(spans) == 1 for spans in found[:-1]) and found[-2] == [("phone", 18)] and found[-1] == []


def test_thousands_of_addresses_in_a_text(spark):
    # Made-up addresses, exact and without a domain's end.
    parts = [f"user{i}@example.org" if i % 4 else f"user{i}@intranet" for i in range(20_000)]
    text, want, at = " write to ".join(parts), [], 0
    for i, part in enumerate(parts):
        want += [(at, at + len(part))] if i % 4 else []
        at += len(part) + len(" write to ")
    row = find_personal_data(docs(spark, [text])).withColumn("safe", redact(spans="seed_spans")).first()
    assert [(s.start, s.end) for s in row.seed_spans] == want
    assert row.safe == re.sub(r"\S+@example.org", "<email>", text)
    assert len(row.spans) == 20_000 - 1  # the first has no words before it


def test_doubtful_contexts_reveal_nothing(spark):
    # Made-up numbers; half of them fail the card check, and those stand after two phrases.
    def number(i, valid):
        body = f"4000{i:011d}"
        total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(body))
        return f"{body}{(-total + (not valid)) % 10}"

    rows = [(f"{i} {phrase} {number(i if valid else 50 + i % 10, valid)} today", valid) for i in range(40) for phrase, valid in [(("see order", "the parcel")[i // 10 % 2], i < 20)]]
    found = find_personal_data(docs(spark, [text for text, _ in rows])).orderBy("doc_id").collect()
    assert [len(r.seed_spans) for r in found] == [int(valid) for _, valid in rows]
    assert [r.spans for r in found] == [r.seed_spans for r in found]


@pytest.mark.parametrize("frequent", [1 << 20, 3])
def test_scores_match_counts(spark, monkeypatch, frequent):
    """With few frequent words most counts come from the join, with the same result."""
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", frequent)
    rnd = random.Random(6)
    train = [" ".join(words(rnd, rnd.randint(0, 60), 40)) for _ in range(80)] + [None]
    asked = [*train[:5], "never seen", *ODD]
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), None])
    total, types = sum(counts.values()), len(counts)
    keyed = docs(spark, asked).withColumn("text_md5", F.md5(F.coalesce("text", F.lit(""))))
    model = scoring.learn(docs(spark, train))
    got = {r.doc_id: r for r in keyed.join(scoring.score_texts(keyed, model), "text_md5").collect()}
    for i, text in enumerate(asked):
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in tokens)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
    assert scoring.score_texts(docs(spark, asked), scoring.learn(docs(spark, []))).count() == len(set(asked) - {None})


@pytest.mark.parametrize("filter_bytes", [128 << 20, 600])
def test_scores_do_not_depend_on_how_words_are_counted(spark, monkeypatch, filter_bytes):
    """Words that are not frequent keep their own counts, as powers of two, also where the filters are split."""
    rnd = random.Random(11)
    draw = lambda n: [f"w{int(rnd.paretovariate(0.7))}" for _ in range(n)]
    train = docs(spark, [" ".join(draw(40)) for _ in range(60)])
    asked = docs(spark, [" ".join(draw(30)) for _ in range(20)] + ["never seen in any text"])
    monkeypatch.setattr(scoring, "FILTER_BYTES", filter_bytes)
    found = []
    for frequent in (1 << 20, 3):
        monkeypatch.setattr(scoring, "FREQUENT_WORDS", frequent)
        found.append({r.text_md5: r for r in scoring.score_texts(asked, scoring.learn(train)).collect()})
    exact, rounded = found
    assert all(abs(r.score - rounded[key].score) <= 0.03 * r.n_tokens for key, r in exact.items())


def test_resampling_prefers_texts_like_the_good_ones(spark):
    rnd = random.Random(7)
    texts = [" ".join(("g" if i % 2 else "b") + w for w in words(rnd, 50, 30)) for i in range(200)] + ODD
    good = spark.createDataFrame([(i,) for i in range(1, 100, 2)] + [(None,)], "doc_id long")
    got = resample(docs(spark, texts), good, keep=0.5).collect()
    assert sum(r.selected for r in got) == round(len(texts) / 2)
    assert sum(r.selected for r in got if r.doc_id < 200 and r.doc_id % 2) >= 95
    assert resample(docs(spark, []), good).count() == 0


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de", "block"), ("a.b", "/", "block"), ("a.b", "/", "allow")]
    cases = {
        "http://EXAMPLE.net/en/1?x": ("example.net/en/", "allow"), "https://x.example.net/fr/": ("net/", "block"), "http://net/": ("net/", "block"),
        "http://fishnet/": (None, "allow"), "http://example.com/dev": ("example.com/de", "block"), "http://example.net?/en/": (None, "allow"),
        "x://a.b/": ("a.b/", "block"), "a.b/": (None, "allow"), "": (None, "allow"), None: (None, "allow"), "://": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases] * 2, "url string, rule string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == 2 * len(cases) and all((r.rule, r.verdict) == cases[r.url] for r in got)


def test_similar_texts_equal_brute_force(spark):
    rnd = random.Random(8)
    base = [[rnd.choice(["the", "of", *words(rnd, 3)]) for _ in range(120)] for _ in range(15)]
    texts = [" ".join(t) for t in base]
    for t in base:
        for changes in (1, 4, 12):
            t = list(t)
            for place in rnd.sample(range(len(t)), changes):
                t[place] = "changed"
            texts.append(" ".join(t))
    df = docs(spark, [*texts, texts[0], *ODD])
    sets = {r.f: set(r.s) for r in df.select(spot_signatures("text").alias("s")).select("s", fingerprint("s").alias("f")).collect()}
    near = lambda a, b: len(a & b) / len(a | b)
    want = {(a, b) for a in sets for b in sets if near(sets[a], sets[b]) >= 0.8}
    assert {(r.query, r.match) for r in similar_texts(df, df, 0.8).collect()} == want and len(want) > len(sets)


def test_edited_counts_equal_a_fresh_count(spark):
    import regex

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rnd = random.Random(9)
    pieces = ["word", " ", "  ", "\n", "\n\n", "'s", "12", "é", "!?", "\t", "Longer", " a"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(0, 3000))) for _ in range(60)] + ODD
    edits = []
    for text in texts:
        places = sorted(rnd.sample(range(len(text or "") + 1), min(6, len(text or "") + 1)))
        edits.append([(a, b, "".join(rnd.choices(pieces, k=rnd.randint(0, 5)))) for a, b in zip(places[::2], places[1::2])] or None)
    df = spark.createDataFrame([(i, t, e) for i, (t, e) in enumerate(zip(texts, edits))], "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    edited = apply_edits(count_tokens(df, ranks), ranks).cache()
    fresh = count_tokens(edited.select("doc_id", "text"), ranks).select("doc_id", F.col("n_tokens").alias("fresh"))
    rows = edited.join(fresh, "doc_id").collect()
    assert all(r.n_tokens == r.fresh for r in rows)
    for r in rows:
        text = texts[r.doc_id] or ""
        for start, end, new in reversed(edits[r.doc_id] or []):
            text = text[:start] + new + text[end:]
        assert (r.text or "") == text and "".join(regex.findall(PATTERN, text)) == re.sub(r"\A\Z", "", text)
