"""Language identification by word, with spans of mixed-language texts."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.words import mix, slice_texts

#: First code points of the scripts told apart; each reaches to the next.
SCRIPTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai and lao": 0x0E00, "tibetan and burmese": 0x0F00, "georgian": 0x10A0, "hangul jamo": 0x1100,
    "ethiopic and others": 0x1200, "latin and greek extended": 0x1E00, "symbols": 0x2000, "kana": 0x3040,
    "han": 0x3100, "yi and others": 0xA000, "hangul": 0xAC00, "others": 0xD7B0,
}
#: Three-letter sequences are hashed to so many buckets.
BUCKETS = 1 << 16
#: A language is a candidate for a word if at least this share of its training words is in the word's script.
SCRIPT_SHARE = 0.01
#: What a change of language costs, as a natural logarithm of a likelihood ratio.
SWITCH = 12.0
UNKNOWN = "und"


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: whether it is a letter, and its lower case."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    lower = np.arange(0x110000, dtype=np.uint32)
    for c in range(SCRIPTS["hebrew"]):
        if len(chr(c).lower()) == 1:
            lower[c] = ord(chr(c).lower())
    return letter, lower


def _features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Buckets of all letter triples, where each word begins in them, the words' scripts, starts, ends and first word of each text."""
    letter, lower = _letters()
    strings = [t or "" for t in texts.to_pylist()]
    points = np.frombuffer(("\n" + "\n".join(strings) + "\n").encode("utf-32-le"), np.uint32)
    begins = np.cumsum([1, *(len(t) + 1 for t in strings)])
    is_letter = letter[points]
    code = np.where(is_letter, lower[points], 0).astype(np.uint64)
    starts = np.flatnonzero(is_letter[1:] & ~is_letter[:-1]) + 1
    ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
    at = np.flatnonzero(is_letter)
    buckets = mix((code[at - 1] << np.uint64(42)) | (code[at] << np.uint64(21)) | code[at + 1]) >> np.uint64(48)
    lengths = ends - starts
    script = np.searchsorted(list(SCRIPTS.values()), points[starts], "right") - 1
    first = np.searchsorted(starts, begins)
    return buckets.astype(np.int64), np.cumsum(lengths) - lengths, script, starts, ends, first, begins


def _best_path(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The most likely language of each word, where a change costs ``SWITCH``; all texts advance together."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    come_from = np.empty(scores.shape, np.uint8 if scores.shape[1] < 256 else np.uint16)
    total = np.zeros((len(lengths), scores.shape[1]))
    same = np.arange(scores.shape[1])
    for step, n in enumerate(active):
        before = total[:n]
        best = before.argmax(axis=1)[:, None]
        changed = np.take_along_axis(before, best, 1) - SWITCH
        at = begins[:n] + step
        come_from[at] = np.where(changed > before, best, same)
        total[:n] = np.maximum(before, changed) + scores[at]
    label = total.argmax(axis=1)
    path = np.empty(len(scores), np.int64)
    for step in range(len(active) - 1, -1, -1):
        at = begins[: active[step]] + step
        path[at] = label[: active[step]]
        label[: active[step]] = come_from[at, path[at]]
    return path


def learn_languages(docs: DataFrame, sample: int = 20_000) -> dict:
    """A model from the ``text`` of documents with a ``lang``, drawn by hash to about ``sample`` of each language.

    A language with fewer documents gives them all, so a rare one is learned however large the table is.

    It holds the frequencies of letter triples and scripts of each language: at most 65,536 numbers each.
    Rows with a null ``lang`` or ``text`` are ignored. Without any labelled row the model knows no language.
    """
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    shares = docs.groupBy("lang").agg((F.lit(sample) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    picked = docs.join(F.broadcast(shares), "lang").where(drawn).select("lang", "text")

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in set(names):
                for part in slice_texts(batch.column("text").filter(pa.array(names == name))):
                    buckets, _, script, *_ = _features(part)
                    seen = np.concatenate([np.bincount(buckets, minlength=BUCKETS), np.bincount(script, minlength=len(SCRIPTS))])
                    sums[name] = sums.get(name, 0) + seen
        for name, seen in sums.items():
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(seen[at])], ["lang", "bucket", "n"])

    counts = picked.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(names)))
    table[counts["bucket"], np.searchsorted(names, counts["lang"])] = counts["n"]
    triples, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    return {
        "names": names,
        "triples": np.log(triples / triples.sum(axis=0)).astype(np.float32),
        "scripts": scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1),
    }


def identify_language(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``lang_pred``, its ``lang_score`` and ``lang_spans`` to each document, from its ``text`` alone.

    Each word's script leaves some languages as candidates; letter triples score them; the most likely
    sequence of languages, with a penalty for each change, labels the words. Spans (``lang``, ``start``,
    ``end`` in code points, end exclusive) join words of one language. The prediction is the language with
    most letters and the score its share of all letters, from 0 to 1. Texts that are null or have no
    letters get ``und``, score 0 and no spans; so does every text if the model knows no language. A text
    in a script that no known language uses still gets a known one. Input columns with the names of added
    ones are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def label(part: pa.Array) -> pa.Array:
        names, triples, scripts = (model.value[k] for k in ("names", "triples", "scripts"))
        buckets, begin, script, starts, ends, first, begins = _features(part)
        if not names or not len(starts):
            starts = ends = np.empty(0, np.int64)
            first, path = np.zeros(len(part) + 1, np.int64), starts
        else:
            scores = np.add.reduceat(triples[buckets], begin, axis=0)
            candidate = scripts[script] | ~scripts[script].any(axis=1)[:, None]
            path = _best_path(np.where(candidate, scores, scores.min(axis=1)[:, None] - SWITCH), first)
        owner = np.repeat(np.arange(len(part)), np.diff(first))
        width = max(len(names), 1)
        letters = np.bincount(owner * width + path, ends - starts, len(part) * width).reshape(-1, width)
        total = letters.sum(axis=1)
        best = np.where(total > 0, letters.argmax(axis=1), len(names))
        opens = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])) if len(path) else [])
        closes = np.append(opens[1:], len(path))[: len(opens)] - 1
        known = pa.array([*names, UNKNOWN], pa.string())
        spans = pa.StructArray.from_arrays(
            [known.take(pa.array(path[opens])), pa.array(starts[opens] - begins[owner[opens]]), pa.array(ends[closes] - begins[owner[opens]])],
            ["lang", "start", "end"],
        )
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[opens], np.arange(len(part) + 1)), pa.int32()), spans)
        score = letters.max(axis=1) / np.maximum(total, 1)
        return pa.StructArray.from_arrays([known.take(pa.array(best)), pa.array(score), lists], ["lang", "score", "spans"])

    kind = "struct<lang:string,score:double,spans:array<struct<lang:string,start:bigint,end:bigint>>>"
    label_all = F.arrow_udf(lambda texts: pa.concat_arrays([label(part) for part in slice_texts(texts)]), kind)
    found: Column = F.col("_found")
    return (
        docs.withColumn("_found", label_all("text"))
        .withColumns({"lang_pred": found["lang"], "lang_score": found["score"], "lang_spans": found["spans"]})
        .drop("_found")
    )
