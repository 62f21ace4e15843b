"""Language-model scores: word and word-pair statistics of a corpus, probed by every text."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.words import mix, slice_texts, split_words
from meterflow.session import settle

#: Stands for the end of a text, before and after its words.
END = np.uint64(0x5EED0FE4D)
#: The most frequent words, at most so many, are broadcast with their counts; filters and a join count the others.
FREQUENT_WORDS = 1 << 20
#: Word pairs, and words that are not frequent, are dealt by hash into blocks, each learned from about so many.
BLOCK_TOKENS = 1 << 18
#: Filters of about so many bytes are broadcast; larger ones are split and each part scans the texts.
FILTER_BYTES = 128 << 20
#: Bits of the filter for each key and level, and how many of them a probe tests.
BITS, PROBES = 8, 5
#: Weight of a word's own frequency against its frequency after the word before.
BACKOFF = 0.7


@dataclass
class Model:
    """``words``: a settled table of ``word`` (hash) and ``n``. Filters: settled tables of blocks.

    ``pair_filters`` hold the word pairs, ``word_filters`` the words that are not among the ``frequent``.
    Words fall into ``side`` classes and pairs into one part for each pair of classes, so that a part needs
    the words of two classes only.
    """

    words: DataFrame
    tokens: int
    types: int
    frequent: np.ndarray
    counts: np.ndarray
    side: int
    pair_filters: DataFrame
    pair_blocks: int
    word_filters: DataFrame
    word_blocks: int


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text's words, and where each text begins."""
    words = split_words(texts)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(len(words.first))


def _pairs(tokens: np.ndarray, side: int) -> np.ndarray:
    """Hash of each token with the one before it; an end stands before the first word of each text.

    Its remainder by ``side ** 2`` is the pair's part: the class of the word before, times ``side``, plus its own.
    """
    before, side = np.append(END, tokens[:-1]), np.uint64(side)
    both = mix(before * np.uint64(3) + tokens)
    return both if side == 1 else both - both % (side * side) + before % side * side + tokens % side


def _count(batch: pa.RecordBatch, keys: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys of a batch and how often each occurs."""
    return np.unique(np.concatenate([keys(_tokens(part)[0]) for part in slice_texts(batch.column("text"))]), return_counts=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, n = _count(batch, lambda tokens: tokens)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _deal(keys: np.ndarray, n: np.ndarray, blocks: int) -> pa.RecordBatch:
    """One row for each block, with all its keys, so that few rows are shuffled."""
    block = (keys % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    held, starts = np.unique(block[order], return_index=True)
    edges = pa.array(np.append(starts, len(keys)), pa.int32())
    lists = (pa.ListArray.from_arrays(edges, pa.array(x[order])) for x in (keys.view(np.int64), n.astype(np.int32)))
    return pa.RecordBatch.from_arrays([pa.array(held), *lists], ["block", "keys", "n"])


def _filters(rows: DataFrame, deal: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    dealt = rows.mapInArrow(lambda batches: map(deal, batches), "block long, keys array<long>, n array<int>")
    return settle(dealt.groupBy("block").applyInPandas(_build_filter, "block long, bits binary"))


def _places(keys: np.ndarray, level: np.ndarray | int, sizes: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits, within its block, that a key sets for a level."""
    first = mix(keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    second = (first >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield (((first + np.uint64(i) * second) & np.uint64(0xFFFFFFFF)) % np.asarray(sizes, np.uint64)).astype(np.int64)


def _build_filter(rows: pd.DataFrame) -> pd.DataFrame:
    """A Bloom filter that holds each key under the levels 1 to 1 + log2(count)."""
    keys, owner = np.unique(np.concatenate(rows["keys"].to_list()).view(np.uint64), return_inverse=True)
    levels = 1 + np.floor(np.log2(np.bincount(owner, np.concatenate(rows["n"].to_list())))).astype(np.int64)
    bits = np.zeros(BITS * int(levels.sum()), bool)
    for level in range(1, levels.max() + 1):
        for place in _places(keys[levels >= level], level, len(bits)):
            bits[place] = True
    return pd.DataFrame({"block": rows["block"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def _gather(filters: DataFrame, blocks: int) -> dict:
    """Filter blocks in one piece, with their sizes in bits and where they begin; absent ones have size 0."""
    rows = filters.toArrow()
    lengths = pa.compute.binary_length(rows.column("bits")).to_numpy()
    sizes, starts = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
    held = rows.column("block").to_numpy()
    sizes[held], starts[held] = lengths * 8, np.cumsum(lengths) - lengths
    return {"bits": b"".join(x.as_py() for x in rows.column("bits")), "sizes": sizes, "starts": starts}


def _probe(held: dict, keys: np.ndarray) -> np.ndarray:
    """About how often each key was counted, found by probing one level after another; 0 for absent ones."""
    bits, sizes, starts = np.frombuffer(held["bits"], np.uint8), held["sizes"], held["starts"]
    block = (keys % np.uint64(len(sizes))).astype(np.int64)
    seen = np.zeros(len(keys))
    at = np.flatnonzero(sizes[block] > 0)
    level = 1
    while len(at):
        inside = np.ones(len(at), bool)
        for bit in _places(keys[at], level, sizes[block[at]]):
            inside &= (bits[starts[block[at]] + (bit >> 3)] >> (bit & 7).astype(np.uint8)) & 1 == 1
        at = at[inside]
        seen[at] = 1 if level == 1 else 1.4 * 2 ** (level - 1)
        level += 1
    return seen


def learn(docs: DataFrame) -> Model:
    """Count the words and word pairs of all ``docs`` (``text``; null counts as empty).

    Counts of pairs, and of words that are not frequent, are also kept as powers of two in Bloom filters, in
    blocks of bounded size. An empty table gives a model that knows no word.
    """
    texts = docs.select("text")
    words = settle(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least, room = 0, FREQUENT_WORDS
    for level, n in sorted(words.groupBy(F.floor(F.log2("n"))).count().collect(), reverse=True):
        least, room = 1 << level, room - n
        if room < 0:
            least *= 2
            break
    frequent = words.where(F.col("n") >= least).toArrow()
    keys = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    # A key takes a byte for each level, so pairs take at most a byte for each token.
    rare_types = types - len(keys)
    side = max(1, math.ceil(math.sqrt(tokens / FILTER_BYTES)), math.ceil(2 * rare_types / FILTER_BYTES))
    pair_blocks = side**2 * max(1, math.ceil(tokens / BLOCK_TOKENS / side**2))
    word_blocks = side * max(1, math.ceil(rare_types / BLOCK_TOKENS / side))
    pair_filters = _filters(texts, lambda batch: _deal(*_count(batch, lambda tokens: _pairs(tokens, side)), pair_blocks))
    rare = words.where(F.col("n") < least)
    word_filters = _filters(rare, lambda batch: _deal(batch.column("word").to_numpy().view(np.uint64), batch.column("n").to_numpy(), word_blocks))
    counts = frequent.column("n").to_numpy()[order]
    return Model(words, tokens, types, keys[order], counts, side, pair_filters, pair_blocks, word_filters, word_blocks)


def _scorer(shared: Broadcast, first_part: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        frequent, counts = m["frequent"], np.append(m["counts"], 0)
        for batch in batches:
            done = 0
            for part in slice_texts(batch.column("text")):
                tokens, first = _tokens(part)
                place = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
                known = frequent[place] == tokens if len(frequent) else np.zeros(len(tokens), bool)
                n = np.where(known, counts[place], 0)
                seen = _probe(m["pairs"], _pairs(tokens, m["side"]))
                at = np.flatnonzero(seen)
                own, before = (np.where(known[x], n[x], _probe(m["words"], tokens[x])) for x in (at, at - 1))  # the last token is an end
                gain = np.zeros(len(tokens))
                after = np.minimum(seen[at] / np.maximum(before, 1), 1)
                gain[at] = np.log10(1 + (1 - BACKOFF) / BACKOFF * after * m["mass"] / (own + 1))
                total = lambda x: np.add.reduceat(x, first[:-1])
                rare = ~known if first_part else np.zeros(len(tokens), bool)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(total(rare.astype(np.int64)))), pa.int32()), pa.array(tokens[rare].view(np.int64))
                )
                columns = [pa.array(x) for x in (total(gain), np.diff(first), total(known.astype(np.int64)), total(np.log10(n + 1.0)))]
                names = ["gain", "n_tokens", "known", "base"]
                keys = batch.column("text_md5").slice(done, len(part))
                yield pa.RecordBatch.from_arrays([keys, *columns, lists], ["text_md5", *names, "rare"])
                done += len(part)

    return score


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Scores of each distinct text of ``docs``, by ``text_md5``; null counts as empty.

    ``n_tokens`` counts the words and one end, ``n_known`` those the model has seen. ``base_score`` is the sum
    of log10((c + 1) / (N + V + 1)), where c is a token's count, N all tokens and V the different ones.
    ``score`` is the log10 probability under the pair model: a word's own frequency mixed with its frequency
    after the word before. It is the score by own frequencies alone, which is exact, plus what each known pair
    gains; the gain takes the counts of pairs, and of words that are not frequent, as powers of two.

    Frequent words are counted by lookup in a broadcast table of bounded size, all others exactly by a join.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.md5(F.coalesce("text", F.lit(""))).alias("text_md5"), F.coalesce("text", F.lit("")).alias("text"))
    side, mass = model.side, model.tokens + model.types + 1
    scored = None
    for part in range(side**2):
        classes = F.pmod("block", F.lit(side)).isin(part // side, part % side)
        shared = context.broadcast(
            {
                "pairs": _gather(model.pair_filters.where(F.pmod("block", F.lit(side**2)) == part), model.pair_blocks),
                "words": _gather(model.word_filters.where(classes), model.word_blocks),
                "side": side, "frequent": model.frequent, "counts": model.counts, "mass": mass,
            }
        )
        kind = "text_md5 string, gain double, n_tokens long, known long, base double, rare array<long>"
        found = texts.mapInArrow(_scorer(shared, part == 0), kind).withColumn("part", F.lit(part))
        scored = found if scored is None else scored.union(found)
    scored = settle(scored.dropDuplicates(["text_md5", "part"]))
    rare = (
        scored.where("part = 0")
        .select("text_md5", F.explode("rare").alias("word"))
        .join(model.words, "word")
        .groupBy("text_md5")
        .agg(F.sum(F.log10(F.col("n") + 1.0)).alias("rare_base"), F.count("*").alias("rare_known"))
    )
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * math.log10(mass)
    return (
        scored.groupBy("text_md5")
        .agg(F.sum("gain").alias("gain"), *(F.first(c).alias(c) for c in ("n_tokens", "known", "base")))
        .join(rare, "text_md5", "left")
        .select(
            "text_md5",
            "n_tokens",
            (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            base.alias("base_score"),
            (base + F.col("n_tokens") * math.log10(BACKOFF) + F.col("gain")).alias("score"),
        )
    )
