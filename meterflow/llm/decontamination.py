"""Benchmark decontamination: find test items in training texts, a few changed words included."""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.support import WORD
from meterflow.llm.words import Words, mix, slice_texts, split_words
from meterflow.session import settle

#: Word positions that a seed compares. Any 10 words with 2 changed, 9 or 8 with 1, contain a hit of one of them.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 5, 6), (0, 1, 4, 6, 7))
SPAN = 8
#: Shorter items are too common to tell a leak and never match; a warning counts them.
SHORTEST = 5
#: Words of an overlap that must agree in place to the given share; shorter items are compared whole.
WINDOW = 13
#: Words of test items that one pass over the training texts looks for, which bounds what is broadcast.
BLOCK_WORDS = 2_000_000
_FILTER_BITS = 24


def _seed_keys(words: Words, hashes: np.ndarray, mask: tuple[int, ...], kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which the mask fits into the text, and the hash of the words it selects there."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.arange(len(hashes)) + mask[-1] < ends)
    key = np.full(len(at), kind, np.uint64)
    for offset in mask:
        key = key * np.uint64(0x100000001B3) + hashes[at + offset]
    return at, mix(key)


def _index(items: pa.Array) -> dict:
    """Seed hashes of the test items, sorted, with their positions."""
    words = split_words(items)
    hashes, counts, owner = words.hashes(), np.diff(words.first), words.owner()
    keys, places = [], []
    shorts = sorted({int(n) for n in counts if SHORTEST <= n < SPAN})
    # One word of a short item may differ, so each mask leaves one out; the last also fits one word later.
    short_masks = [(n, tuple(p for p in range(n) if p != out)) for n in shorts for out in range(1, n)]
    masks = [*MASKS, *(mask for _, mask in short_masks)]
    for kind, mask in enumerate(masks):
        at, key = _seed_keys(words, hashes, mask, kind)
        wanted = counts[owner[at]] >= SPAN if kind < len(MASKS) else counts[owner[at]] == short_masks[kind - len(MASKS)][0]
        keys.append(key[wanted])
        places.append(at[wanted])
    keys, places = np.concatenate(keys), np.concatenate(places)
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
    return {"keys": keys[order], "places": places[order], "hashes": hashes, "first": words.first, "owner": owner, "masks": masks, "seen": np.packbits(seen)}


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for each ``i``, ``counts[i]`` values long, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts)


def _search(texts: pa.Array, index: dict, seen: np.ndarray, share: float) -> tuple[np.ndarray, ...]:
    """Text, item, first and last word of the overlap, and agreeing words, one entry for each text and item."""
    words = split_words(texts)
    hashes, owner = words.hashes(), words.owner()
    offsets, text_of, item_of = [], [], []
    for kind, mask in enumerate(index["masks"]):
        at, key = _seed_keys(words, hashes, mask, kind)
        hit = np.flatnonzero(seen[key >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(index["keys"], key[hit], "left")
        counts = np.searchsorted(index["keys"], key[hit], "right") - low
        places = index["places"][_expand(low, counts)]
        at = np.repeat(at[hit], counts)
        item = index["owner"][places]
        text_of.append(owner[at])
        item_of.append(item)
        offsets.append(at - (places - index["first"][item]))  # where the item would begin in the text
    found = np.unique(np.stack([np.concatenate(text_of), np.concatenate(item_of), np.concatenate(offsets)]), axis=1)
    text, item, begin = found
    lengths = np.diff(index["first"])[item]
    place = _expand(begin, lengths)
    inside = (place >= np.repeat(words.first[text], lengths)) & (place < np.repeat(words.first[text + 1], lengths))
    theirs = index["hashes"][_expand(index["first"][item], lengths)]
    same = np.zeros(len(place), bool)
    same[inside] = hashes[place[inside]] == theirs[inside]
    total = np.concatenate([[0], np.cumsum(same)])
    ends = np.cumsum(lengths)
    window = np.minimum(lengths, WINDOW)
    first_windows = _expand(ends - lengths, lengths - window + 1)
    which = np.repeat(np.arange(len(lengths)), lengths - window + 1)
    good = total[first_windows + window[which]] - total[first_windows] >= np.ceil(share * window[which] - 1e-9)
    which, first_windows = which[good], first_windows[good]
    kept, first_good = np.unique(which, return_index=True)
    last_good = np.append(first_good[1:], len(which))[: len(kept)] - 1
    shift = begin[kept] - words.first[text[kept]] - (ends - lengths)[kept]
    start, stop = first_windows[first_good] + shift, first_windows[last_good] + window[kept] + shift
    start, stop = np.maximum(start, 0), np.minimum(stop, np.diff(words.first)[text[kept]])
    agree = total[ends[kept]] - total[(ends - lengths)[kept]]
    order = np.lexsort((start, -agree, item[kept], text[kept]))
    text, item = text[kept][order], item[kept][order]
    best = np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1])) if len(order) else np.empty(0, bool)
    return text[best], item[best], start[order][best], stop[order][best], agree[order][best]


def _finder(index: Broadcast, names: pa.Array, share: float) -> Callable[[pa.Array], pa.Array]:
    def find(texts: pa.Array) -> pa.Array:
        seen = np.unpackbits(index.value["seen"]).astype(bool)
        out, done = [[np.empty(0, np.int64)] * 5], 0
        for part in slice_texts(texts):
            text, *rest = _search(part, index.value, seen, share)
            out.append([text + done, *rest])
            done += len(part)
        text, item, *numbers = (np.concatenate(x) for x in zip(*out))
        columns = [*numbers, np.diff(index.value["first"])[item]]
        rows = pa.StructArray.from_arrays(
            [names.take(pa.array(item)), *(pa.array(x, pa.int64()) for x in columns)],
            ["item", "start_word", "end_word", "matched_words", "item_words"],
        )
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), rows)

    return find


def _finders(items: DataFrame, key: str, share: float) -> Iterator[Column]:
    """For each block of test items, a column with the items found in ``text``: an array of structs."""
    items = settle(items.where(F.col("text").isNotNull()).groupBy("text").agg(F.min(key).alias("item")).withColumn("n", F.regexp_count("text", F.lit(WORD))))
    total, short = items.agg(F.sum("n"), F.count_if(F.col("n").between(1, SHORTEST - 1))).first()
    if short:
        warnings.warn(f"{short} test items of fewer than {SHORTEST} words are not searched for", stacklevel=2)
    blocks = math.ceil((total or 0) / BLOCK_WORDS)
    kind = items.schema["item"].dataType.simpleString()
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item", "text").toArrow()
        names = part.column("item").combine_chunks()
        index = items.sparkSession.sparkContext.broadcast(_index(part.column("text").combine_chunks()))

        fields = f"item:{kind},start_word:bigint,end_word:bigint,matched_words:bigint,item_words:bigint"
        yield F.arrow_udf(_finder(index, names, share), f"array<struct<{fields}>>")("text")


def benchmark_overlaps(docs: DataFrame, items: DataFrame, key: str = "item_id", share: float = 0.8) -> DataFrame:
    """One row for each document and test item found in it, with the document's other columns.

    Adds ``item`` (the item's ``key``), ``start_word`` and ``end_word`` (the overlap's place in the text,
    end exclusive), ``matched_words`` (words of the item that agree in place) and ``item_words``. An item is
    found if 13 of its words in a row (a shorter item: all) agree in place with the text to the ``share``.

    Seeds hash the words under fixed masks that ignore some positions; equal hashes of an item and a text
    mark where to compare. Test items are the query set: they are broadcast in blocks of bounded size, and
    each block scans the documents once. Null and empty texts and items match nothing, nor do items of
    fewer than five words, which a warning counts. Of test items with equal texts the least key is reported. Repeated documents
    are each reported. Input columns with the names of added ones are replaced.
    """
    added = ["item", "start_word", "end_word", "matched_words", "item_words"]
    kind = items.schema[key].dataType
    found = None
    for finder in _finders(items, key, share):
        rows = docs.withColumn("_found", F.explode(finder)).withColumns({name: F.col(f"_found.{name}") for name in added}).drop("_found")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        empty = {name: F.lit(None).cast(kind if name == "item" else "long") for name in added}
        return docs.withColumns(empty).where(F.lit(False))
    return found


def decontaminate(docs: DataFrame, items: DataFrame, key: str = "item_id", share: float = 0.8) -> DataFrame:
    """The documents in which ``benchmark_overlaps`` finds no test item, unchanged; null texts stay."""
    for block, finder in enumerate(_finders(items, key, share)):
        docs = (settle(docs) if block else docs).withColumn("_found", finder).where(F.size("_found") == 0).drop("_found")
    return docs
