"""SimHash fingerprints and groups of documents whose fingerprints differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.graph import components
from meterflow.llm.words import SPACES, Words, runs, slice_texts, split_words
from meterflow.session import settle

BITS = 64
SEED = 42
#: An odd distance is searched with one of so many equal parts of the fingerprint left out.
PARTS = 4

_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[list(SPACES)] = 32


def _shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each run of ``length`` words joined by single spaces, and its text; shorter texts have one run."""
    kept = np.zeros(len(words.data) + 1, bool)
    kept[words.ends] = True  # one space after each word
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.starts] += 1
    change[words.ends] -= 1
    kept |= np.cumsum(change, dtype=np.int8).astype(bool)
    place = np.cumsum(kept) - kept
    spaced = _SPACED[np.append(words.data, np.uint8(32))]
    # Texts that touch share the space's place with the next text's first letter; no run crosses texts.
    joined = spaced[kept].tobytes()
    counts = np.diff(words.first)
    begin = runs(words.first, length)
    end = begin + length - 1
    short = np.flatnonzero((counts > 0) & (counts < length))
    begin, end = np.append(begin, words.first[short]), np.append(end, words.first[short + 1] - 1)
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], end[order]
    a, b = place[words.starts[begin]], place[words.ends[end] - 1] + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(a.tolist(), b.tolist())), np.uint64, len(a))
    return hashes, np.searchsorted(words.first, begin, side="right") - 1


def _majority(hashes: np.ndarray) -> int:
    """A bit is set if it is set in over half of the hashes."""
    ones = np.zeros(BITS, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        part = hashes[a : a + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: str | Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a long.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer words has
    one shingle, its whole sequence; a null, empty or blank text has fingerprint 0.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        out = []
        for part in slice_texts(texts):
            hashes, owner = _shingle_hashes(split_words(part), shingle)
            edges = np.searchsorted(owner, np.arange(len(part) + 1))
            out += [_majority(hashes[a:b]) if b > a else 0 for a, b in zip(edges, edges[1:])]
        return pa.array(out, pa.int64())

    return F.arrow_udf(fingerprints, "long")(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(positions: range, most: int, least: int = 0) -> list[int]:
    """Masks that flip from ``least`` to ``most`` of the given bits."""
    return [sum(1 << p for p in chosen) for n in range(least, most + 1) for chosen in combinations(positions, n)]


def _variants(prints: DataFrame, masks: list[tuple[int, int, bool]]) -> DataFrame:
    """Every fingerprint under every mask (bits to set, bits to flip, whether it is ``near``), one row each."""
    rows = ",".join(f"{_signed(fixed)} {_signed(flip)} {str(near).lower()}" for fixed, flip, near in masks)
    # Parsed from one literal, so that the plan stays short whatever the number of masks.
    parsed = F.transform(
        F.split(F.lit(rows), ","),
        lambda row: F.struct(
            F.split(row, " ")[0].cast("long").alias("fixed"),
            F.split(row, " ")[1].cast("long").alias("flip"),
            F.split(row, " ")[2].cast("boolean").alias("near"),
        ),
    )
    return prints.select("fingerprint", F.explode(parsed).alias("m")).select(
        "fingerprint", F.col("fingerprint").bitwiseOR(F.col("m.fixed")).bitwiseXOR(F.col("m.flip")).alias("variant"), "m.near"
    )


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``distance`` bits apart.

    Fingerprints meet in the middle. Each emits its variants within half the distance, and all that
    share a variant are linked to one of them, so a group of any size gives one link per member, not all
    pairs. For an even distance that is exact: two that share a variant differ by at most twice the half.

    For an odd distance ``2k + 1`` one side must flip ``k + 1`` bits, which are many variants. So first
    every fingerprint emits variants of up to ``k`` flips with one part of its bits left out in turn; two
    within the distance share one of these. Those that meet another emit the full set: ``k`` flips as
    the near side and ``k + 1`` flips, all in one half, as the far side. Each far or near one is linked to
    a near one of the same variant, which differs by at most ``2k + 1`` bits.
    """
    if not 0 <= distance <= 5:
        raise ValueError("distance must be from 0 to 5")
    half = distance // 2
    near = [(0, flip, True) for flip in _flips(range(BITS), half)]
    if distance % 2:
        width = BITS // PARTS
        rough = []
        for part in range(PARTS):
            left_out = range(part * width, (part + 1) * width)
            others = [p for p in range(BITS) if p not in left_out]
            rough += [(sum(1 << p for p in left_out), flip, True) for flip in _flips(others, half)]
        meeting = F.min("fingerprint").over(same := Window.partitionBy("variant")) < F.max("fingerprint").over(same)
        prints = settle(_variants(prints, rough).select("fingerprint", meeting.alias("meets")).where("meets").select("fingerprint").distinct())
        for side in (range(BITS // 2), range(BITS // 2, BITS)):
            near += [(0, flip, False) for flip in _flips(side, half + 1, half + 1)]
    centre = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return _variants(prints, near).select(F.col("fingerprint").alias("a"), centre.alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id") -> DataFrame:
    """Add ``fingerprint`` (long), ``component_id``, the least ``key`` reachable over near fingerprints, and ``component``.

    ``component`` is the group's least fingerprint, which tells groups apart even where keys repeat.

    Equal fingerprints are one node, so thousands of copies cost as much as one. Texts without words
    share fingerprint 0 and are linked like any other. A null key never names a component unless all its
    members' are null. Repeated rows stay. Input columns with the names of added ones are replaced.
    """
    docs = docs.withColumn("fingerprint", simhash("text", shingle))
    prints = settle(docs.groupBy("fingerprint").agg(F.min(key).alias("least")))
    roots = components(near_links(prints.select("fingerprint"), distance))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("least").alias("_component"))
    named = rooted.select(F.col("fingerprint").alias("_print"), "root").join(names, "root").withColumnRenamed("root", "_root")
    return (
        docs.join(named, F.col("fingerprint") == F.col("_print"), "left")
        .withColumns({"component_id": F.col("_component"), "component": F.col("_root")})
        .drop("_print", "_component", "_root")
    )
