"""Groups of texts that share most of their word shingles, found exactly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.graph import components
from meterflow.llm.support import small
from meterflow.llm.words import mix, runs, slice_texts, split_words
from meterflow.session import settle

#: Shingles are counted by this many bits of their hash, so the counts have one size whatever the corpus.
COUNTER_BITS = 22
#: A task reports the counters that reach this; the others count as rare.
COMMON = 16
#: Texts of a group that one task holds; larger groups are cut into blocks of as many.
BLOCK = 4096
#: Children of a tree's node, and bytes of bitmaps that are compared at once.
FAN_OUT, STEP_BYTES = 8, 1 << 24
#: A bitmap has 2**6 to 2**18 bits; in larger sets more tokens share a bit.
SIGNATURE_BITS = 6, 18
_HASH_BITS = 56
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every shingle; a text of fewer words has one, its whole sequence."""
    words = split_words(texts)
    hashes, counts = words.hashes(), np.diff(words.first)
    begin = runs(words.first, length)
    keys = np.full(len(begin), length, np.uint64)
    for offset in range(length):
        keys = mix(keys * _BASE + hashes[begin + offset])
    short = np.flatnonzero((counts > 0) & (counts < length))
    rest = counts[short].astype(np.uint64)
    for offset in range(length):
        more = counts[short] > offset
        rest[more] = mix(rest[more] * _BASE + hashes[words.first[short[more]] + offset])
    owner = np.searchsorted(words.first, begin, side="right") - 1
    return np.append(keys, rest) >> np.uint64(64 - _HASH_BITS), np.append(owner, short)


def _common(docs: DataFrame, length: int) -> Broadcast:
    """For each value of a shingle hash's first bits how common it is, from 0 (rare), on a log scale."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for part in slice_texts(batch.column(0)):
                keys, _ = _shingles(part, length)
                seen += np.bincount(keys >> np.uint64(_HASH_BITS - COUNTER_BITS), minlength=len(seen)).astype(np.uint32)
        often = np.flatnonzero(seen >= COMMON)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(seen[often].astype(np.int64))], ["counter", "n"])

    levels = np.zeros(1 << COUNTER_BITS, np.uint8)
    totals = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.ceil(F.log2(F.sum("n"))).alias("level"))
    found = totals.toArrow()
    levels[found["counter"].to_numpy()] = found["level"].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(levels)


def _set(text: str, length: int, common: Broadcast, percent: int | None = None) -> Column:
    """A text's shingle set: its size ``n``, an ``id`` that equal sets share, and ``tokens``, rare ones first.

    With ``percent``, only those tokens are given of which two sets as alike as that share one, and a
    ``signature``: a bitmap of all tokens with a power of two of bits, about four times as many as tokens.
    """

    def solve(texts: pa.Array) -> pa.Array:
        ids, sizes, kept, tokens, signatures = [], [], [], [], []
        for part in slice_texts(texts):
            keys, owner = _shingles(part, length)
            level = common.value[keys >> np.uint64(_HASH_BITS - COUNTER_BITS)].astype(np.uint64)
            keys |= level << np.uint64(_HASH_BITS)
            order = np.lexsort((keys, owner))
            keys, owner = keys[order], owner[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            keys, owner = keys[new], owner[new]
            n = np.bincount(owner, minlength=len(part))
            first = np.cumsum(n) - n
            total = np.append(np.uint64(0), np.cumsum(mix(keys + _BASE)))  # wraps around
            ids.append(mix(total[first + n] - total[first] + n.astype(np.uint64)))
            sizes.append(n)
            if percent is not None:
                signatures += [_signature(keys[a : a + size]) for a, size in zip(first.tolist(), n.tolist())]
                wanted = np.where(n > 0, n - -(-n * percent // 100) + 1, 0)
                keys = keys[np.arange(len(keys)) - first[owner] < wanted[owner]]
                n = wanted
            kept.append(n)
            tokens.append(keys)
        none = np.empty(0, np.uint64)
        offsets = np.cumsum(np.concatenate([np.zeros(1, np.int64), *kept]))
        columns = [
            pa.array(np.concatenate([none, *ids]).view(np.int64)),
            pa.array(np.concatenate([np.empty(0, np.int64), *sizes])),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([none, *tokens]).view(np.int64))),
        ]
        if percent is not None:
            columns.append(pa.array(signatures, pa.binary()))
        return pa.StructArray.from_arrays(columns, ["id", "n", "tokens", "signature"][: len(columns)])

    more = "" if percent is None else ",signature:binary"
    # Spark would copy a deterministic function into filters on its result, and compute it for texts that a join drops.
    return F.arrow_udf(solve, f"struct<id:long,n:long,tokens:array<long>{more}>").asNondeterministic()(text)


def _signature(tokens: np.ndarray) -> bytes:
    least, most = SIGNATURE_BITS
    width = 1 << min(max(least, (4 * len(tokens) - 1).bit_length()), most)
    bits = np.zeros(width, bool)
    bits[tokens & np.uint64(width - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _enough(shared: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (n + m - shared)


class _Tree:
    """Sets in order of size below nodes that know their sizes and the union of their signatures.

    Level 0 has the sets themselves. A node also knows the group that all its sets are in, if it is one.
    """

    def __init__(self, n: np.ndarray, signatures: list[bytes], groups: list[np.ndarray], leads: np.ndarray) -> None:
        width = max(map(len, signatures))
        # A narrow bitmap is repeated: each of its bits stands for several of a wider one.
        bits = np.frombuffer(b"".join(s * (width // len(s)) for s in signatures), np.uint64).reshape(len(n), -1)
        own = np.array([np.bitwise_count(np.frombuffer(s, np.uint64)).sum() for s in signatures], np.int64)
        self.step = max(1, STEP_BYTES // width)
        self.levels = [{"low": n, "high": n, "bits": bits, "hidden": n - own, "leads": leads, "groups": groups}]
        while len(self.levels[-1]["low"]) > 1:
            below = self.levels[-1]
            at = np.arange(0, len(below["low"]), FAN_OUT)
            same = [np.where(np.minimum.reduceat(g, at) == np.maximum.reduceat(g, at), g[at], -1) for g in below["groups"]]
            self.levels.append({
                "low": below["low"][at],
                "high": np.maximum.reduceat(below["high"], at),
                "bits": np.bitwise_or.reduceat(below["bits"], at, axis=0),
                "hidden": np.maximum.reduceat(below["hidden"], at),
                "leads": np.logical_or.reduceat(below["leads"], at),
                "groups": same,
            })

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that may be alike, the smaller one first and leading, in no common group.

        Two nodes are entered together only if the largest overlap they allow is enough.
        """
        todo = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            height, a, b = todo.pop()
            level = self.levels[height]
            common = np.bitwise_count(level["bits"][a] & level["bits"][b]).sum(axis=1, dtype=np.int64)
            n, m = level["low"][a], level["low"][b]
            shared = np.minimum(common + np.minimum(level["hidden"][a], level["hidden"][b]), np.minimum(level["high"][a], level["high"][b]))
            keep = level["leads"][a] & _enough(shared, n, m, percent)
            for group in level["groups"]:
                keep &= (group[a] != group[b]) | (group[a] < 0)
            a, b = a[keep], b[keep]
            if height == 0:
                yield a, b
                continue
            children = np.arange(FAN_OUT)
            a = np.repeat(a * FAN_OUT, FAN_OUT * FAN_OUT) + np.tile(np.repeat(children, FAN_OUT), len(a))
            b = np.repeat(b * FAN_OUT, FAN_OUT * FAN_OUT) + np.tile(np.tile(children, FAN_OUT), len(b))
            inside = (b < len(self.levels[height - 1]["low"])) & ((a < b) if height == 1 else (a <= b))
            a, b = a[inside], b[inside]
            todo += [(height - 1, a[i : i + self.step], b[i : i + self.step]) for i in range(0, len(a), self.step)]


def _meetings(percent: int):
    """Candidate pairs (``a``, ``b``) from rows in order of ``meeting`` and size."""

    def solve(rows: dict[str, list]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = np.array(rows["id"], np.int64)
        _, root = np.unique(np.array(rows["root"], np.int64), return_inverse=True)
        groups = [root] if len(set(rows["block"])) == 1 else [root, np.array(rows["block"], np.int64)]
        tree = _Tree(np.array(rows["n"], np.int64), rows["signature"], groups, np.array(rows["leads"], bool))
        for a, b in tree.pairs(percent):
            yield ids[a], ids[b]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] | None = None
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            keys = columns["meeting"]
            edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            found = []
            for start, end in zip(edges, edges[1:]):
                part = {name: values[start:end] for name, values in columns.items()}
                if held and held["meeting"][0] == part["meeting"][0]:
                    for name, values in part.items():
                        held[name] += values
                else:
                    found += solve(held) if held else []
                    held = part
            yield _pair_batch(found)
        if held:
            yield _pair_batch(list(solve(held)))

    return run


def _pair_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    none = np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *(pair[i] for pair in found)])) for i in (0, 1)], ["a", "b"])


def _may_be_alike(percent: int) -> Column:
    """Whether the signatures of the sets ``a`` and ``b`` leave enough room for what they share."""

    def solve(left: pa.Array, n: pa.Array, right: pa.Array, m: pa.Array) -> pa.Array:
        shared = []
        for a, size, b, other in zip(left.to_pylist(), n.to_pylist(), right.to_pylist(), m.to_pylist()):
            if len(a) > len(b):
                a, size, b, other = b, other, a, size
            narrow, wide = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64).reshape(len(b) // len(a), -1)
            # A bit that only one side has stands for at least one token that only it has.
            alone = np.bitwise_count(narrow & ~np.bitwise_or.reduce(wide)).sum(), np.bitwise_count(wide & ~narrow).sum()
            shared.append(min(size - int(alone[0]), other - int(alone[1])))
        return pa.array(_enough(np.array(shared, np.int64), n.to_numpy(), m.to_numpy(), percent))

    return F.arrow_udf(solve, "boolean")("a_.signature", "a_.n", "b_.signature", "b_.n")


def _first_tokens_allow(percent: int) -> Column:
    """Whether the first tokens of ``a_`` and ``b_``, of which they may share all that follow, leave them alike.

    Near copies differ in rare tokens, which come first, so this tells almost all that are not alike. Tokens
    may be cut to their upper bits: some then seem to be shared, which only keeps a pair.
    """

    def parts(tokens: pa.Array) -> list[np.ndarray]:
        return np.split(tokens.flatten().to_numpy(), np.cumsum(tokens.value_lengths().to_numpy())[:-1])

    def solve(left: pa.Array, n: pa.Array, right: pa.Array, m: pa.Array) -> pa.Array:
        n, m, shared = n.to_numpy(), m.to_numpy(), []
        for a, size, b, other in zip(parts(left), n.tolist(), parts(right), m.tolist()):
            last = min(a[-1], b[-1])  # before this all tokens of both are known
            a, b = (tokens[: np.searchsorted(tokens, last)] for tokens in (a, b))
            known = np.sort(np.concatenate([a, b]))
            shared.append(np.count_nonzero(known[1:] == known[:-1]) + min(size - len(a), other - len(b)))
        return pa.array(_enough(np.array(shared, np.int64), n, m, percent))

    return F.arrow_udf(solve, "boolean")("a_.tokens", "a_.n", "b_.tokens", "b_.n")


def _with_sides(pairs: DataFrame, sets: DataFrame, *names: str) -> DataFrame:
    """``pairs`` with the named columns of both sets as structs ``a_`` and ``b_``."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.struct(*names).alias(f"{side}_")), side)
    return pairs


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, length: int, common: Broadcast, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) of sets that are alike, by their whole sets, which are read from the texts again."""
    pairs = settle(pairs)
    ids = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Every pair carries the tokens of a side through a shuffle; half of their bits are enough here.
    brief = sets.join(small(settle(ids(pairs))), "id", "left_semi").select(
        "id", "n", F.transform("tokens", lambda token: F.shiftright(token, 32).cast("int")).alias("tokens")
    )
    near = _with_sides(pairs, brief, "n", "tokens")
    pairs = settle(near.where(_first_tokens_allow(percent)).select("a", "b"))
    wanted = settle(sets.join(ids(pairs), "id", "left_semi").select(F.col("least").alias("_least")).distinct())
    texts = docs.join(small(wanted), F.col("key").eqNullSafe(F.col("_least")), "left_semi")
    sets = texts.select(_set("text", length, common).alias("s")).groupBy(F.col("s.id").alias("id")).agg(F.first("s.tokens").alias("tokens"))
    found = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return found.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    A document's set has its distinct shingles of ``length`` words (runs of anything but ASCII white space, A-Z in
    lower case), or its whole sequence if that is shorter. Two sets are linked if they share ``percent`` of
    their union. ``component_id`` is the least ``key`` that links lead to. Null, empty and blank texts have no
    shingles and no links. Repeated rows stay, and equal sets count as one, so copies cost no comparisons.
    A null key never names a component unless all its members' are null. Other columns are ignored.

    Two linked sets share one of the few tokens that come first in each if rare ones come first; these open
    the groups in which sets meet. First every set is compared with the one of its group that has the fewest rarer
    tokens. That is often the original of all near copies, so it ties large groups together. In groups where several components are left, a signature tree finds the
    other pairs that may be alike. All pairs found are checked on their whole sets.
    """
    docs = docs.select(F.col(key).alias("key"), "text")
    common = _common(docs, length)
    first = [F.first(f"s.{name}").alias(name) for name in ("n", "tokens", "signature")]
    sets = docs.select("key", _set("text", length, common, percent).alias("s")).where("s.n > 0")
    sets = settle(sets.groupBy(F.col("s.id").alias("id")).agg(F.min("key").alias("least"), *first))
    places, marks = sets.select("id", "least"), sets.select("id", "n", "signature")

    # The smaller of two linked sets has the shared token among still fewer: up to 0 it leads.
    needed = lambda n: F.ceil(n * 2 * percent / (100 + percent) - 1e-9)
    late = F.col("at") - F.col("n") + needed(F.col("n"))
    rows = sets.select("id", "n", F.posexplode("tokens").alias("at", "token")).select("id", "token", late.cast("int").alias("late"))
    group = Window.partitionBy("token")
    rows = rows.withColumns({"members": F.bit_xor("id").over(group), "met": F.count("id").over(group)}).where("met > 1")
    # Tokens that open the same group count as one.
    rows = rows.groupBy("members", "id").agg(F.min("late").alias("late"))
    group = Window.partitionBy("members")
    rows = rows.withColumn("hub", F.min(F.struct("late", "id")).over(group)).where("hub.late <= 0")
    rows = settle(rows.select("members", "id", "late", (F.col("late") <= 0).alias("leads"), F.col("hub.id").alias("hub"), F.col("hub.late").alias("hub_late")))

    # Two sets share no more than what follows their first common token in either. This needs no signatures, which are large.
    pairs = rows.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b"), "hub_late", "late").distinct()
    left = F.least(needed(F.col("a_.n")) - F.col("hub_late"), needed(F.col("b_.n")) - F.col("late"))
    pairs = _with_sides(pairs, marks, "n").where((100 + percent) * left >= percent * (F.col("a_.n") + F.col("b_.n"))).select("a", "b").distinct()
    pairs = _with_sides(pairs, marks, "n", "signature").where(_may_be_alike(percent)).select("a", "b")
    links = settle(_links(pairs, docs, sets, length, common, percent))

    roots = components(links)
    rest = rows.where("id <> hub").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    rest = rest.withColumns({"low": F.min("root").over(group), "high": F.max("root").over(group), "led": F.max("leads").over(group)})
    more = _links(_tree_pairs(rest.where("led and low < high"), marks, percent), docs, sets, length, common, percent)

    roots = components(links.union(more))
    named = places.join(roots, F.col("id") == F.col("node"), "left").select("id", F.coalesce("root", "id").alias("root"), "least")
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(names, "root").select("id", "component_id")
    # Computing the ids again is cheaper than keeping the sets of all copies.
    own = docs.select("key", _set("text", length, common, 100).alias("s")).select("key", "s.id", "s.n")
    alone = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key"))
    return own.join(named, "id", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), alone.alias("component_id"))


def _tree_pairs(rows: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that meet in a group (``members``) and may be alike.

    A large group is cut into blocks by size. Blocks are the upper nodes of its tree: two meet only if
    their sizes allow it, and each meeting is a task's work of bounded size.
    """
    by_size = Window.partitionBy("members").orderBy("n", "id")
    rows = rows.select("members", "id", "root", "leads").join(marks.select("id", "n"), "id")
    rows = settle(rows.withColumn("block", F.floor((F.row_number().over(by_size) - 1) / BLOCK)))
    blocks = rows.groupBy("members", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("leads").alias("led"))
    other = blocks.select("members", F.col("block").alias("with"), F.col("low").alias("least"))
    met = blocks.join(other, "members").where((F.col("with") >= F.col("block")) & F.col("led") & (100 * F.col("high") >= percent * F.col("least")))
    met = met.select("members", F.xxhash64("members", "block", "with").alias("meeting"), F.explode(F.array_distinct(F.array("block", "with"))).alias("block"))
    rows = rows.join(met, ["members", "block"]).join(marks.select("id", "signature"), "id")
    rows = rows.select("meeting", "block", "id", "root", "n", "leads", "signature")
    return rows.repartition("meeting").sortWithinPartitions("meeting", "n").mapInArrow(_meetings(percent), "a long, b long").distinct()
