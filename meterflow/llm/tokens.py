"""Token counts that survive edits: only what an edit touches is encoded again."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies divide a text before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Least length of a leaf in code points. A leaf ends where a word does and white space follows.
LEAF = 512
_WORD_END = re.compile(r"(?<=\S)(?=\s)")
_TREE = "struct<lengths:array<int>,tokens:array<int>>"


def read_ranks(path: str) -> bytes:
    """The content of a ``.tiktoken`` vocabulary file, to be broadcast."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _sums(leaves: list[int]) -> list[int]:
    """A segment tree: node ``i`` is the sum of nodes ``2i`` and ``2i + 1``; the leaves are the second half."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _set_leaf(tree: list[int], leaf: int, value: int) -> None:
    node = len(tree) // 2 + leaf
    change = value - tree[node]
    while node:
        tree[node] += change
        node //= 2


def _leaf_at(lengths: list[int], place: int) -> tuple[int, int]:
    """The leaf that holds a place in the text, and where it begins."""
    node, begin, width = 1, 0, len(lengths) // 2
    while node < width:
        node *= 2
        if place - begin >= lengths[node] and lengths[node + 1]:
            begin += lengths[node]
            node += 1
    return node - width, begin


def build_tree(text: str, count: Callable[[str], int]) -> dict[str, list[int]]:
    """Lengths and token counts of a text's leaves, with their sums."""
    cuts, at = [0], 0
    while at + LEAF < len(text) and (end := _WORD_END.search(text, at + LEAF)) and end.start() < len(text):
        at = end.start()
        cuts.append(at)
    leaves = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
    return {"lengths": _sums([len(x) for x in leaves]), "tokens": _sums([count(x) for x in leaves])}


def edit_tree(text: str, tree: dict[str, list[int]], edits: list[dict], count: Callable[[str], int]) -> tuple[str, dict, int]:
    """The edited text, its tree, and how many code points were encoded again.

    Edits replace ``start`` to ``end`` of the text before any edit. The leaves that an edit touches are joined
    into one, together with a neighbour whose border the edit changes: a border stays one if the characters
    on both its sides do, since no vocabulary unit runs from a word into white space.
    """
    lengths, tokens, encoded = list(tree["lengths"]), list(tree["tokens"]), 0
    width = len(lengths) // 2
    spans = sorted((min(max(e["start"], 0), len(text)), min(max(e["start"], e["end"], 0), len(text)), e["text"] or "") for e in edits)
    groups: list[list] = []  # first and last leaf, begin and end in the text, edits
    for start, end, new in spans:
        first, begin = _leaf_at(lengths, max(start - 1, 0))
        last, last_begin = _leaf_at(lengths, min(end, max(len(text) - 1, 0)))
        stop = last_begin + lengths[width + last]
        if groups and first <= groups[-1][1]:
            if start < groups[-1][4][-1][1]:
                continue  # it overlaps an earlier edit
            groups[-1][1], groups[-1][3] = max(last, groups[-1][1]), max(stop, groups[-1][3])
            groups[-1][4].append((start, end, new))
        else:
            groups.append([first, last, begin, stop, [(start, end, new)]])
    out, at = [], 0
    for first, last, begin, stop, changes in groups:
        region, place = [], begin
        for start, end, new in changes:
            region += [text[place:start], new]
            place = end
        joined = "".join([*region, text[place:stop]])
        encoded += len(joined)
        for leaf in range(first, last + 1):
            _set_leaf(lengths, leaf, len(joined) if leaf == first else 0)
            _set_leaf(tokens, leaf, count(joined) if leaf == first else 0)
        out += [text[at:begin], joined]
        at = stop
    return "".join([*out, text[at:]]), {"lengths": lengths, "tokens": tokens}, encoded


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree``, the sums from which edits are counted.

    ``ranks`` is the content of a byte-level vocabulary file. Null and empty texts have 0 tokens. Input columns
    with the names of added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def index(texts: pa.Array) -> pa.Array:
        encode = _encoder(shared.value).encode_ordinary
        return pa.array([build_tree(t or "", lambda x: len(encode(x))) for t in texts.to_pylist()], _arrow_tree())

    docs = docs.withColumn("token_tree", F.arrow_udf(index, _TREE)("text"))
    return docs.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("long"))


def apply_edits(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Carry out each document's ``edits`` and bring ``text``, ``token_tree`` and ``n_tokens`` up to date.

    ``docs`` come from ``count_tokens``; ``edits`` is an array of ``start``, ``end`` (code points of the text
    before any edit, end exclusive) and ``text`` to put there. Places outside the text are moved to its ends,
    an edit that overlaps an earlier one is ignored, and null edits change nothing. Adds ``encoded_chars``,
    how many code points were encoded again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = f"struct<text:string,token_tree:{_TREE},encoded_chars:bigint>"

    def edit(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        encode = _encoder(shared.value).encode_ordinary
        out = []
        for text, tree, changes in zip(texts.to_pylist(), trees.to_pylist(), edits.to_pylist()):
            changed = edit_tree(text or "", tree, changes, lambda x: len(encode(x))) if changes else (text, tree, 0)
            out.append(dict(zip(("text", "token_tree", "encoded_chars"), changed)))
        return pa.array(out, pa.struct([("text", pa.string()), ("token_tree", _arrow_tree()), ("encoded_chars", pa.int64())]))

    docs = docs.withColumn("_edited", F.arrow_udf(edit, kind)("text", "token_tree", "edits"))
    docs = docs.withColumns({c: F.col(f"_edited.{c}") for c in ("text", "token_tree", "encoded_chars")}).drop("_edited")
    return docs.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("long"))


def _arrow_tree() -> pa.DataType:
    return pa.struct([("lengths", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
