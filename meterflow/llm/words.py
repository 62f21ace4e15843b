"""Word hashing over whole Arrow batches.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``; ``A-Z`` count as
``a-z``. Hashes depend on the word's bytes alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SPACES = (9, 10, 11, 12, 13, 32)
#: Bytes of text handled together, which bounds the arrays a task holds.
SLICE_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), SPACES)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that any few of them can serve as a bucket."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


@dataclass
class Words:
    """The words of several texts: ``data[starts[i]:ends[i]]``; text ``d`` has words ``first[d]:first[d+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        eights = np.lib.stride_tricks.as_strided(
            np.append(self.data, np.zeros(8, np.uint8)).view(np.uint8)[: len(self.data) + 8], (len(self.data) + 1, 8), (1, 1)
        )
        lengths = self.ends - self.starts
        out, at, done = lengths.astype(np.uint64), np.arange(len(lengths)), 0
        while len(at):
            part = eights[self.starts[at] + done].view(np.uint64)[:, 0] & _KEEP[np.minimum(lengths[at] - done, 8)]
            out[at] = mix(out[at] * _BASE + part)
            done += 8
            at = at[lengths[at] > done]
        return out

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, ``A-Z`` in lower case, and where each text begins; a null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return _LOWER[raw], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    letter = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)  # a text's end also ends its last word
    cut[offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~letter[:-1]
    after[:-1] |= ~letter[1:]
    starts = np.flatnonzero(letter & before)
    return Words(data, starts, np.flatnonzero(letter & after) + 1, np.searchsorted(starts, offsets))


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """The same texts in slices of about ``SLICE_BYTES``; a longer text gets a slice of its own."""
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0), np.int64)
    group = (np.cumsum(sizes) - sizes // 2) // SLICE_BYTES
    edges = [0, *np.flatnonzero(np.diff(group)) + 1, len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def runs(first: np.ndarray, length: int) -> np.ndarray:
    """Positions at which ``length`` words in a row lie in one text."""
    ends = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(ends))
    return at[at + length <= ends]
