"""Periodic runs: stretches of a text in which the same words come back at a fixed distance, again and again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.words import Words, mix, slice_texts, split_words

_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN = "struct<start:long,length:long,period:long>"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of a passage from the names of its two halves."""
    return mix(left * _BASE + right)


def find_runs(names: np.ndarray, first: np.ndarray, least: int = 24, times: int = 3) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of every run, by text, start and period.

    ``names`` tells words apart; text ``d`` has the words ``first[d]:first[d+1]``. A run is as long as it
    can be with its smallest period, has ``least`` words or more and lasts at least ``times`` (3 or more)
    periods.

    Passages of each power-of-two length get names, made from those of their halves. Two occurrences in a
    row that fit into a window of twice the length lie a period apart; where neighbouring passages all have
    that distance to their next occurrence, their progressions make up one run, which ends where the
    distance changes. A period is looked for at the one length that is less than twice as long, so no run is
    found twice. Passages that occur once in their text can't be part of longer ones that occur again and are left out from there on.
    """
    if times < 3 or least < 2:
        raise ValueError("a run needs at least 3 periods and 2 words")
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = first[owner + 1]
    at = np.arange(len(names))
    names, length, found = _join(names, owner.astype(np.uint64)), 1, []
    shortest = 1 << ((least // 2).bit_length() - 1)  # serves all periods up to itself
    while len(at):
        if length >= shortest:
            order = np.argsort(names, kind="stable")
            again = names[order[1:]] == names[order[:-1]]
            distance = np.zeros(len(at), np.int64)
            distance[order[:-1][again]] = (at[order[1:]] - at[order[:-1]])[again]
            periodic = np.flatnonzero((distance > (length // 2 if length > shortest else 0)) & (distance <= length))
            place, period = at[periodic], distance[periodic]
            opens = np.ones(len(place), bool)
            opens[1:] = (np.diff(place) != 1) | (np.diff(period) != 0)
            closes = np.append(opens[1:], True)[: len(opens)]
            start, period = place[opens], period[opens]
            size = place[closes] + period + length - start
            long = size >= np.maximum(least, times * period)
            found.append(np.stack([owner[start], start - first[owner[start]], size, period])[:, long])
            repeated = np.zeros(len(at), bool)
            repeated[order[1:][again]] = repeated[order[:-1][again]] = True
            at, names = at[repeated], names[repeated]
        right = np.searchsorted(at, at + length)
        both = right < len(at)
        both[both] = at[right[both]] == at[both] + length
        both[both] = at[both] + 2 * length <= ends[at[both]]
        at, names = at[both], _join(names[both], names[right[both]])
        length *= 2
    runs = np.concatenate([np.empty((4, 0), np.int64), *found], axis=1)
    return tuple(runs[:, np.lexsort((runs[3], runs[1], runs[0]))])


def _kept_words(words: Words, kept: np.ndarray) -> list[str]:
    """The kept words of each text, joined by single spaces."""
    starts, ends = words.starts[kept], words.ends[kept]
    stop = np.cumsum(ends - starts + 1)  # with one space after each word
    begin = stop - (ends - starts + 1)
    source = np.arange(stop[-1] if len(stop) else 0) + np.repeat(starts - begin, ends - starts + 1)
    joined = np.append(words.data, np.uint8(32))[source]
    joined[stop - 1] = 32
    edge = np.append(0, stop)[np.append(0, np.cumsum(kept))[words.first]]
    return [joined[a : max(a, b - 1)].tobytes().decode() for a, b in zip(edge, edge[1:])]


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Add ``runs`` (``start``, ``length``, ``period`` in words) and ``collapsed``, the text with one period left of each run.

    Words are runs of anything but ASCII white space; their case counts. See :func:`find_runs` for what a
    run is. Runs are listed by start, then period, and may overlap: a word goes if any run has it after its
    first period. The collapsed text has single spaces between words. A null, empty or blank text has no
    runs and an empty collapsed text. Texts are looked at one by one, so repeated rows give equal results.
    Input columns with the names of added ones are replaced.
    """

    def solve(texts: pa.Array) -> pa.Array:
        counts, runs, collapsed = [np.zeros(1, np.int64)], [], []
        for part in slice_texts(texts):
            words = split_words(part)
            words.data = np.frombuffer("".join(t for t in part.to_pylist() if t).encode(), np.uint8)
            text, start, length, period = find_runs(words.hashes(), words.first, least, times)
            begin = words.first[text] + start
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, begin + period, 1)
            np.add.at(change, begin + length, -1)
            collapsed += _kept_words(words, np.cumsum(change)[:-1] == 0)
            counts.append(np.bincount(text, minlength=len(part)))
            runs.append(np.stack([start, length, period]))
        columns = np.concatenate([np.empty((3, 0), np.int64), *runs], axis=1)
        rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        offsets = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    solved = docs.withColumn("_solved", F.arrow_udf(solve, f"struct<runs:array<{_RUN}>,collapsed:string>")("text"))
    return solved.withColumns({"runs": F.col("_solved.runs"), "collapsed": F.col("_solved.collapsed")}).drop("_solved")
