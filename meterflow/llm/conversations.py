"""Repair of conversations: the cheapest edits after which roles take turns and no turn is blank, repeated or cut off."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

#: What an edit costs. Blank and repeated turns can only be deleted; a turn that is cut off and stays costs ``CUT_OFF`` more.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
CUT_OFF = 3
#: Octal digits of the edits, in their alphabetical order; 0 stands for the end.
_DIGITS = {letter: digit for digit, letter in enumerate(sorted(COSTS), 1)}
_LETTERS = str.maketrans({str(digit): letter for letter, digit in _DIGITS.items()})
#: Turns whose edits are weighed as one number.
BLOCK = 500
#: A conversation is empty or may open with the system's turn; then user and assistant take turns, the assistant last.
_OPEN, _SYSTEM, _USER, _ASSISTANT = "", "s", "u", "a"
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_SPACES = " \t\n\x0b\f\r"


def _due(last: str) -> str:
    """Who speaks next, if not the system."""
    return _ASSISTANT if last == _USER else _USER


def _fits(last: str, initial: str) -> bool:
    return initial == _due(last) or (initial == _SYSTEM and last == _OPEN)


def _cheapest(turns: list[tuple[str, str | None]], last: str) -> dict[str, tuple[int, str]]:
    """For each way to end, the least cost and the edits of ``turns`` (initial, fault) after a turn of ``last``.

    A path's weight is one whole number. Its high digits are the cost; below them each edit has one octal
    digit in its place, from the left, and zeros fill the end. So the least weight has the least cost and of
    these the first edits in alphabetical order.
    """
    width = 3 * len(turns) + 3  # between two turns at most two are inserted
    place = [1 << 3 * (width - at - 1) for at in range(width)]
    unit = 1 << 3 * width

    def keep_least(best: dict, to: str, path: tuple[int, int], edit: str, more: int = 0) -> None:
        weight, edits = path
        weight += (COSTS[edit] + more) * unit + _DIGITS[edit] * place[edits]
        if to not in best or weight < best[to][0]:
            best[to] = weight, edits + 1

    def insert(best: dict) -> dict:
        for _ in range(2):
            for state, path in list(best.items()):
                keep_least(best, _due(state), path, "I")
        return best

    best = insert({last: (0, 0)})
    for initial, fault in turns:
        after: dict[str, tuple[int, int]] = {}
        for state, path in best.items():
            keep_least(after, state, path, "D")
            if fault in (None, "truncated"):
                more = CUT_OFF if fault else 0
                keep_least(after, _due(state), path, "R", more)
                if _fits(state, initial):
                    keep_least(after, initial, path, "K", more)
        best = insert(after)
    return {to: (weight // unit, f"{weight % unit:0{width}o}"[:edits].translate(_LETTERS)) for to, (weight, edits) in best.items()}


class _Plan:
    """What is known of one conversation while its turns pass by."""

    def __init__(self) -> None:
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.low = self.high = self.initial = None
        self.numbers = 0
        self.turns: list[tuple[str, str | None]] = []
        self.paths = {_OPEN: (0, "")}

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high = turn
            self.numbers += 1
        if self.initial is not None:
            self.counts["illegal"] += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if fault:
            self.counts[fault] += 1
        self.turns.append((initial, fault))
        if len(self.turns) == BLOCK:
            self.settle()

    def settle(self) -> None:
        """Extend the cheapest edits so far by those of the turns since; costs come first, then the letters."""
        paths: dict[str, tuple[int, str]] = {}
        for last, (cost, edits) in self.paths.items():
            for to, (more, letters) in _cheapest(self.turns, last).items():
                path = cost + more, edits + letters
                paths[to] = min(path, paths.get(to, path))
        self.paths, self.turns = paths, []

    def result(self) -> dict:
        self.settle()
        cost, audit = min(self.paths[end] for end in (_OPEN, _ASSISTANT) if end in self.paths)
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.numbers
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": audit}


def _in_order(turns: DataFrame, key: str) -> DataFrame:
    """The columns used here, with the text's digest, which orders turns of equal number and role."""
    return turns.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"), "role", "text", F.md5("text").alias("digest"))


def _fault(end: Column, repeated: Column) -> Column:
    blank = F.coalesce(end == "", F.lit(True))
    return F.when(blank, "blank").when(repeated, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def plan_repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row a conversation: its faults and the cheapest edits that mend it.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken in
    order of their number, nulls first, then of role and text digest. ``gaps`` counts missing numbers;
    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no sentence end) count turns by
    their first fault, ``illegal`` neighbours whose roles don't follow each other. ``audit`` has one letter an
    edit: Delete, Insert, Keep, Rerole; of equal ``cost`` the first in the alphabet. A null text is blank and
    an unknown, empty or null role never fits. Null keys are one conversation. No turns give no row.

    Duplicates are found by a shuffle on the text's digest. Then short rows without texts pass through the
    tasks in order, so a long conversation needs a few bytes a turn in memory.
    """
    rows = _in_order(turns, key)
    copies = Window.partitionBy("key", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(" ")).alias("initial")
    rows = rows.select("key", "turn", "role", "digest", initial, F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1)).alias("end"))
    rows = rows.withColumn("fault", _fault(F.col("end"), F.row_number().over(copies) > 1))
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = StructType().add(key, turns.schema[key].dataType)
    for name in fields:
        schema = schema.add(name, LongType())
    schema = schema.add("audit", StringType())

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, current, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("key").type, []
            for k, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("key", "turn", "initial", "fault"))):
                if current is None or k != owner:
                    if current:
                        done.append((owner, current.result()))
                    owner, current = k, _Plan()
                current.add(turn, initial, fault)
            yield _plans(done, kind)
        if current:
            yield _plans([(owner, current.result())], kind)

    def _plans(done: list, kind: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([k for k, _ in done], kind)]
        columns += [pa.array([r[name] for _, r in done], pa.int64()) for name in fields]
        return pa.RecordBatch.from_arrays([*columns, pa.array([r["audit"] for _, r in done], pa.string())], schema.names)

    # Copies with equal numbers follow the turn they repeat.
    order = ["key", F.asc_nulls_first("turn"), "role", "digest", F.col("fault") == "duplicate"]
    return rows.repartition("key").sortWithinPartitions(*order).select("key", "turn", "initial", "fault").mapInArrow(plan, schema)


def repair(turns: DataFrame, plans: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns after the edits of ``plans``: ``key``, ``step`` from 0, ``turn`` (null if inserted), ``role``, ``text``.

    ``plans`` comes from :func:`plan_repairs` for the same turns. Texts are shuffled once and pass through
    the tasks in order behind their conversation's plan; none is held. The rows of a conversation follow
    each other in one partition. Inserted turns have an empty text.
    """
    rows = _in_order(turns, key).withColumn("audit", F.lit(None).cast("string"))
    rows = rows.unionByName(plans.select(F.col(key).alias("key"), "audit"), allowMissingColumns=True)
    order = ["key", F.asc_nulls_last("audit"), F.asc_nulls_first("turn"), "role", "digest"]
    schema = StructType().add(key, turns.schema[key].dataType).add("step", LongType()).add("turn", LongType())
    schema = schema.add("role", StringType()).add("text", StringType())

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        owner, audit, at, step, last, kind = None, "", 0, 0, _OPEN, None

        def put(turn: int | None, role: str, text: str) -> None:
            nonlocal step, last
            out.append((owner, step, turn, role, text))
            step, last = step + 1, role[0]

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                put(None, _ROLES[_due(last)], "")
                at += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 5
            kinds = (kind, pa.int64(), pa.int64(), pa.string(), pa.string())
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], schema.names)

        for batch in batches:
            kind = batch.schema.field("key").type
            for k, plan, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "audit", "turn", "role", "text"))):
                if plan is not None:
                    owner, audit, at, step, last = k, plan, 0, 0, _OPEN
                else:
                    letter, at = audit[at], at + 1
                    if letter != "D":
                        put(turn, role if letter == "K" else _ROLES[_due(last)], text)
                insert()
            yield flush()

    return rows.repartition("key").sortWithinPartitions(*order).select("key", "audit", "turn", "role", "text").mapInArrow(edit, schema)
