"""Repair the structure of chats by the cheapest edits: an optional system turn, then user and assistant in turn.

The least cost from each turn on is worked out backwards, one cost for each
role that may have come before.  Costs are kept only at every sqrt(n)-th turn;
the walk forward, which picks the edits, works the ones between out again.

A conversation's turns pass one task as a sorted stream, first as one byte each,
to find the edits, then with their texts, so a very long one needs one byte a
turn of memory.  (A digest of its whole text is a sequential sum in any case.)
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
ROLES = {"s": 1, "u": 2, "a": 3}
# States are the initials put out last: none, s, u, a.  KEPT[state][role] is the state after keeping a role there.
KEPT = [{1: 1, 2: 2}, {2: 2}, {3: 3}, {2: 2}]
ONWARD = [2, 2, 3, 2]  # the state after an inserted or renamed turn, which has only one role to take
NAMES = {2: "user", 3: "assistant"}
DELETE, RENAME, INSERT, CUT_OFF = 2, 1, 5, 5
WHITE = " \t\n\x0b\f\r"
FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
EDITS = "conv_id long, place long, edit string, role string, text string, " + ", ".join(f"{f} long" for f in FIGURES)
REPORT = "conv_id long, " + ", ".join(f"{f} long" for f in FIGURES) + ", audit string, repaired_sha256 string"


def _with_inserts(costs: list[float]) -> list[float]:
    """Costs if turns may also be inserted here; more than one never pays after u or a."""
    u, a = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return [min(costs[0], INSERT + u), min(costs[1], INSERT + u), u, a]


def _choices(turn: int, state: int, after: list[float]) -> Iterator[tuple[str, float, int]]:
    """Ways to treat a turn: letter, cost to the end, next state."""
    role, fault = divmod(turn, 4)
    yield "D", DELETE + after[state], state
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_OFF if fault == TRUNCATED else 0
        if role in KEPT[state]:
            yield "K", extra + after[KEPT[state][role]], KEPT[state][role]
        yield "R", extra + RENAME + after[ONWARD[state]], ONWARD[state]


def _before(turn: int, after: list[float]) -> list[float]:
    return _with_inserts([min(cost for _, cost, _ in _choices(turn, state, after)) for state in range(4)])


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost and its edits' letters, the first in ASCII order of those that cost the same.

    Each turn is a byte: 4 * role + fault.
    """
    step = isqrt(len(turns)) + 1
    costs = _with_inserts([0, inf, inf, 0])
    checkpoints = {len(turns): costs}
    for at in range(len(turns) - 1, -1, -1):
        costs = _before(turns[at], costs)
        if at % step == 0:
            checkpoints[at] = costs
    total, state, letters = costs[0], 0, []
    for start in range(0, len(turns) + 1, step):
        stop = min(start + step, len(turns))
        block = [checkpoints[stop]]
        for at in range(stop - 1, start - 1, -1):
            block.append(_before(turns[at], block[-1]))
        block.reverse()
        for at in range(start, stop + (stop == len(turns))):
            here = block[at - start]
            while True:
                options = list(_choices(turns[at], state, block[at - start + 1])) if at < len(turns) else []
                options.append(("I", INSERT + here[ONWARD[state]], ONWARD[state]))
                tight = [(letter, then) for letter, cost, then in options if cost == here[state]]
                if not tight:
                    break  # the end, with nothing left to insert
                letter, state = min(tight)
                letters.append(letter)
                if letter != "I":
                    break
        if stop == len(turns):
            break
    return int(total), "".join(letters)


def _inspect(turns: bytes) -> tuple[tuple[int, ...], str]:
    """Turns by first fault, neighbours whose roles don't follow each other, cost, and edits."""
    faults = bytes(t % 4 for t in turns)
    roles = [t // 4 for t in turns]
    illegal = sum(pair not in ((1, 2), (2, 3), (3, 2)) for pair in zip(roles, roles[1:]))
    cost, audit = cheapest_edits(turns)
    return (faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, cost), audit


_inspect_short = lru_cache(maxsize=100_000)(_inspect)


class _Conversation:
    """One conversation while its turns pass by."""

    def __init__(self, key: int | None):
        self.key, self.turns, self.numbers = key, bytearray(), 0
        self.low = self.high = None
        self.audit, self.at, self.rows, self.state = None, 0, 0, 0

    def count(self, turns: bytes, numbers: list[int | None]) -> None:
        self.turns += turns
        if known := [n for n in numbers if n is not None]:
            self.numbers += len(set(known)) - (known[0] == self.high)
            self.low, self.high = known[0] if self.low is None else self.low, known[-1]

    def inspected(self) -> None:
        turns = bytes(self.turns)
        figures, self.audit = (_inspect_short if len(turns) <= 20 else _inspect)(turns)
        self.figures = (0 if self.low is None else self.high - self.low + 1 - self.numbers, *figures)

    def edits(self, role: str | None, text: str | None) -> Iterator[tuple]:
        """The inserted turns before a turn and the turn itself; after the last turn also those that follow."""
        turn, done = self.turns[self.rows] // 4, False
        self.rows += 1
        while self.at < len(self.audit) and (not done or self.rows == len(self.turns)):
            letter = self.audit[self.at]
            if letter in "IR":
                self.state = ONWARD[self.state]
            elif letter == "K":
                self.state = KEPT[self.state][turn]
            done = done or letter != "I"
            yield (self.key, self.at, letter, NAMES[self.state] if letter in "IR" else role if letter == "K" else None,
                   None if letter == "D" else "" if letter == "I" else text, *self.figures)
            self.at += 1


def edits(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation in order: K keep, R rename the role, D delete, I insert an empty turn.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns are taken by number, null first, then by role and text.  Null roles
    and texts count as empty; turns without a conversation form one together.
    An empty table gives an empty result.

    A turn is blank without any visible character, a duplicate if its role and
    text came before, truncated if its last visible character is none of .!?
    (only its first fault counts).  Blank and duplicate turns are always deleted.
    ``role`` and ``text`` are those after the edit, null for deleted turns;
    ``place`` counts from 0.  Each row repeats its conversation's figures: gaps
    in the turn numbers, turns by fault, neighbours whose roles don't follow
    each other, and the cost of the edits.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(last == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(0))
    role = F.coalesce(*(F.when(F.left("role", F.lit(1)) == initial, n) for initial, n in ROLES.items()), F.lit(0))
    coded = (rows.repartition("conv_id").withColumn("code", (role * 4 + fault).cast("int"))
             .withColumn("place", F.row_number().over(order)))
    # Every turn twice: without its text, then with it unless it is deleted anyway.
    shown = (F.col("with_text") == 1) & (F.col("code") % 4).isin(0, TRUNCATED)
    stream = (coded.withColumn("with_text", F.explode(F.array(F.lit(0), F.lit(1))))
              .select("conv_id", "with_text", "place", "turn", "code", *(F.when(shown, F.col(c)).alias(c) for c in ("role", "text")))
              .sortWithinPartitions("conv_id", "with_text", "place"))
    names = [part.split()[0] for part in EDITS.split(", ")]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talk = None
        for batch in batches:
            keys, phases, _, numbers, codes, roles, texts = (column.to_pylist() for column in batch.columns)
            out, start = [], 0
            while start < len(keys):
                key, phase, stop = keys[start], phases[start], start + 1
                while stop < len(keys) and keys[stop] == key and phases[stop] == phase:
                    stop += 1
                if phase == 0:
                    if talk is None or talk.key != key or talk.audit is not None:
                        talk = _Conversation(key)
                    talk.count(bytes(codes[start:stop]), numbers[start:stop])
                else:
                    if talk.audit is None:
                        talk.inspected()
                    for i in range(start, stop):
                        out.extend(talk.edits(roles[i], texts[i]))
                start = stop
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()] + [pa.int64()] * len(FIGURES)
    return stream.mapInArrow(edited, EDITS)


def report(turns: DataFrame) -> DataFrame:
    """Per conversation its figures, its edits' letters in a row, and the SHA-256 of the repaired ``role:text`` lines.

    Takes what ``edits`` takes.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, figures, letters, digest = None, None, [], None

        def finished() -> tuple:
            return key, *figures, "".join(letters), digest.hexdigest()

        for batch in batches:
            out = []
            for conversation, place, edit, role, text, *rest in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if digest:
                        out.append(finished())
                    key, figures, letters, digest, between = conversation, rest, [], hashlib.sha256(), ""
                letters.append(edit)
                if edit != "D":
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(finished(), kinds)], names)

    names = [part.split()[0] for part in REPORT.split(", ")]
    kinds = [pa.int64()] * (1 + len(FIGURES)) + [pa.string()] * 2
    return edits(turns).mapInArrow(summed, REPORT)  # the same stage, so edits arrive in order
