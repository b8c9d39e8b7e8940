"""Repair of damaged conversations by the cheapest edits.

A repaired conversation has an optional system turn and then one or more
exchanges of a user and an assistant turn, or no turns at all. Turns are kept,
given another role, deleted or inserted. The choice is a shortest path over
turns and roles: a path's weight is one large integer whose high digits are its
cost and whose low digits are the letters of its edits, first letter first and
filled up with zeros. The least integer is then the cheapest path, and among
equally cheap ones that whose letters come first in the alphabet.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manaflow.llm.staging import chunks

SPACE = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Edits in alphabetical order; a letter's digit is its place, from 1.
LETTERS = "DIKR"
BITS = 3

#: What has been said so far: nothing, a system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that a new or changed turn takes in each state.
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
#: Conversations whose texts are longer are kept on disk while their edits are chosen.
TEXT_BYTES = 16 << 20


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The cost and the edits' initials for turns given as (role initial, fault).

    ``fault`` is None, "truncated", or "blank" or "duplicate" for turns that must go.
    """
    width = BITS * (2 * len(turns) + 3)  # one insertion before each turn at most, and two once
    letters = (1 << width) - 1

    def edit(letter: str, cost: int, rest: int | None) -> int | None:
        if rest is None:
            return None
        first = (LETTERS.index(letter) + 1) << (width - BITS)
        return (cost << width) + (rest & ~letters) + first + ((rest & letters) >> BITS)

    def least(*weights: int | None) -> int | None:
        return min((w for w in weights if w is not None), default=None)

    def with_insertions(rest: list[int | None]) -> list[int | None]:
        user = least(rest[USER], edit("I", INSERT, rest[ASSISTANT]))
        assistant = least(rest[ASSISTANT], edit("I", INSERT, rest[USER]))
        return [least(rest[START], edit("I", INSERT, user)), least(rest[SYSTEM], edit("I", INSERT, user)), user, assistant]

    best = with_insertions([0, None, None, 0])
    for initial, fault in reversed(turns):
        rest = [edit("D", DELETE, best[state]) for state in range(4)]
        if fault in (None, "truncated"):
            more = TRUNCATED if fault else 0
            for state in range(4):
                kept = AFTER.get((state, initial))
                rest[state] = least(
                    rest[state], edit("K", KEEP + more, best[kept]) if kept is not None else None,
                    edit("R", REROLE + more, best[AFTER[state, WANTED[state][0]]]))
        best = with_insertions(rest)
    weight, audit = best[START], []
    for at in range(width - BITS, -1, -BITS):
        digit = weight >> at & (1 << BITS) - 1
        if not digit:
            break
        audit.append(LETTERS[digit - 1])
    return weight >> width, "".join(audit)


class Repair:
    """One conversation's faults and edits, from its turns (turn, role, text) in order."""

    def __init__(self, turns: Iterator[tuple[int | None, str, str]]):
        self.texts, self.roles, self.sizes = tempfile.SpooledTemporaryFile(TEXT_BYTES), [], []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, numbers, seen, judged = 0, set(), set(), []
        for turn, role, text in turns:
            data = text.encode()
            same = hashlib.sha256(f"{len(role)}:{role}".encode() + data).digest()
            said = text.rstrip(SPACE)
            fault = "blank" if not said else "duplicate" if same in seen else "truncated" if said[-1] not in ".!?" else None
            seen.add(same)
            if fault:
                self.faults[fault] += 1
            self.illegal += bool(judged) and judged[-1][0] + role[:1] not in LEGAL_PAIRS
            judged.append((role[:1], fault))
            if turn is not None:
                numbers.add(turn)
            self.roles.append(role)
            self.sizes.append(len(data))
            self.texts.write(data)
        self.gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        self.cost, self.audit = cheapest_edits(judged)

    def turns(self) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of each turn of the repaired conversation."""
        self.texts.seek(0)
        state, old = START, zip(self.roles, self.sizes)
        for letter in self.audit:
            role, text = WANTED[state], ""
            if letter != "I":
                held, size = next(old)
                text = self.texts.read(size).decode()
                if letter == "D":
                    continue
                role = held if letter == "K" else role
            state = AFTER[state, role[0]]
            yield letter, role, text


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Repair]]:
    rows = (row for batch in chunks(batches, "text") for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        repair = Repair(row[1:] for row in turns)
        yield conv_id, repair
        repair.texts.close()


def _in_order(conversations: DataFrame) -> DataFrame:
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about a million characters or 1000 rows."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size > 1 << 20 or len(held) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


TURN = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                  ("text", pa.string())])
REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of every repaired conversation, numbered from 0, with the edit that each came by.

    ``edit`` is K (kept), R (given another role) or I (inserted). Turns are taken by
    ``turn``, nulls first and equal ones by role and text. Null roles and texts
    are empty; an empty role can't be kept. Turns without an id are one
    conversation. Other columns are ignored. A conversation of which nothing can be
    kept has no rows here. One task repairs a conversation, with its longer texts on disk.
    """
    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conv_id, k, *turn) for conv_id, repair in _repairs(batches)
                             for k, turn in enumerate(repair.turns())), TURN)
    return _in_order(conversations).mapInArrow(mend, "conv_id long, turn long, edit string, role string, text string")


def repair_reports(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, what its repair costs and the repaired text's hash.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated``
    turns by their first fault, ``illegal`` neighbours whose roles can't follow each
    other. ``audit`` has an initial for each edit: Keep, Rerole, Delete, Insert.
    ``repaired_sha256`` is of the repaired turns as ``role:text`` lines. Odd rows are taken
    as by ``repaired_conversations``.
    """
    def report(conv_id: int | None, repair: Repair) -> tuple:
        digest, between = hashlib.sha256(), ""
        for _, role, text in repair.turns():
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        return conv_id, repair.gaps, *repair.faults.values(), repair.illegal, repair.cost, repair.audit, digest.hexdigest()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((report(*one) for one in _repairs(batches)), REPORT)
    return _in_order(conversations).mapInArrow(judge, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                               "illegal long, cost long, audit string, repaired_sha256 string")
