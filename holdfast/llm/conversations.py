"""Cheapest repair of conversations with lost, blank, repeated or cut turns.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Turns may be kept, given the role that is due,
deleted, or preceded by an inserted turn without text.  The cheapest edits are
found by a shortest-path search from the last turn to the first.  Its weights are
plain integers: the high digits hold the cost, and below them every edit has one
digit of fixed width, in order, with zeros after the last edit.  The least integer is
therefore the cheapest repair and, among equally cheap ones, the one whose edits
come first in the alphabet.

All turns of a conversation pass one task in order, but their texts are only
streamed: each turn arrives twice, first as a few facts that the search needs and
then with its text.  A conversation takes about 100 bytes of memory a turn.

Defined cases: a null role or text counts as one space; turns without a number come
first; turns of one number are taken by role and then by a digest of their text; a
role without a first letter can't be kept; rows without conv_id are one conversation;
other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""

#: States of a repaired conversation: nothing yet, or the kind of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that is due in every state, apart from a system turn at the start.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: Edits by their digit; zero stands for no edit.
EDITS = " DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
DIGIT_BITS = 3
#: Turns between two points where the digits are replaced by their rank, so that the integers stay small.
BLOCK = 256


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def step(state: int, edit: str, initial: str) -> int:
    """The state after an edit of a turn whose role has this initial."""
    if edit == "D":
        return state
    return INITIALS[initial] if edit == "K" else DUE[state]


def _search(turns: Sequence[tuple[str, str]], after: list[int], costs: Costs, last: bool) -> list[int]:
    """Weights of the best edits of some turns, from every state before them.

    ``after`` holds the weights from every state behind them: the cost and, as a
    single digit, the rank of the edits that follow.
    """
    width = DIGIT_BITS * (3 * len(turns) + 3)
    digits = (1 << width) - 1

    def edit(letter: int, cost: int, then: int) -> int:
        return ((then >> width) + cost << width) | letter << width - DIGIT_BITS | (then & digits) >> DIGIT_BITS

    def inserted(best: list[int]) -> list[int]:
        once = [edit(INSERT, costs.insert, best[DUE[s]]) for s in range(4)]
        return [min(best[s], once[s], edit(INSERT, costs.insert, once[DUE[s]])) for s in range(4)]

    best = [(w >> DIGIT_BITS) << width | (w & (1 << DIGIT_BITS) - 1) << width - DIGIT_BITS for w in after]
    if last:
        best = inserted(best)
    for initial, fault in reversed(turns):
        from_here = [edit(DELETE, costs.delete, best[s]) for s in range(4)]
        if fault not in (BLANK, DUPLICATE):
            extra = costs.truncated if fault == TRUNCATED else 0
            own = INITIALS.get(initial)
            for s in range(4):
                from_here[s] = min(from_here[s], edit(REROLE, costs.rerole + extra, best[DUE[s]]))
                if own == DUE[s] or (own == SYSTEM and s == START):
                    from_here[s] = min(from_here[s], edit(KEEP, extra, best[own]))
        best = inserted(from_here)
    return best


def cheapest_edits(turns: Sequence[tuple[str, str]], costs: Costs = Costs(), block: int = BLOCK) -> tuple[int, str]:
    """Cost and letters of the best edits of turns (initial of the role, fault)."""
    # An end behind a system or user turn is no end; the price is above that of any repair.
    never = (costs.delete + 2 * costs.insert) * (len(turns) + 2) << DIGIT_BITS
    after = [0, never, never, 0]
    starts = range(0, max(len(turns), 1), block)
    found = []
    for at in reversed(starts):
        some = turns[at : at + block]
        width = DIGIT_BITS * (3 * len(some) + 3)
        weights = _search(some, after, costs, last=at == starts[-1])
        letters = [w & (1 << width) - 1 for w in weights]
        found.append((some, width, letters))
        order = sorted(set(letters))
        after = [(w >> width) << DIGIT_BITS | order.index(own) for w, own in zip(weights, letters, strict=True)]
    state, audit = START, []
    for some, width, letters in reversed(found):
        own, at, done = letters[state], width, 0
        while at and (done < len(some) or some is found[0][0]):
            at -= DIGIT_BITS
            letter = EDITS[own >> at & (1 << DIGIT_BITS) - 1]
            if letter == " ":
                break
            state = step(state, letter, some[done][0] if done < len(some) else "")
            done += letter != "I"
            audit.append(letter)
    return after[START] >> DIGIT_BITS, "".join(audit)


class _Facts:
    """What is known of a conversation before its texts arrive."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: list[tuple[str, str]] = []
        self.seen: set[tuple[str, bytes]] = set()
        self.numbers: list[int | None] = [None, None, 0]
        self.illegal = 0

    def add(self, turn: int | None, role: str, digest: bytes, last: str) -> None:
        if turn is not None and turn != self.numbers[1]:
            low, _, different = self.numbers
            self.numbers = [turn if low is None else low, turn, different + 1]
        fault = BLANK if not last else DUPLICATE if (role, digest) in self.seen else SOUND if last in ".!?" else TRUNCATED
        self.seen.add((role, digest))
        if self.turns and self.turns[-1][0] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.turns.append((role[:1], fault))

    def counts(self) -> tuple[int, ...]:
        low, high, different = self.numbers
        gaps = 0 if low is None else high - low + 1 - different
        faults = [fault for _, fault in self.turns]
        return gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), self.illegal


def _walk(batches: Iterable[pa.RecordBatch], costs: Costs) -> Iterator[tuple[_Facts, int, str, Iterator[tuple[str, str, str]]]]:
    """Every conversation's facts, cost and edits, and its turns as (edit, role, text), to be read before the next one."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    row = next(rows, None)
    while row is not None:
        facts = _Facts(row[0])
        while row is not None and row[0] == facts.conv_id and row[1] < 2:
            if row[1] == 1:
                facts.add(*row[2:6])
            row = next(rows, None)
        facts.seen.clear()
        cost, audit = cheapest_edits(facts.turns, costs)

        def turns() -> Iterator[tuple[str, str, str]]:
            nonlocal row
            state = START
            for edit in audit:
                role = text = ""
                if edit != "I":
                    role, text = row[3], row[6]
                    row = next(rows, None)
                state = step(state, edit, role[:1])
                yield edit, role if edit in "KD" else ROLES[state], text

        yield facts, cost, audit, turns()


def _ordered(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Conversations side by side, each with its facts first (part 1) and then its texts (part 2), in order."""
    own = lambda c: F.coalesce(c, F.lit(" "))
    read = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), own(F.col("role")).alias("role"), own(F.col("text")).alias("text"))
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    known = read.select("conv_id", "turn", "role", F.unhex(F.md5("text")).alias("digest"), last.alias("last"), "text")
    part = lambda n, text: F.struct(F.lit(n).alias("part"), text.alias("text"))
    twice = known.withColumn("of", F.explode(F.array(part(1, F.lit(None).cast("string")), part(2, F.col("text")))))
    rows = twice.select("conv_id", "of.part", "turn", "role", "digest", "last", "of.text")
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(0).alias("part")).distinct(), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest")


def _packed(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of some megabytes."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)

    for row in rows:
        held.append(row)
        size += 100 + sum(len(value) for value in row if isinstance(value, str))
        if size > 1 << 22:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def repaired_turns(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The turns (conv_id, position, edit, role, text) of repaired ``turns`` (conv_id, turn, role, text), deleted ones included.

    ``edit`` is K, R, D or I for kept, given another role, deleted and inserted.
    """
    schema = pa.schema({"conv_id": pa.int64(), "position": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edited = ((facts.conv_id, at, *turn) for facts, _, _, own in _walk(batches, costs) for at, turn in enumerate(own))
        yield from _packed(edited, schema)

    return _ordered(turns, None).mapInArrow(run, "conv_id long, position long, edit string, role string, text string")


def _digest(edited: Iterable[tuple[str, str, str]]) -> str:
    """SHA-256 of the turns that stay, as lines ``role:text``."""
    digest, between = hashlib.sha256(), b""
    for edit, role, text in edited:
        if edit != "D":
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
    return digest.hexdigest()


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a digest of the repaired turns.

    ``gaps`` counts the missing numbers between the first and last turn, ``illegal``
    the neighbours whose roles may not follow each other.  Conversations that only
    ``conversations`` (conv_id) knows have a row too.
    """
    counts = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema({name: pa.int64() for name in counts} | {"audit": pa.string(), "repaired_sha256": pa.string()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = ((facts.conv_id, *facts.counts(), cost, audit, _digest(edited)) for facts, cost, audit, edited in _walk(batches, costs))
        yield from _packed(reports, schema)

    return _ordered(turns, conversations).mapInArrow(run, ", ".join(f"{name} long" for name in counts) + ", audit string, repaired_sha256 string")
