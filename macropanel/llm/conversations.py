"""Repairing the structure of conversations by the cheapest edits.

A conversation should read: perhaps one system turn, then user and assistant in turn, ending with
the assistant; or nothing at all. Turns are kept, given the other role, deleted or inserted. The
cheapest way from each state to the end follows from the last turn backwards, but the edits
are told from the first turn on. So the backward pass keeps its costs only at about one turn in
every square root of the conversation's length, and the forward pass works them out again for one
stretch at a time. Memory then grows with that square root, however long a conversation is.

Both passes run in one sorted stream: every turn comes twice, first in short and in reverse
order, then whole and in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# What was read so far: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
#: The only user or assistant turn that may follow, by state.
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NEVER = 1 << 60

Costs = tuple[int, int, int, int]  # to the end of the conversation, by state


class Turn(NamedTuple):
    """What decides about a turn: initial of its role, fault, and how many copies follow it at once."""

    initial: str
    fault: str | None
    copies: int


def after_keeping(state: int, initial: str) -> int | None:
    """State after a turn that keeps its role; None if it cannot stand here."""
    if initial == "s":
        return SYSTEM if state == START else None
    to = FOLLOWING[state]
    return to if initial == ROLE_OF[to][0] else None


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(c, INSERT_COST + costs[FOLLOWING[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


AT_END = _with_inserts([0, NEVER, NEVER, 0])


def options(turn: Turn, state: int, later: Costs) -> Iterator[tuple[str, int, int]]:
    """Edits that settle this turn: (edit, next state, cost up to the end), in order of their initials."""
    yield DELETE, state, DELETE_COST + later[state]
    if turn.fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if turn.fault == TRUNCATED else 0
    to = after_keeping(state, turn.initial)
    if to is not None:
        yield KEEP, to, extra + later[to]
    to = FOLLOWING[state]
    yield REROLE, to, REROLE_COST + extra + later[to]


@cache
def _step(initial: str, fault: str | None, later: Costs) -> Costs:
    turn = Turn(initial, fault, 0)
    return _with_inserts([min(cost for _, _, cost in options(turn, state, later)) for state in range(4)])


def costs_before(turn: Turn, later: Costs) -> Costs:
    """Costs from before the turn and its copies (which are deleted), given those after them."""
    base = min(later)
    ahead = _step(turn.initial, turn.fault, tuple(c - base for c in later))
    return tuple(c + base + DELETE_COST * turn.copies for c in ahead)


class Checkpoints:
    """Costs with 0, size, 2 * size ... turns left; ``size`` doubles as a conversation grows."""

    def __init__(self, reversed_turns: Iterable[Turn] = ()):
        self.size, self.left, self.kept = 1, 0, [AT_END]
        costs = AT_END
        for turn in reversed_turns:
            costs = costs_before(turn, costs)
            self.left += 1
            if self.left % self.size == 0:
                self.kept.append(costs)
                if len(self.kept) > 2 * self.size:
                    self.kept = self.kept[::2]
                    self.size *= 2


def cheapest_edits(points: Checkpoints, rows: Iterable[tuple[Turn, object]]) -> Iterator[tuple[str, int, Turn | None, object]]:
    """Edits in order: (edit, state after it, turn or None, what came with the turn).

    Of equally cheap ways the one whose initials come first in ASCII order. Copies are left out:
    each is a further deletion right after its turn.
    """
    rows, left, state = iter(rows), points.left, START
    while left:
        stop = (left - 1) // points.size
        stretch = [next(rows) for _ in range(left - stop * points.size)]
        costs = [points.kept[stop]]
        for turn, _ in reversed(stretch):
            costs.append(costs_before(turn, costs[-1]))
        for turn, row in stretch:
            now = costs.pop()
            copies = DELETE_COST * turn.copies
            while True:
                tight = {edit: to for edit, to, cost in options(turn, state, costs[-1]) if cost + copies == now[state]}
                if now[state] == INSERT_COST + now[FOLLOWING[state]]:
                    tight[INSERT] = FOLLOWING[state]
                edit = min(tight)
                state = tight[edit]
                if edit != INSERT:
                    break
                yield edit, state, None, None
            yield edit, state, turn, row
        left = stop * points.size
    while AT_END[state]:
        state = FOLLOWING[state]
        yield INSERT, state, None, None


def _faults(rows: DataFrame) -> DataFrame:
    """Distinct turns with ``copies`` (further rows like it), ``fault`` and keys ``k0``-``k3`` for their order."""
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    halves = [F.conv(F.substring(digest, at, 15), 16, 10).cast("long") for at in (1, 17)]
    turns = (rows.groupBy("conv_id", "turn", "role", "text").agg((F.count("*") - 1).alias("copies"))
             .withColumns({"k0": F.col("turn").isNotNull().cast("long"), "k1": F.coalesce("turn", F.lit(0)),
                           "k2": halves[0], "k3": halves[1]}))
    same = ["conv_id", "k2", "k3"]
    first = turns.groupBy(*same).agg(F.min(F.struct("k0", "k1")).alias("first")).select(
        *[F.col(c).alias(f"_{c}") for c in same], F.col("first.k0").alias("_k0"), F.col("first.k1").alias("_k1"))
    is_first = F.col("conv_id").eqNullSafe(F.col("_conv_id"))
    for k in ("k0", "k1", "k2", "k3"):
        is_first &= F.col(k) == F.col(f"_{k}")
    last_letter = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last_letter == "", BLANK).when(F.col("_k0").isNull(), DUPLICATE)
             .when(~last_letter.isin(".", "!", "?"), TRUNCATED))
    return turns.join(first, is_first, "left").select(
        "conv_id", "turn", "role", "text", "copies", fault.alias("fault"), "k0", "k1", "k2", "k3")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order.

    ``rows`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``; other columns are ignored. Turns are
    read in order of ``turn``, nulls first; different rows of one turn in a fixed order. Roles count by
    their first letter. Null texts are empty, and null roles are no role. A turn is faulty if it is blank,
    or repeats role and text of an earlier one, or (truncated) ends without ``.``, ``!`` or ``?``.

    Keeping costs nothing, another role or a new, empty turn 2, deleting 3 and is a must for blank
    and repeated turns; a truncated turn that stays costs 1. Returns conv_id, step (from 0), edit (K, R, D or
    I: keep, rerole, delete, insert), times (over 1 for copies deleted in a row), role and text after the
    edit, fault, turn and was_role. Partitions hold whole conversations in order; so one
    conversation is worked on by one task, but held by none. An empty table gives no rows.
    """
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    keys = ["k0", "k1", "k2", "k3"]
    turns = _faults(rows).withColumn("whole", F.lit(True))
    short = turns.withColumns({"whole": F.lit(False), "text": F.lit(None).cast("string"),
                               **{k: F.bitwise_not(F.col(k)) for k in keys}})
    stream = (turns.unionByName(short).repartition("conv_id").sortWithinPartitions("conv_id", "whole", *keys)
              .select("conv_id", "whole", "turn", "role", "text", "copies", "fault"))
    schema = (f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, step long, edit string, times long, role string, "
              "text string, fault string, turn long, was_role string")
    return stream.mapInArrow(_repair_stream, schema)


def _repair_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = Output()
    points = Checkpoints()
    for (conv, whole), rows in groupby(_tuples(batches, out), key=lambda r: r[:2]):
        pairs = ((Turn(r[3][:1], r[6], r[5]), r) for r in rows)
        if not whole:
            points = Checkpoints(turn for turn, _ in pairs)
            continue
        step = 0
        for edit, state, turn, row in cheapest_edits(points, pairs):
            if turn is None:
                yield from out.add((conv, step, edit, 1, ROLE_OF[state], "", None, None, None))
                step += 1
                continue
            _, _, number, role, text, copies, fault = row
            new_role, new_text = {DELETE: (None, None), KEEP: (role, text), REROLE: (ROLE_OF.get(state), text)}[edit]
            yield from out.add((conv, step, edit, 1, new_role, new_text, fault, number, role))
            step += 1
            if copies:
                again = BLANK if fault == BLANK else DUPLICATE
                yield from out.add((conv, step, DELETE, copies, None, None, again, number, role))
                step += copies
    yield from out.rest()


class Output:
    """Rows gathered to batches of bounded size; the first column has the type of the input's."""

    NAMES = ["conv_id", "step", "edit", "times", "role", "text", "fault", "turn", "was_role"]
    TYPES = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def __init__(self, names: list[str] = NAMES, types: list[pa.DataType | None] = TYPES):
        self.names, self.types, self.rows, self.letters = names, types, [], 0

    def add(self, row: tuple) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.letters += sum(len(v) for v in row if isinstance(v, str))
        if len(self.rows) >= 10_000 or self.letters > 1 << 24:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*self.rows), self.types)]
            yield pa.RecordBatch.from_arrays(columns, self.names)
            self.rows, self.letters = [], 0


def _tuples(batches: Iterator[pa.RecordBatch], out: Output) -> Iterator[tuple]:
    for batch in batches:
        out.types = [batch.schema.field(0).type, *out.types[1:]]
        yield from zip(*[column.to_pylist() for column in batch.columns])


def repair_audit(edits: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, what the repair costs, and a digest of what it gives.

    ``edits`` comes straight from :func:`repair_conversations`, whose partitions hold conversations whole and in order.
    ``blank``, ``duplicate`` and ``truncated`` count faulty turns, ``illegal`` neighbours whose roles do not
    follow on each other, ``audit`` lists the edits' initials, and ``repaired_sha256`` is that of the
    turns left, as lines ``role:text``.
    """
    counts = {"blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(), "cost": pa.int64()}
    kind = edits.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Output(["conv_id", *counts, "audit", "repaired_sha256"], [None, *counts.values(), pa.string(), pa.string()])
        for conv, rows in groupby(_tuples(batches, out), key=lambda r: r[0]):
            faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
            illegal = cost = 0
            before, initials, digest, separator = None, [], hashlib.sha256(), b""
            for _, _, edit, times, role, text, fault, _, was in rows:
                initials.append(edit * times)
                cost += times * {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
                if fault:
                    faults[fault] += times
                    cost += TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
                if was is not None:
                    illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
                    illegal += times - 1  # copies follow on each other
                    before = was[:1]
                if role is not None:
                    digest.update(separator + f"{role}:{text}".encode())
                    separator = b"\n"
            yield from out.add((conv, *faults.values(), illegal, cost, "".join(initials), digest.hexdigest()))
        yield from out.rest()

    return edits.mapInArrow(audit, schema)


def missing_turns(rows: DataFrame) -> DataFrame:
    """How many turn numbers each conversation skips between its first and its last: (conv_id, gaps)."""
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return rows.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))
