"""Conversation repair against trying every way of editing. The chat turns are made up for the tests."""

import hashlib
import heapq
import re

import numpy as np
import pytest

from macropanel.llm.conversations import AT_END, Checkpoints, Turn, cheapest_edits, missing_turns, repair_audit, \
    repair_conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def every_way(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Cheapest cost, first audit and repaired turns, by search over whole edit strings."""
    todo = [(0, "", 0, "", ())]
    seen = set()
    while todo:
        cost, audit, i, last, left = heapq.heappop(todo)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(left)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        to = FOLLOWS[last]
        heapq.heappush(todo, (cost + 2, audit + "I", i, to, (*left, f"{NAMES[to]}:")))
        if i == len(rows):
            continue
        role, text, fault = rows[i]
        heapq.heappush(todo, (cost + 3, audit + "D", i + 1, last, left))
        if fault in ("blank", "duplicate"):
            continue
        extra = fault == "truncated"
        if role[:1] == to or (role[:1] == "s" and last == ""):
            heapq.heappush(todo, (cost + extra, audit + "K", i + 1, role[:1], (*left, f"{role}:{text}")))
        heapq.heappush(todo, (cost + 2 + extra, audit + "R", i + 1, to, (*left, f"{NAMES[to]}:{text}")))


def with_faults(rows: list[tuple]) -> list[tuple[str, str, str | None]]:
    out, seen = [], set()
    for role, text in rows:
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\v\f\r")
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def random_rows(random, n: int) -> list[tuple]:
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "cut off", "", None, " \n", "Why?\n", "漢 ok. ", "."]
    return [(roles[min(4, int(random.exponential(1.3)))], texts[int(random.integers(len(texts)))] if random.random() < 0.6
             else f"Answer {random.integers(1000)}.") for _ in range(n)]


def test_equals_trying_every_way(spark):
    random = np.random.default_rng(11)
    rows, want = [], {}
    for conv in [None, *range(300)]:
        turns = random_rows(random, int(random.integers(1, 12)))
        if conv == 7:
            turns = turns + [("user", "Again.")] * 500  # copies of one turn
        numbers = [None, *np.cumsum(random.integers(1, 3, len(turns)))][:len(turns)] if conv != 7 else [
            *range(len(turns) - 500), *[1000] * 500]
        rows += [(conv, None if t is None else int(t), *turn, "own") for t, turn in zip(numbers, turns)]
        faulty = with_faults(turns)
        cost, audit, left = every_way(faulty)
        initials = [r[0][:1] for r in faulty]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        counts = [sum(r[2] == f for r in faulty) for f in ("blank", "duplicate", "truncated")]
        want[conv] = (*counts, illegal, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest())
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, step string")
    got = {r[0]: tuple(r[1:]) for r in repair_audit(repair_conversations(frame.repartition(7))).collect()}
    assert got == want
    assert repair_audit(repair_conversations(frame.limit(0))).count() == 0


def test_long_conversation_keeps_few_costs():
    random = np.random.default_rng(5)
    rows = with_faults(random_rows(random, 3000))
    turns = [Turn(role[:1], fault, 0) for role, _, fault in rows]
    points = Checkpoints(reversed(turns))
    assert len(points.kept) <= 2 * points.size + 1 and points.size <= 64 and points.kept[0] == AT_END
    cost, audit, _ = every_way(rows)
    assert "".join(e[0] for e in cheapest_edits(points, ((t, None) for t in turns))) == audit
    assert re.fullmatch("[KRDI]*", audit) and cost == points.kept[-1][0] or len(turns) % points.size


@pytest.mark.parametrize("turns, gaps", [([1, 2, 3], 0), ([1, 5, 5, None], 3), ([None], 0)])
def test_missing_turns(spark, turns, gaps):
    assert missing_turns(spark.createDataFrame([(1, t) for t in turns], "conv_id long, turn long")).first()["gaps"] == gaps
