"""Conversation repair against a search over all edits."""

from __future__ import annotations

import heapq
import random

from loomwork.llm.conversations import cheapest_edits, repair_conversations
from loomwork.llm.queries import conversation_repairs


def _search(turns):
    """Cheapest first over places and what may come next: anything, a user, or an assistant turn."""
    heap, done = [(0, "", 0, "start")], set()
    while heap:
        cost, edits, place, state = heapq.heappop(heap)
        if (place, state) in done:
            continue
        done.add((place, state))
        if place == len(turns) and state in ("start", "pairs"):
            return cost, edits
        wanted, after = ("a", "pairs") if state == "open" else ("u", "open")
        heapq.heappush(heap, (cost + 5, edits + "I", place, after))
        if place < len(turns):
            initial, must_go, truncated = turns[place]
            heapq.heappush(heap, (cost + 2, edits + "D", place + 1, state))
            if not must_go:
                more = 5 * truncated
                heapq.heappush(heap, (cost + 1 + more, edits + "R", place + 1, after))
                if initial == wanted:
                    heapq.heappush(heap, (cost + more, edits + "K", place + 1, after))
                if initial == "s" and state == "start":
                    heapq.heappush(heap, (cost + more, edits + "K", place + 1, "system"))


def test_edits_equal_a_full_search():
    chance = random.Random(2)
    for _ in range(2000):
        turns = [(chance.choice("suuuaaax"), chance.random() < 0.1, chance.random() < 0.2) for _ in range(chance.randint(0, 12))]
        assert cheapest_edits(turns) == _search(turns)
    long = [(chance.choice("suuaax"), chance.random() < 0.1, chance.random() < 0.1) for _ in range(2000)]
    assert cheapest_edits(long) == _search(long)


# The conversations below are made up for these tests.
_TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "assistant", " \n"), (2, 3, "assistant", "Yes?"),
    (3, None, None, None), (3, 5, "user", "cut of"),
    (None, 1, "user", "One."), (None, 2, "user", "Two."),
]


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "x") for t in _TURNS], "conv_id long, turn long, role string, text string, part string")
    got = {r["conv_id"]: (r["edits"], r["cost"], [tuple(t) for t in r["turns"]]) for r in repair_conversations(turns).where("part >= 0").collect()}
    assert got[1] == ("KKK", 0, [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")])
    assert got[2] == ("KDDK", 4, [("user", "Hi."), ("assistant", "Yes?")])
    assert got[3][0] == "D" and got[None] == ("KR", 1, [("user", "One."), ("assistant", "Two.")])
    assert repair_conversations(turns.limit(0)).collect() == []


def test_long_conversations_come_in_parts_and_are_reported_whole(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(1000) if i != 500]
    rows.append((7, 900, "user", "Turn 2."))  # a repeat of a turn in another part
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = repair_conversations(turns).collect()
    assert len(parts) == 4 and max(len(p["turns"]) for p in parts) <= 257
    ids = turns.select("conv_id").union(spark.range(8, 9))
    report = {r["conv_id"]: r for r in conversation_repairs(turns, ids).collect()}
    marks = [(r[2][0], r[3] == "Turn 2." and r[1] == 900, False) for r in sorted(rows)]
    cost, edits = cheapest_edits(marks)
    assert report[7][1:8] == (1, 0, 1, 0, 2, cost, edits)
    assert report[8][1:8] == (0, 0, 0, 0, 0, 0, "")
