"""Repair of damaged conversations by generalised LR parsing.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn:

    talk -> nothing | pairs | system pairs        pairs -> user assistant | pairs user assistant

Each turn may be kept, given another role or deleted, and empty turns may be inserted. The
parser follows all choices at once on a graph-structured stack. Stacks with the same top can go
on in the same ways, so only the one with the smallest cost, and then the first edits
by their letters, lives on.
"""

from __future__ import annotations

from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: State and role's initial -> state after the shift. The reductions that follow an assistant turn
#: leave ``pairs`` on top: from ``opened`` over what lay below it, from ``asked`` over the earlier pairs too.
_SHIFTS = {("start", "s"): "system", ("start", "u"): "opened", ("system", "u"): "opened", ("pairs", "u"): "asked"}
_REDUCTIONS = {"opened": 1, "asked": 2}
_FAULTLESS_PAIRS = {"su", "ua", "au"}
_DELETE, _REROLE, _INSERT, _KEEP_TRUNCATED = 2, 1, 5, 5
#: Conversations are held in parts of so many turn numbers.
PART_TURNS = 256
_SPACE = r"[\x20\x09-\x0D]"


class _Top(NamedTuple):
    """Top of a stack: the edits that lead to it, and the stack below."""

    cost: int
    edits: str
    state: str
    below: _Top | None


def _read(top: _Top, initial: str, cost: int, edit: str) -> _Top | None:
    """The stack after one more turn, if the grammar allows it there."""
    if initial == "a" and (symbols := _REDUCTIONS.get(top.state)):
        rest = top
        for _ in range(symbols):
            rest = rest.below
        return _Top(top.cost + cost, top.edits + edit, "pairs", rest)
    after = _SHIFTS.get((top.state, initial))
    return after and _Top(top.cost + cost, top.edits + edit, after, top)


def _merge(tops: dict[str, _Top], new: _Top | None) -> bool:
    """Let the better of two stacks with the same top live on; true if it is the new one."""
    if new is None or (old := tops.get(new.state)) and old[:2] <= new[:2]:
        return False
    tops[new.state] = new
    return True


def _insert(tops: dict[str, _Top]) -> None:
    """Add the stacks that inserted turns lead to."""
    waiting = list(tops.values())
    while waiting:
        top = waiting.pop()
        for initial in "ua":
            if _merge(tops, new := _read(top, initial, _INSERT, "I")):
                waiting.append(new)


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest repair; the smallest letters among equals.

    Each turn has its role's initial, whether it must go, and whether it is truncated.
    """
    tops, settled = {"start": _Top(0, "", "start", None)}, []
    for n, (initial, must_go, truncated) in enumerate(turns, 1):
        _insert(tops)
        after: dict[str, _Top] = {}
        for top in tops.values():
            _merge(after, top._replace(cost=top.cost + _DELETE, edits=top.edits + "D"))
            if not must_go:
                more = _KEEP_TRUNCATED if truncated else 0
                _merge(after, _read(top, initial, more, "K"))
                _merge(after, _read(top, "u", _REROLE + more, "R"))
                _merge(after, _read(top, "a", _REROLE + more, "R"))
        tops = after
        if n % 64 == 0:  # edits that all stacks share are settled
            shared = commonprefix([top.edits for top in tops.values()])
            settled.append(shared)
            tops = {state: top._replace(edits=top.edits[len(shared) :]) for state, top in tops.items()}
    _insert(tops)
    best = min(tops[state] for state in ("start", "pairs") if state in tops)
    return best.cost, "".join(settled) + best.edits


def _edits_by_turn(turns: list[tuple[str, bool, bool]], edits: str) -> list[str]:
    """For each turn the edits up to it: D, K, U or A for a new role, u or a for an inserted turn of that role."""
    found, own, asked, place = [], "", False, 0
    for edit in edits:
        if edit in "RI":
            own += ("a" if asked else "u") if edit == "I" else ("A" if asked else "U")
        else:
            own += edit
        if edit in "RI" or (edit == "K" and turns[place][0] != "s"):
            asked = not asked
        if edit != "I":
            place += 1
            found.append(own)
            own = ""
    found[-1] += own
    return found


def _repair(conversations: pd.Series) -> pd.DataFrame:
    """Counts, cost and each part's edits for conversations given as arrays of their parts' marks and text hashes."""
    rows = []
    for parts in conversations:
        marks = "".join(p["marks"] for p in parts)
        initials, faults = marks[::2], marks[1::2]
        seen, turns, counts = set(), [], {"b": 0, "d": 0, "t": 0, "-": 0}
        hashes = (h for p in parts for h in p["hashes"])
        for initial, fault, text in zip(initials, faults, hashes):
            if fault != "b" and text in seen:
                fault = "d"
            seen.add(text)
            counts[fault] += 1
            turns.append((initial, fault in "bd", fault == "t"))
        illegal = sum(a + b not in _FAULTLESS_PAIRS for a, b in zip(initials, initials[1:]))
        cost, edits = cheapest_edits(turns)
        by_turn, by_part = iter(_edits_by_turn(turns, edits)), []
        for part in parts:
            by_part.append(" ".join(next(by_turn) for _ in part["hashes"]))
        rows.append((counts["b"], counts["d"], counts["t"], illegal, cost, by_part))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "edits"])


def _new_turns(turn: Column, edits: Column) -> Column:
    """The turns that one turn's edits leave; null where one is deleted."""
    made = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    user, assistant = F.lit("user"), F.lit("assistant")
    return F.transform(
        F.split(edits, ""),
        lambda e: F.when(e == "K", made(turn["role"], turn["text"])).when(e == "U", made(user, turn["text"]))
        .when(e == "A", made(assistant, turn["text"])).when(e == "u", made(user, F.lit(""))).when(e == "a", made(assistant, F.lit(""))),
    )


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Repair every conversation of a table with the columns ``turn``, ``role`` and ``text`` at the least cost.

    A turn's first fault counts: blank, duplicate (role and text stood earlier) or truncated (the last
    character is no ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted. Turns go by number, those
    without one first, then by role and text. Null roles and texts are one space; rows without an id are
    one conversation.

    Returns each conversation in parts of 256 turn numbers, so that no row holds a long one: the id, ``part``,
    ``first_turn``, ``last_turn`` and ``n_turns`` (distinct) as found, ``edits`` (initials of Keep, Rerole, Delete and
    Insert) and ``turns`` (the repaired ones, with role and text). The first part has the
    conversation's ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not follow each other) and
    ``cost``; the others have zeros.
    """
    text, role = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("text", "role"))
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 62))).alias("part")
    parts = (
        turns.select(F.struct(F.col(id_col).alias("id")).alias("key"), part, F.struct("turn", role, text).alias("t"))
        .groupBy("key", "part")
        .agg(F.array_sort(F.collect_list("t")).alias("turns"))
    )
    fault = lambda t: (
        F.when(~t["text"].rlike(r"[^\x20\x09-\x0D]"), "b").when(~t["text"].rlike(rf"[.!?]{_SPACE}*\z"), "t").otherwise("-")
    )
    initial = lambda t: F.when(F.substring(t["role"], 1, 1).isin("s", "u", "a"), F.substring(t["role"], 1, 1)).otherwise("x")
    marks = parts.select(
        "key",
        F.struct(
            "part",
            F.array_join(F.transform("turns", lambda t: F.concat(initial(t), fault(t))), "").alias("marks"),
            F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("hashes"),
        ).alias("p"),
    )
    repair = F.pandas_udf(_repair, "blank long, duplicate long, truncated long, illegal long, cost long, edits array<string>")
    repaired = marks.groupBy("key").agg(F.array_sort(F.collect_list("p")).alias("p")).select("key", "p.part", repair("p").alias("r"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    edits = repaired.select("key", "r", F.posexplode(F.arrays_zip("part", F.col("r.edits").alias("edits"))).alias("n", "e")).select(
        "key", "e.part", "e.edits", *(F.when(F.col("n") == 0, F.col(f"r.{c}")).otherwise(0).alias(c) for c in counts)
    )
    numbers = F.transform("turns", lambda t: t["turn"])
    return parts.join(edits, ["key", "part"]).select(
        F.col("key.id").alias(id_col),
        "part",
        F.array_min(numbers).alias("first_turn"),
        F.array_max(numbers).alias("last_turn"),
        F.size(F.array_distinct(F.array_compact(numbers))).cast("long").alias("n_turns"),
        *counts,
        F.translate("edits", "UAua ", "RRII").alias("edits"),
        F.array_compact(F.flatten(F.zip_with("turns", F.split("edits", " "), _new_turns))).alias("turns"),
    )
