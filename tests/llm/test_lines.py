"""Line removal against a direct computation over small texts."""

from __future__ import annotations

import random

from loomwork.llm.lines import LineRuns, drop_repeated_lines

_LAST = 1 << 63


def _expected(rows, min_chars=10):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))

    order = lambda i: _LAST if i is None else i
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), _LAST), order(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or first[key(x)] == order(i)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_equals_direct_computation(spark):
    rng = random.Random(1)
    pool = [f"shared line number {i}" for i in range(12)] + ["short", "", "  Shared LINE number 3\t", "É a long enough line", "é a long enough line"]
    rows = [(i * 7 % 40, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 9)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "\n"), (3, rows[0][1]), (None, "only rows without an id\nshared line number 1"),
             (103, "\n".join(pool[:12] * 300))]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, n_lines int, line string")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == _expected(rows)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_full_levels_are_merged(spark):
    runs = LineRuns(spark, buckets=2, fan_in=2)
    for i in range(4):
        keys = spark.createDataFrame([(i, 0), (i + 10, 0)], "line_hash long, line_check int")
        runs.add(runs.unseen(keys))
    assert len(runs.runs()) == 1
    probe = spark.createDataFrame([(i, 0) for i in range(20)], "line_hash long, line_check int")
    assert sorted(r[0] for r in runs.unseen(probe).collect()) == [4, 5, 6, 7, 8, 9, 14, 15, 16, 17, 18, 19]
