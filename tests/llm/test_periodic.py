"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from loomwork.llm import periodic
from loomwork.llm.queries import periodic_run_report


def _plain_runs(words, min_length=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_length, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def _texts():
    chance = random.Random(5)
    for _ in range(150):  # made-up words, half of them in repeated stretches
        words, size = [], chance.choice([0, 20, 100, 500])
        while len(words) < size:
            unit = [chance.choice("ab") for _ in range(chance.randint(1, 60))]
            words += (unit * 7)[: chance.randint(1, 6 * len(unit))]
        yield words


def test_runs_equal_a_plain_search(monkeypatch):
    texts = list(_texts())
    expected = [_plain_runs(t) for t in texts]
    assert sum(map(len, expected)) > 50
    runs = lambda: [sorted((s, p, n) for s, n, p in r.tolist()) for r in periodic.periodic_runs(texts)]
    assert runs() == expected
    monkeypatch.setattr(periodic, "_LONGEST_BLOCK", 16)  # long periods in several windows
    assert runs() == expected


def test_transform_is_exact():
    rows = np.random.default_rng(1).integers(-3_000_000, 3_000_000, (3, 4096)).astype(float)
    back = periodic.restore(periodic.transform(rows.copy()))
    assert ((back - rows * 4096) % periodic.PRIME == 0).all()


def test_odd_texts_and_report(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "a " * 24), (4, "a " * 24), (5, "a " * 23), (6, "x " + "a b " * 50_000 + "y"), (None, "é  " * 30)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int")
    found = docs.select("doc_id", periodic.find_periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*").collect()
    got = sorted(((r["doc_id"] or 0, list(zip(r["start"], r["length"], r["period"])), r["collapsed"]) for r in found))
    assert got == [
        (0, [(0, 30, 1)], "é "), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 24, 1)], "a"), (4, [(0, 24, 1)], "a"),
        (5, [], " ".join("a" * 23)), (6, [(1, 100_000, 2)], "x a b y"),
    ]
    report = {r["doc_id"]: r for r in periodic_run_report(docs).collect()}
    assert report[6][1:6] == (1, 1, 100_000, 2, 50_000_000) and report[1][1:6] == (0, None, None, None, None)
    assert periodic_run_report(docs.limit(0)).collect() == []
