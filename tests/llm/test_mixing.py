"""Word targets against step-by-step sharing, and how near the mix comes to them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from loomwork.llm.mixing import cyclic_weights, mix_sources


def _shared(sizes, weights, share=1.5, most=2):
    """Targets by handing out what is over the limit again and again."""
    target = dict.fromkeys(sizes, 0.0)
    left = share * sum(sizes.values())
    while left > 1e-6 and (open_ := [s for s in sizes if target[s] < most * sizes[s] - 1e-9]):
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        for s in open_:
            target[s] = min(target[s], most * sizes[s])
    return target


def _docs(spark, rows):
    return spark.createDataFrame([(*r, 5, "c") for r in rows], "doc_id long, text string, source string, size int, key string")


def test_targets_are_met_and_reruns_agree(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(3, 1))), rng.choice(["a", "a", "a", "b", "c", "d", "Z", None])) for i in range(900)]
    rows += [(1000 + i, "one copied text of seven words here", "a") for i in range(500)] + [(2000, None, "b"), (2001, "", "e"), (None, "x y", "b"), (7, rows[7][1], rows[7][2])]
    docs = _docs(spark, rows)
    got = mix_sources(docs, cyclic_weights(docs, [3, 1, 2])).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5), cyclic_weights(docs, [3, 1, 2])).collect()), key=str)
    sizes, source = defaultdict(int), {}
    for i, text, s in rows:
        sizes[s] += len((text or "").split())
        source[i] = s
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = _shared(sizes, {s: [3, 1, 2][i % 3] for i, s in enumerate(order)})
    taken = defaultdict(int)
    assert len(got) == len(rows)
    for r in got:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(expected[s]) and 0 <= r["copies"] <= 2
        taken[s] += r["taken"]
    for s in sizes:
        assert taken[s] == pytest.approx(expected[s], rel=0.01, abs=3)


def test_small_and_empty_tables(spark):
    docs = _docs(spark, [(1, "a b c", "x"), (2, None, None)])
    assert {r["doc_id"]: r["taken"] for r in mix_sources(docs, cyclic_weights(docs, [1])).collect()} in ({1: 3, 2: 0}, {1: 6, 2: 0})
    assert mix_sources(docs.limit(0), cyclic_weights(docs, [1])).collect() == []
