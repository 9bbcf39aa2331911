"""Ranked search against a direct computation of all scores."""

from __future__ import annotations

import math
import random

from loomwork.operators.search import BLOCK, MOST_QUERIES, query_parts, search, write_index
from loomwork.plans.news import related_articles
from loomwork.session import fresh_output_path


def _all_scores(docs, queries, k=10):
    mean = sum(map(len, docs.values())) / len(docs)
    for own, terms in queries.items():
        found = []
        for i, words in docs.items():
            score = 0.0
            for t in set(terms) & set(words) if i != own else ():
                n, f = sum(t in d for d in docs.values()), words.count(t)
                score += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean)
            if score:
                found.append((-round(score, 6), i))
        yield from ((own, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1))


def test_best_documents_equal_all_scores(spark):
    chance = random.Random(6)
    word = lambda: f"w{int(chance.expovariate(0.1))}"
    docs = {i: [word() for _ in range(chance.randint(0, 30))] for i in range(80)} | {80: ["w1"], 81: ["w1"]}
    queries = {i: [word() for _ in range(chance.randint(0, 6))] for i in range(80)}
    frame = lambda rows: spark.createDataFrame(list(rows.items()), "id long, terms array<string>")
    expected = list(_all_scores(docs, queries))
    for block in (15, 1000):
        path = fresh_output_path(spark, "index")
        write_index(frame(docs), path, block=block)
        got = sorted(tuple(r) for r in search(spark, path, frame(queries), block=block).collect())
        assert [r[:3] for r in got] == [r[:3] for r in expected]
        assert all(abs(a[3] - b[3]) < 2e-6 for a, b in zip(got, expected))
    assert search(spark, path, frame(queries).limit(0)).collect() == []


def test_related_articles_ignore_copies(spark):
    text = lambda title, content: "ï".join(["科技", title, "", content])
    own = [text("Red apples", "apples grow on trees"), text("Trees!", "the red tree trees"), text("Stones", "hard stones and the red"), "a line too short"]
    run = lambda rows: sorted(
        tuple(r) for r in related_articles(
            spark.createDataFrame(list(enumerate(rows, 1)), "line_no long, line string"), r"[A-Za-z]+|\S", ["The"], fresh_output_path(spark, "index")
        ).collect()
    )
    got = run(own)
    assert [r[:3] for r in got] == [(1, 1, 2), (1, 2, 3), (2, 1, 1)] and run(own + own) == got


def test_the_index_is_sent_to_few_parts_of_the_queries():
    assert query_parts(0, 0, cores=12) == query_parts(BLOCK, 1, cores=12) == 1
    assert query_parts(3 * BLOCK, 3, cores=12) == 3  # all cores have work
    for blocks in (10, 60, 600):
        assert query_parts(blocks * BLOCK, blocks, cores=12) == max(4 if blocks == 10 else 1, blocks // MOST_QUERIES)
