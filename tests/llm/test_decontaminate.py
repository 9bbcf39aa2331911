"""Shared passages against a direct search over small made-up texts."""

from __future__ import annotations

import random
import re

from loomwork.llm.decontaminate import find_passages


def _words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def _expected(docs, items, window=10):
    out = []
    for i, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, passage in items:
            own = _words(passage)
            n = min(len(own), window)
            runs = {tuple(own[j : j + n]) for j in range(len(own) - n + 1)} if own else set()
            for p in range(len(words) - n + 1):
                if tuple(words[p : p + n]) in runs:
                    hit.update(range(p, p + n))
                    found |= {str(item)} if item is not None else set()
        out.append((i, len(words), len(hit), tuple(sorted(found))))
    return sorted(out, key=str)


def _rows(spark, docs, items):
    d = spark.createDataFrame([(*r, "x", 3) for r in docs], "doc_id long, text string, item_id string, length int")
    b = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, doc_id int")
    return sorted(((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in find_passages(d, b).collect()), key=str)


def test_equals_direct_search(spark):
    rng = random.Random(2)
    vocabulary = ["the", "Of", "x9", "école", "École", "run", "a"]
    texts = [[rng.choice(vocabulary) for _ in range(n)] for n in (40, 12, 10, 9, 4, 25, 1)]
    items = [(i, ", ".join(t)) for i, t in enumerate(texts)] + [(7, None), (8, "..."), (None, items_text := "no id but ten words here to be found by all"), (0, items_text)]
    docs = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60)))) for i in range(30)]
    docs += [(30 + i, "before the. " + "-".join(t[2:]).upper() + " after") for i, t in enumerate(texts)]
    docs += [(90, None), (91, ""), (92, "so " * 5000 + items_text), (None, items_text), (92, "second text, same id"), (91, "")]
    items.pop(6)  # a one-word item would mark nearly every text; it has a test of its own
    assert _rows(spark, docs, items) == _expected(docs, items)


def test_one_word_items_and_empty_tables(spark):
    docs = [(1, "Find the needle, needle!"), (2, "nothing")]
    assert _rows(spark, docs, [(5, "needle")]) == _expected(docs, [(5, "needle")])
    assert _rows(spark, docs, []) == _expected(docs, [])
    assert _rows(spark, [], [(5, "needle")]) == []
