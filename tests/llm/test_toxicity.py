"""Toxicity on held-out documents, on unseen misspellings and on odd rows."""

from __future__ import annotations

import os
import random

from loomwork.llm.queries import document_toxicity
from loomwork.llm.toxicity import add_toxicity, fit_texts, fit_toxicity_model
from loomwork.sources.tables import read_table

_SYLLABLES = "ri ver hou se mor ning an swer pa per win dow ta ble gar den let ter sim ple yel low qui et ro ad".split()


def _text(rng, n, *insults):
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randrange(1, 4))) for _ in range(n)]
    for insult in insults:
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


def test_held_out_ranking(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = {r["doc_id"]: r["toxic"] for r in read_table(spark, folder, "labels").collect()}
    held = [r for r in document_toxicity(spark, folder).collect() if r["held_out"] and r["doc_id"] in truth]
    toxic = [r["score"] for r in held if truth[r["doc_id"]]]
    clean = [r["score"] for r in held if not truth[r["doc_id"]]]
    assert sum((a > b) + (a == b) / 2 for a in toxic for b in clean) >= 0.93 * len(toxic) * len(clean)
    assert sum(s >= 0.5 for s in clean) <= 0.02 * len(clean)


def test_misspelled_insults_in_short_and_long_texts():
    rng = random.Random(6)  # made-up training texts with mild insults
    texts = [_text(rng, 60, *rng.choices(["scoundrel", "scoundrels", "blockhead", "blockheaded"], k=2)) for _ in range(80)]
    model = fit_texts(texts + [_text(rng, 60) for _ in range(300)], [1] * 80 + [0] * 300)
    seen = [_text(rng, n, "scoundrel", "blockhead") for n in (20, 30)]
    misspelled = [_text(rng, n, "scoundrell", "blockheadz", "scoundrelss") for n in (20, 30)]
    clean = [model.score(t) for t in (None, "", " .. ", _text(rng, 30), _text(rng, 20_000))]
    assert min(model.score(t) for t in seen) > max(clean) and model.score(None) < 0.5
    assert min(model.score(t) for t in misspelled) > max(clean)
    assert model.score(_text(rng, 20_000) + " scoundrel blockhead " + _text(rng, 20_000)) > max(clean)


def test_odd_rows(spark):
    schema = "doc_id long, text string, toxic int, toxicity string"
    rows = [(1, "you scoundrel", 1, None), (2, "a quiet house", 0, "x"), (3, None, 1, "x"), (None, "no label", None, None)]
    docs = spark.createDataFrame(rows + rows[:1], schema)
    scored = add_toxicity(docs, fit_toxicity_model(docs))
    assert len([r for r in scored.collect() if 0 <= r["toxicity"] <= 1]) == 5
    assert add_toxicity(docs.limit(0), fit_toxicity_model(docs.limit(0))).collect() == []
    assert all(r["toxicity"] < 0.5 for r in add_toxicity(docs, fit_toxicity_model(docs.where("doc_id = 2"))).collect())
