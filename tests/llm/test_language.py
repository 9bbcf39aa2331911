"""Language predictions on held-out documents and on odd rows."""

from __future__ import annotations

import numpy as np

from loomwork.llm.language import LanguageModel, add_language, fit_language_model
from loomwork.llm.queries import document_languages
from loomwork.sources.tables import read_table


def test_held_out_documents_get_their_language(spark, sf001):
    truth = {r["doc_id"]: r["lang"] for r in read_table(spark, sf001, "documents").collect()}
    held = [r for r in document_languages(spark, sf001).collect() if r["held_out"]]
    assert len(held) > 150 and all(0 <= r["score"] <= 1 for r in held)
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.97 * len(held)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der Hund und die Katze", "de", "x"), (3, None, "fr", None), (4, "l'été", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    model = fit_language_model(docs)
    assert model.languages == ["de", "en"]
    asked = spark.createDataFrame(
        [(1, None), (1, None), (2, ""), (3, "12 ?! _"), (None, "The dog"), (5, "und " * 700_000), (6, "漢字")], "doc_id long, text string"
    )
    got = [tuple(r["language"]) for r in add_language(asked, model).collect()]
    assert got[:4] == [("und", 0.0)] * 4 and [g[0] for g in got[4:6]] == ["en", "de"]
    empty = fit_language_model(docs.limit(0))
    assert [r["language"]["lang"] for r in add_language(asked, empty).collect()] == ["und"] * 7
    assert add_language(asked.limit(0), model).collect() == []


def test_signs_and_numbers_are_no_letters():
    model = LanguageModel(["en"], np.zeros(1), np.zeros((1 << 16, 1), np.float32))
    assert [model.predict(t)[0] for t in ("½ ² ①", "12_3", "é", "漢")] == ["und", "und", "en", "en"]
