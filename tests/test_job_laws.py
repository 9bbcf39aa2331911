"""What every result of a job must satisfy, recomputed from the job's input or from its other columns."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from loomwork.operators import segmentation as S
from loomwork.operators import text as T
from loomwork.plans import demand, documents, news, ratings, svm
from loomwork.session import state_path


@pytest.fixture(scope="module")
def vectors(spark, sf001):
    return {r["line_no"]: (r["label"], r["features"]) for r in svm.read_svm_vectors(spark, sf001).collect()}


def test_products_of_vector_slots(spark, sf001, vectors):
    for r in svm.svm_interact(spark, sf001).collect():
        label, x = vectors[r["line_no"]]
        assert r["interaction"] == pytest.approx([label * x[i] * x[j] for i in (0, 1, 2) for j in (3, 4, 5)])
    powers = sorted(
        (e4, e3, e2, e1) for e1 in range(4) for e2 in range(4) for e3 in range(4) for e4 in range(4) if 1 <= e1 + e2 + e3 + e4 <= 3
    )
    for r in svm.svm_polynomial_expand(spark, sf001).collect():
        x1, x2, x3, x4 = vectors[r["line_no"]][1][:4]
        assert r["expanded"] == pytest.approx([x1**e1 * x2**e2 * x3**e3 * x4**e4 for e4, e3, e2, e1 in powers])


def test_chi_square_statistics(spark, sf001, vectors):
    binary = {r["line_no"]: r["binary"] for r in svm.svm_binarize(spark, sf001).collect()}
    rows = svm.svm_chi_square_select(spark, sf001).orderBy("slot").collect()
    for r in rows:
        seen = Counter((binary[k][r["slot"]], label) for k, (label, _) in vectors.items())
        values, labels = Counter(), Counter()
        for (v, y), n in seen.items():
            values[v] += n
            labels[y] += n
        expected = {(v, y): values[v] * labels[y] / len(vectors) for v in values for y in labels}
        dof = (len(values) - 1) * (len(labels) - 1)
        assert r["dof"] == dof
        assert r["statistic"] == pytest.approx(sum((seen[k] - e) ** 2 / e for k, e in expected.items()) if dof else 0.0)
    best = min((r for r in rows if r["p_value"] is not None), key=lambda r: (r["p_value"], -r["statistic"], r["slot"]))
    assert [r["slot"] for r in rows if r["selected"]] == [best["slot"]]


def test_temperature_buckets_hold_a_third_each(spark, sf001):
    rows = demand.demand_quantile_bins(spark, sf001).collect()
    temps = sorted(r["temp"] for r in rows)
    for k, share in ((1.0, 1 / 3), (2.0, 2 / 3)):
        cut = min(r["temp"] for r in rows if r["bucket"] >= k)
        exact, slack = math.ceil(share * len(temps)), 0.001 * len(temps)
        assert np.searchsorted(temps, cut, "left") + 1 <= exact + slack
        assert np.searchsorted(temps, cut, "right") >= exact - slack


def test_formula_features_with_an_empty_level(spark, tmp_path):
    rows = [("1", "b", "5", "10"), ("2", "b", "6", "11"), ("3", "", "7", "12"), ("4", "a", "8", "13"), ("5", None, "9", "1"), ("6", "a", "x", "1")]
    spark.createDataFrame(rows, "instant string, weathersit string, hr string, cnt string").write.parquet(str(tmp_path / "demand_hours.parquet"))
    got = {r["instant"]: (r["label"], r["features"]) for r in demand.demand_formula_features(spark, str(tmp_path)).collect()}
    assert got == {"1": (10, [1, 0, 5]), "2": (11, [1, 0, 6]), "3": (12, [0, 1, 7]), "4": (13, [0, 0, 8])}


def _check_search(rows, metric: str, smaller: bool = True) -> None:
    values = [r[metric] for r in rows]
    best = values.index(min(values) if smaller else max(values))
    assert [r["is_best"] for r in rows] == [i == best for i in range(len(rows))]
    if "test_rmse" in rows[0]:
        assert [r["test_rmse"] is not None for r in rows] == [r["is_best"] for r in rows]


def test_searches_report_the_best_candidate(spark, sf001):
    _check_search(demand.demand_linear_model(spark, sf001).collect(), "validation_rmse")
    _check_search(svm.svm_linear_search(spark, sf001).collect(), "validation_rmse")
    _check_search(documents.text_cross_validate(spark, sf001).collect(), "avg_auc", smaller=False)
    for nonnegative in (True, False):
        _check_search(ratings.tune_als(spark, sf001, [(4, 0.01, 2), (4, 0.4, 3), (4, 0.4, 3)], nonnegative).collect(), "validation_rmse")


def test_demand_tree_beats_the_mean(spark, sf001):
    report = demand.demand_tree_model(spark, sf001).first()
    rows = demand.demand_typed(spark, sf001).dropna(subset=[*demand.FEATURES, "label"])
    assert report["train_rows"] + report["test_rows"] + report["unseen_rows"] == rows.count()
    assert 0 < report["rmse"] < rows.agg(F.stddev("label")).first()[0]


def test_errors_of_binary_predictions_agree(spark, sf001):
    r = svm.svm_logistic_assess(spark, sf001).first()
    assert r["mse"] == pytest.approx(r["mae"]) == pytest.approx(1 - r["accuracy"]) == pytest.approx(r["rmse"] ** 2)
    assert r["weighted_recall"] == pytest.approx(r["accuracy"]) and 0.5 <= r["area_under_roc"] <= 1


def test_text_classifier_is_stored_with_its_steps(spark, sf001):
    first = {tuple(r) for r in documents.hashed_text_classifier(spark, sf001).collect()}
    assert first and all(prediction == (probability > 0.5) for _, _, probability, prediction in first)
    assert {tuple(r) for r in documents.hashed_text_classifier(spark, sf001).collect()} == first
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(state_path(spark, "documents", "*", "hashed_text_pipeline"))
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
    assert len(Pipeline.load(found[0].getPath().toString()).getStages()) == 3


def test_both_news_classifiers_score_the_same_articles(spark, sf001):
    rows = {r["model"]: r for r in news.news_compare_classifiers(spark, sf001).collect()}
    labels = Counter(r["label"] for r in news.news_preprocess_apply(spark, sf001).collect())
    assert set(rows) == {"logistic", "tree"}
    for r in rows.values():
        assert r["rows"] == sum(labels.values()) and r["weighted_recall"] == pytest.approx(r["accuracy"])
    tree = news.news_classify_tree(spark, sf001).first()
    assert tree["accuracy"] == rows["tree"]["accuracy"] > max(labels.values()) / sum(labels.values())


def test_vocabulary_is_capped_before_it_is_pruned(spark):
    terms = spark.createDataFrame([(["123", "123", "123", "abc", "abc", "x", "x", "x", "def"],), (["abc", "def"],)], "terms array<string>")
    rows = [tuple(r) for r in T.pruned_vocabulary(terms, 3).orderBy("term_index").collect()]
    assert rows == [(0, "abc", 3, 2)]


def test_news_features_count_the_vocabulary(spark, sf001):
    stop = {w.lower() for w in T.stop_word_list(spark.read.parquet(f"{sf001}/stop_words.parquet"))}
    vocabulary = {r["term"]: r["term_index"] for r in news.news_vocabulary(spark, sf001).collect()}
    tokens = {r["line_no"]: r["tokens"] for r in news.news_segment(spark, sf001).collect()}
    terms = {r["line_no"]: r["terms"] for r in news.news_filter_terms(spark, sf001).collect()}
    long_ones = {k: [t for t in ts if len(t) >= 3] for k, ts in tokens.items()}
    assert terms == {k: ts for k, ts in long_ones.items() if len(ts) >= 3}
    for r in news.news_preprocess_fit(spark, sf001).collect():
        assert r["features"] == Counter(vocabulary[t] for t in terms[r["line_no"]] if t in vocabulary and t.lower() not in stop)


def test_hashed_slots_are_those_of_murmur3(spark):
    words = ["word", "wordword", "Über.."]  # multiples of four bytes, which SQL's hash treats alike
    df = spark.createDataFrame([(w, [w]) for w in words], "w string, t array<string>")
    rows = T.hashed_counts(df, "t", 1000).withColumn("slot", F.expr("pmod(hash(w), 1000)")).collect()
    assert all(r["features"] == {r["slot"]: 1.0} for r in rows if len(r["w"].encode()) % 4 == 0)


def test_word_vectors_depend_on_the_terms_alone(spark, sf001):
    vectors = {r["line_no"]: r["vector"] for r in news.news_word2vec(spark, sf001).collect()}
    by_terms: dict[tuple, set] = {}
    for r in news.news_filter_terms(spark, sf001).collect():
        by_terms.setdefault(tuple(r["terms"]), set()).add(tuple(vectors.pop(r["line_no"])))
    assert not vectors and all(len(v) == 1 for v in by_terms.values())


def test_terms_of_a_very_long_article(spark):
    docs = spark.createDataFrame([(1, "甲乙丙" * 200_000)], "line_no bigint, content string")
    lexicon = spark.createDataFrame([("甲",), ("甲乙丙",), ("丙甲",)], "word string")
    counts = {r["word"]: r["count"] for r in S.index_terms(docs, "line_no", "content", lexicon).groupBy("word").count().collect()}
    assert counts == {"甲": 200_000, "甲乙丙": 200_000, "丙甲": 199_999}


def test_pair_scores_are_dot_products(spark):
    factors = lambda *rows: spark.createDataFrame(rows, "id int, features array<float>")
    pairs = spark.createDataFrame([(1, 7), (2, 7), (1, 8)], "user_id int, movie_id int")
    got = {(r["user_id"], r["movie_id"]): r["prediction"] for r in ratings.score_pairs(pairs, factors((1, [1.0, 2.0])), factors((7, [3.0, 0.5]))).collect()}
    assert got[1, 7] == 4.0 and math.isnan(got[2, 7]) and math.isnan(got[1, 8])


def test_stored_news_pipeline_scores_alike(spark, sf001):
    rows = news.news_pipeline_reload(spark, sf001).collect()
    apart = {r["line_no"]: r for r in news.news_preprocess_apply(spark, sf001).collect()}
    assert len(rows) == len(apart) > 0
    for r in rows:
        assert r["fitted_probability"] == r["reloaded_probability"] and abs(sum(r["fitted_probability"]) - 1) < 1e-9
        assert r["prediction"] == r["reloaded_probability"].index(max(r["reloaded_probability"]))
        assert (r["label_index"], r["features"]) == (apart[r["line_no"]]["label_index"], apart[r["line_no"]]["features"])


def test_words_in_like_contexts_lie_close_together(spark):
    chance = np.random.default_rng(3)
    fields = [[f"{kind}{i}" for i in range(6)] for kind in ("fruit", "metal")]  # made-up words that never meet
    rows = [(chance.choice(fields[i % 2], 20).tolist(),) for i in range(600)]
    vectors = {r["word"]: r["vector"].toArray() for r in news.fit_word_vectors(spark.createDataFrame(rows, "terms array<string>").coalesce(1), 8).getVectors().collect()}
    cosine = lambda a, b: vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])
    alike = np.mean([cosine(a, b) for field in fields for a in field for b in field if a < b])
    assert alike > np.mean([cosine(a, b) for a in fields[0] for b in fields[1]]) + 0.3
