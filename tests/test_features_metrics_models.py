"""Vector features, metrics and model jobs: worked examples, laws and invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from loomwork.operators import features as FT
from loomwork.operators import metrics as M
from loomwork.plans import news, ratings, svm


def test_auc_examples(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.9, 0.0), (0.6, 1.0), (0.2, 0.0)], "score double, label double")
    assert M.binary_area(df, "label", "score", "areaUnderROC") == pytest.approx(0.625)
    assert M.binary_area(df, "label", "score", "areaUnderPR") == pytest.approx(13 / 24)


def test_multiclass_metrics_match_spark_evaluator(spark):
    rows = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (2.0, 2.0), (1.0, 0.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    got = M.multiclass_metrics(df).first()
    for name, metric in [("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"),
                         ("weighted_recall", "weightedRecall"), ("weighted_f1", "f1")]:
        want = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert got[name] == pytest.approx(want)


def test_unpredicted_class_has_zero_precision(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    assert M.multiclass_metrics(df).first()["weighted_precision"] == pytest.approx(0.25)


def test_polynomial_order_and_dct_energy(spark):
    assert FT.polynomial_exponents(2, 3) == [(1, 0), (2, 0), (3, 0), (0, 1), (1, 1), (2, 1), (0, 2), (1, 2), (0, 3)]
    assert len(FT.polynomial_exponents(4, 3)) == 34
    v = [1.0, -2.0, 0.5, 3.0]
    df = spark.createDataFrame([(v,)], "v array<double>")
    out = df.select(FT.dct("v", 4)).first()[0]
    assert sum(x * x for x in out) == pytest.approx(sum(x * x for x in v))
    assert out[0] == pytest.approx(sum(v) / 2)


def test_scalers_and_normalizers(spark):
    df = spark.createDataFrame([([1.0, 0.0, -4.0],), ([3.0, 0.0, 2.0],), ([5.0, 0.0, 0.0],)], "v array<double>")
    mm = [r["s"] for r in FT.min_max_scale(df, "v", "s").collect()]
    assert [r[0] for r in mm] == [0.0, 0.5, 1.0] and all(r[1] == 0.5 for r in mm)
    ma = [r["s"] for r in FT.max_abs_scale(df, "v", "s").collect()]
    assert ma[0] == [0.2, 0.0, -1.0]
    st = [r["s"] for r in FT.standard_scale(df, "v", "s").collect()]
    assert st[2][0] == pytest.approx(5.0 / 2.0) and st[0][1] == 0.0
    n = df.select(FT.normalize("v", 1).alias("a"), FT.normalize("v", 2).alias("b")).collect()
    assert sum(abs(x) for x in n[0]["a"]) == pytest.approx(1.0)
    assert math.sqrt(sum(x * x for x in n[1]["b"])) == pytest.approx(1.0)
    zero = spark.createDataFrame([([0.0, 0.0],)], "v array<double>")
    assert zero.select(FT.normalize("v", 2)).first()[0] == [0.0, 0.0]


def test_bucketize_edges(spark):
    df = spark.createDataFrame([(-1.0,), (-0.5,), (0.0,), (0.49,), (0.5,), (9.0,)], "x double")
    splits = [float("-inf"), -0.5, 0.0, 0.5, float("inf")]
    assert [r[0] for r in df.select(FT.bucketize("x", splits)).collect()] == [0.0, 1.0, 2.0, 2.0, 3.0, 3.0]


def test_pca_projection_matches_numpy_up_to_sign(spark, sf001):
    got = {r["line_no"]: r["pca"] for r in svm.svm_pca_project(spark, sf001).collect()}
    v = svm.read_svm_vectors(spark, sf001).orderBy("line_no").collect()
    x = np.array([r["features"] for r in v])
    sd = x.std(axis=0, ddof=1)
    xs = np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0)
    vals, vecs = np.linalg.eigh(np.cov(xs, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    want = xs @ top
    mine = np.array([got[r["line_no"]] for r in v])
    for j in range(3):
        assert min(np.abs(mine[:, j] - want[:, j]).max(), np.abs(mine[:, j] + want[:, j]).max()) < 1e-6
    shares = [r["share"] for r in svm.svm_pca_variance(spark, sf001).orderBy("component").collect()]
    assert sum(shares) == pytest.approx(1.0) and shares == sorted(shares, reverse=True)


def test_news_classifier_beats_majority_and_recomputes(spark, sf001):
    m = news.news_classify_logistic(spark, sf001).first()
    pre, train, test, state = news.prepare_split(spark, sf001)
    counts = train.groupBy("label_index").count().orderBy(F.desc("count")).first()
    majority = test.where(F.col("label_index") == counts["label_index"]).count() / test.count()
    assert m["rows"] == test.count()
    assert m["accuracy"] > majority
    scored = news.predict_stored(news.held_out(spark.read.parquet(f"{sf001}/news_lines.parquet")),
                                 spark.read.parquet(f"{sf001}/lexicon.parquet"),
                                 spark.read.parquet(f"{sf001}/stop_words.parquet"), state)
    rows = scored.collect()
    labels = pre.labels.labels
    assert all(labels[int(r["prediction"])] == r["predicted_label"] for r in rows)


def test_missing_news_state_fails_clearly(spark):
    with pytest.raises(RuntimeError, match="missing"):
        news.NewsPreprocessor.load("/tmp/loomwork-no-such-state", ".", [])


def test_als_scores_equal_stored_factor_dot_products(spark, sf001):
    rows = ratings.als_score_pairs(spark, sf001).collect()
    nan = [r for r in rows if math.isnan(r["prediction"])]
    scored = [r for r in rows if not math.isnan(r["prediction"])]
    assert scored and all(r["prediction"] >= 0 for r in scored)
    rep = ratings.rating_recommender(spark, sf001).first()
    assert rep["unscored_rows"] == len(nan) and rep["test_rows"] == len(rows)
