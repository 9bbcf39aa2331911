"""Inputs on which jobs must fail, skip or agree, each as a small made-up case."""

from __future__ import annotations

import numpy as np
import pytest

from loomwork.operators import features as FT
from loomwork.operators import segmentation as S
from loomwork.plans import ratings
from loomwork.sources import parsers


def _lines(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "line_no bigint, line string")


def test_only_whole_json_arrays_give_reviews(spark):
    good = '[{"UserID":"a","Review":"x, \\"y\\""}]'
    rows, rest = parsers.flatten_reviews_json(_lines(spark, good, good + " trailing", good + good, '[{"UserID":NaN}]', "[]", good + " "))
    assert sorted(r["line_no"] for r in rows.collect()) == [1, 6]
    assert sorted(r["line_no"] for r in rest.collect()) == [2, 3, 4]


def test_viewers_may_end_in_an_empty_field(spark):
    assert parsers.parse_viewers(_lines(spark, "1,30,M,x,")).first()["zipcode"] == ""


@pytest.mark.parametrize("line", [" 1\t2\t3\t4", "1\t2\t3.5f\t4", "1\t2\tNaN\t4", "1\t2\t3\t4x"])
def test_bad_rating_values_fail(spark, line):
    with pytest.raises(Exception, match="unparsable"):
        parsers.parse_ratings(_lines(spark, line)).collect()


def test_words_with_blanks_are_never_tokens(spark):
    words = S.dictionary_words(spark.createDataFrame([("甲 乙",), (" 丙",), ("丙丁",), (None,), ("",)], "word string"))
    assert words == ["丙丁"]


def test_header_csv_finds_columns_by_name(spark):
    lines = ["id,name,gender,age", '1,"Li, \\"Bo\\" ", M, 34.5 ', "", "2,,f", "id,name,gender,age", "3,Zoé,Male,n/a,extra"]
    rows = [tuple(r) for r in parsers.parse_header_csv(_lines(spark, *lines), ["name", "age", "gender"]).orderBy("line_no").collect()]
    assert rows == [(2, 'Li, "Bo" ', " 34.5 ", " M"), (4, None, None, "f"), (6, "Zoé", "n/a", "Male")]


def test_inverse_transform_and_standardizing(spark):
    values = np.random.default_rng(0).normal(size=(5, 4)).tolist()
    df = spark.createDataFrame([(v,) for v in values], "v array<double>")
    back = [r[0] for r in df.select(FT.dct("v", 4).alias("d")).select(FT.inverse_dct("d", 4)).collect()]
    assert np.allclose(back, values)
    scaled = np.array([r["s"] for r in FT.standardize(df, "v", "s", 4).collect()])
    assert np.allclose(scaled.mean(axis=0), 0) and np.allclose(scaled.std(axis=0, ddof=1), 1)


def test_first_scores_stay_readable_after_a_second_run(spark, sf001):
    first = ratings.als_score_pairs(spark, sf001)
    ratings.als_score_pairs(spark, sf001)
    assert first.count() > 0
