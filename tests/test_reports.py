"""Reports on lost plays, recommendation quality, clusters, lexicon coverage and monthly forecasts, on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from loomwork.operators.metrics import ranking_metrics
from loomwork.operators.segmentation import segment, segment_statistics, segmentation_pattern
from loomwork.operators.similarity import similar_items
from loomwork.plans import demand, svm
from loomwork.plans.ratings import SEARCH_BLOCK_RATINGS, latest_ratings, ranking_quality, recommended_lists, search_als, search_blocks, search_with_unscored_rows
from loomwork.session import fresh_output_path


def _table(spark, folder, name, lines):
    spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").write.parquet(f"{folder}/{name}.parquet")


def test_similar_items_by_hand(spark):
    # Users 0 to 5 rate items 1 and 2 alike and item 3 the other way round; item 4 has too few users; user 9 likes all equally.
    rows = [(u, i, float(v)) for u in range(6) for i, v in ((1, 5 - u % 2), (2, 5 - u % 2), (3, 1 + u % 2))]
    rows += [(u, 4, 5.0) for u in range(4)] + [(9, i, 3.7) for i in (1, 2, 3)]
    got = [tuple(r) for r in similar_items(spark.createDataFrame(rows, "user_id int, item_id int, rating double")).collect()]
    assert {r[:3] for r in got} == {(1, 1, 2), (2, 1, 1)} and all(r[3] == 1.0 and r[4] == 7 for r in got)
    lines = spark.createDataFrame([(1, 1, 1, 5.0), (2, 1, 1, 2.0), (3, 1, 2, 4.0)], "line_no long, user_id int, movie_id int, rating float")
    assert {tuple(r) for r in latest_ratings(lines).collect()} == {(1, 1, 2.0), (1, 2, 4.0)}


def test_ranking_metrics_by_hand(spark):
    lists = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (1, 3, 12), (2, 1, 10)], "user_id int, rank int, item_id int")
    liked = spark.createDataFrame([(1, 11), (1, 12), (1, 13), (2, 99), (3, 10)], "user_id int, item_id int")
    viewers, hit_rate, recall, ndcg, movies = ranking_metrics(lists, liked).first()
    gain = lambda rank: 1 / math.log2(rank + 1)
    assert (viewers, movies) == (3, 3) and hit_rate == pytest.approx(1 / 3) and recall == pytest.approx(2 / 9)
    assert ndcg == pytest.approx((gain(2) + gain(3)) / (gain(1) + gain(2) + gain(3)) / 3)


def _ratings(spark, rows):
    return spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], "line_no long, user_id int, movie_id int, rating float")


def test_popular_lists_hold_the_most_rated_unseen_movies(spark):
    chance = random.Random(3)
    pairs = [(u, m) for u in range(30) for m in range(20) if chance.random() < 0.9 - m / 25]
    train = _ratings(spark, [(u, m, float(1 + (u + m) % 5)) for u, m in pairs])
    test = _ratings(spark, [(u, m, 5.0) for u in range(31) for m in range(20) if (u, m) not in set(pairs)])  # viewer 30 is new
    liked = test.where("user_id < 30").selectExpr("user_id", "movie_id as item_id")
    rows = recommended_lists(train, liked.select("user_id").distinct(), fresh_output_path(spark, "factors"), k=3)["popular"].collect()
    counts = {m: sum(1 for _, other in pairs if other == m) for m in range(20)}
    for user in {r["user_id"] for r in rows}:
        unseen = sorted((-n, m) for m, n in counts.items() if n and (user, m) not in set(pairs))[:3]
        assert [r["item_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["user_id"] == user] == [m for _, m in unseen]
    found = {r["source"]: r for r in ranking_quality(train, test, fresh_output_path(spark, "factors")).collect()}
    assert set(found) == {"model", "popular"} and {r["viewers"] for r in found.values()} == {len({u for u, m in pairs})}


def test_one_unscored_row_leaves_no_winner(spark):
    train = _ratings(spark, [(u, m, float(1 + (u * m) % 5)) for u in range(8) for m in range(8)]).drop("line_no")
    seen = _ratings(spark, [(1, 2, 3.0), (2, 1, 4.0)]).drop("line_no")
    grid = [(2, 0.1, 2), (2, 0.1, 2), (3, 0.1, 2)]
    rows = search_with_unscored_rows(train, seen, grid).collect()
    best = min(range(3), key=lambda i: rows[i]["validation_rmse"])
    assert [r["is_best"] for r in rows] == [i == best for i in range(3)] and {(r["validation_rows"], r["unscored_rows"]) for r in rows} == {(2, 0)}
    rows = search_with_unscored_rows(train, seen.union(_ratings(spark, [(99, 1, 3.0)]).drop("line_no")), grid).collect()
    assert all(math.isnan(r["validation_rmse"]) and not r["is_best"] and r["unscored_rows"] == 1 for r in rows)


def test_clusters_recompute_from_their_centres(spark, sf001):
    vectors = np.array([r["scaled"] for r in svm.svm_standard_scale(spark, sf001).collect()])
    rows = {r["cluster"]: r for r in svm.svm_kmeans_cost(spark, sf001).collect()}
    distances = ((vectors[:, None] - np.array([rows[c]["centre"] for c in sorted(rows)])[None]) ** 2).sum(axis=2)
    nearest = distances.argmin(axis=1)
    for place, cluster in enumerate(sorted(rows)):
        own = nearest == place
        assert rows[cluster]["size"] == own.sum() and rows[cluster]["cost"] == pytest.approx(distances[own, place].sum())
        assert np.allclose(vectors[own].mean(axis=0), rows[cluster]["centre"], atol=1e-3)
    assert sum(r["cost"] for r in rows.values()) < ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_lexicon_coverage_by_hand(spark):
    lexicon = spark.createDataFrame([("中国",), ("中国",), ("人",), ("，",), ("",)], "word string")
    docs = spark.createDataFrame([("a", "中国人，中国龙。龙 abc 12"), ("a", ""), ("b", "。"), ("a", "人")], "label string, content string")
    cut = docs.select("label", segment("content", segmentation_pattern(["中国", "人", "，"])).alias("tokens"))
    got = {r["label"]: tuple(r)[1:] for r in segment_statistics(cut, "label", "tokens", lexicon).collect()}
    assert got == {"a": (3, 10, 5, 3, 2, 1, 3, 7 / 9), "b": (1, 1, 0, 0, 0, 0, 1, None)}


def test_forecasts_see_earlier_months_only(spark):
    chance = random.Random(5)
    names = ["month", *demand.FEATURES, "label"]

    def hour(month, number, hr):
        codes = [float(1 + number % 4), 0.0, float(number), float(hr), 0.0, float(hr % 7), float(hr % 2), 1.0]
        return (f"2011-{month:02}", *codes, *(chance.random() for _ in range(4)), float(10 * hr + chance.randint(0, 5)))

    rows = [hour(m, m, h) for m in (1, 2, 12) for h in range(24 if m > 1 else 20) for _ in range(3)]  # four hours are new in February
    table = lambda rows: spark.createDataFrame(rows, ", ".join(f"{n} {'string' if n == 'month' else 'double'}" for n in names))
    got = {r["month"]: tuple(r)[1:] for r in demand.backtest_months(table(rows)).collect()}
    assert {m: r[:2] for m, r in got.items()} == {"2011-02": (60, 72), "2011-12": (132, 72)}
    assert demand.backtest_months(table([r for r in rows if r[0] < "2011-12"])).first()[1:] == pytest.approx(got["2011-02"])
    hr, working, label = names.index("hr"), names.index("workingday"), -1
    for month, (*_, rmse, baseline) in got.items():
        earlier = [r for r in rows if r[0] < month]
        usual = lambda r: [e[label] for e in earlier if (e[hr], e[working]) == (r[hr], r[working])] or [e[label] for e in earlier]
        errors = [(np.mean(usual(r)) - r[label]) ** 2 for r in rows if r[0] == month]
        assert baseline == pytest.approx(math.sqrt(np.mean(errors))) and 0 < rmse < 60
    assert demand.backtest_months(table(rows[:5])).collect() == []


def test_searches_divide_movies_by_the_number_of_ratings(spark):
    assert [search_blocks(spark.range(n)) for n in (0, SEARCH_BLOCK_RATINGS - 1, SEARCH_BLOCK_RATINGS, 9 * SEARCH_BLOCK_RATINGS)] == [1, 1, 2, 10]


def test_searches_move_factors_to_few_blocks_and_drop_what_they_shuffled(spark):
    als = search_als(2, rank=3, max_iter=5, reg=0.1, nonnegative=True)
    assert (als.getNumItemBlocks(), als.getNumUserBlocks()) == (2, 8)
    assert als.getCheckpointInterval() < als.getMaxIter()
    assert (als.getRank(), als.getRegParam(), als.getNonnegative()) == (3, 0.1, True)
