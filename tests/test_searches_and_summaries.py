"""Search by halving, stored monthly summaries and bootstrap intervals."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from loomwork.operators.bootstrap import compare_intervals
from loomwork.plans import demand, news, ratings
from loomwork.session import fresh_output_path
from loomwork.sources.tables import read_table
from loomwork.streaming.jobs import start_score_news


def test_halving_keeps_the_smallest_errors(spark, sf001, monkeypatch):
    nan = math.nan
    assert ratings.advancing([2.0, nan, 1.0, 1.0, 3.0], 2) == {2, 3}
    assert ratings.advancing([nan, nan, 5.0], 2) == {2, 0}
    monkeypatch.setattr(ratings, "HALVING_CANDIDATES", [(4, 0.01), (4, 0.4), (6, 0.1)])
    monkeypatch.setattr(ratings, "HALVING_ROUNDS", [(2, 2), (3, 1), (4, 0)])
    rows = ratings.tune_als_halving(spark, sf001).collect()
    assert [r["round"] for r in rows] == [1, 1, 1, 2, 2, 3]
    for number in (1, 2):
        own = [r for r in rows if r["round"] == number]
        best = ratings.advancing([r["validation_rmse"] for r in own], 3 - number)
        following = [(r["rank"], r["reg_param"]) for r in rows if r["round"] == number + 1]
        assert [(r["rank"], r["reg_param"]) for i, r in enumerate(own) if i in best] == following
        assert [r["advances"] for r in own] == [i in best for i in range(len(own))] and all(r["test_rmse"] is None for r in own)
    assert rows[-1]["test_rmse"] > 0 and not rows[-1]["advances"]


def _hours(spark, rows):
    columns = ", ".join(f"{c} double" for c in demand.SUMMARY_COLUMNS)
    return spark.createDataFrame([(day, *([value] * 4), None if value is None else 2 * value) for day, value in rows], f"dteday string, {columns}")


def test_periods_follow_from_stored_months(spark):
    chance = random.Random(1)
    rows = [(f"2011-{m:02}-{1 + i % 28:02}", round(chance.gauss(m, 3), 2)) for m in range(1, 4) for i in range(5000)]
    rows += [("2012-01-05", None), ("2011-02-30", 1000.0), (None, -1000.0)]
    folder = fresh_output_path(spark, "months")
    demand.store_month_summaries(_hours(spark, rows), folder)
    replaced = [("2011-03-01", float(i)) for i in range(100)]
    demand.store_month_summaries(_hours(spark, replaced), folder)
    rows = [r for r in rows if not (r[0] or "").startswith("2011-03")] + replaced
    found = {(r["period"], r["column"]): r for r in demand.summarize_periods(spark, folder).collect()}
    own = {p: [v for day, v in rows if (day or "").startswith(p) and day != "2011-02-30"] for p in ("2011-01", "2011-02", "2011-03", "2011", "2012-01", "2012")}
    own["all"] = [v for _, v in rows]
    assert {p for p, _ in found} == set(own)
    for period, values in own.items():
        values = sorted(v for v in values if v is not None)
        got = found[period, "temp"]
        assert got["count"] == len(values) == found[period, "cnt"]["count"]
        if not values:
            assert tuple(got)[3:] == (None,) * 6
            continue
        assert (got["min"], got["max"]) == (values[0], values[-1]) and abs(got["mean"] - np.mean(values)) < 1e-9
        for share, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            below, upto = (np.searchsorted(values, got[name], side) / len(values) for side in ("left", "right"))
            assert got[name] in values and below <= share + 0.01 and upto >= share - 0.01


def test_intervals_agree_with_plain_resampling(spark):
    chance = random.Random(2)
    rows = [(i, float(y := chance.randrange(3)), float(y if chance.random() < 0.8 else 0), float(y if chance.random() < 0.7 else 1)) for i in range(400)]
    scored = spark.createDataFrame(rows, "line_no int, label double, a double, b double")
    got = [tuple(r) for r in compare_intervals(scored, "label", "a", "b").collect()]
    assert got == [tuple(r) for r in compare_intervals(scored.orderBy("b", "line_no").repartition(5), "label", "a", "b").collect()]
    right = np.array([[y == a, y == b] for _, y, a, b in rows], float)
    means = right[np.random.default_rng(0).integers(0, 400, (4000, 400))].mean(axis=1)
    for row, values, value in zip(got, (means[:, 0], means[:, 1], means[:, 0] - means[:, 1]), (*right.mean(axis=0), np.subtract(*right.mean(axis=0)))):
        low, high = np.percentile(values, [2.5, 97.5])
        assert row[0] == "accuracy" and row[2] == 400 and abs(row[3] - value) < 1e-12
        assert abs(row[4] - low) < (high - low) / 5 and abs(row[5] - high) < (high - low) / 5
    alike = compare_intervals(scored, "label", "a", "a").where("subject = 'difference'").collect()
    assert [tuple(r)[3:] for r in alike] == [(0.0, 0.0, 0.0)] * 2
    assert compare_intervals(scored.limit(0), "label", "a", "b").collect() == []


def test_classifiers_are_fitted_over_no_more_parts_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = news.in_few_parts(spark.range(0, 500, 1, 10 * cores))
    assert rows.select(F.spark_partition_id()).distinct().count() == cores and rows.count() == 500


def test_only_parsed_articles_are_dealt_out(spark):
    lines = [f"科技|体育ï{'unread title ' * 200}ï2019ïred apples and red trees", "a line too short"]
    table = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    dealt = news.dealt_articles(news.parse_news(table))
    assert dealt.columns == ["line_no", "label", "content"] and [r["label"] for r in dealt.collect()] == ["体育"]
    _, terms = news.segmented_once(table, r"[A-Za-z]+|\S", ["and"])
    assert [tuple(r) for r in terms.select("line_no", "terms").collect()] == [(0, ["red", "apples", "red", "trees"])]


def test_lines_of_one_arriving_file_are_scored_by_several_tasks(spark, sf001):
    pre, train, _, state = news.prepare_split(spark, sf001)
    news.train_and_store(train, "logistic", state)
    lines, lexicon, stop_words = (read_table(spark, sf001, name) for name in ("news_lines", "lexicon", "stop_words"))
    source, out, progress = (fresh_output_path(spark, name) for name in ("arriving", "scored", "progress"))
    lines.coalesce(1).write.parquet(source)
    start_score_news(spark, source, state, lexicon, stop_words, out, progress).awaitTermination()
    scored = spark.read.parquet(out)
    assert scored.select("_metadata.file_name").distinct().count() > 1
    assert scored.count() == pre.terms(lines).count()
