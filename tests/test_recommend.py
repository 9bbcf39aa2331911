"""Best items by factor products against a full comparison, and the jobs built on it."""

from __future__ import annotations

import random

import numpy as np
from loomwork.plans.ratings import recommend
from loomwork.session import fresh_output_path


def _full_comparison(users, items, seen, k):
    for user, u in users:
        scores = [(-sum(a * b for a, b in zip(u, v)), item) for item, v in items if (user, item) not in seen]
        yield from ((user, rank, item, -score) for rank, (score, item) in enumerate(sorted(scores)[:k], 1))


def test_viewers_without_ratings_get_the_most_rated_movies(spark):
    rows = [(user, movie, 3.0 + (user + movie) % 3) for user in range(12) for movie in range(15) if (user * movie) % 4 != 1]
    ratings = spark.createDataFrame([*rows, (0, 14, 5.0), (0, 14, 5.0)], "user_id int, movie_id int, rating float")
    viewers = spark.createDataFrame([(i,) for i in [0, 1, 1, 99]], "userid int")
    got = recommend(ratings, viewers, fresh_output_path(spark, "factors"), k=3).collect()
    assert {r["user_id"] for r in got} <= {0, 1, 99} and not {(r["user_id"], r["movie_id"]) for r in got} & {r[:2] for r in rows}
    popular = sorted((r["rank"], r["movie_id"], r["score"]) for r in got if r["source"] == "popular")
    assert popular == [(1, 14, None), (2, 0, None), (3, 2, None)]
    assert all(r["source"] == "model" for r in got if r["user_id"] != 99)
