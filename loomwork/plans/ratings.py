"""Rating jobs: typed load, summaries, keyed and per-user splits, cold-start
reporting, matrix-factorization recommenders and their hyper-parameter search.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.strings import md5_bucket
from loomwork.operators.metrics import ranking_metrics
from loomwork.operators.recommend import best_items
from loomwork.operators.relational import describe_columns
from loomwork.operators.similarity import similar_items
from loomwork.operators.splits import first_k_per_group, keyed_split, range_per_group
from loomwork.operators.tuning import pick_best
from loomwork.session import cut_lineage, ensure_checkpoint_dir, state_path
from loomwork.sources.parsers import parse_ratings as _parse
from loomwork.sources.parsers import parse_viewers
from loomwork.sources.tables import read_table

SPLIT_CUTS = [("train", 6000), ("validation", 8000), ("test", 10_000)]
ALS_SEED = 7


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, user_id, movie_id, rating, ts``; malformed lines fail the job."""
    return _parse(read_table(spark, data_dir, "rating_lines"))


def pair_key(salt: str = "12:") -> F.Column:
    return F.concat(F.lit(salt), F.col("user_id").cast("string"), F.lit(":"), F.col("movie_id").cast("string"))


def ratings_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(parse_ratings(spark, data_dir), ["user_id", "movie_id", "rating", "ts"])


def ratings_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """60/20/20 train/validation/test by md5 of the (user, movie) pair."""
    return keyed_split(parse_ratings(spark, data_dir), pair_key(), SPLIT_CUTS)


def ratings_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_keyed_split(spark, data_dir).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def ratings_holdout_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first ten ratings by line_no are test, the rest train."""
    r = parse_ratings(spark, data_dir)
    return first_k_per_group(r, "user_id", "line_no", 10).select(
        "line_no", "user_id", "movie_id", "rating", "ts", "split"
    )


def cold_start_report(scored: DataFrame, prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """Counts of unscored (NaN) rows and RMSE over all rows, scored rows, and the legacy divisor."""
    e = F.col(prediction).cast("double") - F.col(label).cast("double")
    nan = F.isnan(F.col(prediction))
    agg = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(nan).alias("unscored"),
        F.sum(e * e).alias("sq_all"),
        F.sum(F.when(~nan, e * e)).alias("sq_kept"),
    )
    kept = F.col("total") - F.col("unscored")
    return agg.select(
        "total",
        "unscored",
        kept.alias("kept"),
        F.sqrt(F.col("sq_all") / F.col("total")).alias("rmse_all"),
        F.when(kept > 0, F.sqrt(F.col("sq_kept") / kept)).alias("rmse_scored"),
        F.when(F.col("total") > 0, F.sqrt(F.coalesce(F.col("sq_kept"), F.lit(0.0)) / F.col("total"))).alias(
            "rmse_legacy"
        ),
    )


def ratings_cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings predicted by each movie's training mean (NaN for unseen movies)."""
    s = ratings_keyed_split(spark, data_dir)
    means = s.where(F.col("split") == "train").groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    test = s.where(F.col("split") == "test").join(means, "movie_id", "left")
    scored = test.select("rating", F.coalesce(F.col("mean"), F.lit(float("nan"))).alias("prediction"))
    return cold_start_report(scored)


def _als(rank: int = 10, max_iter: int = 10, reg: float = 0.01, nonnegative: bool = True) -> ALS:
    return ALS(
        rank=rank, maxIter=max_iter, regParam=reg, nonnegative=nonnegative, implicitPrefs=False,
        userCol="user_id", itemCol="movie_id", ratingCol="rating", coldStartStrategy="nan", seed=ALS_SEED,
    )


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    r = parse_ratings(spark, data_dir)
    return r.withColumn("is_test", md5_bucket(pair_key()) >= 8000)


def rating_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS once on training pairs; report test counts and errors with and without cold starts."""
    r = _holdout(spark, data_dir)
    model = _als().fit(r.where(~F.col("is_test")))
    scored = model.transform(r.where("is_test")).withColumn("prediction", F.col("prediction").cast("double"))
    rep = cold_start_report(scored)
    return rep.select(
        F.col("total").alias("test_rows"), F.col("unscored").alias("unscored_rows"), F.col("kept").alias("scored_rows"),
        "rmse_all", "rmse_scored",
    )


def factor_dir(spark: SparkSession, data_dir: str) -> str:
    digest = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return state_path(spark, "ratings", digest, "als")


def store_factors(model: ALSModel, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store a model's user and item factors (``id, features``) in a new place below ``folder`` and read them back."""
    base = f"{folder}/{uuid.uuid4().hex}"  # an earlier run's result may still be read
    model.userFactors.write.parquet(f"{base}/user_factors")
    model.itemFactors.write.parquet(f"{base}/item_factors")
    read = model.userFactors.sparkSession.read
    return read.parquet(f"{base}/user_factors"), read.parquet(f"{base}/item_factors")


def score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Dot product of stored user and movie factors; NaN when either side is unseen."""
    u = users.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    i = items.select(F.col("id").alias("movie_id"), F.col("features").alias("itf"))
    j = pairs.join(u, "user_id", "left").join(i, "movie_id", "left")
    dot = F.aggregate(F.zip_with("uf", "itf", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0),
                      lambda acc, x: acc + x)
    return j.withColumn("prediction", F.when(F.col("uf").isNull() | F.col("itf").isNull(), F.lit(float("nan"))).otherwise(dot))


def als_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on training pairs, store both factor tables, and score test rows from the stored tables."""
    r = _holdout(spark, data_dir)
    model = _als().fit(r.where(~F.col("is_test")))
    users, items = store_factors(model, factor_dir(spark, data_dir))
    scored = score_pairs(r.where("is_test"), users, items)
    return scored.select("line_no", "user_id", "movie_id", "rating", "prediction")


def recommend(ratings: DataFrame, viewers: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best unrated movies for each distinct ``userid`` of ``viewers``: ``user_id, rank, movie_id, score, source``.

    Viewers with ratings get the movies that the factor model, fitted on all ratings and stored
    below ``folder``, scores highest; the others get the most-rated movies. Ties go to the smaller movie id.
    """
    spark = ratings.sparkSession
    users, movies = store_factors(_als().fit(ratings), folder)
    viewers = cut_lineage(viewers.select(F.col("userid").alias("id")).distinct())
    rated = ratings.select("user_id", F.col("movie_id").alias("item_id")).distinct()
    found = best_items(users.join(viewers, "id", "left_semi"), movies, rated.join(viewers, F.col("user_id") == F.col("id"), "left_semi"), k)
    by_model = found.select("user_id", "rank", F.col("item_id").alias("movie_id"), "score", F.lit("model").alias("source"))

    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    top = [r["movie_id"] for r in counts.orderBy(F.desc("n"), "movie_id").limit(k).collect()]
    new = viewers.join(users, "id", "left_anti")
    popular = new.select("id", F.posexplode(F.lit(top).cast("array<int>")).alias("place", "movie_id")).select(
        F.col("id").alias("user_id"), (F.col("place") + 1).alias("rank"), "movie_id", F.lit(None).cast("double").alias("score"), F.lit("popular").alias("source")
    )
    return by_model.unionByName(popular)


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated movies for every viewer, from the rating model or, without ratings, the most-rated ones."""
    ratings = cut_lineage(parse_ratings(spark, data_dir).select("user_id", "movie_id", "rating"))
    return recommend(ratings, parse_viewers(read_table(spark, data_dir, "viewer_lines")), factor_dir(spark, data_dir))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating``: of several ratings of a movie by one viewer, only the last line counts."""
    return ratings.groupBy("user_id", "movie_id").agg(F.max_by("rating", "line_no").alias("rating"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most similar to each movie, judged by viewers who rated both."""
    latest = latest_ratings(parse_ratings(spark, data_dir)).withColumnRenamed("movie_id", "item_id")
    return similar_items(latest).select(
        F.col("item_id").alias("movie_id"), "rank", F.col("similar_id").alias("similar_movie_id"), "similarity", F.col("common_users").alias("common_viewers")
    )


def recommended_lists(train: DataFrame, liked: DataFrame, folder: str, k: int = 10) -> dict[str, DataFrame]:
    """Up to ``k`` movies that each viewer of ``liked`` has no training rating for, by the rating model and by popularity.

    Popularity is a model of one factor, the number of training rows, and is searched in the same way.
    """
    users, movies = store_factors(_als().fit(train), folder)
    viewers = users.join(liked.select(F.col("user_id").alias("id")), "id", "left_semi")
    seen = cut_lineage(train.select("user_id", F.col("movie_id").alias("item_id")).distinct().join(liked.select("user_id"), "user_id", "left_semi"))
    rows = train.groupBy(F.col("movie_id").alias("id")).agg(F.array(F.count(F.lit(1)).cast("double")).alias("features"))
    alike = viewers.select("id", F.array(F.lit(1.0)).alias("features"))
    return {"model": best_items(viewers, movies, seen, k), "popular": best_items(alike, rows, seen, k)}


def ranking_quality(train: DataFrame, test: DataFrame, folder: str) -> DataFrame:
    """Hits, recall and discounted gain of recommended movies against those that viewers later rate 4 or more."""
    liked = latest_ratings(test).where("rating >= 4").join(train.select("user_id"), "user_id", "left_semi")
    liked = cut_lineage(liked.select("user_id", F.col("movie_id").alias("item_id")))
    found = [ranking_metrics(cut_lineage(lists), liked).select(F.lit(source).alias("source"), "*")
             for source, lists in recommended_lists(train, liked, folder).items()]
    return found[0].unionByName(found[1])


def recommend_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the rating model by the ten movies it would recommend, against the most-rated ones."""
    rows = cut_lineage(_holdout(spark, data_dir))
    return ranking_quality(rows.where(~F.col("is_test")), rows.where("is_test"), factor_dir(spark, data_dir))


def ratings_holdout_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 11th to 20th rating as test rows, the earliest 1,000 of them at most."""
    return range_per_group(parse_ratings(spark, data_dir), "user_id", "line_no", start=11, stop=20, most=1_000)


NONNEGATIVE_GRID = [(r, g, i) for r in (10, 20, 30) for g in (0.01, 0.1, 0.4) for i in (5, 10, 20)]
UNCONSTRAINED_GRID = [(r, g, i) for r in (20, 40) for g in (0.01, 0.1) for i in (5, 10)]


#: Training ratings for each block of movies in a search, and blocks of viewers for each of those.
SEARCH_BLOCK_RATINGS = 16_000_000
SEARCH_VIEWER_BLOCKS = 4
#: Iterations after which a fit of a search stores its factors, so that Spark drops what it shuffled for them.
SEARCH_STORED_ITERATIONS = 2


def search_blocks(train: DataFrame) -> int:
    """Into how many blocks each fit of a search divides the movies.

    In every iteration a viewer's factors go to each block that holds a movie they rated, and a movie's to each
    block of its viewers, so fewer blocks move less data. The candidates fitted side by side keep the cores busy.
    """
    return 1 + train.count() // SEARCH_BLOCK_RATINGS


def search_als(blocks: int, rank: int, max_iter: int, reg: float, nonnegative: bool) -> ALS:
    """A candidate of a search over ``blocks`` blocks of movies. Its shuffled data stays on disk for a few iterations only."""
    als = _als(rank, max_iter, reg, nonnegative)
    return als.setNumItemBlocks(blocks).setNumUserBlocks(SEARCH_VIEWER_BLOCKS * blocks).setCheckpointInterval(SEARCH_STORED_ITERATIONS)


def _scored_rmse(model, rows: DataFrame) -> float:
    p = model.transform(rows).where(~F.isnan("prediction"))
    e = F.col("prediction").cast("double") - F.col("rating").cast("double")
    v = p.agg(F.sqrt(F.avg(e * e)).alias("r")).first()["r"]
    return float("nan") if v is None else float(v)


def tune_als(spark: SparkSession, data_dir: str, grid, nonnegative: bool, parallelism: int = 4) -> DataFrame:
    """Search ALS settings on the keyed train/validation/test split; one row per candidate."""
    ensure_checkpoint_dir(spark)
    s = ratings_keyed_split(spark, data_dir).select("user_id", "movie_id", "rating", "split").cache()
    try:
        train = s.where(F.col("split") == "train")
        valid = s.where(F.col("split") == "validation")
        test = s.where(F.col("split") == "test")
        blocks = search_blocks(train)

        lock = Lock()
        kept = []  # place, error and model of the best candidate so far

        def run(place):
            rank, reg, it = grid[place]
            model = search_als(blocks, rank, it, reg, nonnegative).fit(train)
            error = _scored_rmse(model, valid)
            with lock:
                if not math.isnan(error) and (not kept or (error, place) < (kept[1], kept[0])):
                    kept[:] = place, error, model
            return error

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            metrics = list(pool.map(run, range(len(grid))))
        best = pick_best(metrics, larger_is_better=False)
        test_rmse = _scored_rmse(kept[2], test)
    finally:
        s.unpersist()
    rows = [(r, g, i, m, k == best, test_rmse if k == best else None) for k, ((r, g, i), m) in enumerate(zip(grid, metrics))]
    return spark.createDataFrame(
        rows, "rank int, reg_param double, max_iter int, validation_rmse double, is_best boolean, test_rmse double"
    )


def tune_als_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    return tune_als(spark, data_dir, NONNEGATIVE_GRID, True)


def tune_als_unconstrained(spark: SparkSession, data_dir: str) -> DataFrame:
    return tune_als(spark, data_dir, UNCONSTRAINED_GRID, False)


def search_with_unscored_rows(train: DataFrame, validation: DataFrame, grid=UNCONSTRAINED_GRID, parallelism: int = 4) -> DataFrame:
    """Search ALS settings by an error that keeps the rows a model cannot score.

    Such a row is predicted as NaN, which makes the whole error NaN, and NaN never wins. One row per candidate:
    ``rank, reg_param, max_iter, validation_rows, unscored_rows, validation_rmse, is_best``.
    """
    ensure_checkpoint_dir(train.sparkSession)
    train, validation = train.cache(), validation.cache()
    try:
        blocks = search_blocks(train)

        def run(candidate):
            rank, reg, iterations = candidate
            scored = search_als(blocks, rank, iterations, reg, nonnegative=False).fit(train).transform(validation)
            return cold_start_report(scored).select("total", "unscored", "rmse_all").first()

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            found = list(pool.map(run, grid))
    finally:
        train.unpersist()
        validation.unpersist()
    finite = [(r["rmse_all"], i) for i, r in enumerate(found) if r["rmse_all"] is not None and not math.isnan(r["rmse_all"])]
    best = min(finite)[1] if finite else None
    return train.sparkSession.createDataFrame(
        [(*candidate, *r, i == best) for i, (candidate, r) in enumerate(zip(grid, found))],
        "rank int, reg_param double, max_iter int, validation_rows long, unscored_rows long, validation_rmse double, is_best boolean",
    )


def ratings_cold_start_legacy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that a single viewer or movie without training rows leaves a search without a winner."""
    split = ratings_keyed_split(spark, data_dir).select("user_id", "movie_id", "rating", "split")
    return search_with_unscored_rows(split.where("split = 'train'"), split.where("split = 'validation'"))


HALVING_CANDIDATES = [(rank, reg) for rank in (10, 20, 30) for reg in (0.01, 0.1, 0.4)]
#: Iterations of each round of the search by halving, and how many candidates go on to the next.
HALVING_ROUNDS = [(5, 3), (10, 1), (20, 0)]


def advancing(errors: list[float], most: int) -> set[int]:
    """Places of the ``most`` smallest errors; the earlier of equal ones, NaN last."""
    return set(sorted(range(len(errors)), key=lambda i: (math.isnan(errors[i]), errors[i], i))[:most])


def tune_als_halving(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Search non-negative ALS settings in rounds: all candidates with few iterations, then the best ones with more.

    One row per round and candidate: ``round, rank, reg_param, max_iter, validation_rmse, advances, test_rmse``.
    """
    ensure_checkpoint_dir(spark)
    split = ratings_keyed_split(spark, data_dir).select("user_id", "movie_id", "rating", "split").cache()
    part = lambda name: split.where(F.col("split") == name)
    candidates, rows = HALVING_CANDIDATES, []
    try:
        blocks = search_blocks(part("train"))
        for number, (iterations, most) in enumerate(HALVING_ROUNDS, 1):
            fit = lambda c: search_als(blocks, c[0], iterations, c[1], nonnegative=True).fit(part("train"))
            if most:
                with ThreadPoolExecutor(max_workers=parallelism) as pool:
                    errors = list(pool.map(lambda c: _scored_rmse(fit(c), part("validation")), candidates))
                tested = None
            else:
                model = fit(candidates[0])
                errors, tested = [_scored_rmse(model, part("validation"))], _scored_rmse(model, part("test"))
            chosen = advancing(errors, most)
            rows += [(number, *c, iterations, e, i in chosen, tested) for i, (c, e) in enumerate(zip(candidates, errors))]
            candidates = [c for i, c in enumerate(candidates) if i in chosen]
    finally:
        split.unpersist()
    return spark.createDataFrame(
        rows, "round int, rank int, reg_param double, max_iter int, validation_rmse double, advances boolean, test_rmse double"
    )


# DuckDB SQL stating each deterministic job's result.
PARSE_RATINGS_SQL = """
WITH s AS (SELECT line_no, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM rating_lines)
SELECT line_no, CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS movie_id,
       CAST(f[3] AS FLOAT) AS rating, CAST(f[4] AS BIGINT) AS ts
FROM s
"""
RATINGS_KEYED_SPLIT_SQL = f"""
WITH r AS ({PARSE_RATINGS_SQL}),
b AS (SELECT *, ('0x' || substr(md5('12:' || user_id || ':' || movie_id), 1, 8))::BIGINT % 10000 AS b FROM r)
SELECT line_no, user_id, movie_id, rating, ts,
       CASE WHEN b < 6000 THEN 'train' WHEN b < 8000 THEN 'validation' ELSE 'test' END AS split
FROM b
"""
RATINGS_SPLIT_SIZES_SQL = f"SELECT split, count(*) AS rows FROM ({RATINGS_KEYED_SPLIT_SQL}) s GROUP BY split"
RATINGS_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count({c}) AS count, avg({c})::DOUBLE AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END::DOUBLE AS stddev,
       min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM ({PARSE_RATINGS_SQL}) r"""
    for c in ["user_id", "movie_id", "rating", "ts"]
)
RATINGS_HOLDOUT_PER_USER_SQL = f"""
SELECT line_no, user_id, movie_id, rating, ts,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY line_no) <= 10 THEN 'test' ELSE 'train' END AS split
FROM ({PARSE_RATINGS_SQL}) r
"""
RATINGS_COLD_START_REPORT_SQL = f"""
WITH s AS ({RATINGS_KEYED_SPLIT_SQL}),
m AS (SELECT movie_id, avg(rating) AS mean FROM s WHERE split = 'train' GROUP BY movie_id),
t AS (SELECT s.rating, m.mean FROM s LEFT JOIN m USING (movie_id) WHERE s.split = 'test'),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE mean IS NULL) AS unscored,
             sum((mean - rating) * (mean - rating)) AS sq FROM t)
SELECT total, unscored, total - unscored AS kept,
       CASE WHEN unscored > 0 THEN 'NaN'::DOUBLE ELSE sqrt(sq / total) END AS rmse_all,
       CASE WHEN total - unscored > 0 THEN sqrt(sq / (total - unscored)) END AS rmse_scored,
       CASE WHEN total > 0 THEN sqrt(coalesce(sq, 0) / total) END AS rmse_legacy
FROM a
"""
SIMILAR_MOVIES_SQL = f"""
WITH r AS (SELECT user_id, movie_id, arg_max(rating, line_no)::DOUBLE AS rating FROM ({PARSE_RATINGS_SQL}) GROUP BY user_id, movie_id),
c AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS c FROM r),
n AS (SELECT movie_id, sum(c * c) AS norm FROM c GROUP BY movie_id HAVING norm > 1e-12),
s AS (SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.c * b.c) AS product, count(*) AS common_viewers
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 5),
q AS (SELECT s.movie_id, similar_movie_id, round(product / sqrt(n.norm * m.norm), 6) AS similarity, common_viewers
      FROM s JOIN n ON n.movie_id = s.movie_id JOIN n m ON m.movie_id = similar_movie_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS INTEGER) AS rank,
       similar_movie_id, similarity, common_viewers
FROM q WHERE similarity > 0 QUALIFY rank <= 10
"""
