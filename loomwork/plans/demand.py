"""Hourly demand jobs: typed rows, one-hot and categorical-slot encodings,
quantile buckets, formula features, and linear / tree regressions of demand.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler, VectorIndexer
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.strings import decimal_or_null, md5_bucket
from loomwork.functions.vectors import to_array
from loomwork.operators import metrics as M
from loomwork.operators.tuning import holdout_search, pick_best
from loomwork.session import cut_lineage, fresh_output_path
from loomwork.sources.tables import read_table

FEATURES = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
            "temp", "atemp", "hum", "windspeed"]
CODES = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
LINEAR_CODES = ["season", "yr", "hr", "holiday", "weekday", "workingday"]
LINEAR_NUMERIC = ["temp", "hum", "windspeed"]

#: Statement that adds the square-root target of the linear demand model.
SQRT_LABEL_SQL = "SELECT instant, label, sqrt(label) AS label1 FROM __THIS__"


def demand_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every demand row with the twelve features and ``label`` (cnt) as doubles; bad text becomes NULL."""
    d = read_table(spark, data_dir, "demand_hours")
    return d.select("instant", *[decimal_or_null(c).alias(c) for c in FEATURES], decimal_or_null("cnt").alias("label"))


SUMMARY_COLUMNS = ["temp", "atemp", "hum", "windspeed", "cnt"]
#: Accuracy of the stored quantile sketches: ranks are off by about 0.3% with this size.
SKETCH_SIZE = 1000
#: Stands for the month of rows without a real date.
UNDATED = "undated"


def calendar_month(day: str) -> F.Column:
    """The month, such as 2011-02, of a real date in text; else NULL."""
    real_date = F.col(day).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.col(day).try_cast("date").isNotNull()
    return F.when(real_date, F.substring(day, 1, 7))


def store_month_summaries(hours: DataFrame, folder: str) -> None:
    """Summarize ``dteday`` and value rows by month and column, and store one partition for each month below ``folder``.

    A month that is stored already is replaced; other months are neither read nor written.
    """
    month = F.coalesce(calendar_month("dteday"), F.lit(UNDATED))
    value = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in SUMMARY_COLUMNS)))
    by_month = hours.select(month.alias("month"), value.alias("v")).groupBy("month", "v.column").agg(
        F.count("v.value").alias("count"), F.sum("v.value").alias("total"), F.min("v.value").alias("min"), F.max("v.value").alias("max"),
        F.kll_sketch_agg_double("v.value", SKETCH_SIZE).alias("sketch"),
    )
    by_month.write.partitionBy("month").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)


def summarize_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries of each month, each year and of ``all`` rows, from the stored months alone."""
    months = spark.read.schema(
        "month string, column string, count long, total double, min double, max double, sketch binary"
    ).parquet(folder)
    periods = F.when(F.col("month") == UNDATED, F.array(F.lit("all"))).otherwise(F.array("month", F.substring("month", 1, 4), F.lit("all")))
    merged = months.withColumn("period", F.explode(periods)).groupBy("period", "column").agg(
        F.sum("count").alias("count"), F.sum("total").alias("total"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    known = F.col("count") > 0
    quantile = lambda q: F.when(known, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return merged.select(
        "period", "column", "count", F.when(known, F.col("total") / F.col("count")).alias("mean"), "min",
        quantile(0.1).alias("p10"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), "max",
    )


def demand_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly summaries of hourly demand and weather, and report months, years and the whole from them."""
    hours = read_table(spark, data_dir, "demand_hours")
    folder = fresh_output_path(spark, "demand-months")
    store_month_summaries(hours.select("dteday", *(decimal_or_null(c).alias(c) for c in SUMMARY_COLUMNS)), folder)
    return summarize_periods(spark, folder)


def _test_flag():
    return md5_bucket(F.concat(F.lit("12:"), F.col("instant"))) >= 7000


def demand_sqrt_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``instant, label, label1 = sqrt(label)``, as a SQL pipeline stage."""
    return SQLTransformer(statement=SQRT_LABEL_SQL).transform(demand_typed(spark, data_dir))


def demand_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (row, code column): indicator width (max code) and set slot (NULL for the max code)."""
    t = demand_typed(spark, data_dir)
    bad = None
    for c in CODES:
        cond = F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) != F.floor(c))
        bad = cond if bad is None else bad | cond
    checked = t.select(
        "instant",
        *[F.when(~bad, F.col(c)).otherwise(F.raise_error(F.concat(F.lit("invalid category code in row "), "instant")).cast("double")).alias(c)
          for c in CODES],
    )
    maxes = checked.agg(*[F.max(c).alias(c) for c in CODES]).first()
    parts = ", ".join(f"'{c}', cast({c} as int), {int(maxes[c])}" for c in CODES)
    long = checked.selectExpr("instant", f"stack({len(CODES)}, {parts}) as (feature, code, width)")
    return long.select(
        "instant", "feature", F.col("width").cast("int"),
        F.when(F.col("code") < F.col("width"), F.col("code")).cast("int").alias("slot"),
    )


def _complete(t: DataFrame, cols) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return t.where(cond)


def demand_vector_categories(spark: SparkSession, data_dir: str, max_categories: int = 24) -> DataFrame:
    """Categorical slots (at most ``max_categories`` distinct values) and their value -> category maps."""
    t = _complete(demand_typed(spark, data_dir), FEATURES)
    parts = ", ".join(f"{i}, '{c}', {c}" for i, c in enumerate(FEATURES))
    vals = t.selectExpr(f"stack({len(FEATURES)}, {parts}) as (slot, feature, value)").distinct()
    from pyspark.sql import Window

    counts = vals.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    cat = vals.join(counts.where(F.col("n") <= max_categories), "slot")
    w = Window.partitionBy("slot").orderBy((F.col("value") != 0.0).cast("int"), "value")
    return cat.select(
        F.col("slot").cast("int"), "feature", "value", (F.row_number().over(w) - 1).cast("int").alias("category")
    )


def demand_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature cut into three buckets at approximate 1/3 and 2/3 quantiles."""
    t = demand_typed(spark, data_dir).where(F.col("temp").isNotNull()).select("instant", "temp")
    cuts = t.agg(F.percentile_approx("temp", [1 / 3, 2 / 3], 10_000).alias("q")).first()["q"]
    c1, c2 = float(cuts[0]), float(cuts[1])
    bucket = F.when(F.col("temp") < c1, 0.0).when(F.col("temp") < c2, 1.0).otherwise(2.0)
    return t.select("instant", "temp", bucket.alias("bucket"))


def demand_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and features of ``cnt ~ weathersit + hr`` with the text weather code one-hot encoded."""
    d = read_table(spark, data_dir, "demand_hours")
    rows = d.select(
        "instant", F.col("weathersit").alias("weathersit"), decimal_or_null("hr").alias("hr"),
        decimal_or_null("cnt").alias("cnt"),
    ).where(F.col("weathersit").isNotNull() & F.col("hr").isNotNull() & F.col("cnt").isNotNull())
    # Levels by number of rows, ties by text; the last one has no slot of its own.
    levels = [r["weathersit"] for r in rows.groupBy("weathersit").count().orderBy(F.desc("count"), "weathersit").collect()]
    slots = [F.when(F.col("weathersit") == level, 1.0).otherwise(0.0) for level in levels[:-1]]
    features = F.array(*slots, F.col("hr").cast("double"))
    return rows.select("instant", F.col("cnt").cast("double").alias("label"), features.alias("features"))


def _linear_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _complete(demand_typed(spark, data_dir), LINEAR_CODES + LINEAR_NUMERIC + ["label"])
    enc = OneHotEncoder(inputCols=LINEAR_CODES, outputCols=[f"{c}_vec" for c in LINEAR_CODES], dropLast=True,
                        handleInvalid="error")
    coded = enc.fit(t).transform(t)
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in LINEAR_CODES] + LINEAR_NUMERIC, outputCol="features")
    out = asm.transform(coded)
    return out.select(
        "instant", "features", F.sqrt("label").alias("target"), _test_flag().alias("is_test"),
        (md5_bucket(F.concat(F.lit("fit:"), F.col("instant"))) < 8000).alias("is_fit"),
    )


LINEAR_GRID = [(e, r, i) for e in (0.0, 0.8, 1.0) for r in (0.1, 0.3, 0.5) for i in (15, 20, 30)]


def demand_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout search of penalized least squares on square-root demand; winner refitted and tested."""
    rows = _linear_rows(spark, data_dir)
    train = rows.where(~F.col("is_test"))

    def make(elastic, reg, iters):
        return LinearRegression(featuresCol="features", labelCol="target", elasticNetParam=elastic, regParam=reg,
                                maxIter=iters, fitIntercept=True)

    def rmse(model, r):
        return M.regression_metrics(model.transform(r), "target", "prediction").first()["rmse"]

    params = [dict(elastic=e, reg=r, iters=i) for e, r, i in LINEAR_GRID]
    metrics = holdout_search(train.where("is_fit"), train.where(~F.col("is_fit")), make, params, rmse)
    best = pick_best(metrics, larger_is_better=False)
    final = make(**params[best]).fit(train)
    test_rmse = rmse(final, rows.where("is_test"))
    out = [(e, r, i, m, k == best, test_rmse if k == best else None)
           for k, ((e, r, i), m) in enumerate(zip(LINEAR_GRID, metrics))]
    return spark.createDataFrame(
        out, "elastic_net double, reg_param double, max_iter int, validation_rmse double, is_best boolean, test_rmse double"
    )


def _tree() -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=15, maxBins=64, seed=42)


def demand_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree on the twelve raw features with categorical slots detected on training rows."""
    t = _complete(demand_typed(spark, data_dir), FEATURES + ["label"])
    v = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(t).withColumn("is_test", _test_flag())
    train = v.where(~F.col("is_test")).cache()
    test = v.where("is_test")
    try:
        indexer = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=24, handleInvalid="skip").fit(train)
        train_ix = indexer.transform(train)
        test_ix = indexer.transform(test)
        model = _tree().fit(train_ix)
        n_train = train.count()
        n_test_all = test.count()
        res = M.regression_metrics(model.transform(test_ix)).first()
        n_scored = test_ix.count()
    finally:
        train.unpersist()
    return spark.createDataFrame(
        [(n_train, n_scored, n_test_all - n_scored, res["rmse"])],
        "train_rows bigint, test_rows bigint, unseen_rows bigint, rmse double",
    )


def backtest_months(hours: DataFrame, parallelism: int = 4) -> DataFrame:
    """Forecast every month but the first by a regression tree that has seen earlier months only.

    ``hours`` has ``month``, the features and ``label``, without NULLs. The plain forecast beside it is the mean of
    earlier hours with equal ``hr`` and ``workingday``, or of all earlier hours where there are none. Codes that no earlier month has
    get a category of their own. Returns ``month, train_rows, forecast_rows, rmse, baseline_rmse``.
    """
    rows = cut_lineage(VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(hours).select("month", "hr", "workingday", "label", "raw"))
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())

    def forecast(month: str) -> tuple:
        earlier, current = rows.where(F.col("month") < month), rows.where(F.col("month") == month)
        seen = earlier.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
        indexer = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=24, handleInvalid="keep").fit(earlier)
        model = _tree().fit(indexer.transform(earlier))
        usual = earlier.groupBy("hr", "workingday").agg(F.avg("label").alias("usual"))
        scored = model.transform(indexer.transform(current)).join(usual, ["hr", "workingday"], "left")
        rmse = lambda guess: F.sqrt(F.avg((guess - F.col("label")) * (guess - F.col("label"))))
        found = scored.agg(F.count(F.lit(1)), rmse(F.col("prediction")), rmse(F.coalesce("usual", F.lit(seen["mean"])))).first()
        return month, seen["n"], *found

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = list(pool.map(forecast, months[1:]))
    return hours.sparkSession.createDataFrame(found, "month string, train_rows long, forecast_rows long, rmse double, baseline_rmse double")


def demand_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of forecasts made month by month, beside that of a plain hourly average."""
    days = read_table(spark, data_dir, "demand_hours")
    typed = days.select(calendar_month("dteday").alias("month"), *(decimal_or_null(c).alias(c) for c in FEATURES), decimal_or_null("cnt").alias("label"))
    return backtest_months(_complete(typed, ["month", *FEATURES, "label"]))


# DuckDB SQL stating each deterministic job's result.
def _typed_sql_col(c: str, alias: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST(trim({c}) AS DOUBLE) END AS {alias}")


DEMAND_TYPED_SQL = (
    "SELECT instant, " + ", ".join(_typed_sql_col(c, c) for c in FEATURES) + ", " + _typed_sql_col("cnt", "label")
    + " FROM demand_hours"
)
DEMAND_SQRT_LABEL_SQL = f"SELECT instant, label, sqrt(label) AS label1 FROM ({DEMAND_TYPED_SQL}) t"
DEMAND_ONE_HOT_SQL = f"""
WITH t AS ({DEMAND_TYPED_SQL}),
l AS (UNPIVOT t ON {", ".join(CODES)} INTO NAME feature VALUE code),
m AS (SELECT feature, max(code) AS width FROM l GROUP BY feature)
SELECT instant, feature, CAST(width AS INTEGER) AS width,
       CASE WHEN code < width THEN CAST(code AS INTEGER) END AS slot
FROM l JOIN m USING (feature)
"""
DEMAND_VECTOR_CATEGORIES_SQL = f"""
WITH t AS (SELECT * FROM ({DEMAND_TYPED_SQL}) x WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}),
l AS (SELECT DISTINCT slot, feature, value FROM (
        {" UNION ALL ".join(f"SELECT {i} AS slot, '{c}' AS feature, {c} AS value FROM t" for i, c in enumerate(FEATURES))})),
n AS (SELECT slot, count(*) AS n FROM l GROUP BY slot)
SELECT CAST(slot AS INTEGER) AS slot, feature, value,
       CAST(row_number() OVER (PARTITION BY slot ORDER BY value <> 0.0, value) - 1 AS INTEGER) AS category
FROM l JOIN n USING (slot) WHERE n <= 24
"""
