"""Jobs over labelled sparse vectors (LIBSVM lines in ``svm_lines``).

Vectors are parsed into 20-slot ``array<double>`` columns; feature transforms
are SQL expressions, scalers and PCA fit one aggregation, metrics are
aggregations or Spark's distributed binary evaluator, and models are Spark ML
estimators.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.strings import md5_bucket
from loomwork.functions.vectors import clear_negative_zero as nz
from loomwork.functions.vectors import to_array, to_vector
from loomwork.operators import features as FT
from loomwork.operators import metrics as M
from loomwork.operators.clusters import profile_clusters
from loomwork.operators.tuning import holdout_search, pick_best
from loomwork.session import cut_lineage
from loomwork.sources.parsers import parse_libsvm
from loomwork.sources.tables import read_table

WIDTH = 20
SCORE_SLOT = 2


def read_svm_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, label, features`` (20 doubles); malformed index tokens fail the job."""
    return parse_libsvm(read_table(spark, data_dir, "svm_lines"), WIDTH)


def _rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed rule: score = slot 2, prediction = 1.0 when score > 0."""
    v = read_svm_vectors(spark, data_dir)
    s = F.col("features")[SCORE_SLOT]
    return v.select("line_no", "label", s.alias("score"), F.when(s > 0, 1.0).otherwise(0.0).alias("prediction"))


# ------------------------------------------------------------- transforms
def svm_min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.min_max_scale(read_svm_vectors(spark, data_dir), "features", "scaled", width=WIDTH).select("line_no", "scaled")


def svm_max_abs_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.max_abs_scale(read_svm_vectors(spark, data_dir), "features", "scaled", width=WIDTH).select("line_no", "scaled")


def svm_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.standard_scale(read_svm_vectors(spark, data_dir), "features", "scaled", width=WIDTH).select("line_no", "scaled")


def svm_standard_scale_centred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot with mean 0 and sample standard deviation 1 over the table."""
    return FT.standardize(read_svm_vectors(spark, data_dir), "features", "scaled", width=WIDTH).select("line_no", "scaled")


def svm_dct_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signals whose cosine transform the vectors are."""
    return read_svm_vectors(spark, data_dir).select("line_no", nz(FT.inverse_dct("features", WIDTH)).alias("signal"))


def svm_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    v = read_svm_vectors(spark, data_dir)
    return v.select("line_no", nz(FT.normalize("features", 1)).alias("l1"), nz(FT.normalize("features", 2)).alias("l2"))


def svm_elementwise_product(spark: SparkSession, data_dir: str) -> DataFrame:
    v = read_svm_vectors(spark, data_dir)
    return v.select("line_no", nz(FT.elementwise_product("features", [float(k) for k in range(WIDTH)])).alias("product"))


def svm_polynomial_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    v = read_svm_vectors(spark, data_dir)
    return v.select("line_no", nz(FT.polynomial_expand("features", [0, 1, 2, 3], 3)).alias("expanded"))


def svm_interact(spark: SparkSession, data_dir: str) -> DataFrame:
    v = read_svm_vectors(spark, data_dir)
    f = F.col("features")
    expr = FT.interact([F.col("label")], [[f[0], f[1], f[2]], [f[3], f[4], f[5]]])
    return v.select("line_no", nz(expr).alias("interaction"))


def svm_dct(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_svm_vectors(spark, data_dir).select("line_no", nz(FT.dct("features", WIDTH)).alias("dct"))


def svm_binarize(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_svm_vectors(spark, data_dir).select("line_no", FT.binarize("features", 0.5).alias("binary"))


def svm_bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    v = read_svm_vectors(spark, data_dir).select("line_no", F.col("features")[SCORE_SLOT].alias("value"))
    splits = [float("-inf"), -0.5, 0.0, 0.5, float("inf")]
    return v.select("line_no", "value", FT.bucketize("value", splits).alias("bucket"))


def svm_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    v = read_svm_vectors(spark, data_dir)
    expr = FT.slice_vector("features", [1], ["f3"], FT.slot_names(WIDTH))
    return v.select("line_no", expr.alias("sliced"))


# ---------------------------------------------------------------- metrics
def svm_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    area = M.binary_area(_rule_scored(spark, data_dir), "label", "score", "areaUnderROC", 0)
    return M.one_row(spark, "area double", (area,))


def svm_area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    area = M.binary_area(_rule_scored(spark, data_dir), "label", "score", "areaUnderPR", 0)
    return M.one_row(spark, "area double", (area,))


def svm_area_under_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area with sorted scores grouped into at most 1,000 bins (the evaluator's default)."""
    area = M.binary_area(_rule_scored(spark, data_dir), "label", "score", "areaUnderROC", 1000)
    return M.one_row(spark, "area double", (area,))


def svm_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_counts(_rule_scored(spark, data_dir))


def svm_multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.multiclass_metrics(_rule_scored(spark, data_dir)).drop("rows")


def svm_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.regression_metrics(_rule_scored(spark, data_dir), "label", "score")


# ---------------------------------------------------------- PCA and tests
def _scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    v = FT.standard_scale(read_svm_vectors(spark, data_dir), "features", "scaled", width=WIDTH)
    return v.select("line_no", "label", to_vector("scaled").alias("vec"))


def svm_pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-deviation scaling without centring, then projection on the top 3 components."""
    v = _scaled_vectors(spark, data_dir)
    model = PCA(k=3, inputCol="vec", outputCol="pc").fit(v)
    return model.transform(v).select("line_no", nz(to_array("pc")).alias("pca"))


def svm_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of variance per principal component (k = 50 capped at the width)."""
    v = _scaled_vectors(spark, data_dir)
    k = min(50, WIDTH)
    model = PCA(k=k, inputCol="vec", outputCol="pc").fit(v)
    shares = [float(x) for x in model.explainedVariance.toArray()]
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(shares)], "component int, share double")


def svm_chi_square_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence of each binarized slot from the label; selects the most dependent slot."""
    v = read_svm_vectors(spark, data_dir)
    b = v.select("label", to_vector(FT.binarize("features", 0.5)).alias("vec"))
    res = ChiSquareTest.test(b, "vec", "label", flatten=True)
    values = v.select(F.posexplode(FT.binarize("features", 0.5)).alias("slot", "x")).groupBy("slot").agg(
        F.count_distinct("x").alias("n_values")
    )
    t = res.select(
        F.col("featureIndex").cast("int").alias("slot"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("dof"),
        F.col("pValue").cast("double").alias("p_value"),
    ).join(values, "slot")
    t = t.select(
        "slot",
        F.when(F.col("n_values") > 1, F.col("statistic")).otherwise(0.0).alias("statistic"),
        F.when(F.col("n_values") > 1, F.col("dof")).otherwise(0).alias("dof"),
        F.when(F.col("n_values") > 1, F.col("p_value")).alias("p_value"),
    )
    w = Window.orderBy(F.asc_nulls_last("p_value"), F.desc("statistic"), F.asc("slot"))
    ranked = t.withColumn("r", F.row_number().over(w))
    return ranked.select(
        "slot", "statistic", "dof", "p_value", ((F.col("r") == 1) & F.col("p_value").isNotNull()).alias("selected")
    )


# ------------------------------------------------------------------ models
def svm_kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four clusters of the scaled vectors: ``cluster, size, centre, cost``."""
    scaled = cut_lineage(svm_standard_scale(spark, data_dir)).withColumn("vec", to_vector("scaled"))
    # Enough rounds for the centres to come to rest.
    model = KMeans(k=4, seed=123, maxIter=300, featuresCol="vec", predictionCol="cluster").fit(scaled)
    return profile_clusters(model.transform(scaled).select("scaled", "cluster"), model.clusterCenters())


def svm_logistic_assess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalized binary logistic regression on a keyed holdout, assessed with all metric families."""
    v = read_svm_vectors(spark, data_dir)
    is_test = md5_bucket(F.concat(F.lit("1234:"), F.col("line_no").cast("string"))) >= 7000
    data = v.select("line_no", "label", to_vector("features").alias("vec"), is_test.alias("is_test"))
    lr = LogisticRegression(featuresCol="vec", labelCol="label", maxIter=10, regParam=0.3, elasticNetParam=0.8,
                            threshold=0.6)
    model = lr.fit(data.where(~F.col("is_test")))
    scored = model.transform(data.where("is_test")).select(
        "label", "prediction", to_array("probability")[1].alias("p1")
    ).cache()
    try:
        reg = M.regression_metrics(scored).first()
        mc = M.multiclass_metrics(scored).first()
        roc = M.binary_area(scored, "label", "p1", "areaUnderROC", 0)
        pr = M.binary_area(scored, "label", "p1", "areaUnderPR", 0)
    finally:
        scored.unpersist()
    row = (mc["rows"], reg["mse"], reg["mae"], reg["rmse"], mc["accuracy"], mc["weighted_precision"],
           mc["weighted_recall"], mc["weighted_f1"], roc, pr)
    schema = ("test_rows bigint, mse double, mae double, rmse double, accuracy double, weighted_precision double, "
              "weighted_recall double, weighted_f1 double, area_under_roc double, area_under_pr double")
    return spark.createDataFrame([row], schema)


def svm_linear_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout search of penalized least squares; the winner is refitted on all training lines."""
    v = read_svm_vectors(spark, data_dir)
    ln = F.col("line_no").cast("string")
    data = v.select(
        "label", to_vector("features").alias("vec"),
        (md5_bucket(F.concat(F.lit("12345:"), ln)) >= 9000).alias("is_test"),
        (md5_bucket(F.concat(F.lit("fit:"), ln)) < 8000).alias("is_fit"),
    )
    train = data.where(~F.col("is_test"))
    grid = [dict(regParam=r, fitIntercept=i, elasticNetParam=e)
            for r in (0.1, 0.01) for i in (True, False) for e in (0.0, 0.5, 1.0)]

    def make(**p):
        return LinearRegression(featuresCol="vec", labelCol="label", maxIter=10, **p)

    def rmse(model, rows):
        return M.regression_metrics(model.transform(rows)).first()["rmse"]

    metrics = holdout_search(train.where("is_fit"), train.where(~F.col("is_fit")), make, grid, rmse)
    best = pick_best(metrics, larger_is_better=False)
    final = make(**grid[best]).fit(train)
    test_rmse = rmse(final, data.where("is_test"))
    rows = [
        (p["regParam"], p["fitIntercept"], p["elasticNetParam"], m, i == best, test_rmse if i == best else None,
         final.numFeatures)
        for i, (p, m) in enumerate(zip(grid, metrics))
    ]
    schema = ("reg_param double, fit_intercept boolean, elastic_net double, validation_rmse double, "
              "is_best boolean, test_rmse double, num_features int")
    return spark.createDataFrame(rows, schema)


# DuckDB SQL stating each deterministic job's result.
READ_SVM_VECTORS_SQL = """
WITH t AS (SELECT line_no, trim(line) AS t FROM svm_lines),
k AS (SELECT line_no, string_split_regex(t, ' +') AS tok FROM t WHERE t <> '' AND NOT starts_with(t, '#')),
p AS (SELECT line_no, CAST(tok[1] AS DOUBLE) AS label,
             list_transform(tok[2:], lambda x: {'i': CAST(split_part(x, ':', 1) AS INTEGER),
                                                'v': CAST(split_part(x, ':', 2) AS DOUBLE)}) AS p FROM k)
SELECT line_no, label,
       list_transform(range(1, 21), lambda s: coalesce(list_filter(p, lambda e: e.i = s)[1].v, 0.0)) AS features
FROM p
"""
_RULE = f"SELECT line_no, label, features[3] AS score, CASE WHEN features[3] > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM ({READ_SVM_VECTORS_SQL}) v"
SVM_BINARIZE_SQL = f"""SELECT line_no, list_transform(features, lambda x: CASE WHEN x > 0.5 THEN 1.0 ELSE 0.0 END) AS binary
FROM ({READ_SVM_VECTORS_SQL}) v"""
SVM_BUCKETIZE_SQL = f"""SELECT line_no, features[3] AS value,
  CASE WHEN features[3] < -0.5 THEN 0.0 WHEN features[3] < 0 THEN 1.0 WHEN features[3] < 0.5 THEN 2.0 ELSE 3.0 END AS bucket
FROM ({READ_SVM_VECTORS_SQL}) v"""
SVM_SLICE_SQL = f"SELECT line_no, [features[2], features[3]] AS sliced FROM ({READ_SVM_VECTORS_SQL}) v"
SVM_ELEMENTWISE_PRODUCT_SQL = f"""SELECT line_no, list_transform(features, lambda x, i: x * (i - 1) + 0.0) AS product
FROM ({READ_SVM_VECTORS_SQL}) v"""
SVM_CONFUSION_COUNTS_SQL = f"""SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn,
  count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn FROM ({_RULE}) r"""
SVM_REGRESSION_METRICS_SQL = f"""SELECT avg((score - label) * (score - label)) AS mse, avg(abs(score - label)) AS mae,
  sqrt(avg((score - label) * (score - label))) AS rmse FROM ({_RULE}) r"""
SVM_MULTICLASS_METRICS_SQL = f"""
WITH r AS ({_RULE}),
c AS (SELECT label AS c, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS tp FROM r GROUP BY label),
p AS (SELECT prediction AS c, count(*) AS np FROM r GROUP BY prediction),
k AS (SELECT c.c, c.n, c.tp, CASE WHEN coalesce(p.np, 0) > 0 THEN c.tp / p.np ELSE 0 END AS pr, c.tp / c.n AS rc
      FROM c LEFT JOIN p USING (c))
SELECT sum(tp) / sum(n) AS accuracy, sum(pr * n) / sum(n) AS weighted_precision,
       sum(rc * n) / sum(n) AS weighted_recall,
       sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END * n) / sum(n) AS weighted_f1
FROM k
"""
