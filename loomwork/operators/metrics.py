"""Evaluation metrics as DataFrame aggregations.

Each metric set is one aggregation (partial sums map-side, a tiny final
merge), returned as a DataFrame so it can be grouped by model, unioned and
written like any other result. Ranking metrics use Spark's binary evaluator,
which sorts scores across the cluster and accumulates per-partition counts.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``mse, mae, rmse`` of prediction against label."""
    e = F.col(prediction).cast("double") - F.col(label).cast("double")
    agg = df.agg(F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"))
    return agg.select("mse", "mae", F.sqrt("mse").alias("rmse"))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``tp, fp, tn, fn`` with 1.0 as the positive class."""
    pos_l = F.col(label) == 1.0
    pos_p = F.col(prediction) == 1.0
    return df.agg(
        F.count_if(pos_l & pos_p).alias("tp"),
        F.count_if(~pos_l & pos_p).alias("fp"),
        F.count_if(~pos_l & ~pos_p).alias("tn"),
        F.count_if(pos_l & ~pos_p).alias("fn"),
    )


def multiclass_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       group: list[str] | None = None) -> DataFrame:
    """Accuracy and class-size-weighted precision, recall and F1 (per ``group`` if given).

    Per true class c: precision_c is 0 when c is never predicted, F1_c is 0 when
    precision_c + recall_c = 0; weights are the true-class row counts. Returns
    ``[group...], rows, accuracy, weighted_precision, weighted_recall, weighted_f1``.
    """
    g = list(group or [])
    pairs = df.groupBy(*g, F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    true_cls = pairs.groupBy(*g, "l").agg(
        F.sum("n").alias("n_true"), F.sum(F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0)).alias("tp")
    )
    pred_cls = pairs.groupBy(*g, F.col("p").alias("l")).agg(F.sum("n").alias("n_pred"))
    per = true_cls.join(pred_cls, [*g, "l"], "left")
    prec = F.when(F.coalesce(F.col("n_pred"), F.lit(0)) > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    rec = F.col("tp") / F.col("n_true")
    per = per.select(*g, "n_true", "tp", prec.alias("pr"), rec.alias("rc"))
    f1 = F.when(F.col("pr") + F.col("rc") > 0, 2 * F.col("pr") * F.col("rc") / (F.col("pr") + F.col("rc"))).otherwise(0.0)
    total = F.sum("n_true")
    out = per.groupBy(*g).agg(
        total.alias("rows"),
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("pr") * F.col("n_true")) / total).alias("weighted_precision"),
        (F.sum(F.col("rc") * F.col("n_true")) / total).alias("weighted_recall"),
        (F.sum(f1 * F.col("n_true")) / total).alias("weighted_f1"),
    )
    return out.select(*g, F.col("rows").cast("bigint"), "accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def ranking_metrics(lists: DataFrame, liked: DataFrame, k: int = 10) -> DataFrame:
    """One row: ``viewers, hit_rate, recall, ndcg, movies`` of recommended lists.

    ``lists`` has ``user_id, rank, item_id`` with ranks from 1 to ``k``; ``liked`` has one row of ``user_id, item_id`` for
    each liked item. Every user of ``liked`` counts, also one without a list. ``movies`` counts the different listed items.
    """
    gain = lambda rank: 1 / F.log2(rank + F.lit(1.0))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.col("n_liked"), F.lit(k)).cast("int")), F.lit(0.0), lambda total, rank: total + gain(rank))
    listed = lists.join(liked, ["user_id", "item_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"), F.sum(gain(F.col("rank"))).alias("gain"))
    users = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_liked")).join(listed, "user_id", "left").na.fill(0, ["hits", "gain"])
    scores = users.agg(
        F.count(F.lit(1)).alias("viewers"),
        F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
        F.avg(F.col("hits") / F.col("n_liked")).alias("recall"),
        F.avg(F.col("gain") / ideal).alias("ndcg"),
    )
    return scores.join(lists.agg(F.count_distinct("item_id").alias("movies")))  # one row each


def binary_area(df: DataFrame, label: str, score: str, metric: str = "areaUnderROC", num_bins: int = 0) -> float:
    """Area under the ROC or precision-recall curve of ``score`` against a 0/1 label.

    ``num_bins=0`` is exact: every distinct score is one curve point (ties form
    one point). A positive ``num_bins`` groups sorted scores into at most that
    many bins, as Spark's evaluator does by default.
    """
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName=metric, numBins=num_bins)
    return float(ev.evaluate(df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))))


def one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    """A one-row result frame for scalar metrics computed by an evaluator."""
    return spark.createDataFrame([values], schema)
