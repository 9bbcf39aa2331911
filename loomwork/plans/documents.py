"""Document quality classifiers over hashed bags of words (``documents`` joined to ``labels``)."""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.strings import md5_bucket
from loomwork.functions.vectors import to_array
from loomwork.session import state_path
from loomwork.sources.tables import read_table


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text, label`` for documents with a quality label."""
    d = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lab = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    j = d.join(lab, "doc_id").where(F.col("quality").isNotNull() & F.col("text").isNotNull())
    return j.select("doc_id", "text", F.col("quality").cast("double").alias("label"))


def hashed_text_pipeline(num_features: int = 1000, reg: float = 0.001, threshold: float = 0.5) -> Pipeline:
    """White-space tokens -> hashed term counts -> binary logistic regression (10 iterations)."""
    return Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        LogisticRegression(maxIter=10, regParam=reg, threshold=threshold, labelCol="label"),
    ])


def hashed_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store (overwriting) and reload the pipeline, then score held-out documents.

    The unfitted pipeline is stored beside it, so that others can fit the same steps to new documents.
    """
    docs = labelled_documents(spark, data_dir)
    held = md5_bucket(F.concat(F.lit("12:"), F.col("doc_id").cast("string"))) >= 8000
    digest = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    steps = state_path(spark, "documents", digest, "hashed_text_pipeline")
    hashed_text_pipeline().write().overwrite().save(steps)
    model = Pipeline.load(steps).fit(docs.where(~held))
    path = state_path(spark, "documents", digest, "hashed_text_classifier")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    scored = reloaded.transform(docs.where(held))
    return scored.select("doc_id", "label", to_array("probability")[1].alias("probability"), "prediction")


def text_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold cross-validation of hash width x regularization by ROC area; the best is refitted."""
    docs = labelled_documents(spark, data_dir)
    docs = docs.withColumn("fold", (md5_bucket(F.concat(F.lit("fold:"), F.col("doc_id").cast("string"))) % 2).cast("int"))
    pipe = hashed_text_pipeline()
    tf, lr = pipe.getStages()[1], pipe.getStages()[2]
    grid = ParamGridBuilder().addGrid(tf.numFeatures, [10, 100, 1000]).addGrid(lr.regParam, [0.1, 0.01]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid,
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"),
                        foldCol="fold", numFolds=2, parallelism=4)
    model = cv.fit(docs)
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [(int(p[tf.numFeatures]), float(p[lr.regParam]), float(m), i == best)
            for i, (p, m) in enumerate(zip(grid, metrics))]
    return spark.createDataFrame(rows, "num_features int, reg_param double, avg_auc double, is_best boolean")
