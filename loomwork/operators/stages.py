"""Pipeline stages for text that Spark ML lacks, stored and loaded with the pipelines that hold them."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.operators import segmentation as S
from loomwork.operators import text as T


class DictionarySegmenter(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Cut unspaced text into dictionary words and keep the longer ones; drop rows left with too few.

    The dictionary is a parameter, so a stored stage needs no other table.
    """

    words: Param[list[str]] = Param(Params._dummy(), "words", "dictionary words", TypeConverters.toListString)
    minLength: Param[int] = Param(Params._dummy(), "minLength", "least code points of a term", TypeConverters.toInt)
    minTerms: Param[int] = Param(Params._dummy(), "minTerms", "least terms of a row", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, words=None, minLength=1, minTerms=0, inputCol=None, outputCol=None):
        super().__init__()
        self._setDefault(words=[], minLength=1, minTerms=0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pattern = S.segmentation_pattern(self.getOrDefault(self.words))
        terms = S.filter_terms(S.segment(self.getInputCol(), pattern), self.getOrDefault(self.minLength))
        # As a generator's output the terms are computed once, not again for the condition.
        found = dataset.select("*", F.explode(F.array(terms)).alias(self.getOutputCol()))
        return found.where(F.size(self.getOutputCol()) >= self.getOrDefault(self.minTerms))


class PrunedCountVectorizer(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the most frequent terms, drop one-character and numeric ones, and count the rest in each row.

    Unlike Spark's own estimator, ties go by the term, so refits agree. Fitting gives Spark's model.
    """

    vocabSize: Param[int] = Param(Params._dummy(), "vocabSize", "most terms before pruning", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, vocabSize=10_000, inputCol=None, outputCol=None):
        super().__init__()
        self._setDefault(vocabSize=10_000)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        size = self.getOrDefault(self.vocabSize)
        vocabulary = T.pruned_vocabulary(dataset, size, self.getInputCol())
        return T.vocabulary_model(vocabulary, self.getInputCol(), self.getOutputCol(), size)
