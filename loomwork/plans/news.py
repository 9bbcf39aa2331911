"""News classification jobs.

The news feed (``news_lines``) is parsed and labelled, segmented against the
``lexicon`` dictionary, filtered, cleaned of ``stop_words`` and counted
against a learned, pruned vocabulary; multinomial logistic regression and a
decision tree are trained on the counts, stored, reloaded and evaluated.

Fitted state (label index, vocabulary, classifiers) is stored with Spark ML
persistence under a state folder, replacing earlier versions; loading state
that is missing fails with a clear error.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import (
    CountVectorizerModel,
    IndexToString,
    StopWordsRemover,
    StringIndexer,
    StringIndexerModel,
    Word2Vec,
    Word2VecModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.strings import md5_bucket
from loomwork.functions.vectors import to_array, vector_to_map
from loomwork.operators import metrics as M
from loomwork.operators import segmentation as S
from loomwork.operators import text as T
from loomwork.operators.bootstrap import compare_intervals
from loomwork.operators.search import search, write_index
from loomwork.operators.stages import DictionarySegmenter, PrunedCountVectorizer
from loomwork.session import cut_lineage, fresh_output_path, state_path
from loomwork.sources.parsers import parse_articles, parse_news, parse_news_codes
from loomwork.sources.tables import read_table

#: Terms kept before pruning, and the number of labels that may be indexed.
VOCAB_SIZE = 10_000
MIN_TERM_LEN = 3
MIN_TERMS = 3
HOLDOUT_SALT = "12:"
HOLDOUT_FROM = 8_000
WORD2VEC_SEED = 42
#: Passes over the articles, and articles that one part learns from.
WORD2VEC_PASSES = 5
WORD2VEC_ROWS = 50_000


# ------------------------------------------------------------------ helpers
def default_state_dir(spark: SparkSession, data_dir: str, fitted_on: str) -> str:
    """State folder for the news preprocessor/classifiers fitted on one input folder."""
    digest = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return state_path(spark, "news", digest, fitted_on)


def held_out(lines: DataFrame) -> DataFrame:
    """Lines whose md5 bucket of ``'12:' + line`` is at least 8,000 (identical lines fall together)."""
    return lines.where(md5_bucket(F.concat(F.lit(HOLDOUT_SALT), F.col("line"))) >= HOLDOUT_FROM)


def training(lines: DataFrame) -> DataFrame:
    return lines.where(md5_bucket(F.concat(F.lit(HOLDOUT_SALT), F.col("line"))) < HOLDOUT_FROM)


def segmented(articles: DataFrame, pattern: str) -> DataFrame:
    """Adds ``tokens``: longest-match segmentation of ``content``."""
    return articles.withColumn("tokens", S.segment("content", pattern))


def filtered_terms(articles: DataFrame, pattern: str) -> DataFrame:
    """``line_no, label, terms``: segmented tokens of at least 3 code points; short articles dropped."""
    seg = segmented(articles, pattern)
    # As a generator's output the terms are computed once, not again for the condition below.
    terms = seg.select("line_no", "label", F.explode(F.array(S.filter_terms("tokens", MIN_TERM_LEN))).alias("terms"))
    return terms.where(F.size("terms") >= MIN_TERMS)


def label_index_table(articles: DataFrame) -> DataFrame:
    """``label, label_index, articles``: most frequent label first, ties by label."""
    counts = articles.groupBy("label").agg(F.count(F.lit(1)).alias("articles"))
    rows = counts.collect()
    ordered = sorted(((r["label"], r["articles"]) for r in rows), key=lambda x: (-x[1], x[0].encode("utf-8")))
    data = [(lab, float(i), n) for i, (lab, n) in enumerate(ordered)]
    return articles.sparkSession.createDataFrame(data, "label string, label_index double, articles bigint")


class NewsPreprocessor:
    """Fitted news preprocessing state: label index, vocabulary, segmentation pattern and stop list."""

    def __init__(self, labels: StringIndexerModel, vocabulary: CountVectorizerModel, pattern: str, stop_words: list[str]):
        self.labels = labels
        self.vocabulary = vocabulary
        self.pattern = pattern
        self.stop_words = stop_words

    # --- persistence
    @staticmethod
    def save_state(state_dir: str, labels: StringIndexerModel, vocabulary: CountVectorizerModel) -> None:
        labels.write().overwrite().save(f"{state_dir}/label_index")
        vocabulary.write().overwrite().save(f"{state_dir}/vocabulary")

    @classmethod
    def load(cls, state_dir: str, pattern: str, stop_words: list[str]) -> "NewsPreprocessor":
        try:
            labels = StringIndexerModel.load(f"{state_dir}/label_index")
            vocab = CountVectorizerModel.load(f"{state_dir}/vocabulary")
        except Exception as exc:
            raise RuntimeError(f"stored news preprocessor state is missing or unreadable under {state_dir}") from exc
        return cls(labels, vocab, pattern, stop_words)

    # --- application
    def terms(self, lines: DataFrame) -> DataFrame:
        """``line_no, label, terms``: parsed, segmented, filtered and stop-word-free articles."""
        return clean_terms(parse_news(lines), self.pattern, self.stop_words)

    def featurize(self, terms: DataFrame) -> DataFrame:
        """``line_no, label, label_index, counts (ML vector), features (map)`` from article terms."""
        indexer = self.labels.copy()
        indexer.setInputCol("label").setOutputCol("label_index").setHandleInvalid("error")
        indexed = indexer.transform(terms)
        vec = self.vocabulary.copy()
        vec.setInputCol("terms").setOutputCol("counts")
        out = vec.transform(indexed)
        return out.select("line_no", "label", "label_index", "counts", vector_to_map("counts").alias("features"))

    def transform(self, lines: DataFrame) -> DataFrame:
        """Featurize raw news lines (kept articles only)."""
        return self.featurize(self.terms(lines))


def clean_terms(articles: DataFrame, pattern: str, stop_words: list[str]) -> DataFrame:
    """Segmented, length-filtered terms without stop words; articles left short are dropped."""
    return T.remove_stop_words(filtered_terms(articles, pattern), "terms", stop_words)


def fit_preprocessor(spark: SparkSession, articles: DataFrame, terms: DataFrame, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fit the label index on ``articles`` and the pruned vocabulary on their ``terms``; store both.

    Returns ``(label_index_table, vocabulary_table)``; stored state replaces earlier versions.
    """
    labels = label_index_table(articles)
    label_rows = labels.orderBy("label_index").collect()
    indexer = StringIndexerModel.from_labels(
        [r["label"] for r in label_rows], inputCol="label", outputCol="label_index", handleInvalid="error"
    )
    vocab = T.pruned_vocabulary(terms, VOCAB_SIZE)
    vocab_model = T.vocabulary_model(vocab, "terms", "counts", VOCAB_SIZE)
    NewsPreprocessor.save_state(state_dir, indexer, vocab_model)
    return labels, vocab


def segmented_once(lines: DataFrame, pattern: str, stop_words: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(articles, terms)`` of ``lines``; terms are checkpointed so fitting and featurizing segment once."""
    articles = parse_news(lines)
    terms = cut_lineage(clean_terms(dealt_articles(articles), pattern, stop_words))
    return articles, terms


def _dealt(lines: DataFrame) -> DataFrame:
    """Lines dealt over all tasks, since cutting a text into words costs far more than moving it.

    The stated number keeps Spark from merging parts that are small in bytes.
    """
    return lines.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "line_no")


def dealt_articles(articles: DataFrame) -> DataFrame:
    """Articles dealt over all tasks with only what their terms need: ``line_no, label, content``."""
    return _dealt(articles.select("line_no", "label", "content"))


def _stored_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The feed's lines where they are stored, and the segmentation pattern of the lexicon."""
    return read_table(spark, data_dir, "news_lines"), dictionary_pattern(read_table(spark, data_dir, "lexicon"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The feed's lines, dealt over all tasks, and the segmentation pattern of the lexicon."""
    lines, pattern = _stored_inputs(spark, data_dir)
    return _dealt(lines), pattern


def dictionary_pattern(lexicon: DataFrame) -> str:
    """Segmentation pattern of a lexicon table."""
    return S.segmentation_pattern(S.dictionary_words(lexicon))


def _stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return T.stop_word_list(read_table(spark, data_dir, "stop_words"))


# ------------------------------------------------------------ simple jobs
def news_parse_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled articles: ``line_no, label, title, time, content``."""
    return parse_news(read_table(spark, data_dir, "news_lines"))


def news_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerically coded articles: ``line_no, code, title, time, content``."""
    return parse_news_codes(read_table(spark, data_dir, "news_lines"))


def news_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label index of the whole feed, stored for later jobs: ``label, label_index, articles``."""
    articles = parse_news(read_table(spark, data_dir, "news_lines"))
    labels = label_index_table(articles)
    rows = labels.orderBy("label_index").collect()
    model = StringIndexerModel.from_labels([r["label"] for r in rows], inputCol="label", outputCol="label_index")
    model.write().overwrite().save(f"{default_state_dir(spark, data_dir, 'full')}/label_index")
    return labels


def news_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens of each article: ``line_no, tokens, n_tokens``."""
    a = parse_news(read_table(spark, data_dir, "news_lines"))
    t = a.select("line_no", T.whitespace_tokens("content").alias("tokens"))
    return t.select("line_no", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def _word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    a = parse_news(read_table(spark, data_dir, "news_lines"))
    return a.select("line_no", T.word_tokens("content").alias("tokens"))


def news_regex_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each article: ``line_no, tokens, n_tokens``."""
    t = _word_tokens(spark, data_dir)
    return t.select("line_no", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def news_remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens without stop words (case-insensitive): ``line_no, tokens``."""
    toks = news_tokenize(spark, data_dir).select("line_no", "tokens")
    words = T.stop_word_list(read_table(spark, data_dir, "stop_words"))
    return T.remove_stop_words(toks, "tokens", words).select("line_no", "tokens")


def news_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word six-grams: ``line_no, ngrams``."""
    return _word_tokens(spark, data_dir).select("line_no", T.ngrams("tokens", 6).alias("ngrams"))


def news_hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-token counts in 1,000 hashed slots: ``line_no, features``."""
    return T.hashed_counts(_word_tokens(spark, data_dir), "tokens", 1000).select("line_no", "features")


def news_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, term, tf, idf, tf_idf`` over the labelled feed."""
    return T.tf_idf(_word_tokens(spark, data_dir), "line_no", "tokens")


def news_count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the 10,000 most frequent word tokens seen in at least two articles."""
    toks = _word_tokens(spark, data_dir)
    vocab = T.ranked_vocabulary(T.term_table(toks, "tokens"), VOCAB_SIZE, min_docs=2)
    model = T.vocabulary_model(vocab, "tokens", "counts", VOCAB_SIZE)
    return T.count_features(toks, model).select("line_no", "features")


def news_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest-match segmentation: ``line_no, label, tokens``."""
    lines, pattern = _inputs(spark, data_dir)
    return segmented(parse_news(lines), pattern).select("line_no", "label", "tokens")


def news_segment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each category's text the lexicon knows, to judge it before training."""
    return S.segment_statistics(news_segment(spark, data_dir), "label", "tokens", read_table(spark, data_dir, "lexicon"))


def news_index_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lexicon word occurrence: ``line_no, offset, word, length``."""
    lines = _dealt(read_table(spark, data_dir, "news_lines"))
    return S.index_terms(parse_news(lines), "line_no", "content", read_table(spark, data_dir, "lexicon"))


def news_filter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented terms of at least 3 code points; articles with fewer than 3 dropped."""
    lines, pattern = _inputs(spark, data_dir)
    return filtered_terms(parse_news(lines), pattern)


def news_tag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered terms rewritten as ``word/tag``: ``line_no, tagged``."""
    lines, pattern = _inputs(spark, data_dir)
    terms = filtered_terms(parse_news(lines), pattern)
    return S.tag_terms(terms, "line_no", "terms", read_table(spark, data_dir, "lexicon"))


def news_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned vocabulary of the whole feed, stored: ``term_index, term, occurrences, documents``."""
    lines, pattern = _inputs(spark, data_dir)
    vocab = cut_lineage(T.pruned_vocabulary(clean_terms(parse_news(lines), pattern, _stop_words(spark, data_dir)), VOCAB_SIZE))
    model = T.vocabulary_model(vocab, "terms", "counts", VOCAB_SIZE)
    model.write().overwrite().save(f"{default_state_dir(spark, data_dir, 'full')}/vocabulary")
    return vocab


def news_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean learned word vector (size 3) of each article's filtered terms: ``line_no, vector``."""
    lines, pattern = _inputs(spark, data_dir)
    terms = filtered_terms(parse_news(lines), pattern).select("line_no", "terms")
    model = fit_word_vectors(terms := cut_lineage(terms.sortWithinPartitions("line_no")), size=3)
    return model.transform(terms).select("line_no", to_array("vec").alias("vector"))


def fit_word_vectors(rows: DataFrame, size: int) -> Word2VecModel:
    """Learn vectors of the words in ``terms``, the same in every run over the same stored rows.

    Each part of the rows learns alone and the parts' vectors are averaged after every pass. So there are
    only as many parts as the rows need, and several passes.
    """
    parts = min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + rows.count() // WORD2VEC_ROWS)
    learner = Word2Vec(vectorSize=size, minCount=0, seed=WORD2VEC_SEED, numPartitions=parts, maxIter=WORD2VEC_PASSES, inputCol="terms", outputCol="vec")
    return learner.fit(rows)


def related_articles(lines: DataFrame, pattern: str, stop_words: list[str], index_path: str) -> DataFrame:
    """Index all distinct articles at ``index_path`` and find the ten whose content best matches each one's title."""
    articles = parse_articles(lines).groupBy("title", "content").agg(F.min("line_no").alias("id"))

    def terms(column: str) -> F.Column:
        return F.filter(F.transform(S.segment(column, pattern), F.lower), lambda t: t.rlike(r"[\p{L}\p{Nd}]")).alias(column)

    found = articles.select("id", terms("title"), terms("content"))
    for column in ("title", "content"):
        found = T.remove_stop_words(found, column, stop_words)
    found = cut_lineage(found)
    write_index(found.select("id", F.col("content").alias("terms")), index_path)
    best = search(lines.sparkSession, index_path, found.select("id", F.col("title").alias("terms")))
    return best.select(F.col("id").alias("line_no"), "rank", F.col("found_id").alias("related_line_no"), "score")


def news_related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a search index of the whole feed and list the articles that best match each article's title."""
    lines, pattern = _inputs(spark, data_dir)
    return related_articles(lines, pattern, _stop_words(spark, data_dir), fresh_output_path(spark, "news-index"))


# ------------------------------------------------------- preprocessor jobs
def news_preprocess_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit + store the preprocessor on the whole feed; emit ``line_no, label, label_index, features``."""
    lines, pattern = _stored_inputs(spark, data_dir)
    stop_words = _stop_words(spark, data_dir)
    state = default_state_dir(spark, data_dir, "full")
    articles, terms = segmented_once(lines, pattern, stop_words)
    fit_preprocessor(spark, articles, terms, state)
    pre = NewsPreprocessor.load(state, pattern, stop_words)
    return pre.featurize(terms).select("line_no", "label", "label_index", "features")


def prepare_split(spark: SparkSession, data_dir: str) -> tuple[NewsPreprocessor, DataFrame, DataFrame, str]:
    """Fit/store state on training lines, reload it, and featurize both sides of the split."""
    lines, pattern = _stored_inputs(spark, data_dir)
    stop_words = _stop_words(spark, data_dir)
    state = default_state_dir(spark, data_dir, "train")
    articles, train_terms = segmented_once(training(lines), pattern, stop_words)
    fit_preprocessor(spark, articles, train_terms, state)
    pre = NewsPreprocessor.load(state, pattern, stop_words)
    return pre, pre.featurize(train_terms), pre.transform(_dealt(held_out(lines))), state


def news_preprocess_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out articles featurized with state stored from training lines only."""
    _, _, test, _ = prepare_split(spark, data_dir)
    return test.select("line_no", "label", "label_index", "features")


# ------------------------------------------------------------- classifiers
def _logistic() -> LogisticRegression:
    return LogisticRegression(
        featuresCol="counts", labelCol="label_index", maxIter=110, regParam=0.3, elasticNetParam=0.1,
        tol=1e-7, family="multinomial",
    )


def _tree() -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="counts", labelCol="label_index", maxDepth=30, minInfoGain=0.0, maxBins=32, impurity="gini",
        seed=42,
    )


_MODEL_KINDS = {
    "logistic": (_logistic, LogisticRegressionModel),
    "tree": (_tree, DecisionTreeClassificationModel),
}


def in_few_parts(rows: DataFrame) -> DataFrame:
    """Rows in one part for each core at most.

    In every step of a fit each part sends statistics of all terms and labels, however few rows it has.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def train_and_store(train: DataFrame, kind: str, state_dir: str) -> str:
    """Fit the ``kind`` classifier on training features and store it, overwriting."""
    make, _ = _MODEL_KINDS[kind]
    model = make().fit(in_few_parts(train.select("label_index", "counts")))
    path = f"{state_dir}/{kind}"
    model.write().overwrite().save(path)
    return path


def load_classifier(state_dir: str, kind: str):
    _, cls = _MODEL_KINDS[kind]
    try:
        return cls.load(f"{state_dir}/{kind}")
    except Exception as exc:
        raise RuntimeError(f"stored {kind} news classifier is missing under {state_dir}") from exc


def score(model, pre: NewsPreprocessor, features: DataFrame) -> DataFrame:
    """``line_no, label, label_index, prediction, predicted_label`` decoded through the stored index."""
    scored = model.transform(features)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=pre.labels.labels)
    return decode.transform(scored).select("line_no", "label", "label_index", "prediction", "predicted_label")


def _classify(spark: SparkSession, data_dir: str, kinds: list[str]) -> DataFrame:
    pre, train, test, state = prepare_split(spark, data_dir)
    parts = []
    for kind in kinds:
        train_and_store(train, kind, state)
        model = load_classifier(state, kind)
        parts.append(score(model, pre, test).withColumn("model", F.lit(kind)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return M.multiclass_metrics(scored, "label_index", "prediction", group=["model"])


def news_classify_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, store, reload and evaluate the logistic classifier (one row of weighted metrics)."""
    return _classify(spark, data_dir, ["logistic"]).drop("model")


def news_classify_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, store, reload and evaluate the decision-tree classifier."""
    return _classify(spark, data_dir, ["tree"]).drop("model")


def news_compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored classifiers on the same held-out articles: one metrics row per model."""
    return _classify(spark, data_dir, ["logistic", "tree"]).select(
        "model", "rows", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"
    )


def news_compare_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap intervals of both stored classifiers' scores on held-out articles, and of the difference."""
    pre, train, test, state = prepare_split(spark, data_dir)
    test = cut_lineage(test.drop("features"))  # the same counts stand in a vector
    scored = test.select("line_no", "label_index")
    for kind in ("logistic", "tree"):
        train_and_store(train, kind, state)
        found = score(load_classifier(state, kind), pre, test).select("line_no", F.col("prediction").alias(kind))
        scored = scored.join(found, "line_no")
    return compare_intervals(scored, "label_index", "logistic", "tree")


def predict_stored(lines: DataFrame, lexicon: DataFrame, stop_words: DataFrame, state_dir: str) -> DataFrame:
    """Score lines with the stored preprocessor and logistic classifier; fails when state is missing."""
    pre = NewsPreprocessor.load(state_dir, dictionary_pattern(lexicon), T.stop_word_list(stop_words))
    model = load_classifier(state_dir, "logistic")
    return score(model, pre, pre.transform(lines)).select("line_no", "label", "prediction", "predicted_label")


def news_predict_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the logistic classifier, then batch-score held-out articles from stored state."""
    _, train, _, state = prepare_split(spark, data_dir)
    train_and_store(train, "logistic", state)
    lines, lexicon, stop_words = (read_table(spark, data_dir, name) for name in ("news_lines", "lexicon", "stop_words"))
    return predict_stored(_dealt(held_out(lines)), lexicon, stop_words, state)


def news_pipeline(words: list[str], stop_words: list[str]) -> Pipeline:
    """Every step from a labelled article's ``label`` and ``content`` to its predicted category, as one unfitted pipeline."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="error"),
        DictionarySegmenter(words=words, minLength=MIN_TERM_LEN, minTerms=MIN_TERMS, inputCol="content", outputCol="all_terms"),
        StopWordsRemover(inputCol="all_terms", outputCol="terms", stopWords=stop_words, caseSensitive=False, locale="en_US"),
        PrunedCountVectorizer(vocabSize=VOCAB_SIZE, inputCol="terms", outputCol="counts"),
        _logistic(),
    ])


def news_pipeline_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the whole pipeline, load it back and score held-out articles with both copies.

    Returns ``line_no, label_index, features, fitted_probability, reloaded_probability, prediction``. Neither
    loading nor scoring reads the lexicon or stop words again.
    """
    lines = _dealt(read_table(spark, data_dir, "news_lines"))
    pipeline = news_pipeline(S.dictionary_words(read_table(spark, data_dir, "lexicon")), _stop_words(spark, data_dir))
    state = default_state_dir(spark, data_dir, "pipeline")
    pipeline.write().overwrite().save(f"{state}/unfitted")
    fitted = pipeline.fit(cut_lineage(parse_news(training(lines)).select("label", "content")))
    fitted.write().overwrite().save(f"{state}/fitted")
    reloaded = PipelineModel.load(f"{state}/fitted")

    articles = parse_news(held_out(lines)).select("line_no", "label", "content")
    by_fitted = fitted.transform(articles).select("line_no", to_array("probability").alias("fitted_probability"))
    by_reloaded = reloaded.transform(articles).select(
        "line_no", "label_index", vector_to_map("counts").alias("features"), to_array("probability").alias("reloaded_probability"), "prediction"
    )
    return by_reloaded.join(by_fitted, "line_no").select(
        "line_no", "label_index", "features", "fitted_probability", "reloaded_probability", "prediction"
    )


# DuckDB SQL stating each deterministic job's result.
NEWS_PARSE_LABEL_SQL = """
WITH s AS (SELECT line_no, string_split(regexp_replace(line, 'ï+$', ''), 'ï') AS f FROM news_lines),
c AS (SELECT line_no, f, string_split(regexp_replace(f[1], '[|]+$', ''), '|')[-1] AS category FROM s WHERE len(f) >= 4),
l AS (SELECT line_no, f, CASE WHEN contains(category, '文化') THEN '文化' WHEN contains(category, '财经') THEN '财经'
                          WHEN contains(category, '军事') THEN '军事' WHEN contains(category, '体育') THEN '体育' END AS label
      FROM c)
SELECT line_no, label, f[2] AS title, f[3] AS time, f[4] AS content FROM l WHERE label IS NOT NULL
"""
NEWS_LABEL_CODES_SQL = """
WITH s AS (SELECT line_no, string_split(regexp_replace(line, 'ï+$', ''), 'ï') AS f FROM news_lines),
c AS (SELECT line_no, f, string_split(regexp_replace(f[1], '[|]+$', ''), '|')[-1] AS category FROM s WHERE len(f) >= 4),
l AS (SELECT line_no, f, CASE WHEN contains(category, '文化') THEN 0.0 WHEN contains(category, '财经') THEN 1.0
                          WHEN contains(category, '军事') THEN 3.0 END::DOUBLE AS code FROM c)
SELECT line_no, code, f[2] AS title, f[3] AS time, f[4] AS content FROM l WHERE code IS NOT NULL
"""
NEWS_LABEL_INDEX_SQL = f"""
SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::DOUBLE AS label_index, count(*) AS articles
FROM ({NEWS_PARSE_LABEL_SQL}) a GROUP BY label
"""
NEWS_REGEX_TOKENIZE_SQL = f"""
WITH t AS (SELECT line_no, list_filter(regexp_split_to_array(lower(content), '[^a-z0-9_]+'), lambda x: x <> '') AS tokens
           FROM ({NEWS_PARSE_LABEL_SQL}) a)
SELECT line_no, tokens, len(tokens)::INTEGER AS n_tokens FROM t
"""
NEWS_NGRAMS_SQL = f"""
SELECT line_no,
       CASE WHEN len(tokens) >= 6
            THEN list_transform(range(1, len(tokens) - 4), lambda i: array_to_string(tokens[i:i + 5], ' '))
            ELSE []::VARCHAR[] END AS ngrams
FROM ({NEWS_REGEX_TOKENIZE_SQL}) t
"""
NEWS_TF_IDF_SQL = f"""
WITH t AS ({NEWS_REGEX_TOKENIZE_SQL}),
n AS (SELECT count(*) AS n FROM t),
tf AS (SELECT line_no, term, count(*) AS tf FROM (SELECT line_no, unnest(tokens) AS term FROM t) GROUP BY line_no, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT line_no, term, tf, ln((n.n + 1.0) / (df.df + 1.0)) AS idf, tf * ln((n.n + 1.0) / (df.df + 1.0)) AS tf_idf
FROM tf JOIN df USING (term), n
"""
