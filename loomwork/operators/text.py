"""Word-level text operators over token arrays.

Tokenizers, stop-word removal and n-grams are SQL expressions evaluated per
row (no shuffle). Corpus statistics (document frequencies, vocabularies) are
one explode + aggregate with map-side partial aggregation; fitted vocabularies
are capped, so the state shipped to tasks has a proven size bound.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwork.functions.strings import JAVA_WHITESPACE
from loomwork.functions.vectors import vector_to_map


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c) -> Column:
    """Lower-case, then split at each single white-space character.

    Consecutive separators give empty tokens; trailing empty tokens are dropped;
    empty text gives one empty token.
    """
    low = F.lower(_col(c))
    stripped = F.regexp_replace(low, rf"{JAVA_WHITESPACE}+\z", "")
    return (
        F.when(low == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, JAVA_WHITESPACE, -1))
    )


def word_tokens(c) -> Column:
    """Lower-case, then split at every character that is not an ASCII letter, digit or '_'.

    Empty tokens are dropped, so unspaced Chinese text yields only embedded
    Latin words and numbers.
    """
    return F.filter(F.split(F.lower(_col(c)), "[^a-z0-9_]+", -1), lambda t: t != "")


def ngrams(c, n: int = 6) -> Column:
    """Space-joined runs of ``n`` consecutive tokens; empty when there are fewer than ``n``."""
    t = _col(c)
    k = F.size(t) - n
    return F.when(
        k >= 0, F.transform(F.sequence(F.lit(0), k), lambda i: F.array_join(F.slice(t, i + 1, n), " "))
    ).otherwise(F.array().cast("array<string>"))


def stop_word_list(stop_words: DataFrame, col: str = "word") -> list[str]:
    """The distinct stop words, as stored (not trimmed)."""
    rows = stop_words.select(col).where(F.col(col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def remove_stop_words(df: DataFrame, col: str, words: list[str], out: str | None = None) -> DataFrame:
    """Drop tokens whose lower-case form equals a listed word's lower-case form; keeps order and text."""
    out = out or col
    tmp = "__stop_removed"
    remover = StopWordsRemover(inputCol=col, outputCol=tmp, stopWords=words, caseSensitive=False, locale="en_US")
    res = remover.transform(df)
    return res.drop(col).withColumnRenamed(tmp, out) if out == col else res.withColumnRenamed(tmp, out)


def hashed_counts(df: DataFrame, col: str, num_features: int = 1000, out: str = "features") -> DataFrame:
    """Count tokens into ``num_features`` slots by MurmurHash3 (x86, 32-bit, seed 42) of their UTF-8 bytes."""
    tf = HashingTF(inputCol=col, outputCol="__tf", numFeatures=num_features)
    return tf.transform(df).withColumn(out, vector_to_map("__tf")).drop("__tf")


def term_frequencies(df: DataFrame, key: str, col: str) -> DataFrame:
    """``key, term, tf``: occurrences of each distinct term in each row's token array."""
    return df.select(key, F.explode(col).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def tf_idf(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per (row, distinct term): tf, idf = ln((N + 1) / (df + 1)) and tf * idf.

    N counts every row of ``df``.
    """
    terms = term_table(df, col)
    idf = terms.select("term", F.log((F.lit(df.count()) + 1.0) / (F.col("documents") + 1.0)).alias("idf"))
    joined = term_frequencies(df, key, col).join(idf, "term")
    return joined.select(key, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def term_table(df: DataFrame, col: str) -> DataFrame:
    """``term, occurrences, documents`` over all rows (every row counts, repeats included).

    Only counts for each term are shuffled, not those for each row and term.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    counted = lambda terms, occurrences, documents: F.transform(
        terms, lambda t: F.struct(t.alias("term"), occurrences.alias("occurrences"), documents.alias("documents"))
    )
    both = F.concat(counted(F.col(col), one, none), counted(F.array_distinct(col), none, one))
    return (
        df.select(F.inline(both)).groupBy("term")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    )


def ranked_vocabulary(terms: DataFrame, vocab_size: int, min_docs: int = 1) -> DataFrame:
    """Top ``vocab_size`` terms by occurrences (desc), ties by term in code-point order.

    Returns ``term_index, term, occurrences, documents``. The ranking runs as a
    distributed top-k (per-partition, then merged); only ``vocab_size`` rows
    reach the single-partition numbering window.
    """
    top = terms.where(F.col("documents") >= min_docs).orderBy(F.desc("occurrences"), F.asc("term")).limit(vocab_size)
    w = Window.orderBy(F.desc("occurrences"), F.asc("term"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("term_index"), "term", "occurrences", "documents")


def pruned_vocabulary(terms: DataFrame, vocab_size: int, col: str = "terms") -> DataFrame:
    """Cap at ``vocab_size`` by rank first, then drop one-character and all-digit terms (no refill)."""
    ranked = ranked_vocabulary(term_table(terms, col), vocab_size)
    kept = ranked.where((F.length("term") > 1) & ~F.col("term").rlike(r"\A[0-9]+\z"))
    w = Window.orderBy("term_index")
    return kept.select((F.row_number().over(w) - 1).cast("int").alias("term_index"), "term", "occurrences", "documents")


def vocabulary_model(vocab: DataFrame, input_col: str, output_col: str, limit: int) -> CountVectorizerModel:
    """A CountVectorizerModel whose slot i is the term with ``term_index`` i (bounded size)."""
    rows = vocab.where(F.col("term_index") < limit).select("term_index", "term").collect()
    terms = [t for _, t in sorted((r[0], r[1]) for r in rows)]
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def count_features(df: DataFrame, model: CountVectorizerModel, out: str = "features") -> DataFrame:
    """Per-row counts of vocabulary terms as ``map<int,double>`` (other terms ignored)."""
    tmp = "__counts"
    m = model.copy()
    m.setOutputCol(tmp)
    return m.transform(df).withColumn(out, vector_to_map(tmp)).drop(tmp)
