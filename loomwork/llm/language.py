"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.samples import balanced_sample

#: ASCII characters that are no letters count as blanks.
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], dtype=np.uint32)
_BUCKETS = 1 << 16
_LENGTHS = (1, 2, 3, 4)
#: Characters hashed at a time, so that long texts need little memory.
_BLOCK = 1 << 20


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of a text, in lower case and without digits and signs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)
    for start in range(0, len(codes), _BLOCK):
        block = codes[start : start + _BLOCK + max(_LENGTHS) - 1]
        hashed = np.zeros(len(block), dtype=np.uint32)
        for n in range(1, max(_LENGTHS) + 1):
            hashed = hashed[: len(block) - n + 1] * np.uint32(0x9E3779B1) + block[n - 1 :]
            if n in _LENGTHS:
                own = hashed[:_BLOCK]  # what starts later belongs to the next block
                yield ((own ^ (own >> np.uint32(15))) * np.uint32(0x85EBCA77)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each n-gram bucket by language, and of the languages themselves."""

    languages: list[str]
    log_prior: np.ndarray
    log_gram: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        score = self.log_prior.copy()
        for buckets in ngram_buckets(text):
            score += self.log_gram[buckets].sum(axis=0, dtype=np.float64)
        shares = np.exp(score - score.max())
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / shares.sum())


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", training_docs: int = 20_000
) -> LanguageModel:
    """Count n-grams by language over about ``training_docs`` labelled documents, as many of each language if there are.

    Texts are counted where they are read; one count for each language and bucket reaches
    the driver. Rows without a text or language are not used; without any, the model knows
    no language.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = balanced_sample(labelled.where("text is not null"), training_docs, F.col("id"), "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                own = counts.setdefault(lang, np.zeros(_BUCKETS, dtype=np.int64))
                texts[lang] = texts.get(lang, 0) + 1
                for buckets in ngram_buckets(text):
                    own += np.bincount(buckets, minlength=_BUCKETS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": [-1, *used], "n": [texts[lang], *own[used]]})

    found = rows.select("text", "lang").mapInPandas(count, "lang string, bucket int, n long")
    table = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    grams = np.ones((_BUCKETS, len(languages)))
    prior = np.ones(len(languages))
    for i, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        is_text = own["bucket"].to_numpy() < 0
        prior[i] = own["n"].to_numpy()[is_text].sum()
        grams[own["bucket"].to_numpy()[~is_text], i] += own["n"].to_numpy()[~is_text]
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(grams / grams.sum(axis=0)).astype(np.float32))


def add_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language") -> DataFrame:
    """Add struct column ``name`` with ``lang`` and ``score`` (0 to 1) of every whole text.

    A null text or one without letters gets ``und`` and 0. Any other column may be null,
    rows may repeat, and a column called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 256 KiB for each language

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn(name, predict(F.col(text_col)))
