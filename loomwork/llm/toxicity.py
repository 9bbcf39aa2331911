"""Toxicity scores: averaged subword embeddings under a linear softmax, trained together in numpy.

A word's vector is the mean of its character n-gram vectors, so a misspelling or an
inflected form that was never seen still lies close to the word it comes from. The
mean over a few dozen words goes into the softmax. A text is as toxic as its worst
passage, so a single insult counts in a text of any length.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.samples import bounded_sample

_WORD = re.compile(r"\w+")
_BUCKETS = 1 << 18
_DIMENSIONS = 8
#: Words in a passage, and between the starts of two passages.
_PASSAGE, _STEP = 32, 16
#: Texts that an n-gram must be in for half of its learned weight to count.
_HALF_TRUST = 10


def subword_buckets(word: str) -> list[int]:
    """Hash buckets of a lower-case word and of its character n-grams of 3 to 5, ends marked."""
    marked = f"<{word}>".encode("utf-8", "replace").decode()
    grams = {marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)} | {marked}
    return [crc32(g.encode()) % _BUCKETS for g in sorted(grams)]


def _passage_starts(n_words: int) -> range:
    return range(0, max(1, n_words - _PASSAGE + _STEP), _STEP)


@dataclass
class ToxicityModel:
    """What each n-gram adds to the toxic side of the softmax, and the slope and offset of the final score."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    remembered: int = 500_000
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def margin(self, text: str | None) -> float:
        """The largest mean weight of the different words of any passage; 0 for a text without words."""
        known = self._known
        words = _WORD.findall((text or "").lower())
        if not words:
            return 0.0
        if len(known) >= self.remembered:
            known.clear()
        for word in set(words).difference(known):
            known[word] = float(self.weights[subword_buckets(word)].mean())
        worst = -np.inf
        for start in _passage_starts(len(words)):
            passage = set(words[start : start + _PASSAGE])
            worst = max(worst, sum(map(known.__getitem__, passage)) / max(len(passage), _STEP))
        return worst

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.offset, -30, 30))))


def _train(passages: list[np.ndarray], labels: np.ndarray, grams: np.ndarray, ends: np.ndarray, state: dict, epochs: int, rng) -> None:
    """Adagrad steps on embeddings and softmax; ``grams[ends[w - 1]:ends[w]]`` are word ``w``'s buckets."""
    vectors, output, bias, seen, seen_output = (state[k] for k in ("vectors", "output", "bias", "seen", "seen_output"))
    share = labels.mean()
    cost = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
    for _ in range(epochs):
        order = rng.permutation(len(passages))
        size = min(256, max(16, len(order) // 40))
        for at in range(0, len(order), size):
            batch = order[at : at + size]
            sizes = np.array([len(passages[i]) for i in batch])
            words, inverse = np.unique(np.concatenate([passages[i] for i in batch]), return_inverse=True)
            owner = np.repeat(np.arange(len(batch)), sizes)
            counts = ends[words + 1] - ends[words]
            flat = np.repeat(ends[words] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
            buckets = grams[flat]
            word_vectors = np.add.reduceat(vectors[buckets], np.concatenate([[0], np.cumsum(counts)[:-1]]), axis=0) / counts[:, None]
            weight = 1.0 / np.maximum(sizes, _STEP)
            means = np.add.reduceat(word_vectors[inverse], np.concatenate([[0], np.cumsum(sizes)[:-1]]), axis=0) * weight[:, None]
            logits = means @ output + bias
            shares = np.exp(logits - logits.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
            shares[np.arange(len(batch)), labels[batch]] -= 1
            error = shares * cost[batch][:, None] / len(batch)
            down = (error @ output.T) * weight[:, None]
            by_word = np.stack([np.bincount(inverse, down[owner, d], len(words)) for d in range(_DIMENSIONS)], axis=1) / counts[:, None]
            used, place = np.unique(buckets, return_inverse=True)
            spread = np.repeat(by_word, counts, axis=0)
            step = np.stack([np.bincount(place, spread[:, d], len(used)) for d in range(_DIMENSIONS)], axis=1)
            seen[used] += (step**2).mean(axis=1)
            vectors[used] -= state["rate"] * step / np.sqrt(seen[used] + 1e-12)[:, None]
            gradient = means.T @ error
            seen_output += gradient**2
            output -= state["rate"] * gradient / np.sqrt(seen_output + 1e-12)
            bias -= state["rate"] * error.sum(axis=0)


def fit_texts(texts: Iterable[str], labels: Iterable[int], seed: int = 7, epochs: int = 8) -> ToxicityModel:
    """Fit on whole labelled texts.

    At first every passage carries its text's label. Then the worst passage of each toxic
    text and the worst ones of the others train on, because a toxic text is mostly clean.
    """
    known: dict[str, int] = {}
    buckets = array("i")
    ends = [0]
    docs: list[list[np.ndarray]] = []
    labels = np.array([int(y) for y in labels])
    for text in texts:
        ids = []
        for word in _WORD.findall((text or "").lower()):
            if word not in known:
                known[word] = len(known)
                buckets.extend(subword_buckets(word))
                ends.append(len(buckets))
            ids.append(known[word])
        ids = np.array(ids, dtype=np.int32)
        docs.append([np.unique(ids[i : i + _PASSAGE]) for i in _passage_starts(len(ids))] if len(ids) else [])
    if len(set(labels[[bool(d) for d in docs]])) < 2:
        return ToxicityModel(np.zeros(_BUCKETS, np.float32), 0.0, 10.0 if len(labels) and labels.mean() > 0.5 else -10.0)
    grams, ends = np.frombuffer(buckets, np.int32), np.array(ends)
    rng = np.random.default_rng(seed)
    state = {
        "vectors": np.zeros((_BUCKETS, _DIMENSIONS)), "output": rng.normal(0, 0.5, (_DIMENSIONS, 2)), "bias": np.zeros(2),
        "seen": np.zeros(_BUCKETS), "seen_output": np.zeros((_DIMENSIONS, 2)), "rate": 0.2,
    }
    passages = [p for d in docs for p in d]
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    n_grams = np.diff(ends)

    def passage_scores() -> tuple[np.ndarray, np.ndarray]:
        weights = state["vectors"] @ (state["output"][:, 1] - state["output"][:, 0]) * trust
        words = np.add.reduceat(weights[grams], ends[:-1]) / n_grams
        return weights, np.array([words[p].sum() / max(len(p), _STEP) for p in passages])

    chosen = np.arange(len(passages))
    in_texts = np.zeros(_BUCKETS)
    for d in docs:
        if d:
            in_texts[np.unique(np.concatenate([grams[ends[w] : ends[w + 1]] for w in np.unique(np.concatenate(d))]))] += 1
    trust = in_texts / (in_texts + _HALF_TRUST)
    for _ in range(epochs):
        _train([passages[i] for i in chosen], labels[owner[chosen]], grams, ends, state, 1, rng)
        _, scores = passage_scores()
        worst = np.lexsort((-scores, owner))
        rank = np.arange(len(worst)) - np.searchsorted(owner[worst], owner[worst])
        chosen = worst[rank < np.where(labels[owner[worst]] == 1, 1, 3)]
    weights, scores = passage_scores()
    margins = np.full(len(docs), -np.inf)
    np.maximum.at(margins, owner, scores)
    used = np.isfinite(margins)
    return ToxicityModel(weights.astype(np.float32), *_calibrated(margins[used], labels[used]))


def _calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that put probability 0.5 between the classes' margins.

    It lies nearer to the clean texts, since words that training has not seen weigh less.
    """
    low, high = np.quantile(margins[labels == 0], 0.99), np.quantile(margins[labels == 1], 0.1)
    middle = max(low + (high - low) / 3, 0.05 * abs(high))  # a text without words, at 0, is clean
    slope = 4 / max(abs(high - low), 1e-6)
    return float(slope), float(-slope * middle)


def fit_toxicity_model(
    docs: DataFrame, label_col: str = "toxic", text_col: str = "text", id_col: str = "doc_id",
    toxic_docs: int = 2_000, other_docs: int = 2_500, longest: int = 50_000,
) -> ToxicityModel:
    """Fit on an even sample of about ``toxic_docs`` toxic and ``other_docs`` other labelled texts.

    Texts of more than ``longest`` characters are not used for training, so the sample
    fits the driver. Rows without a text or label are left out. With one class only, all
    texts get that class.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    known = known.where((F.char_length("text") <= longest) & F.col("label").isin(0, 1))
    sample = bounded_sample(known.where("label = 1"), toxic_docs, F.col("id")).unionByName(
        bounded_sample(known.where("label = 0"), other_docs, F.col("id"))
    )
    rows = sorted((r["text"], r["label"]) for r in sample.select("text", "label").toLocalIterator())
    return fit_texts((text for text, _ in rows), [label for _, label in rows])


def add_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """Add ``name``, the probability (0 to 1) that the whole text is toxic.

    Null and empty texts get the score of a text without any toxic word. Other columns may
    be null, rows may repeat, and a column called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number for each of 262,144 buckets

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype("float64")

    return docs.withColumn(name, score(F.col(text_col)))
