"""Bootstrap intervals for measures of two classifiers and for their difference."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _accuracy(tables: np.ndarray) -> np.ndarray:
    """Share of right predictions for tables of counts ``[..., label, prediction]``."""
    return np.trace(tables, axis1=-2, axis2=-1) / tables.sum(axis=(-2, -1))


def _weighted_f1(tables: np.ndarray) -> np.ndarray:
    """F1 of each label, weighted by its rows; 0 for a label that is never predicted rightly."""
    right = np.diagonal(tables, axis1=-2, axis2=-1)
    actual, predicted = tables.sum(axis=-1), tables.sum(axis=-2)
    f1 = 2 * right / np.maximum(actual + predicted, 1)
    return (f1 * actual).sum(axis=-1) / actual.sum(axis=-1)


MEASURES = {"accuracy": _accuracy, "weighted_f1": _weighted_f1}


def compare_intervals(
    scored: DataFrame, label: str, first: str, second: str, resamples: int = 1000, seed: int = 42
) -> DataFrame:
    """Value and 95% bootstrap interval of each measure for two prediction columns and for first minus second.

    Rows that agree in label and both predictions are alike for every resample, so one aggregation
    counts them, and a resample of all rows is one multinomial draw over these few counts. Both
    columns are judged on the same draws. The order of rows has no influence, and reruns agree.
    Returns ``measure, subject, articles, value, low, high``; no rows for an empty table.
    """
    spark = scored.sparkSession
    cells = sorted(tuple(r) for r in scored.groupBy(label, first, second).agg(F.count(F.lit(1))).collect())
    schema = "measure string, subject string, articles bigint, value double, low double, high double"
    if not cells:
        return spark.createDataFrame([], schema)
    classes = {c: i for i, c in enumerate(sorted({v for cell in cells for v in cell[:3]}))}
    counts = np.array([cell[3] for cell in cells])
    drawn = np.random.default_rng(seed).multinomial(counts.sum(), counts / counts.sum(), resamples)
    samples = np.vstack([counts, drawn])  # the rows themselves come first

    def tables(prediction: int) -> np.ndarray:
        found = np.zeros((len(samples), len(classes), len(classes)))
        for cell, n in zip(cells, samples.T):
            found[:, classes[cell[0]], classes[cell[prediction]]] += n
        return found

    rows = []
    for name, measure in MEASURES.items():
        one, other = measure(tables(1)), measure(tables(2))
        for subject, values in ((first, one), (second, other), ("difference", one - other)):
            low, high = np.percentile(values[1:], [2.5, 97.5])
            rows.append((name, subject, int(counts.sum()), float(values[0]), float(low), float(high)))
    return spark.createDataFrame(rows, schema)
