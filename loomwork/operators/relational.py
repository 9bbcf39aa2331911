"""Relational building blocks: summaries, filters, ordered heads and joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: ``column, count, mean, stddev, min, max`` (numeric, sample stddev).

    All statistics come from a single aggregation pass; the wide result row is
    then unpivoted with ``stack`` (no second scan, unlike ``describe()``,
    which also returns strings).
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in cols
    )
    long = wide.selectExpr(f"stack({len(cols)}, {parts}) as (column, count, mean, stddev, min, max)")
    return long.select(
        "column",
        F.col("count").cast("bigint"),
        F.col("mean").cast("double"),
        F.when(F.col("count") >= 2, F.col("stddev")).cast("double").alias("stddev"),
        F.col("min").cast("double"),
        F.col("max").cast("double"),
    )


def column_max(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Global maximum of one column."""
    return df.agg(F.max(col).alias(alias))


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi`` (inclusive at both ends)."""
    return df.where(F.col(col).between(lo, hi))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-sensitive SQL LIKE."""
    return df.where(F.col(col).like(pattern))


def first_rows(df: DataFrame, n: int, order_by: list[str], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in the stated order, numbered 1..n.

    ``orderBy().limit()`` plans a distributed top-k; only ``n`` rows reach the
    numbering window.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias(rank), *df.columns)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
