"""Meal review flattening: one row per review from JSON-like review lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomwork.session import fresh_output_path
from loomwork.sources.parsers import flatten_reviews_json as _json
from loomwork.sources.parsers import flatten_reviews_positional
from loomwork.sources.tables import read_table


def flatten_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional flattening, exactly as a plain split-on-commas-and-colons parser does."""
    return flatten_reviews_positional(read_table(spark, data_dir, "review_lines"))


def flatten_reviews_json_to(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    rows, quarantine = _json(read_table(spark, data_dir, "review_lines"))
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return rows


def flatten_reviews_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid JSON review arrays flattened; other lines are written to a quarantine folder."""
    return flatten_reviews_json_to(spark, data_dir, fresh_output_path(spark, "review-quarantine"))
