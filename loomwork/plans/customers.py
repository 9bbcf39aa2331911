"""Customer exports: CSV text with a header line, read into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomwork.functions.strings import decimal_or_null
from loomwork.sources.parsers import parse_header_csv
from loomwork.sources.tables import read_table


def read_header_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, age and gender of each exported customer; an age that is no number is NULL."""
    rows = parse_header_csv(read_table(spark, data_dir, "customer_lines"), ["name", "age", "gender"])
    return rows.select("line_no", "name", decimal_or_null("age").alias("age"), "gender")
