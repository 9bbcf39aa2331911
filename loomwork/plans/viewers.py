"""Viewer table jobs: typed load, maximum age, range and pattern filters, ordered head."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators.relational import column_max, filter_between, filter_like, first_rows
from loomwork.sources.parsers import parse_viewers
from loomwork.sources.tables import read_table


def load_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, userid, age, gender, occupation, zipcode``; short lines or bad integers fail the job."""
    return parse_viewers(read_table(spark, data_dir, "viewer_lines"))


def viewer_max_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``max_age``."""
    return column_max(load_viewers(spark, data_dir), "age", "max_age")


def _as_listed(df: DataFrame) -> DataFrame:
    return df.select("line_no", "userid", F.col("age").cast("double").alias("age"), "gender")


def viewers_age_30_35(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers aged 30 to 35 inclusive."""
    return _as_listed(filter_between(load_viewers(spark, data_dir), "age", 30, 35))


def viewers_gender_m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers whose gender is LIKE 'M' (no wildcard, case-sensitive)."""
    return _as_listed(filter_like(load_viewers(spark, data_dir), "gender", "M"))


def viewers_first_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five viewers by userid, then line_no."""
    return first_rows(load_viewers(spark, data_dir), 5, ["userid", "line_no"])


# DuckDB SQL stating each job's result over the raw line table.
LOAD_VIEWERS_SQL = """
WITH s AS (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM viewer_lines)
SELECT line_no, CAST(f[1] AS INTEGER) AS userid, CAST(f[2] AS INTEGER) AS age,
       f[3] AS gender, f[4] AS occupation, f[5] AS zipcode
FROM s
"""
VIEWER_MAX_AGE_SQL = f"SELECT max(age) AS max_age FROM ({LOAD_VIEWERS_SQL}) v"
VIEWERS_AGE_30_35_SQL = (
    f"SELECT line_no, userid, CAST(age AS DOUBLE) AS age, gender FROM ({LOAD_VIEWERS_SQL}) v WHERE age BETWEEN 30 AND 35"
)
VIEWERS_GENDER_M_SQL = (
    f"SELECT line_no, userid, CAST(age AS DOUBLE) AS age, gender FROM ({LOAD_VIEWERS_SQL}) v WHERE gender LIKE 'M'"
)
VIEWERS_FIRST_FIVE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY userid, line_no) AS INTEGER) AS rank,
       line_no, userid, age, gender, occupation, zipcode
FROM ({LOAD_VIEWERS_SQL}) v ORDER BY userid, line_no LIMIT 5
"""
