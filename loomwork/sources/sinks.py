"""Writers for delimited text outputs.

Files are compressed with gzip; Spark and other readers unpack them by their name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Written for NULL so that empty strings (written as "") read back as empty strings.
NULL_MARKER = "\\N"


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV folder; fails if ``path`` exists. Values are written untrimmed."""
    (df.write.mode("errorifexists")
       .option("header", False)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", NULL_MARKER)
       .option("compression", "gzip")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with an explicit schema (nothing inferred)."""
    return (spark.read.schema(schema)
            .option("header", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_MARKER)
            .option("mode", "FAILFAST")
            .csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = "\u0001") -> None:
    """One text line per row: every column joined by ``sep`` without escaping; NULL becomes empty."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path, compression="gzip")
