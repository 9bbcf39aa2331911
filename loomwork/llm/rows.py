"""Decisions about single rows, made without moving or copying the rows' texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.session import stored_rows as stored

#: Column that :func:`with_row_keys` adds.
ROW_KEY = "loomwork_row"


def with_row_keys(df: DataFrame) -> DataFrame:
    """Add a key of its own for each row in :data:`ROW_KEY`, the same wherever the row is read.

    Results can thus be joined back to rows whose own ids are missing or repeated. In a table as it
    is read from files, the key is the row's place there; any other table is stored first.
    """
    made_of = df._jdf.queryExecution().analyzed().children()
    table = df if made_of.isEmpty() and df.inputFiles() else stored(df, "rows")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return table.select("*", place.alias(ROW_KEY))
