"""Reports on fitted clusterings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.functions.vectors import clear_negative_zero


def profile_clusters(assigned: DataFrame, centres, features: str = "scaled") -> DataFrame:
    """``cluster, size, centre, cost`` of every non-empty cluster; the cost adds up squared distances to the centre."""
    table = assigned.sparkSession.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    joined = assigned.join(F.broadcast(table), "cluster")  # one row for each cluster
    squares = F.aggregate(F.zip_with(features, "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    sums = joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum(squares).alias("cost"))
    return sums.join(F.broadcast(table), "cluster").select("cluster", "size", clear_negative_zero("centre").alias("centre"), "cost")
