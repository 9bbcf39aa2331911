"""Items that the same users rate alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwork.session import cut_lineage


def similar_items(ratings: DataFrame, k: int = 10, least_common: int = 5) -> DataFrame:
    """The ``k`` items most similar to each item: ``item_id, rank, similar_id, similarity, common_users``.

    ``ratings`` has one row of ``user_id, item_id, rating`` for each pair. The similarity is the cosine of two
    items' ratings after each user's mean is taken off, rounded to 6 decimals. Pairs with fewer than ``least_common``
    users, or without a positive similarity, are left out; ties go to the smaller id.

    Each pair of items is formed once, and only from items that have enough users. Products are added up
    where they arise, so what moves grows with the pairs of items rather than with their users.
    """
    means = ratings.groupBy("user_id").agg(F.avg(F.col("rating").cast("double")).alias("mean"))
    off = F.col("rating").cast("double") - F.col("mean")
    # The mean of equal ratings can miss them by a rounding error.
    centred = ratings.join(means, "user_id").select("user_id", "item_id", F.when(F.abs(off) < 1e-9, 0.0).otherwise(off).alias("c"))
    centred = cut_lineage(centred)
    norms = centred.groupBy("item_id").agg(F.sum(F.col("c") * F.col("c")).alias("norm"), F.count(F.lit(1)).alias("users"))
    norms = cut_lineage(norms.where((F.col("users") >= least_common) & (F.col("norm") > 0)).select("item_id", "norm"))
    rated = cut_lineage(centred.join(norms.select("item_id"), "item_id", "left_semi"))

    side = lambda name: rated.select("user_id", F.col("item_id").alias(name), F.col("c").alias(f"c_{name}"))
    pairs = (
        side("a").join(side("b"), "user_id").where(F.col("a") < F.col("b")).groupBy("a", "b")
        .agg(F.sum(F.col("c_a") * F.col("c_b")).alias("product"), F.count(F.lit(1)).alias("common_users"))
        .where((F.col("common_users") >= least_common) & (F.col("product") > 0))
    )
    norm = lambda name: norms.select(F.col("item_id").alias(name), F.col("norm").alias(f"norm_{name}"))
    similarity = F.round(F.col("product") / F.sqrt(F.col("norm_a") * F.col("norm_b")), 6)
    scored = pairs.join(norm("a"), "a").join(norm("b"), "b").withColumn("similarity", similarity).where("similarity > 0")
    way = lambda item, similar: F.struct(F.col(item).alias("item_id"), F.col(similar).alias("similar_id"))
    directed = scored.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("pair"), "similarity", "common_users")
    directed = directed.select("pair.*", "similarity", "common_users")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_id"))
    return directed.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "similar_id", "similarity", "common_users")
