"""Ranked text search: a stored inverted index with BM25 weights, and the best documents for a table of queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents that one task compares with queries.
BLOCK = 20_000
#: Queries that one task compares with a block at most, in blocks; they take far less memory than documents.
MOST_QUERIES = 5
#: Tasks for each core, so that all cores end at about the same time.
TASKS_PER_CORE = 3


def query_parts(queries: int, blocks: int, cores: int, block: int = BLOCK) -> int:
    """Into how many parts to divide the queries.

    The whole index is sent to each part, so there are only as many as memory needs and the cores can use.
    """
    for_memory, most = -(-queries // (MOST_QUERIES * block)), -(-queries // block)
    return max(1, for_memory, min(most, -(-TASKS_PER_CORE * cores // max(1, blocks))))


def write_index(docs: DataFrame, path: str, k1: float = 1.2, b: float = 0.75, block: int = BLOCK) -> None:
    """Write an inverted index of ``docs (id long, terms array<string>)`` to a new folder.

    Each row has a term's documents within one block, and what the term adds to their scores. Blocks have
    about ``block`` documents by the hash of their id, so a frequent term has many short rows.
    """
    sizes = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("terms")).alias("mean")).first()
    blocks = max(1, -(-sizes["n"] // block))
    counts = docs.select("id", F.size("terms").alias("length"), F.explode("terms").alias("term")).groupBy("id", "length", "term").agg(
        F.count(F.lit(1)).alias("f")
    )
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (sizes["n"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    often = F.col("f") * (k1 + 1) / (F.col("f") + k1 * (1 - b) + k1 * b * F.col("length") / (sizes["mean"] or 1.0))
    weighted = counts.join(spread, "term").select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "term", "id", (rarity * often).alias("weight"))
    weighted.groupBy("block", "term").agg(F.collect_list("id").alias("ids"), F.collect_list("weight").alias("weights")).write.parquet(path)


def search(spark: SparkSession, index_path: str, queries: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``k`` documents that score highest for each of ``queries (id long, terms array<string>)``, itself left out.

    Returns ``id, rank, found_id, score``, with scores rounded to 6 decimals and ties to the smaller id. Every
    block of the index meets every part of the queries in a task of its own and gives ``k``
    documents for each query, so no task or row grows with the corpus.
    """
    index = spark.read.schema("block long, term string, ids array<long>, weights array<double>").parquet(index_path)
    blocks = [r["block"] for r in index.select("block").distinct().collect()]
    parts = query_parts(queries.count(), len(blocks), spark.sparkContext.defaultParallelism, block)
    every = lambda values: F.explode(F.lit(list(values)).cast("array<bigint>"))
    asked = queries.select("id", F.array_distinct("terms").alias("terms"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), every(blocks).alias("block"))

    def best(postings: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros((0, 2), "i8"), np.zeros(0))]
        if len(postings) and len(some):
            docs = np.unique(np.concatenate(postings["ids"].tolist()))
            held = {t: (np.searchsorted(docs, i), w) for t, i, w in zip(postings["term"], postings["ids"], postings["weights"])}
            for own, terms in zip(some["id"].tolist(), some["terms"]):
                scores = np.zeros(len(docs))
                for places, weights in (held[t] for t in terms if t in held):
                    scores[places] += weights
                scores[docs == own] = 0
                matched = np.flatnonzero(scores)
                rounded = scores[matched].round(6)
                if len(matched) > k:  # all that tie for the last place stay
                    near = rounded >= np.partition(rounded, -k)[-k]
                    matched, rounded = matched[near], rounded[near]
                order = np.lexsort((docs[matched], -rounded))[:k]
                found.append((np.column_stack([np.full(len(order), own), docs[matched[order]]]), rounded[order]))
        ids, scores = map(np.concatenate, zip(*found))
        return pd.DataFrame({"id": ids[:, 0], "found_id": ids[:, 1], "score": scores})

    spread = index.withColumn("part", every(range(parts)))
    found = spread.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(best, "id long, found_id long, score double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("id", "rank", "found_id", "score")
