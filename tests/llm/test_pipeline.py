"""The corpus pipeline keeps clean documents, and each stage's decisions hold in the next."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from loomwork.llm.decontaminate import find_passages
from loomwork.llm.mixing import cyclic_weights, mix_sources
from loomwork.llm.rows import ROW_KEY, stored, with_row_keys
from loomwork.llm.simhash import simhash_components
from loomwork.sources.tables import read_table


def test_stages_one_by_one(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns = docs.columns
    toxic = {r["doc_id"] for r in read_table(spark, sf001, "labels").where("toxic = 1").collect()}
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf001), name)
        results[name] = docs
        assert name == "token_files" or docs.columns == columns
    clean = {r["doc_id"] for r in results["toxicity"].collect()}
    assert len(toxic - clean) >= 0.8 * len(toxic) and len(clean) >= 900
    groups = simhash_components(results["near_copies"])
    assert groups.where("doc_id <> component_id").count() == 0
    assert find_passages(results["benchmark_leaks"], read_table(spark, sf001, "benchmark")).where("n_hit > 0").count() == 0
    assert results["token_files"].count() == results["source_mix"].count() > 0


def test_run_returns_the_last_stage(spark, data_root):
    got = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and got.count() > 50


def test_rows_with_missing_and_repeated_ids(spark, sf001):
    item = max((r["text"] for r in read_table(spark, sf001, "benchmark").collect()), key=lambda t: len(t.split()))
    clean = [(i, f"word{n} and some more", "a") for n, i in enumerate([None, None, 5, 5, 5, 6])]
    docs = spark.createDataFrame([*clean, (None, item, "a"), (5, item, "a")], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001)
    assert sorted(map(tuple, left.collect()), key=str) == sorted(clean, key=str)
    taken = Counter(map(tuple, corpus_pipeline.mix(spark, spark.createDataFrame(clean, docs.schema), sf001).collect()))
    assert sorted(taken.values()) == [1, 1, 1, 2, 2, 2] and set(taken) == set(clean)


def test_mixing_leaves_texts_where_they_are_read(spark, sf001, capsys):
    rows = [(i % 9000 or None, "w " * (i % 40), "abc"[i % 3], i) for i in range(30_000)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, source string, size int"), "mix-test")
    keyed = with_row_keys(docs)
    planned = mix_sources(keyed, cyclic_weights(keyed, [3, 1, 2]), row_col=ROW_KEY).join(keyed.select(ROW_KEY, F.col("size").alias("i")), ROW_KEY)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 40_000)  # less than one number for each document takes
    try:
        mixed = corpus_pipeline.mix(spark, docs, sf001)
        mixed.explain()
        taken = Counter(r["size"] for r in mixed.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert taken == {r["i"]: r["copies"] for r in planned.collect() if r["copies"]}


def test_no_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = stored(stage(spark, docs, sf001), name)
        assert docs.count() == 0


def test_one_row_of_equal_copies_stays(spark, sf001):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text, 1), (3, text, 1), (3, text, 1), (3, "another text altogether", 1)], "doc_id long, text string, row int")
    for table in (docs, stored(docs, "copies-test")):
        assert sorted(r["text"] for r in corpus_pipeline.drop_copies(spark, table, sf001).collect()) == ["another text altogether", text]
