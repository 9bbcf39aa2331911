"""Prepare a document corpus for training: filter, thin out, mix and encode.

Each stage reads what the one before it wrote, so a lost executor or a stopped job
costs one stage at most. Stages decide about rows, not ids: null and repeated ids are
allowed, null texts count as empty, and an empty table passes through all stages. Only small
tables of decisions are joined to the texts, which stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomwork.llm.decontaminate import find_passages
from loomwork.llm.mixing import cyclic_weights, take_mix
from loomwork.llm.queries import encoded_corpus
from loomwork.llm.rows import ROW_KEY, stored, with_row_keys
from loomwork.llm.simhash import drop_near_copies
from loomwork.llm.toxicity import add_toxicity, fit_toxicity_model
from loomwork.session import fresh_output_path
from loomwork.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, does not call toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return add_toxicity(docs, model, name="toxicity").where("toxicity < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any 10-word passage of a benchmark item."""
    rows = with_row_keys(docs)  # ids may be missing or repeated
    found = find_passages(rows, read_table(spark, sf_dir, "benchmark"), id_col=ROW_KEY, window=10)
    leaks = stored(found.where("n_hit > 0").select(ROW_KEY), "leaks")
    return rows.join(leaks, ROW_KEY, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's word target asks for."""
    return take_mix(docs, cyclic_weights(docs, [3, 1, 2]), share=1.5, most=2)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, and each document's place and checksum in them."""
    return encoded_corpus(spark, docs, remembered=100_000)  # workers also hold what earlier stages left in them


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; returns the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_output_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
