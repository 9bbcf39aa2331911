"""The corpus operators applied to whole tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.conversations import repair_conversations
from loomwork.llm.decontaminate import find_passages
from loomwork.llm.html import extract_main_text, fit_block_labeller
from loomwork.llm.language import add_language, fit_language_model
from loomwork.llm.licenses import scan_licenses
from loomwork.llm.lines import drop_repeated_lines
from loomwork.llm.mixing import cyclic_weights, mix_sources
from loomwork.llm.periodic import find_periodic_runs
from loomwork.llm.quality import apply_quality_rules
from loomwork.llm.samples import held_out
from loomwork.llm.simhash import simhash_components
from loomwork.llm.tokens import read_token_ids, with_starts, write_token_ids
from loomwork.llm.toxicity import add_toxicity, fit_toxicity_model
from loomwork.llm.transducer import encode_and_decode
from loomwork.session import cut_lineage, fresh_output_path
from loomwork.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, fingerprints within 2 bits."""
    return simhash_components(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of every document's text without lines that earlier documents hold."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"), min_chars=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a 10-word passage of a benchmark item, and those items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 3, 1, 2 in turn and share 150% of all words."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, cyclic_weights(docs, [3, 1, 2]), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the corpus's own references and the verdict for every document."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), min_words=50)


def encoded_corpus(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, remembered: int = 500_000) -> DataFrame:
    """Write the documents' token ids, read the files back and return each document's place and checksum.

    ``tokenizer`` is a tokenizer file on the driver, by default the 50,000-token byte-level
    one in the folder that ``TOKENIZER_DIR`` names. Token 2 ends each document. ``remembered`` is
    the number of text pieces whose ids a Python worker keeps.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    path = fresh_output_path(spark, "token-ids")
    write_token_ids(docs, path, model, end_id=2, remembered=remembered)
    stored = read_token_ids(spark, path)
    sizes = stored.select(
        "part", "file", "before", "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return with_starts(cut_lineage(sizes)).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, length and checksum of every document's token ids, from the files that hold them."""
    return encoded_corpus(spark, read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them by id is held out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = fit_language_model(docs.where("not held_out"), training_docs=20_000)
    found = add_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them by id is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(F.col("doc_id"), 5, 0))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    scored = add_toxicity(docs, fit_toxicity_model(docs.where("not held_out").join(labels, "doc_id")), name="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, first and last place of licence names in every document, and the labels of all statements."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    names = F.filter("places", lambda p: p["is_name"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(names, lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["part"])), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, fit_block_labeller(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in every text, the one with most repeats, and digests of all runs and of the rest of the text."""
    found = docs.select("doc_id", find_periodic_runs(F.col("text")).alias("found")).select(
        "doc_id", F.arrays_zip("found.start", "found.length", "found.period").alias("runs"), F.col("found.collapsed").alias("collapsed")
    )
    repeats = lambda a, b: a["length"] * b["period"]  # compares a's length / period with b's, in whole numbers
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(repeats(run, best) > repeats(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), lines.alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        "most.start",
        "most.length",
        "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def multilingual_token_ids(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them.

    ``ranks`` is a rank file on the driver, by default the 50,000-token one for many languages in
    the folder that ``TOKENIZER_DIR`` names.
    """
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        rank_file = file.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, rank_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for each ``conv_id`` of ``conversations``, without turns too."""
    found = repair_conversations(turns)
    lines = F.array_join(F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"])), "\n")
    part = F.struct("part", "edits", F.when(F.size("turns") > 0, lines).alias("lines"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    whole = found.groupBy("conv_id").agg(
        (F.max("last_turn") - F.min("first_turn") + 1 - F.sum("n_turns")).alias("gaps"),
        *(F.sum(c).alias(c) for c in counts),
        F.array_sort(F.collect_list(part)).alias("parts"),
    ).withColumnRenamed("conv_id", "found_id")
    ids = conversations.select("conv_id").distinct()
    text = lambda field, between: F.coalesce(F.array_join(F.transform("parts", lambda p: p[field]), between), F.lit(""))
    return ids.join(whole, ids["conv_id"].eqNullSafe(whole["found_id"]), "left").select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["gaps", *counts]),
        text("edits", "").alias("audit"),
        F.sha2(text("lines", "\n"), 256).alias("repaired_sha256"),
    )
