"""Structured Streaming versions of the line-feed jobs.

Each job reads a folder that receives Parquet files of ``(line_no, line)``
rows (oldest file first), applies exactly the batch parsing and enrichment
expressions, and appends to an output folder. Progress lives in a checkpoint
folder: a stopped job restarted with the same checkpoint resumes where it
stopped, and the file sink / per-batch overwrite makes every row appear
exactly once even when a batch is replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loomwork.operators.text import stop_word_list
from loomwork.plans.listening import enrich
from loomwork.plans.news import NewsPreprocessor, dictionary_pattern, load_classifier, score
from loomwork.sources.parsers import flatten_reviews_json, parse_plays, parse_profiles, parse_tracks

LINE_SCHEMA = "line_no bigint, line string"


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of ``(line_no, line)`` rows from Parquet files arriving in ``source_dir``."""
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def _start(df: DataFrame, output_dir: str, checkpoint_dir: str, name: str) -> StreamingQuery:
    return (df.writeStream.format("parquet")
            .option("path", output_dir)
            .option("checkpointLocation", checkpoint_dir)
            .queryName(name)
            .outputMode("append")
            .trigger(availableNow=True)
            .start())


def start_enrich_plays(spark: SparkSession, source_dir: str, profile_lines: DataFrame, track_lines: DataFrame,
                       output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Enrich arriving play lines against static profile and track tables (stream-static joins)."""
    plays = parse_plays(line_stream(spark, source_dir))
    enriched = enrich(plays, parse_profiles(profile_lines), parse_tracks(track_lines))
    return _start(enriched, output_dir, checkpoint_dir, "enrich_plays_stream")


def start_flatten_reviews(spark: SparkSession, source_dir: str, output_dir: str,
                          checkpoint_dir: str) -> StreamingQuery:
    """Flatten arriving review lines; rows and quarantined lines go to two folders.

    Each micro-batch overwrites its own ``batch=<id>`` partition in both
    outputs, so a batch replayed after a failure replaces, never duplicates.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows, quarantine = flatten_reviews_json(batch)
        rows.write.mode("overwrite").parquet(f"{output_dir}/rows/batch={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch={batch_id}")

    return (line_stream(spark, source_dir).writeStream
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir)
            .queryName("flatten_reviews_stream")
            .trigger(availableNow=True)
            .start())


def start_score_news(spark: SparkSession, source_dir: str, state_dir: str, lexicon: DataFrame,
                     stop_words: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Score arriving news lines with the stored preprocessor and logistic classifier.

    State is loaded once when the job starts and never refitted. The lines of each arriving file are dealt
    over all cores, since cutting them into words costs far more than moving them.
    """
    pre = NewsPreprocessor.load(state_dir, dictionary_pattern(lexicon), stop_word_list(stop_words))
    model = load_classifier(state_dir, "logistic")
    lines = line_stream(spark, source_dir).repartition(spark.sparkContext.defaultParallelism, "line_no")
    scored = score(model, pre, pre.transform(lines))
    return _start(scored.select("line_no", "label", "prediction", "predicted_label"), output_dir, checkpoint_dir,
                  "score_news_stream")
