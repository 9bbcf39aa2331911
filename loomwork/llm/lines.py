"""Removal of lines that earlier documents already hold, against levelled sorted runs of line hashes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.words import lower_ascii
from loomwork.session import fresh_output_path

#: The characters U+0009 to U+000D and the blank.
_BLANKS = " \t\n\x0b\f\r"
_KEY = ["line_hash", "line_check"]


class LineRuns:
    """Hashes of the lines seen so far, as sorted runs on levels.

    Each added batch becomes a run on level 0. When a level holds ``fan_in`` runs,
    they are merged into one run on the next level, so a line is rewritten once
    a level and few runs need to be looked through. Runs are tables bucketed and
    sorted by line hash: a batch is shuffled once and meets every run where it lies.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None, fan_in: int = 3) -> None:
        self._spark = spark
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._fan_in = fan_in
        self._levels: list[list[str]] = [[]]
        self._made: list[str] = []

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.select(*_KEY).repartition(self._buckets, *_KEY).write.format("parquet")
         .bucketBy(self._buckets, *_KEY).sortBy(*_KEY)
         .option("path", fresh_output_path(self._spark, name)).saveAsTable(name))
        self._made.append(name)
        return name

    def runs(self) -> list[DataFrame]:
        return [self._spark.table(name) for level in self._levels for name in level]

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose line is in no run."""
        for run in self.runs():
            keys = keys.join(run, _KEY, "left_anti")
        return keys

    def add(self, keys: DataFrame) -> DataFrame:
        """Store lines that no run holds yet as a new run, merge full levels and return the run."""
        name = self._write(keys)
        self._levels[0].append(name)
        added = self._spark.table(name)
        for depth, level in enumerate(self._levels):
            if len(level) < self._fan_in:
                break
            merged = self._spark.table(level[0])
            for other in level[1:]:
                merged = merged.unionByName(self._spark.table(other))
            if depth + 1 == len(self._levels):
                self._levels.append([])
            self._levels[depth + 1].append(self._write(merged))
            level.clear()
        return added

    def close(self) -> None:
        """Take the runs out of the session's catalog; their files stay in the shared work folder."""
        for name in self._made:
            self._spark.sql(f"DROP TABLE {name}")
        self._made.clear()


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share and read it back."""
    path = fresh_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_lines(lines: DataFrame, batches: int = 4, fan_in: int = 3) -> DataFrame:
    """The rows of ``lines`` (``id``, ``line_hash``, ``line_check``, ...) whose line a smaller id also holds.

    Rows are taken in ``batches`` ranges of ascending id. A batch drops every line that
    the runs hold and, of lines new to the runs, those outside the smallest id; then it
    adds its new lines.
    """
    cuts = lines.select(F.percentile_approx("id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    runs = LineRuns(lines.sparkSession, fan_in=fan_in)
    dropped = []
    bounds = [None, *sorted(set(cuts)), None]
    try:
        for low, high in zip(bounds, bounds[1:]):
            batch = lines
            if low is not None:
                batch = batch.where(F.col("id") > low)
            if high is not None:
                batch = batch.where(F.col("id") <= high)
            held = _stored(batch.groupBy(*_KEY).agg(F.min("id").alias("first"), F.max("id").alias("last")), "line-batch")
            new = runs.unseen(held)
            if high is not None:
                new = runs.add(new).join(held, _KEY)
            owners = new.select(*_KEY, F.col("first").alias("owner"), F.col("last"))
            # Lines owned here and held by one document alone are not looked at again.
            shared = held.join(owners.drop("last"), _KEY, "left").where("owner is null or first < last").select(*_KEY, "owner")
            dropped.append(_stored(batch.join(shared, _KEY).where("owner is null or id <> owner").drop("owner"), "line-drops"))
    finally:
        runs.close()
    found = dropped[0]
    for more in dropped[1:]:
        found = found.unionByName(more)
    return found


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, batches: int = 4
) -> DataFrame:
    """Remove each line from all documents but the one with the smallest id that holds it.

    Lines are compared without ASCII white space at both ends and with A-Z lower-cased;
    shorter ones than ``min_chars`` characters always stay. Other lines keep their order
    and spelling. A null or empty text is one empty line.

    Returns one row per input row: the id, ``text`` (the kept lines), ``n_lines`` before
    and ``n_dropped``. Repeated ids count as one document, so a line that only they share
    stays in all of them. Rows without an id come after all others and keep what only they
    hold. Ids are integers; other columns are not read.
    """
    own = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("version", F.xxhash64("text"))
    last = F.lit((1 << 63) - 1)
    key = F.btrim(F.col("line"), F.lit(_BLANKS))
    lines = _stored(
        own.select(F.coalesce("id", last).alias("id"), "version", F.posexplode(F.split(lower_ascii(F.col("text")), "\n")).alias("at", "line"))
        .select("id", "version", "at", key.alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("id", "version", "at", F.xxhash64("line").alias("line_hash"), F.hash("line").alias("line_check")),
        "line-hashes",
    )
    drops = (
        repeated_lines(lines, batches)
        .groupBy("id", "version")
        .agg(F.array_sort(F.collect_set("at")).alias("drops"))
        .select(F.col("id").alias("drop_id"), F.col("version").alias("drop_version"), "drops")
    )
    split = F.split("text", "\n")
    # The kept lines lie between dropped ones: before the first, between neighbours, after the last.
    between = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size("drops")),
            lambda i: F.slice(
                F.col("lines"),
                F.when(i == 0, 1).otherwise(F.get("drops", i - 1) + 2),
                F.coalesce(F.get("drops", i), F.size("lines")) - F.when(i == 0, 0).otherwise(F.get("drops", i - 1) + 1),
            ),
        )
    )
    joined = own.join(
        drops, (F.coalesce("id", last) == F.col("drop_id")) & (F.col("version") == F.col("drop_version")), "left"
    ).withColumn("lines", split)
    return joined.select(
        F.col("id").alias(id_col),
        F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.array_join(between, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
    )
