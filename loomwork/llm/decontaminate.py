"""Benchmark passages in training documents, found by winnowed word k-grams and confirmed word by word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.rows import stored
from loomwork.llm.words import alphanumeric_words, bind, lower_ascii


def winnowed(hashes: Column, length: int) -> Column:
    """Fingerprints of a text's word hashes that any text sharing ``length`` consecutive words also has.

    The k-grams take half of ``length``. The smallest hash of every window of
    ``length - k + 1`` consecutive k-grams is kept: two texts that share ``length``
    words share such a window whole, hence its smallest hash. Each value comes once.
    """
    k = (length + 1) // 2
    window = length - k + 1

    def smallest(grams: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(grams) - window)
        return F.transform(starts, lambda i: F.least(*(F.get(grams, i + j) for j in range(window))) if window > 1 else F.get(grams, i))

    grams = F.transform(F.sequence(F.lit(0), F.size(hashes) - k), lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(k))))
    return F.when(F.size(hashes) >= length, F.array_distinct(bind(grams, smallest)))


def _prints(rows: DataFrame, keys: list[str], lengths: list[int]) -> DataFrame:
    """``keys``, ``length`` and ``print`` for each fingerprint of column ``words``, for every passage length."""
    hashed = rows.select(*keys, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    by_length = F.array(*(F.struct(F.lit(n).alias("length"), winnowed(F.col("hashes"), n).alias("prints")) for n in lengths))
    return (
        hashed.select(*keys, F.inline(by_length))
        .select(*keys, "length", F.explode("prints").alias("print"))
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Find every place where a document repeats ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and characters outside ASCII, A-Z
    lower-cased. An item with fewer words is one passage as a whole; one without words
    has none. Winnowed fingerprints of documents and items are joined first. Hits are then
    extended: each passage-long run of words in a hit document is compared with the items' own.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words inside any shared
    passage), ``items`` (ids found, as sorted strings) and ``passages`` (``start`` from 0 and
    ``length``, sorted). Null texts have no words. Items without an id mark words but are not
    listed. Repeated rows each get their result, also where one id has several texts.
    Other columns are not read; empty tables on either side are allowed.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    words = alphanumeric_words(lower_ascii(F.col("text")))
    known = (
        items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
        .select("item", words.alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
    )
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())  # one to ``window`` values

    def passages(rows: DataFrame, *keys: str) -> DataFrame:
        starts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
        return rows.select(*keys, "length", "words", F.explode(starts).alias("start")).select(
            *keys, "length", "start", F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ").alias("passage")
        )

    counted = own.select("id", "version", F.size(words).cast("long").alias("n_words"))
    if not lengths:
        spans = F.array().cast("array<struct<start:int,length:int>>")
        return counted.select(
            F.col("id").alias(id_col), "n_words", F.lit(0).cast("long").alias("n_hit"),
            F.array().cast("array<string>").alias("items"), spans.alias("passages"),
        )
    item_prints = _prints(passages(known, "item").select("length", F.split("passage", " ").alias("words")), [], lengths).distinct()
    # Hits are few. Stored, their real size is known, so whole texts need not move to meet them.
    hits = stored(
        _prints(own.select("id", "version", words.alias("words")), ["id", "version"], lengths)
        .join(item_prints, ["length", "print"])
        .select(F.col("id").alias("hit_id"), F.col("version").alias("hit_version"), "length")
        .distinct(),
        "passage-hits",
    )
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version"))
    extended = (
        passages(own.join(hits, same).select("id", "version", "length", words.alias("words")), "id", "version")
        .join(passages(known, "item").select("item", "passage").distinct(), "passage")
        .groupBy("id", "version")
        .agg(
            F.array_sort(F.collect_set("item")).alias("items"),
            F.array_sort(F.collect_set(F.struct("start", "length"))).alias("passages"),
        )
        .select(F.col("id").alias("hit_id"), F.col("version").alias("hit_version"), "items", "passages")
    )
    covered = F.array_distinct(
        F.flatten(F.transform("passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    )
    return counted.join(extended, same, "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("passages", F.array().cast("array<struct<start:int,length:int>>")).alias("passages"),
    )
