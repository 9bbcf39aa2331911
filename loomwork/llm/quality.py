"""Quality rules: counts that betray broken texts, and distance from how a language is normally written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.words import bind, spaced_words
from loomwork.session import cut_lineage

#: Classes of characters that are told apart besides white space; all others are mostly lower-case letters.
CHARACTER_CLASSES = {
    "upper": r"\p{Lu}",
    "digit": r"[0-9]",
    "stop": r"[.,;:!?]",
    "mark": r"[\p{P}\p{S}&&[^.,;:!?]]",
}
#: Common words that stand for a language, and the texts that a language needs to be described by them.
COMMON_WORDS, MIN_TEXTS = 10, 50


def add_repeated_words(rows: DataFrame, words_col: str, name: str, window: int = 3) -> DataFrame:
    """Add ``name``: how many words lie in a run of ``window`` words found twice or more in the same text.

    Replaces the column of words, which only this count still needs. Runs are hashed; if
    some hash repeats, hashes are sorted with their places, so equal ones become neighbours.
    """

    def covered(places: Column) -> Column:
        gap = lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(window)), F.lit(window))
        return F.aggregate(F.transform(places, gap), F.lit(0), lambda total, x: total + x)

    def repeated(runs: Column) -> Column:
        same = lambda run, i: F.coalesce(F.get(runs, i)["hash"] == run["hash"], F.lit(False))
        found = F.filter(runs, lambda run, i: F.when(i > 0, same(run, i - 1)).otherwise(False) | same(run, i + 1))
        return bind(F.sort_array(F.transform(found, lambda run: run["at"])), covered)

    others = [c for c in rows.columns if c != words_col]
    starts = F.sequence(F.lit(0), F.size("run_hashes") - window)
    runs = F.transform(starts, lambda i: F.xxhash64(*(F.get("run_hashes", i + j) for j in range(window))))
    placed = F.transform("run_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return (
        rows.select(*others, F.transform(words_col, lambda w: F.xxhash64(w)).alias("run_hashes"))
        .select(*others, F.when(F.size("run_hashes") >= window, runs).alias("run_hashes"))
        .withColumn("differ", F.size(F.array_distinct("run_hashes")))
        .select(*others, F.when(F.col("differ") < F.size("run_hashes"), bind(F.sort_array(placed), repeated)).otherwise(0).alias(name))
    )


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between counts and reference shares; null if all counts are zero or there is no reference."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    part = lambda p, middle: F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)

    def distance(shares: Column) -> Column:
        terms = F.zip_with(shares, reference, lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
        return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))

    return F.when(total > 0, bind(bind(total, lambda t: F.transform(counts, lambda x: x / t)), distance))


def common_words(texts: DataFrame) -> dict[str, list[str]]:
    """The words that most texts of each language hold, from all of ``texts (lang, words)``.

    A sketch of fixed size counts the words of each language, so rare ones are never shuffled. The driver gets
    ten words for each language.
    """
    words = texts.where("lang is not null").select("lang", F.explode(F.array_distinct("words")).alias("word")).where(F.col("word").rlike(r"^\p{L}+$"))
    found = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, 10000)").alias("top")).collect()
    return {r["lang"]: sorted(t["item"] for t in r["top"]) for r in sorted(found)}


def _counts(common: Column, n_words: Column, listed: Column) -> Column:
    """How often each listed word is among a text's common ones, and the number of all its other words."""
    each = F.transform(listed, lambda c: F.size(F.filter(common, lambda w: w == c)).cast("double"))
    return bind(each, lambda found: F.concat(found, F.array(n_words - F.aggregate(found, F.lit(0.0), lambda s, x: s + x))))


def _shares(values: list[float]) -> Column:
    return F.array(*map(F.lit, values))


def _hashes(words: list[str]) -> Column:
    return F.array(*(F.hash(F.lit(w)) for w in words)).cast("array<int>")


def _references(measured: DataFrame, lists: dict[str, list[str]], min_words: int) -> dict[str, tuple[list[float], list[float]]]:
    """Usual shares of character classes, and of common and other words, in the sound texts of each language.

    Medians over all texts, so that broken texts hardly move them. Languages with fewer than :data:`MIN_TEXTS` are left out.
    """
    usual = lambda name, n: [F.percentile_approx(F.get(name, F.lit(i)) / F.col(f"n_{name}"), 0.5, 1000).alias(f"{name}{i}") for i in range(n)]
    n_chars = len(CHARACTER_CLASSES) + 2
    if not lists:
        return {}
    listed = F.try_element_at(F.create_map(*(c for lang, words in lists.items() for c in (F.lit(lang), _hashes(words)))), F.col("lang"))
    rows = (
        measured.where(F.col("lang").isin(*lists) & (F.col("n_words") >= min_words) & ~F.col("base_failed"))
        .select("lang", "chars", F.aggregate("chars", F.lit(0.0), lambda s, x: s + x).alias("n_chars"), _counts(F.col("common"), F.col("n_words"), listed).alias("own"), F.col("n_words").alias("n_own"))
        .groupBy("lang")
        .agg(*usual("chars", n_chars), *usual("own", COMMON_WORDS + 1), F.count(F.lit(1)).alias("n_texts"))
        .where(F.col("n_texts") >= MIN_TEXTS)
        .drop("n_texts")
        .collect()  # one row for each language
    )
    shares = lambda xs: [x / (sum(xs) or 1.0) for x in xs if x is not None]  # a language may have fewer common words
    return {r[0]: (shares(r[1 : 1 + n_chars]), shares(r[1 + n_chars :])) for r in rows}


def apply_quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_words: int = 50,
    max_char_distance: float = 0.18,
    max_word_distance: float = 0.27,
) -> DataFrame:
    """Measure every text and decide whether to keep it.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them in 3-word
    runs that occur twice. Other texts are compared with references that the corpus
    itself supplies for each language with enough texts: the mix of character classes, and the shares of
    its most common words and of all others. A text is dropped if its characters are further than
    ``max_char_distance`` from the nearest reference, or its words further than ``max_word_distance``. Where
    a seventh of the words are common ones, a text without any is 0.28 away. Words are compared with the
    text's own language and, if that is too far or unknown, with all others, as texts mix languages.
    Words of a language without a reference are not compared.

    Returns one row per input row: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``char_distance``,
    ``word_distance`` (null where not compared) and ``kept``. Null texts have no words;
    null languages and ids and repeated rows are allowed; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    inner = F.col("words")
    classes = [F.regexp_count("text", F.lit(pattern)) for pattern in CHARACTER_CLASSES.values()]
    split = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text.alias("text"), spaced_words(text).alias("words"), lines.alias("lines"))
    lists = common_words(split.select("lang", "words").where(F.size("words") >= min_words))
    listed = sorted({word for words in lists.values() for word in words})
    measured = (
        split.select(
            "id", "lang", "words",
            F.size(inner).cast("long").alias("n_words"),
            F.char_length("text").alias("n_chars"),
            F.char_length(F.array_join(inner, "")).cast("long").alias("word_chars"),
            F.array(*classes).alias("classes"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.transform(F.filter(inner, lambda w: w.isin(listed)), lambda w: F.hash(w)).alias("common"),
        )
    )
    measured = (
        add_repeated_words(measured, "words", "n_repeat_words")
        .withColumn("n_repeat_words", F.col("n_repeat_words").cast("long"))
        .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("rest", F.col("word_chars") - F.aggregate("classes", F.lit(0), lambda s, x: s + x))
        .withColumn("chars", F.transform(F.concat("classes", F.array(F.col("n_chars") - F.col("word_chars"), "rest")), lambda x: x.cast("double")))
        .drop("classes", "rest", "n_chars")
    )
    measured = cut_lineage(measured)
    references = _references(measured, lists, min_words)
    nearest = lambda found: F.array_min(F.array(*found).cast("array<double>"))
    chars = nearest([divergence(F.col("chars"), _shares(r[0])) for r in references.values()])
    from_language = {lang: divergence(_counts(F.col("common"), F.col("n_words"), _hashes(lists[lang])), _shares(r[1])) for lang, r in references.items()}
    own = F.lit(None).cast("double")
    for lang, distance in from_language.items():
        own = F.when(F.col("lang") == lang, distance).otherwise(own)
    words = bind(own, lambda d: F.when(d <= max_word_distance, d).otherwise(nearest(from_language.values())))
    comparable = F.col("lang").isNull() | F.col("lang").isin(*references)
    return (
        measured.withColumn("char_distance", F.when(F.col("n_words") >= min_words, chars))
        .withColumn("word_distance", F.when((F.col("n_words") >= min_words) & comparable, words))
        .select(
            F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "char_distance", "word_distance",
            (~F.col("base_failed")
             & (F.coalesce("char_distance", F.lit(0.0)) <= max_char_distance)
             & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)).alias("kept"),
        )
    )
