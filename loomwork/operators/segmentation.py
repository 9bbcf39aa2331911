"""Dictionary segmentation of unspaced text against a lexicon table.

``segment`` cuts text into words by greedy left-to-right longest match. The
lexicon (a bounded dictionary) is compiled once on the driver into a
prefix-tree regular expression, so each task segments its rows in a single
``regexp_extract_all`` scan with no shuffle and no per-row Python; the regex
engine walks the tree and backtracks to the longest word that ends at a
dictionary entry.

``index_terms`` lists every dictionary word occurring in the text (nested and
overlapping included): one scan finds the longest word at each character, and a
join adds the shorter words that it starts with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Spaces that separate tokens and never belong to one: ASCII white space and
# the ideographic space U+3000.
_SPACE_CLASS = " \\t\\n\\x0B\\f\\r\\u3000"
_LATIN_RUN = "[A-Za-z]+"
_NUMBER_RUN = "[0-9][0-9./]*"
_ANY_OTHER = f"[^{_SPACE_CLASS}]"


def _escape(ch: str) -> str:
    if ch.isascii() and not ch.isalnum():
        return "\\x{%x}" % ord(ch)
    if ord(ch) < 0x20 or 0xD800 <= ord(ch) <= 0xDFFF or ord(ch) > 0xFFFF:
        return "\\x{%x}" % ord(ch)
    return ch


def prefix_tree_pattern(words) -> str:
    """Regex matching the longest of ``words`` at the current position.

    Children of each tree node are alternatives; a node that ends a word makes
    its continuation optional (greedy, so longer words are tried first).
    """
    end = ""
    root: dict = {}
    for w in words:
        node = root
        for ch in w:
            node = node.setdefault(ch, {})
        node[end] = True

    def branch(ch: str, child: dict) -> str:
        rest = ""
        if any(k != end for k in child):
            inner = body(child)
            rest = f"(?:{inner})?" if end in child else f"(?:{inner})"
        return _escape(ch) + rest

    def body(node: dict) -> str:
        return choice(node, sorted(k for k in node if k != end))

    # The regex engine tries alternatives one by one. Halving the characters behind
    # range checks reaches one of n characters in about log(n) tests.
    def choice(node: dict, chars: list[str]) -> str:
        if len(chars) <= 4:
            return "|".join(branch(ch, node[ch]) for ch in chars)
        half = len(chars) // 2
        return "|".join(
            "(?=[\\x{%x}-\\x{%x}])(?:%s)" % (ord(part[0]), ord(part[-1]), choice(node, part))
            for part in (chars[:half], chars[half:])
        )

    return body(root)


def dictionary_words(lexicon: DataFrame, col: str = "word") -> list[str]:
    """Distinct non-empty words of a lexicon table that can be tokens: those without white space."""
    words = lexicon.select(col).where((F.col(col) != "") & ~F.col(col).rlike(f"[{_SPACE_CLASS}]"))
    rows = words.distinct().collect()
    return sorted(r[0] for r in rows)


def segmentation_pattern(words) -> str:
    """Full token pattern: Latin runs, number runs, longest dictionary word, else one character."""
    tree = prefix_tree_pattern(words)
    parts = [_LATIN_RUN, _NUMBER_RUN] + ([f"(?:{tree})"] if tree else []) + [_ANY_OTHER]
    return "|".join(parts)


def segment(c, pattern: str) -> Column:
    """Tokens of the text in order, white space skipped (empty text gives an empty array)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_extract_all(col, F.lit(pattern), 0), F.array().cast("array<string>"))


def index_terms(docs: DataFrame, key: str, col: str, lexicon: DataFrame, word_col: str = "word") -> DataFrame:
    """Every occurrence of every dictionary word: ``key, offset, word, length``.

    Offsets and lengths are in code points. One scan finds the longest word that starts at
    each character; all other words there are its prefixes, which a small table lists.
    """
    words = lexicon.select(F.col(word_col).alias("word")).where(F.col("word") != "").distinct()
    tree = prefix_tree_pattern(sorted(r["word"] for r in words.collect()))
    starts = F.regexp_extract_all(col, F.lit(f"(?=({tree})|)(?s:.)"), 1)
    longest = docs.select(key, F.posexplode(starts).alias("offset", "longest")).where(F.col("longest") != "")
    prefixes = words.select(
        F.col("word").alias("longest"),
        F.explode(F.transform(F.sequence(F.lit(1), F.length("word")), lambda n: F.substring("word", 1, n))).alias("word"),
    ).join(words, "word")
    return longest.join(prefixes, "longest").select(key, "offset", "word", F.length("word").alias("length"))


def filter_terms(c, min_len: int = 3, drop_numbers: bool = False, drop_latin: bool = False,
                 number_pattern: str = r"[0-9]+([./][0-9]+)?") -> Column:
    """Keep tokens of at least ``min_len`` code points, optionally dropping numbers and Latin words."""
    def keep(t: Column) -> Column:
        cond = F.length(t) >= min_len
        if drop_numbers:
            cond = cond & ~t.rlike(rf"\A(?:{number_pattern})\z")
        if drop_latin:
            cond = cond & ~t.rlike(r"\A[A-Za-z]+\z")
        return cond

    col = F.col(c) if isinstance(c, str) else c
    return F.filter(col, keep)


def best_tags(lexicon: DataFrame) -> DataFrame:
    """One tag per word: highest frequency (NULL lowest), then smallest tag."""
    w = Window.partitionBy("word").orderBy(F.desc_nulls_last("freq"), F.asc("tag"))
    return (
        lexicon.where(F.col("word").isNotNull() & F.col("tag").isNotNull())
        .select("word", "tag", "freq", F.row_number().over(w).alias("rn"))
        .where("rn = 1")
        .select("word", "tag")
    )


def tag_terms(df: DataFrame, key: str, col: str, lexicon: DataFrame, out: str = "tagged") -> DataFrame:
    """Rewrite each term as ``term/tag`` using the lexicon; terms without a tag stay bare.

    Terms are exploded with their positions, joined to the per-word best tag and
    gathered back per row in position order.
    """
    tags = best_tags(lexicon)
    exploded = df.select(key, F.posexplode_outer(col).alias("pos", "word"))
    tagged = exploded.join(tags, "word", "left").select(
        key, "pos", F.when(F.col("tag").isNull(), F.col("word")).otherwise(F.concat_ws("/", "word", "tag")).alias("t")
    )
    pair = F.when(F.col("pos").isNotNull(), F.struct("pos", "t"))  # a row without terms has no pairs
    gathered = tagged.groupBy(key).agg(F.array_sort(F.collect_list(pair)).alias("pairs"))
    return gathered.select(key, F.transform("pairs", lambda p: p["t"]).alias(out))


def segment_statistics(docs: DataFrame, group: str, col: str, lexicon: DataFrame, word_col: str = "word") -> DataFrame:
    """How well a lexicon covers segmented texts, by ``group``.

    Returns ``group, articles, tokens, dictionary_hits, distinct_words, unknown_characters, distinct_unknown,
    other_tokens, coverage``. Tokens that start with an ASCII letter or digit, and single characters that are no letters, are
    "other"; coverage is the share of known code points among all that a lexicon could hold. Equal tokens are counted
    before they meet the lexicon.
    """
    # A NULL before the tokens stands for the text itself, so one without tokens is counted too.
    each = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col(col)))
    counted = docs.select(group, each.alias("token")).groupBy(group, "token").agg(F.count(F.lit(1)).alias("n"))
    words = lexicon.select(F.col(word_col).alias("token")).distinct().withColumn("known", F.lit(True))
    token = F.col("token")
    kind = (
        F.when(token.isNull(), "article")
        .when(token.rlike(r"\A[A-Za-z0-9]"), "other")
        .when(F.col("known"), "hit")
        .when(token.rlike(r"\A\p{L}"), "unknown")
        .otherwise("other")
    )
    kinds = counted.join(words, "token", "left").select(group, "n", kind.alias("kind"), F.length("token").alias("length"))
    of = lambda name, value: F.coalesce(F.sum(F.when(F.col("kind") == name, value)), F.lit(0))
    sums = kinds.groupBy(group).agg(
        of("article", F.col("n")).alias("articles"),
        of("hit", F.col("n")).alias("dictionary_hits"),
        F.count_if(F.col("kind") == "hit").alias("distinct_words"),
        of("unknown", F.col("n")).alias("unknown_characters"),
        F.count_if(F.col("kind") == "unknown").alias("distinct_unknown"),
        of("other", F.col("n")).alias("other_tokens"),
        of("hit", F.col("n") * F.col("length")).alias("known"),
    )
    return sums.select(
        group, "articles", (F.col("dictionary_hits") + F.col("unknown_characters") + F.col("other_tokens")).alias("tokens"), "dictionary_hits",
        "distinct_words", "unknown_characters", "distinct_unknown", "other_tokens",
        F.try_divide("known", F.col("known") + F.col("unknown_characters")).alias("coverage"),
    )
