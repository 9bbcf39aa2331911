"""Parsers that turn tables of raw text lines into typed rows.

Every input arrives as ``(line_no bigint, line string)``. The parsers are pure
column expressions, so Spark prunes and pipelines them inside one
whole-stage-codegen span right after the scan; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.functions.strings import (
    is_base10_int,
    once,
    remove_whitespace,
    split_at_most,
    split_dropping_trailing,
    strict_int,
    trim_control,
)

# Separators of the feeds.
NEWS_SEP = "ï"
CTRL_A = "\u0001"

# Category words that label a news article, in priority order:
# culture, finance, military, sport.
NEWS_LABEL_WORDS = ["文化", "财经", "军事", "体育"]
# Numeric codes of the coded news variant: culture 0, finance 1, military 3
# (sport is dropped and code 2 is never used).
NEWS_LABEL_CODES = [("文化", 0.0), ("财经", 1.0), ("军事", 3.0)]

PROFILE_FIELDS = ["userid", "gender", "age", "salary", "userlocation"]
PLAY_FIELDS = ["userid", "itemid", "watchlen", "hour"]
TRACK_FIELDS = ["itemid", "name", "desc", "total_timelen", "itemlocation", "tags"]
REVIEW_FIELDS = ["user_id", "rating", "review_time", "review", "meal_id"]
REVIEW_JSON_FIELDS = ["UserID", "Rating", "ReviewTime", "Review", "MealID"]


# ---------------------------------------------------------------- news feed
def _news_fields(lines: DataFrame) -> DataFrame:
    f = split_dropping_trailing("line", NEWS_SEP)
    return lines.select("line_no", once(f).alias("f")).where(F.size("f") >= 4)


def _category(path: Column) -> Column:
    """Last segment of a category path; empty segments at its end do not count."""
    return F.substring_index(F.regexp_replace(path, r"\|+\z", ""), "|", -1)


def parse_news(lines: DataFrame, label_words=NEWS_LABEL_WORDS) -> DataFrame:
    """Articles labelled by the first category word found in the last path segment.

    Lines with fewer than four fields, or whose last segment names none of the
    words, are dropped. Returns ``line_no, label, title, time, content``.
    """
    f = _news_fields(lines)
    cat = _category(F.get(F.col("f"), 0))
    label = None
    for w in label_words:
        label = F.when(cat.contains(w), F.lit(w)) if label is None else label.when(cat.contains(w), F.lit(w))
    return f.select(
        "line_no",
        label.alias("label"),
        F.get(F.col("f"), 1).alias("title"),
        F.get(F.col("f"), 2).alias("time"),
        F.get(F.col("f"), 3).alias("content"),
    ).where(F.col("label").isNotNull())


def parse_articles(lines: DataFrame) -> DataFrame:
    """``line_no, title, content`` of every line with at least four fields, whatever its category."""
    f = F.col("f")
    return _news_fields(lines).select("line_no", F.get(f, 1).alias("title"), F.get(f, 3).alias("content"))


def parse_news_codes(lines: DataFrame, codes=NEWS_LABEL_CODES) -> DataFrame:
    """Numerically coded articles (culture 0, finance 1, military 3); others dropped."""
    f = _news_fields(lines)
    cat = _category(F.get(F.col("f"), 0))
    code = None
    for w, v in codes:
        code = F.when(cat.contains(w), F.lit(v)) if code is None else code.when(cat.contains(w), F.lit(v))
    return f.select(
        "line_no",
        code.cast("double").alias("code"),
        F.get(F.col("f"), 1).alias("title"),
        F.get(F.col("f"), 2).alias("time"),
        F.get(F.col("f"), 3).alias("content"),
    ).where(F.col("code").isNotNull())


# ------------------------------------------------------- listening log, exact
def _exact(lines: DataFrame, sep: str, names: list[str]) -> DataFrame:
    f = split_dropping_trailing(trim_control("line"), sep)
    parsed = lines.select("line_no", once(f).alias("f")).where(F.size("f") == len(names))
    return parsed.select("line_no", *[F.get(F.col("f"), i).alias(n) for i, n in enumerate(names)])


def parse_profiles(lines: DataFrame) -> DataFrame:
    """Listener profiles: trimmed lines with exactly five comma-separated text fields."""
    return _exact(lines, ",", PROFILE_FIELDS)


def parse_plays(lines: DataFrame) -> DataFrame:
    """Plays: exactly four U+0001 fields with integer watch length and hour; other lines dropped."""
    p = _exact(lines, CTRL_A, PLAY_FIELDS)
    return p.where(is_base10_int("watchlen") & is_base10_int("hour")).select(
        "line_no", "userid", "itemid", F.col("watchlen").cast("int"), F.col("hour").cast("int")
    )


def checked_plays(lines: DataFrame) -> DataFrame:
    """``line_no, line, userid, itemid, problem`` of every play line.

    ``problem`` says why ``parse_plays`` drops the line: ``bad_fields`` or ``bad_number``, else NULL.
    """
    f = F.col("f")
    split = lines.select("line_no", "line", split_dropping_trailing(trim_control("line"), CTRL_A).alias("f"))
    numbers = is_base10_int(F.get(f, 2)) & is_base10_int(F.get(f, 3))
    problem = F.when(F.size(f) != len(PLAY_FIELDS), "bad_fields").when(~numbers, "bad_number")
    return split.select("line_no", "line", F.get(f, 0).alias("userid"), F.get(f, 1).alias("itemid"), problem.alias("problem"))


def first_fields(lines: DataFrame, sep: str) -> DataFrame:
    """``line_no, first``: the first field of every trimmed line, however many fields it has."""
    return lines.select("line_no", F.get(F.split(trim_control("line"), sep, 2), 0).alias("first"))


def parse_tracks(lines: DataFrame) -> DataFrame:
    """Tracks: exactly six U+0001 fields with an integer total length; other lines dropped."""
    t = _exact(lines, CTRL_A, TRACK_FIELDS)
    return t.where(is_base10_int("total_timelen")).select(
        "line_no", "itemid", "name", "desc", F.col("total_timelen").cast("int"), "itemlocation", "tags"
    )


# ------------------------------------------------------ listening log, keyed
def parse_keyed(lines: DataFrame, sep: str, names: list[str]) -> DataFrame:
    """All white space removed, split into at most ``len(names)`` fields, short lines dropped.

    The last field keeps any remainder; every value stays text.
    """
    n = len(names)
    f = split_at_most(remove_whitespace("line"), sep, n)
    parsed = lines.select("line_no", once(f).alias("f")).where(F.size("f") >= n)
    return parsed.select("line_no", *[F.get(F.col("f"), i).alias(c) for i, c in enumerate(names)])


# ------------------------------------------------------------------ viewers
def parse_viewers(lines: DataFrame) -> DataFrame:
    """Viewer lines to typed rows; a short line or a bad integer fails the job."""
    f = F.split("line", ",", -1)  # empty fields count, also at the end
    short = F.raise_error(F.concat(F.lit("viewer line has fewer than 5 fields: "), F.col("line")))
    checked = lines.select(
        "line_no", "line", F.when(F.size(f) >= 5, f).otherwise(short.cast("array<string>")).alias("f")
    )
    return checked.select(
        "line_no",
        strict_int(F.get(F.col("f"), 0), "viewer userid").alias("userid"),
        strict_int(F.get(F.col("f"), 1), "viewer age").alias("age"),
        F.get(F.col("f"), 2).alias("gender"),
        F.get(F.col("f"), 3).alias("occupation"),
        F.get(F.col("f"), 4).alias("zipcode"),
    )


# --------------------------------------------------------------- header CSV
def parse_header_csv(lines: DataFrame, names: list[str]) -> DataFrame:
    """CSV lines under a header line to ``line_no`` and the named columns, all text.

    The first line is the header; columns are found by their name in it. Lines equal to it
    and blank lines give no row. Fields may stand in double quotes, with a backslash before
    an inner quote. Missing and empty fields are NULL, surplus ones are ignored.
    """
    first = lines.orderBy("line_no").first()
    header = [h.strip().strip('"') for h in first["line"].split(",")] if first else list(names)
    schema = ", ".join(f"f{i} string" for i in range(len(header)))
    fields = F.from_csv("line", schema, {"quote": '"', "escape": "\\", "mode": "PERMISSIVE"})
    rows = lines.where(F.trim("line") != "")
    if first:
        rows = rows.where(F.col("line") != first["line"])
    return rows.select("line_no", fields.alias("f")).select(
        "line_no", *(F.nullif(F.col(f"f.f{header.index(n)}"), F.lit("")).alias(n) for n in names)
    )


# ------------------------------------------------------------------ ratings
def parse_ratings(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Rating lines to ``line_no, user_id, movie_id, rating, ts``.

    Anything but exactly four fields, or a value that does not parse, fails the job.
    """
    f = split_dropping_trailing("line", sep)
    bad = F.raise_error(F.concat(F.lit("rating line without exactly 4 fields: "), F.col("line")))
    checked = lines.select("line_no", F.when(F.size(f) == 4, f).otherwise(bad.cast("array<string>")).alias("f"))

    def strict(i: int, t: str, what: str, pattern: str = r"[+-]?[0-9]+") -> Column:
        v = F.get(F.col("f"), i)
        return F.when(v.rlike(rf"\A(?:{pattern})\z") & v.try_cast(t).isNotNull(), v.try_cast(t)).otherwise(
            F.raise_error(F.concat(F.lit(f"unparsable {what} in rating line: "), v)).cast(t)
        )

    return checked.select(
        "line_no",
        strict(0, "int", "user id").alias("user_id"),
        strict(1, "int", "movie id").alias("movie_id"),
        strict(2, "float", "rating", r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?").alias("rating"),
        strict(3, "bigint", "timestamp").alias("ts"),
    )


# ------------------------------------------------------------------- LIBSVM
def parse_libsvm(lines: DataFrame, num_features: int = 20) -> DataFrame:
    """LIBSVM text lines to ``line_no, label, features`` (dense ``array<double>``).

    Blank and ``#`` lines are skipped. Index tokens must be ``i:v`` with 1-based,
    strictly ascending indices no larger than ``num_features``; anything else
    fails the job. Absent slots are 0.0.
    """
    t = F.regexp_replace("line", r"\A[ \t]+|[ \t]+\z", "")
    data_line = (t != "") & ~t.startswith("#")
    toks = lines.select("line_no", F.split(t, " +").alias("tok"), data_line.alias("data")).where("data")
    pairs = F.transform(
        F.slice("tok", 2, F.greatest(F.size("tok") - 1, F.lit(0))),
        lambda p: F.struct(
            F.regexp_extract(p, r"\A([0-9]+):", 1).try_cast("int").alias("i"),
            F.regexp_extract(p, r"\A[0-9]+:(.+)\z", 1).try_cast("double").alias("v"),
        ),
    )
    with_pairs = toks.select("line_no", "data", F.get(F.col("tok"), 0).alias("label_text"), pairs.alias("p"))
    ok = F.forall(
        F.col("p"),
        lambda x: x["i"].isNotNull() & x["v"].isNotNull() & (x["i"] >= 1) & (x["i"] <= num_features),
    ) & F.forall(
        F.sequence(F.lit(1), F.greatest(F.size("p") - 1, F.lit(1))),
        lambda k: (F.size("p") < 2) | (F.get(F.col("p"), k)["i"] > F.get(F.col("p"), k - 1)["i"]),
    )
    # The failure fires only for data lines, whatever order the optimizer evaluates predicates in.
    fail = F.raise_error(F.concat(F.lit("malformed LIBSVM index tokens in line "), F.col("line_no").cast("string")))
    checked = with_pairs.select(
        "line_no",
        "label_text",
        "data",
        F.when(ok | ~F.col("data"), F.col("p")).otherwise(fail.cast(with_pairs.schema["p"].dataType.simpleString())).alias("p"),
    )
    slots = checked.select(
        "line_no",
        "label_text",
        F.when(
            F.col("data"), F.map_from_arrays(F.transform("p", lambda x: x["i"]), F.transform("p", lambda x: x["v"]))
        ).alias("m"),
    )
    features = F.array(*[F.coalesce(F.element_at("m", k), F.lit(0.0)) for k in range(1, num_features + 1)])
    label = F.col("label_text").cast("double")
    return slots.select("line_no", label.alias("label"), features.alias("features"))


# ------------------------------------------------------------------ reviews
def flatten_reviews_positional(lines: DataFrame) -> DataFrame:
    """JSON-like review lines flattened by position, as a plain text parser does.

    Brackets and braces are removed, the line is split on commas, each piece
    contributes the text between its first and next colon (NULL without a usable
    colon), quotes are removed, and values are grouped in fives. An incomplete
    last group is dropped; misaligned groups are not repaired.
    """
    stripped = F.regexp_replace("line", r"[{}\[\]]", "")
    pieces = split_dropping_trailing(stripped, ",")
    values = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"\A[^:]*:?\z"), F.lit(None).cast("string")
        ).otherwise(F.regexp_replace(F.regexp_extract(p, r"\A[^:]*:([^:]*)", 1), '"', "")),
    )
    v = lines.select("line_no", values.alias("v"))
    groups = F.floor(F.size("v") / 5).cast("int")
    chunks = F.when(
        groups > 0,
        F.transform(
            F.sequence(F.lit(0), groups - 1),
            lambda g: F.struct(
                g.alias("seq"), *[F.get(F.col("v"), g * 5 + i).alias(n) for i, n in enumerate(REVIEW_FIELDS)]
            ),
        ),
    )
    return v.select("line_no", F.inline(chunks))


_REVIEW_SCHEMA = "array<struct<" + ",".join(f"{n}:string" for n in REVIEW_JSON_FIELDS) + ">>"


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def review_json_candidates(lines: DataFrame) -> DataFrame:
    """Adds ``reviews``: the parsed array, or NULL when the line is not a JSON array of objects."""
    parsed = F.from_json("line", _REVIEW_SCHEMA, _STRICT_JSON)
    # The parser stops after the first value. Only a line that is one whole value gives two elements here.
    whole = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit(',"#"]')), "array<string>", _STRICT_JSON)
    is_array = F.regexp_replace("line", r"\A[ \t\r\n]+", "").startswith("[")
    valid = is_array & (F.size(whole) == 2) & (F.get(whole, 1) == "#") & parsed.isNotNull() & F.forall(parsed, lambda o: o.isNotNull())
    return lines.select("line_no", "line", F.when(valid, parsed).alias("reviews"))


def flatten_reviews_json(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid JSON review arrays to one row per object, plus a quarantine of other lines.

    Returns ``(rows, quarantine)``; rows are ``line_no, seq, user_id, rating,
    review_time, review, meal_id``, quarantine is ``line_no, line``.
    """
    c = review_json_candidates(lines)
    rows = c.where(F.col("reviews").isNotNull()).select(
        "line_no", F.posexplode("reviews").alias("seq", "r")
    ).select(
        "line_no",
        F.col("seq").cast("int").alias("seq"),
        *[F.col("r")[j].alias(n) for j, n in zip(REVIEW_JSON_FIELDS, REVIEW_FIELDS)],
    )
    quarantine = c.where(F.col("reviews").isNull()).select("line_no", "line")
    return rows, quarantine
