"""Text operators on small hand-built rows, checked against brute-force Python versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomwork.operators import segmentation as S
from loomwork.operators import text as T

# Invented dictionary and texts for the test; letters stand in for Chinese characters.
WORDS = ["中国", "中国人", "人民", "民", "国人", "银行", "行", "文化", "𠀀字"]
TEXTS = [
    "中国人民银行",
    "中国  人民　银行abc12.5/3x",
    "",
    "未知字符，中国",
    "𠀀字中",
    "ABC中国def 1/2",
]


def brute_segment(text: str, words: set[str]) -> list[str]:
    maxlen = max(len(w) for w in words)
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch in " \t\n\x0b\f\r　":
            i += 1
            continue
        if ch.isascii() and ch.isalpha():
            j = i
            while j < len(text) and text[j].isascii() and text[j].isalpha():
                j += 1
        elif ch.isascii() and ch.isdigit():
            j = i
            while j < len(text) and (text[j].isascii() and (text[j].isdigit() or text[j] in "./")):
                j += 1
        else:
            j = i + 1
            for n in range(min(maxlen, len(text) - i), 0, -1):
                if text[i:i + n] in words:
                    j = i + n
                    break
        out.append(text[i:j])
        i = j
    return out


def test_segment_matches_brute_force(spark):
    pattern = S.segmentation_pattern(sorted(set(WORDS)))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, content string")
    got = {r["id"]: r["tokens"] for r in df.select("id", S.segment("content", pattern).alias("tokens")).collect()}
    for i, t in enumerate(TEXTS):
        assert got[i] == brute_segment(t, set(WORDS)), t
        assert "".join(got[i]) == "".join(ch for ch in t if ch not in " \t\n\x0b\f\r　")


def test_prefix_tree_prefers_longest_word(spark):
    pattern = S.segmentation_pattern(["ab", "abcd", "abc"])
    df = spark.createDataFrame([("abcdab abce",)], "c string")
    # ASCII letters form one Latin run before the dictionary is consulted.
    assert df.select(S.segment("c", pattern)).first()[0] == ["abcdab", "abce"]
    pattern = S.segmentation_pattern(["甲乙", "甲乙丙丁", "甲乙丙"])
    df = spark.createDataFrame([("甲乙丙丁甲乙甲乙丙戊",)], "c string")
    assert df.select(S.segment("c", pattern)).first()[0] == ["甲乙丙丁", "甲乙", "甲乙丙", "戊"]


def test_index_terms_lists_every_occurrence(spark):
    lex = spark.createDataFrame([(w,) for w in WORDS + ["中国"]], "word string")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "line_no bigint, content string")
    got = sorted(tuple(r) for r in S.index_terms(docs, "line_no", "content", lex).collect())
    want = sorted(
        (i, off, w, len(w)) for i, t in enumerate(TEXTS) for w in set(WORDS) for off in range(len(t)) if t.startswith(w, off)
    )
    assert got == want


def test_tag_terms_uses_highest_frequency_tag(spark):
    lex = spark.createDataFrame(
        [("中国", "ns", 5), ("中国", "n", 9), ("人民", "n", None), ("人民", "a", None), ("银行", None, 100)],
        "word string, tag string, freq bigint",
    )
    df = spark.createDataFrame([(1, ["中国", "人民", "银行", "中国"])], "line_no bigint, terms array<string>")
    got = S.tag_terms(df, "line_no", "terms", lex).first()["tagged"]
    assert got == ["中国/n", "人民/a", "银行", "中国/n"]


def test_filter_terms_counts_code_points(spark):
    df = spark.createDataFrame([(["ab", "abc", "中国人", "中国", "𠀀𠀀𠀀", "1/2"],)], "t array<string>")
    assert df.select(S.filter_terms("t", 3)).first()[0] == ["abc", "中国人", "𠀀𠀀𠀀", "1/2"]


def test_whitespace_tokens_keep_inner_empties(spark):
    df = spark.createDataFrame([("A  b\tC ",), ("",), ("   ",), (" x",)], "c string")
    got = [r[0] for r in df.select(T.whitespace_tokens("c")).collect()]
    assert got == [["a", "", "b", "c"], [""], [], ["", "x"]]


def test_word_tokens_and_ngrams(spark):
    df = spark.createDataFrame([("Héllo, WORLD_1 中文 x-y z a b",)], "c string")
    toks = df.select(T.word_tokens("c").alias("t"))
    assert toks.first()[0] == ["h", "llo", "world_1", "x", "y", "z", "a", "b"]
    grams = toks.select(T.ngrams("t", 6)).first()[0]
    assert grams == ["h llo world_1 x y z", "llo world_1 x y z a", "world_1 x y z a b"]
    assert toks.select(T.ngrams("t", 9)).first()[0] == []


def test_stop_words_ignore_case_and_keep_entries_as_stored(spark):
    stop = spark.createDataFrame([("The",), ("and ",), ("",), ("the",)], "word string")
    words = T.stop_word_list(stop)
    df = spark.createDataFrame([(["the", "THE", "and", "", "cat"],)], "t array<string>")
    assert T.remove_stop_words(df, "t", words).first()["t"] == ["and", "cat"]


def test_hashed_counts_sum_to_token_count(spark):
    df = spark.createDataFrame([(["a", "b", "a", "c"],), ([],)], "t array<string>")
    rows = T.hashed_counts(df, "t", 1000).collect()
    assert [sum(r["features"].values()) for r in rows] == [4.0, 0.0]
    assert all(0 <= k < 1000 for r in rows for k in r["features"])


def test_tf_idf_formula(spark):
    import math

    df = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["a"]), (3, ["c"])], "id int, t array<string>")
    got = {(r["id"], r["term"]): (r["tf"], r["idf"]) for r in T.tf_idf(df, "id", "t").collect()}
    assert got[(1, "a")] == (2, pytest.approx(math.log(4 / 3)))
    assert got[(3, "c")] == (1, pytest.approx(math.log(4 / 2)))


def test_ranked_vocabulary_ties_by_term(spark):
    df = spark.createDataFrame([(1, ["b", "a", "c"]), (2, ["a", "b"]), (3, ["d"])], "id int, t array<string>")
    v = T.ranked_vocabulary(T.term_table(df, "t"), 3, min_docs=1).collect()
    assert [(r["term_index"], r["term"]) for r in v] == [(0, "a"), (1, "b"), (2, "c")]
    v2 = T.ranked_vocabulary(T.term_table(df, "t"), 10, min_docs=2).collect()
    assert [r["term"] for r in v2] == ["a", "b"]
