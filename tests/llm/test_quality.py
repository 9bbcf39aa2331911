"""Quality counts against direct counting, and verdicts on made-up sound and broken texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from loomwork.llm.quality import apply_quality_rules

_SPACE = " \t\n\x0b\x0c\r"


def _expected(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    hit = {i + j for i, r in enumerate(runs) if times[r] > 1 for j in range(3)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(_SPACE):
            again += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(hit), failed


def _measured(spark, rows):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, n_words int, chars int")
    return apply_quality_rules(docs).collect()


def test_counts_equal_direct_counting(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("a b c dd. #x &é 😀 the".split()) + rng.choice(["", "", "\n", "\t"]) for _ in range(n)) for n in (0, 1, 2, 3, 60, 90, 200)]
    texts += [None, "", "\n\n \n", "same line\nsame line\nsame line ", "a b c a b c", "x x x x", "  one word", "w%d " * 3, " ".join(f"w{i}" for i in range(40_000))]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, "a b", "en"), (3, texts[3], None)]
    got = sorted(((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in _measured(spark, rows)), key=str)
    assert got == sorted(((i, *_expected(t)) for i, t, _ in rows), key=str)


def test_broken_texts_go_and_sound_ones_stay(spark):
    rng = random.Random(9)
    stems = ["house", "river", "walking", "green", "answer", "lights", "paper", "morning"]
    sound = lambda: " ".join(rng.choice(["the", "of", "and", "to", "in"] + stems + [f"{rng.choice(stems)}{rng.choice(stems)}"] * 2) for _ in range(150)).capitalize() + "."
    rows = [(i, sound(), "en") for i in range(60)]
    rows += [(100, sound().upper().replace(" ", "!! "), "en"), (101, sound().replace(" ", "### "), None), (102, sound(), None), (103, "too short", "en")]
    kept = {r["doc_id"]: r["kept"] for r in _measured(spark, rows)}
    assert [i for i in kept if not kept[i]] == [100, 101, 103]


def test_texts_without_common_words_go(spark):
    rng = random.Random(10)
    made_up = ["brindle", "corvat", "dasteny", "elmoric", "fenlow", "gristan", "holvern", "jastic", "kelmond", "lurity"]  # no words of any language
    text = lambda common: " ".join(rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < common else rng.choice(made_up) + rng.choice(made_up) for _ in range(120)).capitalize() + "."
    rows = [(i, text(0.2), "en") for i in range(60)] + [(100, text(0), "en"), (101, text(0), None)]
    assert sorted(r["doc_id"] for r in _measured(spark, rows) if not r["kept"]) == [100, 101]


def test_languages_are_judged_by_their_own_words(spark):
    rng = random.Random(11)
    stems = ["molen", "water", "fiets", "straat", "winkel", "morgen", "kaas", "lamp"]
    text = lambda common: " ".join(rng.choice(common) if rng.random() < 0.3 else rng.choice(stems) + rng.choice(stems) for _ in range(120)).capitalize() + "."
    english, dutch = ["the", "of", "and", "to", "in"], ["het", "een", "van", "niet", "op"]
    few = [(i, text(english), "en") for i in range(60)] + [(100 + i, text(dutch), "nl") for i in range(5)]
    assert all(r["kept"] and (r["word_distance"] is None) == (r["doc_id"] >= 100) for r in _measured(spark, few))  # too few to describe Dutch
    many = few + [(200 + i, text(dutch), "nl") for i in range(60)] + [(300, text(dutch), "en"), (301, text(dutch), None), (302, text(stems), "nl")]
    assert [r["doc_id"] for r in _measured(spark, many) if not r["kept"]] == [302]


def test_empty_table(spark):
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
