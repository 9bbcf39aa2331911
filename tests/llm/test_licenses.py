"""Licence names against a direct search, and notices with changed words."""

from __future__ import annotations

import random
import re

from loomwork.llm.licenses import NAMES, NOTICES, scan_licenses


def _names(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for i in range(len(words)) for name, label in NAMES.items() if words[i : i + len(name.split())] == name.split()]
    return len(words), sorted(places)


def test_names_equal_direct_search(spark):
    rng = random.Random(3)
    parts = ["MIT", "license", "License.", "apache", "general", "Public", "the", "MİT"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", "license", "x " * 30_000 + "MIT-License", "general public\nlicense general public license"]
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)] + [(0, texts[0], "a", 1), (0, "MIT license, same id", "a", 1), (None, "apache license", "a", 1)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string, word int")).collect()
    got = [(r["doc_id"], r["n_words"], [(p["start"], p["label"]) for p in r["places"] if p["is_name"]]) for r in found]
    assert sorted(got, key=str) == sorted(((i, *_names(t)) for i, t, *_ in rows), key=str)


def test_changed_notices_are_found_and_scattered_words_are_not(spark):
    bsd = dict(NOTICES)["bsd"].split()
    changed = bsd[:9] + ["and", "other"] + bsd[9:14] + bsd[15:]
    shuffled = bsd[::-1]
    rows = [(1, "Intro. " + " ".join(changed)), (2, " ".join(shuffled)), (3, " ".join(bsd[:8])), (4, "Licensed under CC BY-NC 4.0.")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [p["label"] for p in r["places"]] for r in found} == {1: ["bsd"], 2: [], 3: [], 4: ["cc-by-nc"]}
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_short_names_keep_their_label(spark):
    rows = [(n, "CC BY-NC " * n) for n in range(1, 51)] + [(100 + n, "Creative Commons Attribution " * n) for n in range(1, 51)]
    bsd = dict(NOTICES)["bsd"]
    rows += [(200, f"{bsd} " * 30), (201, " ".join(f"w{i}" for i in range(200_000)) + " cc by nc")]
    found = {r["doc_id"]: [p["label"] for p in r["places"]] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[n] == ["cc-by-nc"] * n and found[100 + n] == ["cc"] * n for n in range(1, 51))
    assert found[200] == ["bsd"] * 30 and found[201] == ["cc-by-nc"]
