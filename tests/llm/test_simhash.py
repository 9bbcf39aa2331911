"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from loomwork.llm.components import connected_components
from loomwork.llm.simhash import BKTree, drop_near_copies, fingerprint_links, simhash, simhash_components


def _bits_by_definition(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    runs = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, radius):
    """Smallest member of each value's group, by comparing all pairs."""
    found = {v: {v} for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius and found[a] is not found[b]:
                found[a] |= found[b]
                for x in found[b]:
                    found[x] = found[a]
    return {v: min(found[v]) for v in values}


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "É a b c É a b c", "the cat " * 400])
def test_simhash_follows_its_definition(text):
    assert simhash(text) == _bits_by_definition(text)


def test_bk_tree_finds_all_within_the_radius():
    rng = random.Random(3)
    base = rng.getrandbits(64)
    values = {base ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) for _ in range(300)}
    tree = BKTree()
    for v in values:
        tree.add(v)
        tree.add(v)
    for q in list(values)[:50]:
        assert sorted(tree.within(q, 2)) == sorted(v for v in values if (v ^ q).bit_count() <= 2)


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        v = rng.getrandbits(64)
        for _ in range(40):
            values.add(v & (2**64 - 1))
            v ^= 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
    signed = {v - 2**64 if v >> 63 else v: v for v in values}
    links = fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 2)
    root = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = _groups(list(values), 2)
    by_link = {}
    by_brute = {}
    for s, v in signed.items():
        by_link.setdefault(root.get(s, s), set()).add(v)
        by_brute.setdefault(expected[v], set()).add(v)
    assert sorted(map(sorted, by_link.values())) == sorted(map(sorted, by_brute.values()))


def test_components_of_a_long_chain_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(7, 7), (100, 101), (101, 100), (100, 101)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_odd_rows_and_other_columns(spark):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [(5, long_text, 1, "x"), (3, long_text, 1, "x"), (9, None, 2, None), (8, "", 2, None), (8, "", 2, None),
            (None, "alone here", 0, "y"), (None, long_text, 0, "y"), (4, "ALONE Here", 0, "y"), (6, "quite another text", 0, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int, fingerprint string")
    got = sorted(((r["doc_id"], r["component_id"]) for r in simhash_components(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 8), (8, 8), (8, 8), (None, 4), (None, 3), (4, 4), (6, 6)], key=str)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [3, 4, 6, 8]
    assert simhash_components(docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    copied, unique = "a text that stands here many times over", "nothing else in this table reads like that"
    rows = [(1, copied), (1, copied), (2, copied), (2, unique), (None, copied), (None, "no row of this group has an id"), (None, "no row of this group has an id")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, copied), (2, unique), (None, rows[-1][1])], key=str)
