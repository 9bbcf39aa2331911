"""Token ids against the tokenizer library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
from base64 import b64decode

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from loomwork.llm.queries import multilingual_token_ids
from loomwork.llm.transducer import SPLIT_PATTERN, Tokenizer, decode_ids, encode_and_decode, encode_texts
from loomwork.session import fresh_output_path


def _rank_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="ascii") as file:
        return file.read()


def _library(rank_file):
    ranks = {b64decode(token): int(rank) for token, rank in map(str.split, rank_file.splitlines())}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts(tokens):
    chance = random.Random(3)
    yield from ["", " ", "I'll  we'RE\n\n", "<|endoftext|>", "\x00\x1c\x85 x", "á 漢字 👩‍👩‍👧 ½²"]
    for _ in range(1500):  # made-up texts: single characters, glued tokens and long repeats
        yield "".join(chance.choice("abeéü漢字 .12'\n\t🙂th") for _ in range(chance.randint(0, 60)))
        yield b"".join(chance.choice(tokens) for _ in range(chance.randint(1, 12))).decode("utf-8", "ignore")
        yield chance.choice("a =-0漢") * chance.randint(1, 200)


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_ids_equal_the_library(name):
    rank_file = _rank_file(name)
    own, library = Tokenizer(rank_file), _library(rank_file)
    own._transducer._most_states = 5_000  # states are forgotten and made again
    for text in _texts(list(own._ranks)):
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert "".join(own.decode(ids)) == text


def test_decoding_holds_back_unfinished_characters():
    own = Tokenizer(_rank_file("byte_bpe_multi_50k.tiktoken"))
    ids = [own._ranks[bytes([b])] for b in "é🙂".encode()]
    assert "".join(own.decode(ids)) == "é🙂"
    assert "".join(own.decode(ids[:-1])) == "é�"


def test_columns(spark):
    rank_file = _rank_file("byte_bpe_multi_50k.tiktoken")
    rows = [(1, None), (1, ""), (2, "one two " * 50_000), (2, "one two"), (None, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", encode_texts(F.col("text"), rank_file))
    got = docs.withColumn("back", decode_ids(F.col("ids"), rank_file)).collect()
    library = _library(rank_file)
    for r in got:
        assert r["back"] == (r["text"] or "") and np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(r["text"] or "")
    assert len(got) == 5 and docs.limit(0).collect() == []


def test_texts_are_encoded_once_for_ids_and_decoded_text(spark, capsys):
    folder = fresh_output_path(spark, "texts")
    spark.createDataFrame([(1, "one two")], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = multilingual_token_ids(spark, folder)
    found.explain()
    assert capsys.readouterr().out.count("encode(text") == 1
    assert found.first()["decoded_sha256"] == hashlib.sha256(b"one two").hexdigest()


def test_ids_and_decoded_texts_are_handed_on_in_small_parts(spark):
    rank_file = _rank_file("byte_bpe_multi_50k.tiktoken")
    rows = [(None if i % 7 == 0 else i % 5, None if i % 11 == 0 else f"é {i} two" * (i % 4)) for i in range(95)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = encode_and_decode(docs, rank_file, rows=10)
    library = _library(rank_file)
    expected = [(i, library.encode_ordinary(t or ""), t or "") for i, t in rows]
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in found.collect()] == expected
    assert encode_and_decode(docs.limit(0), rank_file).collect() == []


def test_one_python_worker_encodes_and_decodes(spark, capsys):
    folder = fresh_output_path(spark, "texts")
    spark.createDataFrame([(1, "one two")], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    multilingual_token_ids(spark, folder).explain()
    plan = capsys.readouterr().out
    assert sum(map(plan.count, ("EvalPython", "MapInArrow", "MapInPandas"))) == 1
