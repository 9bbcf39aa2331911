"""Exact round trip of token ids through the written files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from loomwork.llm import tokens
from loomwork.llm.queries import encoded_corpus
from loomwork.llm.tokens import id_encoder, read_token_ids, unpack, write_token_ids
from loomwork.session import fresh_output_path

_FOLDER = os.environ["TOKENIZER_DIR"]
_TEXTS = [
    "The cat's  on\n\n the mat.  ", "it's \x1c\x1f12ab--  'tis\x0b\x0c x", None, "", "ÀÉ 漢字 x²½ ３4 🙂   _a__b ", "<|endoftext|> is text", "I'LL we'll\t\tgo \r\n",
    "long words here " * 20_000, "a\x00b\x1f", "The cat's  on\n\n the mat.  ", "́combining é l'été",
]


def _ids(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(_FOLDER, name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_written_ids_are_read_back(spark, name):
    rows = [(7 * i % 11, t, "x", 1) for i, t in enumerate(_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string, part int").repartition(3)
    path = fresh_output_path(spark, "tokens-test")
    with open(os.path.join(_FOLDER, name), encoding="utf-8") as file:
        write_token_ids(docs, path, file.read(), end_id=2, file_bytes=200)
    stored = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in read_token_ids(spark, path).collect()}
    assert stored == {i: _ids(name, t) + [2] for i, t, *_ in rows}
    assert [r["doc_id"] for r in read_token_ids(spark, path, [3]).collect()] == [3]


def test_places_follow_ascending_ids(spark):
    rows = [(7 * i % 11, t) for i, t in enumerate(_TEXTS)] + [(3, "same id"), (3, "same id"), (None, "no id")]
    got = sorted((tuple(r) for r in encoded_corpus(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=lambda r: r[1])
    start, expected = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = _ids("byte_bpe_50k.json", text) + [2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected
    assert encoded_corpus(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_files_are_plain_zstandard_and_damage_is_found(spark):
    path = fresh_output_path(spark, "tokens-test")
    with open(os.path.join(_FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_token_ids(spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string").coalesce(1), path, file.read())
    contents = [bytes(r["content"]) for r in spark.read.format("binaryFile").load(path).collect() if r["length"] > 8]
    both = b"".join(zstandard.ZstdDecompressor().stream_reader(c, read_across_frames=True).read() for c in contents)
    assert len(both) == 4 * sum(len(_ids("byte_bpe_50k.json", t)) for t in ("one two", "three"))
    damaged = bytearray(contents[0])
    damaged[9] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(unpack(bytes(damaged)))


def test_each_distinct_word_is_cut_once(monkeypatch):
    class Counting:
        characters = 0

        def findall(self, text):
            self.characters += len(text)
            return pattern.findall(text)

    pattern, counting = tokens._ASCII_PIECES, Counting()
    monkeypatch.setattr(tokens, "_ASCII_PIECES", counting)
    text = "It's done, they said. " * 1000
    with open(os.path.join(_FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        ids = list(id_encoder(file.read())([text + "end", text + "stop"]))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [_ids("byte_bpe_50k.json", text + last) for last in ("end", "stop")]
    assert counting.characters < 100


def test_white_space_between_words_is_encoded_as_the_library_does():
    gaps = ["", " ", "  ", "   ", "\n", " \n", "\n ", "\n \n", " \n ", "\n  ", "\t ", "\x85 ", "\u3000 \u3000", "\x1c \x1c", "\x00 "]
    texts = [f"{a}one{b}two, é{c}" for a in gaps for b in gaps for c in gaps]
    with open(os.path.join(_FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    plain = Tokenizer.from_str(model)
    expected = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in id_encoder(model)(texts)] == expected
