"""Token ids of documents in seekable zstandard files.

A file holds the documents' ids as little-endian unsigned 32-bit integers, each
document in a zstandard frame of its own. Two skippable frames follow: the document
ids, and a seek table in the public "seekable" layout with the compressed size,
plain size and checksum of every frame. A reader finds a document by its id and
decompresses that frame only; any zstandard tool can unpack the file as a whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: An empty skippable frame. Being ASCII, it can end each row of Spark's text writer,
#: which writes to any file system and publishes only the files of tasks that succeed.
_ROW_END = "P*M\x18\0\0\0\0"
_DOC_IDS, _SEEK_TABLE, _SEEKABLE = 0x184D2A51, 0x184D2A5E, 0x8F92EAB1
#: Stands for a missing document id.
_NO_ID = -(1 << 63)
#: How byte-level BPE tokenizers cut a text; merges never cross these cuts.
_CUTS = r" ?{letter}++|'(?:[stmd]|re|ve|ll)| ?{digit}++| ?[^\s{both}]++|\s+(?!\S)|\s+"
_PIECES = regex.compile(_CUTS.format(letter=r"\p{L}", digit=r"\p{N}", both=r"\p{L}\p{N}"))
_ASCII_PIECES = re.compile(_CUTS.format(letter="[A-Za-z]", digit="[0-9]", both="A-Za-z0-9"), re.ASCII)
#: A space between white space, or at the end after some: the one kind that may stand inside a piece.
_GAP = re.compile(r" (?!\S)(?<=\s )")


def _together(texts: Iterable[str], characters: int = 1_000_000) -> Iterator[list[str]]:
    """Neighbouring texts in lists of about so many characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


class _PieceIds(dict[str, bytes]):
    """Packed token ids by piece of text; a piece not seen before is encoded when it is looked up."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._cut, self._merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # in the byte-level alphabet only the space differs
            ids = [token.id for token in self._merge(piece.replace(" ", "Ġ"))]
        else:
            ids = [token.id for part, _ in self._cut(piece) for token in self._merge(part)]
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def of(self, text: str) -> bytes:
        """The ids of a text of any number of pieces."""
        return b"".join([self[piece] for piece in (_ASCII_PIECES if text.isascii() else _PIECES).findall(text)])

    def of_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of every text; each distinct word is looked up once."""
        # No space stands before the first word. Texts with longer gaps are not cut into words.
        cut = [(text, "", "") if _GAP.search(text) else text.partition(" ") for text in texts]
        words = pc.split_pattern(pa.array([rest if space else None for _, space, rest in cut], pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        distinct = [" " + word for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        ids = pa.array([self[word] if word in self else self.of(word) for word in distinct], pa.large_binary()).take(coded.indices)
        _, places, content = ids.buffers()
        ends = np.frombuffer(places, "<i8", len(ids) + 1)[words.offsets.to_numpy()].tolist()
        for (first, _, _), start, end in zip(cut, ends, ends[1:]):
            yield self.of(first) + (content[start:end].to_pybytes() if end > start else b"")


@lru_cache(maxsize=1)
def id_encoder(tokenizer_json: str, remembered: int = 500_000) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """A function from texts to their token ids (little-endian, 32 bits), with nothing added around them.

    The ids are those of the tokenizer's own defaults. With a plain byte-level tokenizer only the
    distinct words of neighbouring texts are cut into pieces. Each distinct piece is encoded once and
    remembered, up to about ``remembered`` pieces, also for later tasks of the same Python worker.
    Texts that hold the string of an added token, and all texts of other tokenizers, are encoded as a whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    made = json.loads(tokenizer_json)
    cut = made["pre_tokenizer"] or {}
    by_piece = made["normalizer"] is None and cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut["add_prefix_space"]
    added = [token["content"] for token in made["added_tokens"]]
    known = _PieceIds(tokenizer) if by_piece else None

    def encoded(texts: list[str]) -> Iterator[bytes]:
        return (struct.pack(f"<{len(e)}I", *e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def encode(texts: Iterable[str]) -> Iterator[bytes]:
        if known is None:
            for group in _together(texts):
                yield from encoded(group)
            return
        for group in _together(texts, 4_000_000):
            if len(known) > remembered:
                known.clear()
            whole = [any(token in text for token in added) for text in group]
            for w, text, ids in zip(whole, group, known.of_all(["" if w else text for w, text in zip(whole, group)])):
                yield next(encoded([text])) if w else ids

    return encode


def pack(frames: list[bytes], plain: list[tuple[int, int]], doc_ids: list[int]) -> bytes:
    """One file's bytes: the frames, the document ids and the seek table.

    ``plain`` has each frame's size and checksum before compression.
    """
    ids = np.array(doc_ids, "<i8").tobytes()
    entries = [(len(f), n, check) for f, (n, check) in zip(frames, plain)]
    entries.append((8 + len(ids), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
    table = b"".join(struct.pack("<III", *e) for e in entries) + struct.pack("<IBI", len(entries), 0x80, _SEEKABLE)
    return b"".join([*frames, struct.pack("<II", _DOC_IDS, len(ids)), ids, struct.pack("<II", _SEEK_TABLE, len(table)), table])


def unpack(content: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """``(document id, tokens before it, ids as bytes)`` of the wanted documents; only their frames are decompressed.

    Fails if a frame does not match its checksum.
    """
    end = len(content) - len(_ROW_END)
    if end <= 0:
        return
    count, _, magic = struct.unpack_from("<IBI", content, end - 9)
    if magic != _SEEKABLE:
        raise ValueError("not a seekable token file")
    table = np.frombuffer(content, "<u4", 3 * count, end - 9 - 12 * count).reshape(-1, 3).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(table[:, 0])])
    doc_ids = np.frombuffer(content, "<i8", count - 1, int(starts[-2]) + 8).tolist()
    before = np.concatenate([[0], np.cumsum(table[:, 1]) // 4]).tolist()
    reader = zstandard.ZstdDecompressor()
    for i, doc_id in enumerate(doc_ids):
        if wanted is None or doc_id in wanted:
            ids = reader.decompress(content[starts[i] : starts[i + 1]], max_output_size=int(table[i, 1]))
            if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != table[i, 2]:
                raise ValueError(f"damaged frame of document {doc_id}")
            yield doc_id, before[i], ids


def write_token_ids(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_bytes: int = 16_000_000,
    remembered: int = 500_000,
) -> None:
    """Encode every text, add ``end_id`` and write the ids in ascending order of document id to a new folder.

    Files are numbered in that order and close once they reach ``file_bytes``. A Python worker keeps
    the ids of about ``remembered`` pieces of text, some 200 bytes each. Null texts are empty. Rows without an id come first; rows that share an id are ordered by text.
    Ids are integers; other columns are not read. An empty table gives no documents.
    """
    ending = b"" if end_id is None else struct.pack("<I", end_id)

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, writer = id_encoder(tokenizer_json, remembered), zstandard.ZstdCompressor(level=1)
        frames, plain, doc_ids, size = [], [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["id"].tolist(), encode(batch["text"])):
                ids += ending
                frames.append(writer.compress(ids))
                plain.append((len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
                doc_ids.append(doc_id)
                size += len(frames[-1])
                if size >= file_bytes:
                    yield pd.DataFrame({"value": [pack(frames, plain, doc_ids)]})
                    frames, plain, doc_ids, size = [], [], [], 0
        if frames:
            yield pd.DataFrame({"value": [pack(frames, plain, doc_ids)]})

    (
        docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInPandas(files, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", _ROW_END)
        .option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_token_ids(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Read documents back from a folder of :func:`write_token_ids`, all or the listed ones.

    Returns ``part`` and ``file`` (the file's place in the order), ``before`` (tokens in the
    same file before the document), ``doc_id`` and ``ids`` (little-endian, 32 bits each).
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                part, file = map(int, re.search(r"part-(\d+)-.*-c(\d+)", name).groups())
                rows = []
                for doc_id, before, ids in unpack(content, wanted):
                    rows.append((part, file, before, None if doc_id == _NO_ID else doc_id, ids))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    names = ["part", "file", "before", "doc_id", "ids"]
    stored = spark.read.format("binaryFile").load(path).select("path", "content")
    return stored.mapInPandas(documents, "part int, file int, before long, doc_id long, ids binary")


def with_starts(tokens: DataFrame) -> DataFrame:
    """Replace ``before`` by ``start``: the tokens before each document in the whole folder.

    Needs ``n_tokens`` and all documents of the folder. Only one row for each file is added up in order.
    """
    files = tokens.groupBy("part", "file").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", "file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return tokens.join(files, ["part", "file"]).withColumn("start", F.col("base") + F.col("before")).drop("part", "file", "base", "before")
