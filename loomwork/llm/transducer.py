"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

Merging the lowest-ranked neighbours first gives a sequence of tokens exactly if it does
so for every two neighbours of that sequence. So the bytes read so far have one encoding for
each place where a token can still be open, and what these encodings share is final. The
transducer's states are the last final token and the bytes after it; they and their
steps are made when a text first needs them. No token is held back longer than the longest
token can reach.
"""

from __future__ import annotations

import codecs
import math
import struct
from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import batched, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

#: How the public byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Transducer:
    """Tokens of byte strings by the ranks of a trained vocabulary.

    It holds every single byte, and each longer token ranks after the two it is made of.
    """

    def __init__(self, ranks: dict[bytes, int], most_states: int = 300_000) -> None:
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        #: What can be read of a token -> its rank, if it is one, and whether a longer token begins so.
        self._readable = {token[:n]: (ranks.get(token[:n]), True) for token in ranks for n in range(1, len(token))}
        self._readable |= {token: (rank, False) for token, rank in ranks.items() if token not in self._readable}
        self._made_of: dict[int, tuple[int, int] | None] = {}
        self._most_states = most_states
        self._forget()

    def _forget(self) -> None:
        """Start anew with the first state, so that memory stays bounded."""
        #: State: the last final token if it still matters, then for each place after it where a token may be
        #: open the bytes read since and the tokens up to there; the last place is the end.
        self._states: list[tuple] = [(None, b"", ())]
        self._numbers = {self._states[0]: 0}
        #: State and next byte -> next state, or its complement if tokens are final by then; and these tokens.
        self._next: dict[int, int] = {}
        self._final: dict[int, tuple[int, ...]] = {}
        self._pairs: dict[int, bool] = {}

    def _parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens that were merged last to make ``token``; none for a single byte."""
        if token not in self._made_of:
            text, ranks = self._bytes[token], self._ranks
            parts = [text[i : i + 1] for i in range(len(text))]
            while len(parts) > 2:  # merge the lowest-ranked neighbours, leftmost first
                _, i = min((ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._made_of[token] = (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
        return self._made_of[token]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves these neighbours as they are.

        Goes back through the merges on both sides of the border. Two tokens that met there would
        have been merged if their rank came before the next merge of either.
        """
        left_end = right_end = math.inf
        while True:
            rank = self._ranks.get(self._bytes[left] + self._bytes[right])
            if rank is not None and rank < left_end and rank <= right_end:
                return False
            left_parts, right_parts = self._parts(left), self._parts(right)
            if left_parts and (not right_parts or left > right):
                left_end, left = left, left_parts[1]
            elif right_parts:
                right_end, right = right, right_parts[0]
            else:
                return True

    def _step(self, number: int, byte: int) -> int:
        """The state after one more byte; notes the tokens that are final by then."""
        last, *places = self._states[number]
        readable, pairs, next_byte = self._readable, self._pairs, byte.to_bytes()
        still_open, paths, whole = [], [], None
        for read, tokens in zip(places[::2], places[1::2]):
            read += next_byte
            if read not in readable:
                continue
            token, goes_on = readable[read]
            if token is not None and whole is None:
                before = tokens[-1] if tokens else last
                if before is None:
                    whole = (*tokens, token)
                else:
                    pair = before * len(self._bytes) + token
                    if pair not in pairs:
                        pairs[pair] = self._may_follow(before, token)
                    if pairs[pair]:
                        whole = (*tokens, token)
            if goes_on:
                still_open.append(read)
                paths.append(tokens)
        still_open.append(b"")
        paths.append(whole)
        step, final = number << 8 | byte, ()
        if paths[0]:  # a token follows the last one on every path
            last = None  # no longer matters, as the next token is known
            one, other = min(paths), max(paths)  # what these two share, all share
            shared = len(one) if one == other else next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
            if shared:
                final = one[:shared]
                last = final[-1]
                paths = [path[shared:] for path in paths]
        state = last, *chain.from_iterable(zip(still_open, paths))
        after = self._numbers.setdefault(state, len(self._states))
        if after == len(self._states):
            self._states.append(state)
        if final:
            self._final[step] = final
            after = ~after
        self._next[step] = after
        return after

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text; a piece that is a token stays whole."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        if len(self._states) > self._most_states:
            self._forget()
        state, ids, following, final = 0, [], self._next, self._final
        for byte in piece:
            step = state << 8 | byte
            state = following[step] if step in following else self._step(state, byte)
            if state < 0:
                ids += final[step]
                state = ~state
        return [*ids, *self._states[state][-1]]


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Tokenizer:
    """Encodes texts and decodes ids by a rank file: a base64 token and its rank in each line."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {b64decode(token): int(rank) for token, rank in lines}
        self._bytes = {rank: token for token, rank in self._ranks.items()}
        self._pieces = regex.compile(pattern)
        self._known: dict[str, bytes] = {}

    @cached_property
    def _transducer(self) -> Transducer:
        """Made when a text is first encoded, since decoding needs none."""
        return Transducer(self._ranks)

    def encode(self, text: str, remembered: int = 300_000) -> bytes:
        """Token ids of a text, little-endian with 32 bits each. Pieces seen before are looked up."""
        pieces = self._pieces.findall(text)
        if len(self._known) > remembered:
            self._known.clear()
        for piece in set(pieces).difference(self._known):
            self._known[piece] = _packed(self._transducer.encode(piece.encode()))
        return b"".join(map(self._known.__getitem__, pieces))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of a stream of ids, part by part. Characters come once their last byte is there.

        Bytes that are no UTF-8 come as replacement characters.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for some in batched(ids, 1000):
            yield decoder.decode(b"".join(map(self._bytes.__getitem__, some)))
        yield decoder.decode(b"", True)


@lru_cache(maxsize=1)
def _tokenizer(rank_file: str, pattern: str) -> Tokenizer:
    """The tokenizer, kept for later tasks of the same Python worker."""
    return Tokenizer(rank_file, pattern)


def encode_texts(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of every text as little-endian 32-bit integers; special tokens are plain text, null texts have none.

    ``rank_file`` is the file's content.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(rank_file, pattern)
        return pd.Series([tokenizer.encode(t or "") for t in texts], dtype=object)

    return encode(text)


def decode_ids(ids: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The text of every array of ids that :func:`encode_texts` made."""

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(rank_file, pattern)
        return pd.Series(["".join(tokenizer.decode(np.frombuffer(a, "<u4").tolist())) for a in arrays], dtype=object)

    return decode(ids)


def encode_and_decode(docs: DataFrame, rank_file: str, text_col: str = "text", pattern: str = SPLIT_PATTERN, rows: int = 100) -> DataFrame:
    """Replace every text by ``ids``, as :func:`encode_texts` makes them, and ``decoded``, the text decoded from them.

    One Python worker does both and hands on so many ``rows`` at a time, so it holds the ids and decoded
    texts of few documents. Other columns stay; they have other names than these two.
    """
    others = [c for c in docs.columns if c != text_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(rank_file, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                texts, *kept = batch.slice(start, rows).columns
                ids = [tokenizer.encode(t or "") for t in texts.to_pylist()]
                decoded = ["".join(tokenizer.decode(np.frombuffer(i, "<u4").tolist())) for i in ids]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], [*others, "ids", "decoded"])

    made = StructType([docs.schema[c] for c in others]).add("ids", BinaryType()).add("decoded", StringType())
    return docs.select(text_col, *others).mapInArrow(encode, made)
