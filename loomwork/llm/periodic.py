"""Stretches of a text that repeat themselves, found by block convolution.

A run with period ``q`` and three or more repeats holds, for the power of two ``b`` with
``b <= q < 2b``, a block that starts at a multiple of ``b`` and stands again ``q`` words later.
At every such scale the squared differences between each block and the words after it
are summed for all distances at once, by a number-theoretic transform, so the sums are
exact. Distances where the sum vanishes are extended to both sides until the words differ.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A prime with roots of unity for all powers of two up to 2^20. Sums of 256 products of
#: residues between -PRIME/2 and PRIME/2 are exact in double precision.
PRIME, ROOT = 7 * 2**20 + 1, 3
#: Length of the transform that one matrix product does.
_RADIX = 32
#: Longest block; longer periods are sought in several windows after each block.
_LONGEST_BLOCK = 4096
#: Numbers transformed at once, and words searched together.
_AT_ONCE, _WORDS = 1 << 19, 200_000


def _residues(x: np.ndarray) -> np.ndarray:
    """Reduce whole numbers below 2^53 in place to residues around zero."""
    x -= np.rint(x * (1 / PRIME)) * PRIME
    return x


@lru_cache(maxsize=None)
def _powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """``w ** (row * column)`` for a ``size``-th root of unity ``w``."""
    w = pow(ROOT, (PRIME - 1) // size, PRIME)
    w = pow(w, -1, PRIME) if inverse else w
    table = np.ones(size)
    for i in range(1, size):
        table[i] = table[i - 1] * w % PRIME
    return _residues(table[np.outer(np.arange(rows), np.arange(columns)) % size])


def transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; :func:`restore` knows the order of its values."""
    size = x.shape[1]
    if size <= _RADIX:
        return _residues(x @ _powers(size, size, size, False))
    rest = size // _RADIX
    x = _residues(_powers(_RADIX, _RADIX, _RADIX, False) @ x.reshape(-1, _RADIX, rest))
    x = _residues(x * _powers(size, _RADIX, rest, False))
    return transform(x.reshape(-1, rest)).reshape(-1, size)


def restore(x: np.ndarray) -> np.ndarray:
    """Inverse of :func:`transform`, each value times the row length."""
    size = x.shape[1]
    if size <= _RADIX:
        return _residues(x @ _powers(size, size, size, True))
    rest = size // _RADIX
    x = restore(x.reshape(-1, rest)).reshape(-1, _RADIX, rest)
    x = _residues(x * _powers(size, _RADIX, rest, True))
    return _residues(_powers(_RADIX, _RADIX, _RADIX, True) @ x).reshape(-1, size)


def _equal_blocks(values: np.ndarray, squares: np.ndarray, blocks: np.ndarray, length: int, first: int, distances: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(block, distance)`` wherever a block's words stand again, for ``distances`` distances from ``first`` on."""
    own, after = sliding_window_view(values, length), sliding_window_view(values, size)
    for start in range(0, len(blocks), step := max(1, _AT_ONCE // size)):
        x = blocks[start : start + step]
        block = np.zeros((len(x), size))
        block[:, 0] = own[x, 0]
        block[:, size - length + 1 :] = own[x, 1:][:, ::-1]
        product = restore(_residues(transform(block) * transform(after[x + first].copy())))
        product = _residues(product[:, :distances] * (pow(size, -1, PRIME) - PRIME))
        place = (x + first)[:, None] + np.arange(distances)
        sums = squares[place + length] - squares[place] + (squares[x + length] - squares[x])[:, None] - 2 * product
        row, at = np.nonzero(_residues(sums) == 0)
        yield x[row], first + at


def _repeated_blocks(codes: np.ndarray, ends: np.ndarray, longest: int, min_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Aligned blocks and the distances, within their text, at which they stand again."""
    padded = np.zeros(len(codes) + 4 * max(_LONGEST_BLOCK, min_length))
    padded[: len(codes)] = codes
    values = _residues(padded)
    squares = np.concatenate([[0.0], np.cumsum(_residues(values * values))])
    scale = smallest = 1 << ((min_length // 3).bit_length() - 1)
    while 3 * scale <= longest:
        length = min(scale, _LONGEST_BLOCK)
        blocks = np.arange(0, len(codes), scale)
        if scale == smallest:  # shorter periods too
            windows, distances, size = [1], 2 * scale - 1, 4 * scale
        else:
            windows, distances, size = range(scale, 2 * scale, length), length, 2 * length
        for first in windows:
            inside = blocks[blocks + first + length <= ends[blocks]]
            for x, d in _equal_blocks(values, squares, inside, length, first, distances, size):
                same_text = x + d + length <= ends[x]
                yield x[same_text], d[same_text]
        scale *= 2


def _names(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two, numbers that are equal where as many words from there on are equal."""
    names = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    while (half := 1 << (len(names) - 1)) < longest and 2 * half <= len(codes):
        last = names[-1]
        names.append(np.unique(last[:-half] * (len(codes) + 1) + last[half:], return_inverse=True)[1].astype(np.int64))
    return names


def _in_common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, backward: bool) -> np.ndarray:
    """How many words from places ``a`` and ``b`` (before them, if ``backward``) are equal; ``a < b``."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(names))):
        shift = -length - (1 << k) if backward else length
        i, j = a + shift, b + shift
        inside = (i >= 0) & (j < len(names[k]))
        length += (inside & (names[k][np.where(inside, i, 0)] == names[k][np.where(inside, j, 0)])) << k
    return length


def _runs(codes: np.ndarray, ends: np.ndarray, min_length: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in texts that are separated by words of their own."""
    longest = int((ends - np.arange(len(ends))).max(initial=0))
    runs, names = np.zeros((0, 3), np.int64), None
    for x, d in _repeated_blocks(codes, ends, longest, min_length):
        if len(x) and len(runs):  # within a known run, multiples of its period tell nothing new
            start, length, period = runs[np.maximum(np.searchsorted(runs[:, 0], x, "right") - 1, 0)].T
            new = (start > x) | (start + length < x + 2 * d) | (d % period != 0)
            x, d = x[new], d[new]
        if len(x):
            names = names or _names(codes, longest)
            before = _in_common(names, x, x + d, backward=True)
            length = before + _in_common(names, x, x + d, backward=False) + d
            long_enough = length >= np.maximum(min_length, 3 * d)
            new = np.stack([x - before, length, d], axis=1)[long_enough]
            runs = np.unique(np.concatenate([runs, new]), axis=0) if len(new) else runs
            # Rows are ordered; longer periods of the same stretch are multiples of its smallest.
            runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]]
    return runs


def periodic_runs(texts: Iterable[list], min_length: int = 24) -> Iterator[np.ndarray]:
    """For each list of words, rows ``start, length, period`` of its runs, by start and period."""
    texts = list(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    known: dict = defaultdict()
    known.default_factory = known.__len__
    codes = np.full(int(sizes.sum()) + len(texts), -1, np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    for i, (start, words) in enumerate(zip(starts.tolist(), texts)):
        codes[start : start + len(words)] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        codes[start + len(words)] = -1 - i
    ends = np.repeat(starts + sizes, sizes + 1)
    searched = sizes >= min_length
    runs = _runs(codes, ends, min_length) if searched.any() else np.zeros((0, 3), np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(codes)))
    for i, start in enumerate(starts.tolist()):
        yield runs[bounds[i] : bounds[i + 1]] - [start, 0, 0]


def _collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that stand in a run after its first period."""
    if not len(runs):
        return words
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    return [word for word, n in zip(words, np.cumsum(inside).tolist()) if not n]


def _together(texts: Iterable[list]) -> Iterator[list[list]]:
    """Neighbouring texts in groups of about :data:`_WORDS` words."""
    held, size = [], 0
    for words in texts:
        held.append(words)
        size += len(words)
        if size >= _WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_periodic_runs(text: Column, min_length: int = 24) -> Column:
    """Find the runs of every text, and the text without their repeats.

    Words are runs of anything but ASCII white space. A run is a stretch of at least
    ``min_length`` words in which words ``period`` apart are equal, at least three periods
    long, that no neighbouring word extends; ``period`` is the smallest such distance. Gives a struct of the
    arrays ``start`` (word number from 0), ``length`` and ``period``, ordered by start and period, and
    ``collapsed``: the words outside all repeats, joined by spaces. Null and empty texts have no words.
    """

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in _together((t or "").encode("utf-8", "replace").split() for t in texts):
            for words, runs in zip(group, periodic_runs(group, min_length)):
                rows.append((*runs.T, b" ".join(_collapsed(words, runs)).decode()))
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    return search(text)
