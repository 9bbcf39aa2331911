"""Near-duplicate documents by SimHash fingerprints and Hamming-distance BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.components import connected_components
from loomwork.llm.rows import ROW_KEY, stored, with_row_keys
from loomwork.session import cut_lineage

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles whose bits are counted at once; longer documents take more than one turn.
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, unsigned; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle. A bit is set if more than half
    of the shingles' XXH64 values (seed 42) have it.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _BLOCK):
        part = hashes[start : start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int = 3) -> Column:
    """:func:`simhash` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, shingle_words) for t in texts), dtype="<u8", count=len(texts))
        return pd.Series(found.view("<i8"))

    return fingerprints(text)


class BKTree:
    """Distinct integers by Hamming distance: a child hangs on the edge named by its distance to the parent."""

    def __init__(self) -> None:
        self._edges: dict[int, dict[int, int]] = {}
        self._root: int | None = None

    def add(self, value: int) -> None:
        if self._root is None:
            self._root = value
        elif value not in self._edges:
            node = self._root
            while (below := self._edges[node].get(distance := (node ^ value).bit_count())) is not None:
                node = below
            self._edges[node][distance] = value
        self._edges.setdefault(value, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Every value at most ``radius`` bits away; only edges that can lead to one are followed."""
        stack = [] if self._root is None else [self._root]
        while stack:
            node = stack.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            edges = self._edges[node]
            for step in range(max(1, distance - radius), distance + radius + 1):
                if step in edges:
                    stack.append(edges[step])


def _linked_in_shard(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the shard's values into the groups reachable in steps of at most ``radius`` bits."""
    tree = BKTree()
    parent = {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values:
        parent[value] = value
        for near in tree.within(value, radius):
            parent[root(near)] = root(value)
        tree.add(value)
    return ((value, r) for value in values if (r := root(value)) != value)


def _shard_masks(radius: int, free_bits: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` bits agree fully under one mask at least.

    The 64 bits are cut into equal blocks; ``radius`` differing bits touch as many
    blocks at most, so leaving out each choice of ``radius`` blocks covers all cases.
    """
    width = free_bits // radius
    blocks = [((1 << min(width, 64 - start)) - 1) << start for start in range(0, 64, width)]
    return [(1 << 64) - 1 - sum(left_out) for left_out in combinations(blocks, radius)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct longs of column ``fingerprint`` within ``max_bits`` bits.

    Fingerprints are dealt into shards that agree on all but 16 bits, so a shard's
    BK-tree holds at most 65,536 of them however large the corpus is. Every pair
    within reach shares a shard. A tree goes only to the task that holds its
    queries; a shard gives fewer links than members, not all of its pairs.
    """
    if max_bits == 0:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    masks = _shard_masks(max_bits, free_bits=16)
    shards = F.array(
        *(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shared"))
          for i, m in enumerate(masks))
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def close(part: pd.DataFrame) -> pd.DataFrame:
            keys = part[["mask", "shared"]]
            together = part[keys.duplicated(keep=False)]
            found = []
            rows = zip(together["mask"].tolist(), together["shared"].tolist(), together["fingerprint"].tolist())
            for _, members in groupby(rows, key=lambda row: row[:2]):
                values = [m[2] & 0xFFFFFFFFFFFFFFFF for m in members]
                found += ((_signed(a), _signed(b)) for a, b in _linked_in_shard(values, max_bits))
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        held = None  # the last shard of a batch may go on in the next
        for batch in batches:
            if batch.empty:
                continue
            part = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (part["mask"] == part["mask"].iat[-1]) & (part["shared"] == part["shared"].iat[-1])
            held = part[last]
            yield close(part[~last])
        if held is not None:
            yield close(held)

    return (
        fingerprints.select("fingerprint", F.explode(shards).alias("shard"))
        .select("shard.mask", "shard.shared", "fingerprint")
        .repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared", "fingerprint")
        .mapInPandas(links, "a long, b long")
        .distinct()
    )


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: the id, ``fingerprint`` (16 lower-case hex digits)
    and ``component_id``, the smallest id in the group. Null and empty texts have
    fingerprint zero and are linked like any others. Repeated ids stay repeated; a
    null id is kept and never names a group unless the group has no other. Other
    columns are not read. An empty table gives an empty result.
    """
    prints = cut_lineage(
        docs.select(F.col(id_col).alias("id"), simhash_column(F.col(text_col), shingle_words).alias("fingerprint"))
    )
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    linked = connected_components(fingerprint_links(groups.select("fingerprint"), max_bits))
    rooted = groups.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Keep exactly one row of each group that :func:`simhash_components` finds, with all its columns.

    It is the one with the smallest id; a row without an id stays only if its group has no
    other. Among rows that share the id, the hash of the text decides.
    """
    rows = with_row_keys(docs)
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("tie"), F.col(ROW_KEY).alias("row"))
    found = simhash_components(rows.select(order.alias("place"), text_col), "place", text_col, **settings)
    others = stored(found.where("place.row <> component_id.row").select(F.col("place.row").alias(ROW_KEY)), "near-copies")
    return rows.join(others, ROW_KEY, "left_anti").select(*docs.columns)
