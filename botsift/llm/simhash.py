"""Near-duplicate documents by SimHash fingerprints and their Hamming distance.

Fingerprints that differ in at most ``k`` of 64 bits agree on at least one of
``k + 1`` bit ranges, so each distinct fingerprint is dealt once per range, to
the others with the same bits there.  Inside such a group a Gray-order index
finds the close pairs: neighbours in Gray order share many bits, which upper
nodes hold once, and a search adds up differences from node to node and leaves
a group as soon as they exceed ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.llm.columns import with_columns
from botsift.operators.graph import connected
from botsift.sources.tables import kept

FANOUT = 16
#: Searches that run together compare about this many nodes at once.
FRONTIER = 500_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in groups, each group a tree of Gray-ordered nodes.

    ``levels`` runs from the leaves up.  A node has ``pattern``, the bits that
    all fingerprints below it share, ``fixed``, which bits those are,
    ``extra``, those of them that its parent lacks, and ``first``, its first
    child.
    """

    def __init__(self, group: np.ndarray, codes: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), group))
        self.codes, group = codes[self.order], group[self.order]
        fixed = np.full(len(codes), ~np.uint64(0))
        self.levels = [{"pattern": self.codes, "fixed": fixed, "group": group, "first": np.arange(len(codes) + 1)}]
        while True:
            below = self.levels[-1]
            change = np.concatenate([[True], below["group"][1:] != below["group"][:-1]])
            place = np.arange(len(change)) - np.maximum.accumulate(np.where(change, np.arange(len(change)), 0))
            first = np.flatnonzero(place % FANOUT == 0)
            if len(first) == len(change):
                break
            pattern = below["pattern"][first]
            parent = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(change))))
            unlike = np.bitwise_or.reduceat((below["pattern"] ^ pattern[parent]) | ~below["fixed"], first)
            below["extra"] = below["fixed"] & unlike[parent]
            self.levels.append({"pattern": pattern, "fixed": ~unlike, "group": below["group"][first], "first": np.append(first, len(change))})
        top = self.levels[-1]
        top["extra"] = top["fixed"]
        self.node_of_group = dict(zip(top["group"].tolist(), range(len(top["group"])), strict=True))
        self.leaves = np.arange(len(codes))

    def components(self, most: int) -> np.ndarray:
        """For each fingerprint, the first one that it is linked to by steps of at most ``most`` bits inside its group."""
        root = np.arange(len(self.codes))
        group = self.levels[0]["group"]
        tops = np.searchsorted(self.levels[-1]["group"], group)
        sizes = np.diff(np.append(np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])), len(group)))
        work = np.cumsum(np.repeat(sizes, sizes))
        for part in np.split(np.arange(len(group)), np.searchsorted(work, np.arange(FRONTIER, work[-1], FRONTIER)) + 1) if len(group) else ():
            if len(part):
                a, b = self.search(part, tops[part], most)
                unite(root, a, b)
        return root

    def search(self, queries: np.ndarray, nodes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, fingerprint) pairs of each query and all it is close to.

        Differences add up from node to node, and a node is left once they exceed ``most``.
        """
        apart = np.zeros(len(queries), np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            apart = apart + np.bitwise_count((self.codes[queries] ^ level["pattern"][nodes]) & level["extra"][nodes])
            near = apart <= most
            queries, nodes, apart = queries[near], nodes[near], apart[near]
            if depth:
                first, last = level["first"][nodes], level["first"][nodes + 1]
                count = last - first
                nodes = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                queries, apart = np.repeat(queries, count), np.repeat(apart, count)
        return queries, nodes


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of each pair in ``root``, which names the first member of each."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def bit_ranges(count: int) -> list[tuple[int, int]]:
    """(lowest bit, mask) of ``count`` ranges that cover 64 bits."""
    edges = [round(64 * i / count) for i in range(count + 1)]
    return [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]


def close_links(prints: DataFrame, most: int) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints within ``most`` bits into components.

    ``prints`` has one row per fingerprint.  Each range gives a fingerprint one link at most.
    """
    dealt = prints.select("fingerprint", F.posexplode(F.array(*(
        F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask if mask < 1 << 63 else -1)) for low, mask in bit_ranges(most + 1)))).alias("part", "bits"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if rows is None or not len(rows):
            return
        codes = rows["fingerprint"].to_numpy().view(np.uint64)
        group = rows["bits"].to_numpy() * (most + 1) + rows["part"].to_numpy()
        index = GrayIndex(group, codes)
        root = index.components(most)
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(index.codes[linked].view(np.int64)), pa.array(index.codes[root[linked]].view(np.int64))], names=["a", "b"])

    return dealt.repartition("part", "bits").mapInArrow(link, "a BIGINT, b BIGINT").distinct()


def group_near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, most: int = 3) -> DataFrame:
    """Fingerprint and group of each document.

    Documents are linked if their fingerprints differ in at most ``most`` bits;
    ``component_id`` is the least id that can be reached over links, and null
    only if no document of the group has an id.  ``fingerprint`` is a signed
    64-bit number.  Null, empty and blank texts have fingerprint 0 and are
    linked like others.  One row per input row, also for repeated ids.
    """
    printed = kept(with_columns(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "fingerprint BIGINT",
                                lambda texts: ([fingerprint(t, shingle) for t in texts],), "text").drop("text"))
    named = print_groups(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), most)
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = kept(named.join(least, "component").select("fingerprint", "component_id"))
    return printed.join(groups, "fingerprint").select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")


def print_groups(prints: DataFrame, most: int) -> DataFrame:
    """Distinct fingerprints with their ``component``."""
    prints = kept(prints)
    names = connected(close_links(prints, most))
    return prints.join(names, F.col("fingerprint") == F.col("node"), "left").select(
        *prints.columns, F.coalesce("component", "fingerprint").alias("component"))


def drop_near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, most: int = 3) -> DataFrame:
    """``docs`` with one row of each group that ``group_near_copies`` finds: the one with the least id.

    Rows are told apart by what they say, so unlike texts with the same id all
    stay, and rows without an id stay where no copy has one.
    """
    order = (F.asc_nulls_last(F.col(doc_id)), F.xxhash64(text))
    printed = kept(with_columns(docs, "_fingerprint BIGINT", lambda texts: ([fingerprint(t, shingle) for t in texts],), text))
    named = print_groups(printed.groupBy(F.col("_fingerprint").alias("fingerprint")).agg(F.min(doc_id).alias("least")), most)
    stays = named.groupBy("component").agg(F.min_by("fingerprint", F.struct(F.col("least").isNull(), "least", "fingerprint")).alias("_fingerprint"))
    # Exact copies go before the shuffle, however many there are.
    first = printed.withColumn("_place", F.row_number().over(Window.partitionBy("_fingerprint").orderBy(*order))).where("_place = 1")
    return first.join(stays.select("_fingerprint"), "_fingerprint", "left_semi").select(docs.columns)


def hex_digits(number: Column | str) -> Column:
    return F.lpad(F.lower(F.hex(number)), 16, "0")
