"""Removing byte strings that occur more than once in a corpus.

The corpus is cut by prefix-free parsing: a rolling hash picks triggers that
depend on the nearby bytes alone, and each phrase reaches from the first to
the last string of ``length`` bytes that has the same trigger.  So every
string lies in exactly one phrase, and equal strings have equal triggers at
equal places.  The dictionary of distinct phrases then settles most of the
corpus without looking at single strings:

* a phrase that occurs twice has only repeated strings;
* a phrase whose trigger occurs nowhere else has none;
* distinct phrases that share a trigger lie at the edges of repeated passages.
  They are cut into pieces, and the same two rules hold for a piece and for the
  core that all its strings contain.  What is open after that is compared
  string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.llm.columns import with_columns
from botsift.sources.tables import kept

#: Bytes that form a trigger.
TRIGGER = 40
FACTOR = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(FACTOR, -1, 1 << 64)
STEP = 1 << 16
#: Strings per piece of a phrase that is compared, round by round.
PIECES = (16, 1)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` for ``i`` below ``n``, as 64-bit numbers."""
    out = np.ones(max(1, n), np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out[:n]


class RollingHash:
    """64-bit hashes of any stretches of a text, from prefix sums."""

    codes = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 64, 256, np.uint64)
    up, down = powers(FACTOR, STEP), powers(INVERSE, STEP)

    def __init__(self, text: bytes):
        n = len(text)
        if n >= len(RollingHash.up):
            RollingHash.up, RollingHash.down = powers(FACTOR, 2 * n), powers(INVERSE, 2 * n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[np.frombuffer(text, np.uint8)] * self.up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``text[start:end]``, mixed so that any bits can be compared."""
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)

    def all(self, width: int) -> np.ndarray:
        """Hashes of all stretches of ``width`` bytes."""
        n = len(self.sums) - width
        h = (self.sums[width:] - self.sums[:n]) * self.down[:n]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)


def window_minimums(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, ~np.uint64(0))
    padded[:n] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).reshape(-1)
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def cut_phrases(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of ``text``: first and last start of their strings, place and hash of the trigger, hash of the phrase.

    A string's trigger is the stretch with the least hash in it, the last one of equals.
    """
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    rolling = RollingHash(text)
    hashes = rolling.all(TRIGGER)
    places = np.arange(len(hashes), dtype=np.uint64)
    keys = hashes & ~np.uint64(0xFFFFFFFF) | np.uint64(0xFFFFFFFF) - places
    trigger = np.uint64(0xFFFFFFFF) - (window_minimums(keys, length - TRIGGER + 1) & np.uint64(0xFFFFFFFF))
    first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
    last = np.append(first[1:], len(trigger)) - 1
    at = trigger[first].astype(np.int64)
    return first, last, at, hashes[at].view(np.int64), (rolling.of(first, last + length) + (at - first).astype(np.uint64)).view(np.int64)


def cut_pieces(text: bytes, phrases: list[dict], length: int, strings: int) -> tuple[np.ndarray, ...]:
    """Pieces of ``strings`` starts each, counted from the trigger, so that equal strings fall into like pieces.

    Returns first and last start, place of the trigger, hash of the core, hash of the whole, and whether
    the whole lies inside the text.
    """
    rows = []
    for p in phrases:
        at = p["first"] + p["lead"]
        for k in range((at - p["last"]) // strings, (at - p["first"]) // strings + 1):
            high = at - k * strings
            rows.append((max(p["first"], high - strings + 1), min(p["last"], high), at, high - strings + 1, high))
    first, last, at, low, high = np.array(rows, np.int64).T
    rolling, inside = RollingHash(text), (low >= 0) & (high + length <= len(text))
    # Two phrases of one text can meet inside a piece; the distance to the trigger tells their parts apart.
    lead = (at - high).astype(np.uint64) * np.uint64(FACTOR)
    core, whole = rolling.of(high, low + length) + lead, rolling.of(np.maximum(low, 0), np.minimum(high + length, len(text))) + lead
    return first, last, at, core.view(np.int64), whole.view(np.int64), inside


def text_key(text: str):
    """Names a text by 80 bits of its digest: rows with equal texts have equal results."""
    return F.substring(F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))), 1, 10)


def merge_starts(first: np.ndarray, last: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte runs covered by the strings that start between each ``first`` and ``last``."""
    if not len(first):
        return []
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(last[order] + length)
    fresh = np.concatenate([[True], first[1:] > end[:-1]])
    return list(zip(first[fresh].tolist(), end[np.append(np.flatnonzero(fresh)[1:] - 1, len(end) - 1)].tolist(), strict=True))


FOUND = "_key BINARY, first INT, last INT, lead SMALLINT, core BIGINT, whole BIGINT"


def piece_rows(key: bytes, first: np.ndarray, last: np.ndarray, at: np.ndarray, core: np.ndarray, whole: np.ndarray,
               known: np.ndarray | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([key] * len(first), pa.binary()), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
         pa.array((at - first).astype(np.int16)), pa.array(core), pa.array(whole, mask=None if known is None else ~known)],
        names=["_key", "first", "last", "lead", "core", "whole"])


def settle(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pieces that share their core with others into those that are repeated as a whole and those to compare.

    One occurrence of each distinct piece stands for all when pieces are compared.
    """
    mixed = (F.count("whole") < F.count("*")) | (F.min("whole") != F.max("whole"))
    cores = kept(pieces.groupBy("core").agg(F.count("*").alias("n"), F.coalesce(mixed, F.lit(True)).alias("mixed")).where("n > 1").drop("n"))
    shared = kept(pieces.join(cores, "core").drop("core"))
    place = F.struct("_key", "first")
    entries = kept(shared.where("mixed AND whole IS NOT NULL").groupBy("whole").agg(F.count("*").alias("n"), F.min(place).alias("sample")))
    judged = kept(shared.where("mixed").join(entries, "whole", "left").select(
        "_key", "first", "last", "lead", (F.coalesce("n", F.lit(1)) > 1).alias("sure"), F.coalesce(F.col("sample") == place, F.lit(True)).alias("open")))
    sure = shared.where("NOT mixed").select("_key", "first", "last").union(judged.where("sure").select("_key", "first", "last"))
    return sure, judged.where("open").select("_key", "first", "last", "lead").distinct()


def find_repeats(docs: DataFrame, text: str, length: int) -> DataFrame:
    """``_key`` of each text that has repeated strings, and ``_starts``, where they start (``first`` to ``last``)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1), strict=True):
                first, last, at, core, whole = cut_phrases(value.as_py(), length)
                if len(first):
                    yield piece_rows(key.as_py(), first, last, at, core, whole)

    def compare(strings: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, value, phrases in zip(*(batch.column(i) for i in range(3)), strict=True):
                    yield piece_rows(key.as_py(), *cut_pieces(value.as_py(), phrases.as_py(), length, strings))
        return cut

    texts = docs.select(text_key(text).alias("_key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    sure, left = settle(kept(texts.mapInArrow(parse, FOUND)))
    # Copies of a text would only repeat its pieces.
    texts = texts.dropDuplicates(["_key"])
    for strings in PIECES:
        spans = left.groupBy("_key").agg(F.collect_list(F.struct("first", "last", "lead")).alias("_phrases"))
        texts = kept(texts.select("_key", "_text").join(spans, "_key"))
        more, left = settle(kept(texts.select("_key", "_text", "_phrases").mapInArrow(compare(strings), FOUND)))
        sure = sure.union(more)
    return sure.distinct().groupBy("_key").agg(F.collect_list(F.struct("first", "last")).alias("_starts"))


def remove_repeats(docs: DataFrame, *, text: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with what stays of each text without strings that stand elsewhere too.

    A byte goes if it lies in a string of ``length`` bytes that also starts at
    another place, in the same text or in any other.  Strings never cross
    texts.  New columns: ``removed``, the maximal runs of removed bytes, and
    ``kept_bytes``.  Null and empty texts keep nothing and lose nothing; rows
    with equal texts are copies of each other.
    """
    found = kept(find_repeats(docs, text, length))
    joined = docs.withColumn("_key", text_key(text)).join(found, "_key", "left")

    def cut(texts, starts):
        out = ([], [])
        for value, found in zip(texts, starts, strict=True):
            value, found = value or b"", found or []
            runs = merge_starts(np.array([s["first"] for s in found], np.int64), np.array([s["last"] for s in found], np.int64), length)
            edges = [0, *(x for run in runs for x in run), len(value)]
            out[0].append([{"start": a, "end": b} for a, b in runs])
            out[1].append(b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return out

    return with_columns(joined, "removed ARRAY<STRUCT<start: INT, end: INT>>, kept_bytes BINARY", cut, text, "_starts").drop("_key", "_starts")
