"""Repeated passages inside one document, from a suffix array over its words.

The suffix array is built by prefix doubling for many documents at once.  The
longest common prefix of neighbouring suffixes gives, for each word, the
longest passage from there that stands elsewhere in the same text; the union
of those passages is what maximal repeats cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.llm.columns import with_columns

#: Documents are handled together up to this many words; a longer one is handled alone.
GROUP_WORDS = 400_000


def repeat_lengths(codes: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest stretch from there that also starts elsewhere.

    ``codes`` must contain a code that occurs once behind each stretch that may
    repeat, at the very end at least, so that no comparison runs off the array.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    levels = [group_starts(codes[order], order, np.zeros(n, np.int64))]
    span = 1
    while True:
        rank = levels[-1]
        sizes = np.bincount(rank, minlength=n)
        tied = np.flatnonzero(sizes[rank] > 1)
        if not len(tied):
            break
        after = rank[tied + span]
        order = np.lexsort((after, rank[tied]))
        tied, after = tied[order], after[order]
        base = rank[tied]
        levels.append(rank.copy())
        levels[-1][tied] = group_starts(base * n + after, np.arange(len(tied)), base)
        span *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    near = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b, common = suffixes[near], suffixes[near + 1], np.zeros(len(near), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        same = levels[k][a + common] == levels[k][b + common]
        common += same.astype(np.int64) << k
    lengths = np.zeros(n, np.int64)
    lengths[a] = common
    lengths[b] = np.maximum(lengths[b], common)
    return lengths


def group_starts(keys: np.ndarray, places: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Ranks of sorted ``keys``: where each run of equal keys starts, counted from the start of its ``base`` run."""
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    start = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
    outer = np.concatenate([[True], base[1:] != base[:-1]])
    rank = base + start - np.maximum.accumulate(np.where(outer, np.arange(len(keys)), 0))
    out = np.empty(len(keys), np.int64)
    out[places] = rank
    return out


def covered(lengths: np.ndarray, at_least: int) -> np.ndarray:
    """Positions inside a repeated stretch of ``at_least`` words or more."""
    ends = np.where(lengths >= at_least, np.arange(len(lengths)) + lengths, 0)
    return np.maximum.accumulate(ends) > np.arange(len(lengths))


def word_codes(words: list[bytes]) -> np.ndarray:
    return pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)


def measure_group(texts: list[list[bytes]], short: int, long: int) -> list[tuple[int, int, int]]:
    """Per text: words inside repeats of ``short`` and of ``long`` words or more, and the longest repeat."""
    sizes = np.array([len(t) for t in texts])
    if not sizes.sum():
        return [(0, 0, 0)] * len(texts)
    codes = word_codes([w for t in texts for w in t])
    owner = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(sizes)
    codes = np.insert(owner * (codes.max() + 1) + codes, ends, -1 - np.arange(len(texts)))  # an own end per text
    lengths = repeat_lengths(codes)
    starts = np.concatenate([[0], ends[:-1]]) + np.arange(len(texts))
    total = lambda x: np.add.reduceat(x.astype(np.int64), starts).tolist()
    return list(zip(total(covered(lengths, short)), total(covered(lengths, long)),
                    np.maximum.reduceat(lengths, starts).tolist(), strict=True))


def measure_texts(texts: list[bytes | None], long: int) -> tuple[list, ...]:
    columns: tuple[list, ...] = ([], [], [], [], [], [], [])
    waiting: list[list[bytes]] = []
    held = 0

    def flush() -> None:
        for row in measure_group(waiting, 3, long) if waiting else ():
            for column, value in zip(columns[4:], row, strict=True):
                column.append(value)
        waiting.clear()

    for value in texts:
        value = value or b""
        words = value.split()
        if held + len(words) > GROUP_WORDS:
            flush()
            held = 0
        waiting.append(words)
        held += len(words)
        lines = [line for line in value.split(b"\n") if line.strip()]
        columns[0].append(len(words))
        columns[1].append(len(b"".join(words).decode("utf-8", "replace")))
        columns[2].append(sum(value.count(c) for c in b"#*$%&|<>"))
        columns[3].append(len(lines) - len(set(lines)))
    flush()
    return columns


def measure_repetition(docs: DataFrame, *, text: str = "text", passage: int = 10) -> DataFrame:
    """``docs`` with measures of each text's words, symbols and repeats.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier one), ``n_repeat_words`` (words in repeats of
    three words or more), ``n_passage_words`` (words in repeats of ``passage``
    words or more) and ``longest_repeat`` in words.  All are 0 for null, empty
    and blank texts.
    """
    return with_columns(docs, "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
                              "n_repeat_words BIGINT, n_passage_words BIGINT, longest_repeat BIGINT",
                        lambda texts: measure_texts(texts, passage), text)


def passes(most_covered: float = 0.3, longest: int = 200) -> Column:
    """Verdict on measured rows: repeated passages cover at most a share of the words, and none is too long."""
    return (F.col("n_passage_words") <= most_covered * F.col("n_words")) & (F.col("longest_repeat") <= longest)
