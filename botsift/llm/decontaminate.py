"""Finding benchmark passages in documents.

Benchmark items are cut into windows of consecutive words.  One Aho-Corasick
automaton holds all windows and scans each document once, so the cost of a
document does not depend on the number of benchmark items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.llm.columns import ALPHANUMERIC, plain_words, with_columns

FOUND = "n_words BIGINT, hit_words ARRAY<STRUCT<first: INT, last: INT>>, spans ARRAY<STRUCT<start: INT, end: INT>>, items ARRAY<STRING>"


def item_windows(item: bytes, size: int) -> set[bytes]:
    """The item's word windows, framed by spaces; a shorter item is one window."""
    words = plain_words(item)
    return {b" " + b" ".join(words[i:i + size]) + b" " for i in range(max(1, len(words) - size + 1))} if words else set()


def window_blocks(items: DataFrame, item_id: str, text: str, size: int, block_bytes: int) -> Iterator[dict]:
    """Windows with the ids of their items, in blocks whose automaton fits in a worker's memory."""
    block: dict[bytes, set] = {}
    held = 0
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).where(F.col(text).isNotNull())
    for key, value in rows.toLocalIterator():
        for window in item_windows(bytes(value), size):
            if window not in block:
                held += len(window)
            block.setdefault(window, set()).add(key)
        if held > block_bytes:
            yield block
            block, held = {}, 0
    yield block


def automaton(windows: dict) -> ahocorasick.Automaton:
    a = ahocorasick.Automaton()
    for window, ids in windows.items():
        a.add_word(window.decode("latin-1"), (window.count(b" ") - 1, ids))
    a.make_automaton()
    return a


def find_windows(a: ahocorasick.Automaton, text: bytes) -> tuple[int, list, list, set]:
    """Word count, hit word runs, their character spans in ``text``, and item ids."""
    words = plain_words(text)
    if not words or not len(a):
        return len(words), [], [], set()
    line = b" " + b" ".join(words) + b" "
    matches = list(a.iter(line.decode("latin-1")))
    if not matches:
        return len(words), [], [], set()
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = np.searchsorted(gaps, [end for end, _ in matches])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, ends - [n for _, (n, _) in matches], 1)
    np.add.at(change, ends, -1)
    hit = np.diff(np.concatenate([[0], (np.cumsum(change) > 0).astype(np.int8)]))
    runs = list(zip(np.flatnonzero(hit == 1).tolist(), (np.flatnonzero(hit == -1) - 1).tolist(), strict=True))
    return len(words), runs, character_spans(text, runs), set().union(*(ids for _, (_, ids) in matches))


def character_spans(text: bytes, runs: list) -> list:
    """Where runs of words lie in the original text, in characters."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(ALPHANUMERIC))]
    spans, at, chars = [], 0, 0
    for first, last in runs:
        start, end = places[first][0], places[last][1]
        begin = chars + len(text[at:start].decode("utf-8", "replace"))
        chars = begin + len(text[start:end].decode("utf-8", "replace"))
        at = end
        spans.append((begin, chars))
    return spans


def union_runs(runs: list) -> list:
    """Sorted runs without overlaps; runs that touch stay apart."""
    out: list = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_benchmark(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = 10, block_bytes: int = 8_000_000) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    New columns: ``n_words``; ``hit_words``, runs of word positions inside some
    occurrence of a window; ``spans``, the same runs as character offsets of
    the original text; ``items``, the ids of items with a window in the text.

    A null or wordless text has no words and no hits.  Items without words
    never match; items that share a window are all reported; an item without
    an id marks words but is not listed.  ``items`` larger than
    ``block_bytes`` of windows are scanned in several passes.
    """
    work = docs
    for k, windows in enumerate(window_blocks(items, item_id, item_text, window, block_bytes)):
        before = ("hit_before", "spans_before", "items_before") if k else ()
        if k:
            work = (work.withColumnRenamed("hit_words", before[0]).withColumnRenamed("spans", before[1])
                    .withColumnRenamed("items", before[2]))

        def scan(texts, *earlier, windows=windows, built=[]):
            # Every task gets a copy of ``built``, so it makes one automaton for all its batches and frees it at its end.
            if not built:
                built.append(automaton(windows))
            a = built[0]
            out = ([], [], [], [])
            for i, value in enumerate(texts):
                n, runs, spans, ids = find_windows(a, value or b"")
                if earlier:
                    runs = union_runs(runs + [(r["first"], r["last"]) for r in earlier[0][i]])
                    spans = union_runs(spans + [(s["start"], s["end"]) for s in earlier[1][i]])
                    ids = ids | {x.decode() if isinstance(x, bytes) else x for x in earlier[2][i]}
                out[0].append(n)
                out[1].append([{"first": x, "last": y} for x, y in runs])
                out[2].append([{"start": x, "end": y} for x, y in spans])
                out[3].append(sorted(ids - {None}))
            return out

        work = with_columns(work, FOUND, scan, text, *before).drop(*before)
    return work


def hit_count(runs: str = "hit_words"):
    """Number of words inside runs."""
    return F.aggregate(runs, F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)
