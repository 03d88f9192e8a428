"""Token ids of a corpus in compressed blocks.

A store is a Parquet folder with one row per segment.  Segments follow each
other by ``shard`` and ``segment``; documents are in ascending id order.

=============  ==========================================================
``shard``      number of the range of document ids
``segment``    place inside the shard
``start``      tokens of the shard before this segment
``n_tokens``   tokens in this segment
``doc_ids``    document ids, in order; null for documents without one
``lengths``    tokens per document, packed as below
``tokens``     token ids, packed as below
=============  ==========================================================

Packing is patched frame of reference.  Numbers are cut into blocks of 1024.
Each block stores its minimum, a bit width that fits 98 % of its offsets from
the minimum, and the offsets at that width; larger ones are exceptions with
their place and full value.  Little-endian layout: count of numbers (u32),
count of exceptions (u32), block minimums (u32 each), widths (u8 each), block
starts in words (u32 each), packed words (u32), exception places (u32 each)
and values (u32 each).  A block holds 32 rows of 32 offsets; row ``r`` adds
``offset << (r * width)`` to its 32 columns of words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, count, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK, LANES = 1024, 32
FITTING = 0.98
SEGMENT_TOKENS = 1_000_000
#: Bytes of text that are encoded together.
SLICE_BYTES = 3_000_000
#: Words whose ids a worker remembers.
REMEMBERED = 200_000

STORE = ("shard INT, segment INT, start BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths BINARY, tokens BINARY")


def pack(numbers: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ``numbers``."""
    n = len(numbers)
    blocks = -(-n // BLOCK)
    table = np.empty(blocks * BLOCK, np.uint32)
    table[:n] = numbers
    table[n:] = numbers[-1] if n else 0
    table = table.reshape(blocks, BLOCK)
    low = table.min(axis=1) if blocks else np.zeros(0, np.uint32)
    offsets = table - low[:, None]
    place = int(FITTING * BLOCK)
    typical = np.partition(offsets, place, axis=1)[:, place] if blocks else low
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    odd = np.flatnonzero(offsets.reshape(-1) >> np.repeat(widths, BLOCK).astype(np.uint64) > 0).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * LANES)])
    words = np.zeros(starts[-1], np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        values = (offsets[rows] & np.uint32((1 << width) - 1)).reshape(len(rows), LANES, LANES)
        packed = np.zeros((len(rows), width, LANES), np.uint32)
        for r in range(LANES):
            word, shift = divmod(r * width, 32)
            packed[:, word] |= values[:, r] << np.uint32(shift)
            if shift + width > 32:
                packed[:, word + 1] |= values[:, r] >> np.uint32(32 - shift)
        words[(starts[rows][:, None] + np.arange(width * LANES)).reshape(-1)] = packed.reshape(-1)
    return b"".join(np.ascontiguousarray(x).astype(kind).tobytes() for x, kind in (
        ([n, len(odd)], "<u4"), (low, "<u4"), (widths, "u1"), (starts[:-1], "<u4"), (words, "<u4"), (odd, "<u4"),
        (table.reshape(-1)[odd], "<u4")))


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` encoded."""
    n, exceptions = np.frombuffer(data, "<u4", 2).tolist()
    blocks, at = -(-n // BLOCK), 8

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    low, widths, starts = take("<u4", blocks), take("u1", blocks), take("<u4", blocks).astype(np.int64)
    words = take("<u4", int(widths.astype(np.int64).sum()) * LANES)
    places, values = take("<u4", exceptions), take("<u4", exceptions)
    table = np.zeros((blocks, LANES, LANES), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        packed = words[(starts[rows][:, None] + np.arange(width * LANES))].reshape(len(rows), width, LANES)
        mask = np.uint32((1 << width) - 1)
        for r in range(LANES):
            word, shift = divmod(r * width, 32)
            value = packed[:, word] >> np.uint32(shift)
            if shift + width > 32:
                value = value | packed[:, word + 1] << np.uint32(32 - shift)
            table[rows, r] = value & mask
    out = (table.reshape(blocks, BLOCK) + low[:, None]).reshape(-1)
    out[places] = values
    return out[:n]


def joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and their lengths."""
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))


class Encoder:
    """Token ids of whole texts, each distinct word encoded once while it is remembered.

    For tokenizers that ignore ASCII letter case, never join text across ASCII
    white space, and never join a letter with a full stop or comma.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(tokenizer)
        # For words that are in lower case and cut already; it has the same model.
        self.splitter = Tokenizer(self.tokenizer.model)
        self.splitter.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.places: defaultdict[bytes, int] = defaultdict(count().__next__)  # word to its row in the arrays below; new ones get the next
        self.pool = np.zeros(0, np.uint32)
        self.starts, self.sizes, self.uses = (np.zeros(0, np.int64) for _ in range(3))

    def forget_rare(self) -> None:
        """Keep the words that were used most, half as many as may be remembered."""
        words, stay = list(self.places), np.sort(np.argsort(-self.uses, kind="stable")[:REMEMBERED // 2])
        self.places = defaultdict(count(len(stay)).__next__, {words[i]: k for k, i in enumerate(stay.tolist())})
        self.pool, self.starts, self.sizes = self.gather(stay), np.cumsum(self.sizes[stay]) - self.sizes[stay], self.sizes[stay]
        self.uses = self.uses[stay] // 2

    def gather(self, rows: np.ndarray) -> np.ndarray:
        """Ids of the words in ``rows``, one after the other."""
        sizes = self.sizes[rows]
        before = np.cumsum(sizes) - sizes
        return self.pool[np.repeat(self.starts[rows] - before, sizes) + np.arange(sizes.sum())]

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids_of_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters, one after the other, and the number of ids per word.

        Words are encoded a thousand at a time, and cut where a token closes a word.
        """
        texts = [" ".join(words[k:k + 1000]) for k in range(0, len(words), 1000)]
        ready = all(t.islower() and is_normalized("NFC", t) for t in texts)
        parts = (self.splitter if ready else self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in parts), np.uint32)
        ends = np.flatnonzero(self.closing[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else joined(self.ids_of(words))

    def learn(self, words: list[bytes]) -> None:
        """Add the ids of new ``words`` to the arrays."""
        texts = b" ".join(words).decode("utf-8", "replace").split(" ")
        letters = np.fromiter(map(str.isalpha, texts), bool, len(texts))
        sizes = np.zeros(len(texts), np.int64)
        plain, sizes[letters] = self.ids_of_letters(list(compress(texts, letters)))
        others, sizes[~letters] = joined(self.ids_of(list(compress(texts, ~letters))))
        starts = np.zeros(len(texts), np.int64)
        starts[letters] = np.cumsum(sizes[letters]) - sizes[letters]
        starts[~letters] = len(plain) + np.cumsum(sizes[~letters]) - sizes[~letters]
        self.starts = np.concatenate([self.starts, len(self.pool) + starts])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
        self.pool = np.concatenate([self.pool, plain, others])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` (UTF-8), each closed by ``end``, and the number of ids per text.

        Each distinct word is looked up once.  Texts that hold the mark of an
        added token in any case go to the library whole: it finds such marks
        before it ignores case.
        """
        if len(self.places) > REMEMBERED:
            self.forget_rare()
        # Arrow misreads slices when it changes case, so the texts are copied first.
        texts = pa.concat_arrays([texts]).cast(pa.large_string())
        lowered = pc.ascii_lower(texts)
        marked = np.flatnonzero(np.logical_or.reduce([pc.match_substring(lowered, m).to_numpy(zero_copy_only=False) for m in self.marks])) if self.marks else []
        if len(marked):
            lowered = pc.if_else(pa.array(np.isin(np.arange(len(texts)), marked)), "", lowered)
        # "Word" and "word." need one entry then, and so does the full stop.
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(lowered, r"(\pL)([.,])(\s|$)", r"\1 \2\3"))
        found = split.flatten().dictionary_encode()
        places = self.places_of(found.dictionary.cast(pa.large_binary()).to_pylist())
        codes = found.indices.to_numpy()
        self.uses[places] += np.bincount(codes, minlength=len(places))
        words = places[codes]
        before = np.concatenate([[0], np.cumsum(self.sizes[words])])
        ends = before[np.cumsum(pc.list_value_length(split).to_numpy())]
        ids, sizes = self.gather(words), np.diff(ends, prepend=0)
        if len(marked):
            whole, sizes[marked] = joined(self.ids_of(texts.take(pa.array(marked)).to_pylist()))
            ids = np.insert(ids, np.repeat(ends[marked], sizes[marked]), whole)
        return np.insert(ids, np.cumsum(sizes), end), sizes + 1

    def places_of(self, words: list[bytes]) -> np.ndarray:
        """Rows of distinct ``words``; new ones are learnt."""
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if len(self.places) > len(self.sizes):
            self.learn(list(islice(self.places, len(self.sizes), None)))
        return places


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(tokenizer)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text", end: int = 2) -> None:
    """Encode ``docs`` and write a new store to ``path``.

    ``tokenizer`` is the JSON text of a ``tokenizers`` file.  Each document is
    closed by the id ``end``.  Null texts count as empty.  Documents without
    an id come first; documents that share one stand next to each other.
    """
    ordered = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, segment, start = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        ids: list = []
        parts: list = []
        lengths: list = []
        held = 0

        def row() -> pa.RecordBatch:
            values = (shard, segment, start, held, ids, pack(np.concatenate(lengths)), pack(np.concatenate(parts)))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, (
                pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()), strict=True)],
                names=["shard", "segment", "start", "n_tokens", "doc_ids", "lengths", "tokens"])

        for batch in batches:
            texts, at = batch.column("text"), 0
            for stop in cut_by_size(texts, SLICE_BYTES):
                found, sizes = encoder.encode(texts.slice(at, stop - at), end)
                ids += batch.column("id").slice(at, stop - at).to_pylist()
                parts.append(found)
                lengths.append(sizes)
                held, at = held + len(found), stop
                if held >= SEGMENT_TOKENS:
                    yield row()
                    ids, parts, lengths, segment, start, held = [], [], [], segment + 1, start + held, 0
        if ids:
            yield row()

    ordered.mapInArrow(segments, STORE).write.parquet(path)


def cut_by_size(texts: pa.Array, most: int) -> list[int]:
    """Ends of slices of at most ``most`` bytes, or of one longer text."""
    ends, held = [], 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + size > most:
            ends.append(i)
            held = 0
        held += size
    return [*ends, len(texts)] if len(texts) else []


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a store, in no order.

    ``doc_id``; ``start``, the number of ids before it in the whole store;
    ``n_tokens``; ``ids``, its ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(STORE).parquet(path)
    # One row per shard, at most as many as the writing job had tasks.
    shards = (store.groupBy("shard").agg(F.sum("n_tokens").alias("_size"))
              .select("shard", (F.sum("_size").over(Window.orderBy("shard")) - F.col("_size")).alias("_before")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, sizes = unpack(r["tokens"]), unpack(r["lengths"]).astype(np.int64)
                ends = np.cumsum(sizes)
                values = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(
                    np.concatenate([[0], ends * 4]).astype(np.int32).tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["doc_ids"], pa.int64()), pa.array(r["_before"] + r["start"] + ends - sizes), pa.array(sizes), values],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (store.join(F.broadcast(shards), "shard").select("start", "_before", "doc_ids", "lengths", "tokens")
            .mapInArrow(documents, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"))
