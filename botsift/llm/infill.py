"""Fill-in-the-middle training texts: a document's middle part moved behind its suffix.

A text is cut into prefix, middle and suffix between two of its lines.  The
parts leave as pieces of whole lines, keyed by document and place in the
output.  Sorting the pieces by key streams every output in order, so a long
text is never put together to be checked; sorting them again by their place in
the original gives the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.llm.columns import stream_rows

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Order of the marked parts in the original text.
ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Bytes of the largest piece.
PIECE = 1 << 16
CONTINUATION = bytes(range(0x80, 0xC0))

PLAIN = b"plain"

PIECES = "doc_id BIGINT, copy_of BIGINT, place INT, form STRING, piece BINARY"


def line_pieces(data: bytes, most: int) -> Iterator[bytes]:
    """``data`` in pieces of whole lines, at most ``most`` bytes each; only a longer line is cut."""
    at = 0
    while len(data) - at > most:
        cut = data.rfind(b"\n", at, at + most) + 1 or at + most
        yield data[at:cut]
        at = cut
    yield data[at:]


def rearranged(text: bytes, key: str, rate: int, suffix_first: int) -> tuple[bytes, list[bytes]]:
    """Form of the output of ``text``, and its parts in output order, each behind its marker.

    ``key`` decides the cuts and the form.
    """
    digest = hashlib.sha256(key.encode()).digest()
    draws = [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in ORIGINAL):
        return PLAIN, [text]
    lines = text.count(b"\n") + (not text.endswith(b"\n"))
    first, second = sorted(d % (lines + 1) for d in draws[:2])
    start = line_start(text, 0, first)
    end = line_start(text, start, second - first)
    prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:end], SUFFIX + text[end:]
    return (b"spm", [suffix, prefix, middle]) if draws[3] % 100 < suffix_first else (b"psm", [prefix, suffix, middle])


def line_start(text: bytes, at: int, lines: int) -> int:
    """Place ``lines`` lines after ``at``."""
    for _ in range(lines):
        at = text.find(b"\n", at) + 1 or len(text)
    return at


def move_middles(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", seed: int = 7, rate: int = 100,
                 suffix_first: int = 50) -> DataFrame:
    """Pieces of the fill-in-the-middle outputs of ``docs``.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent
    of these as suffix, prefix, middle (``spm``), the others as prefix, suffix,
    middle (``psm``).  The rest, empty texts and texts that hold a marker stay
    as they are (``plain``).  ``seed`` and the id decide, so reruns agree.

    One row per piece: ``doc_id``; ``copy_of``, which tells texts with the same
    id apart; ``place`` in the output; ``form``; ``piece``, its bytes, a part's
    first one behind the part's marker.  Null texts count as empty, null ids
    draw alike, and repeated rows give repeated pieces.  Other columns are left
    out.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("copy_of"), F.col(text).alias("text"))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, copy_of, data in rows:
            form, parts = rearranged(data or b"", f"{seed}:{'' if key is None else key}", rate, suffix_first)
            for place, piece in enumerate(p for part in parts for p in line_pieces(part, PIECE)):
                yield key, copy_of, place, form, piece

    return stream_rows(rows, PIECES, cut)


def sorted_outputs(pieces: DataFrame) -> DataFrame:
    """``pieces`` with those of a document next to each other, in output order."""
    return pieces.repartition("doc_id", "copy_of").sortWithinPartitions("doc_id", "copy_of", "place")


def each_once(rows: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
    """(copies, piece) of one document's sorted pieces, those of repeated rows once."""
    for _, same in groupby(rows, key=lambda r: r[2]):
        first = next(same)
        yield 1 + sum(1 for _ in same), first[4]


def output_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and ``output``, the whole training text, of each document."""
    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key, _, form), own in groupby(rows, key=lambda r: (r[0], r[1], r[3])):
            copies, parts = zip(*each_once(own), strict=True)
            for _ in range(copies[0]):
                yield key, form, b"".join(parts)

    return stream_rows(sorted_outputs(pieces), "doc_id BIGINT, form STRING, output STRING", join)


def restore_texts(pieces: DataFrame) -> DataFrame:
    """Digests of each output, and of the text rebuilt from the output and its form.

    One row per document: ``doc_id``; ``n_lines``; ``form``; ``prefix_chars``
    and ``middle_chars``, the code points of these parts, null if plain;
    ``output_sha256`` and ``restored_sha256``.
    """
    def back(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key, copy_of, form), own in groupby(rows, key=lambda r: (r[0], r[1], r[3])):
            output, copies, part = hashlib.sha256(), 1, 0
            for place, (copies, piece) in enumerate(each_once(own)):
                output.update(piece)
                if form != PLAIN and piece[:3] in ORIGINAL:
                    part, piece = ORIGINAL[piece[:3]], piece[3:]
                yield key, copy_of, part, place, form, piece
            yield key, copy_of, 3, copies, form, output.hexdigest().encode()

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key, _, form), own in groupby(rows, key=lambda r: (r[0], r[1], r[4])):
            text, chars, lines, last = hashlib.sha256(), [0, 0, 0], 0, b"\n"
            for _, _, part, place, _, piece in own:
                if part == 3:
                    whole = lines + (last != b"\n")
                    sizes = (None, None) if form == PLAIN else chars[:2]
                    for _ in range(place):
                        yield key, whole, form, *sizes, piece, text.hexdigest()
                elif piece:
                    text.update(piece)
                    lines, last = lines + piece.count(b"\n"), piece[-1:]
                    chars[part] += len(piece.translate(None, CONTINUATION))

    parts = stream_rows(sorted_outputs(pieces), "doc_id BIGINT, copy_of BIGINT, part INT, place INT, form STRING, piece BINARY", back)
    # The rows of a document still stand in one partition, so sorting them again moves none.
    return stream_rows(parts.sortWithinPartitions("doc_id", "copy_of", "part", "place"),
                       "doc_id BIGINT, n_lines BIGINT, form STRING, prefix_chars BIGINT, middle_chars BIGINT, "
                       "output_sha256 STRING, restored_sha256 STRING", digest)
