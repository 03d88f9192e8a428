"""Helpers shared by the text operators: per-row kernels and byte-level words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Maps A-Z to a-z and every ASCII character that is neither a letter nor a digit to a space.
#: Bytes of characters beyond ASCII stay, so they belong to words.
ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words of UTF-8 ``text``, cut at ASCII punctuation, white space and controls."""
    return text.translate(ALPHANUMERIC).split()


def with_columns(df: DataFrame, columns: str, kernel: Callable[..., list], *using: str) -> DataFrame:
    """Append ``columns`` (DDL), which ``kernel`` computes for the rows of one Arrow batch.

    ``kernel`` gets a list per column named in ``using`` (text as UTF-8 bytes,
    null as None) and returns one list or Arrow array per new column.  A column
    of ``df`` with the name of a new one is replaced.
    """
    new = StructType.fromDDL(columns)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    schema = StructType(kept + list(new))
    needs = [c for c in using if c.lower() in taken]
    if needs:
        raise ValueError(f"columns {needs} are both read and written")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in batches:
            made = kernel(*(as_lists(batch.column(c)) for c in using))
            values = [batch.column(f.name) for f in kept] + list(made)
            yield pa.RecordBatch.from_arrays(
                [v.cast(f.type) if isinstance(v, pa.Array) else pa.array(v, f.type)
                 for v, f in zip(values, target, strict=True)], schema=target)

    return df.mapInArrow(run, schema)


def as_lists(column: pa.Array) -> list:
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.large_binary())
    return column.to_pylist()


def stream_rows(df: DataFrame, columns: str, run: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Rows (``columns``, DDL) that ``run`` makes of the rows of each partition, read and written in order.

    Rows are tuples, with text as UTF-8 bytes.  Only what ``run`` holds and
    about 1,000 rows stay in memory.
    """
    schema = StructType.fromDDL(columns)

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        made = run(row for b in batches for row in zip(*map(as_lists, b.columns), strict=True))
        while rows := list(islice(made, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows, strict=True), target, strict=True)], schema=target)

    return df.mapInArrow(batches_of, schema)
