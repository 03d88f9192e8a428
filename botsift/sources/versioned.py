"""A keyed Parquet table replaced atomically, version by version.

Rows are laid out in blocks of the key (``key div block size``); post ids
grow with time, so a batch of new or re-collected posts touches few blocks.
The block size follows from how densely the first rows fill their key range
and is stored with the table.  Each merge writes the touched blocks to a fresh
data folder, then commits a new version: a small manifest table
``<root>/v=<n>`` listing, per block, the folder holding its rows.  Spark's job
commit leaves ``_SUCCESS`` only when every task has finished, and readers take
the highest committed manifest, so a merge that stops part-way is never seen:
the table is the old or the new version, never a mix.  Merges are idempotent,
so re-applying a batch yields the same rows.

Old versions and unreferenced data folders are kept; removing them is left
to the table's owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators.dedup import first_rows, latest_rows

#: Rows that a block should hold, and the least number of blocks that the first rows are spread over.
ROWS_PER_BLOCK = 1_000_000
FIRST_BLOCKS = 32
_MANIFEST_DDL = "block bigint, path string, size bigint"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    p, fs = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []


def all_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name[2:]) for name in folders(spark, root) if name.startswith("v=") and name[2:].isdigit())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose manifest has committed."""
    jvm = spark.sparkContext._jvm
    _, fs = _fs(spark, root)
    return [v for v in all_versions(spark, root)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/v={v:08d}/_SUCCESS"))]


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the current manifest, or None for an empty table."""
    v = committed_versions(spark, root)
    return f"{root}/v={v[-1]:08d}" if v else None


def _manifest_rows(spark: SparkSession, root: str) -> list:
    path = current_path(spark, root)
    # one row per block of the key range: table metadata, not table rows
    return [] if path is None else spark.read.schema(_MANIFEST_DDL).parquet(path).collect()


def manifest(spark: SparkSession, root: str) -> dict[int, str]:
    """Block number -> data folder of the current version."""
    return {r["block"]: r["path"] for r in _manifest_rows(spark, root)}


def block_size(spark: SparkSession, root: str) -> int | None:
    """Key values per block of the table, or None before its first rows."""
    return next((r["size"] for r in _manifest_rows(spark, root)), None)


def read_current(spark: SparkSession, root: str, schema=None, blocks: list[int] | None = None) -> DataFrame | None:
    """The current version, or those of its ``blocks`` that exist; None without rows."""
    paths = [p for b, p in sorted(manifest(spark, root).items()) if blocks is None or b in set(blocks)]
    if not paths:
        return None
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(*paths)


def block_of(key: str, size: int) -> Column:
    return F.floor(F.col(key) / F.lit(size)).cast("bigint")


def fitting_block_size(df: DataFrame, key: str) -> int:
    """Key values that about ``ROWS_PER_BLOCK`` rows span, or fewer while ``df`` would fill few blocks.

    A stream that starts with few rows should be given a block size instead.
    """
    low, high, rows = df.agg(F.min(key), F.max(key), F.count(key)).first()
    if not rows:
        return 1 << 48
    return max(1, (high - low + 1) * min(ROWS_PER_BLOCK, -(-rows // FIRST_BLOCKS)) // rows)


def _commit(spark: SparkSession, root: str, blocks: dict[int, str], size: int | None) -> None:
    nxt = max(all_versions(spark, root), default=0) + 1
    rows = [(b, p, size) for b, p in sorted(blocks.items())]
    spark.createDataFrame(rows, _MANIFEST_DDL).coalesce(1).write.mode("overwrite").parquet(f"{root}/v={nxt:08d}")


def _write_blocks(df: DataFrame, root: str, block: str) -> dict[int, str]:
    """Write ``df`` split by its column ``block`` into a fresh data folder; returns block -> folder."""
    folder = f"{root}/data/{uuid.uuid4().hex}"
    # One task writes a whole block, so a block is one file.
    df.repartition(block).write.partitionBy(block).parquet(folder)
    return {int(name.split("=")[1]): f"{folder}/{name}" for name in folders(df.sparkSession, folder) if name.startswith(f"{block}=")}


def write_version(spark: SparkSession, root: str, df: DataFrame, key: str = "tweet_id", size: int | None = None) -> str:
    """Replace the whole table with ``df`` as the next version."""
    size = size or fitting_block_size(df, key)
    _commit(spark, root, _write_blocks(df.withColumn("_block", block_of(key, size)), root, "_block"), size)
    return current_path(spark, root)


def replace_blocks(spark: SparkSession, root: str, df: DataFrame, blocks: list[int], block_col: str, size: int | None = None) -> None:
    """Replace the rows of ``blocks`` with ``df`` (whose ``block_col`` holds the
    block number) and commit; other blocks keep their folders.  ``size`` is
    stored as the table's block size."""
    stay = {b: p for b, p in manifest(spark, root).items() if b not in set(blocks)}
    _commit(spark, root, stay | _write_blocks(df, root, block_col), size)


def merge_keyed(spark: SparkSession, root: str, batch: DataFrame, key: str = "tweet_id",
                order: str = "ingested_at", newest: bool = True, size: int | None = None) -> DataFrame:
    """Merge ``batch`` into the table at ``root``: per key, the row with the
    greatest (or least) ``order`` wins; new keys are inserted, none deleted.

    Only the blocks the batch touches are read and rewritten.  ``size`` sets
    the block size of a new table.  Returns the new committed version.
    Idempotent: merging the same batch again gives the same rows.
    """
    merge_blocks(spark, root, batch, key, order, newest, size)
    current = read_current(spark, root, batch.schema)
    return spark.createDataFrame([], batch.schema) if current is None else current


def merge_blocks(spark: SparkSession, root: str, batch: DataFrame, key: str = "tweet_id", order: str = "ingested_at",
                 newest: bool = True, size: int | None = None) -> tuple[dict[int, str], int]:
    """Merge as ``merge_keyed``; returns the folder of every block that the batch touched, and the block size."""
    rows = _manifest_rows(spark, root)
    size = next((r["size"] for r in rows), None) or size or fitting_block_size(batch, key)
    touched = set(touched_blocks(batch, key, size))
    stored = [r["path"] for r in rows if r["block"] in touched]
    merged = spark.read.schema(batch.schema).parquet(*stored).unionByName(batch) if stored else batch
    merged = (latest_rows if newest else first_rows)(merged, key, order)
    written = _write_blocks(merged.withColumn("_block", block_of(key, size)), root, "_block")
    _commit(spark, root, {r["block"]: r["path"] for r in rows} | written, size)
    return written, size


def touched_blocks(batch: DataFrame, key: str, size: int) -> list[int]:
    """Numbers of the blocks that hold keys of ``batch``."""
    return [r[0] for r in batch.select(block_of(key, size)).distinct().collect()]
