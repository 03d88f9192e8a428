"""Reproducible sampling, splitting and class balancing keyed by row ids.

Every decision is a function of the row key (see ``functions.keyed``), so
results do not depend on partitioning, row order or task retries, and the
copies of a post always land on the same side of a split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions.keyed import keyed_uniform, poisson_count


def sample_fraction(df: DataFrame, key: str, f: float = 0.7, seed: int = 100, tag: str = "sample") -> DataFrame:
    """Rows whose keyed uniform is below ``f``."""
    return df.where(keyed_uniform(key, tag, seed) < F.lit(f))


def poisson_copies(df: DataFrame, key: str, mean: float, seed: int = 100, tag: str = "poisson",
                   copy_col: str = "copy") -> DataFrame:
    """Each row k times (k ~ Poisson(mean), keyed), numbered 1..k; k = 0 drops it."""
    k = poisson_count(keyed_uniform(key, tag, seed), mean)
    return (
        df.withColumn("_k", k)
        .where(F.col("_k") >= 1)
        .withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col("_k"))))
        .drop("_k")
    )


def sample_n(df: DataFrame, key: str, n: int = 5000, seed: int = 100, tag: str = "pick") -> DataFrame:
    """The ``n`` rows with the smallest keyed uniform, ties by key.

    Planned as a distributed top-k (``TakeOrderedAndProject``); the bound is
    the requested sample size.
    """
    u = keyed_uniform(key, tag, seed)
    return df.withColumn("_u", u).orderBy(F.col("_u"), F.col(key)).limit(n).drop("_u")


def split_side(key: str, w: float = 0.7, seed: int = 100, tag: str = "split"):
    """Column: 'train' when the keyed uniform is below ``w``, else 'test'."""
    return F.when(keyed_uniform(key, tag, seed) < F.lit(w), F.lit("train")).otherwise(F.lit("test"))


def class_counts(df: DataFrame, class_col: str = "class") -> dict:
    """Rows per class value (null included); one small aggregate."""
    return {r[class_col]: r["n"] for r in df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n")).collect()}


def balance_classes(df: DataFrame, key: str, class_col: str = "class", seed: int = 100,
                    tag: str = "balance", copy_col: str = "copy", rate: str | float = "share",
                    replace: bool = True) -> DataFrame:
    """Keep every minority row once; resample the majority.

    The minority class is the one with fewer rows (ties: class 1).  Each
    majority row is drawn at ``rate``: ``"share"`` is minority rows / all
    rows (rows without a class included), ``"equal"`` is minority / majority
    (classes of about equal size), or a number.  With ``replace`` a row
    appears Poisson(rate) times (copies numbered from 1); without, it is kept
    once with probability ``rate``.  Rows without a class are not returned.
    Fails when fewer than two classes are present.
    """
    counts = class_counts(df, class_col)
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if n0 == 0 or n1 == 0:
        raise ValueError(f"balancing needs both classes; found {n0} rows of class 0 and {n1} of class 1")
    minority = 1 if n1 <= n0 else 0
    if rate == "share":
        f = min(n0, n1) / sum(counts.values())
    elif rate == "equal":
        f = min(n0, n1) / max(n0, n1)
    else:
        f = float(rate)
    drawn = keyed_uniform(key, tag, seed)
    copies = poisson_count(drawn, f) if replace else (drawn < F.lit(f)).cast("int")
    return (
        df.where(F.col(class_col).isin(0, 1))
        .withColumn("_k", F.when(F.col(class_col) == minority, F.lit(1)).otherwise(copies))
        .where(F.col("_k") >= 1)
        .withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col("_k"))))
        .drop("_k")
    )


def stack_batches(first: DataFrame, *others: DataFrame) -> DataFrame:
    """All rows of every batch in one table; columns are matched by name, and repeated rows stay."""
    for batch in others:
        first = first.unionByName(batch)
    return first
