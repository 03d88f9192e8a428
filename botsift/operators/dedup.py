"""Reducing collected rows to one row per key.

Posts are collected more than once: exact repeats, and re-collections of the
same post with a later ``ingested_at``.  The window below is planned by Spark
with a partial ``WindowGroupLimit`` before the shuffle, so repeats are dropped
map-side and only one row per key and input partition crosses the network.
The output is hash-partitioned by the key, which later per-post aggregations
(``groupBy(key, term)``) reuse without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str = "tweet_id", order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_rows(df: DataFrame, key: str = "tweet_id", order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the least ``order`` value."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
