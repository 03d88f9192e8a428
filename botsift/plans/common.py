"""Shared first steps of the plans: the latest version of every post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions.labels import post_class
from botsift.operators.dedup import latest_rows
from botsift.operators.stopwords import StopList
from botsift.sources.tables import read_table


def tweets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tweets")


def users(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "users")


def posts(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """One row per tweet_id: its newest collection.

    Only ``columns`` (plus the key and ``ingested_at``) are read when given,
    so the Parquet scan is pruned.
    """
    t = tweets(spark, base)
    if columns:
        keep = list(dict.fromkeys(["tweet_id", "ingested_at", *columns]))
        t = t.select(*keep)
    return latest_rows(t, "tweet_id", "ingested_at")


def classed_posts(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Latest posts with ``class`` (0, 1 or null) from the raw label."""
    return posts(spark, base, "label", *columns).withColumn("class", post_class("label"))


def stop_list(spark: SparkSession, base: str) -> StopList:
    return StopList(read_table(spark, base, "stop_words"))


def share_of_total(df: DataFrame, count_col: str, name: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` over the whole (already aggregated) table."""
    total = df.select(F.sum(count_col)).scalar()
    return df.withColumn(name, (F.col(count_col) / total).cast("double"))
