"""Jobs that write files: CSV export of posts and the cleaned Italian posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsift.functions import text as tx
from botsift.plans import duck as _d
from botsift.plans.common import posts, tweets
from botsift.sources import csv
from botsift.sources.tables import job_dir



SINK_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("text", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("lang", T.StringType()),
])


def export_posts_csv(df: DataFrame, path: str) -> None:
    """Write posts as a folder of headered CSV files that read back without loss."""
    csv.write_csv(df, path)


def csv_sink(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All collected rows written as CSV, then read back under their schema."""
    target = out or job_dir(spark, "csv_sink", base) + "/csv"
    rows = tweets(spark, base).select(*SINK_SCHEMA.fieldNames())
    export_posts_csv(rows, target)
    return csv.read_csv(spark, target, SINK_SCHEMA)


EXPORT_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()), T.StructField("totalwords", T.IntegerType()),
    T.StructField("hashtags", T.IntegerType()), T.StructField("attention", T.IntegerType()),
])


def clean_posts(p: DataFrame) -> DataFrame:
    """Counts taken on the raw text, then the cleaned, lower-cased text."""
    return p.select(
        "tweet_id", tx.clean_text("text").alias("text"), "label",
        tx.word_count("text").alias("totalwords"),
        tx.char_count("text", "#").alias("hashtags"),
        tx.char_count("text", "@").alias("attention"))


def clean_tweets_export(spark: SparkSession, base: str, lang: str = "it", out: str | None = None) -> DataFrame:
    """Cleaned posts of one language with word, '#' and '@' counts, exported as
    headered CSV (no index column, spaces kept) and read back."""
    target = out or job_dir(spark, f"clean_tweets_export_{lang}", base) + "/csv"
    p = posts(spark, base, "text", "label", "lang").where(F.col("lang") == lang)
    csv.write_csv(clean_posts(p), target)
    return csv.read_csv(spark, target, EXPORT_SCHEMA)


# Reference SQL (DuckDB) ---------------------------------------------------------

CSV_SINK_SQL = "SELECT tweet_id, user_id, text, label, lang FROM tweets"

CLEAN_TWEETS_EXPORT_SQL = f"""
SELECT tweet_id, {_d.clean('text')} AS text, label, CAST({_d.word_count()} AS INT) AS totalwords,
       CAST({_d.char_count('text', '#')} AS INT) AS hashtags, CAST({_d.char_count('text', '@')} AS INT) AS attention
FROM {_d.LATEST} WHERE lang = 'it'
"""
