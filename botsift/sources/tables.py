"""Locating the input tables and the shared working folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

TWEET_COLUMNS = [
    "tweet_id", "user_id", "text", "label", "lang", "source", "created_at", "ingested_at",
    "retweet_count", "favorite_count", "reply_count", "in_reply_to_user_id",
]

TWEETS_DDL = (
    "tweet_id BIGINT, user_id BIGINT, text STRING, label STRING, lang STRING, source STRING, "
    "created_at TIMESTAMP, ingested_at TIMESTAMP, retweet_count INT, favorite_count INT, "
    "reply_count INT, in_reply_to_user_id BIGINT"
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, models and streaming checkpoints there, so
    that every executor can reach them and they survive a lost executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            d = None
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return d.rstrip("/")


def job_dir(spark: SparkSession, job: str, base: str) -> str:
    """A stable folder under the shared folder for ``job`` over the tables at ``base``.

    Re-running the job over the same tables replaces what it wrote there.
    """
    return f"{shared_dir(spark)}/botsift/{job}/{hashlib.sha1(base.encode()).hexdigest()[:12]}"


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder below the shared folder and read back.

    Later steps then start from the written rows, also after an executor is lost.
    """
    path = f"{shared_dir(df.sparkSession)}/botsift/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
