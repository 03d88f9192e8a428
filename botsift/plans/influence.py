"""Attention that accounts gain by being retweeted, and how much of it comes from bots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators.graph import settled_flow
from botsift.operators.spread import retweeted_posts
from botsift.plans.common import posts, tweets, users
from botsift.sources.tables import kept, read_table


def retweet_shares(spark: SparkSession, base: str) -> DataFrame:
    """(``a``, ``b``, ``share``): which share of its retweets account ``a`` gives to posts of ``b``.

    A retweet of a retweet counts for the post behind it.  Retweets that lead
    to no post, and those of own posts, are left out.
    """
    found = retweeted_posts(read_table(spark, base, "retweets"), tweets(spark, base)).select("tweet_id", F.col("user_id").alias("a"))
    authors = posts(spark, base, "user_id").select("tweet_id", F.col("user_id").alias("b"))
    pairs = kept(found.join(authors, "tweet_id").where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    given = pairs.groupBy("a").agg(F.sum("n").alias("given"))
    return pairs.join(given, "a").select("a", "b", (F.col("n") / F.col("given")).alias("share"))


def bot_influence_job(spark: SparkSession, base: str, damping: float = 0.85, error: float = 1e-6) -> DataFrame:
    """Influence of every account that retweets or is retweeted.

    Each account has attention of 1, and passes ``damping`` times all that it
    gets on to those it retweets.  ``retweeters`` counts the accounts that
    retweeted it; ``influence`` is its attention; ``from_bots`` is the part
    that began at accounts labelled as bots.
    """
    links = kept(retweet_shares(spark, base))
    bots = users(spark, base).where("label = 1").select(F.col("user_id").alias("node"), F.lit(1.0).alias("from_bots"))
    retweeters = links.groupBy(F.col("b").alias("node")).agg(F.count(F.lit(1)).alias("retweeters"))
    nodes = kept(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(bots, "node", "left").join(retweeters, "node", "left")
                 .select("node", F.lit(1.0).alias("influence"), F.coalesce("from_bots", F.lit(0.0)).alias("from_bots"),
                         F.coalesce("retweeters", F.lit(0)).alias("retweeters")))
    flow = settled_flow(links, nodes.select("node", "influence", "from_bots"), damping, error)
    return nodes.select("node", "retweeters").join(flow, "node").select(F.col("node").alias("user_id"), "retweeters", "influence", "from_bots")
