"""Reports on retweets: how posts spread and which accounts spread them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators import spread
from botsift.plans.common import tweets, users
from botsift.sources.tables import job_dir, kept, read_table


def retweet_cascades(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One row per retweeted post: retweets, accounts, bots among them, depth and time span.

    ``out/coverage`` holds the number of distinct retweets and of those that
    lead to no post (deleted or unknown sources, loops).
    """
    target = out or job_dir(spark, "retweet_cascades", base)
    rows = read_table(spark, base, "retweets")
    found = kept(spread.retweeted_posts(rows, tweets(spark, base)))
    reached = found.agg(F.count(F.lit(1)).alias("reached"))
    (rows.select("retweet_id").distinct().agg(F.count(F.lit(1)).alias("retweets")).join(reached)
     .select("retweets", (F.col("retweets") - F.col("reached")).alias("without_post"))
     .write.mode("overwrite").parquet(f"{target}/coverage"))
    return spread.cascades(found, users(spark, base).where("label = 1"))


def amplifier_rings(spark: SparkSession, base: str, seconds: int = 60, least_posts: int = 5) -> DataFrame:
    """Accounts that repeatedly retweet the same posts almost at once, grouped into rings."""
    found = kept(spread.retweeted_posts(read_table(spark, base, "retweets"), tweets(spark, base)))
    return spread.rings(spread.partners(found, seconds, least_posts))


# Reference SQL (DuckDB) ---------------------------------------------------------

_FOUND = """
r AS (SELECT DISTINCT retweet_id, source_id, user_id, retweeted_at FROM retweets),
found AS (SELECT r.*, source_id AS tweet_id, 1 AS depth FROM r WHERE source_id IN (SELECT tweet_id FROM tweets)
          UNION ALL
          SELECT r.*, found.tweet_id, found.depth + 1 FROM found JOIN r ON r.source_id = found.retweet_id
          WHERE r.source_id NOT IN (SELECT tweet_id FROM tweets))"""

RETWEET_CASCADES_SQL = f"""
WITH RECURSIVE {_FOUND}
SELECT tweet_id, count(*) AS retweets, count(DISTINCT user_id) AS accounts,
       count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM users WHERE label = 1)) AS bot_accounts,
       max(depth) AS depth, min(retweeted_at) AS first_retweet, max(retweeted_at) AS last_retweet
FROM found GROUP BY tweet_id
"""

AMPLIFIER_RINGS_SQL = f"""
WITH RECURSIVE {_FOUND},
pairs AS (SELECT x.user_id AS a, y.user_id AS b FROM found x JOIN found y
          ON x.tweet_id = y.tweet_id AND x.user_id <> y.user_id
             AND abs(epoch_us(x.retweeted_at) - epoch_us(y.retweeted_at)) <= 60000000
          GROUP BY ALL HAVING count(DISTINCT x.tweet_id) >= 5),
reach AS (SELECT a, b FROM pairs UNION SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a)
SELECT a AS user_id, min(b) AS ring_id, count(*) AS ring_accounts,
       (SELECT count(*) FROM pairs WHERE pairs.a = reach.a) AS partners
FROM reach GROUP BY a
"""
