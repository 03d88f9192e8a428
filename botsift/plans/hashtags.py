"""Hashtags that accounts push together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions.text import hashtags
from botsift.operators.itemsets import closed_sets
from botsift.plans import duck as _d
from botsift.plans.common import posts, users


def hashtag_campaigns(spark: SparkSession, base: str, least_accounts: int = 2, least_share: float = 0.001) -> DataFrame:
    """Sets of hashtags that many accounts use in single posts, and the bots among these accounts.

    Only closed sets are given: any further hashtag would lose a post.
    """
    tagged = posts(spark, base, "text", "user_id").select("user_id", F.array_sort(hashtags("text")).alias("items")).where(F.size("items") > 0)
    bots = users(spark, base).where("label = 1").select("user_id", F.lit(1).alias("bot"))
    uses = tagged.join(bots, "user_id", "left").select("user_id", F.coalesce("bot", F.lit(0)).cast("bigint").alias("bot"), "items")
    return closed_sets(uses, least_accounts, least_share).select(
        F.array_join("items", " ").alias("hashtags"), "accounts", F.col("uses").alias("posts"), "bot_accounts")


# Reference SQL (DuckDB) ---------------------------------------------------------

HASHTAG_CAMPAIGNS_SQL = f"""
WITH p AS (SELECT tweet_id, user_id, list_sort(list_distinct(list_transform(
             regexp_extract_all(text, '#([\\pL\\p{{Nd}}_]+)', 1), lambda x: {_d.lower_full('x')}))) AS tags FROM {_d.LATEST} WHERE text IS NOT NULL),
s AS (SELECT tweet_id, user_id, list_filter(tags, lambda x, i: mask & (1 << (i - 1)) > 0) AS tags
      FROM (SELECT *, unnest(range(1, 1 << len(tags))) AS mask FROM p)),
c AS (SELECT tags, count(DISTINCT user_id) AS accounts, count(*) AS posts,
             count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM users WHERE label = 1)) AS bot_accounts
      FROM s GROUP BY tags),
wider AS (SELECT list_filter(tags, lambda x: x <> gone) AS tags, max(posts) AS posts
          FROM (SELECT tags, posts, unnest(tags) AS gone FROM c) GROUP BY 1)
SELECT array_to_string(c.tags, ' ') AS hashtags, accounts, c.posts, bot_accounts
FROM c LEFT JOIN wider ON c.tags = wider.tags AND c.posts = wider.posts
WHERE len(c.tags) > 1 AND wider.tags IS NULL AND accounts >= 2
  AND accounts * 1000 >= (SELECT count(DISTINCT user_id) FROM p WHERE len(tags) > 0)
"""
