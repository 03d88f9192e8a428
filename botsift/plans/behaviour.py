"""Accounts run by one program, seen by the order of what they do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators.behaviour import shared_stretches
from botsift.plans import duck as _d
from botsift.plans.common import posts
from botsift.sources.tables import read_table


def account_actions(spark: SparkSession, base: str) -> DataFrame:
    """Every dated post (A, or C if it replies) and retweet (R) of each account."""
    written = posts(spark, base, "user_id", "created_at", "in_reply_to_user_id").where("created_at IS NOT NULL").select(
        "user_id", F.col("created_at").alias("at"), F.col("tweet_id").alias("id"),
        F.when(F.col("in_reply_to_user_id").isNull(), "A").otherwise("C").alias("letter"))
    passed_on = read_table(spark, base, "retweets").where("retweeted_at IS NOT NULL").dropDuplicates(["retweet_id"]).select(
        "user_id", F.col("retweeted_at").alias("at"), F.col("retweet_id").alias("id"), F.lit("R").alias("letter"))
    return written.unionByName(passed_on)


def shared_behaviour_job(spark: SparkSession, base: str) -> DataFrame:
    """How long each account posts, replies and retweets in the same order as another one, and which one."""
    return shared_stretches(account_actions(spark, base))


# Reference SQL (DuckDB) ---------------------------------------------------------

SHARED_BEHAVIOUR_JOB_SQL = f"""
WITH acts AS (
  SELECT user_id, created_at AS moment, tweet_id AS id, CASE WHEN in_reply_to_user_id IS NULL THEN 'A' ELSE 'C' END AS letter
  FROM {_d.LATEST} WHERE created_at IS NOT NULL
  UNION ALL SELECT user_id, retweeted_at, retweet_id, 'R' FROM (SELECT DISTINCT * FROM retweets) WHERE retweeted_at IS NOT NULL),
s AS (SELECT user_id, string_agg(letter, '' ORDER BY moment, id, letter) AS seq FROM acts GROUP BY user_id),
-- No stretch is longer than the second longest sequence.
top AS (SELECT length(seq) AS most FROM s ORDER BY 1 DESC LIMIT 1 OFFSET 1),
w AS (SELECT DISTINCT user_id, substr(seq, start, len) AS stretch
      FROM (SELECT user_id, seq, start, unnest(range(1, least(length(seq) - start + 1, (SELECT most FROM top)) + 1)) AS len
            FROM (SELECT user_id, seq, unnest(range(1, length(seq) + 1)) AS start FROM s))),
g AS (SELECT stretch, min(user_id) AS a, max(user_id) AS b FROM w GROUP BY stretch HAVING min(user_id) <> max(user_id)),
best AS (SELECT w.user_id, max(length(stretch)) AS shared FROM w JOIN g USING (stretch) GROUP BY 1),
own AS (SELECT w.user_id, w.stretch FROM w JOIN best ON w.user_id = best.user_id AND length(w.stretch) = shared),
twin AS (SELECT own.user_id, min(w.user_id) AS twin FROM own JOIN w ON own.stretch = w.stretch AND own.user_id <> w.user_id GROUP BY 1)
SELECT s.user_id, length(seq) AS actions, coalesce(shared, 0) AS shared, twin
FROM s LEFT JOIN best USING (user_id) LEFT JOIN twin USING (user_id)
"""
