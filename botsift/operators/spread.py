"""How posts spread: the post behind each retweet, cascades, and accounts that retweet together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.operators.graph import connected
from botsift.sources.tables import kept


def retweeted_posts(retweets: DataFrame, tweets: DataFrame) -> DataFrame:
    """(retweet_id, user_id, retweeted_at, tweet_id, depth) for every retweet that leads to a post.

    A retweet names a post or an earlier retweet; ``depth`` counts the retweets
    on the way to the post, the row's own included.  Chains that end in null, in
    an unknown id or in a loop lead to no post.  Each round doubles the steps
    that a row has taken, so rounds grow with the logarithm of the longest chain.
    """
    rows = retweets.select("retweet_id", "source_id", "user_id", "retweeted_at").dropDuplicates(["retweet_id"])
    posts = tweets.select("tweet_id").distinct()
    rows = kept(rows.join(posts, F.col("source_id") == F.col("tweet_id"), "left"))
    direct = rows.where("tweet_id IS NOT NULL").withColumn("depth", F.lit(1))

    solved = direct.select("retweet_id", "tweet_id", "depth")
    later = None
    unsolved = rows.where("tweet_id IS NULL AND source_id IS NOT NULL").select(
        "retweet_id", F.col("source_id").alias("at"), F.lit(1).alias("depth"))
    while True:
        steps = solved.select(F.col("retweet_id").alias("at"), "tweet_id", F.lit(None).cast("bigint").alias("next"),
                              F.col("depth").alias("more")).unionByName(
            unsolved.select(F.col("retweet_id").alias("at"), F.lit(None).cast("bigint").alias("tweet_id"),
                            F.col("at").alias("next"), F.col("depth").alias("more")))
        moved = kept(unsolved.join(steps, "at").select(
            "retweet_id", "tweet_id", F.col("next").alias("at"), (F.col("depth") + F.col("more")).alias("depth")))
        found = moved.where("tweet_id IS NOT NULL").select("retweet_id", "tweet_id", "depth")
        # Every chain that leads to a post passes one that is solved in each round: without any, the rest are loops.
        if found.isEmpty():
            break
        later = found if later is None else later.unionByName(found)
        solved = solved.unionByName(found)
        unsolved = moved.where("tweet_id IS NULL").select("retweet_id", "at", "depth")

    columns = ["retweet_id", "user_id", "retweeted_at", "tweet_id", "depth"]
    if later is None:
        return direct.select(columns)
    passed_on = rows.where("tweet_id IS NULL").drop("tweet_id").join(later, "retweet_id")
    return direct.select(columns).unionByName(passed_on.select(columns))


def cascades(spread: DataFrame, bots: DataFrame) -> DataFrame:
    """Size, accounts, bot accounts, depth and time span of the retweets of each post.

    ``spread`` comes from ``retweeted_posts``; ``bots`` has the ``user_id`` of
    every bot.  Rows are summed per post and account first, so a post that very
    many pass on needs no set of all its accounts.
    """
    accounts = spread.groupBy("tweet_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("depth").alias("depth"),
        F.min("retweeted_at").alias("first"), F.max("retweeted_at").alias("last"))
    marked = accounts.join(bots.select("user_id", F.lit(1).alias("bot")).distinct(), "user_id", "left")
    return marked.groupBy("tweet_id").agg(
        F.sum("n").alias("retweets"), F.count(F.lit(1)).alias("accounts"), F.count("bot").alias("bot_accounts"),
        F.max("depth").alias("depth"), F.min("first").alias("first_retweet"), F.max("last").alias("last_retweet"))


def partners(spread: DataFrame, seconds: int = 60, least_posts: int = 5) -> DataFrame:
    """Pairs of accounts (``a`` < ``b``) that retweeted at least ``least_posts`` posts within ``seconds`` of each other.

    Pairs are looked for on each account's rarer posts only: of the posts that
    two partners share, the rarest has ``least_posts - 1`` more popular ones
    beside it, so it is never among the ``least_posts - 1`` most popular posts
    of either.  The posts that everybody passes on thus never pair their
    readers.  Each pair found is then checked on all posts of both.
    """
    span = seconds * 1_000_000
    at = F.unix_micros("retweeted_at")
    events = spread.where("retweeted_at IS NOT NULL").select("tweet_id", "user_id", at.alias("at")).distinct()
    seen = events.select("user_id", "tweet_id").distinct()
    active = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= least_posts)
    events = kept(events.join(active, "user_id"))
    seen = events.select("user_id", "tweet_id").distinct()

    popular = seen.join(seen.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("readers")), "tweet_id")
    order = Window.partitionBy("user_id").orderBy(F.desc("readers"), "tweet_id")
    top = popular.withColumn("place", F.row_number().over(order)).where(F.col("place") < least_posts).select("user_id", "tweet_id")
    rare = kept(events.join(top, ["user_id", "tweet_id"], "left_anti").withColumn("slot", F.floor(F.col("at") / span)))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.withColumnsRenamed({"user_id": name, "at": f"{name}_at", "posts": f"{name}_posts"})

    near = F.abs(F.col("a_at") - F.col("b_at")) <= span
    slots = F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1))
    found = side(rare.withColumn("slot", slots), "a").join(side(rare, "b"), ["tweet_id", "slot"]).where((F.col("a") < F.col("b")) & near)
    # Check from the account with fewer posts, so that a very busy one is not read once per partner.
    a_first = F.col("a_posts") <= F.col("b_posts")
    pairs = found.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("b")).distinct()
    shared = (pairs.join(side(events, "a").drop("a_posts"), "a").join(side(events, "b").drop("b_posts"), ["b", "tweet_id"])
              .where(near).select("a", "b", "tweet_id").distinct())
    return (shared.groupBy("a", "b").agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= least_posts)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def rings(pairs: DataFrame) -> DataFrame:
    """The ring of each account in ``pairs``: all accounts that are partners directly or over others."""
    pairs = kept(pairs)
    own = pairs.union(pairs.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("partners"))
    names = connected(pairs)
    sizes = names.groupBy("component").agg(F.min("node").alias("ring_id"), F.count(F.lit(1)).alias("ring_accounts"))
    return names.join(sizes, "component").join(own, "node").select(
        F.col("node").alias("user_id"), "ring_id", "ring_accounts", "partners")
