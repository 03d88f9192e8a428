"""Reports on the post table: deduplication, labels, missing values, sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.functions.labels import label_as_int, post_class
from botsift.functions.profiles import date_utc
from botsift.operators import sampling
from botsift.plans import duck as _d
from botsift.plans.common import classed_posts, posts, share_of_total, tweets, users
from botsift.sources.tables import TWEET_COLUMNS


def latest_tweets(spark: SparkSession, base: str) -> DataFrame:
    """One row per post: its newest collection, all columns unchanged."""
    return posts(spark, base).select(*TWEET_COLUMNS)


def first_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` posts with the smallest ids, for a quick, repeatable look."""
    top = posts(spark, base, "text", "label").orderBy("tweet_id").limit(n)
    w = Window.orderBy("tweet_id")  # at most n rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tweet_id", "text", "label")


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Posts per class (null = no usable label) and each class's share."""
    g = classed_posts(spark, base).groupBy("class").agg(F.count(F.lit(1)).alias("posts"))
    return share_of_total(g, "posts").select("class", "posts", "share")


def cast_label(spark: SparkSession, base: str) -> DataFrame:
    """How each distinct raw label value is read as an integer, with row counts."""
    g = tweets(spark, base).groupBy(F.col("label").alias("label_raw")).agg(F.count(F.lit(1)).alias("rows"))
    return g.select("label_raw", label_as_int("label_raw").alias("label_int"), "rows")


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column over all collected rows, in one pass."""
    t = tweets(spark, base)
    cols = t.columns
    wide = t.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
                 F.count(F.lit(1)).alias("rows"))
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                              F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)])
    return wide.select(F.inline(rows), "rows").select("position", "column_name", "nulls", "rows")


def null_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Rows per combination of null columns (names joined by ',')."""
    t = tweets(spark, base)
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in t.columns])
    return t.groupBy(names.alias("null_columns")).agg(F.count(F.lit(1)).alias("rows"))


def hot_accounts(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with most posts and their share of all posts.

    Counting per account uses partial aggregation, so an account holding a
    large part of all posts is pre-summed in every task before the shuffle.
    """
    per_user = posts(spark, base, "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    total = per_user.select(F.sum("posts")).scalar()
    top = per_user.orderBy(F.col("posts").desc(), F.col("user_id")).limit(k)
    w = Window.orderBy(F.col("posts").desc(), F.col("user_id"))  # at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "posts",
                      (F.col("posts") / total).cast("double").alias("share"))


def filter_by_label(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    """Posts of class ``k``; unusable labels belong to no class."""
    p = posts(spark, base, "user_id", "text", "lang", "label")
    return p.where(post_class("label") == k).select("tweet_id", "user_id", "text", "lang")


def filter_language(spark: SparkSession, base: str, code: str = "it") -> DataFrame:
    """Posts whose language code equals ``code`` exactly."""
    p = posts(spark, base, "user_id", "text", "label", "lang")
    return p.where(F.col("lang") == code).select("tweet_id", "user_id", "text", "label")


def drop_nulls(spark: SparkSession, base: str, columns: Sequence[str] = ("text", "label")) -> DataFrame:
    """All collected rows that have a value in every chosen column."""
    t = tweets(spark, base)
    return t.na.drop(how="any", subset=list(columns)).select("tweet_id", "user_id", "text", "label", "lang")


def language_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Posts per language within each class and their share of the class."""
    g = (classed_posts(spark, base, "lang").where(F.col("class").isNotNull())
         .groupBy("class", "lang").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("class")  # over (class, lang) groups only
    return g.select("class", "lang", "posts", (F.col("posts") / F.sum("posts").over(w)).cast("double").alias("share"))


def account_post_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per author: posts, their label mix, first and last post, and the profile label.

    Posts are summed per account before the join, so a very active account
    becomes one row and the join with profiles is one-to-one.
    """
    p = classed_posts(spark, base, "user_id", "created_at")
    per_user = p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("class") == 1).alias("bot_posts"),
        F.count_if(F.col("class") == 0).alias("genuine_posts"),
        F.count_if(F.col("class").isNull()).alias("unlabelled_posts"),
        F.min("created_at").alias("first_post"),
        F.max("created_at").alias("last_post"),
    )
    profile = users(spark, base).select("user_id", F.col("label").alias("profile_label"))
    return per_user.join(profile, "user_id", "left").select(
        "user_id", "posts", "bot_posts", "genuine_posts", "unlabelled_posts", "first_post", "last_post",
        F.col("profile_label").cast("int"))


def approx_daily_authors(spark: SparkSession, base: str, lg_k: int = 16) -> DataFrame:
    """Exact posts and estimated distinct authors per UTC day.

    Authors are counted with a DataSketches HLL sketch (2**lg_k buckets,
    about 0.4% relative standard error at the default); small days stay in
    the sketch's exact list mode.  Sketches are mergeable, so partial
    aggregation keeps one small sketch per day and task.
    """
    p = posts(spark, base, "user_id", "created_at").where(F.col("created_at").isNotNull())
    return p.groupBy(date_utc("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("authors"),
    )


# Sampling and splitting -------------------------------------------------------

def sample_fraction(spark: SparkSession, base: str, f: float = 0.7, seed: int = 100) -> DataFrame:
    """A reproducible fraction of posts, independent of partitioning."""
    p = posts(spark, base, "user_id", "label")
    return sampling.sample_fraction(p, "tweet_id", f, seed, "sample").select("tweet_id", "user_id", "label")


def sample_with_replacement(spark: SparkSession, base: str, f: float = 0.34, seed: int = 100) -> DataFrame:
    """Each post Poisson(f) times, copies numbered from 1."""
    p = posts(spark, base).select("tweet_id")
    return sampling.poisson_copies(p, "tweet_id", f, seed, "poisson").select("tweet_id", F.col("copy").cast("int"))


def sample_n(spark: SparkSession, base: str, n: int = 5000, seed: int = 100) -> DataFrame:
    """``n`` distinct posts chosen by keyed random order."""
    p = posts(spark, base, "text")
    return sampling.sample_n(p, "tweet_id", n, seed, "pick").select("tweet_id", "text")


def balance_classes(spark: SparkSession, base: str, seed: int = 100) -> DataFrame:
    """Every minority post once, majority posts resampled at the minority's share."""
    p = classed_posts(spark, base).select("tweet_id", "class")
    return sampling.balance_classes(p, "tweet_id", "class", seed, "balance").select(
        "tweet_id", "class", F.col("copy").cast("int"))


def train_test_split(spark: SparkSession, base: str, w: float = 0.7, seed: int = 100) -> DataFrame:
    """Training or test side of every distinct post id (repeats share a side)."""
    ids = tweets(spark, base).select("tweet_id").distinct()
    return ids.select("tweet_id", sampling.split_side("tweet_id", w, seed, "split").alias("split"))


def account_burst_days(spark: SparkSession, base: str) -> DataFrame:
    """Per account, how its posts spread over days, to find accounts that post in bursts.

    ``half_days`` is the fewest days that hold at least half of the posts.
    """
    p = posts(spark, base, "user_id", "created_at").where(F.col("created_at").isNotNull())
    days = p.groupBy("user_id", date_utc("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    by_size = Window.partitionBy("user_id").orderBy(F.col("n").desc(), "day")  # at most one row per day
    ranked = days.withColumns({"_before": F.sum("n").over(by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n"),
                               "_all": F.sum("n").over(Window.partitionBy("user_id")), "_place": F.row_number().over(by_size)})
    first = F.col("_place") == 1
    return ranked.groupBy("user_id").agg(
        F.sum("n").alias("posts"), F.count(F.lit(1)).alias("days"), F.max(F.when(first, F.col("day"))).alias("busiest_day"),
        F.max("n").alias("busiest_posts"), F.count_if(2 * F.col("_before") < F.col("_all")).alias("half_days"))


# Reference SQL (DuckDB) ---------------------------------------------------------

LATEST_TWEETS_SQL = f"SELECT {', '.join(TWEET_COLUMNS)} FROM {_d.LATEST}"

FIRST_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tweet_id) AS INT) AS rank, tweet_id, text, label
FROM (SELECT tweet_id, text, label FROM {_d.LATEST} ORDER BY tweet_id LIMIT 5)
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT class, posts, posts / sum(posts) OVER () AS share
FROM (SELECT {_d.class_of()} AS class, count(*) AS posts FROM {_d.LATEST} GROUP BY 1)
"""

CAST_LABEL_SQL = f"""
SELECT label AS label_raw,
       CASE WHEN regexp_full_match({_d.trim_space('label')}, '[+-]?[0-9]+')
            THEN TRY_CAST({_d.trim_space('label')} AS INTEGER) END AS label_int,
       count(*) AS rows
FROM tweets GROUP BY label
"""

NULL_COUNTS_SQL = """
SELECT CAST(position AS INT) AS position, column_name, nulls, rows FROM (
  SELECT 1 AS position, 'tweet_id' AS column_name, count(*) FILTER (WHERE tweet_id IS NULL) AS nulls, count(*) AS rows FROM tweets
  UNION ALL SELECT 2, 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM tweets
  UNION ALL SELECT 3, 'text', count(*) FILTER (WHERE text IS NULL), count(*) FROM tweets
  UNION ALL SELECT 4, 'label', count(*) FILTER (WHERE label IS NULL), count(*) FROM tweets
  UNION ALL SELECT 5, 'lang', count(*) FILTER (WHERE lang IS NULL), count(*) FROM tweets
  UNION ALL SELECT 6, 'source', count(*) FILTER (WHERE source IS NULL), count(*) FROM tweets
  UNION ALL SELECT 7, 'created_at', count(*) FILTER (WHERE created_at IS NULL), count(*) FROM tweets
  UNION ALL SELECT 8, 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL), count(*) FROM tweets
  UNION ALL SELECT 9, 'retweet_count', count(*) FILTER (WHERE retweet_count IS NULL), count(*) FROM tweets
  UNION ALL SELECT 10, 'favorite_count', count(*) FILTER (WHERE favorite_count IS NULL), count(*) FROM tweets
  UNION ALL SELECT 11, 'reply_count', count(*) FILTER (WHERE reply_count IS NULL), count(*) FROM tweets
  UNION ALL SELECT 12, 'in_reply_to_user_id', count(*) FILTER (WHERE in_reply_to_user_id IS NULL), count(*) FROM tweets)
"""

NULL_PATTERNS_SQL = "SELECT null_columns, count(*) AS rows FROM (SELECT concat_ws(',', " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in TWEET_COLUMNS) + ") AS null_columns FROM tweets) GROUP BY 1"

HOT_ACCOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INT) AS rank, user_id, posts, share FROM (
  SELECT user_id, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share
  FROM {_d.LATEST} GROUP BY user_id ORDER BY posts DESC, user_id LIMIT 20)
"""

FILTER_BY_LABEL_SQL = f"SELECT tweet_id, user_id, text, lang FROM {_d.LATEST} WHERE {_d.class_of()} = 1"

FILTER_LANGUAGE_SQL = f"SELECT tweet_id, user_id, text, label FROM {_d.LATEST} WHERE lang = 'it'"

DROP_NULLS_SQL = ("SELECT tweet_id, user_id, text, label, lang FROM tweets "
                  "WHERE text IS NOT NULL AND label IS NOT NULL")

LANGUAGE_BY_CLASS_SQL = f"""
SELECT class, lang, posts, posts / sum(posts) OVER (PARTITION BY class) AS share
FROM (SELECT {_d.class_of()} AS class, lang, count(*) AS posts FROM {_d.LATEST}
      WHERE {_d.class_of()} IS NOT NULL GROUP BY 1, 2)
"""

ACCOUNT_POST_SUMMARY_SQL = f"""
SELECT p.user_id, count(*) AS posts,
       count(*) FILTER (WHERE {_d.class_of('p.label')} = 1) AS bot_posts,
       count(*) FILTER (WHERE {_d.class_of('p.label')} = 0) AS genuine_posts,
       count(*) FILTER (WHERE {_d.class_of('p.label')} IS NULL) AS unlabelled_posts,
       min(p.created_at) AS first_post, max(p.created_at) AS last_post,
       CAST(any_value(u.label) AS INT) AS profile_label
FROM {_d.LATEST} p LEFT JOIN users u ON u.user_id = p.user_id
GROUP BY p.user_id
"""

SAMPLE_FRACTION_SQL = f"SELECT tweet_id, user_id, label FROM {_d.LATEST} WHERE {_d.keyed_u('tweet_id', 'sample')} < 0.7"


def _poisson_sql(mean_sql: str, u_sql: str) -> str:
    """Least k with Poisson CDF(k) >= u, via a cumulative table of 60 terms."""
    return (f"(SELECT count(*) FROM (SELECT sum(exp(-({mean_sql}) + i * ln({mean_sql}) - lgamma(i + 1))) "
            f"OVER (ORDER BY i) AS cdf FROM range(0, 60) r(i)) WHERE cdf < {u_sql})")


SAMPLE_WITH_REPLACEMENT_SQL = f"""
SELECT tweet_id, CAST(copy AS INT) AS copy FROM (
  SELECT tweet_id, {_poisson_sql('0.34', _d.keyed_u('p.tweet_id', 'poisson'))} AS k FROM {_d.LATEST} p) s,
  LATERAL (SELECT unnest(range(1, k + 1)) AS copy)
WHERE k >= 1
"""

SAMPLE_N_SQL = f"""
SELECT tweet_id, text FROM {_d.LATEST}
ORDER BY {_d.keyed_u('tweet_id', 'pick')}, tweet_id LIMIT 5000
"""

BALANCE_CLASSES_SQL = f"""
WITH p AS (SELECT tweet_id, {_d.class_of()} AS class FROM {_d.LATEST}),
c AS (SELECT count(*) FILTER (WHERE class = 0) AS n0, count(*) FILTER (WHERE class = 1) AS n1, count(*) AS n FROM p),
m AS (SELECT CASE WHEN n1 <= n0 THEN 1 ELSE 0 END AS minority, least(n0, n1) / n AS f FROM c),
k AS (SELECT p.tweet_id, p.class, CASE WHEN p.class = m.minority THEN 1
        ELSE {_poisson_sql('m.f', _d.keyed_u('p.tweet_id', 'balance'))} END AS k
      FROM p, m WHERE p.class IS NOT NULL)
SELECT tweet_id, class, CAST(copy AS INT) AS copy FROM k, LATERAL (SELECT unnest(range(1, k.k + 1)) AS copy)
WHERE k.k >= 1
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT tweet_id, CASE WHEN {_d.keyed_u('tweet_id', 'split')} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT tweet_id FROM tweets)
"""


def row_count(spark: SparkSession, base: str, seed: int = 100, w: float = 0.7) -> DataFrame:
    """Row counts of the tables and of the post sets the models use."""
    t = tweets(spark, base).agg(F.count(F.lit(1)).alias("n")).select(F.lit("collected_rows").alias("name"), "n")
    side = sampling.split_side("tweet_id", w, seed, "split")
    p = classed_posts(spark, base, "text").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("class").isNotNull()).alias("posts_with_class"),
        F.count_if(F.col("class").isNotNull() & F.col("text").isNotNull() & (side == "train")).alias("train_posts"),
        F.count_if(F.col("class").isNotNull() & F.col("text").isNotNull() & (side == "test")).alias("test_posts"))
    u = users(spark, base).agg(F.count(F.lit(1)).alias("users"),
                               F.count_if(F.col("label").isin(0, 1)).alias("labelled_users"))
    names = ["posts", "posts_with_class", "train_posts", "test_posts"]
    p_long = p.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("n")) for c in names])))
    u_long = u.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("n"))
                                         for c in ("users", "labelled_users")])))
    return t.unionByName(p_long).unionByName(u_long).select("name", F.col("n").alias("rows"))


def project_columns(spark: SparkSession, base: str, columns: Sequence[str] = ("text", "label"),
                    renames: dict | None = None) -> DataFrame:
    """Latest posts reduced to ``columns`` (renamed per ``renames``), keyed by tweet_id.

    Only the chosen columns are read from storage.
    """
    renames = renames or {}
    p = posts(spark, base, *columns)
    return p.select("tweet_id", *[F.col(c).alias(renames.get(c, c)) for c in columns])


ROW_COUNT_SQL = f"""
WITH p AS (SELECT {_d.class_of()} AS class, text, {_d.keyed_u('tweet_id', 'split')} < 0.7 AS is_train
           FROM {_d.LATEST})
SELECT 'collected_rows' AS name, count(*) AS rows FROM tweets
UNION ALL SELECT 'posts', count(*) FROM p
UNION ALL SELECT 'posts_with_class', count(*) FILTER (WHERE class IS NOT NULL) FROM p
UNION ALL SELECT 'train_posts', count(*) FILTER (WHERE class IS NOT NULL AND text IS NOT NULL AND is_train) FROM p
UNION ALL SELECT 'test_posts', count(*) FILTER (WHERE class IS NOT NULL AND text IS NOT NULL AND NOT is_train) FROM p
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'labelled_users', count(*) FILTER (WHERE label IN (0, 1)) FROM users
"""

PROJECT_COLUMNS_SQL = f"SELECT tweet_id, text, label FROM {_d.LATEST}"

ACCOUNT_BURST_DAYS_SQL = f"""
WITH d AS (SELECT user_id, CAST(created_at AS DATE) AS day, count(*) AS n FROM {_d.LATEST} WHERE created_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY user_id ORDER BY n DESC, day ROWS UNBOUNDED PRECEDING) - n AS before,
             sum(n) OVER (PARTITION BY user_id) AS total FROM d)
SELECT user_id, CAST(sum(n) AS BIGINT) AS posts, count(*) AS days, arg_min(day, (-n, day)) AS busiest_day,
       max(n) AS busiest_posts, count(*) FILTER (WHERE 2 * before < total) AS half_days
FROM r GROUP BY user_id
"""
