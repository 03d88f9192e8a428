"""Reports on account profiles: ratios, engagement, creation days, encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.functions.profiles import follower_ratio, image_type, weekday_utc
from botsift.operators.ordered import exact_percentile
from botsift.plans import duck as _d
from botsift.plans.common import posts, users
from botsift.sources.tables import job_dir

COUNTERS = ["statuses_count", "followers_count", "friends_count", "favourites_count", "listed_count"]


def labelled_users(spark: SparkSession, base: str) -> DataFrame:
    """Profiles with label 0 or 1, with ``class`` as an int."""
    u = users(spark, base)
    return u.where(F.col("label").isin(0, 1)).withColumn("class", F.col("label").cast("int"))


def _share_in_class(g: DataFrame, count_col: str = "accounts") -> DataFrame:
    w = Window.partitionBy("class")  # over grouped rows only
    return g.withColumn("share", (F.col(count_col) / F.sum(count_col).over(w)).cast("double"))


def _ratio_summary(u: DataFrame) -> DataFrame:
    r = u.withColumn("ratio", follower_ratio())
    base = r.groupBy("class").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("followers_count") == 0).alias("no_followers"),
        F.avg("ratio").alias("mean_ratio"),
        F.max("ratio").alias("max_ratio"),
        F.avg("favourites_count").alias("mean_favourites"),
        F.avg("listed_count").alias("mean_listed"),
        F.avg(F.when(weekday_utc("created_at").isin(2, 3), 1.0).otherwise(0.0)).alias("tue_wed_share"),
    )
    med = exact_percentile(r, "ratio", 0.5, ["class"], "median_ratio")
    return base.join(med, "class", "left")


def friend_follower_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Friends per follower by class; accounts without followers counted apart."""
    s = _ratio_summary(labelled_users(spark, base))
    return s.select("class", "accounts", "no_followers", "mean_ratio", "median_ratio", "max_ratio")


def profile_class_report(spark: SparkSession, base: str) -> DataFrame:
    """Ratio, favourites, lists and Tuesday/Wednesday creation share by class."""
    s = _ratio_summary(labelled_users(spark, base))
    return s.select("class", "accounts", F.col("no_followers").alias("zero_followers"), "mean_ratio",
                    "median_ratio", "max_ratio", "mean_favourites", "mean_listed", "tue_wed_share")


def creation_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Accounts created per UTC weekday (1 Monday .. 7 Sunday) and class."""
    g = labelled_users(spark, base).groupBy("class", weekday_utc("created_at").alias("weekday")).agg(
        F.count(F.lit(1)).alias("accounts"))
    return _share_in_class(g).select("class", "weekday", "accounts", "share")


def background_type_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per background image file type and class."""
    g = labelled_users(spark, base).groupBy("class", image_type().alias("background_type")).agg(
        F.count(F.lit(1)).alias("accounts"))
    return _share_in_class(g).select("class", "background_type", "accounts", "share")


def engagement_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Favourites from profiles, retweets and favourites of posts, by account class.

    Posts are summed per account before joining profiles, so the join is
    one-to-one even when one account wrote a large share of all posts.
    """
    u = labelled_users(spark, base)
    per_user = posts(spark, base, "user_id", "retweet_count", "favorite_count").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("retweet_count").alias("rt_sum"), F.count("retweet_count").alias("rt_n"),
        F.sum("favorite_count").alias("fav_sum"), F.count("favorite_count").alias("fav_n"),
    )
    prof = u.groupBy("class").agg(F.count(F.lit(1)).alias("accounts"),
                                  F.avg("favourites_count").alias("mean_favourites"))
    post_side = per_user.join(u.select("user_id", "class"), "user_id").groupBy("class").agg(
        F.sum("posts").alias("posts"),
        (F.sum("rt_sum") / F.sum("rt_n")).alias("mean_retweets"),
        (F.sum("fav_sum") / F.sum("fav_n")).alias("mean_post_favorites"),
    )
    return prof.join(post_side, "class", "left").select(
        "class", "accounts", "mean_favourites", F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"),
        F.col("mean_retweets").cast("double"), F.col("mean_post_favorites").cast("double"))


def profile_features(u: DataFrame) -> DataFrame:
    """One clean feature row per profile: ratio, age, weekday, background type."""
    age = F.floor((F.unix_micros(F.col("crawled_at")) - F.unix_micros(F.col("created_at"))) / F.lit(86_400_000_000))
    return u.select(
        "user_id", F.col("label").cast("int"), follower_ratio().alias("ratio"), age.cast("int").alias("age_days"),
        weekday_utc("created_at").alias("weekday"), image_type().alias("background_type"),
        F.col("favourites_count").alias("favourites"), F.col("listed_count").alias("listed"))


def profile_feature_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the per-account feature table (for modelling and reports) and return it."""
    target = out or job_dir(spark, "profile_feature_table", base) + "/table"
    profile_features(users(spark, base)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def approx_ratio_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of friends per follower by class.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is
    1 / ``accuracy`` of the group size.
    """
    qs = [0.5, 0.9, 0.99]
    r = labelled_users(spark, base).where(F.col("followers_count") > 0).withColumn("ratio", follower_ratio())
    g = r.groupBy("class").agg(F.count(F.lit(1)).alias("accounts"),
                               F.percentile_approx("ratio", qs, accuracy).alias("vals"))
    return g.select("class", F.posexplode("vals").alias("i", "value"), "accounts").select(
        "class", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "accounts",
        F.col("value").cast("double"))


# Encodings -------------------------------------------------------------------

def _indexed(spark: SparkSession, base: str, column: str):
    from pyspark.ml.feature import StringIndexer

    u = users(spark, base).select("user_id", F.col(column).alias("value"))
    model = StringIndexer(inputCol="value", outputCol="_idx", stringOrderType="frequencyDesc",
                          handleInvalid="skip").fit(u)
    return model, model.transform(u)


def string_index(spark: SparkSession, base: str, column: str = "lang") -> DataFrame:
    """Category index: most frequent value first, ties by value; nulls dropped."""
    _, out = _indexed(spark, base, column)
    return out.select("user_id", "value", F.col("_idx").cast("int").alias("idx"))


def one_hot(spark: SparkSession, base: str, column: str = "lang") -> DataFrame:
    """k - 1 one-hot slots; the last category has no slot (all zeros)."""
    model, out = _indexed(spark, base, column)
    k = len(model.labels)
    return out.select("user_id", "value",
                      F.when(F.col("_idx") < k - 1, F.col("_idx")).cast("int").alias("slot"))


def assemble_features(spark: SparkSession, base: str, column: str = "lang") -> DataFrame:
    """Counters then one-hot category in one sparse vector, in long form."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    from botsift.operators.terms import vector_entries

    u = users(spark, base).select("user_id", *COUNTERS, column).na.drop(subset=[*COUNTERS, column])
    pipe = Pipeline(stages=[
        StringIndexer(inputCol=column, outputCol="_idx", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCol="_idx", outputCol="_ohe", dropLast=True),
        VectorAssembler(inputCols=[*COUNTERS, "_ohe"], outputCol="features"),
    ])
    v = pipe.fit(u).transform(u)
    return vector_entries(v, "features", ["user_id"], "slot", "value")


# Reference SQL (DuckDB) ---------------------------------------------------------

_LABELLED = "(SELECT *, CAST(label AS INT) AS class FROM users WHERE label IN (0, 1))"
_RATIO = "CASE WHEN followers_count <> 0 THEN friends_count / followers_count END"
_IMAGE_TYPE = ("CASE WHEN profile_background_image_url IS NULL THEN 'none' "
               "ELSE lower(regexp_extract(profile_background_image_url, '[^.]*$')) END")

FRIEND_FOLLOWER_RATIO_SQL = f"""
SELECT class, count(*) AS accounts, count(*) FILTER (WHERE followers_count = 0) AS no_followers,
       avg({_RATIO}) AS mean_ratio, quantile_cont({_RATIO}, 0.5) AS median_ratio, max({_RATIO}) AS max_ratio
FROM {_LABELLED} GROUP BY class
"""

PROFILE_CLASS_REPORT_SQL = f"""
SELECT class, count(*) AS accounts, count(*) FILTER (WHERE followers_count = 0) AS zero_followers,
       avg({_RATIO}) AS mean_ratio, quantile_cont({_RATIO}, 0.5) AS median_ratio, max({_RATIO}) AS max_ratio,
       avg(favourites_count) AS mean_favourites, avg(listed_count) AS mean_listed,
       avg(CASE WHEN isodow(created_at) IN (2, 3) THEN 1.0 ELSE 0.0 END) AS tue_wed_share
FROM {_LABELLED} GROUP BY class
"""

CREATION_WEEKDAY_SQL = f"""
SELECT class, weekday, accounts, accounts / sum(accounts) OVER (PARTITION BY class) AS share FROM (
  SELECT class, CAST(isodow(created_at) AS INT) AS weekday, count(*) AS accounts FROM {_LABELLED} GROUP BY 1, 2)
"""

BACKGROUND_TYPE_BY_CLASS_SQL = f"""
SELECT class, background_type, accounts, accounts / sum(accounts) OVER (PARTITION BY class) AS share FROM (
  SELECT class, {_IMAGE_TYPE} AS background_type, count(*) AS accounts FROM {_LABELLED} GROUP BY 1, 2)
"""

ENGAGEMENT_BY_CLASS_SQL = f"""
WITH u AS {_LABELLED},
prof AS (SELECT class, count(*) AS accounts, avg(favourites_count) AS mean_favourites FROM u GROUP BY class),
po AS (SELECT u.class, count(*) AS posts, avg(p.retweet_count) AS mean_retweets,
              avg(p.favorite_count) AS mean_post_favorites
       FROM {_d.LATEST} p JOIN u ON u.user_id = p.user_id GROUP BY u.class)
SELECT prof.class, accounts, mean_favourites, coalesce(posts, 0) AS posts, mean_retweets, mean_post_favorites
FROM prof LEFT JOIN po USING (class)
"""

PROFILE_FEATURE_TABLE_SQL = f"""
SELECT user_id, CAST(label AS INT) AS label, {_RATIO} AS ratio,
       CAST(floor((epoch_us(crawled_at) - epoch_us(created_at)) / 86400000000) AS INT) AS age_days,
       CAST(isodow(created_at) AS INT) AS weekday, {_IMAGE_TYPE} AS background_type,
       favourites_count AS favourites, listed_count AS listed
FROM users
"""

STRING_INDEX_SQL = """
WITH ix AS (SELECT lang AS value, CAST(row_number() OVER (ORDER BY count(*) DESC, lang) - 1 AS INT) AS idx
            FROM users WHERE lang IS NOT NULL GROUP BY lang)
SELECT u.user_id, u.lang AS value, ix.idx FROM users u JOIN ix ON ix.value = u.lang
"""

ONE_HOT_SQL = """
WITH ix AS (SELECT lang AS value, CAST(row_number() OVER (ORDER BY count(*) DESC, lang) - 1 AS INT) AS idx
            FROM users WHERE lang IS NOT NULL GROUP BY lang)
SELECT u.user_id, u.lang AS value, CASE WHEN ix.idx < (SELECT count(*) FROM ix) - 1 THEN ix.idx END AS slot
FROM users u JOIN ix ON ix.value = u.lang
"""

ASSEMBLE_FEATURES_SQL = """
WITH u AS (SELECT * FROM users WHERE statuses_count IS NOT NULL AND followers_count IS NOT NULL
             AND friends_count IS NOT NULL AND favourites_count IS NOT NULL AND listed_count IS NOT NULL
             AND lang IS NOT NULL),
ix AS (SELECT lang, CAST(row_number() OVER (ORDER BY count(*) DESC, lang) - 1 AS INT) AS idx FROM u GROUP BY lang),
cells AS (
  SELECT user_id, 0 AS slot, CAST(statuses_count AS DOUBLE) AS value FROM u
  UNION ALL SELECT user_id, 1, followers_count FROM u
  UNION ALL SELECT user_id, 2, friends_count FROM u
  UNION ALL SELECT user_id, 3, favourites_count FROM u
  UNION ALL SELECT user_id, 4, listed_count FROM u
  UNION ALL SELECT u.user_id, 5 + ix.idx, 1.0 FROM u JOIN ix USING (lang)
            WHERE ix.idx < (SELECT count(*) FROM ix) - 1)
SELECT user_id, CAST(slot AS INT) AS slot, value FROM cells WHERE value <> 0
"""
