"""What bots write about, and when."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions import text as tx
from botsift.functions.keyed import keyed_uniform
from botsift.operators import textmodel as txm
from botsift.operators.topicmodel import log_perplexity
from botsift.plans.common import classed_posts, stop_list
from botsift.sources.tables import job_dir, kept

#: Links, and names of other accounts, say nothing about a topic.
NO_TOPIC = r"https?://\S+|@\w+"


def run_bot_topics(spark: SparkSession, base: str, out: str, lang: str = "it", topics: tuple[int, ...] = (5, 10), terms: int = 8,
                   min_df: int = 5, size: int = 5_000, max_iter: int = 20, seed: int = 100) -> DataFrame:
    """Topics of bot posts in one language (latent Dirichlet allocation), month by month.

    Every number of ``topics`` is fitted on four fifths of the posts; the one
    that is least surprised by the rest stays, as ``out/model``.  One row per
    topic and month of writing: ``topic``, its strongest ``terms``, ``month``,
    ``posts``, the topic's part of the month's posts summed over them, and
    ``share``, that sum over all posts of the month.  Posts without any word
    of the vocabulary have no topic.
    """
    from pyspark.ml.clustering import LDA
    from pyspark.ml.feature import CountVectorizerModel
    from pyspark.ml.functions import vector_to_array

    words = tx.tokens_unicode_words(F.regexp_replace("text", NO_TOPIC, " "))
    p = kept(classed_posts(spark, base, "text", "lang", "created_at").where((F.col("lang") == lang) & (F.col("class") == 1) & F.col("text").isNotNull())
             .select("tweet_id", "created_at", words.alias("tokens"), (keyed_uniform("tweet_id", "topics", seed) < 0.8).alias("fits")))
    vocab = txm.fit_vocabulary(p.where("fits"), ["tweet_id"], F.col("tokens"), stop_list(spark, base), min_df, size)
    vectors = CountVectorizerModel.from_vocabulary(vocab.terms, inputCol="tokens", outputCol="features").transform(p)
    vectors = kept(vectors.where(F.size(F.unwrap_udt("features")["values"]) > 0).drop("tokens"))
    held = vectors.where("NOT fits")
    judged = not held.isEmpty()

    def fitted(k: int) -> tuple:
        model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online").fit(vectors.where("fits"))
        return log_perplexity(model, held) if judged else 0.0, model

    # Fitted side by side: the short steps of one model fill the pauses of the others.
    with ThreadPool(len(topics)) as pool:
        _, model = min(pool.map(inheritable_thread_target(spark)(fitted), topics), key=lambda found: found[0])
    model.write().overwrite().save(f"{out}/model")
    # A topic's strongest terms: as many rows as topics.
    names = spark.createDataFrame([(r["topic"], " ".join(vocab.terms[i] for i in r["termIndices"])) for r in model.describeTopics(terms).collect()],
                                  "topic int, terms string")
    parts = model.transform(vectors.where("created_at IS NOT NULL")).select(
        F.date_format("created_at", "yyyy-MM").alias("month"), F.posexplode(vector_to_array("topicDistribution")).alias("topic", "part"))
    sums = kept(parts.groupBy("topic", "month").agg(F.sum("part").alias("posts")))
    months = sums.groupBy("month").agg(F.sum("posts").alias("all"))
    return sums.join(months, "month").join(F.broadcast(names), "topic").select(
        "topic", "terms", "month", "posts", (F.col("posts") / F.col("all")).alias("share"))


def bot_topics_job(spark: SparkSession, base: str) -> DataFrame:
    """Topics of Italian bot posts and how they rise and fall by month."""
    return run_bot_topics(spark, base, job_dir(spark, "bot_topics_job", base))
