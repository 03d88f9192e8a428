"""Jobs around the text classifier: choosing its penalty, scoring with a saved model, judging accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions import text as tx
from botsift.functions.keyed import keyed_uniform
from botsift.functions.labels import post_class
from botsift.functions.profiles import date_utc
from botsift.operators import evaluation as ev
from botsift.operators import profilemodel as pm
from botsift.operators import sampling
from botsift.operators import textmodel as txm
from botsift.operators.dedup import latest_rows
from botsift.plans.common import classed_posts, posts, stop_list, tweets, users
from botsift.plans.profilemodels import FOREST_ATTRIBUTES, forest
from botsift.sources.tables import job_dir, kept


def fold_of(key: str, folds: int, tag: str = "fold", seed: int = 100):
    """Number of the fold, from 0, that all rows with this key share."""
    return F.floor(F.lit(folds) * keyed_uniform(key, tag, seed)).cast("int")


def fit_text_model(spark: SparkSession, base: str, rows: DataFrame, min_df: int = 5, size: int = 10_000,
                   max_iter: int = 10, reg: float = 0.001):
    """Vocabulary and logistic regression of ``rows`` (tweet_id, tokens, class) as one Spark ML model."""
    vocab = txm.fit_vocabulary(rows, ["tweet_id"], F.col("tokens"), stop_list(spark, base), min_df, size)
    return txm.fit_logistic(rows, vocab, max_iter=max_iter, reg=reg)


def score_with_saved_model(model_dir: str, rows: DataFrame) -> DataFrame:
    """Load a saved text model and add ``probability`` and ``prediction`` to ``rows``, which have a non-null ``text``."""
    from pyspark.ml import PipelineModel

    scored = txm.score_logistic(PipelineModel.load(model_dir), rows.withColumn("tokens", tx.tokens_whitespace("text")))
    return scored.drop("tokens", "margin")


# Choosing the penalty ------------------------------------------------------------

def run_model_selection(spark: SparkSession, base: str, out: str, penalties: tuple[float, ...] = (0.0, 0.001, 0.1),
                        folds: int = 3, min_df: int = 5, size: int = 10_000, max_iter: int = 10) -> DataFrame:
    """Cross-validate the penalty over authors, refit the best one on all posts and save it as ``out/model``.

    All posts of an author share a fold, and each fold is scored with a
    vocabulary and models that never saw it.
    """
    p = kept(classed_posts(spark, base, "text", "user_id").where("text IS NOT NULL AND class IS NOT NULL").select(
        "tweet_id", "class", tx.tokens_whitespace("text").alias("tokens"), fold_of("user_id", folds).alias("fold")))
    scored = []
    for fold in range(folds):
        rest, held = p.where(F.col("fold") != fold), p.where(F.col("fold") == fold).select("class", "tokens")
        vocab = txm.fit_vocabulary(rest, ["tweet_id"], F.col("tokens"), stop_list(spark, base), min_df, size)
        models = dict(zip(penalties, txm.fit_penalties(rest, vocab, penalties, max_iter=max_iter)))
        found = txm.score_with_each(models, held.select("class", "tokens"), "penalty")
        scored.append(found.select("penalty", F.lit(fold).alias("fold"), F.col("probability").alias("score"), F.col("class").alias("label")))
    # one AUC per penalty and fold
    groups = ["penalty", "fold"]
    counted = kept(ev.score_counts(sampling.stack_batches(*scored), groups=groups))
    aucs = ev.auc_from_curve(ev.curve_from_counts(counted, groups=groups), groups).where("auc IS NOT NULL").collect()
    by_penalty = {q: [r["auc"] for r in aucs if r["penalty"] == q] for q in penalties}
    mean = {q: sum(v) / len(v) for q, v in by_penalty.items() if v}
    if not mean:
        raise ValueError("no fold has posts of both classes")
    best = max(mean, key=lambda q: (mean[q], q))
    fit_text_model(spark, base, p, min_df, size, max_iter, best).write().overwrite().save(f"{out}/model")
    total = p.count()
    rows = [(q, total, mean.get(q), min(by_penalty[q], default=None), q == best) for q in penalties]
    return spark.createDataFrame(rows, "penalty double, posts bigint, mean_auc double, min_auc double, best boolean")


def text_model_selection_job(spark: SparkSession, base: str) -> DataFrame:
    """The text classifier's penalty, chosen by cross-validation over authors."""
    return run_model_selection(spark, base, job_dir(spark, "text_model_selection_job", base))


# Drift of a saved model ------------------------------------------------------------

def run_drift(spark: SparkSession, base: str, out: str, cutoff: str = "2015-07-01") -> DataFrame:
    """Fit and save a text model on posts collected before ``cutoff`` (a UTC date), then load it to score newer posts.

    Writes ``model`` and ``scores`` (one row per new post) under ``out`` and
    returns how well the model separates the classes in each month of collection.
    """
    rows = tweets(spark, base).select("tweet_id", "ingested_at", "text", "label").withColumn("class", post_class("label"))
    is_old = F.col("ingested_at") < F.lit(f"{cutoff}T00:00:00Z").cast("timestamp")
    old = latest_rows(rows.where(is_old))
    train = kept(old.where("text IS NOT NULL AND class IS NOT NULL").select("tweet_id", "class", tx.tokens_whitespace("text").alias("tokens")))
    fit_text_model(spark, base, train).write().overwrite().save(f"{out}/model")

    new = latest_rows(rows.where(~is_old)).join(rows.where(is_old).select("tweet_id").distinct(), "tweet_id", "left_anti")
    month = F.trunc(date_utc("ingested_at"), "month").alias("month")
    (score_with_saved_model(f"{out}/model", new.where("text IS NOT NULL")).select("tweet_id", month, "class", "probability", "prediction")
     .write.mode("overwrite").parquet(f"{out}/scores"))
    scores = spark.read.parquet(f"{out}/scores")
    aucs = ev.auc(scores.where("class IS NOT NULL"), "probability", "class", ["month"])
    return scores.groupBy("month").agg(
        F.count(F.lit(1)).alias("posts"), F.count("class").alias("labelled_posts"), F.avg("class").alias("bot_share"),
        F.avg("probability").alias("mean_probability")).join(aucs, "month", "left")


def saved_model_drift_job(spark: SparkSession, base: str) -> DataFrame:
    """Month by month, whether a text model saved in mid-2015 still separates bots from genuine accounts."""
    return run_drift(spark, base, job_dir(spark, "saved_model_drift_job", base))


# Judging accounts ------------------------------------------------------------------

def run_account_verdicts(spark: SparkSession, base: str, out: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """Probability of being a bot for every account, from its posts and its profile.

    Accounts are dealt into folds.  The posts of a fold are scored by a text
    model fitted on the training accounts of the others, so no account is judged
    by a model that saw its posts; a forest then weighs the mean score together
    with the profile.  Writes ``forest``, ``text_model_<fold>`` and ``metrics``
    (accuracy and AUC on held-out accounts) under ``out``.
    """
    accounts = users(spark, base).withColumns({
        "fold": fold_of("user_id", folds, "text"),
        "side": F.when(F.col("label").isin(0, 1), sampling.split_side("user_id"))})
    p = posts(spark, base, "text", "user_id").where("text IS NOT NULL").select(
        "tweet_id", "user_id", tx.tokens_whitespace("text").alias("tokens"))
    p = kept(p.join(accounts.select("user_id", "fold", "side", F.col("label").alias("class")), "user_id"))
    scored = []
    for fold in range(folds):
        model = fit_text_model(spark, base, p.where((F.col("side") == "train") & (F.col("fold") != fold)))
        model.write().overwrite().save(f"{out}/text_model_{fold}")
        scored.append(txm.score_logistic(model, p.where(F.col("fold") == fold).select("user_id", "tokens")).select("user_id", "probability"))
    by_text = sampling.stack_batches(*scored).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("probability").alias("text_probability"))
    # Accounts without posts count as undecided by text.
    joined = kept(accounts.join(by_text, "user_id", "left").fillna(0, ["posts"]).withColumn(
        "text_score", F.coalesce("text_probability", F.lit(0.5))))

    plan = pm.plan_features(joined, "label", include=[*FOREST_ATTRIBUTES, "text_score", "posts"])
    data = pm.prepare(joined, plan, keep=["user_id", "side", "posts", "text_probability"])
    model = pm.build_pipeline(plan, forest(seed)).fit(data.where("side = 'train'"))
    model.write().overwrite().save(f"{out}/forest")
    verdicts = kept(txm.score_logistic(model, data).select(
        "user_id", "posts", "text_probability", "probability", "prediction", "side", F.col("label").cast("int").alias("label")))
    test = verdicts.where("side = 'test'")
    ev.classification_metrics(test).join(ev.auc(test, "probability")).write.mode("overwrite").parquet(f"{out}/metrics")
    return verdicts.drop("side", "label")


def account_verdict_job(spark: SparkSession, base: str) -> DataFrame:
    """Every account judged as bot or genuine from its posts and its profile together."""
    return run_account_verdicts(spark, base, job_dir(spark, "account_verdict_job", base))
