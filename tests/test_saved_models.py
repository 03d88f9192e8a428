"""Jobs around saved text models: same scores after loading, and quality on held-out rows."""

import pytest
from pyspark.sql import functions as F

from botsift.functions import text as tx
from botsift.functions.keyed import keyed_uniform
from botsift.operators import evaluation as ev
from botsift.operators import textmodel as txm
from botsift.operators.stopwords import StopList
from botsift.plans import languages, savedmodels, topics
from botsift.sources.tables import shared_dir


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"  # models need enough posts per term


def test_loaded_model_scores_as_when_fitted(spark):
    rows = [(1, "love love lol", 0), (2, "love thank", 0), (3, "buy buy buy lol", 1), (4, "buy now", 1), (5, "", 1)]
    df = spark.createDataFrame(rows, "tweet_id bigint, text string, class int").withColumn("tokens", tx.tokens_whitespace("text"))
    vocab = txm.fit_vocabulary(df, ["tweet_id"], F.col("tokens"), StopList(spark.createDataFrame([], "word string")), min_df=1)
    model = txm.fit_logistic(df, vocab)
    path = f"{shared_dir(spark)}/saved-model-test"
    model.write().overwrite().save(path)
    fresh = {r.tweet_id: r.probability for r in txm.score_logistic(model, df).collect()}
    loaded = {r.tweet_id: r.probability for r in savedmodels.score_with_saved_model(path, df.drop("tokens")).collect()}
    assert loaded == fresh


def test_drift_covers_every_new_post(spark, base):
    months = savedmodels.saved_model_drift_job(spark, base).collect()
    t = spark.read.parquet(f"{base}/tweets.parquet")
    old = F.col("ingested_at") < F.lit("2015-07-01T00:00:00Z").cast("timestamp")
    new = t.where("text IS NOT NULL").join(t.where(old).select("tweet_id"), "tweet_id", "left_anti").select("tweet_id").distinct()
    assert sum(r.posts for r in months) == new.count()
    judged = [r for r in months if r.auc is not None]
    assert sum(r.auc * r.labelled_posts for r in judged) / sum(r.labelled_posts for r in judged) >= 0.75


def test_every_account_gets_a_verdict(spark, base):
    rows = savedmodels.account_verdict_job(spark, base).collect()
    accounts = {r.user_id: r.label for r in spark.read.parquet(f"{base}/users.parquet").select("user_id", "label").collect()}
    assert sorted(r.user_id for r in rows) == sorted(accounts)
    assert all((r.text_probability is None) == (r.posts == 0) for r in rows)
    known = [r for r in rows if accounts[r.user_id] is not None]
    assert sum(r.prediction == accounts[r.user_id] for r in known) / len(known) >= 0.9
    test = spark.read.parquet(f"{base}/users.parquet").where(F.col("label").isin(0, 1) & (keyed_uniform("user_id", "split") >= 0.7)).select("user_id", "label")
    scores = spark.createDataFrame([(r.user_id, r.probability) for r in rows], "user_id BIGINT, score DOUBLE")
    assert ev.auc(test.join(scores, "user_id")).first()["auc"] >= 0.9


def test_best_penalty_is_chosen_over_author_folds(spark, base):
    rows = {r.penalty: r for r in savedmodels.text_model_selection_job(spark, base).collect()}
    assert set(rows) == {0.0, 0.001, 0.1}
    best = max(rows.values(), key=lambda r: (r.mean_auc, r.penalty))
    assert [r.penalty for r in rows.values() if r.best] == [best.penalty] and best.mean_auc >= 0.8
    assert len({r.posts for r in rows.values()}) == 1 and all(r.min_auc <= r.mean_auc for r in rows.values())


def test_models_of_one_language_meet_the_others(spark, base):
    rows = {(r.train_lang, r.test_lang): r for r in languages.language_transfer_job(spark, base).collect()}
    langs = {a for a, _ in rows}
    assert len(rows) == len(langs) ** 2 and langs == {b for _, b in rows}
    italian = rows["it", "it"]
    assert italian.auc >= (0.88 if italian.test_posts >= 1_000 else 0.8)
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in rows.values())
    assert len({r.train_posts for (a, _), r in rows.items() if a == "it"}) == 1


def test_topics_share_out_each_month(spark, base):
    rows = topics.bot_topics_job(spark, base).collect()
    months = {r.month for r in rows}
    assert len({r.topic for r in rows}) in (5, 10) and len(months) >= 12
    for month in months:
        assert sum(r.share for r in rows if r.month == month) == pytest.approx(1.0)
    assert all(len(r.terms.split()) == 8 for r in rows)
