"""Laws for the queries without an exact SQL statement: model quality on
held-out rows, error bounds of the approximate aggregates, hashing totals."""

import pytest
from pyspark.sql import functions as F

from botsift.functions import text as tx
from botsift.operators import evaluation as ev
from botsift.plans import posts as posts_plans
from botsift.plans import profiles, text, textmodels
from botsift.plans.common import classed_posts, posts, users
from botsift.streaming import jobs


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_logreg_scores_rank_held_out_posts(spark, base):
    scored = textmodels.logreg_score(spark, base)
    labelled = scored.join(classed_posts(spark, base).select("tweet_id", F.col("class").alias("label")), "tweet_id")
    auc = ev.auc(labelled.where("label IS NOT NULL").withColumnRenamed("probability", "score")).first()["auc"]
    assert auc >= 0.88
    assert scored.where("abs(probability - 1 / (1 + exp(-margin))) > 1e-9").count() == 0


def test_logreg_coefficients_laws(spark, base):
    coef = textmodels.logreg_coefficients(spark, base).orderBy("rank").collect()
    weights = [r.weight for r in coef]
    assert weights == sorted(weights)
    vocab_size = textmodels.logreg_fit(spark, base).where("term IS NOT NULL").count()
    assert len(coef) == vocab_size


def test_text_jobs_meet_quality(spark, base):
    m = textmodels.text_classifier_job(spark, base).first()
    assert m.auc_test >= 0.88
    usable = classed_posts(spark, base, "text").where("class IS NOT NULL AND text IS NOT NULL").count()
    assert m.posts == m.no_class + usable and m.test_rows < usable
    it = textmodels.language_classifier_job(spark, base).first()
    assert it.auc_test >= 0.9
    nb = textmodels.tfidf_naive_bayes_job(spark, base).first()
    assert nb.accuracy >= 0.55 and nb.weighted_f1 >= 0.5


def test_unlabelled_scores_agree_with_profiles(spark, base):
    scored = textmodels.score_unlabelled_tweets(spark, base)
    with_profile = scored.join(users(spark, base).select("user_id", "label"), "user_id").where(
        "label IN (0, 1)").withColumnRenamed("probability", "score")
    assert ev.auc(with_profile).first()["auc"] >= 0.85


def test_unlabelled_scores_come_from_balanced_posts(spark, base):
    """The model is fitted on as many rows as that of the text classifier job, copies included."""
    p = textmodels.token_posts(textmodels.prepared_posts(spark, base))
    rows = textmodels.training_posts(p, balance=True).groupBy("class").count().collect()
    assert sum(r["count"] for r in rows) == textmodels.text_classifier_job(spark, base).first().train_rows
    plain = textmodels.training_posts(p, balance=False).groupBy("class").count().collect()
    assert min(r["count"] for r in plain) in [r["count"] for r in rows] and len({r["class"] for r in rows}) == 2


def test_hashed_tfidf_logreg_ranks_held_out_posts(spark, base):
    m = textmodels.tfidf_logreg_job(spark, base).first()
    p = classed_posts(spark, base, "text")
    usable = p.where("class IS NOT NULL AND text IS NOT NULL").count()
    assert m.auc_test >= 0.6 and m.accuracy >= 0.5
    assert m.train_rows + m.test_rows == usable and m.dropped == p.count() - usable


def test_stream_scores_each_post_once(spark, base):
    scored = jobs.stream_score_tweets(spark, base)
    assert scored.count() == scored.select("tweet_id").distinct().count()
    late = classed_posts(spark, base, "ingested_at").where("ingested_at >= '2015-07-01' AND class IS NOT NULL")
    auc = ev.auc(scored.join(late.select("tweet_id", F.col("class").alias("label")), "tweet_id")
                 .withColumnRenamed("probability", "score")).first()["auc"]
    assert auc >= 0.88


def test_approx_distinct_terms_within_5_percent(spark, base):
    est = {(r.lang, r["class"]): r.distinct_terms for r in text.approx_distinct_terms(spark, base).collect()}
    p = classed_posts(spark, base, "text", "lang").where("lang IS NOT NULL AND class IS NOT NULL")
    exact = p.select("lang", "class", F.explode(tx.tokens_whitespace("text")).alias("t")).groupBy(
        "lang", "class").agg(F.countDistinct("t").alias("n")).collect()
    for r in exact:
        assert abs(est[(r.lang, r["class"])] - r.n) <= 0.05 * r.n


def test_approx_daily_authors_within_2_percent(spark, base):
    est = {r.day: (r.posts, r.authors) for r in posts_plans.approx_daily_authors(spark, base).collect()}
    p = posts(spark, base, "user_id", "created_at").where("created_at IS NOT NULL")
    exact = p.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("authors")).collect()
    assert len(exact) == len(est)
    for r in exact:
        posts_est, authors_est = est[r.day]
        assert posts_est == r.posts and abs(authors_est - r.authors) <= 0.02 * r.authors


def test_approx_ratio_quantiles_rank_bounds(spark, base):
    got = profiles.approx_ratio_quantiles(spark, base).collect()
    ratios = profiles.labelled_users(spark, base).where("followers_count > 0").select(
        "class", (F.col("friends_count") / F.col("followers_count")).alias("r")).collect()
    for row in got:
        vals = [x.r for x in ratios if x["class"] == row["class"]]
        n = len(vals)
        assert row.accounts == n and row.value in vals
        assert sum(v < row.value for v in vals) <= row.q * n + 0.01 * n
        assert sum(v <= row.value for v in vals) >= row.q * n - 0.01 * n


def test_hashed_counts_sum_to_token_counts(spark, base):
    tf = text.hashing_tf(spark, base).groupBy("tweet_id").agg(F.sum("tf").alias("n"))
    toks = posts(spark, base, "text").where("text IS NOT NULL").select(
        "tweet_id", F.size(tx.tokens_simple("text")).alias("n")).where("n > 0")
    assert tf.exceptAll(toks).count() == 0 and toks.exceptAll(tf).count() == 0


def test_ml_pipeline_equals_relational_features(spark, base):
    a = textmodels.text_pipeline(spark, base)
    b = textmodels.text_features(spark, base)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_no_term_seen_only_in_test_posts_is_indexed(spark, base):
    feats = textmodels.text_features(spark, base)
    train_idx = feats.where("split = 'train'").select("idx").distinct()
    assert feats.select("idx").distinct().exceptAll(train_idx).count() == 0
    n = feats.select("idx").distinct().count()
    assert feats.agg(F.max("idx")).first()[0] == n - 1


def test_word_cloud_of_a_sample_counts_only_sampled_posts(spark, base):
    small = text.word_frequencies(spark, base, sample_posts=500)
    whole = {r.term: r.n for r in text.word_frequencies(spark, base).collect()}
    rows = small.collect()
    assert rows and all(r.n <= whole.get(r.term, r.n) for r in rows)
    assert sum(r.n for r in rows) < sum(whole.values())
