"""Text classifiers and their jobs: vocabulary features, logistic regression,
naive Bayes, scoring of unlabelled posts.

Posts are the newest collection of each post.  A post's class comes from its
trimmed raw label ('0' genuine, '1' bot); its side of the split is keyed by
its id (``u('split') < 0.7`` is training), so copies of a post never straddle
the split and results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions import text as tx
from botsift.operators import evaluation as ev
from botsift.operators import sampling
from botsift.operators import terms as tm
from botsift.operators import textmodel as txm
from botsift.plans import duck as _d
from botsift.plans.common import classed_posts, stop_list
from botsift.sources.tables import job_dir, kept


def prepared_posts(spark: SparkSession, base: str, lang: str | None = None, seed: int = 100,
                   train_share: float = 0.7) -> DataFrame:
    """Latest posts with class, split side and white-space tokens."""
    cols = ["text", "user_id"] + (["lang"] if lang else [])
    p = classed_posts(spark, base, *cols)
    if lang is not None:
        p = p.where(F.col("lang") == lang)
    # Missing texts get no tokens rather than a null array: Spark ML's
    # vectorizer rejects nulls, and filters may run after it once combined.
    no_tokens = F.array().cast("array<string>")
    return (p.withColumn("split", sampling.split_side("tweet_id", train_share, seed, "split"))
            .withColumn("tokens", F.coalesce(tx.tokens_whitespace("text"), no_tokens))
            .withColumn("has_text", F.col("text").isNotNull()))


def token_posts(p: DataFrame) -> DataFrame:
    """Prepared posts without their raw text (tokens and ``has_text`` stand in
    for it), so that materialized copies hold each text once."""
    return p.drop("text", "label", "ingested_at")


def usable(p: DataFrame) -> DataFrame:
    """Posts with a class and a text."""
    return p.where(F.col("class").isNotNull() & F.col("has_text"))


def training_posts(p: DataFrame, balance: bool, seed: int = 100) -> DataFrame:
    """Usable training posts with the number of their ``copy``.

    Balanced, each minority post stands once and each majority post as often as
    a keyed draw says; otherwise all stand once.
    """
    train = usable(p).where(F.col("split") == "train")
    return sampling.balance_classes(train, "tweet_id", "class", seed, "balance") if balance else train.withColumn("copy", F.lit(1))


def _fit_logistic(spark: SparkSession, base: str, min_df: int, size: int, max_iter: int, reg: float, balance: bool = False):
    # Prepared posts feed the vocabulary, the fit and the scoring: cut the
    # lineage once instead of deduplicating and tokenizing three times.
    p = token_posts(prepared_posts(spark, base)).checkpoint(eager=True)
    train = training_posts(p, balance)
    vocab = txm.fit_vocabulary(train, ["tweet_id", "copy"], F.col("tokens"), stop_list(spark, base), min_df, size)
    model = txm.fit_logistic(train, vocab, "tokens", "class", max_iter, reg)
    return p, vocab, model



def text_features(spark: SparkSession, base: str, min_df: int = 5, size: int = 10_000,
                  model_dir: str | None = None) -> DataFrame:
    """Vocabulary fitted on training posts only; sparse counts for every post.

    The fitted vocabulary (a ``CountVectorizerModel``) is saved for scoring
    new posts under ``model_dir`` (default: under the shared folder).
    """
    from pyspark.ml.feature import CountVectorizerModel

    p = prepared_posts(spark, base)
    stops = stop_list(spark, base)
    train = p.where(F.col("split") == "train")
    vocab = txm.fit_vocabulary(train, ["tweet_id"], F.col("tokens"), stops, min_df, size)
    target = model_dir or job_dir(spark, "text_features", base) + "/vocabulary"
    CountVectorizerModel.from_vocabulary(vocab.terms, inputCol="tokens", outputCol="features") \
        .write().overwrite().save(target)
    counts = tm.term_counts(p, "tweet_id", F.col("tokens"), keep=["split"])
    return tm.vectorize_long(counts, vocab.table, "tweet_id", keep=["split"]).select(
        "tweet_id", "split", "idx", F.col("count").cast("bigint"))


def logreg_fit(spark: SparkSession, base: str, min_df: int = 5, size: int = 10_000, max_iter: int = 10,
               reg: float = 0.001, model_dir: str | None = None) -> DataFrame:
    """Weight per vocabulary term and the intercept (term null); the model is saved."""
    _, vocab, model = _fit_logistic(spark, base, min_df, size, max_iter, reg)
    model.write().overwrite().save(model_dir or job_dir(spark, "logreg_fit", base) + "/model")
    return txm.logistic_weights(spark, model, vocab)


def logreg_score(spark: SparkSession, base: str, min_df: int = 5, size: int = 10_000, max_iter: int = 10,
                 reg: float = 0.001) -> DataFrame:
    """Margin, probability of bot and predicted class of every held-out post with text."""
    p, _, model = _fit_logistic(spark, base, min_df, size, max_iter, reg)
    test = p.where((F.col("split") == "test") & F.col("has_text")).select("tweet_id", "tokens")
    return txm.score_logistic(model, test).select("tweet_id", "margin", "probability", "prediction")


def logreg_coefficients(spark: SparkSession, base: str, min_df: int = 5, size: int = 10_000,
                        max_iter: int = 10, reg: float = 0.001) -> DataFrame:
    """Term weights in ascending order (intercept excluded), ranked from 1."""
    from pyspark.sql import Window

    _, vocab, model = _fit_logistic(spark, base, min_df, size, max_iter, reg)
    w = txm.logistic_weights(spark, model, vocab).where(F.col("term").isNotNull())
    # one row per vocabulary term: bounded by the vocabulary size
    win = Window.orderBy(F.col("weight").asc(), F.col("term").asc())
    return w.select(F.row_number().over(win).cast("int").alias("rank"), "term", "weight")


def _naive_bayes(spark: SparkSession, base: str, min_df: int, size: int):
    p = token_posts(prepared_posts(spark, base).where(F.col("text").isNotNull())).checkpoint(eager=True)
    stops = stop_list(spark, base)
    train = usable(p).where(F.col("split") == "train")
    vocab = txm.fit_vocabulary(train, ["tweet_id"], F.col("tokens"), stops, min_df, size)
    counts = tm.term_counts(p, "tweet_id", F.col("tokens"), keep=["class", "split"])
    nb = txm.fit_naive_bayes(counts.where((F.col("split") == "train") & F.col("class").isNotNull()), train, vocab)
    return p, counts, nb


def naive_bayes_fit(spark: SparkSession, base: str, min_df: int = 5, size: int = 10_000) -> DataFrame:
    """Class priors and per-term log likelihoods (add-one smoothing)."""
    _, _, nb = _naive_bayes(spark, base, min_df, size)
    return nb.likelihood


def naive_bayes_score(spark: SparkSession, base: str, min_df: int = 5, size: int = 10_000) -> DataFrame:
    """Log-odds of bot, probability and class for all held-out posts with a text, labelled or not."""
    p, counts, nb = _naive_bayes(spark, base, min_df, size)
    test = p.where(F.col("split") == "test")
    return txm.score_naive_bayes(nb, test, counts.where(F.col("split") == "test"))


# Jobs ----------------------------------------------------------------------------

def run_text_classifier(spark: SparkSession, base: str, out: str, lang: str | None = None, seed: int = 100,
                        train_share: float = 0.7, min_df: int = 5, size: int = 10_000, max_iter: int = 10,
                        reg: float = 0.001, balance: bool = True) -> DataFrame:
    """Balance, vectorize, fit and evaluate a logistic regression on posts.

    Writes under ``out`` (replacing earlier outputs): ``model`` (the fitted
    pipeline, for later scoring), ``roc`` and ``pr`` (curve points of the
    training rows) and ``metrics`` (one row), which is returned.
    """
    p = prepared_posts(spark, base, lang, seed, train_share)
    # Labels are validated once: posts without class or text are counted and set aside.
    p = token_posts(p).checkpoint(eager=True)
    ok = usable(p)
    train = training_posts(p, balance, seed)
    vocab = txm.fit_vocabulary(train, ["tweet_id", "copy"], F.col("tokens"), stop_list(spark, base), min_df, size)
    model = txm.fit_logistic(train, vocab, "tokens", "class", max_iter, reg)
    model.write().overwrite().save(f"{out}/model")

    # Score every row once; curves and AUCs of both sides come from one
    # checkpointed table of per-threshold counts.
    both = (txm.score_logistic(model, train.select("class", "tokens").withColumn("side", F.lit("train")))
            .unionByName(txm.score_logistic(model, ok.where(F.col("split") == "test")
                                            .select("class", "tokens").withColumn("side", F.lit("test"))))
            .select("side", F.col("probability").alias("score"), F.col("class").alias("label")))
    counted = ev.score_counts(both, groups=["side"]).checkpoint(eager=True)
    curve = ev.curve_from_counts(counted, groups=["side"]).checkpoint(eager=True)
    train_curve = curve.where(F.col("side") == "train")
    ev.roc_from_curve(train_curve).write.mode("overwrite").parquet(f"{out}/roc")
    ev.pr_from_curve(train_curve).write.mode("overwrite").parquet(f"{out}/pr")

    counts = p.agg(F.count(F.lit(1)).alias("posts"),
                   F.count_if(F.col("class").isNull() | ~F.col("has_text")).alias("no_class")).first()
    aucs = {r["side"]: r["auc"] for r in ev.auc_from_curve(curve, ["side"]).collect()}
    sizes = {r["side"]: r["n"] for r in curve.groupBy("side").agg(F.sum(F.col("pos") + F.col("neg")).alias("n"))
             .collect()}
    metrics = spark.createDataFrame(
        [(counts["posts"], counts["no_class"], sizes.get("train", 0), sizes.get("test", 0),
          aucs.get("train"), aucs.get("test"))],
        "posts bigint, no_class bigint, train_rows bigint, test_rows bigint, auc_train double, auc_test double")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def text_classifier_job(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression over posts of all languages, from raw posts to metrics."""
    return run_text_classifier(spark, base, job_dir(spark, "text_classifier_job", base))


def language_classifier_job(spark: SparkSession, base: str, lang: str = "it") -> DataFrame:
    """The same job within one language, filtered before anything is fitted."""
    return run_text_classifier(spark, base, job_dir(spark, f"language_classifier_job_{lang}", base), lang=lang)


def _classification_row(spark: SparkSession, dropped: int, train_rows: int, scored: DataFrame) -> DataFrame:
    m = ev.classification_metrics(scored, "label", "prediction").first()
    return spark.createDataFrame(
        [(dropped, train_rows, m["rows"], m["weighted_f1"], m["accuracy"])],
        "dropped bigint, train_rows bigint, test_rows bigint, weighted_f1 double, accuracy double")


def _fit_hashed_tfidf(spark: SparkSession, base: str, out: str, classifier, buckets: int, seed: int, train_share: float):
    """Fit ``classifier`` on hashed TF-IDF vectors of training posts and score the held-out ones.

    Posts without text or class are dropped once, before the split; the IDF
    weights and the model see training posts only.  Writes ``model`` under
    ``out``; returns the numbers of dropped and training posts and the scored ones.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IDF, HashingTF

    p = (prepared_posts(spark, base, None, seed, train_share)
         .drop("tokens", "label", "ingested_at").checkpoint(eager=True))
    dropped = p.where(F.col("class").isNull() | F.col("text").isNull()).count()
    ok = usable(p).withColumn("simple_tokens", F.coalesce(tx.tokens_simple("text"), F.array().cast("array<string>"))).withColumn(
        "label_d", F.col("class").cast("double"))
    train, test = ok.where(F.col("split") == "train"), ok.where(F.col("split") == "test")
    txm.require_both_classes(train)
    model = Pipeline(stages=[
        HashingTF(inputCol="simple_tokens", outputCol="tf", numFeatures=buckets),
        IDF(inputCol="tf", outputCol="features"),
        classifier.setFeaturesCol("features").setLabelCol("label_d"),
    ]).fit(train)
    model.write().overwrite().save(f"{out}/model")
    scored = model.transform(test).withColumn("label", F.col("class")).withColumn("prediction", F.col("prediction").cast("int"))
    return dropped, train.count(), scored


def run_tfidf_naive_bayes(spark: SparkSession, base: str, out: str, buckets: int = 20, seed: int = 100,
                          train_share: float = 0.7) -> DataFrame:
    """Hashed TF-IDF and multinomial naive Bayes: weighted F1 and accuracy.  Writes ``model`` and ``metrics`` under ``out``."""
    from pyspark.ml.classification import NaiveBayes

    classifier = NaiveBayes(smoothing=1.0, modelType="multinomial")
    dropped, train_rows, scored = _fit_hashed_tfidf(spark, base, out, classifier, buckets, seed, train_share)
    row = _classification_row(spark, dropped, train_rows, scored.select("label", "prediction"))
    row.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def tfidf_naive_bayes_job(spark: SparkSession, base: str) -> DataFrame:
    """Hashed TF-IDF features and naive Bayes, evaluated on held-out posts."""
    return run_tfidf_naive_bayes(spark, base, job_dir(spark, "tfidf_naive_bayes_job", base))


def run_tfidf_logreg(spark: SparkSession, base: str, out: str, buckets: int = 20, seed: int = 24,
                     train_share: float = 0.7, max_iter: int = 10, reg: float = 0.0) -> DataFrame:
    """Hashed TF-IDF and logistic regression: AUC and accuracy.  Writes ``model`` and ``metrics`` under ``out``."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    classifier = LogisticRegression(maxIter=max_iter, regParam=reg)
    dropped, train_rows, scored = _fit_hashed_tfidf(spark, base, out, classifier, buckets, seed, train_share)
    scored = kept(scored.select("label", "prediction", vector_to_array("probability")[1].alias("score")))
    (ev.classification_metrics(scored).join(ev.auc(scored))
     .select(F.lit(dropped).cast("bigint").alias("dropped"), F.lit(train_rows).cast("bigint").alias("train_rows"),
             F.col("rows").alias("test_rows"), F.col("auc").alias("auc_test"), "accuracy")
     .write.mode("overwrite").parquet(f"{out}/metrics"))
    return spark.read.parquet(f"{out}/metrics")


def tfidf_logreg_job(spark: SparkSession, base: str) -> DataFrame:
    """Hashed TF-IDF features and logistic regression, evaluated on held-out posts."""
    return run_tfidf_logreg(spark, base, job_dir(spark, "tfidf_logreg_job", base))


def run_count_naive_bayes(spark: SparkSession, base: str, out: str, seed: int = 100, train_share: float = 0.7,
                          min_df: int = 5, size: int = 10_000) -> DataFrame:
    """Vocabulary count vectors and naive Bayes in closed form; writes ``model`` tables and ``metrics``."""
    p = token_posts(prepared_posts(spark, base, None, seed, train_share)).checkpoint(eager=True)
    dropped = p.where(F.col("class").isNull() | ~F.col("has_text")).count()
    ok = usable(p)
    train = ok.where(F.col("split") == "train")
    vocab = txm.fit_vocabulary(train, ["tweet_id"], F.col("tokens"), stop_list(spark, base), min_df, size)
    counts = tm.term_counts(ok, "tweet_id", F.col("tokens"), keep=["class", "split"])
    nb = txm.fit_naive_bayes(counts.where((F.col("split") == "train") & F.col("class").isNotNull()), train, vocab)
    nb.likelihood.write.mode("overwrite").parquet(f"{out}/model/likelihood")
    nb = txm.naive_bayes_from_table(spark.read.parquet(f"{out}/model/likelihood"), nb.prior_delta)
    test = ok.where(F.col("split") == "test")
    scored = txm.score_naive_bayes(nb, test, counts.where(F.col("split") == "test")).join(
        test.select("tweet_id", F.col("class").alias("label")), "tweet_id")
    row = _classification_row(spark, dropped, train.count(), scored)
    row.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def count_naive_bayes_job(spark: SparkSession, base: str) -> DataFrame:
    """Count vectors and naive Bayes, evaluated on held-out posts."""
    return run_count_naive_bayes(spark, base, job_dir(spark, "count_naive_bayes_job", base))


def score_unlabelled_tweets(spark: SparkSession, base: str, out: str | None = None, min_df: int = 5,
                            size: int = 10_000, max_iter: int = 10, reg: float = 0.001) -> DataFrame:
    """Bot probability of every post without a usable label, from a model fitted
    on balanced, labelled training posts only; written as a table and returned."""
    p, _, model = _fit_logistic(spark, base, min_df, size, max_iter, reg, balance=True)
    target = out or job_dir(spark, "score_unlabelled_tweets", base)
    todo = p.where(F.col("class").isNull() & F.col("has_text")).select("tweet_id", "user_id", "tokens")
    scored = txm.score_logistic(model, todo).select("tweet_id", "user_id", "probability", "prediction")
    scored.write.mode("overwrite").parquet(f"{target}/scores")
    return spark.read.parquet(f"{target}/scores")


# Reference SQL (DuckDB) ---------------------------------------------------------


def _nb_ctes(unlabelled: bool = False) -> str:
    """Closed-form naive Bayes over the keyed 70/30 split, as DuckDB CTEs."""
    return f"""
p AS (SELECT tweet_id, {_d.class_of()} AS class, text, {_d.keyed_u('tweet_id', 'split')} < 0.7 AS is_train
      FROM {_d.LATEST} WHERE text IS NOT NULL
      {"AND (class IS NOT NULL OR NOT is_train)" if unlabelled else f"AND {_d.class_of()} IS NOT NULL"}),
ct AS (SELECT tweet_id, class, is_train, term, count(*) AS count
       FROM (SELECT tweet_id, class, is_train, unnest({_d.tokens_ws()}) AS term FROM p) GROUP BY ALL),
vocab AS (SELECT term FROM ct WHERE is_train AND term NOT IN (SELECT word FROM {_d.STOP})
          GROUP BY term HAVING count(*) >= 5 ORDER BY sum(count) DESC, term LIMIT 10000),
grid AS (SELECT c.class, v.term FROM vocab v CROSS JOIN (VALUES (0), (1)) c(class)),
nct AS (SELECT g.class, g.term, coalesce(sum(ct.count), 0) AS n FROM grid g
        LEFT JOIN ct ON ct.term = g.term AND ct.class = g.class AND ct.is_train GROUP BY ALL),
nc AS (SELECT class, sum(n) AS n_c FROM nct GROUP BY class),
pc AS (SELECT count(*) FILTER (WHERE class = 0) AS p0, count(*) FILTER (WHERE class = 1) AS p1, count(*) AS n
       FROM p WHERE is_train),
ll AS (SELECT nct.class, nct.term, ln((nct.n + 1) / (nc.n_c + (SELECT count(*) FROM vocab))) AS log_likelihood,
              ln(((CASE WHEN nct.class = 1 THEN pc.p1 ELSE pc.p0 END) + 1) / (pc.n + 2)) AS log_prior
       FROM nct JOIN nc USING (class) CROSS JOIN pc),
delta AS (SELECT term, sum(CASE WHEN class = 1 THEN log_likelihood ELSE -log_likelihood END) AS d FROM ll GROUP BY term),
prior AS (SELECT ln((p1 + 1) / (n + 2)) - ln((p0 + 1) / (n + 2)) AS d FROM pc),
scored AS (SELECT p.tweet_id, p.class AS label,
                  (SELECT d FROM prior) + coalesce(sum(ct.count * delta.d), 0) AS log_odds
           FROM p LEFT JOIN ct ON ct.tweet_id = p.tweet_id LEFT JOIN delta ON delta.term = ct.term
           WHERE NOT p.is_train GROUP BY p.tweet_id, p.class)"""


NAIVE_BAYES_FIT_SQL = f"WITH {_nb_ctes()} SELECT CAST(class AS INT) AS class, term, log_likelihood, log_prior FROM ll"

NAIVE_BAYES_SCORE_SQL = f"""WITH {_nb_ctes(unlabelled=True)}
SELECT tweet_id, log_odds, 1 / (1 + exp(-log_odds)) AS probability, CAST(log_odds > 0 AS INT) AS prediction
FROM scored"""

COUNT_NAIVE_BAYES_JOB_SQL = f"""WITH {_nb_ctes()},
m AS (SELECT count(*) AS rows, count(*) FILTER (WHERE label = 1) AS label1, count(*) FILTER (WHERE label = 0) AS label0,
             count(*) FILTER (WHERE log_odds > 0) AS pred1, count(*) FILTER (WHERE log_odds <= 0) AS pred0,
             count(*) FILTER (WHERE label = 1 AND log_odds > 0) AS tp,
             count(*) FILTER (WHERE label = 0 AND log_odds <= 0) AS tn FROM scored)
SELECT (SELECT count(*) FROM {_d.LATEST}) - (SELECT count(*) FROM p) AS dropped,
       (SELECT count(*) FROM p WHERE is_train) AS train_rows, rows AS test_rows,
       (CASE WHEN tp > 0 THEN 2.0 * tp / (pred1 + label1) ELSE 0.0 END * label1
        + CASE WHEN tn > 0 THEN 2.0 * tn / (pred0 + label0) ELSE 0.0 END * label0) / rows AS weighted_f1,
       (tp + tn) / rows AS accuracy
FROM m"""

TEXT_FEATURES_SQL = f"""
WITH p AS (SELECT tweet_id, text, CASE WHEN {_d.keyed_u('tweet_id', 'split')} < 0.7 THEN 'train' ELSE 'test' END AS split
           FROM {_d.LATEST}),
ct AS (SELECT tweet_id, split, term, count(*) AS count
       FROM (SELECT tweet_id, split, unnest({_d.tokens_ws()}) AS term FROM p WHERE text IS NOT NULL) GROUP BY ALL),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INT) AS idx FROM (
          SELECT term, sum(count) AS tf FROM ct WHERE split = 'train' AND term NOT IN (SELECT word FROM {_d.STOP})
          GROUP BY term HAVING count(*) >= 5 ORDER BY tf DESC, term LIMIT 10000))
SELECT ct.tweet_id, ct.split, vocab.idx, ct.count FROM ct JOIN vocab USING (term)
"""


def text_pipeline(spark: SparkSession, base: str, min_df: int = 5, size: int = 10_000,
                  model_dir: str | None = None) -> DataFrame:
    """The text featurizer as one Spark ML pipeline, fitted on training posts.

    Stages: white-space ``RegexTokenizer``, case-insensitive
    ``StopWordsRemover`` with the stop list, and ``StableVocabulary``.  The
    fitted ``PipelineModel`` is saved for scoring; every post with a text is
    returned as sparse term counts (tweet_id, split, idx, count).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import RegexTokenizer, StopWordsRemover

    from botsift.operators.mlstages import StableVocabulary

    stops = stop_list(spark, base)
    p = posts_with_split(spark, base).where(F.col("text").isNotNull())
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="\\s+", gaps=True, toLowercase=True),
        StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=stops.all_words(), caseSensitive=False),
        StableVocabulary(inputCol="filtered", outputCol="features", minDF=min_df, vocabSize=size),
    ])
    model = pipe.fit(p.where(F.col("split") == "train"))
    model.write().overwrite().save(model_dir or job_dir(spark, "text_pipeline", base) + "/model")
    out = tm.vector_entries(model.transform(p), "features", ["tweet_id", "split"], "idx", "count")
    return out.select("tweet_id", "split", "idx", F.col("count").cast("bigint"))


def posts_with_split(spark: SparkSession, base: str, seed: int = 100, train_share: float = 0.7) -> DataFrame:
    from botsift.plans.common import posts

    return posts(spark, base, "text").withColumn(
        "split", sampling.split_side("tweet_id", train_share, seed, "split"))
