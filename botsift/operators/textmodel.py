"""Bag-of-words text classifiers.

* Vocabulary: terms of the training rows only (never of scored rows), kept
  when found in at least ``min_df`` rows, the ``size`` most frequent, ties by
  term.  The list is model state bounded by ``size``.
* Logistic regression: Spark ML on sparse count vectors built by a stock
  ``CountVectorizerModel`` over that vocabulary.
* Multinomial naive Bayes: fitted in closed form as grouped sums in long form,
  ``ln((n[c,t] + 1) / (n[c] + V))`` and ``ln((posts[c] + 1) / (posts + 2))``,
  and applied as a join of per-post term counts with the per-term log-ratio
  (a table bounded by the vocabulary size) -- no vectors and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.operators import terms as tm
from botsift.operators.stopwords import StopList
from botsift.sources.tables import kept


@dataclass
class Vocabulary:
    table: DataFrame  # idx, term, tf, df
    terms: list[str]


def fit_vocabulary(rows: DataFrame, key: list[str], tokens: Column, stops: StopList,
                   min_df: int = 5, size: int = 10_000) -> Vocabulary:
    """Vocabulary of ``rows`` (one row per document, ``key`` identifying it)."""
    # Stop words are dropped once per term, not once per post.
    top = tm.top_vocabulary(stops.drop_from(tm.token_stats(rows, tokens)), min_df, size)
    # The fitted vocabulary is model state of at most ``size`` rows: read it
    # once, so later joins use it without recomputing the term statistics.
    rows = top.orderBy("idx").collect()
    if not rows:
        raise ValueError("the vocabulary is empty: no term reaches the document-frequency floor")
    table = top.sparkSession.createDataFrame(
        [(r["idx"], r["term"], r["tf"], r["df"]) for r in rows], "idx int, term string, tf bigint, df bigint")
    return Vocabulary(table, [r["term"] for r in rows])


def require_both_classes(rows: DataFrame, class_col: str = "class") -> dict:
    counts = {r[class_col]: r["n"] for r in rows.groupBy(class_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts.get(0, 0) == 0 or counts.get(1, 0) == 0:
        raise ValueError(f"training needs posts of both classes; found {counts}")
    return counts


def fit_logistic(train: DataFrame, vocab: Vocabulary, tokens: str = "tokens", label: str = "class",
                 max_iter: int = 10, reg: float = 0.001):
    """A fitted ``PipelineModel``: count vectors over ``vocab`` then logistic regression."""
    return fit_penalties(train, vocab, [reg], tokens, label, max_iter)[0]


def fit_penalties(train: DataFrame, vocab: Vocabulary, regs: Sequence[float], tokens: str = "tokens", label: str = "class",
                  max_iter: int = 10) -> list:
    """One ``fit_logistic`` model per penalty.  The count vectors are built once and kept, as every fit reads them repeatedly."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel

    require_both_classes(train, label)
    cv = CountVectorizerModel.from_vocabulary(vocab.terms, inputCol=tokens, outputCol="features")
    data = kept(cv.transform(train.select(F.col(label).cast("double").alias("_label"), tokens)).select("_label", "features"))
    return [PipelineModel(stages=[cv, LogisticRegression(
        featuresCol="features", labelCol="_label", maxIter=max_iter, regParam=reg, elasticNetParam=0.0,
        standardization=True, fitIntercept=True).fit(data)]) for reg in regs]


def score_logistic(model, rows: DataFrame) -> DataFrame:
    """Adds ``margin``, ``probability`` (of class 1) and ``prediction`` (int)."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(rows)
    prob = vector_to_array("probability")[1]
    return (out.withColumn("margin", vector_to_array("rawPrediction")[1])
            .withColumn("probability_1", prob)
            .drop("features", "rawPrediction", "probability", "prediction")
            .withColumnRenamed("probability_1", "probability")
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))


def score_with_each(models: dict, rows: DataFrame, name: str) -> DataFrame:
    """Every row once per model, with the model's key in ``name`` and its ``probability`` of class 1.

    The rows are read once, and models that share a vocabulary share the count vectors.
    """
    from pyspark.ml.functions import vector_to_array

    vectors, found = {}, []
    out = rows
    for i, (key, model) in enumerate(models.items()):
        cv, lr = model.stages
        if cv.uid not in vectors:
            vectors[cv.uid] = f"_features_{i}"
            out = cv.copy().setOutputCol(vectors[cv.uid]).transform(out)
        # Without names for them, the other outputs are left out.
        out = (lr.copy().setFeaturesCol(vectors[cv.uid]).setRawPredictionCol("").setPredictionCol("")
               .setProbabilityCol(f"_probability_{i}").transform(out))
        found.append(F.struct(F.lit(key).alias(name), vector_to_array(f"_probability_{i}")[1].alias("probability")))
    return out.select(*rows.columns, F.inline(F.array(*found)))


def logistic_weights(spark, model, vocab: Vocabulary) -> DataFrame:
    """(term, weight) per vocabulary term, plus (null, intercept)."""
    lr = model.stages[-1]
    coef = lr.coefficients.toArray().tolist()  # one weight per vocabulary term
    rows = [(t, float(w)) for t, w in zip(vocab.terms, coef)] + [(None, float(lr.intercept))]
    return spark.createDataFrame(rows, "term string, weight double")


@dataclass
class NaiveBayes:
    likelihood: DataFrame  # class, term, log_likelihood, log_prior
    log_ratio: DataFrame   # term, delta = ll[1, t] - ll[0, t]
    prior_delta: float     # log_prior[1] - log_prior[0]


def fit_naive_bayes(train_counts: DataFrame, train_posts: DataFrame, vocab: Vocabulary,
                    class_col: str = "class", smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes from per-post term counts of training posts.

    ``train_counts``: (key, class, term, count); ``train_posts``: one row per
    training post with its class.
    """
    import math

    posts_per_class = require_both_classes(train_posts, class_col)
    n_posts = posts_per_class.get(0, 0) + posts_per_class.get(1, 0)
    v = len(vocab.terms)
    grid = vocab.table.select("term").withColumn(class_col, F.explode(F.array(F.lit(0), F.lit(1))))
    in_vocab = train_counts.join(F.broadcast(vocab.table.select("term")), "term")
    n_ct = in_vocab.groupBy(class_col, "term").agg(F.sum("count").alias("n_ct"))
    cells = grid.join(n_ct, [class_col, "term"], "left").fillna(0, ["n_ct"])
    n_c = cells.groupBy(class_col).agg(F.sum("n_ct").alias("n_c"))
    priors = {c: math.log((posts_per_class.get(c, 0) + smoothing) / (n_posts + 2 * smoothing)) for c in (0, 1)}
    prior_col = F.when(F.col(class_col) == 1, F.lit(priors[1])).otherwise(F.lit(priors[0]))
    likelihood = cells.join(F.broadcast(n_c), class_col).select(
        F.col(class_col).cast("int").alias("class"), "term",
        F.log((F.col("n_ct") + smoothing) / (F.col("n_c") + smoothing * v)).alias("log_likelihood"),
        prior_col.alias("log_prior"))
    return naive_bayes_from_table(likelihood, priors[1] - priors[0])


def naive_bayes_from_table(likelihood: DataFrame, prior_delta: float) -> NaiveBayes:
    """The model from its (class, term, log_likelihood, log_prior) table."""
    log_ratio = likelihood.groupBy("term").agg(
        (F.sum(F.when(F.col("class") == 1, F.col("log_likelihood")))
         - F.sum(F.when(F.col("class") == 0, F.col("log_likelihood")))).alias("delta"))
    return NaiveBayes(likelihood, log_ratio, prior_delta)


def score_naive_bayes(nb: NaiveBayes, posts: DataFrame, counts: DataFrame, key: str = "tweet_id") -> DataFrame:
    """(key, log_odds, probability, prediction) for every row of ``posts``.

    ``counts`` holds (key, term, count) for those posts; terms outside the
    vocabulary have no log-ratio and are ignored.
    """
    contrib = counts.join(F.broadcast(nb.log_ratio), "term").groupBy(key).agg(
        F.sum(F.col("count") * F.col("delta")).alias("_s"))
    scored = posts.select(key).join(contrib, key, "left")
    lo = F.lit(nb.prior_delta) + F.coalesce(F.col("_s"), F.lit(0.0))
    return scored.select(key, lo.alias("log_odds")).select(
        key, "log_odds", (1 / (1 + F.exp(-F.col("log_odds")))).alias("probability"),
        (F.col("log_odds") > 0).cast("int").alias("prediction"))
