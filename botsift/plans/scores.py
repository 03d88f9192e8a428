"""Evaluation reports over stored scoring runs (``tweet_scores``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.functions.keyed import keyed_uniform
from botsift.operators import evaluation as ev
from botsift.operators.resampling import drawn_differences
from botsift.plans import duck as _d
from botsift.plans.common import posts
from botsift.sources.tables import kept, read_table


def scored_rows(spark: SparkSession, base: str, chosen: Column | None = None) -> DataFrame:
    """Stored scores, each (run_id, tweet_id) once (repeats are identical).

    ``chosen`` filters before repeats are dropped, so that the scan can use it.
    """
    s = read_table(spark, base, "tweet_scores")
    if chosen is not None:
        s = s.where(chosen)
    return s.dropDuplicates(["run_id", "tweet_id"])


def _side(spark: SparkSession, base: str, split: str, need: str = "score") -> DataFrame:
    return scored_rows(spark, base, (F.col("split") == split) & F.col(need).isNotNull())


def roc_curve(spark: SparkSession, base: str, run: str = "lr_all_v1", split: str = "train") -> DataFrame:
    """ROC points of one run and side, one per distinct score threshold."""
    rows = _side(spark, base, split).where(F.col("run_id") == run)
    return ev.roc_curve(rows)


def pr_curve(spark: SparkSession, base: str, run: str = "lr_all_v1", split: str = "train") -> DataFrame:
    """Precision-recall points of one run and side."""
    rows = _side(spark, base, split).where(F.col("run_id") == run)
    return ev.pr_curve(rows)


def auc_train(spark: SparkSession, base: str) -> DataFrame:
    """Exact area under the ROC curve of every run on its training rows."""
    return ev.auc(_side(spark, base, "train"), groups=["run_id"])


def auc_test(spark: SparkSession, base: str) -> DataFrame:
    """Exact area under the ROC curve of every run on its held-out rows."""
    return ev.auc(_side(spark, base, "test"), groups=["run_id"])


def weighted_f1(spark: SparkSession, base: str) -> DataFrame:
    """Class-size-weighted F1 of every run's held-out predictions."""
    m = ev.classification_metrics(_side(spark, base, "test", "prediction"), groups=["run_id"])
    return m.select("run_id", "weighted_f1")


def accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of held-out rows each run predicted correctly."""
    m = ev.classification_metrics(_side(spark, base, "test", "prediction"), groups=["run_id"])
    return m.select("run_id", "accuracy")


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Rows per run, side, true label and predicted class."""
    s = scored_rows(spark, base).where(F.col("prediction").isNotNull())
    return s.groupBy("run_id", "split", F.col("label").cast("int").alias("label"),
                     F.col("prediction").cast("int").alias("prediction")).agg(F.count(F.lit(1)).alias("rows"))


def run_evaluation_report(spark: SparkSession, base: str) -> DataFrame:
    """Sizes, positives, AUC, accuracy and weighted F1 per run and side."""
    s = scored_rows(spark, base).where(F.col("score").isNotNull())
    m = ev.classification_metrics(s, groups=["run_id", "split"])
    a = ev.auc(s, groups=["run_id", "split"])
    return m.join(a, ["run_id", "split"], "left").select(
        "run_id", "split", "rows", "positives", "auc", "accuracy", "weighted_f1")


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 at thresholds 0.1 .. 0.9 (held-out rows)."""
    thresholds = [round(0.1 * i, 1) for i in range(1, 10)]
    return ev.threshold_sweep(_side(spark, base, "test"), thresholds, groups=["run_id"])


def calibration_table(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """Mean score against observed bot share in equal-width score bins."""
    return ev.calibration(_side(spark, base, "test"), bins, groups=["run_id"])


def top_confident(spark: SparkSession, base: str, run: str = "nb_tfidf_v1", n: int = 10) -> DataFrame:
    """The ``n`` posts a run is most sure are genuine (score ascending, ties by id)."""
    s = scored_rows(
        spark, base, (F.col("run_id") == run) & (F.col("prediction") == 0) & F.col("score").isNotNull())
    top = s.orderBy(F.col("score").asc(), F.col("tweet_id").asc()).limit(n)
    w = Window.orderBy(F.col("score").asc(), F.col("tweet_id").asc())  # at most n rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tweet_id", "score",
                      F.col("label").cast("int"))


def calibrated_scores(spark: SparkSession, base: str, seed: int = 100) -> DataFrame:
    """Held-out scores of every run turned into the share of bots among posts that score alike.

    The share is a never-decreasing curve of the score (isotonic regression,
    linear between scores).  Posts are dealt to two folds, and each fold's
    curve comes from the other one, so no label affects its own probability;
    null if the other fold has no rows.
    """
    from pyspark.ml.regression import IsotonicRegression

    rows = kept(_side(spark, base, "test").select("run_id", "tweet_id", "score", F.col("label").cast("double").alias("label"),
                                                  (keyed_uniform("tweet_id", "fold", seed) >= 0.5).cast("int").alias("fold")))
    # Equal scores become one point first, so a fit sees as many rows as there are distinct scores.
    points = kept(rows.groupBy("run_id", "fold", "score").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n")))
    sides = {(r.run_id, r.fold) for r in points.select("run_id", "fold").distinct().collect()}
    parts = []
    for run, fold in sorted(sides):
        part = rows.where((F.col("run_id") == run) & (F.col("fold") == fold)).select("run_id", "tweet_id", "score")
        if (run, 1 - fold) in sides:
            other = points.where((F.col("run_id") == run) & (F.col("fold") == 1 - fold))
            curve = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="n", predictionCol="probability").fit(other)
            parts.append(curve.transform(part))
        else:
            parts.append(part.withColumn("probability", F.lit(None).cast("double")))
    if not parts:
        return rows.select("run_id", "tweet_id", "score", F.lit(None).cast("double").alias("probability"))
    return reduce(DataFrame.unionByName, parts)


def run_comparison(spark: SparkSession, base: str, draws: int = 1_000, seed: int = 100) -> DataFrame:
    """Whether one run ranks the same held-out posts better than another, or only by the chance of which authors were drawn.

    ``low`` and ``high`` hold 95 % of the differences in AUC when authors are
    drawn anew with all their posts.  Differences are null if a label is missing.
    """
    rows = _side(spark, base, "test").select("run_id", "tweet_id", "score", F.col("label").cast("int").alias("label"))
    authors = posts(spark, base, "user_id").select("tweet_id", "user_id")
    a, b = (rows.withColumnsRenamed({"run_id": f"run_{x}", "score": f"score_{x}"}) for x in "ab")
    # A post has one row per run, so it meets itself once per two runs.
    both = kept(a.join(b, ["tweet_id", "label"]).where("run_a < run_b").join(authors, "tweet_id"))
    pair = ["run_a", "run_b"]
    sizes = both.groupBy(*pair).agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors"))
    exact = [ev.auc(both, f"score_{x}", "label", pair).withColumnRenamed("auc", f"auc_{x}") for x in "ab"]
    spans = drawn_differences(both, pair, draws, seed).groupBy(*pair).agg(F.percentile("difference", F.lit([0.025, 0.975])).alias("span"))
    compared = sizes.join(exact[0], pair).join(exact[1], pair).join(spans, pair, "left")
    known = F.col("auc_a").isNotNull()
    return compared.select(*pair, "posts", "authors", "auc_a", "auc_b", (F.col("auc_a") - F.col("auc_b")).alias("difference"),
                           F.when(known, F.col("span")[0]).alias("low"), F.when(known, F.col("span")[1]).alias("high"))


# Reference SQL (DuckDB) ---------------------------------------------------------

_ROWS = "(SELECT DISTINCT ON (run_id, tweet_id) * FROM tweet_scores)"


def _curve_sql(run: str, split: str) -> str:
    return f"""(SELECT score, tp, fp, sum(tp) OVER () * 0 + (SELECT count(*) FILTER (WHERE label = 1) FROM r) AS P,
       (SELECT count(*) FILTER (WHERE label = 0) FROM r) AS N,
       CAST(row_number() OVER (ORDER BY score DESC) AS INT) AS point
  FROM (SELECT score, sum(count(*) FILTER (WHERE label = 1)) OVER (ORDER BY score DESC) AS tp,
               sum(count(*) FILTER (WHERE label = 0)) OVER (ORDER BY score DESC) AS fp
        FROM r GROUP BY score))"""


_R = "r AS (SELECT * FROM {rows} WHERE run_id = 'lr_all_v1' AND split = 'train' AND score IS NOT NULL)"

ROC_CURVE_SQL = f"""
WITH {_R.format(rows=_ROWS)}, c AS {_curve_sql('lr_all_v1', 'train')}
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL SELECT point, score, fp / N, tp / P FROM c
UNION ALL SELECT CAST((SELECT count(*) FROM c) + 1 AS INT), NULL, 1.0, 1.0
"""

PR_CURVE_SQL = f"""
WITH {_R.format(rows=_ROWS)}, c AS {_curve_sql('lr_all_v1', 'train')}
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS recall, (SELECT tp / (tp + fp) FROM c WHERE point = 1) AS precision
UNION ALL SELECT point, score, tp / P, tp / (tp + fp) FROM c
"""


def _auc_sql(where: str, groups: str) -> str:
    return f"""
WITH r AS (SELECT * FROM {_ROWS} WHERE score IS NOT NULL {where}),
s AS (SELECT {groups}, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM r GROUP BY {groups}, score),
c AS (SELECT *, sum(neg) OVER (PARTITION BY {groups} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below,
             sum(pos) OVER (PARTITION BY {groups}) AS P, sum(neg) OVER (PARTITION BY {groups}) AS N FROM s)
SELECT {groups}, CASE WHEN any_value(P) > 0 AND any_value(N) > 0
       THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (any_value(P) * any_value(N)) END AS auc
FROM c GROUP BY {groups}"""


AUC_TRAIN_SQL = _auc_sql("AND split = 'train'", "run_id")

AUC_TEST_SQL = _auc_sql("AND split = 'test'", "run_id")

_F1 = """(CASE WHEN tp > 0 THEN 2.0 * tp / (pred1 + label1) ELSE 0.0 END * label1
        + CASE WHEN tn > 0 THEN 2.0 * tn / (pred0 + label0) ELSE 0.0 END * label0) / rows"""

_COUNTS = """count(*) AS rows, count(*) FILTER (WHERE label = 1) AS label1, count(*) FILTER (WHERE label = 0) AS label0,
       count(*) FILTER (WHERE prediction = 1) AS pred1, count(*) FILTER (WHERE prediction = 0) AS pred0,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn"""

WEIGHTED_F1_SQL = f"""
SELECT run_id, {_F1} AS weighted_f1 FROM (
  SELECT run_id, {_COUNTS} FROM {_ROWS} WHERE split = 'test' AND prediction IS NOT NULL GROUP BY run_id)
"""

ACCURACY_SQL = f"""
SELECT run_id, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM {_ROWS} WHERE split = 'test' AND prediction IS NOT NULL GROUP BY run_id
"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, split, CAST(label AS INT) AS label, CAST(prediction AS INT) AS prediction, count(*) AS rows
FROM {_ROWS} WHERE prediction IS NOT NULL GROUP BY ALL
"""

RUN_EVALUATION_REPORT_SQL = f"""
WITH m AS (SELECT run_id, split, count(*) FILTER (WHERE label = 1) AS positives,
                  avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy, {_COUNTS}
           FROM {_ROWS} WHERE score IS NOT NULL GROUP BY run_id, split),
a AS ({_auc_sql('', 'run_id, split')})
SELECT m.run_id, m.split, rows, positives, a.auc, accuracy, {_F1} AS weighted_f1
FROM m LEFT JOIN a USING (run_id, split)
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT run_id, threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM (SELECT run_id, t.threshold,
             count(*) FILTER (WHERE score > t.threshold AND label = 1) AS tp,
             count(*) FILTER (WHERE score > t.threshold AND label = 0) AS fp,
             count(*) FILTER (WHERE score <= t.threshold AND label = 1) AS fn,
             count(*) FILTER (WHERE score <= t.threshold AND label = 0) AS tn
      FROM {_ROWS} r, (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold) t
      WHERE split = 'test' AND score IS NOT NULL GROUP BY run_id, t.threshold)
"""

CALIBRATION_TABLE_SQL = f"""
SELECT run_id, CAST(least(floor(score * 10), 9) AS INT) AS bin, count(*) AS rows, avg(score) AS mean_score,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM {_ROWS} WHERE split = 'test' AND score IS NOT NULL GROUP BY 1, 2
"""

TOP_CONFIDENT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score, tweet_id) AS INT) AS rank, tweet_id, score, label FROM (
  SELECT tweet_id, score, label FROM {_ROWS}
  WHERE run_id = 'nb_tfidf_v1' AND prediction = 0 AND score IS NOT NULL ORDER BY score, tweet_id LIMIT 10)
"""

# The curve at score i is the greatest, over starts up to i, of the least mean label from there to any end from i on.
CALIBRATED_SCORES_SQL = f"""
WITH r AS (SELECT run_id, tweet_id, score, label, CASE WHEN {_d.keyed_u('tweet_id', 'fold')} < 0.5 THEN 0 ELSE 1 END AS fold
           FROM {_ROWS} WHERE split = 'test' AND score IS NOT NULL),
g AS (SELECT run_id, fold, score, count(*) AS n, sum(label) AS ones FROM r GROUP BY ALL),
c AS (SELECT *, row_number() OVER w AS i, sum(n) OVER w AS n_to, sum(ones) OVER w AS ones_to FROM g
      WINDOW w AS (PARTITION BY run_id, fold ORDER BY score ROWS UNBOUNDED PRECEDING)),
spans AS (SELECT a.run_id, a.fold, a.i AS first, b.i AS last, (b.ones_to - a.ones_to + a.ones) / (b.n_to - a.n_to + a.n) AS mean
          FROM c a JOIN c b ON a.run_id = b.run_id AND a.fold = b.fold AND a.i <= b.i),
least AS (SELECT run_id, fold, last, min(mean) OVER (PARTITION BY run_id, fold, first ORDER BY last DESC) AS value FROM spans),
curve AS (SELECT c.run_id, 1 - c.fold AS fold, c.score, v.value
          FROM c JOIN (SELECT run_id, fold, last, max(value) AS value FROM least GROUP BY ALL) v
          ON c.run_id = v.run_id AND c.fold = v.fold AND c.i = v.last)
SELECT r.run_id, r.tweet_id, r.score,
       CASE WHEN lo.score IS NULL THEN hi.value WHEN hi.score IS NULL OR hi.score = lo.score THEN lo.value
            ELSE lo.value + (hi.value - lo.value) * (r.score - lo.score) / (hi.score - lo.score) END AS probability
FROM r ASOF LEFT JOIN curve lo ON r.run_id = lo.run_id AND r.fold = lo.fold AND r.score >= lo.score
       ASOF LEFT JOIN curve hi ON r.run_id = hi.run_id AND r.fold = hi.fold AND r.score <= hi.score
"""
