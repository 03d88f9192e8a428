"""Evaluation of scored rows: curves, AUC, F1, accuracy, confusion counts.

All metrics are grouped aggregations (one pass with map-side partial
aggregation), except the curves and AUC, which need running totals over the
score order (see ``operators.ordered``).  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.operators.ordered import running_totals


def _pos(label: str) -> Column:
    return F.when(F.col(label) == 1, 1).otherwise(0).cast("bigint")


def _neg(label: str) -> Column:
    return F.when(F.col(label) == 0, 1).otherwise(0).cast("bigint")


def score_counts(df: DataFrame, score: str = "score", label: str = "label", groups: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (and group)."""
    return df.groupBy(*groups, score).agg(F.sum(_pos(label)).alias("pos"), F.sum(_neg(label)).alias("neg"))


def curve_counts(df: DataFrame, score: str = "score", label: str = "label", groups: Sequence[str] = ()) -> DataFrame:
    """Per distinct score, descending: tp/fp of 'score >= s', point number and totals P, N."""
    return curve_from_counts(score_counts(df, score, label, groups), score, groups)


def curve_from_counts(counts: DataFrame, score: str = "score", groups: Sequence[str] = ()) -> DataFrame:
    """``curve_counts`` from the output of ``score_counts``.

    It is read twice, once to choose value ranges, so counts that are costly to compute should be checkpointed.
    """
    return (
        running_totals(counts, score, ["pos", "neg"], groups, descending=True, with_grand_totals=True)
        .withColumnRenamed("cum_pos", "tp")
        .withColumnRenamed("cum_neg", "fp")
        .withColumnRenamed("cum_rows", "point")
        .withColumnRenamed("total_pos", "P")
        .withColumnRenamed("total_neg", "N")
    )


def roc_from_curve(c: DataFrame, score: str = "score") -> DataFrame:
    """ROC points from ``curve_counts`` output (one group)."""
    body = c.select(
        F.col("point").cast("int").alias("point"),
        F.col(score).cast("double").alias("threshold"),
        F.try_divide("fp", "N").alias("fpr"),
        F.try_divide("tp", "P").alias("tpr"),
    )
    n_points = c.agg(F.max("point").alias("m"))
    start = n_points.select(F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                            F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    end = n_points.select((F.coalesce(F.col("m"), F.lit(0)) + 1).cast("int").alias("point"),
                          F.lit(None).cast("double").alias("threshold"),
                          F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return start.unionByName(body).unionByName(end)


def pr_from_curve(c: DataFrame, score: str = "score") -> DataFrame:
    """Precision-recall points from ``curve_counts`` output (one group)."""
    body = c.select(
        F.col("point").cast("int").alias("point"),
        F.col(score).cast("double").alias("threshold"),
        F.try_divide("tp", "P").alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )
    start = body.where(F.col("point") == 1).select(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), F.col("precision"))
    return start.unionByName(body)


def auc_from_curve(c: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Exact AUC per group from ``curve_counts`` output.

    Sum over distinct scores s of pos(s) * (negatives below s + neg(s) / 2),
    over P * N: the chance that a positive outranks a negative, ties half.
    """
    part = c.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("N") - F.col("fp") + F.col("neg") * 0.5)).alias("_s"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return part.select(
        *groups,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_s") / (F.col("P") * F.col("N"))).cast("double").alias("auc"),
    )


def roc_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(point, threshold, fpr, tpr): (0, 0) first, one point per distinct score
    in descending order, then (1, 1) again at the end."""
    return roc_from_curve(curve_counts(df, score, label), score)


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(point, threshold, recall, precision): point 0 has recall 0 and the
    precision of point 1, then one point per distinct score, descending."""
    return pr_from_curve(curve_counts(df, score, label), score)


def auc(df: DataFrame, score: str = "score", label: str = "label", groups: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve per group, exact (no binning); null when a
    group lacks one of the labels."""
    return auc_from_curve(curve_counts(df, score, label, groups), groups)


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     groups: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, rows per label, rows per predicted class, and hits.

    Label totals count every row, also rows without a prediction, which then
    count as wrong.
    """
    y, p = F.col(label), F.col(prediction)

    def n(cond: Column) -> Column:
        return F.count_if(cond)

    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        n(y == 1).alias("label1"), n(y == 0).alias("label0"),
        n(p == 1).alias("pred1"), n(p == 0).alias("pred0"),
        n((y == 1) & (p == 1)).alias("tp"), n((y == 0) & (p == 0)).alias("tn"),
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def _f1(prec: Column, rec: Column) -> Column:
    return F.when((prec + rec) > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))


def weighted_f1_expr(c: dict) -> Column:
    """Class-size-weighted F1 over classes 1 and 0 (undefined parts are 0)."""
    f1_1 = _f1(_ratio(c["tp"], c["pred1"]), _ratio(c["tp"], c["label1"]))
    f1_0 = _f1(_ratio(c["tn"], c["pred0"]), _ratio(c["tn"], c["label0"]))
    return (f1_1 * c["label1"] + f1_0 * c["label0"]) / c["rows"]


def accuracy_expr(c: dict) -> Column:
    return (c["tp"] + c["tn"]) / c["rows"]


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                           groups: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, positives (label 1), accuracy and weighted F1."""
    counts = confusion_counts(df, label, prediction, groups)
    c = {k: F.col(k) for k in ("rows", "label1", "label0", "pred1", "pred0", "tp", "tn")}
    return counts.select(
        *groups, "rows", F.col("label1").alias("positives"),
        accuracy_expr(c).cast("double").alias("accuracy"),
        weighted_f1_expr(c).cast("double").alias("weighted_f1"),
    )


def threshold_sweep(df: DataFrame, thresholds: Sequence[float], score: str = "score", label: str = "label",
                    groups: Sequence[str] = ()) -> DataFrame:
    """Confusion counts, precision, recall and F1 at each threshold ('score > t').

    All thresholds are evaluated in one aggregation pass (conditional sums),
    then unpivoted -- the rows are never copied once per threshold.
    """
    y, s = F.col(label), F.col(score)
    aggs = []
    for i, t in enumerate(thresholds):
        for name, cond in (("tp", (s > t) & (y == 1)), ("fp", (s > t) & (y == 0)),
                           ("fn", (s <= t) & (y == 1)), ("tn", (s <= t) & (y == 0))):
            aggs.append(F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"{name}_{i}"))
    wide = df.groupBy(*groups).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp_{i}").alias("tp"), F.col(f"fp_{i}").alias("fp"),
                 F.col(f"fn_{i}").alias("fn"), F.col(f"tn_{i}").alias("tn"))
        for i, t in enumerate(thresholds)
    ])
    long = wide.select(*groups, F.inline(rows))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    prec = F.when(tp + fp > 0, tp / (tp + fp))
    rec = F.when(tp + fn > 0, tp / (tp + fn))
    return long.select(
        *groups, "threshold", "tp", "fp", "fn", "tn",
        prec.cast("double").alias("precision"), rec.cast("double").alias("recall"),
        F.when((prec + rec) > 0, 2 * prec * rec / (prec + rec)).cast("double").alias("f1"),
    )


def calibration(df: DataFrame, bins: int = 10, score: str = "score", label: str = "label",
                groups: Sequence[str] = ()) -> DataFrame:
    """Equal-width score bins: rows, mean score and share of label 1."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return df.withColumn("bin", b).groupBy(*groups, "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_score"),
        F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("positive_share"),
    )
